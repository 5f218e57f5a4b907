"""Removal of lines that repeat across documents.

Each line is known by a 128-bit hash of its trimmed, lower-cased form. Hashes
are range-partitioned and sorted by document and position; one pass over every
partition tells first occurrences from repeats. What comes back is a compressed
bitmap of kept lines per document, never the text, and the documents are only
rewritten when the bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitrina.llm.tables import read_table, record_batch, stored
from vitrina.llm.words import text_slices

_SPACES = b" \t\n\x0b\x0c\r"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LINES = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("doc_id", pa.int64()),
                    ("position", pa.int32()), ("dropped", pa.bool_())])
_DROPS = pa.schema([("doc_id", pa.int64()), ("position", pa.int32())])
_KEEPS = pa.schema([("doc_id", pa.int64()), ("keep", pa.binary())])


def _split(text: pa.Scalar) -> list[bytes]:
    """The lines of a text in UTF-8; a null text is one empty line."""
    return text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else [b""]


def _lines_of(min_chars: int):
    """Hash the lines of each slice of documents. Where documents of one slice
    share a line, only the smallest can hold its first occurrence: the others
    are marked as dropped at once, so a very common line sends few rows on."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 23):
            hashes, ids, positions = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                for position, line in enumerate(_split(text)):
                    key = line.strip(_SPACES).translate(_LOWER)
                    if len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars:
                        hashes.append(blake2b(key, digest_size=16).digest())
                        ids.append(doc_id)
                        positions.append(position)
            if not ids:
                continue
            pairs = np.frombuffer(b"".join(hashes), dtype=np.int64).reshape(-1, 2)
            ids, positions = np.array(ids, dtype=np.int64), np.array(positions, dtype=np.int32)
            order = np.lexsort((positions, ids, pairs[:, 1], pairs[:, 0]))
            pairs, ids, positions = pairs[order], ids[order], positions[order]
            yield record_batch(_LINES, high=pairs[:, 0], low=pairs[:, 1], doc_id=ids, position=positions,
                               dropped=_repeats(pairs, ids, None)[0])

    return lines


def _repeats(pairs: np.ndarray, ids: np.ndarray, last: tuple | None) -> tuple[np.ndarray, tuple]:
    """Which of the sorted rows are not in the first document of their hash.
    ``last``: hash and first document of the rows before these."""
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (pairs[1:] != pairs[:-1]).any(axis=1)
    holder = ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
    if last is not None and tuple(pairs[0]) == last[0]:
        holder[:np.argmax(new[1:]) + 1 if new[1:].any() else len(ids)] = last[1]
    return ids != holder, (tuple(pairs[-1]), holder[-1])


def _stream_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        if batch.num_rows:
            pairs = np.stack([batch.column("high").to_numpy(), batch.column("low").to_numpy()], axis=1)
            repeated, last = _repeats(pairs, batch.column("doc_id").to_numpy(), last)
            yield batch.select(["doc_id", "position"]).filter(pa.array(repeated))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keeps = []
        for dropped in batch.column("dropped"):
            at = dropped.values.to_numpy()
            keep = np.ones((int(at.max()) // 8 + 1) * 8, dtype=bool)
            keep[at] = False
            keeps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield record_batch(_KEEPS, doc_id=batch.column("doc_id"), keep=keeps)


def line_bitmaps(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """doc_id and ``keep`` (compressed bits, 1 for a kept line) of every document that loses lines.

    Lines of at least ``min_chars`` characters after trimming that occur in two
    or more documents stay in the smallest doc_id only. Lines past the end of a
    bitmap are kept. Needs doc_id and text; rows without doc_id are left alone,
    rows that repeat a doc_id count as one document.
    """
    lines = stored(documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
                   .mapInArrow(_lines_of(min_chars), "high long, low long, doc_id long, position int, dropped boolean"),
                   "lines")
    repeats = (lines.where("NOT dropped").drop("dropped").repartitionByRange("high", "low")
               .sortWithinPartitions("high", "low", "doc_id", "position")
               .mapInArrow(_stream_repeats, "doc_id long, position int"))
    return (lines.where("dropped").select("doc_id", "position").union(repeats)
            .groupBy("doc_id").agg(F.collect_list("position").alias("dropped"))
            .mapInArrow(_pack, "doc_id long, keep binary"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", 1 << 23):
        texts, totals, dropped = [], [], []
        for text, keep in zip(batch.column("text"), batch.column("keep").to_pylist()):
            lines = _split(text)
            kept = lines
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8))[:len(lines)].tolist()
                kept = [x for x, bit in zip(lines, bits) if bit] + lines[len(bits):]
            texts.append(b"\n".join(kept))
            totals.append(len(lines))
            dropped.append(len(lines) - len(kept))
        columns = dict(zip(batch.schema.names, batch.columns))
        columns["text"] = pa.array(texts, type=pa.binary()).cast(pa.string())
        del columns["keep"]
        yield pa.RecordBatch.from_arrays(
            [*columns.values(), pa.array(totals, type=pa.int64()), pa.array(dropped, type=pa.int64())],
            names=[*columns, "n_lines", "n_dropped"])


def keep_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``documents`` with only the lines that ``bitmaps`` keep.

    Returns doc_id, text, n_lines and n_dropped, and the other columns together
    in the struct ``others``, so that their names can't clash. A null text
    becomes an empty one.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")]
    packed = documents.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    schema = StructType([*packed.schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return packed.join(bitmaps.hint("shuffle_hash"), "doc_id", "left").mapInArrow(_apply, schema)


_SIZE = "_bytes_before"


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10, least_left: float = 0.0) -> DataFrame:
    """``documents`` without the lines that an earlier document holds; n_chars, if there, is counted anew.

    A document that loses lines and keeps less than the share ``least_left`` of its
    bytes goes altogether, as a copy of which only scraps would stay.
    """
    kept = keep_lines(documents.withColumn(_SIZE, F.octet_length("text")), line_bitmaps(documents, min_chars))
    if least_left:
        kept = kept.where((F.col("n_dropped") == 0) | (F.octet_length("text") >= F.col(f"others.{_SIZE}") * least_left))
    column = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(column.get(c, F.col(f"others.`{c}`")).alias(c) for c in documents.columns))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before and after removal of repeats, with a digest of what stays."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return keep_lines(documents, line_bitmaps(documents)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
