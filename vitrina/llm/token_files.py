"""Token ids of a corpus in binary files, packed into 64-bit words.

Every word holds as many ids as fit: its top four bits, the selector, say how many
ids of how many bits follow. Ids are packed in blocks, and a file's index keeps
the place of every block and the number of ids and checksum of every document, so
that any document can be read by itself.

File layout, all numbers little-endian: the blocks; per document its id (8 bytes),
number of ids (8) and CRC-32 of the ids as 4-byte numbers (4); per block its end in
words from the start of the file (8); the number of documents, of blocks and of
ids (8 each); the bytes ``MAGIC``.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrina.llm.sharding import balanced_ranges, range_of
from vitrina.llm.tables import read_table, record_batch, stored
from vitrina.llm.words import mix, span_hashes, text_bytes, text_slices
from vitrina.session import new_run_dir

MAGIC = b"IDWORDS1"
BLOCK_IDS = 1 << 14
# Ids a word by selector, from 1; each gets 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2])
ESCAPE = 15  # the id is the whole next word
RANGE_BYTES = 64 << 20
MAX_RANGES = 20_000
MAX_FILE_BYTES = 1 << 30
NO_ID = -(2**63)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
# First bytes that can't begin white space: a space before one of them always begins a new pre-token.
_BEGINS_WORD = np.arange(256) > 0x20
_BEGINS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_MANIFEST = pa.schema([("file", pa.string()), ("part", pa.int32()), ("roll", pa.int32()), ("documents", pa.int64()),
                       ("ids", pa.int64()), ("bytes", pa.int64())])
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int64()))])


def pack(ids: np.ndarray, block: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned 64-bit ids as packed words, and the end of each ``block`` of ids in words."""
    n, block = len(ids), block or BLOCK_IDS
    padded = np.append(ids.astype(np.uint64), np.zeros(COUNTS[0], dtype=np.uint64))
    selector = np.full(n, ESCAPE, dtype=np.int8)
    too_wide = np.zeros(len(padded) + 1, dtype=np.int32)
    for number, count in reversed(list(enumerate(COUNTS.tolist(), 1))):
        np.cumsum(padded >= np.uint64(1 << 60 // count), out=too_wide[1:])
        selector[too_wide[count:count + n] == too_wide[:n]] = number
    steps = np.append(COUNTS, np.ones(ESCAPE - len(COUNTS), dtype=np.int64))[selector - 1]
    # One word of every block at a time; its last one may run over, which unpacking cuts off.
    at = np.arange(0, n, block)
    stop, firsts = np.minimum(at + block, n), [at]
    while len(at):
        at = at + steps[at]
        going = at < stop
        at, stop = at[going], stop[going]
        firsts.append(at)
    firsts = np.sort(np.concatenate(firsts))
    selector = selector[firsts]
    escaped = selector == ESCAPE
    place = np.arange(len(firsts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(firsts) + int(escaped.sum()), dtype=np.uint64)
    words[place] = selector.astype(np.uint64) << np.uint64(60)
    words[place[escaped] + 1] = padded[firsts[escaped]]
    for number, count in enumerate(COUNTS.tolist(), 1):
        here = np.flatnonzero(selector == number)
        for i in range(count if len(here) else 0):
            words[place[here]] |= padded[firsts[here] + i] << np.uint64(i * (60 // count))
    return words, np.append(place, len(words))[np.searchsorted(firsts, np.minimum(np.arange(0, n, block) + block, n))]


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of a packed block."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    last = -2
    for at in np.flatnonzero(selector == ESCAPE).tolist():
        if at != last + 1:  # else the word is itself an escaped id
            last = at
            selector[at + 1] = 0
    counts = np.concatenate([[0], COUNTS, np.zeros(ESCAPE - len(COUNTS), dtype=np.int64)])
    counts[ESCAPE] = 1
    place = np.cumsum(counts[selector]) - counts[selector]
    out = np.zeros(n + COUNTS[0], dtype=np.uint64)
    escaped = np.flatnonzero(selector == ESCAPE)
    out[place[escaped]] = words[escaped + 1]
    for number, count in enumerate(COUNTS, 1):
        here = selector == number
        bits = 60 // count
        each = words[here][:, None] >> (np.arange(count) * bits).astype(np.uint64)
        out[place[here][:, None] + np.arange(count)] = each & np.uint64((1 << bits) - 1)
    return out[:n]


def _spread(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places first, first + 1, ... of every stretch in a row."""
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


class TextEncoder:
    """Encodes whole texts with a byte-level tokenizer, every distinct part of them once.

    Such tokenizers never join a word with the one before the space ahead of it, so
    texts are cut there. Up to ``max_parts`` parts and their ids are kept for the
    texts to come.
    """

    def __init__(self, tokenizer: str, end_id: int, max_parts: int = 1_000_000) -> None:
        self.tokenizer, self.end_id, self.max_parts = Tokenizer.from_str(tokenizer), end_id, max_parts
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level token has one character a byte.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.known, self.pool = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
        self.first, self.length = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _ids(self, text: np.ndarray) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.tobytes().decode()], add_special_tokens=False)[0].ids, dtype=np.int64)

    def _learn(self, hashes: np.ndarray, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode the given parts and keep their ids."""
        if len(self.known) + len(hashes) > self.max_parts:
            self._forget()
        # Parts that begin with a space and a word stay apart when joined; others only begin texts.
        joins = (end - start > 1) & (raw[start] == 0x20) & _BEGINS_WORD[raw[np.minimum(start + 1, len(raw) - 1)]]
        size = (end - start)[joins]
        together = self._ids(raw[_spread(start[joins], size)])
        reached, wanted = np.cumsum(self.token_bytes[together]), np.cumsum(size)
        stop = np.searchsorted(reached, wanted) + 1
        if len(size) and (reached[stop - 1] != wanted).any():
            raise ValueError("the tokenizer is not a byte-level one")
        alone = [self._ids(raw[a:b]) for a, b in zip(start[~joins].tolist(), end[~joins].tolist())]
        length = np.zeros(len(hashes), dtype=np.int64)
        length[joins], length[~joins] = np.diff(stop, prepend=0), [len(ids) for ids in alone]
        order = np.append(np.flatnonzero(joins), np.flatnonzero(~joins))
        first = len(self.pool) + np.cumsum(length[order]) - length[order]
        self.pool = np.concatenate([self.pool, together.astype(np.uint64), *[ids.astype(np.uint64) for ids in alone]])
        known = np.append(self.known, hashes[order])
        rank = np.argsort(known, kind="stable")
        self.known = known[rank]
        self.first, self.length = np.append(self.first, first)[rank], np.append(self.length, length[order])[rank]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by the end id, and n + 1 offsets."""
        raw, offsets = text_bytes(texts)
        begins = np.zeros(len(raw), dtype=bool)
        begins[:-1] = (raw[:-1] == 0x20) & _BEGINS_WORD[raw[1:]]
        filled = offsets[1:] > offsets[:-1]
        begins[offsets[1:][filled] - 1] = False  # a space that ends its text
        begins[offsets[:-1][filled]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(raw))[:len(start)]
        hashes, one, part = np.unique(span_hashes(_BYTE_VALUES[raw], start, end), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if len(self.known) + new.sum() > self.max_parts:
            new[:] = True
        if new.any():
            self._learn(hashes[new], raw, start[one[new]], end[one[new]])
        place = np.searchsorted(self.known, hashes)[part]
        length = self.length[place]
        stops = np.append(0, np.cumsum(length))[np.searchsorted(start, offsets)]
        ids = np.insert(self.pool[_spread(self.first[place], length)], stops[1:], self.end_id)
        return ids, stops + np.arange(len(stops))


class _File:
    """A file being written under a temporary name."""

    def __init__(self, store: fs.FileSystem, folder: str, part: int, roll: int) -> None:
        self.store, self.folder, self.part, self.roll = store, folder, part, roll
        self.name = f"ids-{part:06d}-{roll:04d}.bin"
        self.temporary = f"{folder}/.{self.name}.{uuid.uuid4().hex}"
        self.out = store.open_output_stream(self.temporary, compression=None)
        self.waiting, self.n_waiting, self.n_ids, self.ends = [], 0, 0, [0]
        self.doc_ids, self.lengths, self.checksums = [], [], []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.checksums.append(zlib.crc32(ids.astype("<u4").tobytes()))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= 64 * BLOCK_IDS:
            self._write_blocks(self.n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _write_blocks(self, number: int) -> None:
        """Write the first ``number`` ids that wait; only the last block of a file may be a part of one."""
        ids = np.concatenate([*self.waiting, np.zeros(0, dtype=np.uint64)])
        words, ends = pack(ids[:number])
        self.out.write(words.astype("<u8").tobytes())
        self.ends += (self.ends[-1] + ends).tolist()
        self.waiting, self.n_waiting = [ids[number:]], len(ids) - number

    @property
    def bytes(self) -> int:
        return 8 * self.ends[-1]

    def close(self) -> pa.RecordBatch:
        self._write_blocks(self.n_waiting)
        for numbers, kind in ((self.doc_ids, "<i8"), (self.lengths, "<i8"), (self.checksums, "<u4"), (self.ends[1:], "<i8"),
                              ([len(self.doc_ids), len(self.ends) - 1, self.n_ids], "<i8")):
            self.out.write(np.array(numbers, dtype=kind).tobytes())
        self.out.write(MAGIC)
        self.out.close()
        # A repeated task writes the same file, so the first one may stay.
        if self.store.get_file_info(f"{self.folder}/{self.name}").type == fs.FileType.NotFound:
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
        else:
            self.store.delete_file(self.temporary)
        return record_batch(_MANIFEST, file=[self.name], part=[self.part], roll=[self.roll],
                            documents=[len(self.doc_ids)], ids=[self.n_ids], bytes=[self.bytes])


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int,
                      range_bytes: int = RANGE_BYTES, max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Encode every text and write the ids below ``folder`` in order of doc_id; returns the manifest of the files.

    ``folder`` is a URI or absolute path that all executors share and must be new;
    ``tokenizer`` is the text of a byte-level tokenizer's file. ``end_id`` closes each document,
    so null and empty texts have that id alone. The strings of special tokens count
    as ordinary text. Rows without a doc_id come first; repeated rows are written
    one by one. No documents give no files. Columns besides doc_id and text play
    no part.
    """
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                            F.coalesce("text", F.lit("")).alias("text"))
    keys = stored(rows.select(F.col("doc_id").alias("key"), F.xxhash64("text").alias("tie"),
                              (F.octet_length("text") + F.lit(16)).cast("long").alias("weight")), "token-files")
    total = keys.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    boundaries, _ = balanced_ranges(keys, min(MAX_RANGES, max(1, -(-total // range_bytes))))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core
        encoder = TextEncoder(tokenizer, end_id)
        store, path = fs.FileSystem.from_uri(folder)
        out = None
        for batch in text_slices(batches, "text"):
            ids, cuts = encoder.encode(batch.column("text"))
            for i, (part, doc_id) in enumerate(zip(batch.column("part").to_pylist(), batch.column("doc_id").to_pylist())):
                if out and (part != out.part or out.bytes >= max_file_bytes):
                    roll = out.roll + 1 if part == out.part else 0
                    yield out.close()
                    out = _File(store, path, part, roll)
                elif not out:
                    out = _File(store, path, part, 0)
                out.add(doc_id, ids[cuts[i]:cuts[i + 1]])
        if out:
            yield out.close()

    manifest = (rows.withColumn("part", range_of(boundaries, "doc_id", F.xxhash64("text")))
                .repartitionById(len(boundaries) + 1, "part").sortWithinPartitions("part", "doc_id", F.xxhash64("text"))
                .mapInArrow(write, "file string, part int, roll int, documents long, ids long, bytes long"))
    manifest.write.parquet(f"{folder}/manifest")
    return documents.sparkSession.read.parquet(f"{folder}/manifest")


class TokenFile:
    """Reads documents of one file; ``documents`` and ``ids`` are its numbers of both."""

    def __init__(self, store: fs.FileSystem, path: str) -> None:
        self.source = store.open_input_file(path)
        size = self.source.size()
        tail = self.source.read_at(32, size - 32)
        if tail[24:] != MAGIC:
            raise ValueError(f"{path} is not a whole token file")
        self.documents, blocks, self.ids = np.frombuffer(tail[:24], dtype="<i8").tolist()
        index = self.source.read_at(20 * self.documents + 8 * blocks, size - 32 - 20 * self.documents - 8 * blocks)
        cut = 8 * self.documents
        self.doc_ids = np.frombuffer(index[:cut], dtype="<i8")
        self.starts = np.append(0, np.cumsum(np.frombuffer(index[cut:2 * cut], dtype="<i8")))
        self.checksums = np.frombuffer(index[2 * cut:20 * self.documents], dtype="<u4")
        self.ends = np.append(0, np.frombuffer(index[20 * self.documents:], dtype="<i8"))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; only the blocks that hold them are read."""
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        if start >= stop:
            return np.zeros(0, dtype=np.uint64)
        words = np.frombuffer(self.source.read_at(8 * int(self.ends[last] - self.ends[first]), 8 * int(self.ends[first])), dtype="<u8")
        parts = [unpack(words[self.ends[b] - self.ends[first]:self.ends[b + 1] - self.ends[first]],
                        min(BLOCK_IDS, self.ids - b * BLOCK_IDS)) for b in range(first, last)]
        return np.concatenate(parts)[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]


def read_token_files(manifest: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 and ids of every document in the files of ``manifest``.

    ``start`` is the number of ids of all documents before it. The checksum is that
    of the ids read, as 4-byte little-endian numbers; if it differs from the one
    written, the job fails. ``ids`` is null unless ``with_ids`` is set.
    """
    # One row a file.
    order = Window.orderBy("part", "roll")
    files = manifest.select("file", (F.sum("ids").over(order) - F.col("ids")).alias("before"),
                            (F.row_number().over(order) - 1).alias("place"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                file = TokenFile(store, f"{path}/{name}")
                at = 0
                while at < file.documents:
                    to = int(np.searchsorted(file.starts, file.starts[at] + 16 * BLOCK_IDS, side="right")) - 1
                    to = min(max(to, at + 1), file.documents)
                    ids = file.read(int(file.starts[at]), int(file.starts[to]))
                    cuts = file.starts[at:to + 1] - file.starts[at]
                    raw = memoryview(ids.astype("<u4").tobytes())
                    checksums = np.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())])
                    if (checksums != file.checksums[at:to]).any():
                        raise ValueError(f"damaged ids in {name}")
                    doc_ids = file.doc_ids[at:to]
                    yield record_batch(
                        _DOCUMENTS, doc_id=pa.array(doc_ids, mask=doc_ids == NO_ID), start=pa.array(before + file.starts[at:to]),
                        n_tokens=pa.array(np.diff(cuts)), ids_crc32=pa.array(checksums.astype(np.int64)),
                        ids=pa.ListArray.from_arrays(cuts.astype(np.int32), ids.astype(np.int64)) if with_ids
                        else pa.nulls(to - at, pa.list_(pa.int64())))
                    at = to

    return files.repartitionById(max(1, manifest.count()), "place").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<long>")


def run_write_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token ids below ``spark.checkpoint.dir`` and list what the files hold.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder named by TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    out = new_run_dir(spark, "token-files")
    manifest = write_token_files(read_table(spark, folder, "documents"), out, text, end_id)
    return read_token_files(manifest, out, with_ids=False).drop("ids")
