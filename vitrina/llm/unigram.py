"""Encoding of text into pieces by the best unigram segmentation, and decoding.

All pieces that begin at each character are found by walking a double-array
trie from every place at once; a Viterbi pass then takes each distinct
pre-token's best segmentation, part by part where no piece joins the parts. Spaces are written as marks inside the pieces,
and characters that no piece covers as the pieces of their UTF-8 bytes, so that
decoding returns the exact text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrina.llm.pieces import (MARK, Vocabulary, code_points, distinct_pretokens, free_boundaries, ragged,
                                utf8_lengths)
from vitrina.llm.tables import read_table, record_batch
from vitrina.llm.words import text_slices

_ENCODED = "doc_id long, piece_ids array<int>"


class Codec:
    """Encodes and decodes Arrow arrays of text; made once and sent to the tasks."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.trie = vocabulary, vocabulary.trie()
        spelled = [x.replace(MARK, " ").encode() for x in vocabulary.surface]
        for byte, piece in enumerate(vocabulary.byte_ids):
            spelled[piece] = bytes([byte])
        self.spelled = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.spelled_at = np.concatenate([[0], np.cumsum([len(x) for x in spelled])]).astype(np.int64)

    def segment(self, chars: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all pre-tokens in a row, and their n + 1 offsets."""
        v = self.vocabulary
        codes = v.codes[chars].astype(np.int32)
        end = np.repeat(spans[1:], np.diff(spans))
        longest = int(min(v.longest, np.diff(spans).max(initial=1)))
        matches = np.full((longest, len(chars)), -1, dtype=np.int32)
        at, state = np.arange(len(chars)), np.zeros(len(chars), dtype=np.int32)
        for length in range(longest):
            state = self.trie.step(state, codes[at + length])
            matches[length, at[state >= 0]] = self.trie.value[state[state >= 0]]
            go_on = (state >= 0) & (at + length + 1 < end[at])
            at, state = at[go_on], state[go_on]
        length, place = np.nonzero(matches >= 0)
        whole, spans = spans, free_boundaries(len(chars), place, place + length + 1)
        # One cell for each character boundary: a part of n characters has n + 1.
        by_length = np.argsort(-np.diff(spans), kind="stable")
        lengths = np.diff(spans)[by_length]
        cell = spans[:-1] + np.arange(len(spans) - 1)
        best = np.full(len(chars) + len(spans) - 1, -np.inf)
        best[cell] = 0.0
        piece, back = np.zeros(len(best), dtype=np.int64), np.ones(len(best), dtype=np.int64)
        for step in range(int(lengths.max(initial=0))):
            now = by_length[:np.searchsorted(-lengths, -step, side="left")]
            place, here = spans[now] + step, cell[now] + step
            for length in range(1, longest + 1):
                found = matches[length - 1, place]
                has = found >= 0
                if length == 1:
                    found = np.where(has, found, -1 - chars[place].astype(np.int64))
                    score = best[here] + np.where(has, v.scores[found * has], v.unknown_score)
                    to = here + 1
                else:
                    found, to = found[has], here[has] + length
                    score = best[here[has]] + v.scores[found]
                better = score > best[to]
                to = to[better]
                best[to], piece[to], back[to] = score[better], found[better], length
        # Walk back from the ends of all parts together.
        at, steps, which = cell + np.diff(spans), [], np.arange(len(cell))
        while len(which):
            steps.append((which, piece[at]))
            at = at - back[at]
            go_on = at > cell[which]
            at, which = at[go_on], which[go_on]
        owner, ids = (np.concatenate(x[::-1]) for x in zip(*steps)) if steps else (np.zeros(0, np.int64),) * 2
        order = np.argsort(owner, kind="stable")
        owner, ids = owner[order], ids[order]
        if (ids < 0).any():
            wide = np.where(ids < 0, utf8_lengths(np.where(ids < 0, -1 - ids, 0)), 1)
            as_bytes = "".join(map(chr, (-1 - ids[ids < 0]).tolist())).encode("utf-8", "surrogatepass")
            owner, ids = np.repeat(owner, wide), np.repeat(ids, wide)
            ids[ids < 0] = v.byte_ids[np.frombuffer(as_bytes, dtype=np.uint8)]
        return ids.astype(np.int32), np.searchsorted(owner, np.searchsorted(spans, whole))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chars, spans, which, first = distinct_pretokens(*code_points(texts))
        if not len(chars):
            return pa.array([None if x is None else [] for x in texts.to_pylist()], type=pa.list_(pa.int32()))
        ids, at = self.segment(chars, spans)
        offsets, source = ragged(at[which], np.diff(at)[which])
        return pa.ListArray.from_arrays(pa.array(offsets[first].astype(np.int32)), pa.array(ids[source]),
                                        mask=texts.is_null() if texts.null_count else None)

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        filled = encoded.fill_null([]) if encoded.null_count else encoded
        ids = filled.flatten().to_numpy()
        counts = np.concatenate([[0], np.cumsum(filled.value_lengths().to_numpy())]).astype(np.int64)
        offsets, source = ragged(self.spelled_at[ids], np.diff(self.spelled_at)[ids])
        data, bounds = self.spelled[source].tobytes(), offsets[counts]
        texts = [data[a + 1 if data[a:a + 1] == b" " else a:b].decode("utf-8", "replace")
                 for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return pa.array([t if ok else None for t, ok in zip(texts, encoded.is_valid().to_pylist())], type=pa.string())


def encode_texts(documents: DataFrame, codec: Codec) -> DataFrame:
    """doc_id and piece_ids of every row's whole text; null stays null, an empty text has no pieces."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), codec.encode(batch.column("text"))],
                                             names=["doc_id", "piece_ids"])

    return documents.selectExpr("cast(doc_id AS long) doc_id", "text").mapInArrow(encode, _ENCODED)


def decode_pieces(encoded: DataFrame, codec: Codec) -> DataFrame:
    """doc_id and text from doc_id and piece_ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), codec.decode(part.column("piece_ids"))],
                                                 names=["doc_id", "text"])

    return encoded.selectExpr("cast(doc_id AS long) doc_id", "piece_ids").mapInArrow(decode, "doc_id long, text string")


_CHECKED = pa.schema([("doc_id", pa.int64()), ("piece_ids", pa.list_(pa.int32())), ("n_pieces", pa.int64()),
                      ("round_trip", pa.bool_())])


def encode_checked(documents: DataFrame, codec: Codec) -> DataFrame:
    """doc_id, piece_ids, n_pieces, and round_trip: whether decoding the pieces gives the text back."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, ids = batch.column("text"), codec.encode(batch.column("text"))
            same = [a == b for a, b in zip(texts.to_pylist(), codec.decode(ids).to_pylist())]
            yield record_batch(_CHECKED, doc_id=batch.column("doc_id"), piece_ids=ids, round_trip=same,
                               n_pieces=ids.value_lengths().fill_null(0).cast(pa.int64()))

    return documents.selectExpr("cast(doc_id AS long) doc_id", "text").mapInArrow(
        check, f"{_ENCODED}, n_pieces long, round_trip boolean")


def default_codec(model: str | None = None) -> Codec:
    """The codec of ``model``, by default piece_bpe_32k.model in the folder named by TOKENIZER_DIR."""
    return Codec(Vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def run_encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, each decoded again as a check."""
    return encode_checked(read_table(spark, folder, "documents"), default_codec())
