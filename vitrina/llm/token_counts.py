"""Token counts of whole texts without encoding them.

The distinct pre-tokens of a slice of documents go into a trie. Unigram forward
scores are computed once for each node, so that pre-tokens share the work of
their common prefixes, and the node where a pre-token ends stores its number of
tokens. A document's count is the sum over its pre-tokens. Pre-tokens are first cut
wherever no piece joins two characters, so that texts without spaces give short ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrina.llm.pieces import DoubleArray, Vocabulary, code_points, distinct_pretokens, free_boundaries, utf8_lengths
from vitrina.llm.tables import read_table, record_batch
from vitrina.llm.words import mix, span_hashes, text_slices

_COUNTS = pa.schema([("doc_id", pa.int64()), ("n_pretokens", pa.int64()), ("n_tokens", pa.int64())])


def pretoken_counts(vocabulary: Vocabulary, reversed_pieces: DoubleArray,
                    chars: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """The number of tokens in the best segmentation of each pre-token."""
    codes = vocabulary.codes[chars].astype(np.int32)
    places = np.arange(len(chars))
    begin = np.repeat(spans[:-1], np.diff(spans))
    joins, at, state = [], places, np.zeros(len(chars), dtype=np.int32)
    for length in range(1, vocabulary.longest + 1):
        state = reversed_pieces.step(state, codes[at - length + 1])
        joins.append(np.stack([at - length + 1, at + 1])[:, (state >= 0) & (reversed_pieces.value[state] >= 0)])
        go_on = (state >= 0) & (at - length >= begin[at])
        at, state = at[go_on], state[go_on]
    whole, spans = spans, free_boundaries(len(chars), *np.concatenate(joins, axis=1))
    begin = np.repeat(spans[:-1], np.diff(spans))
    # A node is a distinct prefix; places with equal prefixes share it.
    prefixes = span_hashes(mix(chars.astype(np.uint64) + np.uint64(1)) | np.uint64(1), begin, places + 1)
    _, first, node = np.unique(prefixes, return_index=True, return_inverse=True)
    depth = (first - begin[first]).astype(np.int64)
    best, count = np.full(len(first) + 1, -np.inf), np.zeros(len(first) + 1, dtype=np.int64)
    best[-1] = 0.0  # the root
    order = np.argsort(depth, kind="stable")
    levels = np.searchsorted(depth[order], np.arange(depth.max(initial=-1) + 2))
    for level in range(len(levels) - 1):
        here = order[levels[level]:levels[level + 1]]
        at, state = first[here], np.zeros(len(here), dtype=np.int32)
        single = np.zeros(len(here), dtype=bool)
        alive = np.arange(len(here))
        for length in range(1, min(vocabulary.longest, level + 1) + 1):
            state = reversed_pieces.step(state, codes[at[alive] - length + 1])
            alive, state = alive[state >= 0], state[state >= 0]
            if not len(alive):
                break
            piece = reversed_pieces.value[state]
            ends, piece = alive[piece >= 0], piece[piece >= 0]
            before = node[at[ends] - length] if length <= level else np.full(len(ends), -1)
            score = best[before] + vocabulary.scores[piece]
            better = score >= best[here[ends]]
            best[here[ends[better]]] = score[better]
            count[here[ends[better]]] = count[before[better]] + 1
            if length == 1:
                single[ends] = True
        spelled = np.flatnonzero(~single)
        before = node[at[spelled] - 1] if level else np.full(len(spelled), -1)
        score = best[before] + vocabulary.unknown_score
        better = score > best[here[spelled]]
        best[here[spelled[better]]] = score[better]
        count[here[spelled[better]]] = count[before[better]] + utf8_lengths(chars[at[spelled[better]]])
    return np.add.reduceat(count[node[spans[1:] - 1]], np.searchsorted(spans, whole[:-1]))


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, n_pretokens and n_tokens of every row's whole text.

    Characters outside the vocabulary count one token per UTF-8 byte. Null and
    empty texts have no tokens. Columns besides doc_id and text play no part.
    """
    reversed_pieces = vocabulary.trie(backwards=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            chars, spans, which, first = distinct_pretokens(*code_points(batch.column("text")))
            each = pretoken_counts(vocabulary, reversed_pieces, chars, spans) if len(chars) else np.zeros(0, np.int64)
            total = np.concatenate([[0], np.cumsum(each[which])])
            yield record_batch(_COUNTS, doc_id=batch.column("doc_id").cast(pa.int64()),
                               n_pretokens=np.diff(first), n_tokens=np.diff(total[first]))

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_pretokens long, n_tokens long")


def run_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Tokens of every document under a piece vocabulary, for sizing a training run.

    ``model`` defaults to piece_bpe_32k.model in the folder named by TOKENIZER_DIR.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), Vocabulary(model))
