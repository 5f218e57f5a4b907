"""Periodic runs of words: stretches that repeat themselves at a fixed distance.

A run is a stretch of consecutive words with a smallest period q, at least two
periods long, that no neighbouring word extends. Periods of fewer than
``SCAN_BELOW`` words are found by comparing the words with themselves at each
lag. For longer ones the texts are sampled at several scales: of every window of
word n-grams the one with the smallest hash is kept. Two windows one period apart
in a run hold the same words, so they keep the same n-gram, and pairs of equal
kept n-grams at a distance of the scale's periods lead to every run. Each pair is
then extended in both directions as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.words import mix, span_hashes, text_bytes, text_slices, word_spans

SCAN_BELOW = 16
# Upper and lower case differ here, unlike in the hashes of the other operators.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUNS = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


class _Grams:
    """Hashes of all runs of 1, 2, 4, ... words, to compare stretches of any length."""

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self.levels = [words]
        # Places without a whole n-gram get values of their own.
        own = mix(np.arange(len(words), dtype=np.uint64) + np.uint64(0xD6E8FEB86659FD93))
        size = 1
        while 2 * size <= longest:
            last = self.levels[-1]
            longer = own + np.uint64(len(self.levels))
            longer[:-size] = mix(last[:-size] * np.uint64(0x9FB21C651E98DF25) ^ mix(last[size:]))
            longer[len(words) - 2 * size + 1:] = own[len(words) - 2 * size + 1:] + np.uint64(len(self.levels))
            self.levels.append(longer)
            size *= 2

    def agreement(self, at: np.ndarray, lag: np.ndarray, forwards: bool) -> np.ndarray:
        """How many words from ``at`` on (or before it) equal those ``lag`` words later."""
        n, length = len(self.levels[0]), np.zeros(len(at), dtype=np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            size, grams = 1 << level, self.levels[level]
            going = np.arange(len(at))
            while len(going):
                here = at[going] + length[going] if forwards else at[going] - length[going] - size
                inside = (here >= 0) & (here + lag[going] < n)
                going, here = going[inside], here[inside]
                going = going[grams[here] == grams[here + lag[going]]]
                length[going] += size
        return length


def _scan(words: np.ndarray, period: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of at least ``shortest`` words with ``period``."""
    same = np.zeros(max(len(words) - period, 0) + 2, dtype=np.int8)
    same[1:-1] = words[period:] == words[:-period] if len(words) > period else 0
    edges = np.flatnonzero(np.diff(same))
    start, end = edges[::2], edges[1::2] + period
    long_enough = end - start >= max(shortest, 2 * period)
    return start[long_enough], end[long_enough]


def _window_minima(grams: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the smallest value, leftmost if equal, of some ``width`` neighbours."""
    n = len(grams)
    bits = np.uint64(n.bit_length())
    padded = np.full(-(-n // width) * width, np.uint64(2**64 - 1))
    padded[:n] = (grams >> bits << bits) | np.arange(n, dtype=np.uint64)
    blocks = padded.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(to_come[:n - width + 1], so_far[width - 1:n])
    kept = np.zeros(n, dtype=bool)
    kept[(least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = True
    return np.flatnonzero(kept)


def _equal_pairs(places: np.ndarray, values: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places with equal values at a distance from ``scale`` to below twice that, as (place, distance).

    Where a value comes back at its usual short distance on both sides of a pair,
    the pair before it leads to the same run and is taken instead. So a long
    stretch with a short period adds few pairs.
    """
    order = np.lexsort((places, values))
    at, value = places[order], values[order]
    group = np.cumsum(np.append(0, value[1:] != value[:-1]))
    step = np.full(len(at), np.iinfo(np.int64).max)
    step[1:] = np.where(group[1:] == group[:-1], np.diff(at), step[1:])
    usual = np.minimum.reduceat(step, np.flatnonzero(np.append(True, np.diff(group) > 0)))[group]
    asked = np.flatnonzero((step != usual) | (step > scale // 4))
    span = int(at.max()) + 4 * scale
    key = group * span + at + 2 * scale
    found = []
    for low, high in ((scale, 2 * scale), (1 - 2 * scale, 1 - scale)):
        first, last = np.searchsorted(key, key[asked] + low), np.searchsorted(key, key[asked] + high)
        number = last - first
        one = np.repeat(asked, number)
        other = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + np.repeat(first, number)
        found.append((np.minimum(at[one], at[other]), np.abs(at[one] - at[other])))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def word_runs(words: np.ndarray, longest: int, shortest: int = 12) -> np.ndarray:
    """All runs of at least ``shortest`` words as rows (start, end, smallest period), in order.

    ``words`` are 64-bit hashes; texts are divided by values that occur once, and
    none has more than ``longest`` words.
    """
    found = [np.stack([*ends, np.full(len(ends[0]), period)], axis=1)
             for period in range(1, min(SCAN_BELOW, longest // 2 + 1)) for ends in [_scan(words, period, shortest)]]
    scale = SCAN_BELOW
    grams = _Grams(words, longest) if 2 * scale <= longest else None
    while 2 * scale <= longest:
        # A window spans less than one period of this scale.
        half = scale // 2
        values = grams.levels[half.bit_length() - 1]
        places = _window_minima(values, half)
        at, lag = _equal_pairs(places, values[places], scale)
        start = at - grams.agreement(at, lag, forwards=False)
        end = at + grams.agreement(at, lag, forwards=True) + lag
        whole = end - start >= np.maximum(2 * lag, shortest)
        found.append(np.stack([start[whole], end[whole], lag[whole]], axis=1))
        scale *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch that also has a multiple of its period is one run.
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: pa.Array, shortest: int) -> tuple[pa.Array, list[str]]:
    raw, offsets = text_bytes(texts)
    start, end, first = word_spans(raw, offsets)
    counts, n = np.diff(first), len(texts)
    # One value that occurs nowhere else ends each text.
    words = np.empty(len(start) + n, dtype=np.uint64)
    is_end = np.zeros(len(words), dtype=bool)
    is_end[first[1:] + np.arange(n)] = True
    words[~is_end] = span_hashes(_BYTE_VALUES[raw], start, end)
    words[is_end] = mix(np.arange(n, dtype=np.uint64) + np.uint64(0xA0761D6478BD642F))
    runs = word_runs(words, int(counts.max(initial=0)), shortest)

    begins = first[:-1] + np.arange(n)
    which = np.searchsorted(begins, runs[:, 0], side="right") - 1
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    collapsed = []
    for i in range(n):
        own = raw[offsets[i]:offsets[i + 1]].tobytes().split()
        mine = kept[begins[i]:begins[i] + len(own)]
        collapsed.append(b" ".join(own if mine.all() else compress(own, mine)).decode())
    listed = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - begins[which]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
        fields=list(_RUN))
    return pa.ListArray.from_arrays(np.searchsorted(which, np.arange(n + 1)).astype(np.int32), listed), collapsed


def periodic_runs(documents: DataFrame, shortest: int = 12) -> DataFrame:
    """doc_id, runs and collapsed for every row of ``documents`` (doc_id, text).

    ``runs`` holds (start, length, period) of every run of at least ``shortest``
    words, by start and period; words are runs of characters other than ASCII white
    space, compared exactly and numbered from 0. ``collapsed`` is the text without
    the words that a run repeats after its first period, joined by single spaces.
    Null and empty texts have no runs and an empty ``collapsed``. Repeated rows are
    handled one by one; other columns play no part. A text is held by one task,
    with about 8 bytes a word for each doubling of its length.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            runs, collapsed = _runs_of_texts(batch.column("text"), shortest)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), runs.cast(pa.list_(_RUN)), pa.array(collapsed, pa.string())],
                schema=_RUNS)

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: its longest run and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shorter period.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    length, period = F.col("_longest.length"), -F.col("_longest.period")
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        length.alias("length"), period.alias("period"), F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
