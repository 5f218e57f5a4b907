"""Scores of texts under a word n-gram model smoothed by deleted interpolation.

The probability of a word mixes its relative frequency after the word before it
with its overall frequency and an equal share for every word. How much the first
counts depends on how often the context was seen: contexts fall into buckets by
frequency, and each bucket's weight is learned by expectation-maximisation on
counts from which a held-back part of the corpus was deleted.

Documents are dealt into splits. Every split asks for the counts of its distinct
words and word pairs at once; each range of their hashes has one owner, which
adds the counts of all splits and answers each. So one row stands for thousands
of counts, and a word that is everywhere costs an owner one entry per split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.tables import read_table, record_batch, stored
from vitrina.llm.words import mix, text_slices, word_hashes

SPLIT_BYTES = 16 << 20
HELD_BACK = 8
BINS_PER_OCTAVE = 16
_END = np.uint64(0x2545F4914F6CDD1D)
_PACKED = pa.schema([("split", pa.int32()), ("documents", pa.binary())])
_ASKED = pa.schema([("split", pa.int32()), ("owner", pa.int32()), ("order", pa.int32()),
                    ("keys", pa.binary()), ("counts", pa.binary())])
_ANSWER = pa.schema([("split", pa.int32()), ("owner", pa.int32()), ("order", pa.int32()),
                     ("counts", pa.binary()), ("kept", pa.binary())])
_BINS = pa.schema([("bucket", pa.int32()), ("bin", pa.int32()), ("tokens", pa.int64())])
_SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("base_score", pa.float64()), ("score", pa.float64())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.float64(): "double"}
    return ", ".join(f"`{f.name}` {names[f.type]}" for f in schema)


def _pack_numbers(values: np.ndarray) -> bytes:
    return pa.compress(values.astype(np.int64).tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def _unpack_numbers(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * 8, codec="zstd", asbytes=True) if n else b"", dtype=np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of one split together in compressed form, to shuffle fewer bytes and rows."""
    for batch in text_slices(batches, "text", 1 << 24):
        split = batch.column("split").to_numpy()
        order = np.argsort(split, kind="stable")
        numbers, first = np.unique(split[order], return_index=True)
        packed = []
        for rows in np.split(order, first[1:]):
            sink = pa.BufferOutputStream()
            part = batch.select(["doc_id", "text", "learned"]).take(pa.array(rows))
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            packed.append(sink.getvalue().to_pybytes())
        yield record_batch(_PACKED, split=numbers, documents=packed)


@dataclass
class Split:
    """The tokens of a split's documents; each document ends in one end token."""

    ids: pa.Array
    tokens: np.ndarray
    first: np.ndarray
    learned: np.ndarray

    @classmethod
    def of(cls, packed: pa.Table) -> Split:
        ids, tokens, lengths, learned = [], [], [np.zeros(1, np.int64)], []
        for data in packed["documents"]:
            for batch in text_slices(pa.ipc.open_stream(data.as_buffer()), "text"):
                words, first = word_hashes(batch.column("text"))
                tokens.append(np.insert(words, first[1:], _END))
                lengths.append(np.diff(first) + 1)
                learned.append(np.repeat(batch.column("learned").to_numpy(zero_copy_only=False), lengths[-1]))
                ids += batch.column("doc_id").to_pylist()
        return cls(pa.array(ids, type=pa.int64()), np.concatenate(tokens), np.cumsum(np.concatenate(lengths)),
                   np.concatenate(learned))

    def grams(self, order: int) -> np.ndarray:
        """Words, or pairs with the token before; a text's first word follows an end."""
        if order == 1:
            return self.tokens
        return mix(np.concatenate([[_END], self.tokens[:-1]]) * np.uint64(3) + self.tokens)


def _owner(keys: np.ndarray, owners: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)


def _ask(owners: int):
    def ask(key: tuple, packed: pa.Table) -> pa.Table:
        split, rows = Split.of(packed), []
        for order in (1, 2):
            keys, which = np.unique(split.grams(order), return_inverse=True)
            counts = np.bincount(which, weights=split.learned, minlength=len(keys)).astype(np.int64)
            cuts = np.searchsorted(_owner(keys, owners), np.arange(owners + 1))
            rows += [(key[0].as_py(), owner, order, keys[a:b].tobytes(), _pack_numbers(counts[a:b]))
                     for owner, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pa.table([pa.array(c, type=f.type) for c, f in zip(zip(*rows), _ASKED)], schema=_ASKED)

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Total counts for each split's keys. ``kept`` leaves out the splits that are held back.

    The first row has no split; it tells how many words there are, how many were
    counted, and for the held-back words how often each was seen elsewhere.
    """
    keys = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in asked["keys"]]
    lengths, splits = [len(x) for x in keys], asked["split"].to_numpy()
    counts = np.concatenate([_unpack_numbers(x.as_py(), n) for x, n in zip(asked["counts"], lengths)])
    held = np.repeat(splits % HELD_BACK == 0, lengths)
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(which, weights=counts, minlength=len(distinct)).astype(np.int64)
    kept = np.bincount(which, weights=counts * ~held, minlength=len(distinct)).astype(np.int64)
    owner, order = asked["owner"][0].as_py(), asked["order"][0].as_py()
    rows, at = [], 0
    if order == 1:
        bins, where = np.unique(_bins(kept.astype(float)), return_inverse=True)
        away = np.bincount(where, weights=total - kept).astype(np.int64)
        rows.append((-1, owner, order, np.array([(total > 0).sum(), total.sum(), kept.sum()]).tobytes(),
                     np.stack([bins, away]).tobytes()))
    for split, n in zip(splits.tolist(), lengths):
        mine = which[at:at + n]
        rows.append((split, owner, order, _pack_numbers(total[mine]),
                     _pack_numbers(kept[mine]) if split % HELD_BACK == 0 else None))
        at += n
    return pa.table([pa.array(c, type=f.type) for c, f in zip(zip(*rows), _ANSWER)], schema=_ANSWER)


def _bins(ratio: np.ndarray) -> np.ndarray:
    """Fine steps of the logarithm; the lowest stands for 0."""
    with np.errstate(divide="ignore"):
        return np.where(ratio > 0, np.rint(np.log2(ratio) * BINS_PER_OCTAVE), -(1 << 20)).astype(np.int64)


def _ratio(bins: np.ndarray) -> np.ndarray:
    return np.where(bins == -(1 << 20), 0.0, np.exp2(np.maximum(bins, -(1 << 14)) / BINS_PER_OCTAVE))


def learn_weight(ratio: np.ndarray, tokens: np.ndarray, rounds: int = 200) -> float:
    """The weight w that makes tokens likeliest under w * ratio + (1 - w), by expectation-maximisation.

    One more token on each side keeps the weight off 0 and 1."""
    weight = 0.5
    for _ in range(rounds):
        mine = weight * ratio / (weight * ratio + 1 - weight)
        weight = ((tokens * mine).sum() + 1) / (tokens.sum() + 2)
    return float(weight)


@dataclass
class Interpolation:
    """Corpus totals and the weights of the mixture."""

    words: int
    tokens: int
    word_weight: float
    pair_weights: np.ndarray

    def word_chance(self, counts: np.ndarray, tokens: int) -> np.ndarray:
        return self.word_weight * counts / max(tokens, 1) + (1 - self.word_weight * (tokens > 0)) / (self.words + 1)


def _counts(split: Split, answers: pa.Table, column: str) -> list[np.ndarray]:
    """For every token: how often it, its context, and the two in a row were counted."""
    answers = answers.sort_by([("order", "ascending"), ("owner", "ascending")])
    orders, found = answers["order"].to_numpy(), []
    for order in (1, 2):
        keys, which = np.unique(split.grams(order), return_inverse=True)
        sizes = np.bincount(_owner(keys, answers["owners"][0].as_py()))
        parts = [x.as_py() for x, o in zip(answers[column], orders) if o == order]
        found.append(np.concatenate([_unpack_numbers(x, int(n)) for x, n in zip(parts, sizes[sizes > 0])])[which])
        if order == 1:
            end = found[0][split.first[1] - 1]
            found.append(np.concatenate([[end], found[0][:-1]]))
    return found


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(context, 1)).astype(np.int64)


def _held_back(model: Interpolation, kept_tokens: int):
    """How the held-back documents' words compare with what the other documents tell of them."""
    def compare(packed: pa.Table, answers: pa.Table) -> pa.Table:
        if not packed.num_rows:
            return _BINS.empty_table()
        split = Split.of(packed)
        word, context, pair = _counts(split, answers, "kept")
        use = split.learned & (context > 0)
        word, context, pair = word[use], context[use], pair[use]
        ratio = pair / np.maximum(context, 1) / model.word_chance(word, kept_tokens)
        cells, tokens = np.unique(np.stack([_bucket(context), _bins(ratio)]), axis=1, return_counts=True)
        return pa.table([pa.array(cells[0].astype(np.int32)), pa.array(cells[1].astype(np.int32)),
                         pa.array(tokens)], schema=_BINS)

    return compare


def _score(model: Interpolation):
    def score(packed: pa.Table, answers: pa.Table) -> pa.Table:
        if not packed.num_rows:
            return _SCORES.empty_table()
        split = Split.of(packed)
        word, context, pair = _counts(split, answers, "counts")
        base = np.log10((word + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
        weight = np.where(context > 0, model.pair_weights[_bucket(context)], 0.0)
        chance = weight * pair / np.maximum(context, 1) + (1 - weight) * model.word_chance(word, model.tokens)
        starts = split.first[:-1]
        return pa.table([split.ids, pa.array(np.diff(split.first)), pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)),
                         pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(chance), starts))],
                        schema=_SCORES)

    return score


def score_texts(documents: DataFrame, learned: Column) -> tuple[DataFrame, Interpolation]:
    """doc_id, n_tokens, n_known, base_score and score for every row, and the model.

    Learns from the rows where ``learned`` is true; null counts as false. Words
    are lower-cased (A-Z) and every text ends in an end token, which is all that
    a null or empty text has. ``base_score`` is the log10 probability under single
    words with 0.5 added to each count, ``score`` that of the mixture. Columns
    besides doc_id, text and those in ``learned`` play no part.
    """
    text = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.coalesce(learned, F.lit(False)).alias("learned"))
    size = text.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    splits = max(1, -(-size // SPLIT_BYTES))
    # A split in eight is held back, so there are no fewer than two eights' worth.
    splits = max(splits, 2 * HELD_BACK)
    packed = (text.withColumn("split", F.pmod(F.xxhash64("doc_id"), F.lit(splits)).cast("int"))
              .mapInArrow(_pack, _ddl(_PACKED)))
    answers = stored(packed.groupBy("split").applyInArrow(_ask(splits), _ddl(_ASKED))
                     .groupBy("order", "owner").applyInArrow(_answer, _ddl(_ANSWER)), "language_model")
    totals, bins = np.zeros(3, np.int64), []
    for row in answers.where("split < 0").toLocalIterator():
        totals += np.frombuffer(row.counts, dtype=np.int64)
        bins.append(np.frombuffer(row.kept, dtype=np.int64).reshape(2, -1))
    words, tokens, kept_tokens = totals.tolist()
    model = Interpolation(words, tokens, 0.0, np.zeros(64))
    if kept_tokens:
        seen, away = np.concatenate(bins, axis=1)
        model.word_weight = learn_weight(_ratio(seen) * (words + 1) / kept_tokens, away)
    replies = answers.where("split >= 0").withColumn("owners", F.lit(splits))
    held = F.col("split") % HELD_BACK == 0
    cells = (packed.where(held).groupBy("split").cogroup(replies.where(held).drop("counts").groupBy("split"))
             .applyInArrow(_held_back(model, kept_tokens), _ddl(_BINS))
             .groupBy("bucket", "bin").agg(F.sum("tokens").alias("tokens")).toPandas())
    for bucket, part in cells.groupby("bucket"):
        model.pair_weights[bucket] = learn_weight(_ratio(part["bin"].to_numpy()), part["tokens"].to_numpy())
    # Contexts seen more often than any held-back one take the last weight learned.
    model.pair_weights[cells["bucket"].max() + 1 if len(cells) else 0:] = model.pair_weights[cells["bucket"].max()] if len(cells) else 0
    return (packed.groupBy("split").cogroup(replies.drop("kept").groupBy("split"))
            .applyInArrow(_score(model), _ddl(_SCORES))), model


def run_score_language(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of four fifths of the documents.

    held_out tells the documents that the model did not learn from."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scored, model = score_texts(read_table(spark, folder, "documents"), part != 1)
    return scored.select("doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
