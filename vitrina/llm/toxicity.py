"""Toxicity scores from a bag of subword embeddings.

A passage is the average of the embeddings of its words and their character
n-grams, followed by a linear softmax over the two classes; embeddings and
softmax are trained together. A misspelt word that was never seen still shares
most of its n-grams with words that were. A document is as toxic as its most
toxic passage, so that its length doesn't hide a few words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.tables import read_table, record_batch
from vitrina.llm.words import byte_values, span_hashes, text_bytes, text_slices, word_spans

BUCKETS = 1 << 18
SIZES = (4, 5, 6)
DIMENSIONS = 8
PASSAGE_WORDS = 60
LEAST_SUBWORDS = 400
TEXTS_AT_ONCE = 32
_SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


def subwords(texts: pa.Array, passage_words: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and n-grams, passage by passage.

    Returns the buckets, the n + 1 offsets of the passages, and the index of each
    text's first passage. A text is cut into even passages of about
    ``passage_words`` words, by default into one. N-grams lie within one word,
    which counts with the white space on its sides.
    """
    raw, offsets = text_bytes(texts)
    # A space on both sides of every text.
    padded = np.full(len(raw) + len(offsets), 0x20, dtype=np.uint8)
    padded[np.arange(len(raw)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + 1] = raw
    offsets = offsets + np.arange(len(offsets))
    start, end, first = word_spans(padded, offsets)
    words = np.diff(first)
    passages = np.maximum(np.rint(words / passage_words), 1).astype(np.int64) if passage_words else np.ones_like(words)
    first_passage = np.concatenate([[0], np.cumsum(passages)])
    text_of = np.repeat(np.arange(len(words)), words)
    passage_of = first_passage[text_of] + (np.arange(len(start)) - first[text_of]) * passages[text_of] // words[text_of]
    begins, sizes, owners = [start - 1], [end - start + 2], [passage_of]
    for size in SIZES:
        many = np.maximum(end - start + 3 - size, 0)
        begins.append(np.repeat(start - 1 - (np.cumsum(many) - many), many) + np.arange(many.sum()))
        sizes.append(np.full(len(begins[-1]), size))
        owners.append(np.repeat(passage_of, many))
    begins, sizes, owners = map(np.concatenate, (begins, sizes, owners))
    hashes = span_hashes(byte_values(padded, spaces_alike=True), begins, begins + sizes)
    # Each bucket counts once in a passage, however often one word is repeated there.
    found = np.sort(owners * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
    found = found[np.diff(found, prepend=-1) != 0]
    return found % BUCKETS, np.searchsorted(found, np.arange(first_passage[-1] + 1) * BUCKETS), first_passage


@dataclass
class ToxicityModel:
    """The softmax's log odds: of each bucket's embedding, and of a text without any."""

    weights: np.ndarray
    bias: float

    def strongest(self, texts: pa.Array) -> np.ndarray:
        """The largest mean weight of a passage in each text. Where a passage is
        short, neutral words are thought to fill it up."""
        if not len(texts):
            return np.zeros(0)
        buckets, at, first = subwords(texts, PASSAGE_WORDS)
        total = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
        means = (total[at[1:]] - total[at[:-1]]) / np.maximum(np.diff(at), LEAST_SUBWORDS)
        return np.maximum.reduceat(means, first[:-1])

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.strongest(texts) + self.bias, -50, 50)))


def train(texts: pa.Array, toxic: np.ndarray, toxic_share: float, epochs: int = 8, rate: float = 0.1,
          seed: int = 1) -> ToxicityModel:
    """Fit the embeddings and the softmax by adaptive gradient steps, one document at a time.

    ``toxic_share``: share of class 1 where the model will be used; the sample
    given here may hold more of it.
    """
    documents = []
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        buckets, first, _ = subwords(texts[at:at + TEXTS_AT_ONCE])
        for a, b in zip(first[:-1], first[1:]):
            documents.append((buckets[a:b].astype(np.int32), np.float32(1 / max(b - a, LEAST_SUBWORDS))))
    random = np.random.default_rng(seed)
    order = random.permutation(len(documents))
    order = order[np.argsort(toxic[order], kind="stable")]  # a quarter of each class is held back
    held, fitted = order[::4], np.delete(order, np.arange(0, len(order), 4))
    # The rarer class is repeated until both weigh the same, or its words would hardly be learned.
    classes = [fitted[toxic[fitted] == c] for c in (0, 1)]
    evened = np.concatenate([np.resize(c, max(map(len, classes))) if len(c) else c for c in classes])
    # Every subword of the fitted documents counts, however few hold it; _settle takes the noise off.
    known = np.zeros(BUCKETS, dtype=bool)
    for i in fitted:
        known[documents[i][0]] = True
    embeddings = random.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32) * known[:, None]
    softmax = random.normal(0, 10, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    seen, seen_softmax, seen_bias = np.full_like(embeddings, 1e-6), np.full_like(softmax, 1e-3), np.full_like(bias, 1e-3)
    for _ in range(epochs):
        for i in random.permutation(evened):
            ids, share = documents[i]
            rows = embeddings[ids]
            mean = share * rows.sum(axis=0)
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[int(toxic[i])] -= 1
            slope = share * (softmax @ error)
            seen[ids] += slope * slope
            embeddings[ids] = rows - rate * slope / np.sqrt(seen[ids])
            slope = np.outer(mean, error)
            seen_softmax += slope * slope
            softmax -= rate * slope / np.sqrt(seen_softmax)
            seen_bias += error * error
            bias -= rate * error / np.sqrt(seen_bias)
    return _settle(embeddings @ (softmax[:, 1] - softmax[:, 0]), texts.take(pa.array(held)),
                   np.asarray(toxic)[held].astype(float), toxic_share)


def _settle(weights: np.ndarray, texts: pa.Array, toxic: np.ndarray, toxic_share: float) -> ToxicityModel:
    """Take the noise off the softmax's weights and set its slope and bias.

    Held-back documents say how far weights are shrunk towards zero; they count
    as if ``toxic_share`` of them were toxic.
    """
    share = np.clip(toxic_share, 1e-3, 1 - 1e-3)
    counted = np.where(toxic > 0, share / max(toxic.sum(), 1), (1 - share) / max((1 - toxic).sum(), 1))
    spread, best = float(weights[weights != 0].std()) if weights.any() else 1.0, None
    for shrink in (0, 0.5, 1, 1.5, 2, 3, 4, 6):
        less = np.sign(weights) * np.maximum(np.abs(weights) - shrink * spread, 0)
        means = np.concatenate([np.zeros(0), *(ToxicityModel(less, 0.0).strongest(texts[at:at + TEXTS_AT_ONCE])
                                              for at in range(0, len(texts), TEXTS_AT_ONCE))])
        unit = max(np.abs(means).max(initial=0), 1e-9)
        x = np.stack([means / unit, np.ones(len(means))], axis=1)
        line, ridge = np.zeros(2), np.diag([1e-6, 1e-9])
        for _ in range(60):
            chance = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
            slope = x.T @ (counted * (chance - toxic)) + ridge @ line
            curve = (x * (counted * chance * (1 - chance) + 1e-7)[:, None]).T @ x + ridge
            step = np.linalg.solve(curve, slope)
            line -= step / max(1.0, np.abs(step).max() / 5)
        chance = np.clip(1 / (1 + np.exp(-np.clip(x @ line, -30, 30))), 1e-6, 1 - 1e-6)
        loss = -(counted * np.log(np.where(toxic > 0, chance, 1 - chance))).sum()
        if best is None or loss < best[0]:
            best = loss, less * line[0] / unit, line[1]
    return ToxicityModel(best[1].astype(np.float32), float(best[2]))


def fit(documents: DataFrame, labels: DataFrame, max_per_class: int = 1_500) -> ToxicityModel:
    """Train on at most ``max_per_class`` texts of each class of ``labels`` (doc_id, toxic).

    The choice follows a hash of doc_id and is made before the texts are looked up,
    so that it is small enough to broadcast and no text is shuffled. Rows without
    a label are passed over. If a class has no row at all, every text gets the
    other class's score.
    """
    labels = labels.select("doc_id", "toxic").where("toxic IN (0, 1)")
    shares = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    picked = [labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
              for c in (0, 1)]
    sample = (documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
              .select("text", "toxic").toArrow())
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy(),
                 shares.get(1, 0) / max(sum(shares.values()), 1))


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row's whole text; null counts as empty.

    Only doc_id and text are read, and nothing but the text counts.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield record_batch(_SCORES, doc_id=batch.column("doc_id"), score=model.score(batch.column("text")))

    return documents.selectExpr("cast(doc_id AS long) doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``documents``, all columns, without the rows whose text scores ``threshold`` or more."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield batch.filter(pa.array(model.score(batch.column("text")) < threshold))

    return documents.mapInArrow(keep, documents.schema)


def held_out() -> Column:
    """Whether a doc_id is of the fifth whose labels are kept back to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; held_out tells rows whose labels were not learned from."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return score_documents(documents, fit(documents, labels.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
