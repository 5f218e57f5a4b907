"""Hard negatives: rows of another label that score a little below a positive.

An anchor's positives are its best-scoring rows of its own label. The negatives
wanted for each are the best ones of another label within a band below the
positive's score. Groups of anchors meet blocks of rows twice: first for the
positives, then for the few negatives of each block that any positive may want.
What is left is sorted by anchor and falling score, and one pass over it opens a
window at each positive and hands out negatives until the window has its fill.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.search import inner_products
from vitrina.llm.tables import record_batch, stored

BLOCK_ROWS = 16_384
ANCHORS_PER_GROUP = 2_048
_SCORED = pa.schema([("anchor_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
_MINED = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()),
                    ("negative_id", pa.int64()), ("positive_score", pa.int64()), ("negative_score", pa.int64())])


def _matrix(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Whole numbers floor(scale * x) as doubles; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64))
    return out


def _band(positive: int, low: int, high: int) -> tuple[int, int]:
    """Smallest and largest whole score from ``low`` to ``high`` percent of ``positive``."""
    return -(-low * positive // 100), high * positive // 100


def _best_in_block(scores: np.ndarray, fits: np.ndarray, number: int) -> np.ndarray:
    """Places of the ``number`` highest scores among those that fit, ties by place."""
    at = np.flatnonzero(fits)
    if len(at) > number:
        least = np.partition(scores[at], len(at) - number)[len(at) - number]
        above, equal = at[scores[at] > least], at[scores[at] == least]
        at = np.append(above, equal[:number - len(above)])
    return at


def _meet(rows: DataFrame, anchors: DataFrame, scale: int, choose: Callable[..., np.ndarray]) -> DataFrame:
    """anchor_id, vec_id and score of the rows that ``choose`` picks in each block for each anchor.

    ``choose`` gets the scores and labels of a block's rows in order of vec_id,
    and the anchor's row. Every group of anchors meets every block in a task of
    its own, so a task's memory does not depend on the size of either table.
    """
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    groups = max(1, -(-anchors.count() // ANCHORS_PER_GROUP))
    spread = (rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
              .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    # Both tables may come from one; the aliases keep their columns apart.
    asked = (anchors.select(*[F.col(c).alias(c) for c in anchors.columns])
             .withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def score(block: pa.Table, group: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if block.num_rows and group.num_rows:
            block = block.sort_by("vec_id")
            width = max(int(x.value_lengths().to_numpy(zero_copy_only=False).max())
                        for t in (block, group) for x in t["embedding"].chunks if len(x))
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            matrix = _matrix(block["embedding"], width, scale)
            for anchor, query in zip(group.drop_columns(["embedding"]).to_pylist(),
                                     _matrix(group["embedding"], width, scale)):
                scores = inner_products(matrix, query)
                at = choose(scores, labels, ids, anchor)
                found.append((np.full(len(at), anchor["vec_id"]), ids[at], scores[at]))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=_SCORED)

    return (spread.groupBy("block", "group").cogroup(asked.groupBy("block", "group"))
            .applyInArrow(score, "anchor_id long, vec_id long, score long"))


def _hand_out(negatives: int, low: int, high: int):
    """One pass over (anchor_id, score, is_negative, vec_id), sorted by anchor and falling score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            out = []
            for anchor, score, is_negative, vec_id in zip(*(batch.column(c).to_pylist() for c in (
                    "anchor_id", "score", "is_negative", "vec_id"))):
                if anchor != current:
                    current, windows = anchor, []
                if not is_negative:
                    windows.append([vec_id, score, *_band(score, low, high), 0])
                    continue
                for window in windows:
                    if window[2] <= score <= window[3]:
                        window[4] += 1
                        out.append((anchor, window[0], window[4], vec_id, window[1], score))
                windows = [w for w in windows if w[4] < negatives and w[2] <= score]
            yield record_batch(_MINED, **dict(zip(_MINED.names, map(list, zip(*out)) if out else [[]] * len(_MINED))))

    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives``, the first ``negatives`` rows of another label in the band.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` chooses the anchors.
    Scores are inner products of the components floor(scale * x); higher ones come
    first, ties go to the smaller vec_id. The band reaches from ``low`` to ``high``
    percent of the positive's score. Rows without an id, label or vector, or with a
    null or non-finite component, take no part; of rows that share an id the first
    by label and vector counts. Shorter vectors count as ending in zeros. Anchors
    without positives, and positives without negatives, give no rows.
    """
    sound = F.expr("embedding IS NOT NULL AND vec_id IS NOT NULL AND label IS NOT NULL AND forall(embedding, "
                   "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = stored(vectors.where(sound).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                  .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
                  .select("vec_id", "row.*"), "negatives")
    anchors = rows.where(is_anchor)

    def best_of_label(scores, labels, ids, anchor) -> np.ndarray:
        return _best_in_block(scores, (labels == anchor["label"]) & (ids != anchor["vec_id"]), positives)

    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    chosen = stored(_meet(rows, anchors, scale, best_of_label).withColumn("place", F.row_number().over(best_first))
                    .where(F.col("place") <= positives).drop("place"), "negatives")

    def wanted_by_any(scores, labels, ids, anchor) -> np.ndarray:
        other, at = labels != anchor["label"], [np.zeros(0, np.int64)]
        for positive in set(anchor["scores"]):
            least, most = _band(positive, low, high)
            at.append(_best_in_block(scores, other & (scores >= least) & (scores <= most), negatives))
        return np.unique(np.concatenate(at))

    # At most ``positives`` scores an anchor.
    asking = anchors.join(chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("scores")), "vec_id")
    pairs = (_meet(rows, asking, scale, wanted_by_any).withColumn("is_negative", F.lit(True))
             .unionByName(chosen.withColumn("is_negative", F.lit(False))))
    return (pairs.repartition("anchor_id")
            .sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "vec_id")
            .mapInArrow(_hand_out(negatives, low, high), "anchor_id long, positive_id long, rank int, negative_id long, "
                                                         "positive_score long, negative_score long"))
