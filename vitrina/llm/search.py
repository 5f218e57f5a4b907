"""Exact search for the vectors with the largest inner product.

Vectors are laid out in blocks of an ordered index; every block keeps the
largest and smallest value of each component. A query visits blocks in order of
the best score its components allow there, scores a block's rows at once, and
stops when no remaining block can reach its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.tables import read_table

BLOCK_ROWS = 512
SHARD_ROWS = 16_384
QUERIES_PER_GROUP = 2_048
_LONG = 2**63 - 1
_FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Whole numbers floor(1024 x) as doubles; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(1024.0 * vectors.flatten().to_numpy().astype(np.float64))
    return out


def inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; beyond the range of a long they stay at its ends."""
    if np.abs(rows).max(initial=0) * np.abs(query).sum() < 2**53:
        return (rows @ query).astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([max(-_LONG - 1, min(_LONG, sum(int(a) * b for a, b in zip(row, whole)))) for row in rows],
                    dtype=np.int64)


def best_in_blocks(ids: np.ndarray, rows: np.ndarray, query_id: int, query: np.ndarray, k: int,
                   high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) among ``rows``, without the query's own row."""
    bounds = np.where(query > 0, high * query, low * query).sum(axis=1)
    top, top_ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for block in np.argsort(-bounds, kind="stable"):
        # A little slack covers rounding of bounds beyond 2 ** 53.
        if len(top) == k and bounds[block] + abs(bounds[block]) * 1e-12 < top[-1]:
            break
        part = slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
        scores = inner_products(rows[part], query)
        keep = ids[part] != query_id
        if len(top) == k:
            keep &= scores >= top[-1]
        top, top_ids = np.append(top, scores[keep]), np.append(top_ids, ids[part][keep])
        order = np.lexsort((top_ids, ~top))[:k]
        top, top_ids = top[order], top_ids[order]
    return top, top_ids


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best vectors for every query.

    Both tables have vec_id and embedding. Scores are inner products of the
    components floor(1024 x); ties go to the smaller vec_id. Vectors that are null
    or hold a null or non-finite component take no part; shorter vectors count as
    ending in zeros. Fewer than ``k`` candidates give fewer rows. Every group of
    queries meets every shard of vectors in a task of its own, so a task's memory
    does not depend on the size of either table.
    """
    sound = F.expr("embedding IS NOT NULL AND vec_id IS NOT NULL AND forall(embedding, "
                   "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = vectors.where(sound).select("vec_id", "embedding")
    asked = queries.where(sound).select("vec_id", "embedding")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    groups = max(1, -(-asked.count() // QUERIES_PER_GROUP))
    leading = F.expr("array_position(transform(embedding, x -> abs(x)), array_max(transform(embedding, x -> abs(x))))")
    sign = F.signum(F.try_element_at("embedding", leading.cast("int")))
    placed = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
              .withColumn("lead", F.when(leading > 0, leading * sign))
              .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    sent = (asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(shard: pa.Table, group: pa.Table) -> pa.Table:
        found = []
        if shard.num_rows and group.num_rows:
            shard = shard.sort_by([("lead", "ascending"), ("vec_id", "ascending")])
            width = max(int(x.value_lengths().to_numpy(zero_copy_only=False).max())
                        for t in (shard, group) for x in t["embedding"].chunks if len(x))
            ids, matrix = shard["vec_id"].to_numpy(), _matrix(shard["embedding"], width)
            starts = np.arange(0, len(matrix), BLOCK_ROWS)
            high, low = np.maximum.reduceat(matrix, starts), np.minimum.reduceat(matrix, starts)
            for query_id, query in zip(group["vec_id"].to_pylist(), _matrix(group["embedding"], width)):
                found.append((query_id, *best_in_blocks(ids, matrix, query_id, query, k, high, low)))
        return pa.table({
            "query_id": np.repeat(np.array([x[0] for x in found], dtype=np.int64), [len(x[1]) for x in found]),
            "vec_id": np.concatenate([x[2] for x in found]) if found else np.zeros(0, np.int64),
            "score": np.concatenate([x[1] for x in found]) if found else np.zeros(0, np.int64)})

    best = placed.groupBy("shard", "group").cogroup(sent.groupBy("shard", "group")).applyInArrow(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
