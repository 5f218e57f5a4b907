"""Shards of nearly equal size from sampled splitters.

Records are put in order of (text hash, id), so equal texts lie side by side.
A size-weighted sample of these keys gives quantile boundaries; the records are
range-partitioned by them, every range is measured, and ranges that turn out
overfull are divided again by a denser sample of their own keys. The measured
totals then place every record on one running sum of bytes, which the shards
cut at equal distances.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.tables import read_table, stored

RECORD_OVERHEAD = 16
SAMPLES_PER_RANGE = 24
RECORDS_PER_RANGE = 200_000


def _sort_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pairs of signed longs as 16-byte strings that sort like the pairs."""
    pairs = np.stack([first, second], axis=1).astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(pairs.astype(">u8")).view("S16").ravel()


def range_of(boundaries: np.ndarray, first: Column | str = "key", second: Column | str = "tie") -> Column:
    """Column with the number of boundaries that are not above (first, second)."""
    @F.pandas_udf("int")
    def find(a: pd.Series, b: pd.Series) -> pd.Series:
        keys = _sort_keys(a.to_numpy(np.int64), b.to_numpy(np.int64))
        return pd.Series(np.searchsorted(boundaries, keys, side="right").astype(np.int32))

    return find(first, second)


def _draw(records: DataFrame, wanted: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """About ``wanted`` keys, each taken with a chance in proportion to its weight,
    with the weight that each stands for. The draw depends on the keys alone."""
    rate = wanted / max(total, 1)
    chance = F.least(F.lit(1.0), F.col("weight") * F.lit(rate))
    ticket = F.pmod(F.xxhash64("tie", "key", F.lit(7)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rows = (records.where(ticket < chance)
            .select("key", "tie", F.greatest(F.col("weight").cast("double"), F.lit(1 / rate)).alias("w")).toPandas())
    keys = _sort_keys(rows["key"].to_numpy(np.int64), rows["tie"].to_numpy(np.int64))
    order = np.argsort(keys, kind="stable")
    return keys[order], rows["w"].to_numpy()[order]


def _quantiles(keys: np.ndarray, weights: np.ndarray, parts: int) -> np.ndarray:
    if not len(keys) or parts < 2:
        return keys[:0]
    reached = np.cumsum(weights)
    at = np.searchsorted(reached, reached[-1] * np.arange(1, parts) / parts)
    return np.unique(keys[np.minimum(at, len(keys) - 1)])


def balanced_ranges(records: DataFrame, parts: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Boundaries that cut ``records`` (key, tie, weight: longs, never null) into
    about ``parts`` ranges of similar weight, and each range's weight and rows.

    The sample holds ``SAMPLES_PER_RANGE`` keys a range. Ranges of more than twice
    the mean weight or rows are divided again, as long as their keys differ.
    """
    whole = records.agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("w"), F.count("*").alias("n")).first()
    boundaries = _quantiles(*_draw(records, parts * SAMPLES_PER_RANGE, whole.w), parts)
    while True:
        ranges = (records.groupBy(range_of(boundaries).alias("range"))
                  .agg(F.sum("weight").alias("weight"), F.count("*").alias("rows")).toPandas().sort_values("range"))
        share = np.maximum(ranges["weight"] * parts / max(whole.w, 1), ranges["rows"] * parts / max(whole.n, 1))
        overfull = ranges[(share > 2) & (ranges["rows"] > 1)]
        if overfull.empty:
            return boundaries, ranges
        inside = records.where(range_of(boundaries).isin(overfull["range"].tolist()))
        keys, weights = _draw(inside, 2 * SAMPLES_PER_RANGE * int(np.ceil(share[overfull.index].sum())),
                              int(overfull["weight"].sum()))
        found = np.searchsorted(boundaries, keys, side="right")
        more = [_quantiles(keys[found == r], weights[found == r], int(np.ceil(share[i])) + 1)
                for i, r in overfull["range"].items()]
        grown = np.union1d(boundaries, np.concatenate(more))
        if len(grown) == len(boundaries):
            return boundaries, ranges
        boundaries = grown


def shard_by_size(records: DataFrame, shards: int) -> DataFrame:
    """``records`` (key, tie, weight: longs) with ``shard`` and ``slot``.

    Shard totals of ``weight`` differ from an equal share by no more than the
    largest record. Slots count from 0 in key order in each shard. Repeated rows
    are placed one by one. An empty table gives an empty result.
    """
    spark = records.sparkSession
    rows = records.count()
    parts = max(4 * shards, -(-rows // RECORDS_PER_RANGE))
    boundaries, ranges = balanced_ranges(records, parts)
    total = int(ranges["weight"].sum())
    before = spark.createDataFrame(
        [(int(r), int(w), int(n)) for r, w, n in zip(
            ranges["range"], ranges["weight"].cumsum() - ranges["weight"], ranges["rows"].cumsum() - ranges["rows"])],
        "range int, weight_before long, rows_before long")
    in_range = Window.partitionBy("range").orderBy("key", "tie")
    running = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = 2 * (F.col("weight_before") + F.sum("weight").over(running)) - F.col("weight")
    placed = stored(
        records.withColumn("range", range_of(boundaries)).join(F.broadcast(before), "range")
        .withColumn("shard", F.floor(middle / F.lit(2 * max(total, 1)) * shards).cast("int"))
        .withColumn("shard", F.least(F.col("shard"), F.lit(shards - 1)))
        .withColumn("place", F.col("rows_before") + F.row_number().over(in_range))
        .drop("range", "weight_before", "rows_before"), "sharding")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(first), "shard")
            .withColumn("slot", F.col("place") - F.col("first")).drop("place", "first"))


def write_shards(documents: DataFrame, placement: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``documents`` as Parquet below ``path``/shard=N, in slot order.

    ``placement`` has doc_id, shard and slot."""
    block = F.floor(F.col("slot") / rows_per_file)
    (documents.join(placement.select("doc_id", "shard", "slot"), "doc_id")
     .repartition("shard", block).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def run_size_balanced_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Place every document in one of ``shards`` shards of nearly equal size.

    A document's size is its UTF-8 length plus a fixed overhead; a null text has
    length 0 and checksum 0. Columns besides doc_id and text play no part.
    Equal texts get neighbouring slots.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = stored(read_table(spark, folder, "documents").select(
        "doc_id", F.xxhash64(text).alias("key"), F.coalesce("doc_id", F.lit(0)).alias("tie"),
        (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("long").alias("weight"),
        F.crc32(text.cast("binary")).alias("text_crc32")), "sharding")
    return shard_by_size(records, shards).select(
        "doc_id", F.col("weight").alias("size"), "text_crc32", F.lit("bytes").alias("law"),
        "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
