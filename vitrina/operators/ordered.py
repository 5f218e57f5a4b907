"""Prefix computations over rows ordered by a key, optionally within groups.

"The greatest value among all earlier rows" is a window with an order; with
no partition key Spark runs it in a single task, and with a hot partition
key one task holds the whole hot group. Here the rows are cut into slices by
ranges of the order instead, so a large group is spread over many tasks: each
slice has a window of its own, and the maximum of the group's earlier slices
is carried in from a summary of one row per (group, slice).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"
# Slices are dealt to tasks by hash; several for each even out what a task gets.
SLICES_PER_TASK = 4


def epoch_micros(ts: str):
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` column, free of
    any session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(ts))


def _range_slices(df: DataFrame, key: str, n: int) -> DataFrame:
    """Add ``_part``: the number of the row's range of ``key``, of about ``n``; nulls come first."""
    bounds = df.approxQuantile(key, [i / n for i in range(1, n)], 1 / (4 * n))
    number = F.col(key).cast("double")
    ranges = Bucketizer(splits=[-math.inf, *sorted({0.0, *bounds}), math.inf], inputCol="_number", outputCol="_range",
                        handleInvalid="keep")
    return (ranges.transform(df.withColumn("_number", number))
            .withColumn("_part", F.when(F.isnull("_number"), -1).otherwise(F.col("_range").cast("int")))
            .drop("_number", "_range"))


def running_max_before(df: DataFrame, key: str | Sequence[str], value: str, out: str,
                       initial: int | None = None, partitions: int | None = None,
                       groups: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the greatest ``value`` (a long) over the rows of the same
    ``groups`` that come before this row in ``key`` order, and ``initial``
    (a value carried from before this data); NULL when there is none. The
    order given by ``key`` (one or more columns, the first of them a number)
    must be total within a group.

    Slices are ranges of the first key with about as many rows each. They follow from
    the key alone, so the rows are shuffled once and needn't be written down.
    """
    keys = [key] if isinstance(key, str) else list(key)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = _range_slices(df, keys[0], n * SLICES_PER_TASK)
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = (slices.groupBy(*groups, "_part").agg(F.max(value).alias("_most"))
             .select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_part").alias("_p"),
                     F.greatest(F.max("_most").over(earlier), F.lit(initial).cast("long")).alias("_carry")))
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    inside = (Window.partitionBy(*groups, "_part").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
              .rowsBetween(Window.unboundedPreceding, -1))
    return (slices.withColumn("_inside", F.max(value).over(inside)).join(carry, same)
            .withColumn(out, F.greatest("_inside", "_carry")).select(*df.columns, out))


def with_latest_version(facts: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, start: str,
                        values: Sequence[str], strict: bool = False, partitions: int | None = None) -> DataFrame:
    """Add to each fact the ``values`` of the version of its ``keys`` that has the
    latest ``start`` up to ``at`` (before it, if ``strict``).

    Of versions with one start, that with the greatest ``values`` counts. Facts
    with no such version, or a null in ``keys`` or ``at``, get nulls; versions with
    a null in ``keys`` or ``start`` count nowhere. ``values`` must have names that
    ``facts`` lacks. Facts and versions of a key meet as one row per moment, so
    neither a long history nor many facts at once need one task.
    """
    n = partitions or int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = facts.select(*keys, F.col(at).alias("_at"), F.lit(True).alias("_asked"))
    begun = versions.select(*keys, F.col(start).alias("_at"), F.struct(*values).alias("_version"))
    moments = (asked.unionByName(begun, allowMissingColumns=True).dropna(subset=[*keys, "_at"])
               .groupBy(*keys, "_at").agg(F.max("_asked").alias("_asked"), F.max("_version").alias("_version")))
    slices = moments.repartitionByRange(n, *keys, "_at").withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    last_start = F.when(F.col("_version").isNotNull(), F.col("_at"))
    carry = (slices.groupBy(*keys, "_part").agg(F.max_by("_version", last_start).alias("_last"))
             .select(*keys, "_part", F.last("_last", ignorenulls=True).over(earlier).alias("_carry")))
    inside = (Window.partitionBy(*keys, "_part").orderBy("_at")
              .rowsBetween(Window.unboundedPreceding, -1 if strict else Window.currentRow))
    found = (slices.join(carry, [*keys, "_part"])
             .withColumn("_version", F.coalesce(F.last("_version", ignorenulls=True).over(inside), "_carry"))
             .where("_asked").select(*keys, F.col("_at").alias(at), "_version.*"))
    return facts.join(found, [*keys, at], "left").select(*facts.columns, *values)
