"""Operators over history tables (validity periods, ordered lists)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep each key's first row by ``order`` (newest first when descending).

    Catalyst turns ``row_number() ... = 1`` into a ``WindowGroupLimit``, so each
    partition keeps one row per key before the final sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def close_previous_periods(df: DataFrame, keys: Sequence[str], start: str, end: str,
                           gap_days: int = 0) -> DataFrame:
    """End every period when the key's next later-starting period begins.

    The next start is the smallest start strictly later than the row's own;
    rows sharing a start do not close each other. A row with a next start gets
    ``end = next_start - gap_days``, overwriting any end it had; the last
    period keeps its own end.
    """
    # Dates order as day numbers, so a range frame of "strictly later" works
    # on the epoch day.
    day = F.unix_date(F.col(start))
    w = Window.partitionBy(*keys).orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    next_start = F.min(F.col(start)).over(w)
    return df.withColumn(
        end, F.when(next_start.isNotNull(), F.date_sub(next_start, gap_days))
        .otherwise(F.col(end)))
