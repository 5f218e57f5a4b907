"""Connected components, inside one task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.tables import stored


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each the smallest member of its component) after linking a[i] with b[i]."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        labels = labels.copy()
        np.minimum.at(labels, high[apart], low[apart])
        while (further := labels[labels] != labels).any():
            labels[further] = labels[labels[further]]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (a, b: longs).

    Large-star and small-star steps in turn: each node's larger neighbours move to
    its smallest neighbour, then its smaller ones do, until all edges point at
    components' smallest nodes. The number of rounds grows with the logarithm of
    the longest path. Nulls and loops are passed over.
    """
    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        stars = stored(large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(least).distinct(), "components")
