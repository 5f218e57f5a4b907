"""Trees and graphs kept as a parent column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_ancestors(nodes: DataFrame, scope: str, node: str, parent: str) -> DataFrame:
    """(``scope``, ``node``, ``ancestor``) for each node, itself included, and
    every node reached by going from parent to parent within the scope.

    Each pass joins the known pairs with themselves and so doubles the distance
    covered: d levels take about log2(d) passes, and nodes that name each other
    in a circle end too. Parents that don't exist are left out.
    """
    known = nodes.select(scope, F.col(node).alias("ancestor")).distinct()
    direct = nodes.select(scope, node, F.col(parent).alias("ancestor")).join(known, [scope, "ancestor"], "left_semi")
    pairs = (nodes.select(scope, node, F.col(node).alias("ancestor")).unionByName(direct).distinct().checkpoint())
    found, before = pairs.count(), -1
    while found != before:
        further = pairs.select(scope, F.col(node).alias("_via"), "ancestor")
        pairs = (pairs.withColumnRenamed("ancestor", "_via").join(further, [scope, "_via"])
                 .select(scope, node, "ancestor").distinct().checkpoint())
        found, before = pairs.count(), found
    return pairs
