"""Greedy admission of intervals in arrival order.

A request is admitted unless it shares a day with an interval admitted before
it under the same key; a rejected request blocks nothing. Of the requests for
the same days only the first one without a reason against it can be admitted:
once it is decided, either it or what stands in its way meets all later ones.
So the requests are first reduced, with map-side combining, to the distinct
intervals of each key. Their number is bounded by the calendar, however many
requests there are and in whatever order they arrive. One task walks through the
intervals of a key and keeps the admitted ones sorted; a join then gives every
request its answer.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _decide_intervals(intervals: pa.Table) -> pa.Table:
    """The distinct intervals of one key, with the request ``_met`` from which on
    others find the days taken. ``_first`` is the turn of the first request that can
    be admitted, NULL if none can; intervals admitted before all requests are
    marked ``_earlier``."""
    spans = list(zip(intervals["_s"].to_pylist(), intervals["_e"].to_pylist()))
    firsts = [f and (f["order"], f["id"]) for f in intervals["_first"].to_pylist()]
    earlier = intervals["_earlier"].to_pylist()
    admitted = sorted((s, e, (float("-inf"),)) for (s, e), before in zip(spans, earlier) if before)
    starts, ends, turns = ([x[i] for x in admitted] for i in range(3))
    for turn, (s, e) in sorted((f, span) for f, span, before in zip(firsts, spans, earlier) if f and not before):
        at = bisect_right(starts, e)
        if not at or ends[at - 1] < s:
            starts.insert(at, s)
            ends.insert(at, e)
            turns.insert(at, turn)
    met = [min(turns[bisect_left(ends, s):bisect_right(starts, e)], default=None) for s, e in spans]
    before = [m is not None and len(m) == 1 for m in met]
    return (intervals.drop_columns(["_first", "_earlier"])
            .append_column("_before_all", pa.array(before, pa.bool_()))
            .append_column("_met_order", pa.array([None if b or m is None else m[0] for m, b in zip(met, before)], pa.int64()))
            .append_column("_met_id", pa.array([None if b or m is None else m[1] for m, b in zip(met, before)], pa.int64())))


def admit_intervals(requests: DataFrame, keys: Sequence[str], id_col: str, order_col: str,
                    start: str, end: str, block: str | None = None,
                    admitted: DataFrame | None = None) -> DataFrame:
    """Decide each request: ``overlap``, the request's own ``block`` reason,
    or NULL (admitted). Returns (``id_col``, ``reason``).

    ``requests`` hold closed date intervals with start <= end; ids and orders are
    longs. ``admitted`` (keys, start, end) are disjoint intervals admitted earlier,
    which every request must respect.
    """
    keys = list(keys)
    days = [F.unix_date(F.col(start)).alias("_s"), F.unix_date(F.col(end)).alias("_e")]
    reqs = requests.select(*keys, F.col(id_col).cast("long").alias("_id"), F.col(order_col).cast("long").alias("_order"),
                           *days, (F.col(block) if block else F.lit(None).cast("string")).alias("_block"))
    turn = F.struct(F.col("_order").alias("order"), F.col("_id").alias("id"))
    asked = reqs.select(*keys, "_s", "_e", F.when(F.col("_block").isNull(), turn).alias("_first"), F.lit(False).alias("_earlier"))
    if admitted is not None:
        asked = asked.unionByName(admitted.select(*keys, *days, F.lit(True).alias("_earlier")), allowMissingColumns=True)
    intervals = asked.groupBy(*keys, "_s", "_e").agg(F.min("_first").alias("_first"), F.max("_earlier").alias("_earlier"))
    types = {f.name: f.dataType.simpleString() for f in intervals.schema}
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in [*keys, "_s", "_e"]), "_before_all boolean", "_met_order long", "_met_id long"])
    decided = intervals.groupBy(*keys).applyInArrow(_decide_intervals, schema)
    met = F.struct(F.col("_met_order").alias("order"), F.col("_met_id").alias("id"))
    overlaps = F.col("_before_all") | (F.col("_met_order").isNotNull() & (met < turn))
    return (reqs.join(decided, [*keys, "_s", "_e"])
            .select(F.col("_id").alias(id_col), F.when(overlaps, F.lit("overlap")).otherwise(F.col("_block")).alias("reason")))
