"""Table maintenance, request checks and list operators on rows built here."""

import datetime as dt
from vitrina.operators import positions
from vitrina.operators.hierarchy import with_ancestors


def test_insert_at_position(spark):
    items = spark.createDataFrame([("a", 1, 1), ("b", 1, 2), ("c", 1, 3), ("d", 2, 5)],
                                  "name string, m long, pos long")
    new = spark.createDataFrame([("x", 1, 2, 1), ("y", 1, 2, 2), ("z", 1, 9, 3)],
                                "name string, m long, pos long, seq long")
    moved, placed = positions.insert_at_position(items, new, ["m"], "pos", "seq")
    assert {r.name: r.pos for r in moved.collect()} == {"a": 1, "b": 4, "c": 5, "d": 5}
    assert {r.name: r.pos for r in placed.collect()} == {"x": 3, "y": 2, "z": 9}


def test_with_ancestors(spark):
    nodes = spark.createDataFrame([(1, i, i - 1) for i in range(1, 8)] + [(2, 1, 2), (2, 2, 1), (2, 3, 3), (2, 4, 99)],
                                  "m long, id long, up long")
    got = {tuple(r) for r in with_ancestors(nodes, "m", "id", "up").collect()}
    assert got == ({(1, i, j) for i in range(1, 8) for j in range(1, i + 1)}
                   | {(2, a, b) for a in (1, 2) for b in (1, 2)} | {(2, 3, 3), (2, 4, 4)})
