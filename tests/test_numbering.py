"""Distributed numbering equals the window form, also for one huge group."""

from pyspark.sql import Window
from pyspark.sql import functions as F


def test_running_max_before_within_groups(spark):
    from vitrina.operators.ordered import running_max_before

    # Group 1 holds most rows; values arrive in a scrambled order.
    rows = [(1 if i % 4 else 2, i, (i * 7919) % 1000) for i in range(5000)]
    df = spark.createDataFrame(rows, "g long, k long, v long")
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.k: r.m for r in df.withColumn("m", F.max("v").over(w)).collect()}
    # Joins that shuffle and partitions that stay apart must not change the result.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for partitions in (1, 16, 32):
            got = running_max_before(df, "k", "v", "m", groups=["g"], partitions=partitions)
            assert {r.k: r.m for r in got.collect()} == want
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    seeded = running_max_before(df.where("g = 2"), "k", "v", "m", initial=5000, partitions=3)
    assert {r.m for r in seeded.collect()} == {5000}


def test_latest_version_of_long_histories(spark):
    from vitrina.operators.ordered import with_latest_version

    # Key 1 has thousands of versions, key 2 a few, key 3 none; starts and moments repeat.
    versions = [(1 if i % 50 else 2, (i * 7919) % 9000, i) for i in range(6000)] + [(None, 5, 1), (1, None, 2), (2, 70, None)]
    facts = [(i, (1, 1, 2, 3, None)[i % 5], (i * 311) % 9100 if i % 13 else None, "x") for i in range(300)]
    v = spark.createDataFrame(versions, "k long, since long, v long")
    f = spark.createDataFrame(facts, "id long, k long, at long, note string")
    for strict in (False, True):
        want = {}
        for i, k, at, _ in facts:
            fit = [(s, x is not None, x or 0, x) for kk, s, x in versions
                   if None not in (k, at, kk, s) and kk == k and (s < at or (s == at and not strict))]
            want[i] = max(fit)[3] if fit else None
        for partitions in (1, 16):
            got = with_latest_version(f, v, ["k"], "at", "since", ["v"], strict, partitions)
            assert got.columns == ["id", "k", "at", "note", "v"]
            assert {r.id: r.v for r in got.collect()} == want
    assert with_latest_version(f, v.where("false"), ["k"], "at", "since", ["v"]).where("v IS NOT NULL").count() == 0
    assert with_latest_version(f.where("false"), v, ["k"], "at", "since", ["v"]).count() == 0


def test_running_max_before_shuffles_rows_once(spark, tmp_path):
    """Also with nulls, ties and one far key, and without a written copy of the rows."""
    from tests.compare import plan_of
    from vitrina.operators.ordered import running_max_before

    rows = [(i if i else None, i % 7, (i * 7919) % 1000) for i in range(300)] + [(2**60, 0, 1)]
    spark.createDataFrame(rows, "k long, tie long, v long").write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    got = running_max_before(df, ["k", "tie"], "v", "m", partitions=5)
    want = df.withColumn("m", F.max("v").over(Window.orderBy("k", "tie").rowsBetween(Window.unboundedPreceding, -1)))
    assert {r.k: r.m for r in got.collect()} == {r.k: r.m for r in want.collect()}
    assert "ExistingRDD" not in plan_of(got) and "rangepartitioning" not in plan_of(got)
