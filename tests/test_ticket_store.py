"""The keyed ticket store: same content for any split, order and rerun."""

from pyspark.sql import functions as F

from tests.compare import assert_same, plan_of, spark_rows
from vitrina.plans import ticket_store as ts
from vitrina.sources.tables import read_table


def test_matches_sql(spark, table_dir, duck, tmp_path):
    assert_same(ts.run_merge_ticket_log(spark, table_dir, out_dir=str(tmp_path)), duck,
                ts.MERGE_TICKET_LOG_SQL)


def test_any_split_order_and_rerun(spark, data_root, tmp_path):
    log = read_table(spark, f"{data_root}/sf0.01", "ticket")
    parts = log.randomSplit([1.0, 1.0, 1.0], seed=7)
    # Re-send part of the first batch inside the last one.
    batches = [parts[2].unionByName(parts[0].limit(500)), parts[0], parts[1], parts[0]]
    store = str(tmp_path / "store")
    for b in batches:
        ts.merge_ticket_batch(b, store, bucket_width=20_000)
    got = ts.read_store(spark, store)
    want = log.dropDuplicates(["id_ticket"]).select(*ts.STORE_COLUMNS)
    assert got.count() == got.select("id_ticket").distinct().count()
    assert sorted(spark_rows(got)) == sorted(spark_rows(want))
    assert spark.read.parquet(store).select("bucket").distinct().count() > 1
    assert got.where(F.col("id_ticket").isNull()).count() == 0


def test_a_bucket_gains_few_files(spark, table_dir, tmp_path):
    from vitrina.plans.ticket_store import FILES_PER_BUCKET, merge_ticket_batch

    merge_ticket_batch(spark.read.parquet(f"{table_dir}/ticket.parquet").repartition(16), str(tmp_path / "s"), 5_000)
    for bucket in (tmp_path / "s").glob("bucket=*"):
        assert len(list(bucket.glob("*.parquet"))) <= FILES_PER_BUCKET


def test_batches_over_many_buckets_merge_alike(spark, table_dir, tmp_path, monkeypatch):
    log = read_table(spark, table_dir, "ticket")
    monkeypatch.setattr(ts, "MAX_PRUNED_BUCKETS", 1)
    for part in (log.where("id_ticket % 3 = 0"), log, log.where("id_ticket % 2 = 0")):
        ts.merge_ticket_batch(part, str(tmp_path / "store"), bucket_width=2_000)
    got = ts.read_store(spark, str(tmp_path / "store"))
    assert sorted(r.id_ticket for r in got.select("id_ticket").collect()) == sorted(
        r.id_ticket for r in log.where("id_ticket IS NOT NULL").select("id_ticket").distinct().collect())


def test_a_merge_shuffles_each_ticket_once(spark, data_root, tmp_path):
    log = read_table(spark, f"{data_root}/sf0.001", "ticket")
    ts.merge_ticket_batch(log.where("id_ticket % 2 = 0"), str(tmp_path / "store"), 5_000)
    rows = log.withColumn("bucket", F.floor(F.col("id_ticket") / 5_000))
    new = ts.missing_tickets(rows, spark.read.parquet(str(tmp_path / "store")), 5_000)
    assert plan_of(new).count("Exchange") == 1
    assert sorted(r.id_ticket for r in new.collect()) == sorted(
        r.id_ticket for r in log.where("id_ticket % 2 = 1").select("id_ticket").distinct().collect())
