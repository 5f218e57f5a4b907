"""Keyed ticket store fed by batches of the box-office log.

The store holds one row per ``id_ticket``, partitioned by ranges of the id
(``bucket = id_ticket div width``). Merging a batch appends only the ids the
store lacks: the batch's buckets are listed, and only the ids of those store
partitions are read and compared, so a merge costs the size
of the batch and of the partitions it touches, not of the whole store.
Re-sent rows carry identical values, so merging any split of the log, in any
order and any number of times, leaves the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.session import new_run_dir
from vitrina.sources.tables import read_table
from vitrina.sources.tables import read_or_empty

STORE_COLUMNS = ["id_ticket", "id_museo", "precio", "tipo_ticket", "fecha_hora_ticket"]
STORE_SCHEMA = ("id_ticket long, id_museo long, precio decimal(18,2), tipo_ticket string, "
                "fecha_hora_ticket timestamp_ntz, bucket long")
BUCKET_WIDTH = 1_000_000
MAX_PRUNED_BUCKETS = 10_000
FILES_PER_BUCKET = 4


def missing_tickets(rows: DataFrame, existing: DataFrame, bucket_width: int) -> DataFrame:
    """One row for each id of ``rows`` that ``existing`` lacks, dealt out as the store's files hold them.

    Copies, stored ids and the files to write all meet by id range, so each row is
    shuffled once. A bucket's rows go to a few tasks, so that it gains few files.
    """
    part = F.floor(F.col("id_ticket") % bucket_width * FILES_PER_BUCKET / bucket_width)
    values = F.struct(*[c for c in STORE_COLUMNS if c != "id_ticket"])
    return (rows.select("bucket", "id_ticket", values.alias("_row"))
            .unionByName(existing.select("bucket", "id_ticket"), allowMissingColumns=True)
            .withColumn("_part", part).repartition("bucket", "_part")
            .groupBy("bucket", "_part", "id_ticket")
            .agg(F.first("_row").alias("_row"), F.max(F.isnull("_row")).alias("_stored")).where("NOT _stored")
            .select("id_ticket", "_row.*", "bucket").select(*STORE_COLUMNS, "bucket"))


def merge_ticket_batch(batch: DataFrame, store_path: str, bucket_width: int = BUCKET_WIDTH) -> None:
    """Upsert one batch of log rows into the store at ``store_path``."""
    spark = batch.sparkSession
    rows = batch.select(*STORE_COLUMNS).withColumn("bucket", F.floor(F.col("id_ticket") / bucket_width).cast("long"))
    # The store partitions the batch touches, read back only when few; a
    # batch spread over more of them is compared with the whole store instead.
    touched = rows.select("bucket").distinct().limit(MAX_PRUNED_BUCKETS + 1).collect()
    if not touched:
        return
    existing = read_or_empty(spark, store_path, STORE_SCHEMA)
    if len(touched) <= MAX_PRUNED_BUCKETS:
        existing = existing.where(F.col("bucket").isin([r.bucket for r in touched]))
    new = missing_tickets(rows, existing, bucket_width)
    new.write.mode("append").partitionBy("bucket").parquet(store_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return read_or_empty(spark, store_path, STORE_SCHEMA).select(*STORE_COLUMNS)


def merge_ticket_log(batches: list[DataFrame], store_path: str) -> DataFrame:
    """Merge ``batches`` in the given order; returns the final store."""
    for b in batches:
        merge_ticket_batch(b, store_path)
    return read_store(batches[0].sparkSession, store_path)


def run_merge_ticket_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the whole log into a new store, then merge it again as a rerun
    would (which adds nothing), and return the store."""
    out = out_dir or new_run_dir(spark, "merge_ticket_log")
    log = read_table(spark, base_dir, "ticket")
    return merge_ticket_log([log, log], f"{out}/ticket_store")


MERGE_TICKET_LOG_SQL = """
SELECT DISTINCT id_ticket, id_museo, precio, tipo_ticket, fecha_hora_ticket FROM ticket
"""
