"""Streaming admission of event registrations.

Registrations arrive in ascending ``id_evento`` order. Each micro-batch is
decided with the batch admission logic against the events admitted by the
committed batches (only those of the museums in the batch are read), so the
final decisions equal those of the batch job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.plans.events import DECISION_COLUMNS, event_decisions
from vitrina.session import new_run_dir
from vitrina.sources.tables import read_table
from vitrina.streaming.ledger import OrderedLogSink, run_to_end, table_stream

ADMITTED_SCHEMA = "id_evento long, id_museo long, fecha_inicio_evento date, fecha_fin_evento date"
DECISION_SCHEMA = ADMITTED_SCHEMA + ", reason string"
ADMITTED_SCHEMA_COLS = ["id_evento", "id_museo", "fecha_inicio_evento", "fecha_fin_evento"]


class EventAdmissionSink(OrderedLogSink):
    def __init__(self, spark, out_dir, museo):
        super().__init__(spark, out_dir, "id_evento")
        self.museo = museo

    def process(self, fresh, batch_id, prev):
        museums = fresh.select("id_museo").distinct()
        admitted = (self.read_output("admitted", ADMITTED_SCHEMA)
                    .join(museums, "id_museo", "left_semi"))
        decided = event_decisions(fresh, self.museo, admitted).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (decided.where(F.col("reason").isNull()).select(*ADMITTED_SCHEMA_COLS)
             .write.mode("overwrite").parquet(self.output("admitted", batch_id)))
            (decided.where(F.col("reason").isNotNull()).select(*DECISION_COLUMNS)
             .write.mode("overwrite").parquet(self.output("rejected", batch_id)))
        finally:
            decided.unpersist()

    def decisions(self) -> DataFrame:
        admitted = (self.read_output("admitted", ADMITTED_SCHEMA)
                    .withColumn("reason", F.lit(None).cast("string")))
        return admitted.unionByName(self.read_output("rejected", DECISION_SCHEMA)).select(*DECISION_COLUMNS)



def register_events_stream(spark: SparkSession, stream: DataFrame, museo: DataFrame,
                           out_dir: str) -> DataFrame:
    sink = EventAdmissionSink(spark, out_dir, museo)
    run_to_end(stream, sink, f"{out_dir}/_checkpoint")
    return sink.decisions()


def run_register_events_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "register_events_stream")
    stream = table_stream(spark, f"{base_dir}/evento.parquet", max_files_per_trigger)
    return register_events_stream(spark, stream, read_table(spark, base_dir, "museo"), out)
