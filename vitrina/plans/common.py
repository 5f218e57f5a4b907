"""Row sets several jobs start from: distinct tickets, events and movements."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.history import latest_per_key
from vitrina.operators.tables import replace_changed_partitions
from vitrina.session import materialise
from vitrina.sources.tables import read_or_empty

MOVEMENT_KEY = ["id_obra", "id_historico_obra_movimiento"]


def distinct_tickets(ticket: DataFrame, *cols: str) -> DataFrame:
    """One row per ``id_ticket`` (re-sent copies are identical) with ``cols``.

    Columns are pruned before the de-duplicating shuffle, so only what the
    job needs crosses the network; the shuffle is on the high-cardinality
    ticket id, so no museum or day can skew it.
    """
    wanted = ["id_ticket", *[c for c in cols if c != "id_ticket"]]
    return ticket.select(*wanted).dropDuplicates(["id_ticket"])


def distinct_events(evento: DataFrame, *cols: str) -> DataFrame:
    """One row per ``id_evento`` (rows sharing the id are copies)."""
    wanted = ["id_evento", *[c for c in cols if c != "id_evento"]]
    return evento.select(*wanted).dropDuplicates(["id_evento"])


def distinct_movements(hom: DataFrame, *cols: str) -> DataFrame:
    """One row per movement key (``id_obra``, ``id_historico_obra_movimiento``)."""
    wanted = MOVEMENT_KEY + [c for c in cols if c not in MOVEMENT_KEY]
    return hom.select(*wanted).dropDuplicates(MOVEMENT_KEY)


def current_movements(hom: DataFrame, *cols: str) -> DataFrame:
    """Each artwork's current movement: open, latest start, then highest id.

    Copies of a movement are identical, so the per-artwork pick needs no prior
    de-duplication: one shuffle on ``id_obra`` does both.
    """
    wanted = MOVEMENT_KEY + ["fecha_inicio"] + [
        c for c in cols if c not in MOVEMENT_KEY and c != "fecha_inicio"]
    open_rows = hom.where(F.col("fecha_fin").isNull()).select(*wanted)
    return latest_per_key(open_rows, ["id_obra"],
                          [F.col("fecha_inicio").desc(),
                           F.col("id_historico_obra_movimiento").desc()])


def write_decisions(decided: DataFrame, store_path: str, rejects_path: str) -> DataFrame:
    """Write the rows without a ``reason`` to ``store_path`` and the others, with
    it, to ``rejects_path``. Returns all of them as they were decided."""
    decided = materialise(decided)
    decided.where(F.col("reason").isNull()).drop("reason").write.parquet(store_path)
    decided.where(F.col("reason").isNotNull()).write.parquet(rejects_path)
    return decided


def extend_history(requests: DataFrame, decide: Callable[[DataFrame, DataFrame], DataFrame], keys: Sequence[str],
                   store_path: str, rejects_path: str, partition: str) -> DataFrame:
    """Admit a batch of requests into the history stored at ``store_path``, a table partitioned by ``partition``.

    ``decide`` takes the new requests and the history and returns the history as it
    is then, marked ``_stored``, and the requests with their ``reason``. Rejected
    ones are appended to ``rejects_path``; partitions without a change keep their
    files. Requests that either table holds keep their outcome, so a batch may be
    repeated. Returns the history and all rejected requests, with ``reason``.
    """
    spark = requests.sparkSession
    history = spark.read.schema(requests.schema).parquet(store_path)
    refused = read_or_empty(spark, rejects_path, ", ".join(f"{c} long" for c in keys))
    new = requests.join(history.select(*keys).union(refused.select(*keys)), list(keys), "left_anti").select(requests.columns)
    decided = materialise(decide(new, history))
    # Rejected requests change nothing, so a run that ends here may start again.
    decided.where("reason IS NOT NULL").drop("_stored").write.mode("append").parquet(rejects_path)
    replace_changed_partitions(decided.where("reason IS NULL").drop("reason", "_stored"), history, store_path, partition)
    return (spark.read.schema(requests.schema).parquet(store_path).withColumn("reason", F.lit(None).cast("string"))
            .unionByName(spark.read.parquet(rejects_path)))
