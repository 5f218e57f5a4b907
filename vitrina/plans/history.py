"""Upkeep of the movement history: closing periods and renumbering the
recommended tour positions.

Both jobs write a corrected copy of the movement table as a new snapshot
(never over the one they read) and return the changed columns. Positions are
numbered per collection museum with :func:`number_within_groups`, so a museum
holding a large share of the movements is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.history import close_previous_periods as close_periods
from vitrina.operators.numbering import number_within_groups
from vitrina.plans.common import MOVEMENT_KEY
from vitrina.session import new_run_dir
from vitrina.sources.tables import read_table

HOM = "historico_obra_movimiento"


def close_previous_periods(hom: DataFrame, gap_days: int = 0) -> DataFrame:
    """Distinct movements with each end set to the artwork's next later start
    minus ``gap_days``; the latest movement keeps its own end."""
    m = hom.repartition("id_obra").dropDuplicates(MOVEMENT_KEY)
    return close_periods(m, ["id_obra"], "fecha_inicio", "fecha_fin", gap_days)


def run_close_previous_periods(spark: SparkSession, base_dir: str, gap_days: int = 0,
                               out_dir: str | None = None) -> DataFrame:
    """Rebuild the history and write it as a new snapshot; returns the
    snapshot's key and period columns."""
    out = out_dir or new_run_dir(spark, "close_previous_periods")
    close_previous_periods(read_table(spark, base_dir, HOM), gap_days).write.parquet(f"{out}/{HOM}")
    return (spark.read.parquet(f"{out}/{HOM}")
            .select("id_obra", "id_historico_obra_movimiento", "fecha_inicio", "fecha_fin"))


CLOSE_PREVIOUS_PERIODS_SQL = """
WITH m AS (SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento) * FROM historico_obra_movimiento
           ORDER BY id_obra, id_historico_obra_movimiento)
SELECT a.id_obra, a.id_historico_obra_movimiento, a.fecha_inicio,
       coalesce((SELECT min(b.fecha_inicio) FROM m b WHERE b.id_obra = a.id_obra
                 AND b.fecha_inicio > a.fecha_inicio), a.fecha_fin) AS fecha_fin
FROM m a
"""


def renumber_positions(hom: DataFrame, scope: str = "all", cap: bool = False) -> DataFrame:
    """Distinct movements with ``nuevo_orden``: rank 1, 2, ... per
    ``id_museo_coleccion`` by position (NULLs last), movement id and artwork
    id, over all movements or only open ones (``scope='open'``; others get
    NULL). With ``cap`` the rank is limited to the museum's old maximum
    position plus one."""
    if scope not in ("all", "open"):
        raise ValueError(f"scope must be 'all' or 'open', not {scope!r}")
    m = hom.dropDuplicates(MOVEMENT_KEY)
    in_scope = m if scope == "all" else m.where(F.col("fecha_fin").isNull())
    order = [F.col("orden_recomendado").asc_nulls_last(),
             F.col("id_historico_obra_movimiento").asc(), F.col("id_obra").asc()]
    ranked = number_within_groups(in_scope.select(*MOVEMENT_KEY, "id_museo_coleccion",
                                                  "orden_recomendado"),
                                  ["id_museo_coleccion"], order, out="nuevo_orden")
    if cap:
        old_max = (m.groupBy("id_museo_coleccion")
                   .agg((F.coalesce(F.max("orden_recomendado"), F.lit(0)) + 1).alias("_cap")))
        ranked = (ranked.join(old_max, "id_museo_coleccion", "left")
                  .withColumn("nuevo_orden", F.least("nuevo_orden", "_cap")).drop("_cap"))
    return m.join(ranked.select(*MOVEMENT_KEY, "nuevo_orden"), MOVEMENT_KEY, "left")


def run_renumber_positions(spark: SparkSession, base_dir: str, scope: str = "all", cap: bool = False,
                           out_dir: str | None = None) -> DataFrame:
    """Renumber, write the renumbered history (positions replaced for rows
    in scope) as a new snapshot, and return old and new positions."""
    out = out_dir or new_run_dir(spark, "renumber_positions")
    hom = read_table(spark, base_dir, HOM)
    result = renumber_positions(hom, scope, cap).checkpoint()
    (result.withColumn("orden_recomendado", F.coalesce("nuevo_orden", "orden_recomendado"))
     .select(*hom.columns).write.parquet(f"{out}/{HOM}"))
    return result.select("id_obra", "id_historico_obra_movimiento", "id_museo_coleccion",
                         "orden_recomendado", "nuevo_orden")


RENUMBER_POSITIONS_SQL = """
WITH m AS (SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento) * FROM historico_obra_movimiento
           ORDER BY id_obra, id_historico_obra_movimiento)
SELECT id_obra, id_historico_obra_movimiento, id_museo_coleccion, orden_recomendado,
       row_number() OVER (PARTITION BY id_museo_coleccion ORDER BY orden_recomendado ASC NULLS LAST,
                          id_historico_obra_movimiento, id_obra) AS nuevo_orden
FROM m
"""


def consecutive_position_runs(hom: DataFrame) -> DataFrame:
    """Maximal runs of consecutive positions among open movements per
    collection museum, with the number of open movements in each run.

    Positions are counted first (one row per museum and position), then
    numbered in order; ``position - number`` is constant along a run.
    """
    open_moves = (hom.where(F.col("fecha_fin").isNull() & F.col("orden_recomendado").isNotNull())
                  .select(*MOVEMENT_KEY, "id_museo_coleccion", "orden_recomendado")
                  .dropDuplicates(MOVEMENT_KEY))
    positions = (open_moves.groupBy("id_museo_coleccion", F.col("orden_recomendado").alias("pos"))
                 .agg(F.count(F.lit(1)).alias("_rows")))
    numbered = number_within_groups(positions, ["id_museo_coleccion"], [F.col("pos").asc()], out="_rn")
    return (numbered.groupBy("id_museo_coleccion", (F.col("pos") - F.col("_rn")).alias("_run"))
            .agg(F.min("pos").alias("desde"), F.max("pos").alias("hasta"),
                 F.sum("_rows").alias("n_filas"))
            .select("id_museo_coleccion", "desde", "hasta",
                    (F.col("hasta") - F.col("desde") + 1).alias("n_posiciones"), "n_filas"))


def run_consecutive_position_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return consecutive_position_runs(read_table(spark, base_dir, HOM))


CONSECUTIVE_POSITION_RUNS_SQL = """
WITH m AS (SELECT DISTINCT id_obra, id_historico_obra_movimiento, id_museo_coleccion, orden_recomendado
           FROM historico_obra_movimiento WHERE fecha_fin IS NULL AND orden_recomendado IS NOT NULL),
p AS (SELECT id_museo_coleccion, orden_recomendado AS pos, count(*) AS n FROM m GROUP BY 1, 2),
r AS (SELECT *, pos - row_number() OVER (PARTITION BY id_museo_coleccion ORDER BY pos) AS grp FROM p)
SELECT id_museo_coleccion, min(pos) AS desde, max(pos) AS hasta, max(pos) - min(pos) + 1 AS n_posiciones,
       CAST(sum(n) AS BIGINT) AS n_filas
FROM r GROUP BY id_museo_coleccion, grp
"""
