"""Maintenance of artworks: admitting records of work done, plans past due, and how well plans are kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators.checks import first_reason
from vitrina.plans.common import MOVEMENT_KEY, distinct_movements, write_decisions
from vitrina.session import new_run_dir
from vitrina.sources.tables import read_table

PLAN = [*MOVEMENT_KEY, "id_mantenimiento_obra"]
STINT = ["id_empleado", "id_museo", "id_estructura_org"]


def maintenance_decisions(mantenimiento: DataFrame, stints: DataFrame) -> DataFrame:
    """Work reported as done, with ``reason`` and the start of the stint behind it.

    ``plan_missing``; ``not_active`` (the employee has no stint in that unit on
    the start date; of several the latest counts); ``bad_date_order``;
    ``role_not_allowed`` (neither curator nor restorer); ``plan_missing`` (the
    plan names no role); ``role_mismatch``; ``too_long``; ``null_value`` (notes).
    """
    plans = (mantenimiento.where("clase = 'plan'").groupBy(*PLAN)
             .agg(F.min_by(F.struct("tipo_resposable"), "id_registro_mant").alias("_plan")))
    work = mantenimiento.where("clase = 'realizado'").dropDuplicates(["id_registro_mant"])
    served = stints.select(*STINT, F.col("fecha_inicio").alias("_from"), F.col("fecha_fin").alias("_to"),
                           "id_registro", "rol_empleado")
    active = (work.select("id_registro_mant", *STINT, "fecha_inicio").join(served, STINT)
              .where((F.col("_from") <= F.col("fecha_inicio"))
                     & (F.col("_to").isNull() | (F.col("_to") >= F.col("fecha_inicio"))))
              .groupBy("id_registro_mant")
              .agg(F.max(F.struct("_from", "id_registro", "rol_empleado")).alias("_stint")))
    role, wanted = F.col("_stint.rol_empleado"), F.col("_plan.tipo_resposable")
    reason = first_reason(
        (F.col("_plan").isNull(), "plan_missing"), (F.col("_stint").isNull(), "not_active"),
        (F.col("fecha_fin") < F.col("fecha_inicio"), "bad_date_order"),
        (~role.isin("curador", "restaurador"), "role_not_allowed"), (wanted.isNull(), "plan_missing"),
        (wanted != role, "role_mismatch"), (F.char_length("observaciones") > 250, "too_long"),
        (F.col("observaciones").isNull(), "null_value"))
    return (work.join(plans, PLAN, "left").join(active, "id_registro_mant", "left").withColumn("reason", reason)
            .withColumn("fecha_inicio_hist_empleado", F.when(F.col("reason").isNull(), F.col("_stint._from")))
            .select(*PLAN, "id_registro_mant", "fecha_inicio", "observaciones", *STINT,
                    "fecha_inicio_hist_empleado", "fecha_fin", "reason"))


def run_register_maintenance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write admitted records and rejected requests; one decision per request."""
    out = out_dir or new_run_dir(spark, "register_maintenance")
    decided = maintenance_decisions(read_table(spark, base_dir, "mantenimiento"),
                                    read_table(spark, base_dir, "historico_empleado"))
    return (write_decisions(decided, f"{out}/historico_mantenimiento_realizado", f"{out}/rechazos")
            .select("id_registro_mant", "fecha_inicio_hist_empleado", "reason"))


REGISTER_MAINTENANCE_SQL = """
WITH m AS (SELECT DISTINCT ON (id_registro_mant) * FROM mantenimiento ORDER BY id_registro_mant),
p AS (SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento, id_mantenimiento_obra)
             id_obra, id_historico_obra_movimiento, id_mantenimiento_obra, tipo_resposable, true AS hay
      FROM m WHERE clase = 'plan'
      ORDER BY id_obra, id_historico_obra_movimiento, id_mantenimiento_obra, id_registro_mant),
s AS (SELECT DISTINCT ON (m.id_registro_mant) m.id_registro_mant, h.fecha_inicio AS desde, h.rol_empleado AS rol
      FROM m JOIN historico_empleado h ON h.id_empleado = m.id_empleado AND h.id_museo = m.id_museo
           AND h.id_estructura_org = m.id_estructura_org AND h.fecha_inicio <= m.fecha_inicio
           AND (h.fecha_fin IS NULL OR h.fecha_fin >= m.fecha_inicio)
      WHERE m.clase = 'realizado' ORDER BY m.id_registro_mant, h.fecha_inicio DESC, h.id_registro DESC),
j AS (SELECT m.id_registro_mant, s.desde, CASE
        WHEN p.hay IS NULL THEN 'plan_missing' WHEN s.desde IS NULL THEN 'not_active'
        WHEN m.fecha_fin < m.fecha_inicio THEN 'bad_date_order'
        WHEN s.rol NOT IN ('curador', 'restaurador') THEN 'role_not_allowed'
        WHEN p.tipo_resposable IS NULL THEN 'plan_missing' WHEN p.tipo_resposable <> s.rol THEN 'role_mismatch'
        WHEN length(m.observaciones) > 250 THEN 'too_long' WHEN m.observaciones IS NULL THEN 'null_value' END AS reason
      FROM m LEFT JOIN p USING (id_obra, id_historico_obra_movimiento, id_mantenimiento_obra)
           LEFT JOIN s ON s.id_registro_mant = m.id_registro_mant
      WHERE m.clase = 'realizado')
SELECT id_registro_mant, CASE WHEN reason IS NULL THEN desde END AS fecha_inicio_hist_empleado, reason FROM j
"""


def overdue_maintenance(mantenimiento: DataFrame, hom: DataFrame, day: str = "2025-12-31") -> DataFrame:
    """Plans of artworks on show on ``day`` whose next maintenance was due before it.

    A plan falls due ``frecuencia`` days after its latest maintenance or, without
    one, after the start of the artwork's movement. Plans and work share one
    aggregate, so the log is shuffled once.
    """
    today, plan = F.lit(day).cast("date"), F.col("clase") == "plan"
    done = (F.col("clase") == "realizado") & (F.col("fecha_inicio") <= today)
    plans = (mantenimiento.groupBy(*PLAN)
             .agg(F.min_by("frecuencia", F.when(plan, F.col("id_registro_mant"))).alias("frecuencia"),
                  F.max(F.when(done, F.col("fecha_inicio"))).alias("ultima_fecha"))
             .where(F.col("frecuencia").isNotNull()))
    on_show = distinct_movements(hom, "fecha_inicio", "fecha_fin").where(
        (F.col("fecha_inicio") <= today) & (F.col("fecha_fin").isNull() | (F.col("fecha_fin") >= today)))
    return (plans.join(on_show, MOVEMENT_KEY)
            .withColumn("proxima_fecha", F.date_add(F.coalesce("ultima_fecha", "fecha_inicio"),
                                                    F.col("frecuencia").cast("int")))
            .where(F.col("proxima_fecha") < today)
            .select(*PLAN, "ultima_fecha", "proxima_fecha", F.date_diff(today, "proxima_fecha").alias("dias_retraso")))


def run_overdue_maintenance(spark: SparkSession, base_dir: str, day: str = "2025-12-31") -> DataFrame:
    return overdue_maintenance(read_table(spark, base_dir, "mantenimiento"),
                               read_table(spark, base_dir, "historico_obra_movimiento"), day)


OVERDUE_MAINTENANCE_SQL = """
WITH m AS (SELECT DISTINCT id_obra, id_historico_obra_movimiento, fecha_inicio, fecha_fin
           FROM historico_obra_movimiento),
p AS (SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento, id_mantenimiento_obra) *
      FROM mantenimiento WHERE clase = 'plan'
      ORDER BY id_obra, id_historico_obra_movimiento, id_mantenimiento_obra, id_registro_mant),
r AS (SELECT id_obra, id_historico_obra_movimiento, id_mantenimiento_obra, max(fecha_inicio) AS ultima_fecha
      FROM mantenimiento WHERE clase = 'realizado' AND fecha_inicio <= DATE '2025-12-31' GROUP BY ALL),
d AS (SELECT p.id_obra, p.id_historico_obra_movimiento, p.id_mantenimiento_obra, r.ultima_fecha,
             coalesce(r.ultima_fecha, m.fecha_inicio) + CAST(p.frecuencia AS INTEGER) AS proxima_fecha
      FROM p JOIN m USING (id_obra, id_historico_obra_movimiento)
           LEFT JOIN r USING (id_obra, id_historico_obra_movimiento, id_mantenimiento_obra)
      WHERE p.frecuencia IS NOT NULL AND m.fecha_inicio <= DATE '2025-12-31'
        AND (m.fecha_fin IS NULL OR m.fecha_fin >= DATE '2025-12-31'))
SELECT *, CAST(DATE '2025-12-31' - proxima_fecha AS INTEGER) AS dias_retraso FROM d
WHERE proxima_fecha < DATE '2025-12-31'
"""


def maintenance_compliance(mantenimiento: DataFrame, hom: DataFrame, until: str = "2025-12-31") -> DataFrame:
    """Per museum and year, how much planned maintenance was done on time, late or never.

    A plan runs during its movement, at most to ``until``. Work falls due
    ``frecuencia`` days after the plan's first day and after each day of work; the
    next day of work then tells whether it came in time. What is still undone when
    the plan ends, on its due date or before, counts nowhere.
    """
    last = F.lit(until).cast("date")
    runs = (distinct_movements(hom, "fecha_inicio", "fecha_fin", "id_museo_sala")
            .select(*MOVEMENT_KEY, "id_museo_sala", F.col("fecha_inicio").alias("_from"), F.least("fecha_fin", last).alias("_to")))
    plans = (mantenimiento.where("clase = 'plan'").groupBy(*PLAN)
             .agg(F.min_by("frecuencia", "id_registro_mant").alias("_every")).where("_every >= 1").join(runs, MOVEMENT_KEY))
    work = mantenimiento.where("clase = 'realizado'").select(*PLAN, F.col("fecha_inicio").alias("_day"))
    days = (plans.join(work, PLAN).where(F.col("_day").between(F.col("_from"), F.col("_to")))
            .unionByName(plans.withColumn("_day", F.col("_from"))).dropDuplicates([*PLAN, "_day"]))
    due, done = F.col("_due"), F.col("_next")
    counts = {"n_a_tiempo": done <= due, "n_tarde": done > due, "n_sin_hacer": done.isNull() & (F.col("_to") > due)}
    return (days.withColumn("_next", F.lead("_day").over(Window.partitionBy(*PLAN).orderBy("_day")))
            .withColumn("_due", F.date_add("_day", F.col("_every").cast("int"))).where(due <= last)
            .groupBy("id_museo_sala", F.year("_due").alias("ano"))
            .agg(*[F.count_if(F.coalesce(which, F.lit(False))).alias(name) for name, which in counts.items()])
            .where(" + ".join(counts) + " > 0"))


def run_maintenance_compliance(spark: SparkSession, base_dir: str, until: str = "2025-12-31") -> DataFrame:
    return maintenance_compliance(read_table(spark, base_dir, "mantenimiento"),
                                  read_table(spark, base_dir, "historico_obra_movimiento"), until)


MAINTENANCE_COMPLIANCE_SQL = """
WITH m AS (SELECT DISTINCT id_obra, id_historico_obra_movimiento, id_museo_sala, fecha_inicio AS desde,
                  least(coalesce(fecha_fin, DATE '2025-12-31'), DATE '2025-12-31') AS fin
           FROM historico_obra_movimiento),
p AS (SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento, id_mantenimiento_obra)
             id_obra, id_historico_obra_movimiento, id_mantenimiento_obra, CAST(frecuencia AS INTEGER) AS cada
      FROM mantenimiento WHERE clase = 'plan'
      ORDER BY id_obra, id_historico_obra_movimiento, id_mantenimiento_obra, id_registro_mant),
q AS (SELECT * FROM p JOIN m USING (id_obra, id_historico_obra_movimiento) WHERE cada >= 1),
r AS (SELECT q.*, w.fecha_inicio AS dia FROM q JOIN mantenimiento w
        USING (id_obra, id_historico_obra_movimiento, id_mantenimiento_obra)
      WHERE w.clase = 'realizado' AND w.fecha_inicio >= desde AND w.fecha_inicio <= fin),
b AS (SELECT * FROM r UNION SELECT *, desde FROM q),
d AS (SELECT b.id_museo_sala, b.dia + b.cada AS vence, b.fin,
             (SELECT min(r.dia) FROM r WHERE r.id_obra = b.id_obra AND r.dia > b.dia
                AND r.id_historico_obra_movimiento = b.id_historico_obra_movimiento
                AND r.id_mantenimiento_obra = b.id_mantenimiento_obra) AS hecho
      FROM b)
SELECT id_museo_sala, CAST(year(vence) AS INTEGER) AS ano,
       count(*) FILTER (hecho <= vence) AS n_a_tiempo, count(*) FILTER (hecho > vence) AS n_tarde,
       count(*) FILTER (hecho IS NULL AND fin > vence) AS n_sin_hacer
FROM d WHERE vence <= DATE '2025-12-31' GROUP BY ALL HAVING n_a_tiempo + n_tarde + n_sin_hacer > 0
"""
