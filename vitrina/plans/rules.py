"""Business-rule checks over whole tables.

Each check returns one row per distinct input row with a nullable
``reason``: NULL when the row passes, otherwise the code of the broken rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.plans.common import distinct_events, distinct_movements
from vitrina.sources.tables import read_table

HOM = "historico_obra_movimiento"


def _reason(cond, code: str):
    return F.when(cond, F.lit(code)).otherwise(F.lit(None).cast("string"))


def check_event_date_order(evento: DataFrame) -> DataFrame:
    """An event must end at least one day after it starts."""
    e = distinct_events(evento, "id_museo", "fecha_inicio_evento", "fecha_fin_evento")
    return e.withColumn("reason", _reason(
        F.col("fecha_fin_evento") <= F.col("fecha_inicio_evento"), "bad_date_order"))


def run_check_event_date_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_event_date_order(read_table(spark, base_dir, "evento"))


CHECK_EVENT_DATE_ORDER_SQL = """
SELECT DISTINCT ON (id_evento) id_evento, id_museo, fecha_inicio_evento, fecha_fin_evento,
       CASE WHEN fecha_fin_evento <= fecha_inicio_evento THEN 'bad_date_order' END AS reason
FROM evento ORDER BY id_evento
"""


def check_movement_date_order(hom: DataFrame) -> DataFrame:
    """A closed movement must end after it starts; open ones pass."""
    m = distinct_movements(hom, "fecha_inicio", "fecha_fin")
    return m.withColumn("reason", _reason(
        F.col("fecha_fin").isNotNull() & (F.col("fecha_fin") <= F.col("fecha_inicio")),
        "bad_date_order"))


def run_check_movement_date_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_movement_date_order(read_table(spark, base_dir, HOM))


CHECK_MOVEMENT_DATE_ORDER_SQL = """
SELECT DISTINCT id_obra, id_historico_obra_movimiento, fecha_inicio, fecha_fin,
       CASE WHEN fecha_fin IS NOT NULL AND fecha_fin <= fecha_inicio THEN 'bad_date_order' END AS reason
FROM historico_obra_movimiento
"""


def check_artist_lifespan(artista: DataFrame) -> DataFrame:
    """A death date needs a birth date and must come after it."""
    died, born = F.col("fecha_muerte"), F.col("fecha_nacimiento")
    reason = (F.when(died.isNotNull() & born.isNull(), F.lit("birth_missing"))
              .when(died.isNotNull() & (died <= born), F.lit("bad_date_order")))
    return artista.select("id_artista", "fecha_nacimiento", "fecha_muerte", reason.alias("reason"))


def run_check_artist_lifespan(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_artist_lifespan(read_table(spark, base_dir, "artista"))


CHECK_ARTIST_LIFESPAN_SQL = """
SELECT id_artista, fecha_nacimiento, fecha_muerte,
       CASE WHEN fecha_muerte IS NOT NULL AND fecha_nacimiento IS NULL THEN 'birth_missing'
            WHEN fecha_muerte IS NOT NULL AND fecha_muerte <= fecha_nacimiento THEN 'bad_date_order'
       END AS reason
FROM artista
"""


def check_monotonic_start(hom: DataFrame) -> DataFrame:
    """Flag a movement whose start is not later than every start registered
    before it (lower movement id) for the same artwork."""
    m = (hom.select("id_obra", "id_historico_obra_movimiento", "fecha_inicio")
         .repartition("id_obra").dropDuplicates(["id_obra", "id_historico_obra_movimiento"]))
    w = (Window.partitionBy("id_obra").orderBy("id_historico_obra_movimiento")
         .rowsBetween(Window.unboundedPreceding, -1))
    latest_before = F.max("fecha_inicio").over(w)
    return m.withColumn("reason", _reason(latest_before >= F.col("fecha_inicio"),
                                          "start_not_after_latest"))


def run_check_monotonic_start(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_monotonic_start(read_table(spark, base_dir, HOM))


CHECK_MONOTONIC_START_SQL = """
WITH m AS (SELECT DISTINCT id_obra, id_historico_obra_movimiento, fecha_inicio FROM historico_obra_movimiento)
SELECT id_obra, id_historico_obra_movimiento, fecha_inicio,
       CASE WHEN max(fecha_inicio) OVER (PARTITION BY id_obra ORDER BY id_historico_obra_movimiento
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= fecha_inicio
            THEN 'start_not_after_latest' END AS reason
FROM m
"""


NAME_SALTS = 16


def check_duplicate_artwork_names(obra: DataFrame) -> DataFrame:
    """Flag an artwork whose exact name was taken by a lower artwork id.

    Names like 'Sin título' repeat very often, so the first holder of each
    name is found by a map-side combined ``min`` per name. It is joined back on
    the name and a salt from the artwork id, which spreads a popular name's
    works over ``NAME_SALTS`` tasks; names held once have nothing to join.
    """
    works = obra.select("id_obra", "nombre_obra").dropDuplicates(["id_obra"])
    first = (works.groupBy("nombre_obra").agg(F.min("id_obra").alias("_first"), F.count("*").alias("_n"))
             .where("_n > 1").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(NAME_SALTS - 1)))))
    salted = works.withColumn("_salt", F.pmod("id_obra", F.lit(NAME_SALTS)).cast("int"))
    return (salted.join(first, ["nombre_obra", "_salt"], "left")
            .select("id_obra", "nombre_obra",
                    _reason(F.col("id_obra") > F.col("_first"), "duplicate_value").alias("reason")))


def run_check_duplicate_artwork_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_duplicate_artwork_names(read_table(spark, base_dir, "obra"))


CHECK_DUPLICATE_ARTWORK_NAMES_SQL = """
WITH o AS (SELECT DISTINCT id_obra, nombre_obra FROM obra)
SELECT id_obra, nombre_obra,
       CASE WHEN id_obra > min(id_obra) OVER (PARTITION BY nombre_obra) THEN 'duplicate_value' END AS reason
FROM o
"""


def check_closed_position(hom: DataFrame) -> DataFrame:
    """A closed movement may not keep a recommended position."""
    m = distinct_movements(hom, "fecha_fin", "orden_recomendado")
    return m.withColumn("reason", _reason(
        F.col("fecha_fin").isNotNull() & F.col("orden_recomendado").isNotNull(),
        "position_on_closed"))


def run_check_closed_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_closed_position(read_table(spark, base_dir, HOM))


CHECK_CLOSED_POSITION_SQL = """
SELECT DISTINCT id_obra, id_historico_obra_movimiento, fecha_fin, orden_recomendado,
       CASE WHEN fecha_fin IS NOT NULL AND orden_recomendado IS NOT NULL THEN 'position_on_closed' END AS reason
FROM historico_obra_movimiento
"""


def check_reused_movement_id(hom: DataFrame) -> DataFrame:
    """Movement ids used by two or more artworks; flagged when two uses
    start on the same day, so neither starts strictly later."""
    m = distinct_movements(hom, "fecha_inicio")
    return (m.groupBy("id_historico_obra_movimiento")
            .agg(F.count(F.lit(1)).alias("n_obras"),
                 F.min("fecha_inicio").alias("primer_inicio"),
                 F.max("fecha_inicio").alias("ultimo_inicio"),
                 F.count_distinct("fecha_inicio").alias("_starts"))
            .where(F.col("n_obras") >= 2)
            .select("id_historico_obra_movimiento", "n_obras", "primer_inicio", "ultimo_inicio",
                    _reason(F.col("_starts") < F.col("n_obras"), "reused_id_not_later")
                    .alias("reason")))


def run_check_reused_movement_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_reused_movement_id(read_table(spark, base_dir, HOM))


CHECK_REUSED_MOVEMENT_ID_SQL = """
WITH m AS (SELECT DISTINCT id_obra, id_historico_obra_movimiento, fecha_inicio FROM historico_obra_movimiento)
SELECT id_historico_obra_movimiento, count(*) AS n_obras, min(fecha_inicio) AS primer_inicio,
       max(fecha_inicio) AS ultimo_inicio,
       CASE WHEN count(DISTINCT fecha_inicio) < count(*) THEN 'reused_id_not_later' END AS reason
FROM m GROUP BY 1 HAVING count(*) >= 2
"""
