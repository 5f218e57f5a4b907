"""Analyses of the artwork movement history and of artists' portfolios.

Per-artwork work (ordering an artwork's movements, picking its current or
as-of placement) is partitioned on ``id_obra``: the shuffle that removes
copied rows is also the one the window needs, so each job shuffles the
movement table once. Aggregates by museum or room run map-side combined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators.history import latest_per_key
from vitrina.plans.catalogue import known_credits
from vitrina.plans.common import MOVEMENT_KEY, current_movements, distinct_movements
from vitrina.sources.tables import read_table

HOM = "historico_obra_movimiento"
ROOM_IDS = ["id_museo_sala", "id_estructura_fisica", "id_sala"]
HORIZON_END = dt.date(2025, 12, 31)


def movements_by_artwork(hom: DataFrame, *cols: str) -> DataFrame:
    """Distinct movements, hash-partitioned on ``id_obra``.

    Partitioning on the artwork alone satisfies both the de-duplication on
    (artwork, movement id) and any later per-artwork window, so the two share
    one exchange.
    """
    wanted = MOVEMENT_KEY + [c for c in cols if c not in MOVEMENT_KEY]
    return hom.select(*wanted).repartition("id_obra").dropDuplicates(MOVEMENT_KEY)


def _artwork_order() -> Window:
    return Window.partitionBy("id_obra").orderBy("fecha_inicio", "id_historico_obra_movimiento")


def _hom(spark, base_dir):
    return read_table(spark, base_dir, HOM)


# --- featured rule -----------------------------------------------------------------

def rooms_with_several_featured(hom: DataFrame) -> DataFrame:
    """Rooms holding two or more open movements flagged exactly 'si'."""
    featured = distinct_movements(
        hom.where(F.col("fecha_fin").isNull() & (F.col("destacada") == "si")), *ROOM_IDS)
    return (featured.groupBy(*ROOM_IDS).agg(F.count(F.lit(1)).alias("n_destacadas"))
            .where(F.col("n_destacadas") >= 2))


def run_rooms_with_several_featured(spark: SparkSession, base_dir: str) -> DataFrame:
    return rooms_with_several_featured(_hom(spark, base_dir))


ROOMS_WITH_SEVERAL_FEATURED_SQL = """
SELECT id_museo_sala, id_estructura_fisica, id_sala, count(*) AS n_destacadas
FROM (SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento) * FROM historico_obra_movimiento
      WHERE fecha_fin IS NULL AND destacada = 'si' ORDER BY id_obra, id_historico_obra_movimiento)
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


# --- transfers and value changes -------------------------------------------------------

def artwork_transfer_flows(hom: DataFrame) -> DataFrame:
    """Consecutive movements of an artwork that change museum, counted per
    origin, destination and year of the later movement."""
    m = movements_by_artwork(hom, "fecha_inicio", "id_museo_sala")
    prev = F.lag("id_museo_sala").over(_artwork_order())
    moves = m.withColumn("desde_museo", prev).where(
        F.col("desde_museo").isNotNull() & (F.col("desde_museo") != F.col("id_museo_sala")))
    return (moves.groupBy("desde_museo", F.col("id_museo_sala").alias("hacia_museo"),
                          F.year("fecha_inicio").alias("ano"))
            .agg(F.count(F.lit(1)).alias("n_traslados")))


def run_artwork_transfer_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return artwork_transfer_flows(_hom(spark, base_dir))


_DISTINCT_HOM = """(SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento) * FROM historico_obra_movimiento
      ORDER BY id_obra, id_historico_obra_movimiento)"""

ARTWORK_TRANSFER_FLOWS_SQL = f"""
WITH m AS (SELECT id_obra, fecha_inicio, id_museo_sala,
                  lag(id_museo_sala) OVER (PARTITION BY id_obra ORDER BY fecha_inicio,
                                           id_historico_obra_movimiento) AS prev
           FROM {_DISTINCT_HOM})
SELECT prev AS desde_museo, id_museo_sala AS hacia_museo, CAST(year(fecha_inicio) AS INTEGER) AS ano,
       count(*) AS n_traslados
FROM m WHERE prev IS NOT NULL AND prev <> id_museo_sala GROUP BY 1, 2, 3
"""


def artwork_value_changes(hom: DataFrame) -> DataFrame:
    """For each movement after an artwork's first: previous value, own value
    and the difference."""
    m = movements_by_artwork(hom, "fecha_inicio", "valor_obra")
    w = _artwork_order()
    return (m.withColumn("_rn", F.row_number().over(w))
            .withColumn("valor_anterior", F.lag("valor_obra").over(w))
            .where(F.col("_rn") > 1)
            .select("id_obra", "id_historico_obra_movimiento", "valor_anterior", "valor_obra",
                    (F.col("valor_obra") - F.col("valor_anterior")).alias("cambio")))


def run_artwork_value_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return artwork_value_changes(_hom(spark, base_dir))


ARTWORK_VALUE_CHANGES_SQL = f"""
WITH m AS (SELECT id_obra, id_historico_obra_movimiento, valor_obra,
                  lag(valor_obra) OVER w AS valor_anterior, row_number() OVER w AS rn
           FROM {_DISTINCT_HOM}
           WINDOW w AS (PARTITION BY id_obra ORDER BY fecha_inicio, id_historico_obra_movimiento))
SELECT id_obra, id_historico_obra_movimiento, valor_anterior, valor_obra,
       CAST(valor_obra - valor_anterior AS DECIMAL(19,2)) AS cambio
FROM m WHERE rn > 1
"""


# --- acquisitions ------------------------------------------------------------------

def acquisitions_per_year(hom: DataFrame) -> DataFrame:
    """Artworks entering the network: each artwork's first movement grouped
    by museum, year and acquisition type as stored."""
    first = latest_per_key(
        hom.select("id_obra", "id_historico_obra_movimiento", "fecha_inicio", "id_museo_sala",
                   "tipo_obtencion"),
        ["id_obra"], [F.col("fecha_inicio").asc(), F.col("id_historico_obra_movimiento").asc()])
    return (first.groupBy(F.col("id_museo_sala").alias("id_museo"),
                          F.year("fecha_inicio").alias("ano"), "tipo_obtencion")
            .agg(F.count(F.lit(1)).alias("n_obras")))


def run_acquisitions_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return acquisitions_per_year(_hom(spark, base_dir))


ACQUISITIONS_PER_YEAR_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY id_obra ORDER BY fecha_inicio,
                                        id_historico_obra_movimiento) AS rn
           FROM historico_obra_movimiento)
SELECT id_museo_sala AS id_museo, CAST(year(fecha_inicio) AS INTEGER) AS ano, tipo_obtencion,
       count(*) AS n_obras
FROM f WHERE rn = 1 GROUP BY 1, 2, 3
"""


def acquisition_mix(hom: DataFrame) -> DataFrame:
    """Distinct movements and artworks per museum and acquisition type."""
    m = distinct_movements(hom, "id_museo_sala", "tipo_obtencion")
    return (m.groupBy(F.col("id_museo_sala").alias("id_museo"), "tipo_obtencion")
            .agg(F.count(F.lit(1)).alias("n_movimientos"),
                 F.count_distinct("id_obra").alias("n_obras")))


def run_acquisition_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return acquisition_mix(_hom(spark, base_dir))


ACQUISITION_MIX_SQL = f"""
SELECT id_museo_sala AS id_museo, tipo_obtencion, count(*) AS n_movimientos,
       count(DISTINCT id_obra) AS n_obras
FROM {_DISTINCT_HOM} GROUP BY 1, 2
"""


# --- staff -------------------------------------------------------------------------

def staff_movement_load(hom: DataFrame) -> DataFrame:
    """Per responsible staff id: movements, artworks, open movements and
    museums they answer for."""
    m = distinct_movements(hom, "id_empleado", "fecha_fin", "id_museo_empleado")
    return (m.groupBy("id_empleado")
            .agg(F.count(F.lit(1)).alias("n_movimientos"),
                 F.count_distinct("id_obra").alias("n_obras"),
                 F.count(F.when(F.col("fecha_fin").isNull(), 1)).alias("n_abiertos"),
                 F.count_distinct("id_museo_empleado").alias("n_museos")))


def run_staff_movement_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return staff_movement_load(_hom(spark, base_dir))


STAFF_MOVEMENT_LOAD_SQL = f"""
SELECT id_empleado, count(*) AS n_movimientos, count(DISTINCT id_obra) AS n_obras,
       count(*) FILTER (WHERE fecha_fin IS NULL) AS n_abiertos,
       count(DISTINCT id_museo_empleado) AS n_museos
FROM {_DISTINCT_HOM} GROUP BY 1
"""


# --- current placement -------------------------------------------------------------------

def current_movement_per_artwork(obra: DataFrame, hom: DataFrame) -> DataFrame:
    """Each artwork of ``obra`` with its current open movement (latest start,
    then highest id) and its number of open movements."""
    open_moves = movements_by_artwork(
        hom.where(F.col("fecha_fin").isNull()), "fecha_inicio", *ROOM_IDS, "valor_obra")
    w = Window.partitionBy("id_obra").orderBy(F.col("fecha_inicio").desc(),
                                              F.col("id_historico_obra_movimiento").desc())
    current = (open_moves.withColumn("_rn", F.row_number().over(w))
               .withColumn("n_abiertos", F.count(F.lit(1)).over(Window.partitionBy("id_obra")))
               .where(F.col("_rn") == 1).drop("_rn"))
    works = obra.select("id_obra").distinct()
    return (works.join(current, "id_obra", "left")
            .select("id_obra", "id_historico_obra_movimiento", "fecha_inicio", *ROOM_IDS,
                    "valor_obra", F.coalesce("n_abiertos", F.lit(0)).cast("bigint")
                    .alias("n_abiertos")))


def run_current_movement_per_artwork(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_movement_per_artwork(read_table(spark, base_dir, "obra"), _hom(spark, base_dir))


CURRENT_MOVEMENT_PER_ARTWORK_SQL = """
WITH o AS (SELECT DISTINCT id_obra FROM obra),
mv AS (SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento) * FROM historico_obra_movimiento
       WHERE fecha_fin IS NULL ORDER BY id_obra, id_historico_obra_movimiento),
r AS (SELECT *, row_number() OVER (PARTITION BY id_obra ORDER BY fecha_inicio DESC,
                                   id_historico_obra_movimiento DESC) AS rn,
             count(*) OVER (PARTITION BY id_obra) AS n FROM mv)
SELECT o.id_obra, r.id_historico_obra_movimiento, r.fecha_inicio, r.id_museo_sala,
       r.id_estructura_fisica, r.id_sala, r.valor_obra, coalesce(r.n, 0) AS n_abiertos
FROM o LEFT JOIN r ON r.id_obra = o.id_obra AND r.rn = 1
"""


def movements_as_of(hom: DataFrame, fecha: dt.date) -> DataFrame:
    """Per artwork, the movement valid on ``fecha`` (start on or before it,
    end NULL or on or after it; latest start, then highest id)."""
    d = F.lit(fecha).cast("date")
    valid = hom.where((F.col("fecha_inicio") <= d)
                      & (F.col("fecha_fin").isNull() | (F.col("fecha_fin") >= d)))
    cols = ["id_obra", "id_historico_obra_movimiento", "fecha_inicio", "fecha_fin", *ROOM_IDS]
    return latest_per_key(valid.select(*cols), ["id_obra"],
                          [F.col("fecha_inicio").desc(),
                           F.col("id_historico_obra_movimiento").desc()])


DEFAULT_AS_OF = dt.date(2024, 12, 31)


def run_movements_as_of(spark: SparkSession, base_dir: str,
                        fecha: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return movements_as_of(_hom(spark, base_dir), fecha)


MOVEMENTS_AS_OF_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY id_obra ORDER BY fecha_inicio DESC,
                                        id_historico_obra_movimiento DESC) AS rn
           FROM historico_obra_movimiento
           WHERE fecha_inicio <= DATE '2024-12-31' AND (fecha_fin IS NULL OR fecha_fin >= DATE '2024-12-31'))
SELECT id_obra, id_historico_obra_movimiento, fecha_inicio, fecha_fin, id_museo_sala,
       id_estructura_fisica, id_sala
FROM v WHERE rn = 1
"""


def room_occupancy_as_of(hom: DataFrame, fecha: dt.date) -> DataFrame:
    """Artworks per room on ``fecha``, each placed by its as-of movement."""
    return (movements_as_of(hom, fecha).groupBy(*ROOM_IDS)
            .agg(F.count(F.lit(1)).alias("n_obras")))


def run_room_occupancy_as_of(spark: SparkSession, base_dir: str,
                             fecha: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return room_occupancy_as_of(_hom(spark, base_dir), fecha)


ROOM_OCCUPANCY_AS_OF_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY id_obra ORDER BY fecha_inicio DESC,
                                        id_historico_obra_movimiento DESC) AS rn
           FROM historico_obra_movimiento
           WHERE fecha_inicio <= DATE '2024-12-31' AND (fecha_fin IS NULL OR fecha_fin >= DATE '2024-12-31'))
SELECT id_museo_sala, id_estructura_fisica, id_sala, count(*) AS n_obras
FROM v WHERE rn = 1 GROUP BY 1, 2, 3
"""


# --- lengths of stay ------------------------------------------------------------------

def artwork_stay_lengths(hom: DataFrame, hasta: dt.date = HORIZON_END) -> DataFrame:
    """Days each artwork spent in each museum: each movement lasts from its
    start up to, not including, the earlier of its end and ``hasta``."""
    m = distinct_movements(hom, "id_museo_sala", "fecha_inicio", "fecha_fin")
    limit = F.lit(hasta).cast("date")
    end = F.least(F.coalesce("fecha_fin", limit), limit)
    days = F.greatest(F.datediff(end, "fecha_inicio"), F.lit(0)).cast("bigint")
    return (m.groupBy("id_obra", "id_museo_sala")
            .agg(F.sum(days).alias("dias"), F.count(F.lit(1)).alias("n_movimientos")))


def run_artwork_stay_lengths(spark: SparkSession, base_dir: str,
                             hasta: dt.date = HORIZON_END) -> DataFrame:
    return artwork_stay_lengths(_hom(spark, base_dir), hasta)


ARTWORK_STAY_LENGTHS_SQL = f"""
SELECT id_obra, id_museo_sala,
       CAST(sum(greatest(date_diff('day', fecha_inicio,
            least(coalesce(fecha_fin, DATE '2025-12-31'), DATE '2025-12-31')), 0)) AS BIGINT) AS dias,
       count(*) AS n_movimientos
FROM {_DISTINCT_HOM} GROUP BY 1, 2
"""


# --- value on show ----------------------------------------------------------------------

def collection_value_by_museum(obra: DataFrame, hom: DataFrame) -> DataFrame:
    """Per museum: artworks whose current movement is there, their value and
    how many are featured."""
    cur = (current_movements(hom, "id_museo_sala", "valor_obra", "destacada")
           .join(obra.select("id_obra").distinct(), "id_obra", "left_semi"))
    return (cur.groupBy(F.col("id_museo_sala").alias("id_museo"))
            .agg(F.count(F.lit(1)).alias("n_obras"), F.sum("valor_obra").alias("valor_total"),
                 F.count(F.when(F.lower("destacada") == "si", 1)).alias("n_destacadas")))


def run_collection_value_by_museum(spark: SparkSession, base_dir: str) -> DataFrame:
    return collection_value_by_museum(read_table(spark, base_dir, "obra"), _hom(spark, base_dir))


_CURRENT_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_obra
        ORDER BY fecha_inicio DESC, id_historico_obra_movimiento DESC) AS rn
        FROM historico_obra_movimiento WHERE fecha_fin IS NULL) WHERE rn = 1)"""

COLLECTION_VALUE_BY_MUSEUM_SQL = f"""
SELECT id_museo_sala AS id_museo, count(*) AS n_obras,
       CAST(sum(valor_obra) AS DECIMAL(28,2)) AS valor_total,
       count(*) FILTER (WHERE lower(destacada) = 'si') AS n_destacadas
FROM {_CURRENT_SQL} c WHERE id_obra IN (SELECT id_obra FROM obra) GROUP BY 1
"""


def artist_portfolio(artista: DataFrame, art_obra: DataFrame, obra: DataFrame,
                     hom: DataFrame) -> DataFrame:
    """Per artist: credited artworks, how many are on show now and their
    current total value (an artwork with several artists counts for each)."""
    credits = known_credits(art_obra, obra=obra)
    cur = current_movements(hom, "valor_obra")
    per_artist = (credits.join(cur, "id_obra", "left").groupBy("id_artista")
                  .agg(F.count(F.lit(1)).alias("n_obras"),
                       F.count("id_historico_obra_movimiento").alias("n_expuestas"),
                       F.sum("valor_obra").alias("valor_actual")))
    zero = F.lit(0).cast("bigint")
    return (artista.select("id_artista").join(per_artist, "id_artista", "left")
            .select("id_artista", F.coalesce("n_obras", zero).alias("n_obras"),
                    F.coalesce("n_expuestas", zero).alias("n_expuestas"), "valor_actual"))


def run_artist_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    return artist_portfolio(*[read_table(spark, base_dir, n)
                              for n in ("artista", "art_obra", "obra", HOM)])


ARTIST_PORTFOLIO_SQL = f"""
WITH cr AS (SELECT DISTINCT id_artista, id_obra FROM art_obra WHERE id_obra IN (SELECT id_obra FROM obra)),
p AS (SELECT cr.id_artista, count(*) AS n_obras, count(c.id_historico_obra_movimiento) AS n_expuestas,
             sum(c.valor_obra) AS valor
      FROM cr LEFT JOIN {_CURRENT_SQL} c ON c.id_obra = cr.id_obra GROUP BY 1)
SELECT a.id_artista, coalesce(p.n_obras, 0) AS n_obras, coalesce(p.n_expuestas, 0) AS n_expuestas,
       CAST(p.valor AS DECIMAL(28,2)) AS valor_actual
FROM artista a LEFT JOIN p ON p.id_artista = a.id_artista
"""


def artworks_without_artist(obra: DataFrame, art_obra: DataFrame, artista: DataFrame) -> DataFrame:
    """Artworks with no credit to an artist present in ``artista``."""
    return (obra.select("id_obra", "nombre_obra").dropDuplicates(["id_obra"])
            .join(known_credits(art_obra, artista), "id_obra", "left_anti"))


def run_artworks_without_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    return artworks_without_artist(*[read_table(spark, base_dir, n)
                                     for n in ("obra", "art_obra", "artista")])


ARTWORKS_WITHOUT_ARTIST_SQL = """
SELECT DISTINCT id_obra, nombre_obra FROM obra o
WHERE NOT EXISTS (SELECT 1 FROM art_obra c JOIN artista a ON a.id_artista = c.id_artista
                  WHERE c.id_obra = o.id_obra)
"""


def artists_without_artworks(artista: DataFrame, art_obra: DataFrame, obra: DataFrame) -> DataFrame:
    """Artists with no credit to an artwork present in ``obra``."""
    return (artista.select("id_artista", "nombre_artista", "apellido_artista")
            .join(known_credits(art_obra, obra=obra), "id_artista", "left_anti"))


def run_artists_without_artworks(spark: SparkSession, base_dir: str) -> DataFrame:
    return artists_without_artworks(*[read_table(spark, base_dir, n)
                                      for n in ("artista", "art_obra", "obra")])


ARTISTS_WITHOUT_ARTWORKS_SQL = """
SELECT id_artista, nombre_artista, apellido_artista FROM artista a
WHERE NOT EXISTS (SELECT 1 FROM art_obra c JOIN obra o ON o.id_obra = c.id_obra
                  WHERE c.id_artista = a.id_artista)
"""


def artist_museum_presence(artista: DataFrame, art_obra: DataFrame, obra: DataFrame,
                           hom: DataFrame, museo: DataFrame) -> DataFrame:
    """Per artist and museum, how many of the artist's credited artworks are
    on show there now (their current movement is in that museum); artists
    and museums must be known. One row per pair with at least one artwork."""
    credits = known_credits(art_obra, artista, obra)
    cur = current_movements(hom, "id_museo_sala")
    return (credits.join(cur, "id_obra")
            .join(museo.select(F.col("id_museo").alias("id_museo_sala")), "id_museo_sala", "left_semi")
            .groupBy("id_artista", F.col("id_museo_sala").alias("id_museo"))
            .agg(F.count(F.lit(1)).alias("n_obras")))


def run_artist_museum_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    return artist_museum_presence(*[read_table(spark, base_dir, n)
                                    for n in ("artista", "art_obra", "obra", HOM, "museo")])


ARTIST_MUSEUM_PRESENCE_SQL = f"""
WITH cr AS (SELECT DISTINCT id_artista, id_obra FROM art_obra
            WHERE id_artista IN (SELECT id_artista FROM artista) AND id_obra IN (SELECT id_obra FROM obra))
SELECT cr.id_artista, c.id_museo_sala AS id_museo, count(*) AS n_obras
FROM cr JOIN {_CURRENT_SQL} c ON c.id_obra = cr.id_obra
WHERE c.id_museo_sala IN (SELECT id_museo FROM museo)
GROUP BY 1, 2
"""
