"""Catalogue reports: artists, artworks, where they hang and what is featured.

Artworks, credits, artists and movements grow with the collection and are
joined on artwork or artist ids (sort-merge joins on high-cardinality keys;
adaptive execution splits a popular artist's partition if it is skewed).
Museums, rooms and collections are fixed-size dimensions that Spark
broadcasts under its size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.dates import completed_years
from vitrina.functions.text import concat_lenient, concat_strict, contains_ci
from vitrina.plans.common import distinct_movements
from vitrina.sources.tables import read_table

ROOM_IDS = ["id_museo_sala", "id_estructura_fisica", "id_sala"]
COLLECTION_IDS = ["id_museo_coleccion", "id_estructura_org_coleccion", "id_coleccion"]


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def known_credits(art_obra: DataFrame, artista: DataFrame | None = None,
                  obra: DataFrame | None = None) -> DataFrame:
    """Distinct (artist, artwork) credits, kept only where the artist and/or
    the artwork exist."""
    credits = art_obra.select("id_artista", "id_obra").distinct()
    if artista is not None:
        credits = credits.join(artista.select("id_artista"), "id_artista", "left_semi")
    if obra is not None:
        credits = credits.join(obra.select("id_obra"), "id_obra", "left_semi")
    return credits


def museum_names(museo: DataFrame, alias: str) -> DataFrame:
    return museo.select(F.col("id_museo").alias("id_museo_sala"), F.col("nombre").alias(alias))


def room_names(sala: DataFrame, alias: str = "nombre_sala") -> DataFrame:
    return (sala.select(F.col("id_museo").alias("id_museo_sala"), "id_estructura_fisica",
                        "id_sala", F.col("nombre_sala").alias(alias))
            .dropDuplicates(ROOM_IDS))


def collection_names(coleccion: DataFrame, alias: str = "nombre_coleccion") -> DataFrame:
    return (coleccion.select(F.col("id_museo").alias("id_museo_coleccion"),
                             F.col("id_estructura_org").alias("id_estructura_org_coleccion"),
                             "id_coleccion", F.col("nombre_coleccion").alias(alias))
            .dropDuplicates(COLLECTION_IDS))


# --- artist card ---------------------------------------------------------------

def artist_card(artista: DataFrame, art_obra: DataFrame, obra: DataFrame, hom: DataFrame,
                museo: DataFrame, coleccion: DataFrame, artist_id: int | None = None) -> DataFrame:
    """Each known credit with the artwork's open movements, their collection
    and museum (one row with NULL movement columns when none is open)."""
    artists = artista.select("id_artista", "nombre_artista", "apellido_artista",
                             "fecha_nacimiento", "fecha_muerte", "apodo_artista",
                             "descripcion_estilo_tecnicas")
    works = obra.select("id_obra", "nombre_obra", "dimensiones",
                        "estilo_descripcion").dropDuplicates(["id_obra"])
    if artist_id is not None:
        artists = artists.where(F.col("id_artista") == artist_id)
    credits = known_credits(art_obra, artists, works)
    open_moves = (distinct_movements(hom.where(F.col("fecha_fin").isNull()),
                                     "id_museo_sala", *COLLECTION_IDS))
    return (credits.join(artists, "id_artista").join(works, "id_obra")
            .join(open_moves, "id_obra", "left")
            .join(collection_names(coleccion), COLLECTION_IDS, "left")
            .join(museum_names(museo, "nombre_museo"), "id_museo_sala", "left")
            .select("id_artista", "nombre_artista", "apellido_artista", "fecha_nacimiento",
                    "fecha_muerte", "apodo_artista", "descripcion_estilo_tecnicas", "id_obra",
                    "nombre_obra", "dimensiones", "estilo_descripcion",
                    "id_historico_obra_movimiento", "nombre_coleccion", "nombre_museo"))


def run_artist_card(spark: SparkSession, base_dir: str, artist_id: int | None = None) -> DataFrame:
    return artist_card(*_tables(spark, base_dir, "artista", "art_obra", "obra",
                                "historico_obra_movimiento", "museo", "coleccion_permanente"),
                       artist_id=artist_id)


ARTIST_CARD_SQL = """
WITH ob AS (SELECT DISTINCT ON (id_obra) * FROM obra ORDER BY id_obra),
cr AS (SELECT DISTINCT id_artista, id_obra FROM art_obra
       WHERE id_artista IN (SELECT id_artista FROM artista) AND id_obra IN (SELECT id_obra FROM obra)),
mv AS (SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento) * FROM historico_obra_movimiento
       WHERE fecha_fin IS NULL ORDER BY id_obra, id_historico_obra_movimiento),
co AS (SELECT DISTINCT ON (id_museo, id_estructura_org, id_coleccion) * FROM coleccion_permanente
       ORDER BY id_museo, id_estructura_org, id_coleccion)
SELECT a.id_artista, a.nombre_artista, a.apellido_artista, a.fecha_nacimiento, a.fecha_muerte,
       a.apodo_artista, a.descripcion_estilo_tecnicas, o.id_obra, o.nombre_obra, o.dimensiones,
       o.estilo_descripcion, mv.id_historico_obra_movimiento, co.nombre_coleccion,
       m.nombre AS nombre_museo
FROM cr JOIN artista a ON a.id_artista = cr.id_artista JOIN ob o ON o.id_obra = cr.id_obra
LEFT JOIN mv ON mv.id_obra = o.id_obra
LEFT JOIN co ON co.id_museo = mv.id_museo_coleccion AND co.id_estructura_org = mv.id_estructura_org_coleccion
            AND co.id_coleccion = mv.id_coleccion
LEFT JOIN museo m ON m.id_museo = mv.id_museo_sala
"""


# --- full movement history of artworks -------------------------------------------------

def artwork_history(obra: DataFrame, art_obra: DataFrame, artista: DataFrame, hom: DataFrame,
                    museo: DataFrame, sala: DataFrame, coleccion: DataFrame,
                    name: str | None = None) -> DataFrame:
    """Every artwork with each credit (or none) and each movement (or none),
    naming artist, museum, room, collection and responsible staff id."""
    works = obra.dropDuplicates(["id_obra"])
    if name is not None:
        works = works.where(F.col("nombre_obra") == name)
    credits = art_obra.select("id_artista", "id_obra").distinct()
    artists = artista.select(
        "id_artista",
        concat_strict("nombre_artista", F.lit(" "), "apellido_artista").alias("nombre_completo_artista"),
        "apodo_artista")
    moves = distinct_movements(hom, "fecha_inicio", "fecha_fin", "tipo_obtencion", "valor_obra",
                               "destacada", *ROOM_IDS, *COLLECTION_IDS, "id_empleado")
    return (works.join(credits, "id_obra", "left")
            .join(artists, "id_artista", "left")
            .join(moves, "id_obra", "left")
            .join(museum_names(museo, "nombre_museo"), "id_museo_sala", "left")
            .join(room_names(sala), ROOM_IDS, "left")
            .join(collection_names(coleccion), COLLECTION_IDS, "left")
            .select("id_obra", "nombre_obra", "tipo_obra", "fecha_periodo", "dimensiones",
                    "estilo_descripcion", "descripcion_materiales_tecnicas", "id_artista",
                    "nombre_completo_artista", "apodo_artista", "id_historico_obra_movimiento",
                    F.col("fecha_inicio").alias("fecha_inicio_movimiento"),
                    F.col("fecha_fin").alias("fecha_fin_movimiento"), "tipo_obtencion",
                    "valor_obra", "destacada", "nombre_museo", "nombre_sala", "nombre_coleccion",
                    "id_empleado"))


def run_artwork_history(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    return artwork_history(*_tables(spark, base_dir, "obra", "art_obra", "artista",
                                    "historico_obra_movimiento", "museo", "sala_exposicion",
                                    "coleccion_permanente"), name=name)


ARTWORK_HISTORY_SQL = """
WITH ob AS (SELECT DISTINCT ON (id_obra) * FROM obra ORDER BY id_obra),
cr AS (SELECT DISTINCT id_artista, id_obra FROM art_obra),
mv AS (SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento) * FROM historico_obra_movimiento
       ORDER BY id_obra, id_historico_obra_movimiento),
sa AS (SELECT DISTINCT ON (id_museo, id_estructura_fisica, id_sala) * FROM sala_exposicion
       ORDER BY id_museo, id_estructura_fisica, id_sala),
co AS (SELECT DISTINCT ON (id_museo, id_estructura_org, id_coleccion) * FROM coleccion_permanente
       ORDER BY id_museo, id_estructura_org, id_coleccion)
SELECT o.id_obra, o.nombre_obra, o.tipo_obra, o.fecha_periodo, o.dimensiones, o.estilo_descripcion,
       o.descripcion_materiales_tecnicas, cr.id_artista,
       a.nombre_artista || ' ' || a.apellido_artista AS nombre_completo_artista, a.apodo_artista,
       mv.id_historico_obra_movimiento, mv.fecha_inicio AS fecha_inicio_movimiento,
       mv.fecha_fin AS fecha_fin_movimiento, mv.tipo_obtencion, mv.valor_obra, mv.destacada,
       m.nombre AS nombre_museo, sa.nombre_sala, co.nombre_coleccion, mv.id_empleado
FROM ob o LEFT JOIN cr ON cr.id_obra = o.id_obra
LEFT JOIN artista a ON a.id_artista = cr.id_artista
LEFT JOIN mv ON mv.id_obra = o.id_obra
LEFT JOIN museo m ON m.id_museo = mv.id_museo_sala
LEFT JOIN sa ON sa.id_museo = mv.id_museo_sala AND sa.id_estructura_fisica = mv.id_estructura_fisica
            AND sa.id_sala = mv.id_sala
LEFT JOIN co ON co.id_museo = mv.id_museo_coleccion AND co.id_estructura_org = mv.id_estructura_org_coleccion
            AND co.id_coleccion = mv.id_coleccion
"""


# --- featured itinerary ---------------------------------------------------------------

def featured_itinerary(hom: DataFrame, obra: DataFrame, sala: DataFrame, museo: DataFrame,
                       museum_text: str | None = None) -> DataFrame:
    """Distinct featured artworks on show, with room and position, in museums
    whose name contains ``museum_text`` (case-insensitive; ``%`` and ``_`` are
    wildcards; NULL or empty matches all)."""
    moves = (hom.where(F.col("fecha_fin").isNull() & (F.lower("destacada") == "si"))
             .select("id_obra", *ROOM_IDS, "orden_recomendado"))
    museums = (museo.where(contains_ci("nombre", museum_text))
               .select(F.col("id_museo").alias("id_museo_sala")))
    works = obra.select("id_obra", "nombre_obra").dropDuplicates(["id_obra"])
    return (moves.join(museums, "id_museo_sala")
            .join(works, "id_obra")
            .join(room_names(sala), ROOM_IDS)
            .select(F.col("id_museo_sala").alias("id_museo"), "nombre_obra", "nombre_sala",
                    "orden_recomendado")
            .distinct())


def run_featured_itinerary(spark: SparkSession, base_dir: str,
                           museum_text: str | None = None) -> DataFrame:
    return featured_itinerary(*_tables(spark, base_dir, "historico_obra_movimiento", "obra",
                                       "sala_exposicion", "museo"), museum_text=museum_text)


FEATURED_ITINERARY_SQL = """
SELECT DISTINCT m.id_museo, o.nombre_obra, s.nombre_sala, h.orden_recomendado
FROM historico_obra_movimiento h
JOIN obra o ON o.id_obra = h.id_obra
JOIN sala_exposicion s ON s.id_museo = h.id_museo_sala AND s.id_estructura_fisica = h.id_estructura_fisica
                       AND s.id_sala = h.id_sala
JOIN museo m ON m.id_museo = s.id_museo
WHERE h.fecha_fin IS NULL AND lower(h.destacada) = 'si'
"""


# --- collection itinerary ---------------------------------------------------------------

def collection_itinerary(hom: DataFrame, coleccion: DataFrame, sala: DataFrame, museo: DataFrame,
                         museum_text: str | None = None) -> DataFrame:
    """Collections and the rooms that show them now, with their positions.

    A room shows a collection if an open movement names both; its position is the
    lowest of these movements. A collection on loan is listed under the museum
    that shows it. ``museum_text`` is sought in that museum's name, ignoring case,
    with ``%`` and ``_`` as wildcards; NULL matches all museums, empty text none.
    """
    shown = (hom.where(F.col("fecha_fin").isNull()).groupBy(*ROOM_IDS, *COLLECTION_IDS)
             .agg(F.min("orden_recomendado").alias("orden_recorrido_sala")))
    museums = museo.where(F.lit(False) if museum_text == "" else contains_ci("nombre", museum_text))
    collections = coleccion.select(
        F.col("id_museo").alias("id_museo_coleccion"), F.col("id_estructura_org").alias("id_estructura_org_coleccion"),
        "id_coleccion", "nombre_coleccion", "descripcion_caracteristica",
        F.col("orden_recorrido").alias("orden_recorrido_coleccion"))
    return (shown.join(museum_names(museums, "nombre"), "id_museo_sala")
            .join(room_names(sala), ROOM_IDS).join(collections, COLLECTION_IDS)
            .select(F.col("id_museo_sala").alias("id_museo"), "nombre", "nombre_coleccion",
                    "descripcion_caracteristica", "orden_recorrido_coleccion", "nombre_sala", "orden_recorrido_sala")
            .distinct())


def run_collection_itinerary(spark: SparkSession, base_dir: str, museum_text: str | None = None) -> DataFrame:
    return collection_itinerary(*_tables(spark, base_dir, "historico_obra_movimiento", "coleccion_permanente",
                                         "sala_exposicion", "museo"), museum_text=museum_text)


COLLECTION_ITINERARY_SQL = """
WITH h AS (SELECT id_museo_sala, id_estructura_fisica, id_sala, id_museo_coleccion, id_estructura_org_coleccion,
                  id_coleccion, min(orden_recomendado) AS orden_recorrido_sala
           FROM historico_obra_movimiento WHERE fecha_fin IS NULL GROUP BY ALL)
SELECT DISTINCT m.id_museo, m.nombre, c.nombre_coleccion, c.descripcion_caracteristica,
       c.orden_recorrido AS orden_recorrido_coleccion, s.nombre_sala, h.orden_recorrido_sala
FROM h JOIN museo m ON m.id_museo = h.id_museo_sala
JOIN sala_exposicion s ON s.id_museo = h.id_museo_sala AND s.id_estructura_fisica = h.id_estructura_fisica
                       AND s.id_sala = h.id_sala
JOIN coleccion_permanente c ON c.id_museo = h.id_museo_coleccion
     AND c.id_estructura_org = h.id_estructura_org_coleccion AND c.id_coleccion = h.id_coleccion
"""


# --- current card per artwork ------------------------------------------------------------

def artwork_current_card(obra: DataFrame, art_obra: DataFrame, artista: DataFrame,
                         hom: DataFrame, museo: DataFrame, sala: DataFrame,
                         coleccion: DataFrame, artwork_id: int | None = None) -> DataFrame:
    """Per artwork and known artist: technique, period and the open movement's
    value, museum, room, structure, collection and featured flag."""
    works = obra.select("id_obra", "nombre_obra",
                        F.col("descripcion_materiales_tecnicas").alias("tecnica"),
                        F.col("fecha_periodo").alias("periodo")).dropDuplicates(["id_obra"])
    if artwork_id is not None:
        works = works.where(F.col("id_obra") == artwork_id)
    artists = artista.select("id_artista", concat_lenient(
        "nombre_artista", F.lit(" "), "apellido_artista").alias("artista"))
    credits = known_credits(art_obra).join(artists, "id_artista")
    moves = distinct_movements(hom.where(F.col("fecha_fin").isNull()), "valor_obra", "destacada",
                               *ROOM_IDS, *COLLECTION_IDS)
    return (works.join(credits, "id_obra")
            .join(moves, "id_obra", "left")
            .join(museum_names(museo, "museo"), "id_museo_sala", "left")
            .join(room_names(sala, "sala"), ROOM_IDS, "left")
            .join(collection_names(coleccion, "coleccion"), COLLECTION_IDS, "left")
            .select("id_obra", "nombre_obra", "tecnica", "periodo", "id_artista", "artista",
                    "id_historico_obra_movimiento", F.col("valor_obra").alias("valor"), "museo",
                    "sala", "id_estructura_fisica", "coleccion", "destacada"))


def run_artwork_current_card(spark: SparkSession, base_dir: str,
                             artwork_id: int | None = None) -> DataFrame:
    return artwork_current_card(*_tables(spark, base_dir, "obra", "art_obra", "artista",
                                         "historico_obra_movimiento", "museo", "sala_exposicion",
                                         "coleccion_permanente"), artwork_id=artwork_id)


ARTWORK_CURRENT_CARD_SQL = """
WITH ob AS (SELECT DISTINCT ON (id_obra) * FROM obra ORDER BY id_obra),
cr AS (SELECT DISTINCT id_artista, id_obra FROM art_obra),
mv AS (SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento) * FROM historico_obra_movimiento
       WHERE fecha_fin IS NULL ORDER BY id_obra, id_historico_obra_movimiento),
sa AS (SELECT DISTINCT ON (id_museo, id_estructura_fisica, id_sala) * FROM sala_exposicion
       ORDER BY id_museo, id_estructura_fisica, id_sala),
co AS (SELECT DISTINCT ON (id_museo, id_estructura_org, id_coleccion) * FROM coleccion_permanente
       ORDER BY id_museo, id_estructura_org, id_coleccion)
SELECT o.id_obra, o.nombre_obra, o.descripcion_materiales_tecnicas AS tecnica,
       o.fecha_periodo AS periodo, a.id_artista,
       coalesce(a.nombre_artista, '') || ' ' || coalesce(a.apellido_artista, '') AS artista,
       mv.id_historico_obra_movimiento, mv.valor_obra AS valor, m.nombre AS museo,
       sa.nombre_sala AS sala, mv.id_estructura_fisica, co.nombre_coleccion AS coleccion,
       mv.destacada
FROM ob o JOIN cr ON cr.id_obra = o.id_obra JOIN artista a ON a.id_artista = cr.id_artista
LEFT JOIN mv ON mv.id_obra = o.id_obra
LEFT JOIN museo m ON m.id_museo = mv.id_museo_sala
LEFT JOIN sa ON sa.id_museo = mv.id_museo_sala AND sa.id_estructura_fisica = mv.id_estructura_fisica
            AND sa.id_sala = mv.id_sala
LEFT JOIN co ON co.id_museo = mv.id_museo_coleccion AND co.id_estructura_org = mv.id_estructura_org_coleccion
            AND co.id_coleccion = mv.id_coleccion
"""


# --- room tour -------------------------------------------------------------------------

def room_tour(hom: DataFrame, obra: DataFrame, art_obra: DataFrame, artista: DataFrame,
              museum_id: int | None = None, room_id: int | None = None) -> DataFrame:
    """Open movements of each room (museum id, room id) with position,
    artwork, each known artist and the featured flag."""
    moves = distinct_movements(hom.where(F.col("fecha_fin").isNull()),
                               "id_museo_sala", "id_sala", "orden_recomendado", "destacada")
    if museum_id is not None:
        moves = moves.where(F.col("id_museo_sala") == museum_id)
    if room_id is not None:
        moves = moves.where(F.col("id_sala") == room_id)
    works = obra.select("id_obra", "nombre_obra").dropDuplicates(["id_obra"])
    artists = artista.select("id_artista", concat_lenient(
        "nombre_artista", F.lit(" "), "apellido_artista").alias("artista"))
    credits = known_credits(art_obra).join(artists, "id_artista")
    return (moves.join(works, "id_obra").join(credits, "id_obra")
            .select(F.col("id_museo_sala").alias("id_museo"), "id_sala", "id_obra",
                    "id_historico_obra_movimiento", "id_artista",
                    F.col("orden_recomendado").alias("orden"), "nombre_obra", "artista",
                    "destacada"))


def run_room_tour(spark: SparkSession, base_dir: str, museum_id: int | None = None,
                  room_id: int | None = None) -> DataFrame:
    return room_tour(*_tables(spark, base_dir, "historico_obra_movimiento", "obra", "art_obra",
                              "artista"), museum_id=museum_id, room_id=room_id)


ROOM_TOUR_SQL = """
WITH ob AS (SELECT DISTINCT ON (id_obra) * FROM obra ORDER BY id_obra),
cr AS (SELECT DISTINCT id_artista, id_obra FROM art_obra),
mv AS (SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento) * FROM historico_obra_movimiento
       WHERE fecha_fin IS NULL ORDER BY id_obra, id_historico_obra_movimiento)
SELECT mv.id_museo_sala AS id_museo, mv.id_sala, mv.id_obra, mv.id_historico_obra_movimiento,
       a.id_artista, mv.orden_recomendado AS orden, o.nombre_obra,
       coalesce(a.nombre_artista, '') || ' ' || coalesce(a.apellido_artista, '') AS artista,
       mv.destacada
FROM mv JOIN ob o ON o.id_obra = mv.id_obra JOIN cr ON cr.id_obra = mv.id_obra
JOIN artista a ON a.id_artista = cr.id_artista
"""


# --- featured artworks on show now -------------------------------------------------------

def current_featured(hom: DataFrame, obra: DataFrame, art_obra: DataFrame, artista: DataFrame,
                     museo: DataFrame, sala: DataFrame) -> DataFrame:
    """Open movements flagged exactly 'si', with artwork, each known artist,
    museum, structure and room."""
    moves = distinct_movements(
        hom.where(F.col("fecha_fin").isNull() & (F.col("destacada") == "si")), *ROOM_IDS)
    works = obra.select("id_obra", "nombre_obra").dropDuplicates(["id_obra"])
    artists = artista.select("id_artista", concat_lenient(
        "nombre_artista", F.lit(" "), "apellido_artista").alias("artista"))
    credits = known_credits(art_obra).join(artists, "id_artista")
    return (moves.join(works, "id_obra").join(credits, "id_obra")
            .join(museum_names(museo, "museo"), "id_museo_sala")
            .join(room_names(sala, "sala"), ROOM_IDS)
            .select("id_obra", "id_historico_obra_movimiento", "id_artista", "nombre_obra",
                    "artista", "museo", "id_estructura_fisica", "sala"))


def run_current_featured(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_featured(*_tables(spark, base_dir, "historico_obra_movimiento", "obra",
                                     "art_obra", "artista", "museo", "sala_exposicion"))


CURRENT_FEATURED_SQL = """
WITH ob AS (SELECT DISTINCT ON (id_obra) * FROM obra ORDER BY id_obra),
cr AS (SELECT DISTINCT id_artista, id_obra FROM art_obra),
mv AS (SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento) * FROM historico_obra_movimiento
       WHERE fecha_fin IS NULL AND destacada = 'si' ORDER BY id_obra, id_historico_obra_movimiento),
sa AS (SELECT DISTINCT ON (id_museo, id_estructura_fisica, id_sala) * FROM sala_exposicion
       ORDER BY id_museo, id_estructura_fisica, id_sala)
SELECT mv.id_obra, mv.id_historico_obra_movimiento, a.id_artista, o.nombre_obra,
       coalesce(a.nombre_artista, '') || ' ' || coalesce(a.apellido_artista, '') AS artista,
       m.nombre AS museo, mv.id_estructura_fisica, sa.nombre_sala AS sala
FROM mv JOIN ob o ON o.id_obra = mv.id_obra JOIN cr ON cr.id_obra = mv.id_obra
JOIN artista a ON a.id_artista = cr.id_artista
JOIN museo m ON m.id_museo = mv.id_museo_sala
JOIN sa ON sa.id_museo = mv.id_museo_sala AND sa.id_estructura_fisica = mv.id_estructura_fisica
       AND sa.id_sala = mv.id_sala
"""


# --- artists' ages ---------------------------------------------------------------------

def artist_age_at_death(artista: DataFrame) -> DataFrame:
    """Completed years from birth to death for artists whose death follows
    their birth."""
    ok = artista.where(F.col("fecha_nacimiento").isNotNull() & F.col("fecha_muerte").isNotNull()
                       & (F.col("fecha_muerte") > F.col("fecha_nacimiento")))
    return ok.select("id_artista", completed_years("fecha_nacimiento", "fecha_muerte").alias("edad"))


def run_artist_age_at_death(spark: SparkSession, base_dir: str) -> DataFrame:
    return artist_age_at_death(read_table(spark, base_dir, "artista"))


ARTIST_AGE_AT_DEATH_SQL = """
SELECT id_artista, CAST(date_part('year', age(fecha_muerte, fecha_nacimiento)) AS INTEGER) AS edad
FROM artista WHERE fecha_muerte > fecha_nacimiento
"""
