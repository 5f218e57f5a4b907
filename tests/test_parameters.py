"""Jobs with non-default parameters against SQL statements written here."""

import datetime as dt

import pytest

from tests.compare import assert_same
from vitrina.plans import catalogue, history, movements
from vitrina.sources.tables import read_table

DISTINCT_TICKETS = "(SELECT DISTINCT id_ticket, id_museo, precio, fecha_hora_ticket FROM ticket)"


def _first_id(spark, table_dir, table, col):
    return read_table(spark, table_dir, table).agg({col: "min"}).first()[0]


def test_cards_for_one_entity(spark, table_dir, duck):
    artist = _first_id(spark, table_dir, "art_obra", "id_artista")
    assert_same(catalogue.run_artist_card(spark, table_dir, artist_id=artist), duck,
                f"SELECT * FROM ({catalogue.ARTIST_CARD_SQL}) WHERE id_artista = {artist}")
    work = _first_id(spark, table_dir, "art_obra", "id_obra")
    assert_same(catalogue.run_artwork_current_card(spark, table_dir, artwork_id=work), duck,
                f"SELECT * FROM ({catalogue.ARTWORK_CURRENT_CARD_SQL}) WHERE id_obra = {work}")
    name = read_table(spark, table_dir, "obra").where(f"id_obra = {work}").first()["nombre_obra"]
    escaped = name.replace("'", "''")
    assert_same(catalogue.run_artwork_history(spark, table_dir, name=name), duck,
                f"SELECT * FROM ({catalogue.ARTWORK_HISTORY_SQL}) WHERE nombre_obra = '{escaped}'")


def test_room_tour_one_room(spark, table_dir, duck):
    assert_same(catalogue.run_room_tour(spark, table_dir, museum_id=7, room_id=1), duck,
                f"SELECT * FROM ({catalogue.ROOM_TOUR_SQL}) WHERE id_museo = 7 AND id_sala = 1")


def test_as_of_other_date_and_stay_limit(spark, table_dir, duck):
    fecha = dt.date(2015, 6, 30)
    assert_same(movements.run_movements_as_of(spark, table_dir, fecha), duck,
                movements.MOVEMENTS_AS_OF_SQL.replace("2024-12-31", "2015-06-30"))
    assert_same(movements.run_artwork_stay_lengths(spark, table_dir, dt.date(2020, 1, 1)), duck,
                movements.ARTWORK_STAY_LENGTHS_SQL.replace("2025-12-31", "2020-01-01"))


def test_renumber_open_scope_with_cap(spark, table_dir, duck, tmp_path):
    df = history.run_renumber_positions(spark, table_dir, scope="open", cap=True,
                                        out_dir=str(tmp_path))
    sql = """
    WITH m AS (SELECT DISTINCT ON (id_obra, id_historico_obra_movimiento) * FROM historico_obra_movimiento
               ORDER BY id_obra, id_historico_obra_movimiento),
    top AS (SELECT id_museo_coleccion, coalesce(max(orden_recomendado), 0) + 1 AS cap FROM m GROUP BY 1),
    r AS (SELECT id_obra, id_historico_obra_movimiento,
                 row_number() OVER (PARTITION BY id_museo_coleccion ORDER BY orden_recomendado ASC NULLS LAST,
                                    id_historico_obra_movimiento, id_obra) AS rn
          FROM m WHERE fecha_fin IS NULL)
    SELECT m.id_obra, m.id_historico_obra_movimiento, m.id_museo_coleccion, m.orden_recomendado,
           CASE WHEN r.rn IS NOT NULL THEN least(r.rn, top.cap) END AS nuevo_orden
    FROM m LEFT JOIN r USING (id_obra, id_historico_obra_movimiento)
    JOIN top USING (id_museo_coleccion)"""
    assert_same(df, duck, sql)
    snapshot = spark.read.parquet(str(tmp_path / "historico_obra_movimiento"))
    assert snapshot.count() == df.count()
