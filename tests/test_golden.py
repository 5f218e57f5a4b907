"""Hand-worked cases on rows built here: ticket rule order and prices,
greedy event admission, name search with wildcards, tenure years."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from vitrina.operators.admission import admit_intervals
from vitrina.plans import catalogue, events

H = 3_600_000_000


def _events(spark, rows):
    return spark.createDataFrame(rows, "id_evento long, id_museo long, fecha_inicio_evento date, "
                                 "fecha_fin_evento date, nombre_evento string")


def test_event_admission_is_greedy(spark):
    def d(day):
        return dt.date(2025, 1, day)
    museo = spark.createDataFrame([(1,), (2,)], "id_museo long")
    reqs = _events(spark, [
        (1, 1, d(1), d(5), "a"), (2, 1, d(5), d(9), "b"), (3, 1, d(8), d(12), "c"),
        (4, 1, d(20), d(20), "one day"),             # bad date order, blocks nothing
        (5, 1, d(20), d(22), "x" * 151),              # too long, blocks nothing
        (6, 1, d(21), d(25), "e"),
        (7, 9, d(1), d(3), "unknown museum"),
        (8, 2, d(3), d(4), "f"),
    ])
    got = {r.id_evento: r.reason for r in events.event_decisions(reqs, museo).collect()}
    assert got == {1: None, 2: "overlap", 3: None, 4: "bad_date_order", 5: "too_long",
                   6: None, 7: "orphan", 8: None}


def test_admission_respects_earlier_admitted(spark):
    def d(day):
        return dt.date(2025, 3, day)
    prior = spark.createDataFrame([(1, 100, d(10), d(12))],
                                  "id_museo long, id_evento long, fecha_inicio_evento date, fecha_fin_evento date")
    reqs = spark.createDataFrame([(1, 101, d(12), d(14)), (1, 102, d(13), d(15)), (1, 103, d(1), d(2))],
                                 "id_museo long, id_evento long, fecha_inicio_evento date, fecha_fin_evento date")
    got = {r.id_evento: r.reason for r in admit_intervals(
        reqs, ["id_museo"], "id_evento", "id_evento", "fecha_inicio_evento", "fecha_fin_evento",
        admitted=prior).collect()}
    assert got == {101: "overlap", 102: None, 103: None}


def test_featured_itinerary_search_text(spark):
    museo = spark.createDataFrame([(1, "MUSEO_DEL 100% ARTE "), (2, "Casa Azul")],
                                  "id_museo long, nombre string")
    sala = spark.createDataFrame([(1, 1, 1, "Sala A"), (2, 1, 1, "Sala B")],
                                 "id_museo long, id_estructura_fisica long, id_sala long, nombre_sala string")
    obra = spark.createDataFrame([(10, "Obra"), (20, "Otra")], "id_obra long, nombre_obra string")
    hom = spark.createDataFrame([(10, 1, 1, 1, None, "SI", 3), (20, 2, 2, 1, None, "si", 1),
                                 (10, 3, 1, 1, None, " si", 4)],
                                "id_obra long, id_historico_obra_movimiento long, id_museo_sala long, "
                                "id_estructura_fisica long, fecha_fin date, destacada string, "
                                "orden_recomendado long")
    hom = hom.withColumn("id_sala", F.lit(1).cast("long"))

    def run(text):
        return sorted(r.id_museo for r in
                      catalogue.featured_itinerary(hom, obra, sala, museo, text).collect())
    assert run(None) == [1, 2] and run("") == [1, 2]
    assert run("museo%arte") == [1]
    assert run("casa_azul") == [2]
    assert run("100%") == [1]
    assert run("nada") == []



@pytest.mark.parametrize("in_date_order", [False, True])
def test_admission_equals_one_request_at_a_time(spark, in_date_order):
    import random
    rnd = random.Random(3)
    rows = []
    for i in range(1500):
        start = dt.date(2024, 1, 1) + dt.timedelta(days=i // 5 if in_date_order else rnd.randrange(300))
        rows.append((1 if i % 5 else 2, i, start, start + dt.timedelta(days=rnd.randrange(1, 20)),
                     "too_long" if rnd.random() < 0.3 else None))
    reqs = spark.createDataFrame(rows, "id_museo long, id_evento long, fecha_inicio_evento date, "
                                 "fecha_fin_evento date, block string")
    got = {r.id_evento: r.reason for r in admit_intervals(
        reqs, ["id_museo"], "id_evento", "id_evento", "fecha_inicio_evento", "fecha_fin_evento", "block").collect()}
    taken, want = [], {}
    for museum, event, start, end, block in rows:
        clash = any(m == museum and s <= end and start <= e for m, s, e in taken)
        want[event] = "overlap" if clash else block
        if want[event] is None:
            taken.append((museum, start, end))
    assert got == want
