"""Movement requests against a plain walk over them, and hand-worked cases."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import plan_of
from vitrina.plans import placements
from vitrina.plans.placements import extend_movement_history, movement_decisions, run_register_movements
from vitrina.sources.specs import SPECS
from vitrina.sources.tables import read_table

D = dt.date
TYPES = ("comprado", "donado", "comprado a otro museo", "donado de otro museo")
COLUMNS = SPECS["historico_obra_movimiento"].columns
SCHEMA = ", ".join(f"{c.name} {c.type}" for c in COLUMNS)


def room(r):
    return r.id_museo_sala, r.id_estructura_fisica, r.id_sala


def collection(r):
    return r.id_museo_coleccion, r.id_estructura_org_coleccion, r.id_coleccion


def place(items, new, top):
    """Enter ``new`` ([position, turn, artwork]) into a list of such items, the last at ``top``."""
    if top is not None and new[0] is not None and new[0] > top:
        new[0] = top + 1
    if top is None and new[0] is None:
        new[0] = 1
    p = new[0]
    if p is not None and any(x[0] == p and x[2] == new[2] for x in items):
        end = p
        while any(x[0] == end and x[2] == new[2] for x in items):
            end += 1
        for x in items:
            if x[0] is not None and x[0] >= p:
                x[0] += 1 + (x[0] < end and x[2] == new[2])
    items.append(new)
    items.sort(key=lambda x: (x[0] is None, x[0] or 0, x[1]))
    for i, x in enumerate(items, 1):
        x[0] = i


def walk(rows, works, rooms, collections, history=()):
    """{key: (end, position, reason)} from entering the requests one by one."""
    stored, ends, lists, reasons = [], {}, {}, {}
    first_work = lambda r: (r.id_obra, r.fecha_inicio, r.id_historico_obra_movimiento)
    for r in sorted(set(history), key=first_work):
        key = (r.id_obra, r.id_historico_obra_movimiento)
        stored.append(r)
        reasons[key], ends[key] = None, r.fecha_fin
        lists.setdefault(r.id_museo_coleccion, []).append([r.orden_recomendado, key[::-1], r.id_obra, key])
    for r in sorted(set(rows), key=lambda r: (r.id_historico_obra_movimiento, r.id_obra)):
        key = (r.id_obra, r.id_historico_obra_movimiento)
        own = [s for s in stored if s.id_obra == r.id_obra]
        rules = [
            (any(s.id_historico_obra_movimiento == key[1] and s.fecha_inicio >= r.fecha_inicio for s in stored),
             "reused_id_not_later"),
            (r.destacada == "si" and any(
                s.destacada == "si" and s.id_obra != r.id_obra and room(s) == room(r)
                and ends[s.id_obra, s.id_historico_obra_movimiento] is None for s in stored), "room_has_featured"),
            (r.fecha_fin is not None and r.orden_recomendado is not None, "position_on_closed"),
            (r.fecha_fin is not None and r.fecha_fin <= r.fecha_inicio, "bad_date_order"),
            (any(s.fecha_inicio >= r.fecha_inicio for s in own), "start_not_after_latest"),
            (None in (r.tipo_obtencion, r.destacada, r.valor_obra), "null_value"),
            (r.destacada not in ("si", "no") or r.tipo_obtencion not in TYPES, "bad_value"),
            (r.id_obra not in works or room(r) not in rooms or collection(r) not in collections, "orphan")]
        reasons[key] = next((code for broken, code in rules if broken), None)
        if reasons[key] is None:
            items = lists.setdefault(r.id_museo_coleccion, [])
            last = max((x[0] for x in items if x[0] is not None), default=None)
            for s in own:
                former = (s.id_obra, s.id_historico_obra_movimiento)
                if s is not own[-1] and ends[former] is None:
                    for x in lists[s.id_museo_coleccion]:
                        x[0] = None if x[3] == former else x[0]
                if s is own[-1] or ends[former] is None:
                    ends[former] = r.fecha_inicio
            ends[key] = r.fecha_fin
            stored.append(r)
            place(items, [r.orden_recomendado, key[::-1], r.id_obra, key], last)
    positions = {x[3]: x[0] for items in lists.values() for x in items}
    return {k: (ends.get(k), positions.get(k), reason) for k, reason in reasons.items()}


def parents(spark, rows):
    """Tables that know artworks 0 to 98, and every room and collection of ``rows``."""
    return (spark.range(99).select(F.col("id").alias("id_obra")),
            rows.select(F.col("id_museo_sala").alias("id_museo"), "id_estructura_fisica", "id_sala"),
            rows.select(F.col("id_museo_coleccion").alias("id_museo"),
                        F.col("id_estructura_org_coleccion").alias("id_estructura_org"), "id_coleccion"))


def requests(spark, rows):
    """Movement requests that differ from an ordinary one as ``rows`` say."""
    usual = {c.name: 1 for c in COLUMNS} | {
        "tipo_obtencion": "donado", "destacada": "no", "fecha_inicio_empleado": D(2020, 1, 1), "fecha_fin": None,
        "valor_obra": 5, "orden_recomendado": None}
    return (spark.createDataFrame([tuple((usual | r)[c.name] for c in COLUMNS) for r in rows],
                                  SCHEMA.replace("decimal(18,2)", "long"))
            .withColumn("valor_obra", F.col("valor_obra").cast("decimal(18,2)")))


def outcome(decided):
    return {(r.id_obra, r.id_historico_obra_movimiento):
            (r.reason is None and r.fecha_fin or None, r.orden_recomendado if r.reason is None else None, r.reason)
            for r in decided.collect()}


def test_equals_walk_over_tables(spark, table_dir, tmp_path):
    rows = read_table(spark, table_dir, "historico_obra_movimiento").collect()
    works = {r.id_obra for r in read_table(spark, table_dir, "obra").collect()}
    rooms = {(r.id_museo, r.id_estructura_fisica, r.id_sala)
             for r in read_table(spark, table_dir, "sala_exposicion").collect()}
    collections = {(r.id_museo, r.id_estructura_org, r.id_coleccion)
                   for r in read_table(spark, table_dir, "coleccion_permanente").collect()}
    expected = walk(rows, works, rooms, collections)
    decided = run_register_movements(spark, table_dir, str(tmp_path / "out"))
    assert {(r.id_obra, r.id_historico_obra_movimiento): (r.fecha_fin, r.orden_recomendado, r.reason)
            for r in decided.collect()} == expected
    admitted = sum(v[2] is None for v in expected.values())
    assert spark.read.parquet(str(tmp_path / "out/historico_obra_movimiento")).count() == admitted
    assert spark.read.parquet(str(tmp_path / "out/rechazos")).count() == len(expected) - admitted


@pytest.mark.parametrize("seed", range(2))
def test_equals_walk_where_everything_meets(spark, seed):
    """Few artworks, rooms, ids and dates, so that most requests depend on others."""
    rng = random.Random(seed)
    rows = {(work, move): {
        "id_obra": work, "id_historico_obra_movimiento": move, "id_sala": rng.randint(1, 3),
        "id_museo_coleccion": rng.randint(1, 2), "fecha_inicio": D(2000, 1, 1) + dt.timedelta(move * 3 + rng.randint(0, 9)),
        "destacada": rng.choice(["si", "si", "si", "no", "Si", None]), "orden_recomendado": rng.choice([None, 0, 1, 1, 2, 3, 9]),
        "fecha_fin": rng.choice([None] * 6 + [D(2000, 2, 1)])}
        for work, move in [(rng.choice([1, 2, 3, 4, 99]), rng.randint(1, 60)) for _ in range(70)]}
    df = requests(spark, rows.values())
    tables = parents(spark, df)
    expected = walk(df.collect(), set(range(99)), {room(r) for r in df.collect()}, {collection(r) for r in df.collect()})
    assert outcome(movement_decisions(df.union(df.limit(5)), *tables)) == expected


@pytest.mark.parametrize("seed", range(2))
def test_batches_extend_a_stored_history(spark, tmp_path, seed):
    """Two batches into a faulty history equal a walk; untouched museums keep their files."""
    rng = random.Random(seed)
    rows = {(work, move): {
        "id_obra": work, "id_historico_obra_movimiento": move, "id_sala": rng.randint(1, 3),
        "id_museo_coleccion": 7 if work == 50 else rng.randint(1, 2),
        "fecha_inicio": D(2000, 1, 1) + dt.timedelta(move * 3 + rng.randint(0, 9)),
        "destacada": rng.choice(["si", "si", "no", "Si"]), "orden_recomendado": rng.choice([None, 1, 1, 2, 3, 4, 9]),
        "fecha_fin": rng.choice([None] * 6 + [D(2000, 2, 1)])}
        for work, move in [(rng.choice([1, 2, 3, 4, 5, 6]), rng.randint(1, 60)) for _ in range(80)] + [(50, 3), (50, 4)]}
    stored = {k: r for k, r in rows.items() if k[0] == 50 or rng.random() < 0.4}
    later = [r for k, r in sorted(rows.items(), key=lambda x: x[0][::-1]) if k not in stored]
    df, history = requests(spark, later), requests(spark, stored.values())
    tables = parents(spark, df.union(history))
    expected = walk(df.collect(), set(range(99)), {room(r) for r in df.union(history).collect()},
                    {collection(r) for r in df.union(history).collect()}, history.collect())
    paths = str(tmp_path / "store"), str(tmp_path / "rejects")
    history.write.partitionBy("id_museo_coleccion").parquet(paths[0])
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "store/id_museo_coleccion=7").glob("*.parquet")}
    half = later[len(later) // 2]["id_historico_obra_movimiento"]
    extend_movement_history(df.where(df.id_historico_obra_movimiento < half), *tables, *paths)
    for _ in range(2):  # a batch sent again changes nothing
        got = extend_movement_history(df, *tables, *paths)
    assert outcome(got) == expected
    assert files == {f: f.stat().st_mtime_ns for f in (tmp_path / "store/id_museo_coleccion=7").glob("*.parquet")}


@pytest.mark.parametrize("work,position,expected", [
    (3, 1, {1: 1, 3: 2, 2: 3}),      # behind the other artwork there
    (3, 99, {1: 1, 2: 2, 3: 3}),     # beyond the end
    (3, None, {1: 1, 2: 2, 3: 3}),
    (1, 1, {3: 1, 1: 2, 2: 3}),      # ahead of the artwork's own earlier movement
])
def test_third_movement_enters_list(spark, work, position, expected):
    df = requests(spark, [
        {"id_obra": w, "id_historico_obra_movimiento": m, "orden_recomendado": p, "fecha_inicio": D(2024, m, 1)}
        for m, w, p in [(1, 1, 1), (2, 2, 2), (3, work, position)]])
    got = outcome(movement_decisions(df, *parents(spark, df)))
    assert {move: v[1] for (_, move), v in got.items()} == expected
    assert got[1, 1][0] == (D(2024, 3, 1) if work == 1 else None)


def test_no_requests(spark):
    df = requests(spark, [{"fecha_inicio": D(2024, 1, 1)}]).limit(0)
    assert outcome(movement_decisions(df, *parents(spark, df))) == {}


def test_requests_are_shuffled_once_for_each_kind_of_rule(spark, monkeypatch):
    """A pass shuffles by id, artwork and room, and only the first one takes all movements."""
    df = requests(spark, [{"id_obra": w, "id_historico_obra_movimiento": w, "fecha_inicio": D(2024, 1, 1)} for w in range(1, 50)]
                  + [{"id_obra": 1, "id_historico_obra_movimiento": 60, "fecha_inicio": D(2023, 1, 1)}])
    passes, decide = [], placements._decide_certain

    def counted(rows):
        decided = decide(rows)
        passes.append((rows.count(), plan_of(decided).count("Exchange hashpartitioning") - plan_of(rows).count("Exchange hashpartitioning")))
        return decided

    monkeypatch.setattr(placements, "_decide_certain", counted)
    got = outcome(movement_decisions(df, *parents(spark, df)))
    assert got[1, 60][2] == "start_not_after_latest" and sum(v[2] is None for v in got.values()) == 49
    assert [rows for rows, _ in passes] == [50, 2]
    assert passes[0][1] <= 3
