"""Loading with quarantine against its SQL statement, and rule order on
rows built here."""

import datetime as dt

from tests.compare import assert_same
from vitrina.plans import ingest


def test_matches_sql(spark, table_dir, duck):
    assert_same(ingest.run_load_museum_tables(spark, table_dir), duck, ingest.LOAD_MUSEUM_TABLES_SQL)


def test_rule_order_and_outputs(spark, tmp_path):
    museo = spark.createDataFrame(
        [(1, "M1", None, dt.date(1990, 1, 1), 5), (2, "M2", None, dt.date(1990, 1, 1), 5)],
        "id_museo long, nombre string, mision string, fecha_fundacion date, id_lugar long")
    ts = dt.datetime(2024, 1, 2, 10, 0)
    ticket = spark.createDataFrame([
        (1, 1, 10.0, "adulto", ts),        # clean
        (1, 1, 10.0, "adulto", ts),        # exact copy: counted once
        (2, 1, None, "adulto", ts),        # null_value (precio)
        (3, 1, 5.0, "x" * 21, ts),         # too_long beats bad_value
        (4, 1, 5.0, "Adulto", ts),         # bad_value
        (5, 1, 5.0, "adulto", ts),         # keeps key (1, 5): sorts first
        (5, 1, 6.0, "adulto", ts),         # duplicate_key
        (6, 9, 5.0, "adulto", ts),         # orphan museum
    ], "id_ticket long, id_museo long, precio double, tipo_ticket string, fecha_hora_ticket timestamp_ntz")
    ticket = ticket.withColumn("precio", ticket.precio.cast("decimal(18,2)"))
    out = str(tmp_path / "load")
    counts = ingest.load_museum_tables({"museo": museo, "ticket": ticket}, out)
    got = {(r.tabla, r.reason): r.n_rows for r in counts.collect()}
    assert got == {("ticket", "null_value"): 1, ("ticket", "too_long"): 1, ("ticket", "bad_value"): 1,
                   ("ticket", "duplicate_key"): 1, ("ticket", "orphan"): 1}
    clean = spark.read.parquet(f"{out}/clean/ticket")
    assert sorted(r.id_ticket for r in clean.collect()) == [1, 5]
    assert clean.schema["fecha_hora_ticket"].dataType.simpleString() == "date"
    assert spark.read.parquet(f"{out}/clean/museo").count() == 2
    assert spark.read.parquet(f"{out}/quarantine/ticket").where("tabla = 'ticket'").count() == 5
