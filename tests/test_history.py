"""History upkeep jobs against their SQL statements, plus parameter forms."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from vitrina.plans import history as h

CASES = [
    (h.run_close_previous_periods, h.CLOSE_PREVIOUS_PERIODS_SQL),
    (h.run_renumber_positions, h.RENUMBER_POSITIONS_SQL),
    (h.run_consecutive_position_runs, h.CONSECUTIVE_POSITION_RUNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, duck, job, sql):
    assert_same(job(spark, table_dir), duck, sql)


def _movements(spark, rows):
    return spark.createDataFrame(rows, "id_obra long, id_historico_obra_movimiento long, "
                                 "fecha_inicio date, fecha_fin date, id_museo_coleccion long, "
                                 "orden_recomendado long")


def test_gap_days_and_shared_starts(spark):
    import datetime as dt
    d = dt.date
    m = _movements(spark, [
        (1, 1, d(2024, 1, 1), None, 1, 1),
        (1, 2, d(2024, 3, 1), d(2024, 2, 1), 1, 2),   # end before start is overwritten
        (1, 3, d(2024, 3, 1), None, 1, 3),            # shares a start with movement 2
        (1, 4, d(2024, 5, 1), d(2024, 6, 1), 1, 4),   # last one keeps its end
    ])
    got = {r.id_historico_obra_movimiento: r.fecha_fin
           for r in h.close_previous_periods(m, gap_days=1).collect()}
    assert got == {1: d(2024, 2, 29), 2: d(2024, 4, 30), 3: d(2024, 4, 30), 4: d(2024, 6, 1)}


def test_renumber_cap_and_open_scope(spark):
    import datetime as dt
    m = _movements(spark, [
        (1, 1, dt.date(2024, 1, 1), None, 1, 1),
        (2, 2, dt.date(2024, 1, 1), None, 1, 2),
        (3, 3, dt.date(2024, 1, 1), None, 1, None),
        (4, 4, dt.date(2024, 1, 1), None, 1, None),
        (5, 5, dt.date(2024, 1, 1), dt.date(2024, 2, 1), 2, 7),
    ])
    capped = {r.id_obra: r.nuevo_orden for r in h.renumber_positions(m, cap=True).collect()}
    assert capped == {1: 1, 2: 2, 3: 3, 4: 3, 5: 1}
    open_only = {r.id_obra: r.nuevo_orden
                 for r in h.renumber_positions(m, scope="open").collect()}
    assert open_only == {1: 1, 2: 2, 3: 3, 4: 4, 5: None}
    with pytest.raises(ValueError):
        h.renumber_positions(m, scope="closed")
    assert m.where(F.col("id_obra") == 1).count() == 1
