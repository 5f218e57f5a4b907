"""Event jobs, tenure bands and artist ages against their SQL statements."""

import pytest

from tests.compare import assert_same
from vitrina.plans import catalogue, events, maintenance, staff

CASES = [
    (events.run_register_events, events.REGISTER_EVENTS_SQL),
    (events.run_event_overlap_pairs, events.EVENT_OVERLAP_PAIRS_SQL),
    (events.run_event_attendance_monthly, events.EVENT_ATTENDANCE_MONTHLY_SQL),
    (staff.run_staff_turnover_band, staff.STAFF_TURNOVER_BAND_SQL),
    (catalogue.run_artist_age_at_death, catalogue.ARTIST_AGE_AT_DEATH_SQL),
    (events.run_events_during_closures, events.EVENTS_DURING_CLOSURES_SQL),
    (events.run_event_overlap_counts, events.EVENT_OVERLAP_COUNTS_SQL),
    (events.run_newest_artwork_at_events, events.NEWEST_ARTWORK_AT_EVENTS_SQL),
    (catalogue.run_collection_itinerary, catalogue.COLLECTION_ITINERARY_SQL),
    (staff.run_staff_by_org_unit, staff.STAFF_BY_ORG_UNIT_SQL),
    (maintenance.run_register_maintenance, maintenance.REGISTER_MAINTENANCE_SQL),
    (maintenance.run_overdue_maintenance, maintenance.OVERDUE_MAINTENANCE_SQL),
    (maintenance.run_maintenance_compliance, maintenance.MAINTENANCE_COMPLIANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, duck, job, sql):
    assert_same(job(spark, table_dir), duck, sql)


def test_register_events_outputs(spark, data_root, tmp_path):
    """Admitted plus rejected equals the distinct requests; admitted events
    of one museum are pairwise disjoint."""
    from vitrina.sources.tables import read_table

    base = f"{data_root}/sf0.01"
    out = str(tmp_path / "ev")
    result = events.run_register_events(spark, base, out_dir=out)
    distinct = read_table(spark, base, "evento").select("id_evento").distinct().count()
    assert result.count() == distinct
    store = spark.read.parquet(f"{out}/evento").collect()
    rejects = spark.read.parquet(f"{out}/rechazos")
    assert len(store) + rejects.count() == distinct
    by_museum = {}
    for r in store:
        by_museum.setdefault(r.id_museo, []).append((r.fecha_inicio_evento, r.fecha_fin_evento))
    for spans in by_museum.values():
        spans.sort()
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
