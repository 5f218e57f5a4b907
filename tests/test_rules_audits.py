"""Rule checks and constraint audits against their SQL statements."""

import pytest

from tests.compare import assert_same, plan_of
from vitrina.plans import audits as a
from vitrina.plans import rules as r

CASES = [
    (r.run_check_event_date_order, r.CHECK_EVENT_DATE_ORDER_SQL),
    (r.run_check_movement_date_order, r.CHECK_MOVEMENT_DATE_ORDER_SQL),
    (r.run_check_artist_lifespan, r.CHECK_ARTIST_LIFESPAN_SQL),
    (r.run_check_monotonic_start, r.CHECK_MONOTONIC_START_SQL),
    (r.run_check_duplicate_artwork_names, r.CHECK_DUPLICATE_ARTWORK_NAMES_SQL),
    (r.run_check_closed_position, r.CHECK_CLOSED_POSITION_SQL),
    (r.run_check_reused_movement_id, r.CHECK_REUSED_MOVEMENT_ID_SQL),
    (a.run_audit_required_fields, a.AUDIT_REQUIRED_FIELDS_SQL),
    (a.run_audit_domains, a.AUDIT_DOMAINS_SQL),
    (a.run_audit_primary_keys, a.AUDIT_PRIMARY_KEYS_SQL),
    (a.run_audit_foreign_keys, a.AUDIT_FOREIGN_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, duck, job, sql):
    assert_same(job(spark, table_dir), duck, sql)


def test_long_tables_get_more_tasks_not_larger_ones(spark):
    rows = [(i % 900, f"m{i % 900}") for i in range(1000)]
    df = spark.createDataFrame(rows, "id_museo long, nombre string")
    profile = a.primary_key_profile(df, "museo", rows_per_task=20)
    assert ", 50), REPARTITION_BY_NUM" in plan_of(profile)
    assert tuple(profile.first()) == ("museo", 1000, 100, 100, 100)
