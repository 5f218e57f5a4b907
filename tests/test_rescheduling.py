"""Moving stored events out of closures, against a plain walk over days."""

import datetime as dt

from vitrina.plans import events
from vitrina.sources.tables import read_table

HORIZON = 40_000  # days in which a free date would be found


def test_equals_walk_over_days(spark, table_dir, tmp_path):
    epoch = dt.date(1970, 1, 1)
    decided = events.event_decisions(read_table(spark, table_dir, "evento").dropDuplicates(["id_evento"]),
                                     read_table(spark, table_dir, "museo")).where("reason IS NULL").collect()
    closed, forever = {}, {}
    for c in read_table(spark, table_dir, "hist_cierre").collect():
        first = (c.fecha_ini - epoch).days
        if c.fecha_fin is None:
            forever[c.id_museo] = min(first, forever.get(c.id_museo, first))
        else:
            closed.setdefault(c.id_museo, set()).update(range(first, (c.fecha_fin - epoch).days + 1))
    held = {r.id_evento: range((r.fecha_inicio_evento - epoch).days, (r.fecha_fin_evento - epoch).days + 1) for r in decided}
    taken = {}
    for r in decided:
        taken.setdefault(r.id_museo, set()).update(held[r.id_evento])
    want = {}
    for r in sorted(decided, key=lambda r: r.id_evento):
        days, shut, end = held[r.id_evento], closed.get(r.id_museo, set()), forever.get(r.id_museo, HORIZON)
        want[r.id_evento] = (0, None)
        if shut.isdisjoint(days) and days[-1] < end:
            continue
        others = taken[r.id_museo] - set(days)
        later = next((n for n in range(1, end - days[-1]) if shut.isdisjoint(moved := range(days[0] + n, days[-1] + n + 1))
                      and others.isdisjoint(moved)), None)
        want[r.id_evento] = (0, "no_free_dates") if later is None else (later, None)
        taken[r.id_museo] = others | {day + (later or 0) for day in days}
    out = str(tmp_path / "out")
    got = events.run_reschedule_events(spark, table_dir, out).collect()
    assert {r.id_evento: (r.dias_aplazado, r.reason) for r in got} == want and len(got) == len(want)
    assert all((r.fecha_inicio_evento - epoch).days == held[r.id_evento][0] + r.dias_aplazado for r in got)
    stored = {r.id_evento: r.fecha_fin_evento for r in spark.read.parquet(f"{out}/evento").collect()}
    assert stored == {r.id_evento: r.fecha_fin_evento for r in got}
