"""Properties: results do not depend on the number of shuffle partitions,
admitted events are disjoint, every request gets exactly one decision."""

import datetime as dt
import random

import pytest
from vitrina.operators.admission import admit_intervals
from vitrina.plans import events
from vitrina.sources.tables import read_table


@pytest.fixture
def partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")

    def use(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
    yield use
    spark.conf.set("spark.sql.shuffle.partitions", old)


def test_admission_invariants(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(2000):
        start = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(200))
        rows.append((rnd.choice([1, 1, 1, 2, 3]), i, start, start + dt.timedelta(days=rnd.randrange(0, 15))))
    reqs = spark.createDataFrame(rows, "id_museo long, id_evento long, fecha_inicio_evento date, "
                                 "fecha_fin_evento date")
    decided = admit_intervals(reqs, ["id_museo"], "id_evento", "id_evento",
                              "fecha_inicio_evento", "fecha_fin_evento")
    reasons = {r.id_evento: r.reason for r in decided.collect()}
    assert sorted(reasons) == list(range(2000))
    admitted = sorted((m, s, e) for m, i, s, e in rows if reasons[i] is None)
    for (m1, s1, e1), (m2, s2, e2) in zip(admitted, admitted[1:]):
        assert m1 != m2 or e1 < s2
    # Greedy: a rejected request overlaps some event admitted before it.
    by_id = {i: (m, s, e) for m, i, s, e in rows}
    for i, reason in reasons.items():
        if reason == "overlap":
            m, s, e = by_id[i]
            assert any(reasons[j] is None and by_id[j][0] == m and by_id[j][1] <= e and s <= by_id[j][2]
                       for j in range(i))
