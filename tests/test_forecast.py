"""Forecast sales against those that came, and against the plain weekday mean of eight weeks."""

import collections
import datetime as dt

import pytest

from vitrina.plans.forecast import visits_forecast
from vitrina.sources.tables import read_table


@pytest.mark.parametrize("last_day", ["2025-11-30", "2025-03-31", "2024-11-30"])
def test_no_worse_than_the_recent_weekday_mean(spark, data_root, last_day):
    ticket, museo = (read_table(spark, f"{data_root}/sf0.01", t) for t in ("ticket", "museo"))
    rows = ticket.selectExpr("id_museo", "id_ticket", "cast(fecha_hora_ticket AS date) AS day").distinct().collect()
    sold = collections.Counter((r.id_museo, r.day) for r in rows)
    last, errors = dt.date.fromisoformat(last_day), [0.0, 0.0]
    forecast = visits_forecast(ticket, museo, last_day).collect()
    assert len({(r.id_museo, r.fecha) for r in forecast}) == len(forecast) == 28 * museo.count()
    for r in forecast:
        same = [last - dt.timedelta(n) for n in range(56) if (last - dt.timedelta(n)).weekday() == r.fecha.weekday()]
        usual = sum(sold[r.id_museo, day] for day in same) / len(same)
        for i, guess in enumerate((r.pronostico, usual)):
            errors[i] += (guess - sold[r.id_museo, r.fecha]) ** 2
        assert r.pronostico >= 0
    assert errors[0] <= errors[1]
    past = ticket.where(f"fecha_hora_ticket < '{last + dt.timedelta(1)}'")
    assert sorted(visits_forecast(past, museo, last_day).collect()) == sorted(forecast)


def test_museums_without_sales_get_nothing(spark, data_root):
    ticket, museo = (read_table(spark, f"{data_root}/sf0.001", t) for t in ("ticket", "museo"))
    assert {r.pronostico for r in visits_forecast(ticket.limit(0), museo, days=3).collect()} == {0.0}
