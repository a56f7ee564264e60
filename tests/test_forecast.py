"""The traffic forecast against what came, and against made-up series."""

import numpy as np
import pytest

from aerolake.plans import forecast, traffic
from tests.conftest import data_root
from tests.fixtures import FLIGHT_SCHEMA, flight


@pytest.mark.parametrize("last_month", ["2020-06", "2020-12", "2021-06"])
def test_error_stays_within_the_bound(spark, last_month):
    root = data_root("sf0.01")
    got = forecast.airport_traffic_forecast(spark, root, last_month).toPandas()
    actual = traffic.monthly_movements_per_airport(spark, root).toPandas()
    last = forecast.month_number(last_month)
    numbers = actual.month.map(forecast.month_number)
    assert not got.duplicated(["airport", "month"]).any() and (got.forecast >= 0).all() and np.isfinite(got.forecast).all()
    assert set(got.month.map(forecast.month_number)) == {last + 1, last + 2, last + 3}
    year = actual[(numbers > last - 12) & (numbers <= last)].groupby("airport").movements.sum() / 12
    busy = got[got.airport.isin(year[year >= 50].index)].merge(actual, how="left", on=["airport", "month"])
    came = busy.movements.fillna(0)
    assert len(busy) >= 15 and (busy.forecast - came).abs().sum() <= 0.15 * came.sum()


def test_later_files_and_flights_do_not_bear_on_it(spark):
    known = [flight("AAA", "SBAA", "SBBB", day=f"2021-{m:02d}-03", file=f"VRA_2021{m:02d}_00001.json") for m in (1, 2, 3)]
    later = [flight("AAA", "SBAA", "SBCC", day="2021-02-03", file="VRA_202104_00001.json"),
             flight("AAA", "SBAA", "SBCC", day="2021-04-03", file="VRA_202103_00001.json")]
    run = lambda rows: sorted(map(tuple, forecast.forecast_movements(spark.createDataFrame(rows, FLIGHT_SCHEMA), "2021-03").collect()))
    got = run(known)
    assert got == run(known + later)
    assert [(a, m) for a, m, _ in got] == [(a, f"2021-0{m}") for a in ("SBAA", "SBBB") for m in (4, 5, 6)]
    assert all(0.9 < n < 1.2 for _, _, n in got)
    assert run(later[:1]) == []


def test_a_closed_airport_is_forgotten_and_a_steady_one_averaged():
    assert forecast.expected_rate(np.r_[np.full(12, 9.0), np.zeros(12)]) < 0.5
    noise = np.tile([8.0, 12.0], 12)
    assert forecast.expected_rate(noise) == pytest.approx(10, abs=0.3)
