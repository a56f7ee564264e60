"""Physical plan checks: one pruned fact scan per report, per-group limits, no Python in reports."""

import contextlib
import io
import re

import pytest

from aerolake.plans import incremental, reports, traffic
from tests.conftest import data_root


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def fact_scans(plan: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and "flight_records.parquet" in b]


@pytest.mark.parametrize(
    "job,columns",
    [
        (reports.top_route_per_airline, 3),
        (reports.top_airline_per_airport, 5),
        (reports.airport_airline_movements, 5),
        (traffic.worst_delays_per_airline, 7),
    ],
)
def test_one_pruned_fact_scan(spark, job, columns):
    plan = formatted(job(spark, data_root("sf0.001")))
    scans = fact_scans(plan)
    assert len(scans) == 1
    schema = re.search(r"ReadSchema: struct<(.*)>", scans[0]).group(1)
    assert schema.count(":string") == columns


@pytest.mark.parametrize(
    "job", [reports.top_route_per_airline, reports.top_airline_per_airport, traffic.worst_delays_per_airline]
)
def test_top_k_is_trimmed_before_the_shuffle(spark, job):
    plan = formatted(job(spark, data_root("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("job", [reports.top_route_per_airline, reports.top_airline_per_airport, reports.route_counts])
def test_reports_stay_in_the_jvm(spark, job):
    plan = formatted(job(spark, data_root("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_monthly_load_pushes_its_month_into_the_scan(spark):
    plan = formatted(incremental.monthly_period_load(spark, data_root("sf0.001")))
    assert "StringStartsWith(partida_prevista,2021-06-)" in plan
