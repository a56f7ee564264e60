"""What a task holds and what is shuffled must not follow the size of the flight files."""

import re

import pytest

from aerolake.plans import analytics, incremental, models, network, revisions, schedules
from aerolake.sources import feed
from tests.fixtures import FLIGHT_SCHEMA, flight
from tests.test_plans import formatted


@pytest.fixture(scope="module")
def flights_root(spark, tmp_path_factory):
    # Flights made up for the test.
    root = str(tmp_path_factory.mktemp("flights"))
    rows = [flight("AAA", "SBAA", "SBBB", hour=h, numero_voo=str(n)) for h in range(20) for n in range(5)]
    spark.createDataFrame(rows, FLIGHT_SCHEMA).coalesce(1).write.parquet(f"{root}/flight_records.parquet")
    return root


@pytest.mark.parametrize("job", [incremental.flight_record_upsert, revisions.delivery_withdrawal, schedules.peak_aircraft_in_air, analytics.traffic_cube])
def test_flights_are_dealt_before_they_are_sorted(spark, flights_root, job):
    tree = formatted(job(spark, flights_root)).split("\n\n")[0]
    scan = tree.splitlines()[::-1]  # from the scan of the flights upwards
    steps = re.findall(r"Exchange|Sort|Scan", "\n".join(scan))
    assert steps[:2] == ["Scan", "Exchange"]


def test_aircraft_are_counted_over_instants_and_not_over_flights(spark, flights_root):
    tree = formatted(schedules.peak_aircraft_in_air(spark, flights_root)).split("\n\n")[0]
    assert "HashAggregate" in tree.split("Window")[-1]


def test_connections_shuffle_no_texts_they_do_not_report(spark, flights_root):
    plan = formatted(network.two_leg_connections(spark, flights_root))
    moved = [b for b in re.split(r"\n\(\d+\) ", plan) if b.startswith("Exchange")]
    assert moved and not any("numero_voo" in b or "source_file" in b for b in moved)


def test_connections_tell_records_apart_by_where_nulls_are(spark, tmp_path):
    # Made up for the test: two records differ only in which of two fields holds the text; one is repeated.
    first = [flight("AAA", "SBAA", "SBBB", codigo_autorizacao=a, codigo_tipo_linha=t) for a, t in (("N", None), (None, "N"), (None, "N"))]
    second = [flight("AAA", "SBBB", "SBCC", hour=12)]
    spark.createDataFrame(first + second, FLIGHT_SCHEMA).write.parquet(f"{tmp_path}/flight_records.parquet")
    assert [tuple(r) for r in network.two_leg_connections(spark, str(tmp_path)).collect()] == [("AAA", "SBAA", "SBBB", "SBCC", 2)]


def test_models_are_fitted_on_parts_of_bounded_size(spark, flights_root, monkeypatch):
    monkeypatch.setattr(models, "FLIGHTS_PER_PART", 30)
    seen = []
    rows = models.cancellation_training_rows
    monkeypatch.setattr(models, "cancellation_training_rows", lambda flights: seen.append(flights) or rows(flights))
    flights = spark.read.parquet(f"{flights_root}/flight_records.parquet")
    models.fit_cancellation_model(flights.unionByName(flights.replace("REALIZADO", "CANCELADO", "situacao_voo")))
    assert seen[0].rdd.getNumPartitions() == 7


@pytest.mark.parametrize("job", [feed.parse_feed, feed.feed_quarantine])
def test_flight_lines_are_not_parsed_again_by_filters(spark, job):
    # Feed lines made up for the test.
    lines = spark.createDataFrame([("f.json", 1, '{"a": 1}'), ("f.json", 2, "{")], "source_file string, line_no bigint, line string")
    steps = re.split(r"\n\(\d+\) ", formatted(job(lines)))
    assert sum("parseJson" in step for step in steps) == 1
    assert not any("parseJson" in step for step in steps if step.startswith("Filter"))
