"""Parsing and reports give the same answers with ANSI mode off as with it on."""

import pytest

from aerolake.plans import dimensions, reports, silver, traffic
from tests.conftest import data_root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize(
    "job",
    [silver.clean_flights, silver.parse_decision_dates, silver.split_code_pair, dimensions.airport_lookup_status,
     reports.top_airline_per_airport, traffic.departure_delay_per_flight, silver.flight_feed_parse],
)
def test_same_answers_without_ansi(spark, job):
    root = data_root("odd")
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        with_ansi = _rows(job(spark, root))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        without = _rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert with_ansi == without
