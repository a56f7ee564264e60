"""Registry snapshots over time; airlines, flights and files are made up for the test."""

import datetime as dt

import pytest

from aerolake.operators.relational import as_of_join
from aerolake.plans import registry
from aerolake.sources import writers
from tests.fixtures import REGISTRY_SCHEMA, flight, registry_row, write_tables

JAN, FEB, MAR = (f"registry_20210{month}01_120000.csv" for month in (1, 2, 3))


def at(month, day=1, hour=12):
    return dt.datetime(2021, month, day, hour)


def test_history_has_a_version_per_change(spark, scratch):
    rows = [
        registry_row("Alfa", "AAA A1", JAN), registry_row(" Alfa ", "AAA A1", FEB), registry_row("Alfa Nova", "AAA A1", MAR),
        registry_row("Beta", "BBB", JAN), registry_row("Beta", "BBB", JAN), registry_row("Beta", "BBB", MAR, expiry="01/01/2022"),
        registry_row("No code", None, JAN), registry_row("Empty code", " CC", JAN),
    ]
    write_tables(spark, scratch, [], rows, [])
    got = registry.airline_registry_history(spark, scratch).collect()
    assert sorted((r["icao"], r["valid_from"], r["valid_to"], r["razao_social"]) for r in got) == [
        ("AAA", at(1), at(3), "Alfa"), ("AAA", at(3), None, "Alfa Nova"),
        ("BBB", at(1), at(3), "Beta"), ("BBB", at(3), None, "Beta"),
    ]


def test_flights_after_the_licence_of_their_time_expired(spark, scratch):
    rows = [
        registry_row("Alfa", "AAA", JAN, expiry="15/01/2021"), registry_row("Alfa", "AAA", FEB, expiry="15/02/2021"),
        registry_row("Beta", "BBB", FEB, expiry="not known"), registry_row("Beta", "BBB", JAN, expiry="02/01/2021"),
    ]
    days = ["2020-12-31", "2021-01-15", "2021-01-16", "2021-02-01", "2021-02-16", "2021-02-16"]
    flights = [flight("AAA", "SBAA", "SBBB", day=day, hour=13) for day in days]
    flights += [flight("BBB", "SBAA", "SBBB", day=day) for day in ("2021-01-03", "2021-03-03")]
    flights += [flight("AAA", "SBAA", "SBBB", day="2021-02-01", hour=11), flight("AAA", "SBAA", "SBBB", operated=False, day="2021-01-20")]
    write_tables(spark, scratch, flights, rows, [])
    got = registry.flights_outside_licence(spark, scratch).collect()
    assert sorted((r["carrier"], r["actual_dep"], r["registry_file"]) for r in got) == [
        ("AAA", at(1, 16, 13), JAN), ("AAA", at(2, 1, 11), JAN), ("AAA", at(2, 16, 13), FEB), ("AAA", at(2, 16, 13), FEB),
        ("BBB", at(1, 3, 10), JAN),
    ]


def test_as_of_join_deals_one_key_over_many_tasks(spark):
    facts = spark.range(20_000).selectExpr("'HOT' AS k", "timestamp_ntz '2021-01-01 00:00:00' + make_dt_interval(0, 0, id) AS t")
    versions = spark.createDataFrame([("HOT", 1, at(1), at(1, 5)), ("HOT", 2, at(1, 5), None)], "k string, v int, since timestamp_ntz, until timestamp_ntz")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined = as_of_join(facts, versions, "k", "t", "since", "until")
        assert {r["v"]: r["count"] for r in joined.groupBy("v").count().collect()} == {1: 4 * 24 * 60, 2: 20_000 - 4 * 24 * 60 - 12 * 60}
        sizes = joined.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
        assert max(sizes) < sum(sizes) / 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        spark.conf.set("spark.sql.adaptive.enabled", True)
