"""The daily run writes every layer and resumes after a failed step without redoing finished ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.plans import daily, incremental
from aerolake.sources import lookup, tables
from tests.conftest import data_root


def test_daily_run_resumes_after_a_failure(spark, scratch):
    root = data_root("sf0.001")
    lake = f"{scratch}/lake"
    run_date = dt.date(2021, 7, 1)

    def broken(codes):
        raise ConnectionError("lookup service down")  # a failure made up for the test

    with pytest.raises(ConnectionError):
        daily.run_daily(spark, root, lake, run_date, replies_for=broken)
    done = {r["step"] for r in spark.read.parquet(f"{lake}/_runs").collect()}
    assert done == {"land_delivery", "clean_flights", "clean_airlines"}
    stamps = {r["step"]: r["finished_at"] for r in spark.read.parquet(f"{lake}/_runs").collect()}

    service = tables.airport_service(spark, root)
    state = daily.run_daily(spark, root, lake, run_date, replies_for=lambda c: lookup.stored_replies(c, service))
    steps = {r["step"]: r for r in state.collect()}
    assert set(steps) == set(daily.STEPS)
    assert steps["clean_flights"]["finished_at"] == stamps["clean_flights"]
    landed = tables.flight_records(spark, root).count()
    delivered = incremental.incremental_flight_ingest(spark, root).count()
    assert steps["land_delivery"]["rows"] == delivered > 0
    assert spark.read.parquet(f"{lake}/silver/flights").count() == landed + delivered
    gold = spark.read.parquet(f"{lake}/gold/top_route_per_airline").where(F.col("run_date") == F.lit(run_date))
    assert gold.count() == steps["reports"]["rows"] - sum(
        spark.read.parquet(f"{lake}/gold/{n}").where(F.col("run_date") == F.lit(run_date)).count()
        for n in ("top_airline_per_airport", "top_airline_per_airport_year")
    )
    again = daily.run_daily(spark, root, lake, run_date)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in state.collect())
