"""Results do not depend on partitioning, and repeated dimension rows change nothing."""

import pytest
from pyspark.sql import functions as F

from aerolake.plans import dimensions, reports, traffic
from tests.conftest import data_root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize(
    "job",
    [reports.top_route_per_airline, reports.top_airline_per_airport, traffic.worst_delays_per_airline,
     dimensions.registry_current_snapshot, traffic.rolling_daily_movements],
)
def test_same_result_for_any_partition_count(spark, job):
    root = data_root("odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(job(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_repeated_registry_rows_change_no_report(spark, scratch):
    root = data_root("sf0.001")
    for t in ("flight_records", "airport_service", "lookup_log", "flight_feed"):
        spark.read.parquet(f"{root}/{t}.parquet").write.parquet(f"{scratch}/{t}.parquet")
    reg = spark.read.parquet(f"{root}/airline_registry.parquet")
    reg.unionByName(reg).unionByName(reg.where(F.col("icao_iata").isNotNull())).write.parquet(
        f"{scratch}/airline_registry.parquet"
    )
    for job in (reports.top_route_per_airline, reports.top_airline_per_airport, traffic.monthly_flights_per_airline):
        assert _rows(job(spark, root)) == _rows(job(spark, scratch))
