"""The landed tables, one Parquet dataset each under a root folder.

Only the columns a job selects are read: Catalyst prunes the scan to them and pushes
filters into the Parquet reader, so callers simply select what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_RECORDS = "flight_records"
FLIGHT_FEED = "flight_feed"
AIRLINE_REGISTRY = "airline_registry"
AIRPORT_SERVICE = "airport_service"
LOOKUP_LOG = "lookup_log"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def flight_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed flight records: the twelve flight fields as text plus ``source_file``."""
    return read_table(spark, root, FLIGHT_RECORDS)


def flight_feed(spark: SparkSession, root: str) -> DataFrame:
    """Newer feed lines: ``source_file``, ``line_no``, raw JSON ``line``."""
    return read_table(spark, root, FLIGHT_FEED)


def airline_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry snapshot rows with snake_case columns, all text."""
    return read_table(spark, root, AIRLINE_REGISTRY)


def airport_service(spark: SparkSession, root: str) -> DataFrame:
    """Stored replies of the airport lookup service: ``icao_param``, ``http_status``, ``body``."""
    return read_table(spark, root, AIRPORT_SERVICE)


def lookup_log(spark: SparkSession, root: str) -> DataFrame:
    """Earlier lookup runs: ``icao``, ``status`` ('ok' / 'n encontrado'), ``log_file``."""
    return read_table(spark, root, LOOKUP_LOG)


LANDED_TABLES = (FLIGHT_RECORDS, FLIGHT_FEED, AIRLINE_REGISTRY, AIRPORT_SERVICE, LOOKUP_LOG)


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the landed tables as temporary views under their names, for SQL users."""
    for name in LANDED_TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(LANDED_TABLES)
