"""The daily run: new deliveries, silver tables, the airport dimension and the reports, resumable.

Steps run in order and each records its completion in a run-state table under the
lake folder; a run started again for the same date skips the finished steps and
redoes the one that failed.  Every step's writes are idempotent (whole-table or
partition replacements), so redoing a half-finished step is safe.

Lake layout under ``lake``; tables marked * switch between two copies and are read with
:func:`aerolake.sources.writers.read_current`::

    bronze/delivered_flights   records of feed files landed by this lake, by source_file
    bronze/quarantine          their unreadable lines, by source_file
    bronze/airports *          airport dimension (merged)
    bronze/lookup_log          ';' CSV log, one run_date=... folder per run
    silver/flights             cleaned flight records, by source_file (new files are added)
    silver/flights_quarantine  records with malformed times, by source_file
    silver/flights_by_period   cleaned flight records, by period=yyyyM
    silver/airlines *          cleaned registry
    gold/leading_airlines *    each airport's leading airline of the year, kept up to date
    gold/<report>/run_date=... the reports of each run date
    _runs                      run state: (run_date, step, rows, finished_at)
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.plans import deliveries, incremental, reports, silver
from aerolake.plans.incremental import LOG_NOT_FOUND
from aerolake.session import work_dir
from aerolake.sources import lookup, tables, writers

STEPS = ("land_delivery", "clean_flights", "clean_airlines", "build_airports", "period_load", "reports")
RUN_STATE_SCHEMA = "run_date date, step string, rows bigint, finished_at timestamp"
RUN_DATE_SETTING = "aerolake.run.date"
LAKE_SETTING = "aerolake.lake.dir"


def _done_steps(spark: SparkSession, lake: str, run_date: dt.date) -> set[str]:
    state = writers.read_parquet_or_none(spark, f"{lake}/_runs")
    if state is None:
        return set()
    return {r["step"] for r in state.where(F.col("run_date") == F.lit(run_date)).select("step").distinct().collect()}


def _record(spark: SparkSession, lake: str, run_date: dt.date, step: str, rows: int) -> None:
    row = spark.createDataFrame(
        [(run_date, step, int(rows), dt.datetime.now())], RUN_STATE_SCHEMA
    )
    writers.append_parquet(row, f"{lake}/_runs")


def _known_log(spark: SparkSession, root: str, lake: str) -> DataFrame:
    """Earlier lookups: the landed log plus the runs this lake has logged itself."""
    landed = tables.lookup_log(spark, root).select(
        "icao", F.when(F.col("status") == LOG_NOT_FOUND, F.lit("not_found")).otherwise(F.col("status")).alias("status")
    )
    try:
        own = spark.read.option("sep", ";").option("header", True).csv(f"{lake}/bronze/lookup_log").select("icao", "status")
    except Exception:
        return landed
    return landed.unionByName(own)


def _clean_new_files(spark: SparkSession, records: DataFrame, lake: str) -> int:
    """Clean the records of files that the silver flight table lacks; return their number.

    Delivered files never change, so those cleaned on earlier days are left alone.
    """
    silver_path = f"{lake}/silver/flights"
    cleaned = writers.read_parquet_or_none(spark, silver_path)
    if cleaned is not None:
        records = records.join(cleaned.select("source_file").distinct(), "source_file", "left_anti").select(*records.columns)
    bad = silver.quarantine_bad_times(records).hint("rebalance", "source_file")
    writers.overwrite_partitions(bad, f"{lake}/silver/flights_quarantine", ["source_file"])
    rows = records.count()
    writers.overwrite_partitions(
        silver.clean_flight_times(records).hint("rebalance", "source_file"), silver_path, ["source_file"]
    )
    return rows


def _publish(report: DataFrame, lake: str, name: str, run_date: dt.date) -> None:
    writers.overwrite_partitions(report.withColumn("run_date", F.lit(run_date)), f"{lake}/gold/{name}", ["run_date"])


def _published(spark: SparkSession, lake: str, name: str, run_date: dt.date) -> DataFrame:
    return spark.read.parquet(f"{lake}/gold/{name}").where(F.col("run_date") == F.lit(run_date))


def run_daily(
    spark: SparkSession,
    root: str,
    lake: str,
    run_date: dt.date,
    replies_for=None,
) -> DataFrame:
    """Run (or resume) the daily steps for ``run_date``; return that date's run state.

    ``replies_for(codes)`` looks airport codes up; by default the stored replies of
    the lookup service under ``root`` answer.
    """
    if replies_for is None:
        service = tables.airport_service(spark, root)

        def replies_for(codes: DataFrame) -> DataFrame:
            return lookup.stored_replies(codes, service)

    done = _done_steps(spark, lake, run_date)
    base = tables.flight_records(spark, root)

    if "land_delivery" not in done:
        registry, service = tables.airline_registry(spark, root), tables.airport_service(spark, root)
        new = deliveries.land_delivery(spark, base, tables.flight_feed(spark, root), registry, service, lake)
        _record(spark, lake, run_date, "land_delivery", new.count())
    records = deliveries.landed_flights(spark, base, lake)

    if "clean_flights" not in done:
        _record(spark, lake, run_date, "clean_flights", _clean_new_files(spark, records, lake))

    if "clean_airlines" not in done:
        writers.replace_table(silver.clean_airlines(spark, root), f"{lake}/silver/airlines")
        _record(spark, lake, run_date, "clean_airlines", writers.read_current(spark, f"{lake}/silver/airlines").count())

    if "build_airports" not in done:
        airports_path, log_path = f"{lake}/bronze/airports", f"{lake}/bronze/lookup_log"
        if writers.read_current(spark, airports_path) is None:
            # First run of this lake: every airport code is looked up once.
            codes = records.select("icao_aerodromo_origem", "icao_aerodromo_destino")
            incremental.run_build_airports(spark, codes, replies_for, airports_path, log_path, run_date)
            rows = writers.read_current(spark, airports_path).count()
        else:
            pending = incremental.run_incremental_lookup(
                spark, incremental.flight_codes(records), _known_log(spark, root, lake), replies_for, log_path,
                airports_path, run_date,
            )
            rows = pending.count()
        _record(spark, lake, run_date, "build_airports", rows)

    if "period_load" not in done:
        incremental.load_period_into(records, run_date, f"{lake}/silver/flights_by_period")
        _record(spark, lake, run_date, "period_load", incremental.load_period(records, run_date).count())

    if "reports" not in done:
        total = 0
        for name, job in (
            ("top_route_per_airline", reports.top_route_per_airline),
            ("top_airline_per_airport", reports.top_airline_per_airport),
        ):
            _publish(job(spark, root, records), lake, name, run_date)
            total += _published(spark, lake, name, run_date).count()
        # Kept up to date by every delivery, so it is not computed again.
        leading = writers.read_current(spark, f"{lake}/gold/leading_airlines")
        if leading is not None:
            _publish(leading, lake, "top_airline_per_airport_year", run_date)
            total += _published(spark, lake, "top_airline_per_airport_year", run_date).count()
        _record(spark, lake, run_date, "reports", total)

    state = spark.read.parquet(f"{lake}/_runs").where(F.col("run_date") == F.lit(run_date))
    return state.groupBy("run_date", "step").agg(F.max("rows").alias("rows"), F.max("finished_at").alias("finished_at"))


def daily_run(spark, root: str) -> DataFrame:
    """Run or resume today's daily run over the tables under ``root``.

    The run date comes from the session setting ``aerolake.run.date`` (ISO date),
    else today; the lake folder from ``aerolake.lake.dir``, else a folder under
    the session's checkpoint folder keyed by ``root``.
    """
    configured = spark.conf.get(RUN_DATE_SETTING, None)
    run_date = dt.date.fromisoformat(configured) if configured else dt.date.today()
    lake = spark.conf.get(LAKE_SETTING, None) or work_dir(
        spark, "lake/" + hashlib.sha1(root.encode()).hexdigest()[:12]
    )
    return run_daily(spark, root, lake, run_date)
