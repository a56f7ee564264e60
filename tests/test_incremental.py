"""Incremental writers: repeated runs add nothing, partitions are replaced alone, lookups are bounded."""

import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from aerolake.plans import incremental
from aerolake.sources import lookup, writers
from tests.conftest import data_root
from tests.fixtures import FLIGHT_SCHEMA, flight


def test_feed_ingest_twice_adds_nothing(spark, scratch):
    root = data_root("sf0.001")
    landed = f"{scratch}/landed"
    spark.read.parquet(f"{root}/flight_records.parquet").write.parquet(landed)
    feed = spark.read.parquet(f"{root}/flight_feed.parquet")
    before = spark.read.parquet(landed).count()
    first = incremental.ingest_feed_into(spark, feed, landed, f"{scratch}/quarantine")
    expected = incremental.incremental_flight_ingest(spark, root).count()
    assert first == expected > 0
    assert spark.read.parquet(landed).count() == before + first
    assert incremental.ingest_feed_into(spark, feed, landed, f"{scratch}/quarantine") == 0
    assert spark.read.parquet(landed).count() == before + first


def test_period_load_replaces_only_its_partition(spark, scratch):
    rows = [flight("AAA", "SBAA", "SBBB", day="2021-06-15"), flight("AAA", "SBAA", "SBBB", day="2021-07-15")]
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    target = f"{scratch}/periods"
    incremental.load_period_into(df, dt.date(2021, 7, 1), target)
    incremental.load_period_into(df, dt.date(2021, 8, 1), target)
    incremental.load_period_into(df, dt.date(2021, 7, 1), target)
    counts = lambda: sorted(
        (r["period"], r["n"]) for r in incremental.read_periods(spark, target).groupBy("period").agg(F.count("*").alias("n")).collect()
    )
    assert counts() == [("20216", 1), ("20217", 1)]
    # In the middle of a month, the day before lies in that same month.
    incremental.load_period_into(df.unionByName(df), dt.date(2021, 7, 15), target)
    assert counts() == [("20216", 1), ("20217", 2)]


def test_flight_upsert_keeps_latest_delivery_and_is_idempotent(spark, scratch):
    first = flight("AAA", "SBAA", "SBBB", operated=False, file="VRA_202103_00001.json")
    again = flight("AAA", "SBAA", "SBBB", operated=True, file="VRA_202104_00001.json")
    other = flight("BBB", "SBAA", "SBBB", file="VRA_202103_00001.json")
    path = f"{scratch}/current"
    incremental.upsert_flights_into(spark, spark.createDataFrame([first, other, other], FLIGHT_SCHEMA), path)
    incremental.upsert_flights_into(spark, spark.createDataFrame([again], FLIGHT_SCHEMA), path)
    incremental.upsert_flights_into(spark, spark.createDataFrame([again], FLIGHT_SCHEMA), path)
    got = sorted((r["icao_empresa_aerea"], r["source_file"], r["situacao_voo"]) for r in writers.read_current(spark, path).collect())
    assert got == [("AAA", "VRA_202104_00001.json", "REALIZADO"), ("BBB", "VRA_202103_00001.json", "REALIZADO")]


# A lookup service made up for the test: found, not found, HTML, slow and raising codes.
def fake_service(row, attempt, timeout_s):
    code = row["icao"]
    if code == "BUSY":
        return (429, "later") if attempt < 3 else (200, "{}")
    if code == "SLOW":
        import time

        time.sleep(5)
    if code == "BOOM":
        raise ConnectionError("refused")
    if code == "NOPE":
        return 404, json.dumps({"error": None})
    if code == "HTML":
        return 502, "<html>bad gateway</html>"
    return 200, json.dumps({"icao": code, "name": f"Airport {code}", "county": "C", "country_iso": "BR", "id": 7})


def test_fetch_lookup_statuses_with_timeouts(spark, scratch):
    codes = spark.createDataFrame([(c,) for c in ["SBAA", "NOPE", "HTML", "SLOW", "BOOM", "BUSY"]], "icao string")
    replies = lookup.store_replies(
        lookup.fetch_replies(codes, fake_service, partitions=2, timeout_s=0.5, max_attempts=3, backoff_s=0.01)
    )
    statuses = {r["icao"]: r["status"] for r in incremental.log_rows(codes, replies, dt.date(2022, 1, 10)).collect()}
    assert statuses == {
        "SBAA": "ok", "NOPE": "not_found", "HTML": "failed", "SLOW": "failed", "BOOM": "failed", "BUSY": "ok"
    }
    attempts = {r["icao"]: r["attempts"] for r in incremental.lookup_outcomes(replies).collect()}
    assert attempts == {"SBAA": 1, "NOPE": 1, "HTML": 3, "SLOW": 3, "BOOM": 3, "BUSY": 3}
    airports = incremental.airports_from_replies(replies.where("icao_param <> 'BUSY'")).collect()
    assert [(a["lookup_code"], a["name"], a["id"]) for a in airports] == [("SBAA", "Airport SBAA", 7)]


def test_no_request_after_the_final_reply(spark, scratch):
    asked = f"{scratch}/asked"

    def count(row, attempt, timeout_s):
        with open(asked, "a") as log:
            log.write(f"{row['icao']} {attempt}\n")
        return (503, "") if attempt == 1 else (200, "{}")

    codes = spark.createDataFrame([("A",), ("B",)], "icao string")
    replies = lookup.store_replies(lookup.fetch_replies(codes, count, partitions=2, backoff_s=0.01))
    for _ in range(3):
        assert replies.count() == 2 and replies.where("http_status = 200 AND attempts = 2").count() == 2
    assert sorted(open(asked).read().split("\n")) == ["", "A 1", "A 2", "B 1", "B 2"]


def test_build_airports_writes_table_and_log_once_per_code(spark, scratch):
    rows = [flight("AAA", "SBAA", "NOPE"), flight("AAA", "SBAA", None), flight("AAA", None, None)]
    flights = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    out = incremental.run_build_airports(
        spark, flights, lambda codes: lookup.fetch_replies(codes, fake_service, partitions=2),
        f"{scratch}/airports", f"{scratch}/log", dt.date(2022, 1, 10),
    )
    assert [r["lookup_code"] for r in out.collect()] == ["SBAA"]
    log = spark.read.option("sep", ";").option("header", True).csv(f"{scratch}/log")
    assert sorted((r["icao"], r["status"], str(r["run_date"])) for r in log.collect()) == [
        ("NOPE", "not_found", "2022-01-10"), ("SBAA", "ok", "2022-01-10")
    ]
    assert glob.glob(f"{scratch}/log/run_date=2022-01-10/run_id=*/*.csv")


def test_lookup_log_keeps_earlier_runs(spark, scratch):
    codes = spark.createDataFrame([("SBAA",)], "icao string")
    replies = lookup.fetch_replies(codes, fake_service, partitions=1)
    writers.append_log_csv(incremental.log_rows(codes, replies, dt.date(2022, 1, 10)), f"{scratch}/log")
    writers.append_log_csv(incremental.log_rows(codes, replies, dt.date(2022, 1, 11)), f"{scratch}/log")
    writers.append_log_csv(incremental.log_rows(codes, replies, dt.date(2022, 1, 11)), f"{scratch}/log")
    log = spark.read.option("sep", ";").option("header", True).csv(f"{scratch}/log")
    assert sorted(str(r["run_date"]) for r in log.collect()) == ["2022-01-10", "2022-01-11"]


def test_pending_lookups_reasons(spark):
    codes = spark.createDataFrame([(c,) for c in ["A", "B", "C", "D"]], "icao string")
    log = spark.createDataFrame(
        [("A", "ok", "aero_20210101.csv"), ("B", "n encontrado", "aero_20210101.csv"),
         ("C", "n encontrado", "aero_20210101.csv"), ("C", "ok", "aero_20210201.csv"), (None, "ok", "aero_20210101.csv")],
        "icao string, status string, log_file string",
    )
    got = sorted(tuple(r) for r in incremental.pending_lookups(codes, log).collect())
    assert got == [("B", "retry"), ("D", "new")]


def test_registry_ingest_appends_only_new_snapshots(spark, scratch):
    root = data_root("sf0.001")
    registry = spark.read.parquet(f"{root}/airline_registry.parquet")
    older = registry.where(F.col("source_file") < "registry_2021")
    path = f"{scratch}/airlines"
    n1 = incremental.ingest_registry_into(spark, older, path)
    n2 = incremental.ingest_registry_into(spark, registry, path)
    n3 = incremental.ingest_registry_into(spark, registry, path)
    assert n1 + n2 == registry.count() and n3 == 0


def test_feed_ingest_recovers_after_a_run_that_died_before_its_manifest(spark, scratch):
    root = data_root("sf0.001")
    landed = f"{scratch}/landed"
    spark.read.parquet(f"{root}/flight_records.parquet").write.parquet(landed)
    feed = spark.read.parquet(f"{root}/flight_feed.parquet")
    # Simulate a run that appended one new file's rows but died before recording it.
    fresh = incremental.incremental_flight_ingest(spark, root)
    first_file = fresh.agg(F.min("source_file")).first()[0]
    incremental.ingest_feed_into(spark, feed.limit(0), landed, f"{scratch}/quarantine")  # builds the manifest
    fresh.where(F.col("source_file") == first_file).write.mode("append").parquet(landed)
    before = spark.read.parquet(landed).count()
    added = incremental.ingest_feed_into(spark, feed, landed, f"{scratch}/quarantine")
    assert added == fresh.where(F.col("source_file") != first_file).count()
    assert spark.read.parquet(landed).count() == before + added
    assert incremental.ingest_feed_into(spark, feed, landed, f"{scratch}/quarantine") == 0
