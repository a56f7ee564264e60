"""Cases in which rows could get lost without an error; all rows are made up."""

import datetime as dt
import os
import threading
import time

from aerolake.functions.replies import reply_status
from aerolake.functions.timeparse import flight_time
from aerolake.plans.incremental import load_period_into
from aerolake.sources.feed import classify_lines
from aerolake.sources.lookup import ask
from aerolake.sources.writers import append_log_csv, read_current, replace_table
from aerolake.streaming.feed_stream import LANDING_SCHEMA, read_feed_stream

import pytest


def test_a_line_with_two_objects_is_quarantined(spark):
    lines = spark.createDataFrame([('{"a": 1}',), ('{"a": 1} {"a": 2}',), ('{"a": 1}}',), ('[{"a": 1}, {}]',)], "line string")
    kinds = {r["line"]: r["kind"] for r in classify_lines(lines).collect()}
    assert list(map(kinds.get, ('{"a": 1}', '{"a": 1} {"a": 2}', '{"a": 1}}', '[{"a": 1}, {}]'))) == [
        "object", "not_json", "not_json", "array",
    ]


def test_replies_that_are_not_json_failed(spark):
    bodies = ['{"icao": "X"}', "{'icao': 'X'}", '{"a": 1} {"b": 2}', '{"a": 1}}', '{"error": null}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = [r["s"] for r in rows.select("i", reply_status("body").alias("s")).orderBy("i").collect()]
    assert got == ["ok", "failed", "failed", "failed", "not_found"]


def test_a_time_with_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("2021-01-02 03:04:05",), ("2021-01-02 03:04:05\n",)], "t string")
    assert [r["v"] is None for r in rows.select(flight_time("t").alias("v")).collect()] == [False, True]


def test_a_stream_takes_files_much_older_than_the_newest(spark, scratch):
    for name, age in (("old", 9 * 86400), ("new", 0)):
        part = spark.createDataFrame([(name, 1, "{}")], LANDING_SCHEMA).coalesce(1)
        part.write.mode("append").parquet(f"{scratch}/landing")
        for file in os.scandir(f"{scratch}/landing"):
            if age and file.name.endswith(".parquet"):
                os.utime(file.path, (time.time() - age,) * 2)
    stream = read_feed_stream(spark, f"{scratch}/landing", 5).writeStream.format("parquet")
    stream = stream.option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start(f"{scratch}/out")
    assert stream.awaitTermination(60)
    assert {r["source_file"] for r in spark.read.parquet(f"{scratch}/out").collect()} == {"old", "new"}


def test_a_hung_lookup_does_not_hold_up_the_next_ones():
    hung = threading.Event()
    request = lambda row, attempt, timeout_s: hung.wait(20) if row["icao"] == "SLOW" else (200, row["icao"])
    got = [ask(request, {"icao": code}, timeout_s=0.3, max_attempts=1, backoff_s=0) for code in ("SLOW", "A", "B")]
    assert got == [("SLOW", 1, None, None), ("A", 1, 200, "A"), ("B", 1, 200, "B")]
    hung.set()


def test_two_runs_on_one_date_keep_both_logs(spark, scratch):
    for run in ("a", "b"):
        append_log_csv(spark.createDataFrame([(run, dt.date(2022, 1, 1))], "icao string, run_date date"), scratch, run_id=run)
    assert spark.read.option("header", True).csv(scratch).count() == 2


def test_a_stopped_replacement_leaves_the_old_table(spark, scratch):
    table = f"{scratch}/t"
    assert read_current(spark, table) is None
    replace_table(spark.range(3), table)
    with pytest.raises(Exception):
        replace_table(spark.range(3).selectExpr("raise_error('made to fail') AS id"), table)
    assert read_current(spark, table).count() == 3
    # Stopped after the new copy was written, before the switch to it.
    spark.range(9).write.mode("overwrite").parquet(f"{table}/copy_b")
    assert read_current(spark, table).count() == 3
    for _ in range(4):
        replace_table(read_current(spark, table).selectExpr("id + 1 AS id"), table)
    assert sorted(r["id"] for r in read_current(spark, table).collect()) == [4, 5, 6]
    assert sorted(os.listdir(table)) == ["copy_a", "copy_b", "current"]


def test_a_month_without_rows_ends_up_empty(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    flights = spark.read.parquet(f"{root}/flight_records.parquet")
    for rows in (flights, flights.limit(0)):
        load_period_into(rows, dt.date(2021, 7, 1), scratch)
    assert spark.read.parquet(f"{scratch}/period=20216").count() == 0
