"""Timetables, aircraft in the air and repaired airport codes; all flights are made up."""

import datetime as dt

import pytest

from aerolake.plans import schedules
from aerolake.sources import writers
from tests.fixtures import FLIGHT_SCHEMA, airport_reply, flight, write_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_service_pauses_and_starts_again(spark):
    days = ["2021-03-01", "2021-03-03", "2021-03-03", "2021-03-10", "2021-03-18"]  # a gap of 7 days, then of 8
    flights = [flight("AAA", "SBAA", "SBBB", day=d) for d in days]
    flights += [flight("AAA", "SBAA", "SBBB", day="2021-03-02", hour=12), flight(None, "SBAA", "SBBB"), flight("BBB", "SBAA", None)]
    flights += [flight("BBB", "SBAA", "SBBB", partida_prevista="2021-02-30 10:00:00")]
    service = ("AAA", "100", "SBAA", "SBBB")
    date = lambda day: dt.date(2021, 3, day)
    assert rows(schedules.timetable(spark.createDataFrame(flights, FLIGHT_SCHEMA))) == [
        (*service, "10:00", "11:00", date(1), date(10), 3, "13"),
        (*service, "10:00", "11:00", date(18), date(18), 1, "4"),
        (*service, "12:00", "13:00", date(2), date(2), 1, "2"),
    ]


def flown(carrier, dep, arr):
    return flight(carrier, "SBAA", "SBBB", partida_real=dep, chegada_real=arr)


def test_peaks_by_month(spark):
    flights = [
        flown("AAA", "2021-03-31 22:00:00", "2021-04-01 02:00:00"),
        flown("AAA", "2021-03-31 23:00:00", "2021-04-01 00:00:00"),  # lands as the month begins
        flown("AAA", "2021-04-01 02:00:00", "2021-04-01 03:00:00"),  # leaves as the first one lands
        flown("BBB", "2021-03-01 10:00:00", "2021-03-02 10:00:00"),  # 24 hours
        flown("BBB", "2021-03-01 09:00:00", "2021-03-02 10:00:00"),  # more
        flown("BBB", "2021-03-01 10:00:00", "2021-03-01 10:00:00"),
        flown("BBB", "2021-03-02 09:00:00", "2021-03-02 11:00:00"),
        flown("BBB", "2021-03-05 09:00:00", None),
    ]
    assert rows(schedules.aircraft_in_air(spark.createDataFrame(flights, FLIGHT_SCHEMA))) == [
        ("AAA", "2021-03", 2, dt.datetime(2021, 3, 31, 23)),
        ("AAA", "2021-04", 1, dt.datetime(2021, 4, 1)),
        ("BBB", "2021-03", 2, dt.datetime(2021, 3, 2, 9)),
    ]


FLIGHTS = (
    [flight("AAA", "SBAA", "SBBB")] * 9
    + [flight("AAA", "SBXX", None), flight("AAA", None, "SBCC")]
    + [flight("BBB", "SBAA", "SBBB"), flight("BBB", "SBXX", "SBBB")]  # only half its origins are known
    + [flight("AAA", None, "SBBB", numero_voo=None)]
)
REPLIES = [airport_reply(code, code, "X") for code in ("SBAA", "SBBB", "SBCC")] + [("SBXX", 404, '{"error": "none"}')]


def test_usual_airports_replace_missing_and_unknown_codes(spark, scratch):
    root = write_tables(spark, scratch, FLIGHTS, [], REPLIES)
    got = [(r[0], *r[4:]) for r in rows(schedules.airport_code_repair(spark, root))]
    assert sorted(got, key=str) == [("AAA", "SBXX", None, "SBAA", "SBBB"), ("AAA", None, "SBCC", "SBAA", "SBCC")]
    assert schedules.airport_code_repair(spark, root, min_share=0.95).count() == 0
    with pytest.raises(ValueError):
        schedules.airport_code_repair(spark, root, min_share=0.5)


def test_repaired_table_holds_every_flight(spark, scratch):
    root = write_tables(spark, scratch, FLIGHTS, [], REPLIES)
    schedules.repair_into(spark, root, f"{scratch}/repaired")
    repaired = writers.read_current(spark, f"{scratch}/repaired")
    ends = repaired.groupBy("icao_empresa_aerea", "icao_aerodromo_origem", "icao_aerodromo_destino").count()
    assert rows(ends) == sorted([
        ("AAA", "SBAA", "SBBB", 10), ("AAA", "SBAA", "SBCC", 1), ("AAA", None, "SBBB", 1),
        ("BBB", "SBAA", "SBBB", 1), ("BBB", "SBXX", "SBBB", 1),
    ], key=str)
    assert rows(spark.read.parquet(f"{root}/flight_records.parquet")) == sorted(FLIGHTS, key=str)
