"""Landing a delivery: late records reach their month and report, and a repeated run changes nothing."""

import json

from aerolake.functions.codes import airline_names
from aerolake.plans import deliveries, incremental
from aerolake.sources import feed as feedlib
from aerolake.sources import tables, writers
from tests.fixtures import airport_reply, flight, registry_row, write_tables

KEYS = [key for key, _ in feedlib.FLIGHT_KEYS]


# Flights, airlines and airports made up for the test.
def line(file, number, row):
    return (file, number, json.dumps(dict(zip(KEYS, row[:-1])), ensure_ascii=False))


LANDED = [
    flight("AAA", "SBAA", "SBBB", day="2021-05-03", file="VRA_202105_00001.json"),
    flight("AAA", "SBAA", "SBBB", day="2021-06-03", file="VRA_202106_00001.json"),
    flight("BBB", "SBCC", "SBAA", day="2020-12-31", hour=22, file="VRA_202012_00001.json"),
]
LATE = flight("BBB", "SBAA", "SBCC", day="2021-05-30")
REGISTRY = [registry_row("Alfa", "AAA A1"), registry_row("Beta", "BBB")]
REPLIES = [airport_reply("SBAA", "Airport A", "C")]


def small_root(spark, path):
    feed = [line("VRA_202107_00001.json", n, LATE) for n in (1, 2, 2)]
    feed += [("VRA_202107_00001.json", 3, "{broken"), line("VRA_202106_00001.json", 1, LATE)]
    return write_tables(spark, path, LANDED, REGISTRY, REPLIES, feed=feed)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_late_records_reload_their_month_only(spark, scratch):
    got = deliveries.late_period_backfill(spark, small_root(spark, scratch)).collect()
    assert sorted((r["period"], r["icao_empresa_aerea"], str(r["partida_prevista"])) for r in got) == [
        ("20215", "AAA", "2021-05-03 10:00:00"),
        ("20215", "BBB", "2021-05-30 10:00:00"),
        ("20215", "BBB", "2021-05-30 10:00:00"),
    ]


def test_report_rows_that_a_delivery_changes(spark, scratch):
    got = rows(deliveries.delivery_report_refresh(spark, small_root(spark, scratch)))
    assert got == [
        ("Airport A", "SBAA", 2021, "Alfa", 2, 0, 2, "Alfa", 2),
        (None, "SBCC", 2021, "Beta", 0, 2, 2, None, None),
    ]


def test_landing_refreshes_every_table_and_repeats_without_effect(spark, scratch):
    root, lake = small_root(spark, f"{scratch}/root"), f"{scratch}/lake"
    base, feed, service = (read(spark, root) for read in (tables.flight_records, tables.flight_feed, tables.airport_service))
    registry = tables.airline_registry(spark, root)

    def state():
        landed = deliveries.landed_flights(spark, base, lake)
        report = writers.read_current(spark, f"{lake}/gold/leading_airlines")
        whole = deliveries.leaders(deliveries.movement_counts(landed), airline_names(registry))
        assert rows(report.select(whole.columns)) == rows(whole)
        return rows(landed), rows(report), rows(spark.read.parquet(f"{lake}/bronze/quarantine"))

    # One file first, the rest later, as deliveries come.
    early = feed.where("source_file = 'VRA_202106_00001.json' OR line_no = 9")
    assert deliveries.land_delivery(spark, base, early, registry, service, lake).count() == 0
    assert deliveries.land_delivery(spark, base, feed, registry, service, lake).count() == 2
    first = state()
    assert [r[0] for r in first[2]] == [3] and len(first[0]) == 5
    months = incremental.read_periods(spark, f"{lake}/silver/flights_by_period")
    assert [r["period"] for r in months.collect()] == ["20215"] * 3
    assert deliveries.land_delivery(spark, base, feed, registry, service, lake).count() == 0
    assert state() == first

    # An airline's new name reaches the rows that it leads, also without new flights.
    registry = spark.createDataFrame([registry_row("Aurora", "AAA A1"), registry_row("Beta", "BBB")], registry.schema)
    deliveries.land_delivery(spark, base, feed, registry, service, lake)
    report = writers.read_current(spark, f"{lake}/gold/leading_airlines")
    assert {r["legal_name"] for r in report.collect()} == {"Aurora", "Beta"}
    state()


def test_corrections_between_successive_files(spark, scratch):
    may, june, july = (f"VRA_20210{m}_00001.json" for m in (5, 6, 7))
    planned = flight("AAA", "SBAA", "SBBB", file=may, operated=False, chegada_real="")
    flown = flight("AAA", "SBAA", "SBBB", file=june)
    rerouted = flight("AAA", "SBAA", "SBCC", file=july)
    unkeyed = [flight("AAA", None, "SBBB", file=f, operated=f == june) for f in (may, june)]
    rows_in = [rerouted, planned, flown, flown, flight("BBB", "SBAA", "SBBB", file=may), flight("BBB", "SBAA", "SBBB", file=june), *unkeyed]
    write_tables(spark, scratch, rows_in, REGISTRY, REPLIES)
    got = [tuple(r)[4:] for r in deliveries.flight_corrections(spark, scratch).collect()]
    assert sorted(got) == [
        (june, "chegada_real", may, None, "2021-03-01 11:00:00"),
        (june, "partida_real", may, None, "2021-03-01 10:00:00"),
        (june, "situacao_voo", may, "CANCELADO", "REALIZADO"),
        (july, "icao_aerodromo_destino", june, "SBBB", "SBCC"),
    ]
