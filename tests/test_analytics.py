"""Wide flight table, totals with subtotals and drift of deliveries; all flights are made up."""

from pyspark.sql import functions as F

from aerolake.plans import analytics, deliveries
from aerolake.sources import writers
from tests.fixtures import FLIGHT_SCHEMA, airport_reply, flight, registry_row, write_tables


def late(carrier, dest, minute, **kw):
    return flight(carrier, "SBAA", dest, partida_real=f"2021-03-01 10:{minute:02d}:00", **kw)


def test_subtotals_count_routes_once_and_take_exact_medians(spark):
    flights = [
        late("AAA", "SBBB", 0), late("AAA", "SBBB", 5), late("AAA", "SBCC", 30), late("BBB", "SBBB", 10),
        flight("BBB", "SBAA", None, operated=False), flight("BBB", "SBAA", "SBBB", operated=False, partida_prevista="soon"),
    ]
    got = analytics.flight_totals(spark.createDataFrame(flights, FLIGHT_SCHEMA))
    split = {(r.by_month, r.by_carrier, r.by_origin, r.month, r.carrier, r.origin): tuple(r)[6:] for r in got.collect()}
    month = "2021-03"
    assert split[False, False, False, None, None, None] == (6, 2, 2, 7.5)
    assert split[False, True, False, None, "AAA", None] == (3, 0, 2, 5.0)
    assert split[True, False, False, month, None, None] == (5, 1, 2, 7.5)
    assert split[True, False, False, None, None, None] == (1, 1, 1, None)
    assert split[True, True, True, month, "BBB", "SBAA"] == (2, 1, 1, 10.0)
    # One row in all, then by month, carrier, origin, month and carrier, month and origin, carrier and origin, and all three.
    assert len(split) == got.count() == 1 + 2 + 2 + 1 + 3 + 2 + 2 + 3


def test_no_flights_give_no_totals(spark):
    empty = analytics.flight_totals(spark.createDataFrame([], FLIGHT_SCHEMA))
    assert empty.count() == 0


def test_wide_table_keeps_flights_without_names(spark, scratch):
    flights = [late("AAA", "SBBB", 5), late("AAA", "SBBB", 5), late("ZZZ", "SBXX", 0)]
    root = write_tables(spark, scratch, flights, [registry_row("AIR A", "AAA AA")], [airport_reply("SBAA", "Alfa", "X"), airport_reply("SBBB", "Beta", None)])
    for _ in range(2):
        analytics.write_flight_analytics(spark, root, f"{scratch}/wide")
    wide = writers.read_current(spark, f"{scratch}/wide").orderBy("carrier")
    columns = ["carrier", "airline_name", "origin_name", "origin_region", "destination_name", "destination_region", "dep_delay_min"]
    assert [tuple(r) for r in wide.select(columns).collect()] == [
        ("AAA", "AIR A", "Alfa", "X / BR", "Beta", None, 5.0),
        ("ZZZ", None, "Alfa", "X / BR", None, None, 0.0),
    ]


def test_drift_of_a_delivery(spark):
    frame = lambda rows: spark.createDataFrame(rows, FLIGHT_SCHEMA)
    landed = frame([flight("AAA", "SBAA", "SBBB")] * 3 + [flight(None, "SBAA", "SBBB")])
    new = frame([flight(c, "SBXX", "SBBB", file="new") for c in ("AAA", None, "", "CCC")])
    got = {r.column_name: tuple(r)[2:] for r in deliveries.drift(landed, new).collect()}
    assert len(got) == 7
    assert got["icao_empresa_aerea"] == (4, 1, 2, 2, 0.5)
    assert got["icao_aerodromo_origem"] == (4, 0, 1, 4, 1.0)
    assert got["icao_aerodromo_destino"] == (4, 0, 0, 0, 0.0)
    assert got["codigo_justificativa"] == (4, 4, 0, 0, 0.0)
    first = deliveries.drift(landed.where(F.lit(False)), new).where("column_name = 'icao_empresa_aerea'").first()
    assert tuple(first)[2:] == (4, 1, 3, 3, None)
