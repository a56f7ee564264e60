"""A hand-sized star schema with known answers for the two headline reports."""

from aerolake.plans import reports
from tests.fixtures import airport_reply, flight, registry_row, write_tables


def _golden(spark, scratch):
    flights = (
        [flight("AAA", "SBAA", "SBBB")] * 4
        + [flight("AAA", "SBBB", "SBAA")]
        + [flight("BBB", "SBAA", "SBCC")] * 2
        + [flight("BBB", "SBCC", "SBAA")] * 2
        + [flight("BBB", "SBCC", "SBXX", operated=False)] * 3
        + [flight("ZZZ", "SBBB", "SBCC")]
    )
    registry = [
        registry_row("Alfa", "AAA A1"),
        registry_row("Beta", "BBB"),
        registry_row("Beta", "BBB"),
        registry_row("Gama", None),
    ]
    replies = [
        airport_reply("SBAA", "Aero A", "Ca"),
        airport_reply("SBBB", "Aero B", "Cb"),
        airport_reply("SBCC", "Aero C", None),
        ("SBXX", 404, '{"error": {"text": "not found"}}'),
    ]
    return write_tables(spark, scratch, flights, registry, replies)


def test_top_route_per_airline(spark, scratch):
    root = _golden(spark, scratch)
    got = sorted(tuple(r) for r in reports.top_route_per_airline(spark, root).collect())
    assert got == [
        ("Alfa", "Aero A", "SBAA", "Ca / BR", "Aero B", "SBBB", "Cb / BR"),
        ("Beta", "Aero A", "SBAA", "Ca / BR", "Aero C", "SBCC", None),
    ]
    assert spark.table("melhores_rotas").count() == 2


def test_top_airline_per_airport(spark, scratch):
    root = _golden(spark, scratch)
    got = sorted(tuple(r) for r in reports.top_airline_per_airport(spark, root).collect())
    assert got == [
        ("Aero A", "SBAA", "Alfa", 4, 1, 5),
        ("Aero B", "SBBB", "Alfa", 1, 4, 5),
        ("Aero C", "SBCC", "Beta", 2, 2, 4),
    ]
    assert spark.table("melhores_companhias_aereas").count() == 3


def test_arrival_only_airline_gets_zero_departures(spark, scratch):
    root = write_tables(
        spark, scratch,
        [flight("AAA", None, "SBAA")],
        [registry_row("Alfa", "AAA")],
        [airport_reply("SBAA", "Aero A", "Ca")],
    )
    got = [tuple(r) for r in reports.top_airline_per_airport(spark, root).collect()]
    assert got == [("Aero A", "SBAA", "Alfa", 0, 1, 1)]


def test_new_year_flight_counts_in_both_years(spark, scratch):
    row = list(flight("AAA", "SBAA", "SBBB", day="2020-12-31", hour=22))
    row[9] = "2021-01-01 00:30:00"  # chegada_real
    root = write_tables(
        spark, scratch, [tuple(row)], [registry_row("Alfa", "AAA")],
        [airport_reply("SBAA", "Aero A", "Ca"), airport_reply("SBBB", "Aero B", "Cb")],
    )
    got = sorted(tuple(r) for r in reports.top_airline_per_airport_year(spark, root).collect())
    assert got == [("Aero A", "SBAA", 2020, "Alfa", 1, 0, 1), ("Aero B", "SBBB", 2021, "Alfa", 0, 1, 1)]
