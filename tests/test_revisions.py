"""Figures by delivery and withdrawn deliveries; all flights are made up."""

import os

from aerolake.plans import revisions
from aerolake.plans.incremental import current_flights
from aerolake.sources import writers
from tests.fixtures import FLIGHT_SCHEMA, flight, write_tables

MAY, JUNE, JULY = (f"VRA_20210{m}_00001.json" for m in (5, 6, 7))
FLIGHTS = [
    flight("AAA", "SBAA", "SBBB", day="2021-05-03", operated=False, file=MAY),
    flight("AAA", "SBAA", "SBBB", day="2021-05-03", file=JUNE),
    flight("AAA", "SBAA", "SBBB", day="2021-05-03", file=JUNE),
    flight("BBB", "SBAA", "SBBB", day="2021-05-04", file=JUNE),
    flight("CCC", "SBAA", "SBBB", day="2021-06-04", operated=False, file=JUNE),
    flight("CCC", "SBAA", "SBBB", day="2021-06-04", file=JULY),
    flight("DDD", None, "SBBB", day="2021-06-04", file=JULY),
]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_figures_of_a_month_after_each_delivery(spark, scratch):
    root = write_tables(spark, scratch, FLIGHTS, [], [])
    assert rows(revisions.month_figures_by_delivery(spark, root)) == [
        ("202105", "2021-05", 1, 0, 1, 0),
        ("202106", "2021-05", 2, 2, 0, 2),
        ("202106", "2021-06", 1, 0, 1, 0),
        ("202107", "2021-05", 2, 2, 0, 2),
        ("202107", "2021-06", 1, 1, 0, 1),
    ]


def test_flights_go_back_to_their_other_deliveries(spark, scratch):
    root = write_tables(spark, scratch, FLIGHTS, [], [])
    got = [(r[0], *r[4:]) for r in rows(revisions.delivery_withdrawal(spark, root))]
    assert got == [("AAA", JUNE, MAY, None, None, "CANCELADO"), ("BBB", JUNE, None, None, None, None)]


def test_withdrawal_leaves_the_tables_as_if_never_landed(spark, scratch):
    landed, current = f"{scratch}/landed", f"{scratch}/current"
    everything = spark.createDataFrame(FLIGHTS, FLIGHT_SCHEMA)
    writers.replace_table(everything, landed)
    writers.replace_table(current_flights(everything), current)
    kept = everything.where(f"source_file <> '{JUNE}'")
    switches = lambda: len([f for path in (landed, current) for f in os.listdir(f"{path}/current") if f.endswith(".json")])
    for _ in range(2):
        revisions.withdraw_delivery(spark, landed, current, "202106")
        assert rows(writers.read_current(spark, landed)) == rows(kept)
        assert rows(writers.read_current(spark, current)) == rows(current_flights(kept))
        assert switches() == 4
