"""Edge cases of the column expressions: times, dates, code pairs, replies, headers, feed lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.functions import headers
from aerolake.functions.codes import iata_of_pair, icao_of_pair
from aerolake.functions.replies import reply_status
from aerolake.functions.timeparse import day_first_date, flight_time, time_text_class
from aerolake.sources import feed as feedlib


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_flight_time_is_strict(spark):
    values = ["2021-01-02 03:04:05", "2021-02-30 00:00:00", "2021-01-02 03:04", " 2021-01-02 03:04:05",
              "02-01-2021 03:04:05", "2021-13-01 00:00:00", "2021-01-02 24:00:00", "2021-01-02 23:59:60", "", None]
    got = _one_col(spark, values, flight_time)
    assert got[0] == dt.datetime(2021, 1, 2, 3, 4, 5)
    assert got[1:] == [None] * (len(values) - 1)


def test_flight_time_keeps_wall_clock_in_a_dst_gap(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = _one_col(spark, ["2018-11-04 00:30:00"], flight_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2018, 11, 4, 0, 30)]


def test_time_text_classes(spark):
    got = _one_col(spark, [None, "", "2021-01-02 03:04:05", "2021-01-02 3:04:05"], time_text_class)
    assert got == ["null", "empty", "valid", "invalid"]


def test_day_first_date(spark):
    got = _one_col(spark, ["05/03/2020", "31/02/2021", "1/2/2021", "2021-03-05", " 05/03/2020", None], day_first_date)
    assert got == [dt.date(2020, 3, 5), None, None, None, None, None]


@pytest.mark.parametrize(
    "pair,icao,iata",
    [("ABC A1", "ABC", "A1"), ("ABC", "ABC", None), (" ABC A1", "", "ABC"), ("ABC ", "ABC", ""),
     ("ABC A1 X", "ABC", "A1"), ("ABC  A1", "ABC", ""), (None, None, None), ("", "", None)],
)
def test_code_pair_split(spark, pair, icao, iata):
    df = spark.createDataFrame([(pair,)], "icao_iata string")
    row = df.select(icao_of_pair(), iata_of_pair()).first()
    assert (row[0], row[1]) == (icao, iata)


def test_reply_status(spark):
    # Reply bodies made up for the test.
    bodies = ['{"icao": "SBAA", "name": "Aero A"}', '{"error": null}', '{"error": {"text": "x"}}',
              "<html><body>502</body></html>", "", "[]", "Service Unavailable", "null", '{"a": 1', None,
              '{"icao": "SBAA"} trailing text', ' {"icao": "SBAA"}\n']
    got = _one_col(spark, bodies, reply_status)
    assert got == ["ok", "not_found", "not_found"] + ["failed"] * 8 + ["ok"]


@pytest.mark.parametrize(
    "raw,clean",
    [("Razão Social", "razao_social"), ("E-Mail", "e_mail"), ("a.b", "a_b"), ("a - b", "a___b"),
     (" Data Decisão Operacional ", "data_decisao_operacional")],
)
def test_snake_header(raw, clean):
    assert headers.snake_header(raw) == clean


@pytest.mark.parametrize(
    "raw,clean",
    [("ICAOAeródromoOrigem", "icao_aerodromo_origem"), ("EmpresaICAO", "icao_empresa"), ("PartidaReal", "partida_real"),
     ("Gate2", "gate_2"), ("partida_real", "partida_real"), ("Observação", "observacao"), ("NúmeroVoo", "numero_voo"),
     ("ICAOEmpresaAérea", "icao_empresa_aerea")],
)
def test_camel_header(raw, clean):
    assert headers.camel_header(raw) == clean


def test_rename_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError):
        headers.rename_columns(df, headers.snake_header)


def test_feed_line_kinds_and_fields(spark):
    # Feed lines made up for the test, including broken and unusual ones.
    lines = [
        '{"ICAOEmpresaAérea": "AAA", "NúmeroVoo": 1234, "Observação": "long text"}',
        '[{"ICAOEmpresaAérea": "BBB"}, {"ICAOEmpresaAérea": "C\\u00c7C", "SituaçãoVoo": null}]',
        "", "   ", "[]", "{}", "null", "5", '"text"', '[{"ICAOEmpresaAérea": "DDD"}, 5]', '{"ICAOEmpresaAérea": "E',
        '{"ICAOEmpresaAérea": "FFF"} trailing text', '[{"ICAOEmpresaAérea": "GGG"}] x',
    ]
    feed = spark.createDataFrame([("f.json", i + 1, x) for i, x in enumerate(lines)], "source_file string, line_no bigint, line string")
    kinds = [r["kind"] for r in feedlib.classify_lines(feed).orderBy("line_no").collect()]
    assert kinds == ["object", "array", "blank", "blank", "array", "object", "not_object", "not_object",
                     "not_object", "not_object", "not_json", "not_json", "not_json"]
    rows = feedlib.parse_feed(feed).orderBy("line_no", "item").collect()
    got = [(r["line_no"], r["item"], r["icao_empresa_aerea"], r["numero_voo"], r["situacao_voo"]) for r in rows]
    assert got == [(1, 0, "AAA", "1234", None), (2, 0, "BBB", None, None), (2, 1, "CÇC", None, None),
                   (6, 0, None, None, None)]
    bad = {(r["line_no"], r["reason"]) for r in feedlib.feed_quarantine(feed).collect()}
    assert bad == {(7, "not_object"), (8, "not_object"), (9, "not_object"), (10, "not_object"), (11, "not_json"),
                   (12, "not_json"), (13, "not_json")}


def test_flight_header_names_match_a_direct_scan_of_the_feed(spark):
    import json

    from aerolake.plans import silver
    from tests.conftest import data_root

    root = data_root("odd")
    keys = set()
    for (line,) in spark.read.parquet(f"{root}/flight_feed.parquet").select("line").collect():
        try:
            value = json.loads(line)
        except ValueError:
            continue
        objs = [value] if isinstance(value, dict) else value if isinstance(value, list) else []
        if all(isinstance(o, dict) for o in objs):
            for o in objs:
                keys.update(o)
    expected = {(k, headers.camel_header(k)) for k in keys}
    got = {(r["raw_name"], r["clean_name"]) for r in silver.flight_header_names(spark, root).collect()}
    assert got == expected


def test_time_arithmetic_ignores_a_dst_session_zone(spark):
    from aerolake.functions.timeparse import epoch_seconds, hour_start, minutes_between, month_text

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2018-11-03 23:50:00", "2018-11-04 00:30:00")], "a string, b string")
        a, b = flight_time("a"), flight_time("b")
        row = df.select(minutes_between(a, b), hour_start(b), epoch_seconds(b), month_text(b, "")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row[0] == 40.0
    assert row[1] == dt.datetime(2018, 11, 4, 0, 0)
    assert row[2] == int((dt.datetime(2018, 11, 4, 0, 30) - dt.datetime(1970, 1, 1)).total_seconds())
    assert row[3] == "201811"
