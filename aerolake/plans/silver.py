"""Silver layer: cleansed registry and flight tables, and the checks around them.

Cleansing is a single projection over a scan -- no shuffle -- so it scales with the
number of files.  Nothing is trimmed or de-duplicated: the silver tables keep every
landed row, and the quality reports say what is wrong with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.codes import iata_of_pair, icao_of_pair
from aerolake.functions.headers import camel_header_udf, snake_header_udf
from aerolake.functions.timeparse import (
    FLIGHT_TIME_COLUMNS,
    day_first_date,
    flight_time,
    is_valid_flight_time,
    time_text_class,
)
from aerolake.plans import duckdb_sql as q
from aerolake.sources import feed as feedlib
from aerolake.sources import tables
from aerolake.sources.files import raw_header_lines

# Columns a registry snapshot must carry (snake_case of its CSV headers).
REGISTRY_COLUMNS = (
    "razao_social",
    "icao_iata",
    "cnpj",
    "atividades_aereas",
    "endereco_sede",
    "telefone",
    "e_mail",
    "decisao_operacional",
    "data_decisao_operacional",
    "validade_operacional",
)


# ---------------------------------------------------------------- registry


def check_registry_columns(registry: DataFrame) -> None:
    missing = [c for c in REGISTRY_COLUMNS if c not in registry.columns]
    if missing:
        raise ValueError(f"airline registry lacks columns: {missing}")


def clean_registry(registry: DataFrame) -> DataFrame:
    """Split the code pair into ``icao``/``iata`` (placed last) and parse the decision date."""
    check_registry_columns(registry)
    keep = [
        day_first_date("data_decisao_operacional").alias(c) if c == "data_decisao_operacional" else F.col(c)
        for c in registry.columns
        if c != "icao_iata"
    ]
    return registry.select(*keep, icao_of_pair().alias("icao"), iata_of_pair().alias("iata"))


def clean_airlines(spark, root: str) -> DataFrame:
    """Silver airline table: every registry row, code pair split, decision date parsed."""
    return clean_registry(tables.airline_registry(spark, root))


CLEAN_REGISTRY_SELECT = f"""
SELECT razao_social, cnpj, atividades_aereas, endereco_sede, telefone, e_mail, decisao_operacional,
       {q.day_first('data_decisao_operacional')} AS data_decisao_operacional, validade_operacional,
       source_file, {q.code_piece('icao_iata', 0)} AS icao, {q.code_piece('icao_iata', 1)} AS iata
FROM airline_registry"""

CLEAN_AIRLINES_SQL = CLEAN_REGISTRY_SELECT


def split_code_pair(spark, root: str) -> DataFrame:
    """Each registry code pair split at single spaces into ICAO and IATA, nothing trimmed."""
    r = tables.airline_registry(spark, root)
    return r.select(
        "source_file",
        "razao_social",
        F.col("icao_iata").alias("code_pair"),
        icao_of_pair().alias("icao"),
        iata_of_pair().alias("iata"),
    )


SPLIT_CODE_PAIR_SQL = f"""
SELECT source_file, razao_social, icao_iata AS code_pair,
       {q.code_piece('icao_iata', 0)} AS icao, {q.code_piece('icao_iata', 1)} AS iata
FROM airline_registry
"""


def parse_decision_dates(spark, root: str) -> DataFrame:
    """The registry's decision and licence expiry dates read strictly as ``dd/MM/yyyy``."""
    r = tables.airline_registry(spark, root)
    return r.select(
        "source_file",
        "razao_social",
        F.col("data_decisao_operacional").alias("decision_text"),
        day_first_date("data_decisao_operacional").alias("decision_date"),
        F.col("validade_operacional").alias("validity_text"),
        day_first_date("validade_operacional").alias("validity_date"),
    )


PARSE_DECISION_DATES_SQL = f"""
SELECT source_file, razao_social, data_decisao_operacional AS decision_text,
       {q.day_first('data_decisao_operacional')} AS decision_date,
       validade_operacional AS validity_text, {q.day_first('validade_operacional')} AS validity_date
FROM airline_registry
"""


# ---------------------------------------------------------------- flights


def clean_flight_times(flights: DataFrame) -> DataFrame:
    """The four flight times as wall-clock ``timestamp_ntz``; other columns as stored."""
    return flights.withColumns({c: flight_time(c) for c in FLIGHT_TIME_COLUMNS if c in flights.columns})


def clean_flights(spark, root: str) -> DataFrame:
    """Silver flight table: every landed record with its four times parsed."""
    return clean_flight_times(tables.flight_records(spark, root))


CLEAN_FLIGHTS_SQL = f"""
SELECT icao_empresa_aerea, numero_voo, codigo_autorizacao, codigo_tipo_linha, icao_aerodromo_origem,
       icao_aerodromo_destino, {q.ts('partida_prevista')} AS partida_prevista,
       {q.ts('partida_real')} AS partida_real, {q.ts('chegada_prevista')} AS chegada_prevista,
       {q.ts('chegada_real')} AS chegada_real, situacao_voo, codigo_justificativa, source_file
FROM flight_records
"""


def flight_time_quality(spark, root: str) -> DataFrame:
    """Per delivered file and time column: rows and how many texts are null/empty/valid/invalid."""
    f = tables.flight_records(spark, root)
    long = f.select(
        "source_file",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("time_column"), time_text_class(c).alias("cls")) for c in FLIGHT_TIME_COLUMNS])
        ).alias("t"),
    )
    cls = F.col("t.cls")
    return long.groupBy("source_file", F.col("t.time_column").alias("time_column")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(cls == "null").alias("n_null"),
        F.count_if(cls == "empty").alias("n_empty"),
        F.count_if(cls == "valid").alias("n_valid"),
        F.count_if(cls == "invalid").alias("n_invalid"),
    )


FLIGHT_TIME_QUALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT source_file, '{c}' AS time_column, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {c} = '') AS n_empty,
       count(*) FILTER (WHERE {q.ts(c)} IS NOT NULL) AS n_valid,
       count(*) FILTER (WHERE {c} <> '' AND {q.ts(c)} IS NULL) AS n_invalid
FROM flight_records GROUP BY source_file"""
    for c in FLIGHT_TIME_COLUMNS
)


def quarantine_bad_times(flights: DataFrame) -> DataFrame:
    """Records with a time text that is present but malformed, with ``bad_columns``."""
    flags = [
        F.when(F.col(c).isNotNull() & (F.col(c) != "") & ~is_valid_flight_time(c), F.lit(c))
        for c in FLIGHT_TIME_COLUMNS
    ]
    bad = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return flights.withColumn("bad_columns", bad).where(F.size("bad_columns") > 0)


def flight_time_quarantine(spark, root: str) -> DataFrame:
    """Flight records set aside because a time text is malformed, naming the columns."""
    return quarantine_bad_times(tables.flight_records(spark, root))


def _bad(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL AND {c} <> '' AND {q.ts(c)} IS NULL THEN '{c}' END"


FLIGHT_TIME_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([{', '.join(_bad(c) for c in FLIGHT_TIME_COLUMNS)}], lambda x: x IS NOT NULL) AS bad_columns
  FROM flight_records)
WHERE len(bad_columns) > 0
"""


def duplicate_flight_records(spark, root: str) -> DataFrame:
    """Landed rows occurring more than once, equal in every column, with their copies."""
    f = tables.flight_records(spark, root)
    return (
        f.groupBy(*f.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_FLIGHT_RECORDS_SQL = """
SELECT *, count(*) AS copies FROM flight_records GROUP BY ALL HAVING count(*) > 1
"""


# ---------------------------------------------------------------- feed


def flight_feed_parse(spark, root: str) -> DataFrame:
    """Every feed line decoded into flight records with file, line and position."""
    parsed = feedlib.parse_feed(tables.flight_feed(spark, root))
    return parsed.select("source_file", "line_no", "item", *feedlib.FLIGHT_COLUMNS)


def _feed_json_cte(source: str = "flight_feed") -> str:
    return f"""lines AS (
  SELECT source_file, line_no, line,
         CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j,
         regexp_full_match(line, '\\s*') AS blank
  FROM {source}),
kinds AS (
  SELECT *, CASE
      WHEN blank THEN 'blank'
      WHEN j IS NULL THEN 'not_json'
      WHEN json_type(j) = 'OBJECT' THEN 'object'
      WHEN json_type(j) = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_extract(j, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
        THEN 'array'
      ELSE 'not_object' END AS kind
  FROM lines),
objs AS (
  SELECT source_file, line_no, 0 AS item, j AS obj FROM kinds WHERE kind = 'object'
  UNION ALL
  SELECT source_file, line_no, CAST(i AS INTEGER) AS item, j->CAST(i AS INTEGER) AS obj
  FROM kinds, range(CAST(json_array_length(j) AS BIGINT)) r(i) WHERE kind = 'array')"""


FEED_JSON_CTE = _feed_json_cte()
FEED_FIELDS_SQL = ", ".join(
    f"json_extract_string(obj, '$.\"{key}\"') AS {col}" for key, col in feedlib.FLIGHT_KEYS
)

FLIGHT_FEED_PARSE_SQL = f"""
WITH {FEED_JSON_CTE}
SELECT source_file, line_no, item, {FEED_FIELDS_SQL} FROM objs
"""


def flight_feed_quarantine(spark, root: str) -> DataFrame:
    """Feed lines that cannot be read as flight records, with the reason."""
    return feedlib.feed_quarantine(tables.flight_feed(spark, root))


FLIGHT_FEED_QUARANTINE_SQL = f"""
WITH {FEED_JSON_CTE}
SELECT source_file, line_no, min(line) AS line, min(kind) AS reason
FROM kinds WHERE kind IN ('not_json', 'not_object')
GROUP BY source_file, line_no
"""


def flight_header_names(spark, root: str) -> DataFrame:
    """Each distinct JSON key of the feed's objects with its snake_case column name.

    Keys are reduced to their distinct set by Spark; the name rule then runs on
    those few names.  Two keys with one clean name, or an empty clean name, fail
    the job.
    """
    keys = feedlib.feed_object_keys(tables.flight_feed(spark, root))
    named = keys.withColumn("clean_name", camel_header_udf("raw_name"))
    from pyspark.sql import Window

    clash = F.count(F.lit(1)).over(Window.partitionBy("clean_name"))
    return named.select(
        "raw_name",
        F.when((clash > 1) | (F.col("clean_name") == ""), F.raise_error(F.concat(F.lit("colliding or empty column name: "), F.col("raw_name"))))
        .otherwise(F.col("clean_name"))
        .cast("string")
        .alias("clean_name"),
    )


def registry_header_names(spark, snapshots_path: str) -> DataFrame:
    """Each raw header of the registry CSV snapshots under ``snapshots_path``, snake_cased.

    ``raw_name``, ``clean_name``, its column ``position`` and the number of
    snapshot ``files`` that carry it.  Two headers with one clean name fail the job.
    """
    from pyspark.sql import Window

    fields = raw_header_lines(spark, snapshots_path)
    names = fields.groupBy("raw_name", "position").agg(F.count_distinct("source_file").alias("files"))
    named = names.withColumn("clean_name", snake_header_udf("raw_name"))
    clash = F.size(F.collect_set("raw_name").over(Window.partitionBy("clean_name")))
    return named.select(
        "raw_name",
        F.when(clash > 1, F.raise_error(F.concat(F.lit("colliding column name: "), F.col("clean_name"))))
        .otherwise(F.col("clean_name"))
        .cast("string")
        .alias("clean_name"),
        F.col("position").cast("int").alias("position"),
        "files",
    )
