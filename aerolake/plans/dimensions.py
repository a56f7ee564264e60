"""Dimensions and their audits: airlines from the registry, airports from the replies.

The dimensions are small -- bounded by the number of airlines and airports, not by
flights -- but the audits that relate them to flights (codes seen, unknown airports,
unregistered carriers) aggregate the fact table on codes first, so only one row per
code ever meets a dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.codes import iata_of_pair, icao_of_pair
from aerolake.functions.replies import STATUS_FAILED, STATUS_OK, airport_fields, region_label, reply_status
from aerolake.functions.timeparse import day_first_date
from aerolake.operators.relational import first_of_latest
from aerolake.plans import duckdb_sql as q
from aerolake.plans.silver import CLEAN_REGISTRY_SELECT, clean_registry
from aerolake.sources import tables

# ---------------------------------------------------------------- airlines


def _registry_codes(registry: DataFrame) -> DataFrame:
    """Registry rows with ``code`` (first piece of the pair), NULL and empty codes removed."""
    return registry.withColumn("code", icao_of_pair()).where(F.col("code").isNotNull() & (F.col("code") != ""))


def airline_dimension(spark, root: str) -> DataFrame:
    """One row per registry ICAO code: one legal name, one IATA code and row counts."""
    r = _registry_codes(tables.airline_registry(spark, root)).withColumn("iata_piece", iata_of_pair())
    return r.groupBy(F.col("code").alias("icao")).agg(
        F.min("razao_social").alias("legal_name"),
        F.min(F.when(F.col("iata_piece") != "", F.col("iata_piece"))).alias("iata"),
        F.count(F.lit(1)).alias("registry_rows"),
        F.count_distinct("source_file").alias("snapshots"),
    )


AIRLINE_DIMENSION_SQL = f"""
SELECT icao, min(razao_social) AS legal_name, min(iata) FILTER (WHERE iata <> '') AS iata,
       count(*) AS registry_rows, count(DISTINCT source_file) AS snapshots
FROM (SELECT {q.code_piece('icao_iata', 0)} AS icao, {q.code_piece('icao_iata', 1)} AS iata,
             razao_social, source_file FROM airline_registry)
WHERE icao IS NOT NULL AND icao <> ''
GROUP BY icao
"""


def registry_duplicate_codes(spark, root: str) -> DataFrame:
    """Codes listed by two or more distinct registry rows (ignoring the snapshot file)."""
    r = _registry_codes(tables.airline_registry(spark, root))
    content = [c for c in r.columns if c not in ("source_file", "code")]
    return (
        r.groupBy(F.col("code").alias("icao"))
        .agg(
            F.count_distinct(F.struct(*content)).alias("distinct_rows"),
            F.array_sort(F.collect_set("razao_social")).alias("names"),
            F.count_distinct("source_file").alias("snapshots"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


REGISTRY_DUPLICATE_CODES_SQL = f"""
SELECT icao, count(DISTINCT row(razao_social, icao_iata, cnpj, atividades_aereas, endereco_sede, telefone, e_mail,
                                decisao_operacional, data_decisao_operacional, validade_operacional)) AS distinct_rows,
       list_sort(array_agg(DISTINCT razao_social) FILTER (WHERE razao_social IS NOT NULL)) AS names,
       count(DISTINCT source_file) AS snapshots
FROM (SELECT *, {q.code_piece('icao_iata', 0)} AS icao FROM airline_registry)
WHERE icao IS NOT NULL AND icao <> ''
GROUP BY icao
HAVING distinct_rows >= 2
"""


def current_registry(registry: DataFrame) -> DataFrame:
    """Each code's cleaned row from the latest snapshot that lists it."""
    cleaned = clean_registry(registry).where(F.col("icao").isNotNull() & (F.col("icao") != ""))
    cols = cleaned.columns
    order = ["razao_social"] + [c for c in cols if c not in ("razao_social", "icao", "source_file")]
    best = first_of_latest(cleaned, ["icao"], "source_file", order, [c for c in cols if c != "icao"])
    return best.select(*cols)


def registry_current_snapshot(spark, root: str) -> DataFrame:
    """Current registry state: one cleaned row per airline code, from its latest snapshot."""
    return current_registry(tables.airline_registry(spark, root))


REGISTRY_CURRENT_SNAPSHOT_SQL = f"""
WITH cleaned AS ({CLEAN_REGISTRY_SELECT}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY icao ORDER BY source_file DESC, razao_social NULLS FIRST,
      cnpj NULLS FIRST, atividades_aereas NULLS FIRST, endereco_sede NULLS FIRST, telefone NULLS FIRST,
      e_mail NULLS FIRST, decisao_operacional NULLS FIRST, data_decisao_operacional NULLS FIRST,
      validade_operacional NULLS FIRST, iata NULLS FIRST) AS rn
  FROM cleaned WHERE icao IS NOT NULL AND icao <> '')
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""


def licence_validity_status(spark, root: str, as_of: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """Each registered airline's licence as 'valid', 'expired' or 'unknown' on ``as_of``.

    Per code the latest snapshot's row is used (smallest legal name, then smallest
    expiry text with NULL last).
    """
    r = _registry_codes(tables.airline_registry(spark, root)).select(
        F.col("code").alias("icao"),
        "razao_social",
        "source_file",
        F.col("validade_operacional").isNull().alias("_no_expiry"),
        "validade_operacional",
    )
    best = first_of_latest(
        r, ["icao"], "source_file", ["razao_social", "_no_expiry", "validade_operacional"],
        ["razao_social", "validade_operacional"],
    )
    until = day_first_date("validade_operacional")
    return best.select(
        "icao",
        F.col("razao_social").alias("legal_name"),
        until.alias("valid_until"),
        F.when(until.isNull(), F.lit("unknown"))
        .when(until >= F.lit(as_of), F.lit("valid"))
        .otherwise(F.lit("expired"))
        .alias("status"),
    )


LICENCE_VALIDITY_STATUS_SQL = f"""
WITH ranked AS (
  SELECT {q.code_piece('icao_iata', 0)} AS icao, razao_social, validade_operacional,
         row_number() OVER (PARTITION BY {q.code_piece('icao_iata', 0)}
                            ORDER BY source_file DESC, razao_social NULLS FIRST, validade_operacional NULLS LAST) AS rn
  FROM airline_registry
  WHERE {q.code_piece('icao_iata', 0)} IS NOT NULL AND {q.code_piece('icao_iata', 0)} <> '')
SELECT icao, razao_social AS legal_name, {q.day_first('validade_operacional')} AS valid_until,
       CASE WHEN {q.day_first('validade_operacional')} IS NULL THEN 'unknown'
            WHEN {q.day_first('validade_operacional')} >= DATE '2022-01-01' THEN 'valid'
            ELSE 'expired' END AS status
FROM ranked WHERE rn = 1
"""


def unregistered_carriers(spark, root: str) -> DataFrame:
    """Carrier codes that fly but match no registry code, with flights and first/last file."""
    f = tables.flight_records(spark, root).where(F.col("icao_empresa_aerea").isNotNull())
    per_carrier = f.groupBy(F.col("icao_empresa_aerea").alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    )
    codes = _registry_codes(tables.airline_registry(spark, root)).select(F.col("code").alias("carrier")).distinct()
    return per_carrier.join(codes, "carrier", "left_anti")


UNREGISTERED_CARRIERS_SQL = f"""
SELECT icao_empresa_aerea AS carrier, count(*) AS flights, min(source_file) AS first_file,
       max(source_file) AS last_file
FROM flight_records
WHERE icao_empresa_aerea IS NOT NULL
  AND icao_empresa_aerea NOT IN (SELECT {q.code_piece('icao_iata', 0)} FROM airline_registry
                                 WHERE {q.code_piece('icao_iata', 0)} IS NOT NULL)
GROUP BY icao_empresa_aerea
"""


# ---------------------------------------------------------------- airports


def airport_records(spark, root: str) -> DataFrame:
    """Every found reply of the airport service as a typed airport row."""
    s = tables.airport_service(spark, root)
    found = s.where(reply_status("body") == STATUS_OK)
    rec = airport_fields("body")
    return found.select(F.col("icao_param").alias("lookup_code"), rec.alias("r")).select("lookup_code", "r.*")


_AIRPORT_FIELD_SQL = ", ".join(
    [
        "CAST(j->>'id' AS BIGINT) AS id",
        *[f"j->>'{c}' AS {c}" for c in ("iata", "icao", "name", "location", "street_number", "street", "city",
                                        "county", "state", "country_iso", "country", "postal_code", "phone")],
        "CAST(j->>'latitude' AS DOUBLE) AS latitude",
        "CAST(j->>'longitude' AS DOUBLE) AS longitude",
        "CAST(j->>'uct' AS BIGINT) AS uct",
        "j->>'website' AS website",
    ]
)

AIRPORT_RECORDS_SQL = f"""
WITH {q.REPLIES_CTE}
SELECT icao_param AS lookup_code, {_AIRPORT_FIELD_SQL} FROM replies WHERE status = 'ok'
"""


def airport_region_label(spark, root: str) -> DataFrame:
    """Each found airport's name and 'county / country' region label."""
    s = tables.airport_service(spark, root)
    rec = airport_fields("body")
    return s.where(reply_status("body") == STATUS_OK).select(
        F.col("icao_param").alias("icao"),
        rec["name"].alias("name"),
        region_label(rec["county"], rec["country_iso"]).alias("region"),
    )


AIRPORT_REGION_LABEL_SQL = f"""
WITH {q.REPLIES_CTE}, {q.KNOWN_CTE}
SELECT icao, name, county || ' / ' || country_iso AS region FROM known
"""


def airport_code_roles(flights: DataFrame) -> DataFrame:
    """Distinct airport codes of flights with ``as_origin`` / ``as_destination`` flags.

    One scan; each record gives its two codes, folded map-side per code.
    """
    pairs = flights.select(
        F.explode(
            F.array(
                F.struct(F.col("icao_aerodromo_origem").alias("icao"), F.lit(True).alias("o"), F.lit(False).alias("d")),
                F.struct(F.col("icao_aerodromo_destino").alias("icao"), F.lit(False).alias("o"), F.lit(True).alias("d")),
            )
        ).alias("p")
    ).where(F.col("p.icao").isNotNull())
    return pairs.groupBy(F.col("p.icao").alias("icao")).agg(
        F.max("p.o").alias("as_origin"), F.max("p.d").alias("as_destination")
    )


def airport_codes_seen(spark, root: str) -> DataFrame:
    """Every airport code flights use, and whether it occurs as origin and/or destination."""
    return airport_code_roles(tables.flight_records(spark, root))


AIRPORT_CODES_SEEN_SQL = """
SELECT icao, bool_or(o) AS as_origin, bool_or(d) AS as_destination FROM (
  SELECT icao_aerodromo_origem AS icao, true AS o, false AS d FROM flight_records
  UNION ALL
  SELECT icao_aerodromo_destino, false, true FROM flight_records)
WHERE icao IS NOT NULL GROUP BY icao
"""


def code_statuses(codes: DataFrame, service: DataFrame) -> DataFrame:
    """``codes`` (column ``icao``) with the lookup ``status`` and ``http_status`` of each."""
    replies = service.select(
        F.col("icao_param").alias("icao"), "http_status", reply_status("body").alias("status")
    )
    return codes.join(replies, "icao", "left").select(
        "icao", F.coalesce("status", F.lit(STATUS_FAILED)).alias("status"), "http_status"
    )


def airport_lookup_status(spark, root: str) -> DataFrame:
    """Lookup outcome of each airport code flights use: 'ok', 'not_found' or 'failed'."""
    codes = airport_code_roles(tables.flight_records(spark, root)).select("icao")
    return code_statuses(codes, tables.airport_service(spark, root))


AIRPORT_LOOKUP_STATUS_SQL = f"""
WITH {q.CODES_CTE}, {q.REPLIES_CTE}
SELECT c.icao, coalesce(r.status, 'failed') AS status, r.http_status
FROM codes c LEFT JOIN replies r ON r.icao_param = c.icao
"""


def unknown_airports(spark, root: str) -> DataFrame:
    """Airport codes of flights that the lookup service does not resolve, with flight counts."""
    f = tables.flight_records(spark, root)
    per_code = (
        f.select(F.explode(F.array_distinct(F.array("icao_aerodromo_origem", "icao_aerodromo_destino"))).alias("icao"))
        .where(F.col("icao").isNotNull())
        .groupBy("icao")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    statuses = code_statuses(per_code.select("icao"), tables.airport_service(spark, root))
    return (
        per_code.join(statuses, "icao")
        .where(F.col("status") != STATUS_OK)
        .select("icao", "status", "flights")
    )


UNKNOWN_AIRPORTS_SQL = f"""
WITH {q.CODES_CTE}, {q.REPLIES_CTE}
SELECT c.icao, coalesce(r.status, 'failed') AS status,
       (SELECT count(*) FROM flight_records f
        WHERE f.icao_aerodromo_origem = c.icao OR f.icao_aerodromo_destino = c.icao) AS flights
FROM codes c LEFT JOIN replies r ON r.icao_param = c.icao
WHERE coalesce(r.status, 'failed') <> 'ok'
"""


# ---------------------------------------------------------------- lookup log


def log_run_date(log_file="log_file"):
    """Run date of a lookup log file name ``aero_<yyyymmdd>.csv``."""
    c = F.col(log_file) if isinstance(log_file, str) else log_file
    return F.try_to_date(F.regexp_extract(c, r"([0-9]{8})", 1), "yyyyMMdd")


def lookup_log_latest_status(spark, root: str) -> DataFrame:
    """Per logged code: latest status, last run, first successful run and number of runs."""
    log = tables.lookup_log(spark, root).where(F.col("icao").isNotNull())
    runs = log.select("icao", log_run_date().alias("run"), (F.col("status") == STATUS_OK).alias("ok"))
    return runs.groupBy("icao").agg(
        F.max(F.struct("run", "ok")).alias("_last"),
        F.min(F.when(F.col("ok"), F.col("run"))).alias("first_ok_run"),
        F.count_distinct("run").alias("runs"),
    ).select(
        "icao",
        F.when(F.col("_last.ok"), F.lit(STATUS_OK)).otherwise(F.lit("not_found")).alias("latest_status"),
        F.col("_last.run").alias("last_run"),
        "first_ok_run",
        "runs",
    )


LOOKUP_LOG_LATEST_STATUS_SQL = """
WITH runs AS (
  SELECT icao, CAST(strptime(regexp_extract(log_file, '([0-9]{8})', 1), '%Y%m%d') AS DATE) AS run,
         status = 'ok' AS ok
  FROM lookup_log WHERE icao IS NOT NULL),
last AS (SELECT icao, max(run) AS last_run FROM runs GROUP BY icao)
SELECT l.icao,
       CASE WHEN bool_or(r.ok) FILTER (WHERE r.run = l.last_run) THEN 'ok' ELSE 'not_found' END AS latest_status,
       l.last_run, min(r.run) FILTER (WHERE r.ok) AS first_ok_run, count(DISTINCT r.run) AS runs
FROM last l JOIN runs r ON r.icao = l.icao
GROUP BY l.icao, l.last_run
"""
