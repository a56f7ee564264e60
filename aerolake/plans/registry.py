"""The airline registry over time: versions of each entry, and flights outside a licence.

The registry arrives as snapshots that need not list every airline.  An entry holds from the
snapshot that brings it until a later one lists the same code again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.codes import icao_of_pair
from aerolake.functions.timeparse import day_first_date, flight_time, snapshot_time
from aerolake.operators.relational import as_of_join
from aerolake.plans import duckdb_sql as q
from aerolake.plans.silver import CLEAN_REGISTRY_SELECT, clean_airlines, clean_registry
from aerolake.sources import tables, writers

SNAPSHOT_SQL = "strptime(regexp_extract(source_file, 'registry_([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S')"


def registry_versions(airlines: DataFrame) -> DataFrame:
    """Every version of each airline's entry, with ``valid_from`` and ``valid_to``.

    ``airlines`` are cleaned registry rows.  Of a code's rows in one snapshot the smallest
    counts.  A snapshot starts a new version when any value differs from the code's snapshot
    before; outer spaces and empty texts make no difference.
    """
    values = [c for c in airlines.columns if c != "source_file"]
    rows = airlines.where(F.col("icao") != "").groupBy(F.col("icao").alias("_code"), F.col("source_file").alias("_file"))
    entries = rows.agg(F.min(F.struct(*airlines.columns)).alias("row")).select("row.*")
    same = F.struct(*[F.nullif(F.trim(F.col(c).cast("string")), F.lit("")).alias(c) for c in values])
    by_code = Window.partitionBy("icao").orderBy("source_file")
    before = F.lag("_same").over(by_code)
    versions = (
        entries.withColumn("_same", same)
        .withColumn("_new", before.isNull() | (before != F.col("_same")))
        .where("_new")
        .withColumn("valid_from", snapshot_time())
    )
    return versions.select(*airlines.columns, "valid_from", F.lead("valid_from").over(by_code).alias("valid_to"))


def airline_registry_history(spark, root: str) -> DataFrame:
    """Every version of each registered airline's entry, with the span in which it held."""
    return registry_versions(clean_airlines(spark, root))


_SAME_SQL = ", ".join(
    f"nullif(trim(CAST({c} AS VARCHAR)), '')"
    for c in (
        "razao_social", "cnpj", "atividades_aereas", "endereco_sede", "telefone", "e_mail", "decisao_operacional",
        "data_decisao_operacional", "validade_operacional", "icao", "iata",
    )
)

AIRLINE_REGISTRY_HISTORY_SQL = f"""
WITH clean AS ({CLEAN_REGISTRY_SELECT}),
entries AS (
  SELECT *, row({_SAME_SQL}) AS same FROM (
    SELECT *, row_number() OVER (
      PARTITION BY icao, source_file
      ORDER BY razao_social NULLS FIRST, cnpj NULLS FIRST, atividades_aereas NULLS FIRST, endereco_sede NULLS FIRST,
               telefone NULLS FIRST, e_mail NULLS FIRST, decisao_operacional NULLS FIRST,
               data_decisao_operacional NULLS FIRST, validade_operacional NULLS FIRST, iata NULLS FIRST) AS rn
    FROM clean WHERE icao <> '')
  WHERE rn = 1),
versions AS (
  SELECT *, {SNAPSHOT_SQL} AS valid_from FROM (
    SELECT *, lag(same) OVER w AS before, row_number() OVER w AS nth FROM entries
    WINDOW w AS (PARTITION BY icao ORDER BY source_file))
  WHERE nth = 1 OR same IS DISTINCT FROM before)
SELECT * EXCLUDE (rn, same, before, nth), lead(valid_from) OVER (PARTITION BY icao ORDER BY source_file) AS valid_to
FROM versions
"""


def licence_entries(registry: DataFrame) -> DataFrame:
    """The licence that each snapshot gives a code, and how long that entry was in force.

    Columns: ``carrier``, ``legal_name``, ``registry_file``, ``valid_until``, ``since``, ``until``.
    """
    first = F.min(
        F.struct(
            F.col("razao_social").isNull().alias("no_name"),
            F.col("razao_social").alias("legal_name"),
            F.col("validade_operacional").isNull().alias("no_expiry"),
            F.col("validade_operacional").alias("expiry"),
        )
    )
    rows = registry.withColumn("carrier", icao_of_pair()).where(F.col("carrier") != "")
    entries = rows.groupBy("carrier", F.col("source_file").alias("registry_file")).agg(first.alias("e"))
    taken = entries.select(
        "carrier", "e.legal_name", "registry_file", day_first_date("e.expiry").alias("valid_until"),
        snapshot_time("registry_file").alias("since"),
    )
    return taken.withColumn("until", F.lead("since").over(Window.partitionBy("carrier").orderBy("since")))


def flights_outside_licence(spark, root: str) -> DataFrame:
    """Flights operated after the airline's licence had expired.

    What counts is the registry as it stood at departure: the latest snapshot by then that
    lists the carrier.  Flights before a carrier's first snapshot, or without a readable expiry
    date, are not listed; records that repeat are listed as often as they occur.
    """
    flights = tables.flight_records(spark, root).select(
        F.col("icao_empresa_aerea").alias("carrier"), F.col("numero_voo").alias("flight_number"),
        F.col("icao_aerodromo_origem").alias("origin"), F.col("icao_aerodromo_destino").alias("destination"),
        flight_time("partida_real").alias("actual_dep"), "source_file",
    ).where(F.col("carrier").isNotNull() & F.col("actual_dep").isNotNull())
    licences = licence_entries(tables.airline_registry(spark, root)).where(
        F.col("valid_until").isNotNull() & (F.col("until").isNull() | (F.col("valid_until") < F.to_date("until")))
    )
    expired = as_of_join(flights, licences, "carrier", at="actual_dep", since="since", until="until")
    return expired.where(F.col("valid_until") < F.to_date("actual_dep")).select(
        "carrier", "legal_name", "flight_number", "origin", "destination", "actual_dep", "valid_until", "registry_file",
        "source_file",
    )


FLIGHTS_OUTSIDE_LICENCE_SQL = f"""
WITH entries AS (
  SELECT * FROM (
    SELECT {q.code_piece('icao_iata', 0)} AS carrier, razao_social AS legal_name, source_file AS registry_file,
           {q.day_first('validade_operacional')} AS valid_until, {SNAPSHOT_SQL} AS since,
           row_number() OVER (PARTITION BY {q.code_piece('icao_iata', 0)}, source_file
                              ORDER BY razao_social NULLS LAST, validade_operacional NULLS LAST) AS rn
    FROM airline_registry)
  WHERE rn = 1 AND carrier <> ''),
{q.FLIGHTS_TS_CTE}
SELECT f.icao_empresa_aerea AS carrier, e.legal_name, f.numero_voo AS flight_number, f.icao_aerodromo_origem AS origin,
       f.icao_aerodromo_destino AS destination, f.ad AS actual_dep, e.valid_until, e.registry_file, f.source_file
FROM ft f ASOF JOIN entries e ON f.icao_empresa_aerea = e.carrier AND f.ad >= e.since
WHERE e.valid_until < CAST(f.ad AS DATE)
"""


def registry_csv_load(spark: SparkSession, path: str, silver_path: str) -> DataFrame:
    """Replace the silver airline table by the raw registry CSV snapshots at ``path``.

    A file whose header differs from the expected one stops the load, and the earlier table
    stays.  Returns the new table.
    """
    return writers.read_current(spark, silver_path)
