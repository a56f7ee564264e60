"""Tables for analysts: every flight with its names, times and delays, and totals with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.replies import region_label
from aerolake.functions.timeparse import epoch_seconds, flight_time, minutes_between, month_text
from aerolake.plans import duckdb_sql as q
from aerolake.plans.common import known_airports, registry_airlines
from aerolake.plans.incremental import FLIGHT_RECORD_UPSERT_SQL, current_flights
from aerolake.plans.traffic import CANCELLED
from aerolake.sources import tables, writers

# ---------------------------------------------------------------- wide flight table


def flight_analytics_table(spark, root: str) -> DataFrame:
    """Each flight once, as last delivered, with airline name, both airports, times and delays."""
    flights = current_flights(tables.flight_records(spark, root)).select(
        F.col("icao_empresa_aerea").alias("carrier"), F.col("numero_voo").alias("flight_number"),
        F.col("icao_aerodromo_origem").alias("origin"), F.col("icao_aerodromo_destino").alias("destination"),
        flight_time("partida_prevista").alias("sched_dep"), flight_time("partida_real").alias("actual_dep"),
        flight_time("chegada_prevista").alias("sched_arr"), flight_time("chegada_real").alias("actual_arr"),
        F.col("situacao_voo").alias("status"), F.col("codigo_justificativa").alias("justification"),
    )
    airlines = registry_airlines(spark, root).select(F.col("icao").alias("carrier"), F.col("legal_name").alias("airline_name"))
    airports = known_airports(tables.airport_service(spark, root))
    for end in ("origin", "destination"):
        region = region_label(F.col("county"), F.col("country_iso"))
        named = airports.select(F.col("icao").alias(end), F.col("name").alias(f"{end}_name"), region.alias(f"{end}_region"))
        flights = flights.join(named, end, "left")
    return flights.join(airlines, "carrier", "left").select(
        "carrier", "airline_name", "flight_number", "origin", "origin_name", "origin_region",
        "destination", "destination_name", "destination_region", "sched_dep", "actual_dep", "sched_arr", "actual_arr",
        "status", "justification", minutes_between("sched_dep", "actual_dep").alias("dep_delay_min"),
        minutes_between("sched_arr", "actual_arr").alias("arr_delay_min"),
    )


FLIGHT_ANALYTICS_TABLE_SQL = f"""
WITH {q.AIRLINES_CTE}, {q.REPLIES_CTE}, {q.KNOWN_CTE},
f AS (SELECT *, {q.ts('partida_prevista')} AS sched_dep, {q.ts('partida_real')} AS actual_dep,
             {q.ts('chegada_prevista')} AS sched_arr, {q.ts('chegada_real')} AS actual_arr FROM ({FLIGHT_RECORD_UPSERT_SQL}))
SELECT icao_empresa_aerea AS carrier, a.legal_name AS airline_name, numero_voo AS flight_number,
       icao_aerodromo_origem AS origin, o.name AS origin_name, o.county || ' / ' || o.country_iso AS origin_region,
       icao_aerodromo_destino AS destination, d.name AS destination_name, d.county || ' / ' || d.country_iso AS destination_region,
       sched_dep, actual_dep, sched_arr, actual_arr, situacao_voo AS status, codigo_justificativa AS justification,
       {q.minutes('sched_dep', 'actual_dep')} AS dep_delay_min, {q.minutes('sched_arr', 'actual_arr')} AS arr_delay_min
FROM f LEFT JOIN airlines a ON a.icao = icao_empresa_aerea
LEFT JOIN known o ON o.icao = icao_aerodromo_origem LEFT JOIN known d ON d.icao = icao_aerodromo_destino
"""


def write_flight_analytics(spark: SparkSession, root: str, target: str) -> None:
    """Replace the wide flight table at ``target`` (see :func:`aerolake.sources.writers.replace_table`)."""
    writers.replace_table(flight_analytics_table(spark, root), target)


# ---------------------------------------------------------------- totals with all subtotals

DIMENSIONS = ("month", "carrier", "origin")


def flight_totals(flights: DataFrame) -> DataFrame:
    """Flights, cancellations, routes and median delay for every subset of ``DIMENSIONS``.

    Each flight is to be there once.  Flights are first counted by route, month and delay in seconds;
    only these counts are repeated for the subsets, and medians are exact as they take the counts.
    Routes are counted apart: together, every route of a subset would carry delays of its own.
    """
    delay = epoch_seconds(flight_time("partida_real")) - epoch_seconds(flight_time("partida_prevista"))
    counts = flights.groupBy(
        month_text(flight_time("partida_prevista")).alias("month"), F.col("icao_empresa_aerea").alias("carrier"),
        F.col("icao_aerodromo_origem").alias("origin"), F.col("icao_aerodromo_destino").alias("destination"), delay.alias("delay"),
    ).agg(F.count("*").alias("flights"), F.count_if(F.col("situacao_voo") == CANCELLED).alias("cancelled"))
    split = [(F.grouping(c) == 0).alias(f"by_{c}") for c in DIMENSIONS]
    totals = counts.cube(*DIMENSIONS).agg(
        *split, F.sum("flights").alias("flights"), F.sum("cancelled").alias("cancelled"),
        (F.percentile("delay", 0.5, F.col("flights")) / 60).alias("median_delay_min"),
    )
    routes = counts.dropna(subset=["destination"]).withColumn("route", F.struct("origin", "destination"))
    routes = routes.cube(*DIMENSIONS).agg(*split, F.count_distinct("route").alias("routes"))
    both = totals.unionByName(routes, allowMissingColumns=True)
    return both.groupBy(*[f"by_{c}" for c in DIMENSIONS], *DIMENSIONS).agg(
        F.max("flights").alias("flights"), F.max("cancelled").alias("cancelled"),
        F.coalesce(F.max("routes"), F.lit(0)).alias("routes"), F.max("median_delay_min").alias("median_delay_min"),
    )


def traffic_cube(spark, root: str) -> DataFrame:
    """Totals by month, airline and origin with every subtotal, for a dashboard."""
    return flight_totals(current_flights(tables.flight_records(spark, root)))


TRAFFIC_CUBE_SQL = f"""
WITH f AS (
  SELECT strftime({q.ts('partida_prevista')}, '%Y-%m') AS month, icao_empresa_aerea AS carrier, icao_aerodromo_origem AS origin,
         icao_aerodromo_destino AS destination, situacao_voo,
         {q.minutes(q.ts('partida_prevista'), q.ts('partida_real'))} AS delay
  FROM ({FLIGHT_RECORD_UPSERT_SQL}))
""" + " UNION ALL ".join(
    f"SELECT {m} AS by_month, {c} AS by_carrier, {o} AS by_origin, {'month' if m else 'NULL'} AS month, "
    f"{'carrier' if c else 'NULL'} AS carrier, {'origin' if o else 'NULL'} AS origin, count(*) AS flights, "
    "count(*) FILTER (WHERE situacao_voo = 'CANCELADO') AS cancelled, "
    "count(DISTINCT CASE WHEN destination IS NOT NULL THEN {'o': f.origin, 'd': destination} END) AS routes, "
    f"median(delay) AS median_delay_min FROM f {'GROUP BY' if m or c or o else 'HAVING count(*) > 0'} "
    + ", ".join(f"f.{name}" for name, used in (("month", m), ("carrier", c), ("origin", o)) if used)
    for m in (True, False) for c in (True, False) for o in (True, False)
)
