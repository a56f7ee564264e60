"""Star-schema reports over flights, the airline registry and the airport replies.

All of them count on codes first and attach names afterwards: the counting is a
partial+final hash aggregate, so a hub airport or a dominant carrier is folded map
side before the shuffle, and the name joins only see one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.replies import region_label
from aerolake.functions.timeparse import flight_time
from aerolake.operators.relational import top_n_per_group
from aerolake.plans import duckdb_sql as q
from aerolake.plans.common import airport_legs, known_airports, registry_airlines
from aerolake.sources import tables

ROUTE_VIEW = "melhores_rotas"
AIRPORT_VIEW = "melhores_companhias_aereas"


# ---------------------------------------------------------------- routes


def route_counts(spark, root: str) -> DataFrame:
    """Flight records per carrier and directed route, and how many were operated.

    Every record counts, operated or not, repeats and re-deliveries included;
    ``operated`` counts those with a strictly valid actual departure.
    """
    f = tables.flight_records(spark, root)
    keys = ["icao_empresa_aerea", "icao_aerodromo_origem", "icao_aerodromo_destino"]
    return (
        f.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count(flight_time("partida_real")).alias("operated"),
        )
        .select(
            F.col(keys[0]).alias("carrier"),
            F.col(keys[1]).alias("origin"),
            F.col(keys[2]).alias("destination"),
            "flights",
            "operated",
        )
    )


ROUTE_COUNTS_SQL = f"""
SELECT icao_empresa_aerea AS carrier, icao_aerodromo_origem AS origin,
       icao_aerodromo_destino AS destination, count(*) AS flights,
       count({q.ts('partida_real')}) AS operated
FROM flight_records
WHERE icao_empresa_aerea IS NOT NULL AND icao_aerodromo_origem IS NOT NULL
  AND icao_aerodromo_destino IS NOT NULL
GROUP BY ALL
"""


def _airports_with_labels(spark, root: str) -> DataFrame:
    known = known_airports(tables.airport_service(spark, root))
    return known.select("icao", "name", region_label(F.col("county"), F.col("country_iso")).alias("region"))


def top_route_per_airline(spark, root: str, flights: DataFrame | None = None) -> DataFrame:
    """Each registered airline's most flown directed route between two known airports.

    ``flights`` stands in for the landed records under ``root``.

    Records are counted per (carrier, origin, destination) on codes, operated or not;
    carriers map to legal names through the registry (codes under one name add up);
    both ends must be found airports.  Ties go to the smaller origin, then
    destination.  Published as the view ``melhores_rotas``.
    """
    f = tables.flight_records(spark, root) if flights is None else flights
    per_code = (
        f.where(
            F.col("icao_empresa_aerea").isNotNull()
            & F.col("icao_aerodromo_origem").isNotNull()
            & F.col("icao_aerodromo_destino").isNotNull()
        )
        .groupBy("icao_empresa_aerea", "icao_aerodromo_origem", "icao_aerodromo_destino")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    airlines = registry_airlines(spark, root)
    airports = _airports_with_labels(spark, root)
    o = airports.select(
        F.col("icao").alias("origin"), F.col("name").alias("origin_name"), F.col("region").alias("origin_region")
    )
    d = airports.select(
        F.col("icao").alias("destination"),
        F.col("name").alias("destination_name"),
        F.col("region").alias("destination_region"),
    )
    per_name = (
        per_code.join(airlines, per_code.icao_empresa_aerea == airlines.icao, "inner")
        .groupBy(
            "legal_name",
            F.col("icao_aerodromo_origem").alias("origin"),
            F.col("icao_aerodromo_destino").alias("destination"),
        )
        .agg(F.sum("n").alias("n"))
        .join(o, "origin", "inner")
        .join(d, "destination", "inner")
    )
    top = top_n_per_group(
        per_name, ["legal_name"], [F.desc("n"), F.asc("origin"), F.asc("destination")], 1
    )
    result = top.select(
        "legal_name",
        "origin_name",
        "origin",
        "origin_region",
        "destination_name",
        "destination",
        "destination_region",
    )
    result.createOrReplaceTempView(ROUTE_VIEW)
    return result


TOP_ROUTE_PER_AIRLINE_SQL = f"""
WITH {q.AIRLINES_CTE}, {q.REPLIES_CTE}, {q.KNOWN_CTE},
counts AS (
  SELECT a.legal_name, f.icao_aerodromo_origem AS origin, f.icao_aerodromo_destino AS destination,
         count(*) AS n
  FROM flight_records f
  JOIN airlines a ON f.icao_empresa_aerea = a.icao
  JOIN known ko ON ko.icao = f.icao_aerodromo_origem
  JOIN known kd ON kd.icao = f.icao_aerodromo_destino
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY legal_name ORDER BY n DESC, origin, destination) AS rn
  FROM counts)
SELECT r.legal_name, ko.name AS origin_name, r.origin, ko.county || ' / ' || ko.country_iso AS origin_region,
       kd.name AS destination_name, r.destination,
       kd.county || ' / ' || kd.country_iso AS destination_region
FROM ranked r JOIN known ko ON ko.icao = r.origin JOIN known kd ON kd.icao = r.destination
WHERE rn = 1
"""


def route_labels(spark, root: str) -> DataFrame:
    """Every directed route between found airports, with names, region labels and flights."""
    f = tables.flight_records(spark, root)
    routes = (
        f.where(F.col("icao_aerodromo_origem").isNotNull() & F.col("icao_aerodromo_destino").isNotNull())
        .groupBy(
            F.col("icao_aerodromo_origem").alias("origin"),
            F.col("icao_aerodromo_destino").alias("destination"),
        )
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    airports = _airports_with_labels(spark, root)
    o = airports.select(
        F.col("icao").alias("origin"), F.col("name").alias("origin_name"), F.col("region").alias("origin_region")
    )
    d = airports.select(
        F.col("icao").alias("destination"),
        F.col("name").alias("destination_name"),
        F.col("region").alias("destination_region"),
    )
    return routes.join(o, "origin").join(d, "destination").select(
        "origin", "origin_name", "origin_region", "destination", "destination_name", "destination_region", "flights"
    )


ROUTE_LABELS_SQL = f"""
WITH {q.REPLIES_CTE}, {q.KNOWN_CTE},
routes AS (
  SELECT icao_aerodromo_origem AS origin, icao_aerodromo_destino AS destination, count(*) AS flights
  FROM flight_records
  WHERE icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL
  GROUP BY ALL)
SELECT r.origin, ko.name AS origin_name, ko.county || ' / ' || ko.country_iso AS origin_region,
       r.destination, kd.name AS destination_name, kd.county || ' / ' || kd.country_iso AS destination_region,
       r.flights
FROM routes r JOIN known ko ON ko.icao = r.origin JOIN known kd ON kd.icao = r.destination
"""


# ---------------------------------------------------------------- airport activity


def _legs_by_airport_and_name(
    spark, root: str, registered_only: bool, by_year: bool = False, flights: DataFrame | None = None
) -> DataFrame:
    """Departures and arrivals per (airport[, year], legal_name) from one flight scan.

    Legs are counted per carrier code first (map-side partial aggregation), then the
    code-level counts are mapped to legal names and added up.
    """
    legs = airport_legs(tables.flight_records(spark, root) if flights is None else flights)
    keys = ["airport", "carrier"]
    if by_year:
        legs = legs.withColumn("year", F.year("at"))
        keys.append("year")
    per_code = legs.groupBy(*keys).agg(F.sum("is_dep").alias("departures"), F.sum("is_arr").alias("arrivals"))
    airlines = registry_airlines(spark, root)
    how = "inner" if registered_only else "left"
    named = per_code.join(airlines, per_code.carrier == airlines.icao, how)
    group = ["airport"] + (["year"] if by_year else []) + ["legal_name"]
    return (
        named.groupBy(*group)
        .agg(F.sum("departures").cast("bigint").alias("departures"), F.sum("arrivals").cast("bigint").alias("arrivals"))
        .withColumn("movements", F.col("departures") + F.col("arrivals"))
    )


def departure_counts(spark, root: str) -> DataFrame:
    """Actual departures per origin airport and airline legal name.

    Unregistered carriers share one NULL legal name; a NULL origin is its own group.
    """
    f = tables.flight_records(spark, root).where(flight_time("partida_real").isNotNull())
    per_code = f.groupBy(
        F.col("icao_aerodromo_origem").alias("airport"), F.col("icao_empresa_aerea").alias("carrier")
    ).agg(F.count(F.lit(1)).alias("n"))
    airlines = registry_airlines(spark, root)
    return (
        per_code.join(airlines, per_code.carrier == airlines.icao, "left")
        .groupBy("airport", "legal_name")
        .agg(F.sum("n").cast("bigint").alias("departures"))
    )


DEPARTURE_COUNTS_SQL = f"""
WITH {q.AIRLINES_CTE}
SELECT f.icao_aerodromo_origem AS airport, a.legal_name, count(*) AS departures
FROM flight_records f LEFT JOIN airlines a ON f.icao_empresa_aerea = a.icao
WHERE {q.ts('f.partida_real')} IS NOT NULL
GROUP BY ALL
"""


def arrival_counts(spark, root: str) -> DataFrame:
    """Actual arrivals per destination airport and airline legal name."""
    f = tables.flight_records(spark, root).where(flight_time("chegada_real").isNotNull())
    per_code = f.groupBy(
        F.col("icao_aerodromo_destino").alias("airport"), F.col("icao_empresa_aerea").alias("carrier")
    ).agg(F.count(F.lit(1)).alias("n"))
    airlines = registry_airlines(spark, root)
    return (
        per_code.join(airlines, per_code.carrier == airlines.icao, "left")
        .groupBy("airport", "legal_name")
        .agg(F.sum("n").cast("bigint").alias("arrivals"))
    )


ARRIVAL_COUNTS_SQL = f"""
WITH {q.AIRLINES_CTE}
SELECT f.icao_aerodromo_destino AS airport, a.legal_name, count(*) AS arrivals
FROM flight_records f LEFT JOIN airlines a ON f.icao_empresa_aerea = a.icao
WHERE {q.ts('f.chegada_real')} IS NOT NULL
GROUP BY ALL
"""


def airport_airline_movements(spark, root: str) -> DataFrame:
    """Departures, arrivals and movements per airport and legal name, one side may be 0.

    Both sides come from one scan (each record split into its two legs), which
    replaces a full outer join of two separate aggregates.  NULL airports and the
    NULL legal name of unregistered carriers form their own groups.
    """
    f = tables.flight_records(spark, root)
    dep_ok = flight_time("partida_real").isNotNull()
    arr_ok = flight_time("chegada_real").isNotNull()
    legs = f.select(
        F.col("icao_empresa_aerea").alias("carrier"),
        F.explode(
            F.array(
                F.struct(F.col("icao_aerodromo_origem").alias("airport"), dep_ok.alias("ok"), F.lit(1).alias("is_dep")),
                F.struct(F.col("icao_aerodromo_destino").alias("airport"), arr_ok.alias("ok"), F.lit(0).alias("is_dep")),
            )
        ).alias("leg"),
    ).where(F.col("leg.ok"))
    per_code = legs.groupBy(F.col("leg.airport").alias("airport"), "carrier").agg(
        F.sum("leg.is_dep").alias("departures"), F.sum(1 - F.col("leg.is_dep")).alias("arrivals")
    )
    airlines = registry_airlines(spark, root)
    return (
        per_code.join(airlines, per_code.carrier == airlines.icao, "left")
        .groupBy("airport", "legal_name")
        .agg(F.sum("departures").cast("bigint").alias("departures"), F.sum("arrivals").cast("bigint").alias("arrivals"))
        .withColumn("movements", F.col("departures") + F.col("arrivals"))
    )


AIRPORT_AIRLINE_MOVEMENTS_SQL = f"""
WITH {q.AIRLINES_CTE},
dep AS (SELECT f.icao_aerodromo_origem AS airport, a.legal_name, count(*) AS departures
        FROM flight_records f LEFT JOIN airlines a ON f.icao_empresa_aerea = a.icao
        WHERE {q.ts('f.partida_real')} IS NOT NULL GROUP BY ALL),
arr AS (SELECT f.icao_aerodromo_destino AS airport, a.legal_name, count(*) AS arrivals
        FROM flight_records f LEFT JOIN airlines a ON f.icao_empresa_aerea = a.icao
        WHERE {q.ts('f.chegada_real')} IS NOT NULL GROUP BY ALL)
SELECT coalesce(dep.airport, arr.airport) AS airport, coalesce(dep.legal_name, arr.legal_name) AS legal_name,
       coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(departures, 0) + coalesce(arrivals, 0) AS movements
FROM dep FULL JOIN arr
  ON dep.airport IS NOT DISTINCT FROM arr.airport AND dep.legal_name IS NOT DISTINCT FROM arr.legal_name
"""


def with_airport_names(spark, root: str, df: DataFrame) -> DataFrame:
    names = known_airports(tables.airport_service(spark, root)).select(
        F.col("icao").alias("airport"), F.col("name").alias("airport_name")
    )
    return df.join(names, "airport", "left")


def top_airline_per_airport(spark, root: str, flights: DataFrame | None = None) -> DataFrame:
    """Each airport's registered airline with the most movements (departures + arrivals).

    ``flights`` stands in for the landed records under ``root``.

    Ties go to the smaller legal name.  Airports the lookup service does not resolve
    stay, with a NULL ``airport_name``.  Published as the view
    ``melhores_companhias_aereas``.
    """
    per_name = _legs_by_airport_and_name(spark, root, registered_only=True, flights=flights)
    top = top_n_per_group(per_name, ["airport"], [F.desc("movements"), F.asc("legal_name")], 1)
    result = with_airport_names(spark, root, top).select(
        "airport_name", "airport", "legal_name", "departures", "arrivals", "movements"
    )
    result.createOrReplaceTempView(AIRPORT_VIEW)
    return result


_MOVES_BY_NAME = """
legs AS (
  SELECT icao_aerodromo_origem AS airport, icao_empresa_aerea AS carrier, {dep} AS t, 1 AS is_dep
  FROM flight_records WHERE icao_aerodromo_origem IS NOT NULL AND {dep} IS NOT NULL
  UNION ALL
  SELECT icao_aerodromo_destino, icao_empresa_aerea, {arr}, 0
  FROM flight_records WHERE icao_aerodromo_destino IS NOT NULL AND {arr} IS NOT NULL),
moves AS (
  SELECT l.airport, {year_col} a.legal_name,
         CAST(sum(is_dep) AS BIGINT) AS departures, CAST(sum(1 - is_dep) AS BIGINT) AS arrivals,
         CAST(count(*) AS BIGINT) AS movements
  FROM legs l JOIN airlines a ON l.carrier = a.icao
  GROUP BY ALL)"""

TOP_AIRLINE_PER_AIRPORT_SQL = f"""
WITH {q.AIRLINES_CTE}, {q.REPLIES_CTE}, {q.KNOWN_CTE},
{_MOVES_BY_NAME.format(dep=q.ts('partida_real'), arr=q.ts('chegada_real'), year_col='')},
ranked AS (SELECT *, row_number() OVER (PARTITION BY airport ORDER BY movements DESC, legal_name) AS rn
           FROM moves)
SELECT k.name AS airport_name, r.airport, r.legal_name, r.departures, r.arrivals, r.movements
FROM ranked r LEFT JOIN known k ON k.icao = r.airport
WHERE rn = 1
"""


def top_airline_per_airport_year(spark, root: str) -> DataFrame:
    """As :func:`top_airline_per_airport`, per airport and calendar year of each leg.

    A departure counts in the year of its actual departure, an arrival in the year
    of its actual arrival, so a flight over New Year's Eve counts in both years.
    """
    per_name = _legs_by_airport_and_name(spark, root, registered_only=True, by_year=True)
    top = top_n_per_group(per_name, ["airport", "year"], [F.desc("movements"), F.asc("legal_name")], 1)
    return with_airport_names(spark, root, top).select(
        "airport_name", "airport", F.col("year").cast("int").alias("year"), "legal_name", "departures",
        "arrivals", "movements"
    )


TOP_AIRLINE_PER_AIRPORT_YEAR_SQL = f"""
WITH {q.AIRLINES_CTE}, {q.REPLIES_CTE}, {q.KNOWN_CTE},
{_MOVES_BY_NAME.format(dep=q.ts('partida_real'), arr=q.ts('chegada_real'), year_col='CAST(year(l.t) AS INTEGER) AS year,')},
ranked AS (SELECT *, row_number() OVER (PARTITION BY airport, year ORDER BY movements DESC, legal_name) AS rn
           FROM moves)
SELECT k.name AS airport_name, r.airport, r.year, r.legal_name, r.departures, r.arrivals, r.movements
FROM ranked r LEFT JOIN known k ON k.icao = r.airport
WHERE rn = 1
"""
