"""The gold views written in Spark SQL, for teams that keep their reports as SQL.

``publish_gold_views`` registers the landed tables under their names and creates
the two report views with ``CREATE OR REPLACE TEMP VIEW``; they return the same
rows as :func:`aerolake.plans.reports.top_route_per_airline` and
:func:`aerolake.plans.reports.top_airline_per_airport`, and Catalyst plans them
the same way (aggregate on codes, attach names, per-group limit).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from aerolake.functions.timeparse import FLIGHT_TIME_SHAPE
from aerolake.sources.tables import register_views


def _ts(c: str) -> str:
    shape = FLIGHT_TIME_SHAPE.replace("\\", r"\\")  # SQL text reads a backslash as an escape
    return f"(CASE WHEN {c} RLIKE '{shape}' THEN try_cast({c} AS TIMESTAMP_NTZ) END)"


_AIRLINES = """airlines AS (
  SELECT code AS icao, min(razao_social) AS legal_name
  FROM (SELECT get(split(icao_iata, ' ', -1), 0) AS code, razao_social FROM airline_registry)
  WHERE code IS NOT NULL GROUP BY code)"""

_KNOWN = r"""known AS (
  SELECT icao_param AS icao, r.name, concat(r.county, ' / ', r.country_iso) AS region
  FROM (SELECT icao_param, from_json(body, 'name string, county string, country_iso string') AS r,
               json_object_keys(body) AS k, regexp_extract(body, '(\\S)\\s*$', 1) AS last_char
        FROM airport_service)
  WHERE k IS NOT NULL AND last_char = '}' AND NOT array_contains(k, 'error'))"""

ROUTES_VIEW_SQL = f"""
CREATE OR REPLACE TEMP VIEW melhores_rotas AS
WITH {_AIRLINES}, {_KNOWN},
per_code AS (
  SELECT icao_empresa_aerea, icao_aerodromo_origem AS origin, icao_aerodromo_destino AS destination, count(*) AS n
  FROM flight_records
  WHERE icao_empresa_aerea IS NOT NULL AND icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL
  GROUP BY 1, 2, 3),
per_name AS (
  SELECT a.legal_name, p.origin, p.destination, sum(p.n) AS n
  FROM per_code p JOIN airlines a ON p.icao_empresa_aerea = a.icao
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY legal_name ORDER BY n DESC, origin, destination) AS rn
  FROM per_name p
  JOIN known ko ON ko.icao = p.origin
  JOIN known kd ON kd.icao = p.destination)
SELECT r.legal_name, ko.name AS origin_name, r.origin, ko.region AS origin_region,
       kd.name AS destination_name, r.destination, kd.region AS destination_region
FROM ranked r JOIN known ko ON ko.icao = r.origin JOIN known kd ON kd.icao = r.destination
WHERE rn = 1
"""

AIRPORTS_VIEW_SQL = f"""
CREATE OR REPLACE TEMP VIEW melhores_companhias_aereas AS
WITH {_AIRLINES}, {_KNOWN},
legs AS (
  SELECT leg.airport, icao_empresa_aerea AS carrier, leg.is_dep
  FROM flight_records
  LATERAL VIEW explode(array(
      named_struct('airport', icao_aerodromo_origem, 'is_dep', 1, 'ok', {_ts('partida_real')} IS NOT NULL),
      named_struct('airport', icao_aerodromo_destino, 'is_dep', 0, 'ok', {_ts('chegada_real')} IS NOT NULL))) t AS leg
  WHERE leg.airport IS NOT NULL AND leg.ok),
per_code AS (
  SELECT airport, carrier, sum(is_dep) AS departures, sum(1 - is_dep) AS arrivals FROM legs GROUP BY 1, 2),
moves AS (
  SELECT p.airport, a.legal_name, CAST(sum(departures) AS BIGINT) AS departures,
         CAST(sum(arrivals) AS BIGINT) AS arrivals, CAST(sum(departures + arrivals) AS BIGINT) AS movements
  FROM per_code p JOIN airlines a ON p.carrier = a.icao
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY airport ORDER BY movements DESC, legal_name) AS rn FROM moves)
SELECT k.name AS airport_name, r.airport, r.legal_name, r.departures, r.arrivals, r.movements
FROM ranked r LEFT JOIN known k ON k.icao = r.airport
WHERE rn = 1
"""


def publish_gold_views(spark: SparkSession, root: str) -> list[str]:
    """Register the landed tables and create the two gold report views in Spark SQL."""
    register_views(spark, root)
    spark.sql(ROUTES_VIEW_SQL)
    spark.sql(AIRPORTS_VIEW_SQL)
    return ["melhores_rotas", "melhores_companhias_aereas"]
