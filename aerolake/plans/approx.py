"""Approximate aggregates: distinct counts, quantiles and heavy hitters in one pass.

Sketches merge map side (HyperLogLog++ registers, quantile summaries), so the
shuffle carries one small sketch per group and partition instead of the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.timeparse import flight_time, minutes_between, month_text
from aerolake.plans import duckdb_sql as q
from aerolake.sources import tables

# Relative standard error of the distinct-count sketches (the reports promise 5%).
DISTINCT_RSD = 0.02
# Accuracy of the quantile summaries: rank error about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_routes_per_airline(spark, root: str) -> DataFrame:
    """Estimated distinct directed routes per carrier, with its exact record count."""
    f = tables.flight_records(spark, root).where(
        F.col("icao_empresa_aerea").isNotNull()
        & F.col("icao_aerodromo_origem").isNotNull()
        & F.col("icao_aerodromo_destino").isNotNull()
    )
    route = F.concat_ws("\u0001", "icao_aerodromo_origem", "icao_aerodromo_destino")
    return f.groupBy(F.col("icao_empresa_aerea").alias("carrier")).agg(
        F.approx_count_distinct(route, DISTINCT_RSD).cast("double").alias("approx_routes"),
        F.count(F.lit(1)).alias("flights"),
    )


def approx_delay_quantiles_per_airport(spark, root: str) -> DataFrame:
    """Approximate median and 90th-percentile departure delay per origin airport."""
    f = tables.flight_records(spark, root)
    sd, ad = flight_time("partida_prevista"), flight_time("partida_real")
    delays = f.where(F.col("icao_aerodromo_origem").isNotNull() & sd.isNotNull() & ad.isNotNull()).select(
        F.col("icao_aerodromo_origem").alias("airport"), minutes_between(sd, ad).alias("delay")
    )
    pct = F.percentile_approx("delay", [0.5, 0.9], QUANTILE_ACCURACY)
    return delays.groupBy("airport").agg(F.count(F.lit(1)).alias("flights"), pct.alias("p")).select(
        "airport", "flights", F.col("p")[0].alias("p50_delay_min"), F.col("p")[1].alias("p90_delay_min")
    )


def approx_distinct_carriers_per_airport_month(spark, root: str) -> DataFrame:
    """Estimated distinct departing carriers per airport and month, with exact departures."""
    f = tables.flight_records(spark, root)
    ad = flight_time("partida_real")
    rows = f.where(
        F.col("icao_aerodromo_origem").isNotNull() & F.col("icao_empresa_aerea").isNotNull() & ad.isNotNull()
    )
    return rows.groupBy(F.col("icao_aerodromo_origem").alias("airport"), month_text(ad).alias("month")).agg(
        F.approx_count_distinct("icao_empresa_aerea", DISTINCT_RSD).cast("double").alias("approx_carriers"),
        F.count(F.lit(1)).alias("departures"),
    )


def heavy_hitter_routes(spark, root: str, threshold: float = 0.005) -> DataFrame:
    """Routes carrying at least ``threshold`` of all records with both airports known.

    One pass over the records: route counts are folded map side, and the total N
    is the sum of those counts, taken once as a scalar subquery, so no second scan
    of the fact table and no single-task window are needed.  Counts are exact.
    """
    f = tables.flight_records(spark, root).where(
        F.col("icao_aerodromo_origem").isNotNull() & F.col("icao_aerodromo_destino").isNotNull()
    )
    routes = f.groupBy(
        F.col("icao_aerodromo_origem").alias("origin"), F.col("icao_aerodromo_destino").alias("destination")
    ).agg(F.count(F.lit(1)).cast("double").alias("approx_flights"))
    total = routes.agg(F.sum("approx_flights")).scalar()
    # The total is referenced once, so its subquery reuses the routes' exchange.
    with_share = routes.withColumn("share", F.col("approx_flights") / total)
    return with_share.where(F.col("share") >= F.lit(threshold)).select(
        "origin", "destination", "approx_flights", "share"
    )


# Exact versions, for checking the estimates.
EXACT_DISTINCT_ROUTES_SQL = """
SELECT icao_empresa_aerea AS carrier, count(DISTINCT (icao_aerodromo_origem, icao_aerodromo_destino)) AS routes,
       count(*) AS flights
FROM flight_records
WHERE icao_empresa_aerea IS NOT NULL AND icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL
GROUP BY 1
"""

EXACT_DISTINCT_CARRIERS_SQL = f"""
WITH {q.FLIGHTS_TS_CTE}
SELECT icao_aerodromo_origem AS airport, strftime(ad, '%Y-%m') AS month,
       count(DISTINCT icao_empresa_aerea) AS carriers, count(*) AS departures
FROM ft WHERE icao_aerodromo_origem IS NOT NULL AND icao_empresa_aerea IS NOT NULL AND ad IS NOT NULL
GROUP BY 1, 2
"""

EXACT_DELAYS_SQL = f"""
WITH {q.FLIGHTS_TS_CTE}
SELECT icao_aerodromo_origem AS airport, list_sort(list({q.minutes('sd', 'ad')})) AS delays
FROM ft WHERE icao_aerodromo_origem IS NOT NULL AND sd IS NOT NULL AND ad IS NOT NULL
GROUP BY 1
"""

EXACT_ROUTE_SHARES_SQL = """
SELECT icao_aerodromo_origem AS origin, icao_aerodromo_destino AS destination, count(*) AS flights,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM flight_records WHERE icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL
GROUP BY 1, 2
"""
