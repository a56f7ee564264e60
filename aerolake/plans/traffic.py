"""Traffic, punctuality and network reports over the landed flight records.

Every report is one scan of the flight records followed by partial+final hash
aggregates on codes; windows (shares, ranks, rolling sums) run only over the
aggregated rows, whose count is bounded by airports x days or carriers x routes, not
by flights.  Per-group limits use ``row_number() <= k`` so Spark trims each group
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.timeparse import flight_time, minutes_between, month_text, period_text
from aerolake.operators.relational import top_n_per_group
from aerolake.plans import duckdb_sql as q
from aerolake.plans.common import airport_legs, registry_airlines
from aerolake.sources import tables

CANCELLED = "CANCELADO"
NOT_INFORMED = "NÃO INFORMADO"


def _flights(spark, root: str) -> DataFrame:
    """Flight records with parsed times ``sd``, ``ad``, ``sa``, ``aa`` (sched/actual dep/arr)."""
    f = tables.flight_records(spark, root)
    return f.withColumns(
        {
            "sd": flight_time("partida_prevista"),
            "ad": flight_time("partida_real"),
            "sa": flight_time("chegada_prevista"),
            "aa": flight_time("chegada_real"),
        }
    )


def _ratio(a: str, b: str):
    return F.col(a).cast("double") / F.col(b).cast("double")


# ---------------------------------------------------------------- delays


def departure_delay_per_flight(spark, root: str) -> DataFrame:
    """Departure and arrival delay in minutes of each operated flight record."""
    f = _flights(spark, root).where(F.col("sd").isNotNull() & F.col("ad").isNotNull())
    return f.select(
        F.col("icao_empresa_aerea").alias("carrier"),
        F.col("numero_voo").alias("flight_number"),
        F.col("icao_aerodromo_origem").alias("origin"),
        F.col("icao_aerodromo_destino").alias("destination"),
        F.col("sd").alias("sched_dep"),
        minutes_between("sd", "ad").alias("dep_delay_min"),
        minutes_between("sa", "aa").alias("arr_delay_min"),
        "source_file",
    )


DEPARTURE_DELAY_PER_FLIGHT_SQL = f"""
WITH {q.FLIGHTS_TS_CTE}
SELECT icao_empresa_aerea AS carrier, numero_voo AS flight_number, icao_aerodromo_origem AS origin,
       icao_aerodromo_destino AS destination, sd AS sched_dep, {q.minutes('sd', 'ad')} AS dep_delay_min,
       {q.minutes('sa', 'aa')} AS arr_delay_min, source_file
FROM ft WHERE sd IS NOT NULL AND ad IS NOT NULL
"""


def on_time_rate_per_airline(spark, root: str, threshold_min: float = 15) -> DataFrame:
    """Share of each carrier's operated departures leaving at most ``threshold_min`` late."""
    f = _flights(spark, root).where(
        F.col("icao_empresa_aerea").isNotNull() & F.col("sd").isNotNull() & F.col("ad").isNotNull()
    )
    return (
        f.groupBy(F.col("icao_empresa_aerea").alias("carrier"))
        .agg(
            F.count(F.lit(1)).alias("operated"),
            F.count_if(minutes_between("sd", "ad") <= F.lit(float(threshold_min))).alias("on_time"),
        )
        .withColumn("on_time_rate", _ratio("on_time", "operated"))
    )


ON_TIME_RATE_PER_AIRLINE_SQL = f"""
WITH {q.FLIGHTS_TS_CTE}
SELECT icao_empresa_aerea AS carrier, count(*) AS operated,
       count(*) FILTER (WHERE {q.minutes('sd', 'ad')} <= 15) AS on_time,
       (count(*) FILTER (WHERE {q.minutes('sd', 'ad')} <= 15))::DOUBLE / count(*) AS on_time_rate
FROM ft WHERE icao_empresa_aerea IS NOT NULL AND sd IS NOT NULL AND ad IS NOT NULL
GROUP BY 1
"""


def average_delay_per_route(spark, root: str) -> DataFrame:
    """Mean departure and arrival delay per directed route over operated flights."""
    f = _flights(spark, root).where(
        F.col("icao_aerodromo_origem").isNotNull() & F.col("icao_aerodromo_destino").isNotNull()
    )
    dep = F.when(F.col("sd").isNotNull() & F.col("ad").isNotNull(), minutes_between("sd", "ad"))
    arr = F.when(F.col("sa").isNotNull() & F.col("aa").isNotNull(), minutes_between("sa", "aa"))
    return (
        f.groupBy(F.col("icao_aerodromo_origem").alias("origin"), F.col("icao_aerodromo_destino").alias("destination"))
        .agg(
            F.count(dep).alias("dep_flights"),
            F.avg(dep).alias("avg_dep_delay_min"),
            F.count(arr).alias("arr_flights"),
            F.avg(arr).alias("avg_arr_delay_min"),
        )
        .where(F.col("dep_flights") > 0)
    )


AVERAGE_DELAY_PER_ROUTE_SQL = f"""
WITH {q.FLIGHTS_TS_CTE}
SELECT icao_aerodromo_origem AS origin, icao_aerodromo_destino AS destination,
       count({q.minutes('sd', 'ad')}) AS dep_flights, avg({q.minutes('sd', 'ad')}) AS avg_dep_delay_min,
       count({q.minutes('sa', 'aa')}) AS arr_flights, avg({q.minutes('sa', 'aa')}) AS avg_arr_delay_min
FROM ft WHERE icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL
GROUP BY 1, 2 HAVING count({q.minutes('sd', 'ad')}) > 0
"""


def airport_delay_rank_month(spark, root: str) -> DataFrame:
    """Origin airports ranked each month by average departure delay (dense rank, 1 = worst)."""
    f = _flights(spark, root).where(
        F.col("icao_aerodromo_origem").isNotNull() & F.col("sd").isNotNull() & F.col("ad").isNotNull()
    )
    per = f.groupBy(month_text("sd").alias("month"), F.col("icao_aerodromo_origem").alias("airport")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(minutes_between("sd", "ad")).alias("avg_delay_min")
    )
    w = Window.partitionBy("month").orderBy(F.desc("avg_delay_min"))
    return per.withColumn("delay_rank", F.dense_rank().over(w))


AIRPORT_DELAY_RANK_MONTH_SQL = f"""
WITH {q.FLIGHTS_TS_CTE},
per AS (SELECT strftime(sd, '%Y-%m') AS month, icao_aerodromo_origem AS airport, count(*) AS flights,
               avg({q.minutes('sd', 'ad')}) AS avg_delay_min
        FROM ft WHERE icao_aerodromo_origem IS NOT NULL AND sd IS NOT NULL AND ad IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(dense_rank() OVER (PARTITION BY month ORDER BY avg_delay_min DESC) AS INTEGER) AS delay_rank FROM per
"""


def block_time_per_route(spark, root: str) -> DataFrame:
    """Scheduled versus actual gate-to-gate minutes per carrier route."""
    f = _flights(spark, root).where(
        F.col("icao_empresa_aerea").isNotNull()
        & F.col("icao_aerodromo_origem").isNotNull()
        & F.col("icao_aerodromo_destino").isNotNull()
        & F.col("sd").isNotNull()
        & F.col("ad").isNotNull()
        & F.col("sa").isNotNull()
        & F.col("aa").isNotNull()
    )
    return (
        f.groupBy(
            F.col("icao_empresa_aerea").alias("carrier"),
            F.col("icao_aerodromo_origem").alias("origin"),
            F.col("icao_aerodromo_destino").alias("destination"),
        )
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg(minutes_between("sd", "sa")).alias("avg_sched_block_min"),
            F.avg(minutes_between("ad", "aa")).alias("avg_actual_block_min"),
        )
        .withColumn("avg_excess_min", F.col("avg_actual_block_min") - F.col("avg_sched_block_min"))
    )


BLOCK_TIME_PER_ROUTE_SQL = f"""
WITH {q.FLIGHTS_TS_CTE}
SELECT icao_empresa_aerea AS carrier, icao_aerodromo_origem AS origin, icao_aerodromo_destino AS destination,
       count(*) AS flights, avg({q.minutes('sd', 'sa')}) AS avg_sched_block_min,
       avg({q.minutes('ad', 'aa')}) AS avg_actual_block_min,
       avg({q.minutes('ad', 'aa')}) - avg({q.minutes('sd', 'sa')}) AS avg_excess_min
FROM ft
WHERE icao_empresa_aerea IS NOT NULL AND icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL
  AND sd IS NOT NULL AND ad IS NOT NULL AND sa IS NOT NULL AND aa IS NOT NULL
GROUP BY 1, 2, 3
"""


def worst_delays_per_airline(spark, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most delayed actual departures of each carrier (a top-k report)."""
    f = _flights(spark, root).where(
        F.col("icao_empresa_aerea").isNotNull() & F.col("sd").isNotNull() & F.col("ad").isNotNull()
    ).withColumn("delay_min", minutes_between("sd", "ad"))
    order = [
        F.desc("delay_min"),
        F.asc_nulls_last("sd"),
        F.asc_nulls_last("numero_voo"),
        F.asc_nulls_last("icao_aerodromo_origem"),
        F.asc_nulls_last("icao_aerodromo_destino"),
        F.asc_nulls_last("source_file"),
    ]
    top = top_n_per_group(f, ["icao_empresa_aerea"], order, k, rank_col="rank")
    return top.select(
        F.col("icao_empresa_aerea").alias("carrier"),
        F.col("rank").cast("int").alias("rank"),
        F.col("numero_voo").alias("flight_number"),
        F.col("icao_aerodromo_origem").alias("origin"),
        F.col("icao_aerodromo_destino").alias("destination"),
        F.col("sd").alias("sched_dep"),
        "delay_min",
        "source_file",
    )


WORST_DELAYS_PER_AIRLINE_SQL = f"""
WITH {q.FLIGHTS_TS_CTE},
c AS (SELECT *, {q.minutes('sd', 'ad')} AS delay_min FROM ft
      WHERE icao_empresa_aerea IS NOT NULL AND sd IS NOT NULL AND ad IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY icao_empresa_aerea ORDER BY delay_min DESC, sd NULLS LAST,
             numero_voo NULLS LAST, icao_aerodromo_origem NULLS LAST, icao_aerodromo_destino NULLS LAST,
             source_file NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT icao_empresa_aerea AS carrier, rank, numero_voo AS flight_number, icao_aerodromo_origem AS origin,
       icao_aerodromo_destino AS destination, sd AS sched_dep, delay_min, source_file
FROM r WHERE rank <= 10
"""


# ---------------------------------------------------------------- cancellations


def cancellation_rate_per_airline_month(spark, root: str) -> DataFrame:
    """Cancelled share of each carrier's scheduled flights per month of scheduled departure."""
    f = _flights(spark, root).where(F.col("icao_empresa_aerea").isNotNull() & F.col("sd").isNotNull())
    return (
        f.groupBy(F.col("icao_empresa_aerea").alias("carrier"), month_text("sd").alias("month"))
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("situacao_voo") == CANCELLED).alias("cancelled"))
        .withColumn("cancel_rate", _ratio("cancelled", "flights"))
    )


CANCELLATION_RATE_PER_AIRLINE_MONTH_SQL = f"""
WITH {q.FLIGHTS_TS_CTE}
SELECT icao_empresa_aerea AS carrier, strftime(sd, '%Y-%m') AS month, count(*) AS flights,
       count(*) FILTER (WHERE situacao_voo = 'CANCELADO') AS cancelled,
       (count(*) FILTER (WHERE situacao_voo = 'CANCELADO'))::DOUBLE / count(*) AS cancel_rate
FROM ft WHERE icao_empresa_aerea IS NOT NULL AND sd IS NOT NULL GROUP BY 1, 2
"""


def airport_cancellation_rate(spark, root: str) -> DataFrame:
    """Share of each origin airport's scheduled departures cancelled or not reported."""
    f = tables.flight_records(spark, root).where(
        F.col("icao_aerodromo_origem").isNotNull() & F.col("situacao_voo").isNotNull()
    )
    return (
        f.groupBy(F.col("icao_aerodromo_origem").alias("airport"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("situacao_voo") == CANCELLED).alias("cancelled"),
            F.count_if(F.col("situacao_voo") == NOT_INFORMED).alias("not_informed"),
        )
        .withColumn("cancel_rate", _ratio("cancelled", "flights"))
    )


AIRPORT_CANCELLATION_RATE_SQL = """
SELECT icao_aerodromo_origem AS airport, count(*) AS flights,
       count(*) FILTER (WHERE situacao_voo = 'CANCELADO') AS cancelled,
       count(*) FILTER (WHERE situacao_voo = 'NÃO INFORMADO') AS not_informed,
       (count(*) FILTER (WHERE situacao_voo = 'CANCELADO'))::DOUBLE / count(*) AS cancel_rate
FROM flight_records WHERE icao_aerodromo_origem IS NOT NULL AND situacao_voo IS NOT NULL GROUP BY 1
"""


def justification_code_breakdown(spark, root: str) -> DataFrame:
    """How often each carrier's records carry each justification code, and cancellations among them."""
    f = tables.flight_records(spark, root).where(
        F.col("icao_empresa_aerea").isNotNull()
        & F.col("codigo_justificativa").isNotNull()
        & (F.col("codigo_justificativa") != "")
    )
    per = f.groupBy(F.col("icao_empresa_aerea").alias("carrier"), F.col("codigo_justificativa").alias("justification")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("situacao_voo") == CANCELLED).alias("cancelled")
    )
    total = F.sum("rows").over(Window.partitionBy("carrier"))
    return per.withColumn("share", F.col("rows").cast("double") / total.cast("double"))


JUSTIFICATION_CODE_BREAKDOWN_SQL = """
WITH per AS (
  SELECT icao_empresa_aerea AS carrier, codigo_justificativa AS justification, count(*) AS rows,
         count(*) FILTER (WHERE situacao_voo = 'CANCELADO') AS cancelled
  FROM flight_records
  WHERE icao_empresa_aerea IS NOT NULL AND codigo_justificativa IS NOT NULL AND codigo_justificativa <> ''
  GROUP BY 1, 2)
SELECT *, rows::DOUBLE / sum(rows) OVER (PARTITION BY carrier) AS share FROM per
"""


def monthly_flights_per_airline(spark, root: str) -> DataFrame:
    """Scheduled, operated and cancelled records per registered airline and month."""
    f = _flights(spark, root).where(F.col("sd").isNotNull())
    per_code = f.groupBy(F.col("icao_empresa_aerea").alias("carrier"), month_text("sd").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.col("ad")).alias("operated"),
        F.count_if(F.col("situacao_voo") == CANCELLED).alias("cancelled"),
    )
    airlines = registry_airlines(spark, root)
    return (
        per_code.join(airlines, per_code.carrier == airlines.icao)
        .groupBy("legal_name", "month")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("flights", "operated", "cancelled")])
    )


MONTHLY_FLIGHTS_PER_AIRLINE_SQL = f"""
WITH {q.AIRLINES_CTE}, {q.FLIGHTS_TS_CTE}
SELECT a.legal_name, strftime(sd, '%Y-%m') AS month, count(*) AS flights, count(ad) AS operated,
       count(*) FILTER (WHERE situacao_voo = 'CANCELADO') AS cancelled
FROM ft JOIN airlines a ON ft.icao_empresa_aerea = a.icao
WHERE sd IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- airports


def monthly_movements_per_airport(spark, root: str) -> DataFrame:
    """Actual departures and arrivals per airport and month of the actual time."""
    legs = airport_legs(tables.flight_records(spark, root))
    return (
        legs.groupBy("airport", month_text("at").alias("month"))
        .agg(F.sum("is_dep").cast("bigint").alias("departures"), F.sum("is_arr").cast("bigint").alias("arrivals"))
        .withColumn("movements", F.col("departures") + F.col("arrivals"))
    )


_LEGS_CTE = f"""{q.FLIGHTS_TS_CTE},
legs AS (
  SELECT icao_aerodromo_origem AS airport, icao_empresa_aerea AS carrier, ad AS t, 1 AS is_dep FROM ft
  WHERE icao_aerodromo_origem IS NOT NULL AND ad IS NOT NULL
  UNION ALL
  SELECT icao_aerodromo_destino, icao_empresa_aerea, aa, 0 FROM ft
  WHERE icao_aerodromo_destino IS NOT NULL AND aa IS NOT NULL)"""

MONTHLY_MOVEMENTS_PER_AIRPORT_SQL = f"""
WITH {_LEGS_CTE}
SELECT airport, strftime(t, '%Y-%m') AS month, CAST(sum(is_dep) AS BIGINT) AS departures,
       CAST(sum(1 - is_dep) AS BIGINT) AS arrivals, count(*) AS movements
FROM legs GROUP BY 1, 2
"""


def rolling_daily_movements(spark, root: str) -> DataFrame:
    """Daily movements per airport and the trailing seven-calendar-day total."""
    legs = airport_legs(tables.flight_records(spark, root))
    daily = legs.groupBy("airport", F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("movements"))
    w = Window.partitionBy("airport").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("movements_7d", F.sum("movements").over(w).cast("bigint"))


ROLLING_DAILY_MOVEMENTS_SQL = f"""
WITH {_LEGS_CTE},
daily AS (SELECT airport, CAST(t AS DATE) AS day, count(*) AS movements FROM legs GROUP BY 1, 2)
SELECT d.airport, d.day, d.movements,
       (SELECT CAST(sum(x.movements) AS BIGINT) FROM daily x
        WHERE x.airport = d.airport AND x.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) AS movements_7d
FROM daily d
"""


def hourly_departure_profile(spark, root: str) -> DataFrame:
    """Actual departures per origin airport by hour of day, with each hour's share."""
    f = _flights(spark, root).where(F.col("icao_aerodromo_origem").isNotNull() & F.col("ad").isNotNull())
    per = f.groupBy(F.col("icao_aerodromo_origem").alias("airport"), F.hour("ad").alias("hour")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    total = F.sum("departures").over(Window.partitionBy("airport"))
    return per.withColumn("share", F.col("departures").cast("double") / total.cast("double"))


HOURLY_DEPARTURE_PROFILE_SQL = f"""
WITH {q.FLIGHTS_TS_CTE},
per AS (SELECT icao_aerodromo_origem AS airport, CAST(hour(ad) AS INTEGER) AS hour, count(*) AS departures
        FROM ft WHERE icao_aerodromo_origem IS NOT NULL AND ad IS NOT NULL GROUP BY 1, 2)
SELECT *, departures::DOUBLE / sum(departures) OVER (PARTITION BY airport) AS share FROM per
"""


def airline_share_per_airport(spark, root: str) -> DataFrame:
    """Each carrier's share of an airport's actual departures, and its rank there."""
    f = _flights(spark, root).where(
        F.col("icao_aerodromo_origem").isNotNull() & F.col("icao_empresa_aerea").isNotNull() & F.col("ad").isNotNull()
    )
    per = f.groupBy(F.col("icao_aerodromo_origem").alias("airport"), F.col("icao_empresa_aerea").alias("carrier")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    by_airport = Window.partitionBy("airport")
    ranked = Window.partitionBy("airport").orderBy(F.desc("departures"), F.asc("carrier"))
    return per.select(
        "airport",
        "carrier",
        "departures",
        (F.col("departures").cast("double") / F.sum("departures").over(by_airport).cast("double")).alias("share"),
        F.row_number().over(ranked).alias("rank"),
    )


AIRLINE_SHARE_PER_AIRPORT_SQL = f"""
WITH {q.FLIGHTS_TS_CTE},
per AS (SELECT icao_aerodromo_origem AS airport, icao_empresa_aerea AS carrier, count(*) AS departures
        FROM ft WHERE icao_aerodromo_origem IS NOT NULL AND icao_empresa_aerea IS NOT NULL AND ad IS NOT NULL
        GROUP BY 1, 2)
SELECT airport, carrier, departures, departures::DOUBLE / sum(departures) OVER (PARTITION BY airport) AS share,
       CAST(row_number() OVER (PARTITION BY airport ORDER BY departures DESC, carrier) AS INTEGER) AS rank
FROM per
"""


def top_airport_per_airline(spark, root: str) -> DataFrame:
    """Each registered airline's main base: the origin with most actual departures."""
    f = _flights(spark, root).where(F.col("icao_aerodromo_origem").isNotNull() & F.col("ad").isNotNull())
    per_code = f.groupBy(F.col("icao_empresa_aerea").alias("carrier"), F.col("icao_aerodromo_origem").alias("airport")).agg(
        F.count(F.lit(1)).alias("n")
    )
    airlines = registry_airlines(spark, root)
    per_name = (
        per_code.join(airlines, per_code.carrier == airlines.icao)
        .groupBy("legal_name", "airport")
        .agg(F.sum("n").alias("departures"))
        .withColumn("_total", F.sum("departures").over(Window.partitionBy("legal_name")))
    )
    top = top_n_per_group(per_name, ["legal_name"], [F.desc("departures"), F.asc("airport")], 1)
    return top.select(
        "legal_name",
        "airport",
        F.col("departures").cast("bigint").alias("departures"),
        (F.col("departures").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


TOP_AIRPORT_PER_AIRLINE_SQL = f"""
WITH {q.AIRLINES_CTE}, {q.FLIGHTS_TS_CTE},
per AS (SELECT a.legal_name, icao_aerodromo_origem AS airport, count(*) AS departures
        FROM ft JOIN airlines a ON ft.icao_empresa_aerea = a.icao
        WHERE icao_aerodromo_origem IS NOT NULL AND ad IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY legal_name ORDER BY departures DESC, airport) AS rn,
             departures::DOUBLE / sum(departures) OVER (PARTITION BY legal_name) AS share FROM per)
SELECT legal_name, airport, departures, share FROM r WHERE rn = 1
"""


# ---------------------------------------------------------------- routes


def airlines_per_route(spark, root: str) -> DataFrame:
    """Per directed route: how many carriers fly it, flights, and the busiest carrier's share."""
    f = tables.flight_records(spark, root).where(
        F.col("icao_empresa_aerea").isNotNull()
        & F.col("icao_aerodromo_origem").isNotNull()
        & F.col("icao_aerodromo_destino").isNotNull()
    )
    per = f.groupBy(
        F.col("icao_aerodromo_origem").alias("origin"),
        F.col("icao_aerodromo_destino").alias("destination"),
        F.col("icao_empresa_aerea").alias("carrier"),
    ).agg(F.count(F.lit(1)).alias("n"))
    agg = per.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("carriers"),
        F.sum("n").cast("bigint").alias("flights"),
        F.max("n").alias("_top_n"),
    )
    top = per.join(agg.select("origin", "destination", "_top_n"), ["origin", "destination"]).where(
        F.col("n") == F.col("_top_n")
    ).groupBy("origin", "destination").agg(F.min("carrier").alias("top_carrier"))
    return agg.join(top, ["origin", "destination"]).select(
        "origin",
        "destination",
        "carriers",
        "flights",
        "top_carrier",
        (F.col("_top_n").cast("double") / F.col("flights").cast("double")).alias("top_share"),
    )


AIRLINES_PER_ROUTE_SQL = """
WITH per AS (
  SELECT icao_aerodromo_origem AS origin, icao_aerodromo_destino AS destination, icao_empresa_aerea AS carrier,
         count(*) AS n
  FROM flight_records
  WHERE icao_empresa_aerea IS NOT NULL AND icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL
  GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY origin, destination ORDER BY n DESC, carrier) AS rn,
             count(*) OVER (PARTITION BY origin, destination) AS carriers,
             sum(n) OVER (PARTITION BY origin, destination) AS flights FROM per)
SELECT origin, destination, carriers, CAST(flights AS BIGINT) AS flights, carrier AS top_carrier,
       n::DOUBLE / flights AS top_share
FROM r WHERE rn = 1
"""


def undirected_route_counts(spark, root: str) -> DataFrame:
    """Flight records per unordered airport pair, with the count of each direction."""
    f = tables.flight_records(spark, root).where(
        F.col("icao_aerodromo_origem").isNotNull() & F.col("icao_aerodromo_destino").isNotNull()
    )
    o, d = F.col("icao_aerodromo_origem"), F.col("icao_aerodromo_destino")
    return (
        f.groupBy(F.least(o, d).alias("airport_a"), F.greatest(o, d).alias("airport_b"))
        .agg(F.count_if(o <= d).alias("a_to_b"), F.count_if(o > d).alias("b_to_a"))
        .withColumn("flights", F.col("a_to_b") + F.col("b_to_a"))
    )


UNDIRECTED_ROUTE_COUNTS_SQL = """
SELECT least(icao_aerodromo_origem, icao_aerodromo_destino) AS airport_a,
       greatest(icao_aerodromo_origem, icao_aerodromo_destino) AS airport_b,
       count(*) FILTER (WHERE icao_aerodromo_origem <= icao_aerodromo_destino) AS a_to_b,
       count(*) FILTER (WHERE icao_aerodromo_origem > icao_aerodromo_destino) AS b_to_a,
       count(*) AS flights
FROM flight_records WHERE icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL
GROUP BY 1, 2
"""


def _carrier_routes(spark, root: str) -> DataFrame:
    return _flights(spark, root).where(
        F.col("icao_empresa_aerea").isNotNull()
        & F.col("icao_aerodromo_origem").isNotNull()
        & F.col("icao_aerodromo_destino").isNotNull()
    )


def route_first_last_flight(spark, root: str) -> DataFrame:
    """First and last scheduled departure, flights and active days of each carrier route."""
    f = _carrier_routes(spark, root).where(F.col("sd").isNotNull())
    return f.groupBy(
        F.col("icao_empresa_aerea").alias("carrier"),
        F.col("icao_aerodromo_origem").alias("origin"),
        F.col("icao_aerodromo_destino").alias("destination"),
    ).agg(
        F.min("sd").alias("first_dep"),
        F.max("sd").alias("last_dep"),
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct(F.to_date("sd")).alias("active_days"),
    )


ROUTE_FIRST_LAST_FLIGHT_SQL = f"""
WITH {q.FLIGHTS_TS_CTE}
SELECT icao_empresa_aerea AS carrier, icao_aerodromo_origem AS origin, icao_aerodromo_destino AS destination,
       min(sd) AS first_dep, max(sd) AS last_dep, count(*) AS flights, count(DISTINCT CAST(sd AS DATE)) AS active_days
FROM ft
WHERE icao_empresa_aerea IS NOT NULL AND icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL
  AND sd IS NOT NULL
GROUP BY 1, 2, 3
"""


def new_routes_per_month(spark, root: str) -> DataFrame:
    """How many directed routes each carrier starts flying in each month."""
    f = _carrier_routes(spark, root).where(F.col("sd").isNotNull())
    starts = f.groupBy("icao_empresa_aerea", "icao_aerodromo_origem", "icao_aerodromo_destino").agg(
        F.min("sd").alias("first")
    )
    return starts.groupBy(F.col("icao_empresa_aerea").alias("carrier"), month_text("first").alias("month")).agg(
        F.count(F.lit(1)).alias("new_routes")
    )


NEW_ROUTES_PER_MONTH_SQL = f"""
WITH {q.FLIGHTS_TS_CTE},
s AS (SELECT icao_empresa_aerea, icao_aerodromo_origem, icao_aerodromo_destino, min(sd) AS first FROM ft
      WHERE icao_empresa_aerea IS NOT NULL AND icao_aerodromo_origem IS NOT NULL
        AND icao_aerodromo_destino IS NOT NULL AND sd IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT icao_empresa_aerea AS carrier, strftime(first, '%Y-%m') AS month, count(*) AS new_routes FROM s GROUP BY 1, 2
"""


def airline_route_network_size(spark, root: str) -> DataFrame:
    """Distinct routes, airports served and flight records of each registered airline."""
    f = tables.flight_records(spark, root).where(
        F.col("icao_aerodromo_origem").isNotNull() & F.col("icao_aerodromo_destino").isNotNull()
    )
    per_code = f.groupBy(
        F.col("icao_empresa_aerea").alias("carrier"),
        F.col("icao_aerodromo_origem").alias("origin"),
        F.col("icao_aerodromo_destino").alias("destination"),
    ).agg(F.count(F.lit(1)).alias("n"))
    airlines = registry_airlines(spark, root)
    per_route = (
        per_code.join(airlines, per_code.carrier == airlines.icao)
        .groupBy("legal_name", "origin", "destination")
        .agg(F.sum("n").alias("n"))
    )
    routes = per_route.groupBy("legal_name").agg(
        F.count(F.lit(1)).alias("routes"), F.sum("n").cast("bigint").alias("flights")
    )
    airports = (
        per_route.select("legal_name", F.explode(F.array("origin", "destination")).alias("airport"))
        .groupBy("legal_name")
        .agg(F.count_distinct("airport").alias("airports"))
    )
    return routes.join(airports, "legal_name").select("legal_name", "routes", "airports", "flights")


AIRLINE_ROUTE_NETWORK_SIZE_SQL = f"""
WITH {q.AIRLINES_CTE},
r AS (SELECT a.legal_name, f.icao_aerodromo_origem AS o, f.icao_aerodromo_destino AS d
      FROM flight_records f JOIN airlines a ON f.icao_empresa_aerea = a.icao
      WHERE f.icao_aerodromo_origem IS NOT NULL AND f.icao_aerodromo_destino IS NOT NULL)
SELECT legal_name, count(DISTINCT (o, d)) AS routes,
       (SELECT count(DISTINCT x) FROM (SELECT o AS x FROM r r2 WHERE r2.legal_name = r.legal_name
                                       UNION SELECT d FROM r r3 WHERE r3.legal_name = r.legal_name)) AS airports,
       count(*) AS flights
FROM r GROUP BY legal_name
"""


# ---------------------------------------------------------------- deliveries


def _month_index(c: str):
    """Months since year 0 of a ``yyyyMM`` text."""
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 5, 2).cast("int")


def late_arriving_records(spark, root: str) -> DataFrame:
    """Records delivered in a file of a later month than their scheduled departure."""
    f = _flights(spark, root).where(F.col("sd").isNotNull())
    file_month = F.regexp_extract("source_file", r"VRA_([0-9]{6})_", 1)
    per = f.groupBy("source_file", file_month.alias("file_month"), month_text("sd", "").alias("sched_month")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per.where((F.col("file_month") != "") & (F.col("sched_month") < F.col("file_month"))).select(
        "source_file",
        "file_month",
        "sched_month",
        (_month_index("file_month") - _month_index("sched_month")).cast("int").alias("months_late"),
        "rows",
    )


LATE_ARRIVING_RECORDS_SQL = f"""
WITH {q.FLIGHTS_TS_CTE},
per AS (SELECT source_file, regexp_extract(source_file, 'VRA_([0-9]{{6}})_', 1) AS file_month,
               strftime(sd, '%Y%m') AS sched_month, count(*) AS rows
        FROM ft WHERE sd IS NOT NULL GROUP BY 1, 2, 3)
SELECT source_file, file_month, sched_month,
       CAST((CAST(file_month[1:4] AS INTEGER) * 12 + CAST(file_month[5:6] AS INTEGER))
          - (CAST(sched_month[1:4] AS INTEGER) * 12 + CAST(sched_month[5:6] AS INTEGER)) AS INTEGER) AS months_late,
       rows
FROM per WHERE file_month <> '' AND sched_month < file_month
"""


def period_partition_counts(spark, root: str) -> DataFrame:
    """Records per monthly load period ``yyyyM``: flights, operated and files."""
    f = _flights(spark, root).where(F.col("sd").isNotNull())
    return f.groupBy(period_text("sd").alias("period")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("ad").alias("operated"),
        F.count_distinct("source_file").alias("files"),
    )


PERIOD_PARTITION_COUNTS_SQL = f"""
WITH {q.FLIGHTS_TS_CTE}
SELECT CAST(year(sd) AS VARCHAR) || CAST(month(sd) AS VARCHAR) AS period, count(*) AS flights,
       count(ad) AS operated, count(DISTINCT source_file) AS files
FROM ft WHERE sd IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- causes and punctuality by route


def delay_by_justification(spark, root: str) -> DataFrame:
    """Departure delay per carrier and justification code, to rank causes of lateness.

    Over operated records (valid scheduled and actual departure) whose justification
    code is present and not empty: flights, mean and greatest delay in minutes.
    """
    f = _flights(spark, root).where(
        F.col("icao_empresa_aerea").isNotNull()
        & F.col("codigo_justificativa").isNotNull()
        & (F.col("codigo_justificativa") != "")
        & F.col("sd").isNotNull()
        & F.col("ad").isNotNull()
    )
    delay = minutes_between("sd", "ad")
    return f.groupBy(
        F.col("icao_empresa_aerea").alias("carrier"), F.col("codigo_justificativa").alias("justification")
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(delay).alias("avg_dep_delay_min"),
        F.max(delay).alias("max_dep_delay_min"),
    )


DELAY_BY_JUSTIFICATION_SQL = f"""
WITH {q.FLIGHTS_TS_CTE}
SELECT icao_empresa_aerea AS carrier, codigo_justificativa AS justification, count(*) AS flights,
       avg({q.minutes('sd', 'ad')}) AS avg_dep_delay_min, max({q.minutes('sd', 'ad')}) AS max_dep_delay_min
FROM ft
WHERE icao_empresa_aerea IS NOT NULL AND codigo_justificativa IS NOT NULL AND codigo_justificativa <> ''
  AND sd IS NOT NULL AND ad IS NOT NULL
GROUP BY 1, 2
"""


def route_on_time_rate_month(spark, root: str, threshold_min: float = 15) -> DataFrame:
    """Per directed route and month of scheduled departure: operated departures and on-time share."""
    f = _flights(spark, root).where(
        F.col("icao_aerodromo_origem").isNotNull()
        & F.col("icao_aerodromo_destino").isNotNull()
        & F.col("sd").isNotNull()
        & F.col("ad").isNotNull()
    )
    return (
        f.groupBy(
            F.col("icao_aerodromo_origem").alias("origin"),
            F.col("icao_aerodromo_destino").alias("destination"),
            month_text("sd").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("operated"),
            F.count_if(minutes_between("sd", "ad") <= F.lit(float(threshold_min))).alias("on_time"),
        )
        .withColumn("on_time_rate", _ratio("on_time", "operated"))
    )


ROUTE_ON_TIME_RATE_MONTH_SQL = f"""
WITH {q.FLIGHTS_TS_CTE}
SELECT icao_aerodromo_origem AS origin, icao_aerodromo_destino AS destination, strftime(sd, '%Y-%m') AS month,
       count(*) AS operated, count(*) FILTER (WHERE {q.minutes('sd', 'ad')} <= 15) AS on_time,
       (count(*) FILTER (WHERE {q.minutes('sd', 'ad')} <= 15))::DOUBLE / count(*) AS on_time_rate
FROM ft
WHERE icao_aerodromo_origem IS NOT NULL AND icao_aerodromo_destino IS NOT NULL AND sd IS NOT NULL AND ad IS NOT NULL
GROUP BY 1, 2, 3
"""
