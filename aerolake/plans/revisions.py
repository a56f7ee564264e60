"""Flights as they stood at each delivery: a month's figures over time, and taking a delivery back.

A flight's current row is the one of its latest delivered file (see
:data:`aerolake.plans.incremental.FLIGHT_VERSION_ORDER`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.timeparse import flight_time, month_text
from aerolake.plans import duckdb_sql as q
from aerolake.plans.incremental import FLIGHT_KEY, FLIGHT_VERSION_ORDER, current_flights
from aerolake.sources import tables, writers

_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in FLIGHT_VERSION_ORDER)
_KEY_SQL = ", ".join(FLIGHT_KEY)
_KEYED_SQL = " AND ".join(f"{k} IS NOT NULL" for k in FLIGHT_KEY)


def _version() -> Column:
    """A row in the order that tells a flight's current one."""
    return F.struct(*FLIGHT_VERSION_ORDER)


def delivery_month() -> Column:
    """The ``yyyymm`` that a delivered flight file carries in its name."""
    return F.nullif(F.regexp_extract("source_file", r"^VRA_(\d{6})_", 1), F.lit(""))


# ---------------------------------------------------------------- figures by delivery

FIGURES = ("flights", "operated", "cancelled", "arrived")


def month_figures_by_delivery(spark, root: str) -> DataFrame:
    """Each month's flights, operated, cancelled and arrived, as known after every delivery.

    A delivery changes a month only by its new flights and by those that it brings again.  So the
    changes are counted, one scan for all deliveries, and added up over time.
    """
    records = tables.flight_records(spark, root).withColumn("delivery", delivery_month())
    flights = records.dropna(subset=[*FLIGHT_KEY, "delivery"]).where(flight_time("partida_prevista").isNotNull())
    # Dealt by flight at once, so that both the choice per delivery and the comparison stay in place.
    versions = flights.repartition(*FLIGHT_KEY).groupBy(*FLIGHT_KEY, "delivery").agg(F.max(_version()).alias("v"))
    states = versions.select(
        *FLIGHT_KEY, "delivery", F.lit(1).alias("flights"),
        F.coalesce((F.col("v.situacao_voo") == "REALIZADO").cast("int"), F.lit(0)).alias("operated"),
        F.coalesce((F.col("v.situacao_voo") == "CANCELADO").cast("int"), F.lit(0)).alias("cancelled"),
        flight_time("v.chegada_real").isNotNull().cast("int").alias("arrived"),
    )
    before = Window.partitionBy(*FLIGHT_KEY).orderBy("delivery")
    change = [(F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in FIGURES]
    month = month_text(flight_time("partida_prevista")).alias("month")
    changes = states.select("delivery", month, *change).groupBy("delivery", "month").agg(*[F.sum(c).alias(c) for c in FIGURES])

    # From here on there is at most one row per delivery and month.
    deliveries = records.select("delivery").where(F.col("delivery").isNotNull()).distinct()
    first = changes.groupBy("month").agg(F.min("delivery").alias("first"))
    listed = first.join(deliveries, F.col("delivery") >= F.col("first")).select("delivery", "month")
    so_far = Window.partitionBy("month").orderBy("delivery")
    return listed.join(changes, ["delivery", "month"], "left").select(
        "delivery", "month", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).cast("long").alias(c) for c in FIGURES]
    )


MONTH_FIGURES_BY_DELIVERY_SQL = f"""
WITH records AS (SELECT *, regexp_extract(source_file, '^VRA_([0-9]{{6}})_', 1) AS own FROM flight_records WHERE {_KEYED_SQL}),
deliveries AS (SELECT DISTINCT regexp_extract(source_file, '^VRA_([0-9]{{6}})_', 1) AS delivery FROM flight_records),
states AS (
  SELECT * FROM (
    SELECT d.delivery, r.*, row_number() OVER (PARTITION BY d.delivery, {_KEY_SQL} ORDER BY {_ORDER_SQL}) AS rn
    FROM deliveries d JOIN records r ON r.own <= d.delivery)
  WHERE rn = 1 AND {q.ts('partida_prevista')} IS NOT NULL)
SELECT delivery, partida_prevista[:7] AS month, count(*) AS flights,
       count(*) FILTER (WHERE situacao_voo = 'REALIZADO') AS operated,
       count(*) FILTER (WHERE situacao_voo = 'CANCELADO') AS cancelled, count({q.ts('chegada_real')}) AS arrived
FROM states GROUP BY 1, 2
"""


# ---------------------------------------------------------------- taking a delivery back


def is_of_delivery(file_month: str) -> Column:
    return F.col("source_file").startswith(f"VRA_{file_month}_")


def withdrawn_flights(records: DataFrame, file_month: str) -> DataFrame:
    """Flights whose current row goes with the delivery of ``file_month``, and what they go back to.

    One aggregate finds both the current row and the latest one of other deliveries.  Rows are dealt
    by flight first, so that no task has to sort a whole file part.
    """
    withdrawn = is_of_delivery(file_month)
    latest = records.dropna(subset=list(FLIGHT_KEY)).repartition(*FLIGHT_KEY).groupBy(*FLIGHT_KEY).agg(
        F.max(_version()).alias("now"), F.max(F.when(~withdrawn, _version())).alias("back")
    )
    # Where the current row is another delivery's, both are the same.
    return latest.where(~F.col("now").eqNullSafe(F.col("back"))).select(
        *FLIGHT_KEY, F.col("now.source_file").alias("withdrawn_file"), F.col("back.source_file").alias("restored_file"),
        "back.partida_real", "back.chegada_real", "back.situacao_voo",
    )


def delivery_withdrawal(spark, root: str, file_month: str = "202106") -> DataFrame:
    """Flights that change when the delivery of ``file_month`` is withdrawn, with the state they return to."""
    return withdrawn_flights(tables.flight_records(spark, root), file_month)


DELIVERY_WITHDRAWAL_SQL = f"""
WITH ranked AS (
  SELECT *, starts_with(source_file, 'VRA_202106_') AS gone,
         row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY {_ORDER_SQL}) AS rn,
         row_number() OVER (PARTITION BY {_KEY_SQL}, starts_with(source_file, 'VRA_202106_') ORDER BY {_ORDER_SQL}) AS own_rn
  FROM flight_records WHERE {_KEYED_SQL})
SELECT {', '.join(f'n.{k}' for k in FLIGHT_KEY)}, n.source_file AS withdrawn_file, b.source_file AS restored_file,
       b.partida_real, b.chegada_real, b.situacao_voo
FROM ranked n LEFT JOIN ranked b
  ON {' AND '.join(f'b.{k} = n.{k}' for k in FLIGHT_KEY)} AND NOT b.gone AND b.own_rn = 1
WHERE n.rn = 1 AND n.gone
"""


def withdraw_delivery(spark: SparkSession, landed_path: str, current_path: str, file_month: str) -> None:
    """Take the delivery of ``file_month`` out of the landed and the current-state flight table.

    Both are tables of :func:`aerolake.sources.writers.replace_table`, so a stop leaves each of them
    old or new.  The current state is derived from what stays landed; a run repeated after a stop
    completes it, and one without rows to withdraw writes nothing.
    """
    holds = lambda path: not writers.read_current(spark, path).where(is_of_delivery(file_month)).isEmpty()
    if holds(landed_path):
        landed = writers.read_current(spark, landed_path)
        writers.replace_table(landed.where(F.col("source_file").isNull() | ~is_of_delivery(file_month)), landed_path)
    if holds(current_path):
        writers.replace_table(current_flights(writers.read_current(spark, landed_path)), current_path)
