"""Building blocks shared by the jobs: dimensions and flight legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.codes import airline_names
from aerolake.functions.replies import STATUS_OK, airport_fields, reply_status
from aerolake.functions.timeparse import flight_time
from aerolake.sources import tables


def registry_airlines(spark, root: str) -> DataFrame:
    """``(icao, legal_name)`` per registry code (see :func:`airline_names`)."""
    return airline_names(tables.airline_registry(spark, root))


def classified_replies(service: DataFrame) -> DataFrame:
    """Airport service rows with their ``status``."""
    return service.withColumn("status", reply_status("body"))


def known_airports(service: DataFrame) -> DataFrame:
    """Found airports: ``icao`` (the code sent), ``name``, ``county``, ``country_iso``."""
    ok = classified_replies(service).where(F.col("status") == STATUS_OK)
    rec = airport_fields("body")
    return ok.select(
        F.col("icao_param").alias("icao"),
        rec["name"].alias("name"),
        rec["county"].alias("county"),
        rec["country_iso"].alias("country_iso"),
    )


def airport_legs(flights: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Departures and arrivals of each flight record as one row per leg.

    A departure is a record with a non-null origin and a strictly valid
    ``partida_real``; an arrival one with a non-null destination and a strictly
    valid ``chegada_real``.  Each record is read once and split with ``explode``,
    so one scan feeds both sides.  Columns: ``airport``, ``carrier``, ``is_dep``,
    ``is_arr``, ``at`` (the actual time) and any ``extra`` columns.
    """
    extra = extra or []
    dep = flight_time("partida_real")
    arr = flight_time("chegada_real")
    legs = F.array(
        F.struct(
            F.col("icao_aerodromo_origem").alias("airport"),
            F.lit(1).alias("is_dep"),
            F.lit(0).alias("is_arr"),
            dep.alias("at"),
        ),
        F.struct(
            F.col("icao_aerodromo_destino").alias("airport"),
            F.lit(0).alias("is_dep"),
            F.lit(1).alias("is_arr"),
            arr.alias("at"),
        ),
    )
    exploded = flights.select(
        F.col("icao_empresa_aerea").alias("carrier"), *extra, F.explode(legs).alias("leg")
    )
    return exploded.select(
        F.col("leg.airport").alias("airport"),
        "carrier",
        *extra,
        F.col("leg.is_dep").alias("is_dep"),
        F.col("leg.is_arr").alias("is_arr"),
        F.col("leg.at").alias("at"),
    ).where(F.col("airport").isNotNull() & F.col("at").isNotNull())
