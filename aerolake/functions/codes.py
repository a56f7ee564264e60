"""Code pairs of the airline registry and the airline legal-name dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_piece(c, i: int) -> Column:
    """Piece ``i`` (0-based) of a code pair split at every single space.

    Nothing is trimmed: a leading, trailing or doubled space gives an empty piece,
    a missing piece is NULL and a NULL pair gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.get(F.split(c, " ", -1), i)


def icao_of_pair(c="icao_iata") -> Column:
    return code_piece(c, 0)


def iata_of_pair(c="icao_iata") -> Column:
    return code_piece(c, 1)


def airline_names(registry: DataFrame) -> DataFrame:
    """One row per registry ICAO code with its legal name.

    ``(icao, legal_name)``: the code is the first piece of ``icao_iata``; when
    snapshots disagree the smallest ``razao_social`` (code-point order, as stored)
    wins.  The result is bounded by the number of registered airlines.
    """
    return (
        registry.select(icao_of_pair().alias("icao"), F.col("razao_social"))
        .where(F.col("icao").isNotNull())
        .groupBy("icao")
        .agg(F.min("razao_social").alias("legal_name"))
    )
