"""Learned scores for scheduled flights, trained and applied with Spark ML.

Both models use only what is known when a flight is scheduled: carrier, origin,
destination, line type, and the hour, weekday and month of the wall-clock
scheduled departure -- never actual times, status or justification.  Category
values are indexed (unseen and missing values share one extra bucket) and one-hot
encoded; the fits are distributed (tree-aggregated gradients), and scoring is a
map-only pass over the feed's records.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.timeparse import flight_time, minutes_between
from aerolake.sources import feed as feedlib
from aerolake.sources import tables

# Flights per part while a model is fitted; each pass reads a part whole from memory.
FLIGHTS_PER_PART = 250_000
CATEGORIES = ("carrier", "origin", "destination", "line_type", "hour", "weekday", "month")


def schedule_features(df: DataFrame) -> DataFrame:
    """Feature columns (all text, 'na' when missing) from flight-shaped rows."""
    sd = flight_time("partida_prevista")

    def text(c):
        return F.coalesce(c.cast("string"), F.lit("na"))

    return df.withColumns(
        {
            "carrier": text(F.col("icao_empresa_aerea")),
            "origin": text(F.col("icao_aerodromo_origem")),
            "destination": text(F.col("icao_aerodromo_destino")),
            "line_type": text(F.col("codigo_tipo_linha")),
            "hour": text(F.hour(sd)),
            "weekday": text(F.dayofweek(sd)),
            "month": text(F.month(sd)),
        }
    )


def _feature_stages() -> list:
    # One multi-column indexer: all category counts come from a single pass.
    idx = StringIndexer(
        inputCols=list(CATEGORIES), outputCols=[f"{c}_i" for c in CATEGORIES], handleInvalid="keep"
    )
    enc = OneHotEncoder(
        inputCols=[f"{c}_i" for c in CATEGORIES], outputCols=[f"{c}_v" for c in CATEGORIES], handleInvalid="keep"
    )
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORIES], outputCol="features")
    return [idx, enc, vec]


def dealt_for_fit(flights: DataFrame) -> DataFrame:
    """The flights in parts of about ``FLIGHTS_PER_PART``, however large the files they come from."""
    parts = max(1, -(-flights.count() // FLIGHTS_PER_PART))
    return flights.repartition(parts, "numero_voo", "partida_prevista")


def cancellation_training_rows(flights: DataFrame) -> DataFrame:
    """Landed records that were operated (label 0) or cancelled (label 1)."""
    rows = flights.where(F.col("situacao_voo").isin("CANCELADO", "REALIZADO"))
    return schedule_features(rows).withColumn(
        "label", (F.col("situacao_voo") == "CANCELADO").cast("double")
    )


def fit_cancellation_model(flights: DataFrame) -> PipelineModel:
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=50)
    return Pipeline(stages=[*_feature_stages(), lr]).fit(cancellation_training_rows(dealt_for_fit(flights)))


def cancellation_model(spark, root: str) -> DataFrame:
    """Cancellation probability of each feed record, learned from the landed flights."""
    model = fit_cancellation_model(tables.flight_records(spark, root))
    scored = model.transform(schedule_features(feedlib.parse_feed(tables.flight_feed(spark, root))))
    return scored.select(
        "source_file", "line_no", "item", vector_to_array("probability")[1].alias("p_cancel")
    )


def delay_training_rows(flights: DataFrame) -> DataFrame:
    """Landed records with a valid scheduled and actual arrival: label = delay in minutes."""
    delay = minutes_between(flight_time("chegada_prevista"), flight_time("chegada_real"))
    return schedule_features(flights.withColumn("label", delay)).where(F.col("label").isNotNull())


def fit_arrival_delay_model(flights: DataFrame) -> PipelineModel:
    lin = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[*_feature_stages(), lin]).fit(delay_training_rows(dealt_for_fit(flights)))


def arrival_delay_model(spark, root: str) -> DataFrame:
    """Predicted arrival delay (minutes) of each feed record, learned from landed flights."""
    model = fit_arrival_delay_model(tables.flight_records(spark, root))
    scored = model.transform(schedule_features(feedlib.parse_feed(tables.flight_feed(spark, root))))
    return scored.select("source_file", "line_no", "item", F.col("prediction").alias("pred_arr_delay_min"))
