"""The cancellation model ranks held-out flights better than chance and is calibrated."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from aerolake.plans import models
from tests.conftest import data_root


def test_cancellation_model_on_held_out_files(spark):
    flights = spark.read.parquet(f"{data_root('sf0.01')}/flight_records.parquet")
    train = flights.where(F.col("source_file") < "VRA_2021")
    test = models.cancellation_training_rows(flights.where(F.col("source_file") >= "VRA_2021"))
    model = models.fit_cancellation_model(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(scored)
    mean_p, share = scored.agg(F.avg("p"), F.avg("label")).first()
    assert auc >= 0.58
    assert abs(mean_p - share) <= 0.25 * share


def test_models_score_every_feed_record(spark):
    root = data_root("sf0.001")
    n = models.cancellation_model(spark, root).where(F.col("p_cancel").between(0, 1)).count()
    delays = models.arrival_delay_model(spark, root)
    feed_records = spark.read.parquet(f"{root}/flight_feed.parquet")
    from aerolake.sources.feed import parse_feed

    assert n == parse_feed(feed_records).count() == delays.count()


def test_schedule_features_never_use_outcomes(spark):
    row = spark.createDataFrame(
        [("AAA", "SBAA", "SBBB", "N", "2021-03-01 10:00:00", "CANCELADO")],
        "icao_empresa_aerea string, icao_aerodromo_origem string, icao_aerodromo_destino string, "
        "codigo_tipo_linha string, partida_prevista string, situacao_voo string",
    )
    feats = models.schedule_features(row).select(*models.CATEGORIES).first()
    assert tuple(feats) == ("AAA", "SBAA", "SBBB", "N", "10", "2", "3")
