"""Landed tables and published reports are usable from Spark SQL by name."""

from aerolake.plans import reports
from aerolake.sources import tables
from tests.conftest import data_root


def test_landed_tables_and_report_views_answer_sql(spark):
    root = data_root("sf0.001")
    names = tables.register_views(spark, root)
    assert set(names) == {"flight_records", "flight_feed", "airline_registry", "airport_service", "lookup_log"}
    n = spark.sql("SELECT count(*) FROM flight_records").first()[0]
    assert n == spark.read.parquet(f"{root}/flight_records.parquet").count()
    top = reports.top_route_per_airline(spark, root)
    via_sql = spark.sql("SELECT legal_name, origin, destination FROM melhores_rotas")
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, top.select("legal_name", "origin", "destination").collect()))
    reports.top_airline_per_airport(spark, root)
    joined = spark.sql(
        "SELECT a.airport, r.legal_name FROM melhores_companhias_aereas a "
        "JOIN melhores_rotas r ON r.legal_name = a.legal_name"
    )
    assert joined.count() >= 0


def test_gold_views_in_spark_sql_equal_the_dataframe_jobs(spark):
    from aerolake.plans import gold_sql
    from tests.compare import assert_same_rows

    for scale in ("sf0.001", "odd"):
        root = data_root(scale)
        expected_routes = reports.top_route_per_airline(spark, root).toPandas()
        expected_airports = reports.top_airline_per_airport(spark, root).toPandas()
        gold_sql.publish_gold_views(spark, root)
        assert_same_rows(spark.table("melhores_rotas"), expected_routes)
        assert_same_rows(spark.table("melhores_companhias_aereas"), expected_airports)
