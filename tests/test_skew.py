"""A dominant carrier and a hub airport: results stay exact and the fact side is folded before shuffling."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from aerolake.plans import network, reports, traffic
from tests.compare import assert_same_rows, duck_connection
from tests.fixtures import REGISTRY_SCHEMA, airport_reply, registry_row


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory):
    # Flights made up for the test: carrier HOT flies a third of all rows, most of
    # them out of hub SBHB; rows repeat exactly, some times are malformed or NULL.
    root = str(tmp_path_factory.mktemp("skew"))
    ids = spark.range(0, 6000)
    carrier = F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 37).cast("string")))
    origin = F.when(F.col("id") % 3 == 0, F.lit("SBHB")).otherwise(F.concat(F.lit("SB"), (F.col("id") % 11 + 10).cast("string")))
    dest = F.concat(F.lit("SB"), (F.col("id") % 13 + 10).cast("string"))
    minute = (F.col("id") * 7) % 50000
    dep = F.date_format(F.timestamp_seconds(F.lit(1614556800) + minute * 60), "yyyy-MM-dd HH:mm:ss")
    arr = F.date_format(F.timestamp_seconds(F.lit(1614556800) + (minute + 95) * 60), "yyyy-MM-dd HH:mm:ss")
    bad = F.col("id") % 97 == 0
    flights = ids.select(
        carrier.alias("icao_empresa_aerea"),
        (F.col("id") % 500).cast("string").alias("numero_voo"),
        F.lit("0").alias("codigo_autorizacao"),
        F.lit("N").alias("codigo_tipo_linha"),
        origin.alias("icao_aerodromo_origem"),
        dest.alias("icao_aerodromo_destino"),
        dep.alias("partida_prevista"),
        F.when(bad, F.lit("2021-02-30 10:00:00")).otherwise(dep).alias("partida_real"),
        arr.alias("chegada_prevista"),
        F.when(F.col("id") % 89 == 0, F.lit(None)).otherwise(arr).alias("chegada_real"),
        F.lit("REALIZADO").alias("situacao_voo"),
        F.lit(None).cast("string").alias("codigo_justificativa"),
        F.lit("VRA_202103_00001.json").alias("source_file"),
    )
    flights.unionByName(flights.where(F.col("icao_empresa_aerea") == "HOT").limit(200)).write.parquet(
        f"{root}/flight_records.parquet"
    )
    registry = [registry_row("Hot Air", "HOT H1")] + [registry_row(f"Carrier {i:02d}", f"C{i}") for i in range(37)]
    spark.createDataFrame(registry, REGISTRY_SCHEMA).write.parquet(f"{root}/airline_registry.parquet")
    replies = [airport_reply(f"SB{i}", f"Aero {i}", "Ct") for i in range(10, 24)] + [airport_reply("SBHB", "Hub", "Ct")]
    spark.createDataFrame(replies, "icao_param string, http_status int, body string").write.parquet(
        f"{root}/airport_service.parquet"
    )
    spark.createDataFrame([], "icao string, status string, log_file string").write.parquet(f"{root}/lookup_log.parquet")
    spark.createDataFrame([], "source_file string, line_no bigint, line string").write.parquet(
        f"{root}/flight_feed.parquet"
    )
    attempts = "array<struct<delay_ms: bigint, http_status: int, body: string>>"
    spark.createDataFrame([], f"icao_param string, replies {attempts}").write.parquet(f"{root}/lookup_replies.parquet")
    return root


@pytest.mark.parametrize(
    "job,sql",
    [
        (reports.top_route_per_airline, reports.TOP_ROUTE_PER_AIRLINE_SQL),
        (reports.top_airline_per_airport, reports.TOP_AIRLINE_PER_AIRPORT_SQL),
        (traffic.worst_delays_per_airline, traffic.WORST_DELAYS_PER_AIRLINE_SQL),
        (traffic.airlines_per_route, traffic.AIRLINES_PER_ROUTE_SQL),
        (network.two_leg_connections, network.TWO_LEG_CONNECTIONS_SQL),
    ],
)
def test_exact_under_skew(spark, skewed_root, job, sql):
    con = duck_connection(skewed_root)
    assert_same_rows(job(spark, skewed_root), con.sql(sql).df())


@pytest.mark.parametrize("job", [reports.top_route_per_airline, reports.top_airline_per_airport, traffic.airlines_per_route])
def test_fact_rows_are_folded_before_the_first_shuffle(spark, skewed_root, job):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, skewed_root).explain()
    plan = buf.getvalue()
    scan = plan.index("flight_records.parquet")
    above_scan = plan[:scan].splitlines()
    # Walking up from the fact scan, the first exchange sits right above a partial aggregate.
    lines = [ln for ln in above_scan if re.search(r"Exchange|HashAggregate|Scan", ln)]
    lines.reverse()
    first_exchange = next(i for i, ln in enumerate(lines) if "Exchange hashpartitioning" in ln)
    assert "partial_" in lines[first_exchange - 1]
