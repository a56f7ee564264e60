"""Small landed tables built by the tests, written as Parquet under a temporary root."""

from __future__ import annotations

import json

from aerolake.sources.feed import FLIGHT_COLUMNS

FLIGHT_SCHEMA = ", ".join(f"{c} string" for c in FLIGHT_COLUMNS) + ", source_file string"
REGISTRY_SCHEMA = (
    "razao_social string, icao_iata string, cnpj string, atividades_aereas string, endereco_sede string, "
    "telefone string, e_mail string, decisao_operacional string, data_decisao_operacional string, "
    "validade_operacional string, source_file string"
)


def flight(carrier, origin, dest, operated=True, day="2021-03-01", hour=10, file="VRA_202103_00001.json", **kw):
    dep = f"{day} {hour:02d}:00:00"
    arr = f"{day} {hour + 1:02d}:00:00"
    row = {
        "icao_empresa_aerea": carrier, "numero_voo": kw.get("numero_voo", "100"), "codigo_autorizacao": "0",
        "codigo_tipo_linha": "N", "icao_aerodromo_origem": origin, "icao_aerodromo_destino": dest,
        "partida_prevista": dep, "partida_real": dep if operated else None,
        "chegada_prevista": arr, "chegada_real": arr if operated else None,
        "situacao_voo": "REALIZADO" if operated else "CANCELADO", "codigo_justificativa": None, "source_file": file,
    }
    row.update({k: v for k, v in kw.items() if k in row})
    return tuple(row[c] for c in list(FLIGHT_COLUMNS) + ["source_file"])


def registry_row(name, pair, file="registry_20210101_000000.csv", expiry=None):
    return (name, pair, "00.000.000/0000-00", "TRANSPORTE", "RUA A", "(11) 0000-0000", None, "DECISAO",
            "01/01/2020", expiry, file)


def airport_reply(code, name, county, country="BR"):
    return (code, 200, json.dumps({"icao": code, "name": name, "county": county, "country_iso": country}))


def write_tables(spark, root, flights, registry, replies, log=None, feed=None):
    spark.createDataFrame(flights, FLIGHT_SCHEMA).write.parquet(f"{root}/flight_records.parquet")
    spark.createDataFrame(registry, REGISTRY_SCHEMA).write.parquet(f"{root}/airline_registry.parquet")
    spark.createDataFrame(replies, "icao_param string, http_status int, body string").write.parquet(
        f"{root}/airport_service.parquet"
    )
    spark.createDataFrame(log or [], "icao string, status string, log_file string").write.parquet(
        f"{root}/lookup_log.parquet"
    )
    spark.createDataFrame(feed or [], "source_file string, line_no bigint, line string").write.parquet(
        f"{root}/flight_feed.parquet"
    )
    return root
