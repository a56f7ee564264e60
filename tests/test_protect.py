"""Protection round trips and keyed tokens checked against Python's own HMAC."""

import hashlib
import hmac

from pyspark.sql import functions as F

from aerolake.functions.protect import decrypt_columns
from aerolake.plans import protect, silver
from tests.conftest import data_root

KEY = bytes(range(32))  # a key made up for the test


def test_encrypted_columns_decrypt_to_the_original(spark):
    root = data_root("odd")
    enc = protect.protect_registry_columns(spark, root, key=KEY)
    assert dict(enc.dtypes)["cnpj"] == "binary"
    clear = silver.clean_airlines(spark, root)
    back = decrypt_columns(enc, list(protect.SENSITIVE_COLUMNS), KEY)
    assert back.exceptAll(clear).count() == 0 and clear.exceptAll(back).count() == 0
    same = enc.where(F.col("cnpj") == F.encode(F.lit("x"), "UTF-8")).count()
    assert same == 0


def test_tokens_equal_python_hmac(spark):
    root = data_root("odd")
    got = protect.cnpj_tokens(spark, root, key=KEY).collect()
    raw = spark.read.parquet(f"{root}/airline_registry.parquet").collect()
    assert len(got) == len(raw)
    expected = sorted(
        (r["source_file"], r["razao_social"] or "",
         None if r["cnpj"] is None else hmac.new(KEY, r["cnpj"].strip(" \t\n\r\f\v").encode(), hashlib.sha256).hexdigest())
        for r in raw
    )
    assert sorted((r[0], r[1] or "", r[2]) for r in got) == expected


def test_long_keys_are_hashed_first(spark):
    key = b"k" * 100
    df = spark.createDataFrame([("12.345.678/0001-90",)], "c string")
    from aerolake.functions.protect import hmac_sha256_hex

    got = df.select(hmac_sha256_hex("c", key)).first()[0]
    assert got == hmac.new(key, b"12.345.678/0001-90", hashlib.sha256).hexdigest()
