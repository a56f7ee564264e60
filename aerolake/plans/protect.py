"""Gold-layer protection of the airline registry's sensitive columns.

The registry carries tax ids, addresses, phone numbers and e-mail addresses.  The
published table encrypts them (AES-GCM, so only key holders can read them back),
and a keyed token of the tax id lets other tables join on it without revealing it.

Keys are taken from the caller: the ``key`` argument, else the session settings
``aerolake.protect.key`` / ``aerolake.token.key`` (hex).  Without either the jobs fail,
as nobody could read what a key made up here has encrypted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.protect import encrypt_columns, hmac_sha256_hex, strip_spaces
from aerolake.plans.silver import clean_registry
from aerolake.sources import tables

SENSITIVE_COLUMNS = ("cnpj", "endereco_sede", "telefone", "e_mail")
PROTECT_KEY_SETTING = "aerolake.protect.key"
TOKEN_KEY_SETTING = "aerolake.token.key"


def caller_key(spark: SparkSession, setting: str, key: bytes | None) -> bytes:
    if key is not None:
        return key
    configured = spark.conf.get(setting, None)
    if configured:
        return bytes.fromhex(configured)
    raise ValueError(f"no key given; pass one or set {setting} to its hex digits")


def protect_registry(registry: DataFrame, key: bytes) -> DataFrame:
    """The cleaned registry with its sensitive columns encrypted under ``key``."""
    return encrypt_columns(clean_registry(registry), list(SENSITIVE_COLUMNS), key)


def protect_registry_columns(spark, root: str, key: bytes | None = None) -> DataFrame:
    """The cleaned airline registry with tax id, address, phone and e-mail encrypted."""
    k = caller_key(spark, PROTECT_KEY_SETTING, key)
    return protect_registry(tables.airline_registry(spark, root), k)


def cnpj_tokens(spark, root: str, key: bytes | None = None) -> DataFrame:
    """Each registry row's tax id replaced by a stable keyed token (HMAC-SHA256, hex)."""
    k = caller_key(spark, TOKEN_KEY_SETTING, key)
    r = tables.airline_registry(spark, root)
    return r.select("source_file", "razao_social", hmac_sha256_hex(strip_spaces("cnpj"), k).alias("cnpj_token"))
