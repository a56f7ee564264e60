"""Column protection: AES-GCM encryption and keyed tokens, all as JVM expressions.

Keys always come from the caller.  ``hmac_sha256_hex`` builds the standard HMAC
construction (RFC 2104) out of Spark's ``sha2``: the two key pads are derived
from the key once, and each row costs two SHA-256 digests inside codegen.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 64  # SHA-256 block size in bytes


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encrypt_columns(df: DataFrame, cols: list[str], key: bytes) -> DataFrame:
    """Replace each text column by its AES-GCM ciphertext (binary); NULL stays NULL."""
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    k = F.lit(key)
    return df.withColumns({c: F.aes_encrypt(F.encode(F.col(c), "UTF-8"), k, F.lit("GCM")) for c in cols})


def decrypt_columns(df: DataFrame, cols: list[str], key: bytes) -> DataFrame:
    """Inverse of :func:`encrypt_columns`: ciphertext back to the original text."""
    k = F.lit(key)
    return df.withColumns({c: F.decode(F.aes_decrypt(F.col(c), k, F.lit("GCM")), "UTF-8") for c in cols})


def hmac_sha256_hex(c, key: bytes) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 text ``c`` under ``key``; NULL stays NULL."""
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    padded = key.ljust(_BLOCK, b"\x00")
    inner_pad = bytes(b ^ 0x36 for b in padded)
    outer_pad = bytes(b ^ 0x5C for b in padded)
    msg = F.encode(_col(c), "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), msg), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)


def strip_spaces(c) -> Column:
    """Text without surrounding white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
