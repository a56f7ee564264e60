"""Classification and decoding of airport lookup replies.

A reply body that is a JSON object without a top-level ``error`` key is a found
airport (``ok``); an object with that key, whatever its value, is ``not_found``;
anything else -- no reply, an empty body, HTML, an array, plain text -- ``failed``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.sources.feed import single_json

STATUS_OK = "ok"
STATUS_NOT_FOUND = "not_found"
STATUS_FAILED = "failed"

# Fields of a found airport reply, with the types they are stored as.
AIRPORT_FIELDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("iata", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("street_number", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country_iso", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("uct", T.LongType()),
        T.StructField("website", T.StringType()),
    ]
)


def reply_status(body) -> Column:
    """'ok', 'not_found' or 'failed' for a reply body (NULL body: failed)."""
    body = F.col(body) if isinstance(body, str) else body
    keys = F.json_object_keys(body)
    # An object must also end the body: text after it makes the body invalid JSON.
    closed = F.regexp_extract(body, r"(\S)\s*$", 1) == "}"
    return (
        F.when(keys.isNull() | ~closed | single_json(body).isNull(), F.lit(STATUS_FAILED))
        .when(F.array_contains(keys, "error"), F.lit(STATUS_NOT_FOUND))
        .otherwise(F.lit(STATUS_OK))
    )


def airport_fields(body) -> Column:
    """The reply decoded to the airport struct; fields missing or null are NULL."""
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, AIRPORT_FIELDS, {"mode": "PERMISSIVE"})


def region_label(county, country_iso) -> Column:
    """'county / country_iso', NULL when either part is NULL (plain concat)."""
    return F.concat(county, F.lit(" / "), country_iso)
