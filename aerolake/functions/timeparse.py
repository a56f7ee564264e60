"""Strict parsing of the flight time and registry date texts.

Flight times arrive as ``yyyy-MM-dd HH:mm:ss`` wall-clock text with no zone.  A text
counts only when it has exactly that shape and names a real date and time; anything
else (padding, missing seconds, day-first order, 30 February) is NULL.  The value is
kept as ``timestamp_ntz`` so that no session time zone can move it, not even inside
a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a flight time text: four-digit year, two-digit month and day, 24-hour clock.
FLIGHT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Shape of a registry date text: two-digit day and month, four-digit year.
DAY_FIRST_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

FLIGHT_TIME_COLUMNS = ("partida_prevista", "partida_real", "chegada_prevista", "chegada_real")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flight_time(c) -> Column:
    """The text as a wall-clock ``timestamp_ntz``, NULL unless strictly valid.

    The shape check admits only ``yyyy-MM-dd HH:mm:ss`` with a 24-hour clock; the
    cast then rejects days that do not exist (30 February).  A cast to
    ``timestamp_ntz`` involves no time zone, so no wall-clock value ever moves.
    """
    c = _col(c)
    return F.when(c.rlike(FLIGHT_TIME_SHAPE), c.try_cast("timestamp_ntz"))


def is_valid_flight_time(c) -> Column:
    """True when the text is a strictly valid flight time (never NULL)."""
    return flight_time(c).isNotNull()


def time_text_class(c) -> Column:
    """Classify a time text as 'null', 'empty', 'valid' or 'invalid'."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == "", F.lit("empty"))
        .when(is_valid_flight_time(c), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def day_first_date(c) -> Column:
    """``dd/MM/yyyy`` text as a date, NULL unless exactly that shape and a real date."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_DATE_SHAPE), F.try_to_date(c, "dd/MM/yyyy"))


def snapshot_time(c="source_file") -> Column:
    """When a registry snapshot was taken, from its name ``registry_<yyyymmdd>_<hhmmss>.csv``."""
    shape = r"^registry_(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})\.csv\z"
    return flight_time(F.regexp_replace(_col(c), shape, "$1-$2-$3 $4:$5:$6"))


def epoch_seconds(ts) -> Column:
    """Seconds from 1970-01-01 00:00 to a wall-clock ``timestamp_ntz``.

    Built from the date and clock fields, so no session time zone (and no
    daylight-saving gap) takes part: Spark's timestamp arithmetic on
    ``timestamp_ntz`` goes through the session zone.
    """
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def minutes_between(start, end) -> Column:
    """Minutes from ``start`` to ``end`` (both ``timestamp_ntz``) as a double, wall clock."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double") / F.lit(60.0)


def hour_start(ts) -> Column:
    """The wall-clock hour a ``timestamp_ntz`` falls in, as ``timestamp_ntz``."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def month_text(ts, sep: str = "-") -> Column:
    """``yyyy-MM`` (or ``yyyyMM`` with ``sep=""``) of a ``timestamp_ntz``, from its fields.

    ``date_format`` would route ``timestamp_ntz`` through the session zone.
    """
    ts = _col(ts)
    return F.concat(
        F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit(sep), F.lpad(F.month(ts).cast("string"), 2, "0")
    )


def period_text(ts) -> Column:
    """Load period ``yyyyM``: year and unpadded month, e.g. 20219 for September 2021."""
    ts = _col(ts)
    return F.concat(F.year(ts).cast("string"), F.month(ts).cast("string"))
