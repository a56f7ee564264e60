"""Forecast of each airport's movements, from what had been delivered by a given month.

An airport's movements are taken as a daily rate times the days of the month, times a seasonal
factor shared by all airports.  The rate is an average in which older months weigh less; how
much less is chosen for each airport by forecasting its own past.  Late records are allowed
for: the newest months count as complete only to the share usually delivered by then.
"""

from __future__ import annotations

import calendar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.plans.common import airport_legs
from aerolake.sources import tables

HORIZON = 3  # months ahead
SETTLED = 6  # months after which nearly all late records have come
MEMORY = (0.6, 0.8, 0.9, 0.97, 1.0)  # weight of a month against the one after it


def month_number(text: str) -> int:
    year, month = text.split("-")
    return int(year) * 12 + int(month) - 1


def _days(month: int) -> int:
    return calendar.monthrange(month // 12, month % 12 + 1)[1]


def delivered_movements(flights: DataFrame, last: int) -> DataFrame:
    """Movements per ``airport``, ``month`` and ``delay`` (months until delivered) known by month ``last``."""
    part = lambda group: F.regexp_extract("source_file", r"^VRA_(\d{4})(\d{2})_", group).try_cast("int")
    legs = airport_legs(flights, ["source_file"]).select(
        "airport", (F.year("at") * 12 + F.month("at") - 1).alias("month"), (part(1) * 12 + part(2) - 1).alias("file_month")
    )
    known = legs.where((F.col("file_month") <= last) & (F.col("month") <= last))
    delay = F.greatest(F.col("file_month") - F.col("month"), F.lit(0)).alias("delay")
    return known.groupBy("airport", "month", delay).agg(F.count(F.lit(1)).alias("movements"))


def month_sizes(network: pd.DataFrame, last: int) -> tuple[dict[int, float], np.ndarray]:
    """How many days each past month counts for, and the seasonal factor of January to December.

    ``network`` has the movements of all airports per ``month`` and ``delay``.  A factor
    compares a month with the twelve months it lies in, counted back from ``last``.
    """
    settled = network[network.month <= last - SETTLED]
    known = lambda age: settled.movements[settled.delay <= age].sum() / settled.movements.sum() if len(settled) else 1.0
    total = network.groupby("month").movements.sum()
    size = {m: _days(m) * (known(last - m) if last - m < SETTLED else 1.0) for m in range(int(total.index.min()), last + 1)}
    rate = pd.Series({m: total.get(m, 0) / size[m] for m in size})
    season = [[] for _ in range(12)]
    for end in range(last, last - len(rate) // 12 * 12, -12):
        year = rate.loc[end - 11 : end]
        for month, value in (year / year.mean()).items() if year.mean() > 0 else ():
            season[month % 12].append(value)
    factors = np.array([np.mean(values) if values else 1.0 for values in season])
    return {m: days * max(factors[m % 12], 0.01) for m, days in size.items()}, factors


def expected_rate(rates: np.ndarray) -> float:
    """Weighted mean of a series with the memory that forecast its own past best."""

    def levels(memory: float) -> np.ndarray:
        sums, weights, out = 0.0, 0.0, []
        for value in rates:
            sums, weights = sums * memory + value, weights * memory + 1
            out.append(sums / weights)
        return np.array(out)

    def error(level: np.ndarray) -> float:
        return sum(((level[:-ahead] - rates[ahead:]) ** 2).sum() for ahead in range(1, HORIZON + 1) if ahead < len(rates))

    tried = [levels(memory) for memory in MEMORY]
    return float(min(reversed(tried), key=error)[-1])


def forecast_movements(flights: DataFrame, last_month: str) -> DataFrame:
    """``airport``, ``month`` and ``forecast`` for the three months after ``last_month`` (yyyy-MM).

    Uses only files and movements up to that month.  The driver gets one row per month and
    delay; the airports' own series are fitted on the executors.
    """
    last = month_number(last_month)
    counts = delivered_movements(flights, last)
    network = counts.groupBy("month", "delay").agg(F.sum("movements").alias("movements")).toPandas()
    if network.empty:
        return counts.selectExpr("airport", "'' AS month", "0D AS forecast").limit(0)
    size, season = month_sizes(network, last)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows.groupby("month").movements.sum()
        rate = expected_rate(np.array([own.get(m, 0) / size[m] for m in range(int(own.index.min()), last + 1)]))
        ahead = range(last + 1, last + 1 + HORIZON)
        return pd.DataFrame({
            "airport": rows.airport.iloc[0],
            "month": [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in ahead],
            "forecast": [rate * _days(m) * season[m % 12] for m in ahead],
        })

    return counts.groupBy("airport").applyInPandas(fit, "airport string, month string, forecast double")


def airport_traffic_forecast(spark, root: str, last_month: str = "2021-06") -> DataFrame:
    """Expected movements of every airport in each of the three months after ``last_month``."""
    return forecast_movements(tables.flight_records(spark, root), last_month)
