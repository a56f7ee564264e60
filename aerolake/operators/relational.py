"""Relational building blocks used across the reports.

Joins against the small dimensions (airlines, airports) are written as plain joins:
Spark broadcasts a side only when its size is known to be under
``spark.sql.autoBroadcastJoinThreshold`` -- from file statistics when planning and
from the materialised shuffle under adaptive execution -- and otherwise keeps a
shuffled sort-merge join, so a dimension that grows never gets broadcast blindly.
The reports aggregate the fact table on codes *before* attaching names, so the joins
see one row per group rather than one per flight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence,
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the first ``n`` rows of each group under a total order.

    ``order`` must make the order total (add tie-breaking columns) so the answer is
    deterministic.  Written as ``row_number() <= n`` so Spark plans a
    ``WindowGroupLimit`` that trims each group before and after the shuffle: a hot
    group never carries more than ``n`` rows per partition into the exchange.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (NULL lowest), ties collapsing.

    Expressed as ``max(struct(order..., rest...))`` so the choice is a mergeable
    aggregate: partial maxima are taken before the shuffle, so a key holding a third
    of all rows costs no more than any other.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_best")
    best = df.groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]).select(
        *df.columns
    )


def first_of_latest(
    df: DataFrame, key: Sequence[str], latest: str, order: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """One row per ``key``: among rows with the greatest ``latest`` value, the smallest by ``order``.

    ``order`` compares NULL lowest.  Both steps are mergeable aggregates (a max, then
    a min over a struct), joined on one row per key, so no single task ever holds all
    rows of a hot key.  Returns ``key`` + ``keep`` columns.
    """
    newest = df.groupBy(*key).agg(F.max(latest).alias("_latest"))
    cond = [df[k].eqNullSafe(newest[k]) for k in key] + [df[latest] == newest["_latest"]]
    in_latest = df.join(newest, cond, "left_semi")
    fields = list(order) + [c for c in keep if c not in order]
    best = in_latest.groupBy(*key).agg(F.min(F.struct(*[F.col(c) for c in fields])).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in keep])


def as_of_join(
    facts: DataFrame, versions: DataFrame, on: str, at: str, since: str, until: str, spread: int = 64
) -> DataFrame:
    """Each fact with the version of its key that held at its time ``at``; others drop out.

    A version holds from ``since`` up to, but not including, ``until`` (NULL: for ever); the
    spans of one key must not overlap.  A small set of versions is broadcast by Spark.  For a
    larger one, the facts of each key are dealt over ``spread`` parts by a hash of their time,
    and every version goes to all parts, so that no key's facts meet in one task.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("_part")
    held = versions.select("*", part).withColumnsRenamed({since: "_since", until: "_until"})
    facts = facts.withColumn("_part", F.pmod(F.xxhash64(at), F.lit(spread)).cast("int"))
    within = (F.col(at) >= F.col("_since")) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    return facts.join(held, [on, "_part"]).where(within).drop("_part").withColumnsRenamed({"_since": since, "_until": until})
