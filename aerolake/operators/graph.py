"""Iterative graph algorithms over edge DataFrames.

Each iteration is a join of the edge list with the current node values followed by
an aggregate -- the shape Pregel-style systems use.  Values are checkpointed to
the shared checkpoint folder every few iterations so that the plan (and the
recovery path after a lost executor) stays short; only scalars (a convergence
measure) ever reach the driver.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import checkpoint_dir


# Links per partition in the PageRank rounds.
LINKS_PER_PARTITION = 50_000


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest-label connected components of an undirected graph.

    ``nodes``: column ``id``; ``edges``: columns ``a``, ``b`` (either direction).
    Returns ``id``, ``component`` (the smallest id reachable from ``id``).

    Labels propagate to neighbours (min) and then jump along label pointers
    (``label(label(v))``), which roughly halves the remaining distance each round.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = _cut(both.where(F.col("a") != F.col("b")).distinct())
    labels = _cut(nodes.select("id", F.col("id").alias("label")))
    while True:
        offers = both.join(labels.withColumnRenamed("id", "a"), "a").select(
            F.col("b").alias("id"), F.col("label").alias("offer")
        )
        best = offers.groupBy("id").agg(F.min("offer").alias("offer"))
        moved = labels.join(best, "id", "left").select(
            "id", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumped = (
            moved.alias("m")
            .join(moved.alias("p"), F.col("m.label") == F.col("p.id"), "left")
            .select(F.col("m.id").alias("id"), F.least("m.label", F.coalesce("p.label", "m.label")).alias("label"))
        )
        # Carry the previous label along, so the convergence test reads the checkpoint only.
        jumped = _cut(jumped.join(labels.withColumnRenamed("label", "old"), "id"))
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def bfs_hops(edges: DataFrame, source: str) -> DataFrame:
    """Least number of directed edges from ``source`` to each reachable node.

    ``edges``: columns ``src``, ``dst``.  Returns ``id``, ``hops`` (0 for the source).
    The frontier grows one hop per round until it is empty; each frontier is
    checkpointed, and the visited set (a union of checkpointed frontiers) every
    eight rounds.
    """
    spark = edges.sparkSession
    links = _cut(edges.select("src", "dst").distinct())
    visited = _cut(spark.createDataFrame([(source, 0)], "id string, hops int"))
    frontier = visited
    for depth in itertools.count(1):
        reached = (
            links.join(frontier.select(F.col("id").alias("src")), "src")
            .select(F.col("dst").alias("id"))
            .distinct()
            .join(visited, "id", "left_anti")
            .withColumn("hops", F.lit(depth))
        )
        frontier = _cut(reached)
        if frontier.limit(1).count() == 0:
            break
        visited = visited.unionByName(frontier)
        if depth % 8 == 0:
            visited = _cut(visited)
    return visited


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-7,
    check_every: int = 10,
) -> DataFrame:
    """Weighted PageRank with dangling-node redistribution; ranks sum to 1.

    ``edges``: ``src``, ``dst``, ``w`` (positive weight).  The ranks solve
    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + sum_{u dangling} r(u)/N).
    With teleport and dangling mass both spread uniformly, r is the solution x of
    x = (1-d)/N + d * sum_u x(u) w(u,v)/W(u) (dangling nodes simply give nothing)
    scaled to sum 1 (Del Corso, Gulli and Romani, 2005).  Each round of that
    iteration reads the previous values once, so rounds stay lazy; every
    ``check_every`` rounds the values are checkpointed (bounding plan and recovery
    path) and the relative change c over that block of B rounds is measured.  As
    rounds contract by d, the error left is at most c * d^B / (1 - d^B), and
    iteration stops once that is below ``rel_tol``.
    """
    spark = edges.sparkSession
    w = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out = w.groupBy("src").agg(F.sum("w").alias("out_w"))
    # Links, nodes and values are hash-partitioned into one partition per
    # LINKS_PER_PARTITION links (at most the session's shuffle partitions), and
    # both joins of a round are shuffled hash joins: nothing is broadcast, and a
    # small network does not pay for many near-empty tasks in each of its rounds.
    links = _cut(w.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(cap, -(-links.count() // LINKS_PER_PARTITION)))
    links = _cut(links.repartition(parts, "src"))
    nodes = _cut(
        w.select(F.col("src").alias("id"))
        .unionByName(w.select(F.col("dst").alias("id")))
        .distinct()
        .repartition(parts, "id")
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "id string, rank double")
    base = (1.0 - damping) / n
    x = _cut(nodes.select("id", F.lit(1.0 / n).alias("x")))
    while True:
        previous = x
        for _ in range(check_every):
            contrib = (
                links.join(x.select(F.col("id").alias("src"), "x").hint("shuffle_hash"), "src")
                .groupBy(F.col("dst").alias("id"))
                .agg(F.sum(F.col("x") * F.col("p")).alias("c"))
            )
            x = nodes.join(contrib.hint("shuffle_hash"), "id", "left").select(
                "id", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x")
            )
        x = _cut(x)
        change = (
            x.join(previous.select("id", F.col("x").alias("old")), "id")
            .agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x")))
            .first()[0]
        )
        tail = damping**check_every / (1.0 - damping**check_every)
        if change is not None and change * tail < rel_tol:
            break
    total = x.agg(F.sum("x")).scalar()
    return x.select("id", (F.col("x") / total).alias("rank"))
