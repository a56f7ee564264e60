"""Near-duplicate embeddings through hierarchical navigable small-world graphs, one per shard."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.graph import connected_components
from aerolake.session import checkpoint_dir
from aerolake.sources.tables import read_table

LEAST_COSINE = 0.93
SHARD_VECTORS = 4096
NEIGHBOURS = 16  # per node; twice as many in the lowest layer
BEAM = 48
AUDITED = 64  # queries of each search that are also answered by brute force
RECALL = 0.99  # of their links that must have been found
_BATCH = 256


@dataclass
class SmallWorld:
    """Layers of neighbour lists over unit ``vectors``; layer i holds the first ``len(layers[i])``."""

    vectors: np.ndarray
    layers: list[np.ndarray]  # lowest first; -1 where a node has fewer neighbours

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        """Insert nodes in order; they are taken to be in random order, so layers are prefixes."""
        sizes = [len(vectors)]
        while sizes[-1] > 4 * NEIGHBOURS:
            sizes.append(sizes[-1] // NEIGHBOURS)
        graph = cls(vectors, [])
        for layer in reversed(range(len(sizes))):
            links = np.full((sizes[layer], NEIGHBOURS * (2 if layer == 0 else 1)), -1, np.int32)
            graph.layers.insert(0, links)
            for start in range(0, sizes[layer], _BATCH):
                graph._insert(np.arange(start, min(start + _BATCH, sizes[layer])))
        return graph

    def _insert(self, nodes: np.ndarray) -> None:
        """Link ``nodes`` in the lowest layer that exists, to earlier nodes and to each other."""
        links, own = self.layers[0], self.vectors[nodes]
        near = own @ own.T
        np.fill_diagonal(near, -2)
        found, score = np.tile(nodes, (len(nodes), 1)), near
        if nodes[0]:
            # Upper layers only hold nodes that come first, so all that they lead to is in place
            # once the first batches are.
            old, old_score = self.search(own, BEAM, int(nodes[0]))
            found, score = np.hstack([old, found]), np.hstack([old_score, score])
        keep = self._spread(found, score, links.shape[1] // 2)
        links[nodes[:, None], np.arange(keep.shape[1])] = keep
        a, b = np.repeat(nodes, keep.shape[1]), keep.ravel()
        a, b = a[b >= 0], b[b >= 0]
        for target in np.unique(b):
            back = np.union1d(links[target][links[target] >= 0], a[b == target])
            if len(back) > links.shape[1]:
                back = self._spread(back[None], (self.vectors[back] @ self.vectors[target])[None], links.shape[1])[0]
            links[target] = -1
            links[target, : len(back)] = back

    def _spread(self, found: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
        """Per row up to ``most`` of ``found``: first those closer to the row's node than to any
        chosen before, which keeps ways out of dense groups, then the closest of the rest."""
        order = np.argsort(-score, axis=1)[:, : 3 * most]
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        points = self.vectors[found]
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            chosen[:, i] = ~((between[:, i] > score[:, i, None]) & chosen).any(1)
        rank = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
        out = np.take_along_axis(found, rank, 1).astype(np.int32)
        out[np.take_along_axis(score, rank, 1) < -1.5] = -1
        return out

    def search(self, queries: np.ndarray, beam: int, placed: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes found for each query, best first, and their similarities (-2: none)."""
        at = np.zeros((len(queries), 1), np.int64)
        for links in reversed(self.layers[1:]):
            at = self._walk(queries, links, at, 4, placed)[0]
        return self._walk(queries, self.layers[0], at, beam, placed)

    def _walk(self, queries, links, start, beam, placed):
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for "none"
        seen[:, -1] = True
        start = np.where((start >= 0) & (start < (placed or len(links))), start, 0)
        start[:, 1:][start[:, 1:] == start[:, :1]] = -1
        ids = np.full((len(queries), beam), -1, np.int64)
        ids[:, : start.shape[1]] = start[:, :beam]
        score = np.where(ids >= 0, np.einsum("qd,qkd->qk", queries, self.vectors[ids]), -2)
        seen[rows, ids] = True
        done = ids < 0
        step = max(4, beam // 16)
        active = np.arange(len(queries))
        while len(active):
            mine, todo = ids[active], np.where(done[active], -3, score[active])
            best = np.argsort(-todo, axis=1)[:, :step]
            open_ = np.take_along_axis(todo, best, 1) > -3
            alive = open_.any(1)
            active, mine, best, open_ = active[alive], mine[alive], best[alive], open_[alive]
            if not len(active):
                break
            done[active[:, None], best] = True
            nodes = np.where(open_, np.take_along_axis(mine, best, 1), -1)
            new = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[active[:, None], new]] = -1
            seen[active[:, None], new] = True
            fresh = np.where(new >= 0, np.einsum("qd,qkd->qk", queries[active], self.vectors[new]), -2)
            all_ids, all_score = np.hstack([mine, new]), np.hstack([score[active], fresh])
            all_done = np.hstack([done[active], new < 0])
            order = np.argsort(-all_score, axis=1)[:, :beam]
            ids[active] = np.take_along_axis(all_ids, order, 1)
            score[active] = np.take_along_axis(all_score, order, 1)
            done[active] = np.take_along_axis(all_done, order, 1)
        order = np.argsort(-score, axis=1)
        return np.take_along_axis(ids, order, 1), np.take_along_axis(score, order, 1)


def linked_pairs(graph: SmallWorld, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) pairs with a cosine of ``least`` or more.

    A query whose beam ends above ``least`` is asked again with a wider one.  Some queries are
    audited by brute force; the beam of all doubles until these audits pass.
    """
    sure = least - 1e-4  # single precision; pairs are verified in double precision later
    sample = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    truth = np.argwhere(queries[sample] @ graph.vectors.T >= sure)
    beam = BEAM
    while True:
        a, b = [], []
        for start in range(0, len(queries), _BATCH):
            ask, width = np.arange(start, min(start + _BATCH, len(queries))), beam
            while len(ask):
                width = min(width, len(graph.vectors))
                found, score = graph.search(queries[ask], width)
                wider = (score[:, -1] >= sure) & (width < len(graph.vectors))
                row, column = np.nonzero((score >= sure) & ~wider[:, None])
                a.append(ask[row])
                b.append(found[row, column])
                ask, width = ask[wider], width * 4
        a, b = np.concatenate(a), np.concatenate(b)
        got = np.isin(sample[truth[:, 0]] * len(graph.vectors) + truth[:, 1], a * len(graph.vectors) + b).sum()
        if got >= RECALL * len(truth) or beam >= len(graph.vectors):
            return a, b
        beam *= 2


def _shard(table: pa.Table) -> pa.Table:
    """One row per shard: its vectors, in an order that the ids' hashes make random, and its graph."""
    table = table.sort_by([("turn", "ascending"), ("id", "ascending")])
    vectors = np.stack(table["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld.build(vectors.astype(np.float32))
    row = {name: table[name][:1] for name in ("label", "shard")}
    row |= {"ids": [table["id"].to_numpy().tobytes()], "copies": [table["copies"].to_numpy().tobytes()]}
    return pa.table(row | {"vectors": [vectors.tobytes()], "layers": [[x.tobytes() for x in graph.layers]]})


def _compare(least: float):
    """Task function: for each pair of shards, links per vector and a vector it is connected to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, other_ids = (np.frombuffer(row[x], np.int64) for x in ("ids", "other_ids"))
                copies, other_copies = (np.frombuffer(row[x], np.int64) for x in ("copies", "other_copies"))
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                others = np.frombuffer(row["other_vectors"]).reshape(len(other_ids), -1)
                sizes = [len(ids)]
                while sizes[-1] > 4 * NEIGHBOURS:
                    sizes.append(sizes[-1] // NEIGHBOURS)
                layers = [np.frombuffer(x, np.int32).reshape(n, -1) for x, n in zip(row["layers"], sizes)]
                b, a = linked_pairs(SmallWorld(vectors.astype(np.float32), layers), others.astype(np.float32), least)
                if row["shard"] == row["other_shard"]:  # each pair once, whichever side found it
                    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1)[a != b], axis=0)
                    a, b = pairs[:, 0], pairs[:, 1]
                exact = np.concatenate(
                    [np.einsum("pd,pd->p", vectors[a[i : i + 65536]], others[b[i : i + 65536]]) for i in range(0, len(a) + 1, 65536)]
                )
                a, b = a[exact >= least], b[exact >= least]
                nodes, at = np.unique(np.concatenate([ids[a], other_ids[b]]), return_inverse=True)
                left, right = at[: len(a)], at[len(a) :]
                links = np.bincount(left, other_copies[b], len(nodes)) + np.bincount(right, copies[a], len(nodes))
                root = np.arange(len(nodes))
                while True:  # smallest node reachable by these links
                    new = root.copy()
                    np.minimum.at(new, left, root[right])
                    np.minimum.at(new, right, root[left])
                    new = new[new]
                    if (new == root).all():
                        break
                    root = new
                columns = [pa.array(x) for x in (nodes, links.astype(np.int64), nodes[root])]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "links", "hub"])

    return run


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Input: ``vec_id``, ``embedding``, ``label``.  Vectors with the same label are linked when their
    cosine, verified in double precision, is ``least`` or more.  Equal vectors are collapsed
    first.  The rest of a label is dealt into shards of about ``shard_vectors``; each gets a
    graph, and each pair of shards is one search, so no task holds more than two shards.

    Vectors without label, null, of length zero, or with null or non-finite components link with
    nothing; neither do vectors of different dimensions.  Rows with a null or repeated id are
    handled as rows, of which a repeated id gives each; an empty table gives none.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label"
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    usable = usable.withColumn("label", F.concat_ws(" ", F.col("label").cast("string"), F.size("embedding").cast("string")))
    same = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    shards = same.groupBy("label").agg(F.ceil(F.count("*") / shard_vectors).alias("shards"))
    dealt = same.join(shards, "label").select(
        "label",
        F.pmod(F.xxhash64("id"), "shards").alias("shard"),
        F.xxhash64("id", F.lit(1)).alias("turn"),
        "id",
        "copies",
        "embedding",
    )
    schema = "label string, shard bigint, ids binary, copies binary, vectors binary, layers array<binary>"
    graphs = dealt.groupBy("label", "shard").applyInArrow(_shard, schema).checkpoint()
    others = graphs.select("label", *(F.col(c).alias(f"other_{c}") for c in ("shard", "ids", "copies", "vectors")))
    pairs = graphs.join(others, "label").where("shard <= other_shard").repartition("label", "shard", "other_shard")
    found = pairs.mapInArrow(_compare(least), "id bigint, links bigint, hub bigint").checkpoint()
    edges = found.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    components = connected_components(found.select("id").distinct(), edges)
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id")
    of = same.join(links, "id", "left").select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    members = usable.join(of, ["label", "embedding"]).select("vec_id", "n_links", "component_id").distinct()
    return (
        rows.select("vec_id")
        .join(members, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
            (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(read_table(spark, root, "embeddings"))
