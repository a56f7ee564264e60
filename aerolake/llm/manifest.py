"""Merkle manifest of a document table: one root for all documents, and a proof for each.

Documents of a language are the leaves of a tree in which eight nodes have one parent; the
languages' roots are the leaves of one more such tree.  A tree is stored in blocks of up to
8**4 leaves, whose roots are the leaves of the blocks above.  Within a block, nodes lie in van
Emde Boas order: the tree is cut at half its height, and each part is stored in one piece, cut
again in the same way.  A path from leaf to root then touches few pieces, however large the
pages are in which the storage reads.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.session import work_dir

FAN = 8  # nodes under one parent
HEIGHT = 4  # levels of parents in a block
BLOCK = FAN**HEIGHT
DIGEST = 32  # bytes


# ---------------------------------------------------------------- one block


def tree_size(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of a level lie in a stored tree of ``levels`` levels; the root has depth 0."""
    if levels == 1:
        return np.zeros(len(index), np.int64)
    top = levels // 2
    if depth < top:
        return address(top, depth, index)
    below = FAN ** (depth - top)  # nodes of this level in each lower part
    part = index // below
    return tree_size(top) + part * tree_size(levels - top) + address(levels - top, depth - top, index % below)


def height_for(leaves: int) -> int:
    """Levels of parents over ``leaves`` leaves; a lone leaf needs none."""
    height = 0
    while FAN**height < leaves:
        height += 1
    return height


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def store_tree(leaves: np.ndarray, height: int) -> np.ndarray:
    """Nodes over ``leaves`` (rows of 32 bytes) in van Emde Boas order; places without a node hold zeros."""
    nodes = np.zeros((tree_size(height + 1), DIGEST), np.uint8)
    level = leaves
    nodes[address(height + 1, height, np.arange(len(level)))] = level
    for depth in range(height - 1, -1, -1):
        text, run = level.tobytes().hex(), FAN * DIGEST * 2
        parents = [hashlib.sha256(text[at : at + run].encode()).digest() for at in range(0, len(text), run)]
        level = np.frombuffer(b"".join(parents), np.uint8).reshape(-1, DIGEST)
        nodes[address(height + 1, depth, np.arange(len(level)))] = level
    return nodes


def siblings(nodes: np.ndarray, height: int, leaves: int) -> list[tuple[list[str], list[str]]]:
    """Per leaf, level by level upwards: its run's digests to the left, and those to the right, as hex text."""
    out = [([], []) for _ in range(leaves)]
    count, width = leaves, DIGEST * 2
    for depth in range(height, 0, -1):
        text = nodes[address(height + 1, depth, np.arange(count))].tobytes().hex()
        span = FAN ** (height - depth)  # leaves under one node of this level
        for leaf, (left, right) in enumerate(out):
            at = leaf // span
            run = at // FAN * FAN
            left.append(text[run * width : at * width])
            right.append(text[(at + 1) * width : (run + FAN) * width])
        count = -(-count // FAN)
    return out


def fold(leaf: str, left: list[str], right: list[str]) -> str:
    """The root that a leaf leads to with its siblings."""
    for before, after in zip(left, right):
        leaf = _sha256(before + leaf + after)
    return leaf


# ---------------------------------------------------------------- whole trees


def leaf_digest(text: str = "text") -> Column:
    """Digest of a document: each field as its UTF-8 length, a colon and its value, ``-`` for null."""

    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*[field(c) for c in ("doc_id", "source", "lang", "n_chars", text)]), 256))


def _number(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` by ``order``, and the tree's number of ``leaves``.

    Rows are sorted over all tasks and written once, so that their places are fixed.  Only
    counts per task are then added up.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("task", F.shiftright("row", 33))
    counts = stored.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(
        "tree", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("leaves"),
    )
    placed = stored.join(shifts, ["tree", "task"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift")


_BLOCK = "tree string, block bigint, leaves bigint, nodes binary, root binary, ids array<bigint>, received binary"


def _build_block(rows: pa.Table) -> pa.Table:
    """One stored block of a tree, with the ids of its documents and the digests of what was received."""
    rows = rows.sort_by("place")
    joined = lambda name: b"".join(rows[name].to_pylist()) if name in rows.column_names else None
    leaves = rows["leaves"][0].as_py()
    digests = np.frombuffer(joined("digest"), np.uint8).reshape(-1, DIGEST)
    nodes = store_tree(digests, min(HEIGHT, height_for(leaves)))
    ids = rows["doc_id"].to_pylist() if "doc_id" in rows.column_names else None
    return pa.table({
        "tree": rows["tree"][:1], "block": pa.array([rows["place"][0].as_py() // BLOCK]), "leaves": rows["leaves"][:1],
        "nodes": pa.array([nodes.tobytes()]), "root": pa.array([nodes[0].tobytes()]),
        "ids": pa.array([ids], pa.list_(pa.int64())), "received": pa.array([joined("received")], pa.binary()),
    })


def _store_blocks(leaves: DataFrame, path: str) -> DataFrame:
    """Write the trees over ``leaves`` as blocks to ``path``, level by level; return the trees' roots.

    Level 0 holds the leaves; each further one has the roots of the blocks below as its leaves.
    """
    spark, level = leaves.sparkSession, 0
    while True:
        by_block = leaves.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
        by_block.applyInArrow(_build_block, _BLOCK).write.parquet(f"{path}/level={level}")
        split = spark.read.parquet(f"{path}/level={level}").where(F.col("leaves") > BLOCK)
        if split.isEmpty():
            break
        above = F.ceil(F.col("leaves") / BLOCK).alias("leaves")
        leaves, level = split.select("tree", F.col("block").alias("place"), above, F.col("root").alias("digest")), level + 1
    tops = spark.read.parquet(path).where(F.col("leaves") <= BLOCK)
    return tops.select("tree", "level", F.col("root").alias("digest"))


def build_manifest(docs: DataFrame, folder: str, received: str = "text") -> None:
    """Store the trees over ``docs`` in ``folder``.

    Leaves cover ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; other columns are not
    read.  A language's documents are ordered by id, null first, then by digest, so that repeated
    rows and ids are leaves of their own.  Documents without a language form the first tree.
    The column ``received`` holds the texts as a receiver got them, for :func:`audit` to check.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest().alias("digest"), leaf_digest(received).alias("received"),
    )
    # Stored before sorting, as finding the sort ranges would digest every text once more.
    leaves.write.parquet(f"{folder}/leaves")
    leaves = docs.sparkSession.read.parquet(f"{folder}/leaves")
    languages = _store_blocks(_number(leaves, ["doc_id", "digest"], f"{folder}/sorted_leaves"), f"{folder}/documents")
    named = languages.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "level", "digest")
    _number(named, ["language"], f"{folder}/sorted_languages").write.parquet(f"{folder}/subroots")
    _store_blocks(docs.sparkSession.read.parquet(f"{folder}/subroots").drop("level"), f"{folder}/languages")


# ---------------------------------------------------------------- proofs

_PATHS = "tree string, block bigint, subroot string, left array<string>, right array<string>"
_AUDIT = (
    "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
)


def _block_siblings(row: dict) -> tuple[np.ndarray, list[tuple[list[str], list[str]]]]:
    """A stored block's leaves, and the siblings of each within the block."""
    nodes = np.frombuffer(row["nodes"], np.uint8).reshape(-1, DIGEST)
    height = min(HEIGHT, height_for(row["leaves"]))
    count = min(BLOCK, row["leaves"] - row["block"] * BLOCK)
    return nodes[address(height + 1, height, np.arange(count))], siblings(nodes, height, count)


def _paths_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths to the root of what lies under each leaf of the blocks, from the blocks' own paths."""
    for batch in batches:
        for at in range(batch.num_rows):
            (row,) = batch.slice(at, 1).to_pylist()
            _, found = _block_siblings(row)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["tree"]] * len(found)), pa.array(row["block"] * BLOCK + np.arange(len(found))),
                    pa.array([row["subroot"]] * len(found), pa.string()),
                    pa.array([left + row["left"] for left, _ in found], pa.list_(pa.string())),
                    pa.array([right + row["right"] for _, right in found], pa.list_(pa.string())),
                ],
                ["tree", "block", "subroot", "left", "right"],
            )


def _leaf_paths(spark: SparkSession, path: str, tops: DataFrame, least: int) -> DataFrame:
    """Paths for the blocks of level ``least`` - 1, or for the leaves with ``least`` 0.

    ``tops`` are the paths of the trees' roots, with the ``level`` of the block that each root lies in.
    """
    blocks = spark.read.parquet(path)
    columns = ["tree", "block", "subroot", "left", "right"]
    above = None
    for level in range(blocks.agg(F.max("level")).first()[0] or 0, least - 1, -1):
        known = tops.where(F.col("level") == level).select(columns)
        known = known if above is None else known.unionByName(above)
        above = blocks.where(F.col("level") == level).join(known, ["tree", "block"]).mapInArrow(_paths_below, _PATHS)
    known = tops.where(F.col("level") == least - 1).select(columns)
    return known if above is None else known.unionByName(above)


def audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document as received against the root of the manifest in ``folder``.

    ``leaf`` to ``proof_sha256`` describe the document in the manifest, the last being the digest
    of all its siblings up to the root.  ``folded_root`` is where the received text leads with
    those siblings, and ``verified`` tells whether that is the root.
    """
    languages = spark.read.parquet(f"{folder}/languages")
    found = languages.where(F.col("leaves") <= BLOCK).select(F.hex("root")).first()
    root = found[0].lower() if found else None
    none = F.array().cast("array<string>")
    top = languages.where(F.col("leaves") <= BLOCK).select(
        "tree", "block", F.lit("").alias("subroot"), none.alias("left"), none.alias("right"), "level"
    )
    places = _leaf_paths(spark, f"{folder}/languages", top, 0).drop("tree", "subroot").withColumnRenamed("block", "place")
    subroots = spark.read.parquet(f"{folder}/subroots").join(places, "place").select(
        F.col("language").alias("tree"), F.lit(0).cast("long").alias("block"), F.lower(F.hex("digest")).alias("subroot"),
        "left", "right", "level",
    )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                leaves, found = _block_siblings(row)
                texts, received, width = leaves.tobytes().hex(), row["received"].hex(), 2 * DIGEST
                out = []
                for n, (left, right) in enumerate(found):
                    left, right = left + row["left"], right + row["right"]
                    proof = _sha256("".join([text for pair in zip(left, right) for text in pair]))
                    folded = fold(received[n * width : (n + 1) * width], left, right)
                    out.append((texts[n * width : (n + 1) * width], row["subroot"], root, proof, folded, folded == root))
                columns = [pa.array(row["ids"], pa.int64()), *map(pa.array, zip(*out))]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _AUDIT.split(", ")])

    blocks = spark.read.parquet(f"{folder}/documents").where("level = 0")
    return blocks.join(_leaf_paths(spark, f"{folder}/documents", subroots, 1), ["tree", "block"]).mapInArrow(check, _AUDIT)


def audit_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """Build a manifest of ``docs`` in the shared work folder and check the texts in ``received`` against it."""
    spark = docs.sparkSession
    folder = work_dir(spark, f"manifest-{uuid.uuid4().hex}")
    build_manifest(docs, folder, received)
    return audit(spark, folder)
