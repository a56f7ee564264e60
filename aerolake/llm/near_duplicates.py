"""Exact near-duplicate groups of documents by the Jaccard similarity of their word shingles.

The shingles have one global order, which is cut into fragments.  A fragment sees only its
part of every document's set, so documents of any length are compared in bounded pieces:
overlaps are counted per fragment and summed per document or pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.words import mix, shingle_sets, slices, split_words
from aerolake.operators.graph import connected_components
from aerolake.session import checkpoint_dir
from aerolake.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75  # least similarity of linked documents
FRAGMENT_BYTES = 96 << 20  # text whose shingles one fragment of the first pass takes
CODED_KEYS = 1 << 20  # shingles that are coded at a time
PAIR_FRAGMENTS = 4
SKETCH_BITS = 512
PACKED = np.dtype([("doc_id", "<i8"), ("n", "<u4"), ("shared", "<u4"), ("mark", "<u8")])
HUBS = 8  # sets of each list that all others are compared with at first


def _fragments(size: int, count: int):
    """Task function: (fragment, ids, set sizes, keys) of each slice of (doc_id, text) rows.

    Fragments are ranges of the hash order; within one, 32 further bits stand for a shingle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = count.bit_length() - 1
        for batch in slices(batches, "text"):
            shingles, n = shingle_sets(split_words(batch["text"]), size)
            ids = batch["doc_id"].to_numpy()
            fragment = (shingles >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(shingles), np.int64)
            keys = (shingles >> np.uint64(32 - bits)).astype(np.uint32)
            owner = np.repeat(np.arange(len(n)), n)
            order = np.argsort(fragment, kind="stable")
            ends = np.searchsorted(fragment[order], np.arange(count + 1))
            rows = []
            for f in range(count):
                own = order[ends[f] : ends[f + 1]]
                sizes = np.bincount(owner[own], minlength=len(n))
                held = np.flatnonzero(sizes)
                rows.append((f, ids[held].tobytes(), sizes[held].astype(np.int32).tobytes(), keys[own].tobytes()))
            types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
            columns = [pa.array(v, t) for v, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, names=["fragment", "ids", "sizes", "keys"])

    return run


def _shared(table: pa.Table) -> pa.Table:
    """Of one fragment: each document's shingles, how many of them another one has too, and an
    exclusive-or sum over hashes of them, which over all fragments identifies the set.

    Documents are packed into one row for each of ``table``'s parts.
    """
    join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    ids, sizes, keys = join("ids", np.int64), join("sizes", np.int32), join("keys", np.uint32)
    # A fragment holds many millions of keys, so wide arrays over all of them are kept few.
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    del ranked
    shared = np.zeros(len(keys), np.uint8)
    shared[order[1:][same]] = 1
    shared[order[:-1][same]] = 1
    del order, same
    ends = np.cumsum(sizes, dtype=np.int64)
    starts = ends - sizes
    marks = np.zeros(len(ids), np.uint64)
    cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(CODED_KEYS, len(keys), CODED_KEYS)), len(ids)])
    salt = np.uint64(table["fragment"][0].as_py() + 1) << np.uint64(32)
    for first, last in zip(cuts[:-1], cuts[1:]):
        code = mix(keys[starts[first] : ends[last - 1]].astype(np.uint64) + salt)
        marks[first:last] = np.bitwise_xor.reduceat(code, starts[first:last] - starts[first])
    rows = np.zeros(len(ids), PACKED)
    for name, values in zip(PACKED.names, (ids, sizes, np.add.reduceat(shared, starts, dtype=np.int64), marks)):
        rows[name] = values
    parts = table["parts"][0].as_py()
    part = (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    return pa.table({"part": np.arange(parts), "rows": [rows[part == i].tobytes() for i in range(parts)]})


def _totals(table: pa.Table) -> pa.Table:
    """Sums over all fragments for the documents of one part."""
    rows = np.frombuffer(b"".join(table["rows"].to_pylist()), PACKED)
    rows = rows[np.argsort(rows["doc_id"], kind="stable")]
    first = np.flatnonzero(np.r_[True, rows["doc_id"][1:] != rows["doc_id"][:-1]][: len(rows)])
    if not len(rows):
        return pa.table({name: pa.array([], pa.int64()) for name in PACKED.names})
    n, shared = (np.add.reduceat(rows[name].astype(np.int64), first) for name in ("n", "shared"))
    mark = np.bitwise_xor.reduceat(rows["mark"], first).view(np.int64)
    return pa.table({"doc_id": rows["doc_id"][first], "n": n, "shared": shared, "mark": mark})


def _sets(size: int):
    """Task function: (id, n, sketch, pieces) of (doc_id, text) rows.

    Pieces are the set's shingles, cut into ``PAIR_FRAGMENTS`` by hash.  A sketch has
    ``SKETCH_BITS`` bits, each telling whether an odd number of the shingles falls on it.  Two
    sets differ in at least as many shingles as their sketches in bits, which rules most
    unlinked pairs out without reading the sets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, n = shingle_sets(split_words(batch["text"]), size)
            owner = np.repeat(np.arange(len(n)), n)
            place = owner * SKETCH_BITS + (shingles >> np.uint64(8)).astype(np.int64) % SKETCH_BITS
            odd = np.packbits(np.bincount(place, minlength=len(n) * SKETCH_BITS).astype(np.uint8) & 1).view(np.int64)
            sketches = pa.FixedSizeListArray.from_arrays(pa.array(odd), SKETCH_BITS // 64).cast(pa.list_(pa.int64()))
            # The top bits give the piece, and sorted shingles are in that order already.
            piece = owner * PAIR_FRAGMENTS + (shingles >> np.uint64(62)).astype(np.int64)
            ends = np.searchsorted(piece, np.arange(len(n) * PAIR_FRAGMENTS + 1)).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles.view(np.int64)))
            outer = pa.array(np.arange(len(n) + 1, dtype=np.int32) * PAIR_FRAGMENTS)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n.astype(np.int64)), sketches, pa.ListArray.from_arrays(outer, pieces)],
                names=["id", "n", "sketch", "pieces"],
            )

    return run


def _least_overlap(n: str = "n"):
    """Shingles that a set of ``n`` must share with any set it is linked to."""
    return F.ceil(F.col(n) * PERCENT / 100)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their sets of distinct ``shingle_words``-word runs have a
    Jaccard similarity of 0.75 or more; a component is what links reach, named by its least
    id.  The result is exact:

    1. Per fragment, shingles that occur in one document only are found and overlaps summed.
       A document that shares fewer than 75% of its shingles with others can have no link.
    2. Of the others, equal sets become one.  Each set posts its rarest shared shingles, as
       many as any linked pair must have in common at least once.
    3. Sets that meet in a posting list are compared: all with the list's first few sets, then
       those outside its largest component with all, so every pair was compared or is
       connected already.  A large group of near copies is never expanded into its pairs.

    Null and empty texts have no shingles and no links.  Rows without an id are left out,
    a repeated id has a row each time but counts as one document with the least of its texts,
    and an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").where("doc_id is not null")
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        rows, docs = docs, docs.groupBy("doc_id").agg(F.min("text").alias("text"))
    else:
        rows = docs
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = 1 << max(0, int(total // FRAGMENT_BYTES)).bit_length()
    counted = (
        docs.mapInArrow(_fragments(shingle_words, fragments), "fragment int, ids binary, sizes binary, keys binary")
        .withColumn("parts", F.lit(fragments))
        .groupBy("fragment")
        .applyInArrow(_shared, "part bigint, rows binary")
        .groupBy("part")
        .applyInArrow(_totals, "doc_id bigint, n bigint, shared bigint, mark bigint")
        .checkpoint()
    )
    mark = ["n", "mark"]
    linkable = counted.where(F.col("shared") >= _least_overlap()).select("doc_id", *mark)
    sets_of = linkable.join(linkable.groupBy(*mark).agg(F.min("doc_id").alias("set_id")), mark).select("doc_id", "set_id")
    sets_of = sets_of.checkpoint()
    sets = docs.join(sets_of.where("doc_id = set_id").select("doc_id"), "doc_id")
    # Kept by id, so that each comparison moves only its pairs.
    sets = sets.mapInArrow(_sets(shingle_words), "id bigint, n bigint, sketch array<bigint>, pieces array<array<bigint>>")
    sets = sets.checkpoint().repartition("id").persist(StorageLevel.MEMORY_AND_DISK)
    groups = _components(sets)
    sets.unpersist()
    component = sets_of.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "doc_id", F.coalesce("component", "set_id").alias("component")
    )
    return (
        rows.select("doc_id")
        .join(counted.select("doc_id", "n"), "doc_id", "left")
        .join(component, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("n", F.lit(0)).alias("n_shingles"),
            F.coalesce("component", "doc_id").alias("component_id"),
        )
    )


def _postings(sets: DataFrame) -> DataFrame:
    """``shingle``, ``id``, ``n`` and the set's ``rank`` in the list of that shingle.

    In an order by frequency, then hash, two linked sets share one of the first
    n - least overlap + 1 shingles of each.  Shingles of one set alone come before all others
    in that order and are left out; the rest starts that much earlier.
    """
    entries = sets.select("id", "n", F.explode(F.flatten("pieces")).alias("shingle"))
    shared = entries.withColumn("frequency", F.count("*").over(Window.partitionBy("shingle"))).where("frequency > 1")
    own = Window.partitionBy("id")
    first = (
        shared.withColumn("left", F.count("*").over(own))
        .where(F.col("left") >= _least_overlap())
        .withColumn("place", F.row_number().over(own.orderBy("frequency", "shingle")))
        .where(F.col("place") <= F.col("left") - _least_overlap() + 1)
    )
    rank = F.row_number().over(Window.partitionBy("shingle").orderBy("id")) - 1
    return first.select("shingle", "id", "n", rank.alias("rank"))


def _components(sets: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every set that has a link.

    Between the comparisons, ``component`` is only some id that links are known to lead to.
    Equal ones tell that two sets need no comparison; the true components come last, once.
    """
    postings = _postings(sets).checkpoint()
    groups = sets.join(postings.select("id").distinct(), "id").select("id", F.col("id").alias("component"), "sketch")
    groups, links = groups.checkpoint(), []
    for first, last in ((0, 0), (1, HUBS)):
        hubs = postings.where(F.col("rank").between(first, last))
        links.append(_links(hubs, postings, groups, sets).checkpoint())
        groups = _follow(groups, links[-1])
    # Two sets of a list that are still apart are not both in its largest component.  So the
    # others, compared with the whole list, cover every pair that is left.
    placed = postings.join(groups.select("id", "component"), "id")
    largest = placed.groupBy("shingle", "component").count().groupBy("shingle")
    largest = largest.agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    turn = F.row_number().over(Window.partitionBy("shingle").orderBy("id"))
    others = placed.join(largest, "shingle").where("component != largest")
    others = others.select("shingle", "id", "n", turn.alias("rank")).checkpoint()
    most = others.agg(F.max("rank")).first()[0] or 0
    first, last = 1, HUBS**3
    while first <= most:
        hubs = others.where(F.col("rank").between(first, last))
        links.append(_links(hubs, postings, groups, sets).checkpoint())
        first, last = last + 1, last * HUBS
        if first <= most:
            groups = _follow(groups, links[-1])
    edges = reduce(DataFrame.unionByName, links)
    return connected_components(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct(), edges)


def _links(hubs: DataFrame, postings: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Linked pairs ``a``, ``b`` of a hub and a set of the same list in another component."""
    both = F.col("a.n") + F.col("b.n")
    differ = sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_BITS // 64))
    # Few rows make many pairs here, so small inputs must not be joined into few tasks.
    tasks = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b = (side.join(groups, "id").repartition(tasks, "shingle") for side in (hubs, postings))
    pairs = (
        a.alias("a")
        .join(b.alias("b"), F.col("a.shingle") == F.col("b.shingle"))
        .where("a.component != b.component")
        .where(F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * PERCENT)
        .where(differ * (100 + PERCENT) <= both * (100 - PERCENT))
        .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"), both.alias("both"))
        .distinct()
    )
    common = sum(F.size(F.array_intersect(F.col("x.pieces")[i], F.col("y.pieces")[i])) for i in range(PAIR_FRAGMENTS))
    return (
        pairs.join(sets.alias("x"), F.col("a") == F.col("x.id"))
        .select("a", "b", "both", "x.pieces")
        .alias("x")
        .join(sets.alias("y"), F.col("b") == F.col("y.id"))
        .select("a", "b", "both", common.alias("common"))
        .where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * PERCENT)
        .select("a", "b")
    )


def _follow(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` with each set's component moved to the least one among the sets it is linked
    to, and from there on to that one's own."""
    if links.isEmpty():
        return groups
    ends = links.selectExpr("inline(array(struct(a as id, b as other), struct(b as id, a as other)))")
    offers = ends.join(groups.select(F.col("id").alias("other"), "component"), "other")
    offers = offers.groupBy("id").agg(F.min("component").alias("offer"))
    moved = groups.join(offers, "id", "left").select("id", F.least("component", "offer").alias("component"), "sketch")
    onward = moved.select(F.col("id").alias("component"), F.col("component").alias("next"))
    return moved.join(onward, "component").select("id", F.least("component", "next").alias("component"), "sketch").checkpoint()


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group and set size of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
