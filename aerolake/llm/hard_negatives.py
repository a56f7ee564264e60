"""Mine hard negatives: items of other labels that score close to, but below, an anchor's positives.

Every positive of an anchor sets a window of scores for its negatives, and these windows
overlap.  The upper limits of the windows split the scores into disjoint slots, so that each
item falls into one slot of an anchor and only the best few of a slot are ever kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.session import work_dir

POSITIVES = 5  # per anchor
NEGATIVES = 10  # per positive
LOWER, UPPER = 30, 90  # a negative scores between these percentages of its positive
SCALE = 256  # components become whole numbers of 1/SCALE
BLOCK = 8192  # anchors, and items, that meet in one task
CHUNK = 256  # anchors scored at a time


def usable_items(items: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``label`` and whole-number ``v`` of the items that can take part.

    Left out are rows with a null id, label or vector, or a null or non-finite component.  Of
    rows that share an id, the one with the least label and vector counts.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = items.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    whole = F.transform(x, lambda c: F.floor(c * SCALE).cast("double")).alias("v")
    one = F.min(F.struct(F.col("label").cast("string").alias("label"), whole)).alias("item")
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "item.label", "item.v")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros, which add nothing to a product."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _scores(anchors: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles where every partial sum fits, else in Python integers."""
    largest = np.abs(anchors).max(initial=0) * np.abs(items).max(initial=0) * anchors.shape[1]
    if largest < 2**53:
        return (anchors @ items.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    product = whole(anchors) @ whole(items).T
    return np.clip(product, -(2**63), 2**63 - 1).astype(np.int64)


def _candidates(scores: np.ndarray, allowed: np.ndarray, most: int) -> np.ndarray:
    """Of the allowed entries, those of each row that reach its ``most``-th highest score."""
    if scores.shape[1] <= most:
        return allowed
    reached = np.partition(np.where(allowed, scores, -(2**63)), -most, axis=1)[:, -most]
    return allowed & (scores >= reached[:, None])


def _best(scores: np.ndarray, ids: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` first entries of each group: higher scores, then smaller ids."""
    order = np.lexsort((ids, -scores, group))
    group = group[order]
    start = np.searchsorted(group, group)
    return order[np.arange(len(order)) - start < most]


def _grid(anchors: DataFrame, items: DataFrame, select, schema: str) -> DataFrame:
    """Rows that ``select`` picks from every block of anchors against every block of items."""
    blocks = [max(1, -(-table.count() // BLOCK)) for table in (anchors, items)]
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("a", block(blocks[0])).select("*", every(blocks[1]).alias("i"))
    right = items.withColumn("i", block(blocks[1])).select("*", every(blocks[0]).alias("a"))

    def run(anchor: pa.Table, item: pa.Table) -> pa.Table:
        width = max((pc.max(pc.list_value_length(t["v"])).as_py() or 0 for t in (anchor, item)))
        found = [_table(anchor, *[np.empty(0, np.int64)] * 4)]
        if len(anchor) and len(item):
            vectors, ids, labels = _matrix(item["v"], width), item["vec_id"].to_numpy(), item["label"].to_numpy()
            for at in range(0, len(anchor), CHUNK):
                part = anchor.slice(at, CHUNK)
                same = part["label"].to_numpy()[:, None] == labels
                found.append(select(part, _scores(_matrix(part["v"], width), vectors), same, ids))
        return pa.concat_tables(found)

    return left.groupBy("a", "i").cogroup(right.groupBy("a", "i")).applyInArrow(run, schema)


_FOUND = "anchor_id bigint, slot int, vec_id bigint, score bigint"


def _table(anchor: pa.Table, row: np.ndarray, slot: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.Table:
    return pa.table({
        "anchor_id": anchor["vec_id"].to_numpy()[row], "slot": pa.array(slot, pa.int32()), "vec_id": ids, "score": scores,
    })


def _positives(anchor: pa.Table, scores: np.ndarray, same: np.ndarray, ids: np.ndarray) -> pa.Table:
    others = same & (anchor["vec_id"].to_numpy()[:, None] != ids)
    row, item = np.nonzero(_candidates(scores, others, POSITIVES))
    best = _best(scores[row, item], ids[item], row, POSITIVES)
    row, item = row[best], item[best]
    return _table(anchor, row, np.zeros(len(row)), ids[item], scores[row, item])


def _slot_entries(anchor: pa.Table, scores: np.ndarray, same: np.ndarray, ids: np.ndarray) -> pa.Table:
    """The first entries of each slot.  ``limits`` fall; slot ``n`` lies at or under limit ``n`` and over the next."""
    limits = anchor["limits"].to_pylist()
    slot = np.full(scores.shape, -1)
    for n in range(POSITIVES):
        limit = np.array([x[n] if n < len(x) else -(2**63) for x in limits])
        slot += (scores <= limit[:, None]) & np.array([n < len(x) for x in limits])[:, None]
    slot[same | (scores < anchor["least"].to_numpy()[:, None])] = -1
    row, item = np.nonzero(np.logical_or.reduce([_candidates(scores, slot == n, NEGATIVES) for n in range(POSITIVES)]))
    best = _best(scores[row, item], ids[item], row * POSITIVES + slot[row, item], NEGATIVES)
    row, item = row[best], item[best]
    return _table(anchor, row, slot[row, item], ids[item], scores[row, item])


def _first(found: DataFrame, most: int, rank: str = "rank") -> DataFrame:
    """The first entries of each anchor's slot; cut down before and after they are shuffled."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= most)


_NEGATIVE = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
)


def _merge_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers of all windows of an anchor, from the lowest slot upwards.

    A window takes everything under its upper limit, so the entries for one limit are the best
    of its own slot and of those for the limit below.
    """
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            slots: dict[int, list] = {}
            for entry in row["entries"] or []:
                slots.setdefault(entry["slot"], []).append((-entry["score"], entry["vec_id"]))
            best: list = []
            for n in range(len(row["positives"]) - 1, -1, -1):
                best = sorted(best + slots.get(n, []))[:NEGATIVES]
                positive = row["positives"][n]
                inside = [e for e in best if -e[0] * 100 >= LOWER * positive["score"]]
                out += [
                    (row["anchor_id"], positive["vec_id"], rank, vec_id, positive["score"], -score)
                    for rank, (score, vec_id) in enumerate(inside, 1)
                ]
        names = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        columns = list(zip(*out)) or [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def hard_negatives(spark: SparkSession, items: DataFrame, is_anchor: Column, vector: str = "embedding") -> DataFrame:
    """Negatives of every anchor's positives, best first.

    ``items`` have ``vec_id``, ``label`` and a vector; ``is_anchor`` tells the anchors by their
    ``vec_id``.  Positives are the anchor's first ``POSITIVES`` other items of its label.  Each
    gets the first ``NEGATIVES`` items of other labels that score from ``LOWER`` to ``UPPER``
    percent of its own score.  Higher scores come first, equal ones by id.  See
    :func:`usable_items` for rows that cannot take part; an anchor without positives gives no
    rows, nor does a positive whose window is empty.  Other columns are not read.
    """
    path = work_dir(spark, f"items-{uuid.uuid4().hex}")
    usable_items(items, vector).write.parquet(path)
    items, anchors = spark.read.parquet(path), spark.read.parquet(path).where(is_anchor)

    entry = F.struct("rank", "vec_id", "score")
    positives = (
        _first(_grid(anchors, items, _positives, _FOUND), POSITIVES)
        .groupBy("anchor_id")
        .agg(F.array_sort(F.collect_list(entry)).alias("positives"))
    )
    path = work_dir(spark, f"positives-{uuid.uuid4().hex}")
    positives.write.parquet(path)
    positives = spark.read.parquet(path)

    percent = lambda score, share: F.floor(score.cast("decimal(20,0)") * share / 100).cast("long")
    limits = F.transform("positives", lambda p: percent(p["score"], UPPER)).alias("limits")
    least = percent(F.element_at("positives", -1)["score"], LOWER).alias("least")
    windows = anchors.join(positives.select(F.col("anchor_id").alias("vec_id"), limits, least), "vec_id")
    entries = (
        _first(_grid(windows, items, _slot_entries, _FOUND), NEGATIVES)
        .groupBy("anchor_id")
        .agg(F.collect_list(F.struct("slot", "vec_id", "score")).alias("entries"))
    )
    return positives.join(entries, "anchor_id").mapInArrow(_merge_slots, _NEGATIVE)
