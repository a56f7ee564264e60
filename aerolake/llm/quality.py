"""Score the quality of documents with a factorisation machine over words, structure and metadata."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.toxicity import held_out
from aerolake.llm.words import LETTERS_DIGITS, slices, split_words, text_bytes
from aerolake.sources.tables import read_table

SAMPLE_ROWS = 8_000  # labelled documents to learn from, at most
BUCKETS = 1 << 14  # that words are hashed into
FACTORS = 8
EPOCHS = 12
BATCH = 256
THRESHOLD = 0.7

_byte = np.arange(256)
_upper = (_byte >= 0x41) & (_byte <= 0x5A)
_digit = (_byte >= 0x30) & (_byte <= 0x39)
_symbol = (_byte > 0x20) & (_byte < 0x7F) & ~LETTERS_DIGITS
_break = _byte == 0x0A
STATISTICS = 9


@dataclass(frozen=True)
class Features:
    """Texts as sparse and dense inputs: distinct word buckets of text ``i`` are
    ``buckets[first[i]:first[i + 1]]``, and ``statistics[i]`` describes its structure."""

    buckets: np.ndarray
    first: np.ndarray
    statistics: np.ndarray


def read_features(column: pa.Array, n_chars: pa.Array) -> Features:
    """Features of whole texts.  The only metadata is the stated number of characters."""
    data, bounds = text_bytes(column)
    words = split_words(column, LETTERS_DIGITS)
    texts = len(bounds) - 1
    keys = np.unique(words.text_of_word() * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64))
    first = np.searchsorted(keys, np.arange(texts + 1) * BUCKETS)
    size = np.maximum(np.diff(bounds), 1)

    def share(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(kind[data]), bounds)) / size

    stated = n_chars.cast(pa.float64())
    chars = np.maximum(np.nan_to_num(stated.fill_null(0).to_numpy(zero_copy_only=False)), 0)
    counts = np.maximum(words.counts, 1)
    statistics = np.stack(
        [
            np.log1p(np.diff(bounds)), share(_upper), share(_digit), share(_symbol), share(_break), size / counts,
            np.diff(first) / counts, np.log1p(chars), stated.is_null().to_numpy(zero_copy_only=False),
        ],
        1,
    )
    return Features((keys % BUCKETS).astype(np.uint16), first, statistics)


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's buckets."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        out[filled] = np.add.reduceat(values, first[filled])
    return out


@dataclass
class FactorisationMachine:
    """Bias, a weight for each input, and a pairwise interaction for every two of them.

    The interaction of two inputs is the inner product of their factors.  The sum over all pairs
    is half the square of the summed factors less their squares, so a text costs time in
    proportion to its words.
    """

    bias: float
    weights: np.ndarray  # of the buckets, then of the statistics
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def inputs(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Value of each text's buckets, and its standardised statistics."""
        dense = np.clip((features.statistics - self.centre) / self.scale, -4, 4)
        return 1 / np.sqrt(np.maximum(np.diff(features.first), 1)), dense

    def logits(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds per text, and its summed factors."""
        x, dense = self.inputs(features)
        v, dense_v = self.factors[features.buckets], self.factors[BUCKETS:]
        linear = self.bias + _per_text(self.weights[features.buckets], features.first) * x + dense @ self.weights[BUCKETS:]
        sums = _per_text(v, features.first) * x[:, None] + dense @ dense_v
        squares = _per_text((v**2).sum(1), features.first) * x**2 + dense**2 @ (dense_v**2).sum(1)
        return linear + ((sums**2).sum(1) - squares) / 2, sums

    def scores(self, features: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features)[0], -30, 30)))


def _batch(features: Features, rows: np.ndarray) -> Features:
    sizes = np.diff(features.first)[rows]
    first = np.r_[0, np.cumsum(sizes)]
    at = np.repeat(features.first[rows] - first[:-1], sizes) + np.arange(first[-1])
    return Features(features.buckets[at], first, features.statistics[rows])


def fit(features: Features, good: np.ndarray, seed: int = 1) -> FactorisationMachine:
    """Stochastic gradient descent on the log loss, with step sizes by AdaGrad and a small ridge.

    Without examples of both classes every score is the share of good ones.
    """
    rng = np.random.default_rng(seed)
    inputs = BUCKETS + STATISTICS
    share = float(np.clip(good.mean() if len(good) else 0.5, 1e-6, 1 - 1e-6))
    model = FactorisationMachine(
        np.log(share / (1 - share)), np.zeros(inputs), np.zeros((inputs, FACTORS)), np.zeros(STATISTICS), np.ones(STATISTICS)
    )
    if not 0 < good.sum() < len(good):
        return model
    model.centre, model.scale = features.statistics.mean(0), features.statistics.std(0) + 1e-6
    model.factors = rng.normal(0, 0.05, (inputs, FACTORS))
    seen = np.full((inputs, FACTORS + 1), 1e-2)
    for _ in range(EPOCHS):
        order = rng.permutation(len(good))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            part = _batch(features, rows)
            z, sums = model.logits(part)
            slope = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - good[rows]) / len(rows)
            x, dense = model.inputs(part)
            text = np.repeat(np.arange(len(rows)), np.diff(part.first))
            share_of = (slope * x)[text]
            v = model.factors[part.buckets]
            by_input = np.c_[share_of, share_of[:, None] * (sums[text] - v * x[text][:, None])]
            step = np.empty_like(seen)
            for f in range(FACTORS + 1):
                step[:BUCKETS, f] = np.bincount(part.buckets, by_input[:, f], BUCKETS)
            step[BUCKETS:, 0] = slope @ dense
            step[BUCKETS:, 1:] = dense.T @ (slope[:, None] * sums) - model.factors[BUCKETS:] * (slope @ dense**2)[:, None]
            step += 1e-5 * np.c_[model.weights, model.factors]
            seen += step**2
            step *= 0.1 / np.sqrt(seen)
            model.weights -= step[:, 0]
            model.factors -= step[:, 1:]
            model.bias -= 0.1 * slope.sum()
    return model


def _inputs(docs: DataFrame) -> list:
    n_chars = F.col("n_chars").try_cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    return [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), n_chars.alias("n_chars")]


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Learn from ``docs`` (``doc_id``, ``text``, ``n_chars``) with ``labels`` (``doc_id``, ``quality``).

    At most ``sample_rows`` labelled documents are used, chosen by a hash of their id, so the
    work is bounded and repeatable.  Features are read on the executors; the driver gets up to
    ``BUCKETS`` two-byte numbers for each of them.  Rows with a null id or label are left out.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality") == 1).alias("good"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("good").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            f = read_features(batch["text"], batch["n_chars"])
            packed = [f.buckets[a:b].tobytes() for a, b in zip(f.first, f.first[1:])]
            columns = [batch["doc_id"], pa.array(packed, pa.binary()), pa.array(list(f.statistics)), batch["good"]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "buckets", "statistics", "good"])

    rows = docs.select(*_inputs(docs)).join(F.broadcast(chosen), "doc_id")
    schema = "doc_id bigint, buckets binary, statistics array<double>, good boolean"
    table = rows.mapInArrow(read, schema).toArrow().sort_by("doc_id")
    packed = table["buckets"].to_pylist()
    first = np.r_[0, np.cumsum([len(b) // 2 for b in packed], dtype=np.int64)]
    statistics = np.array(table["statistics"].to_pylist(), float).reshape(-1, STATISTICS)
    features = Features(np.frombuffer(b"".join(packed), np.uint16), first, statistics)
    return fit(features, table["good"].to_numpy().astype(float))


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and quality ``score`` (0 to 1) of every row of ``docs``, from its whole text.

    Null texts score like empty ones, null ids are kept, repeated rows each get their row, and
    an empty table gives none.  Apart from ``n_chars``, which may be missing, no other column
    is read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = model.scores(read_features(batch["text"], batch["n_chars"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select(*_inputs(docs)).mapInArrow(run, "doc_id bigint, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and decision for every document, learnt from the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels").where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
