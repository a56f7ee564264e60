"""Tell toxic from ordinary documents by how well two zstandard dictionaries compress them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.words import LETTERS_DIGITS, mix, slices, split_words
from aerolake.sources.tables import read_table

SAMPLE_ROWS = 20_000  # labelled documents to learn from, at most
COMMON_WORDS = 500  # the most frequent words, which both dictionaries hold
TYPICAL_WORDS = 1_000  # and those typical of one class
LEAST_DOCUMENTS = 3  # of one class that must hold a word before it enters a dictionary,
LEAST_SHARE = 0.025  # and that share of them
WINDOW_WORDS = 32
THRESHOLD = 0.3

# Each word is compressed as 16 bytes made from its hash: a word that a dictionary knows then
# shrinks to a back-reference, and any other word costs the same under both dictionaries.
_CODE = 16
_NOISE = 6  # bytes by which two dictionaries may differ over words that neither or both know


def _codes(hashes: np.ndarray) -> bytes:
    return np.stack([hashes, mix(hashes)], 1).astype("<u8").tobytes()


@dataclass(frozen=True)
class CompressionModel:
    toxic: bytes  # dictionary contents
    ordinary: bytes
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]  # intercept first

    def scores(self, features: np.ndarray) -> np.ndarray:
        z = (features - np.array(self.centre)) / np.array(self.scale)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + z @ np.array(self.weights[1:]), -30, 30)))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        compression_level=1, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=settings)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


def window_features(column: pa.Array, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Per text, over windows of its whole length: bytes that the toxic dictionary saves
    against the ordinary one, as the greatest of a window, the sum, and the mean."""
    shorter, longer = _compressor(toxic).compress, _compressor(ordinary).compress
    words = split_words(column, LETTERS_DIGITS)
    codes, size = memoryview(_codes(words.hashes)), WINDOW_WORDS * _CODE
    out = np.zeros((len(column), 3))
    for i, (a, b) in enumerate(zip((words.first[:-1] * _CODE).tolist(), (words.first[1:] * _CODE).tolist())):
        if a < b:
            saved = [len(longer(codes[j : min(b, j + size)])) - len(shorter(codes[j : min(b, j + size)])) for j in range(a, b, size)]
            gains = sum(x for x in saved if x > _NOISE)
            out[i] = max(saved), np.log1p(gains), gains / len(saved)
    return out


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word hash, toxic, ordinary): in how many texts of the batch of each class it occurs."""
    for batch in slices(batches, "text"):
        words = split_words(batch["text"], LETTERS_DIGITS)
        pairs = np.unique(np.stack([words.hashes, words.text_of_word().astype(np.uint64)], 1), axis=0)
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)[pairs[:, 1].astype(np.int64)].astype(bool)
        word, at = np.unique(pairs[:, 0], return_inverse=True)
        counts = [np.bincount(at[side], minlength=len(word)) for side in (toxic, ~toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), *map(pa.array, counts)], ["word", "t", "o"])


def _dictionaries(known: DataFrame, toxic: int, ordinary: int) -> tuple[bytes, bytes]:
    """Contents for ``toxic`` and ``ordinary`` texts: words typical of the class, then common
    ones, at equal distances from the end so that these cost the same under both."""

    def typical(own: str, rows: int, other: str, other_rows: int) -> np.ndarray:
        rate = lambda name, n: (F.col(name) + 0.5) / F.lit(n + 1.0)
        often = F.col(own) >= max(LEAST_DOCUMENTS, LEAST_SHARE * rows)
        return top(known.where(often & (rate(own, rows) > 4 * rate(other, other_rows))), F.col(own), TYPICAL_WORDS)

    def top(words: DataFrame, by, most: int) -> np.ndarray:
        return words.orderBy(by.desc(), "word").limit(most).select("word").toArrow()["word"].to_numpy().view(np.uint64)

    own = typical("t", toxic, "o", ordinary), typical("o", ordinary, "t", toxic)
    common = top(known, F.col("t") + F.col("o"), COMMON_WORDS)
    common = common[~np.isin(common, np.concatenate(own))]
    size = max(map(len, own))
    # The shorter one is filled up with codes of no word, as its size alone changes lengths.
    filler = np.random.default_rng(1).integers(0, 2**64, size, np.uint64)
    return tuple(_codes(np.concatenate([filler[len(x) :], x, common])) for x in own)


def _fit(features: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps, with a small ridge."""
    centre, scale = features.mean(0), features.std(0) + 1e-6
    x = np.c_[np.ones(len(toxic)), (features - centre) / scale]
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * weights
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(weights)), slope)
    return centre, scale, weights


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> CompressionModel:
    """Learn from ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``).

    At most ``sample_rows`` labelled documents are used, chosen by a hash of their id, so the
    work is bounded and repeatable.  Four fifths of them fill the dictionaries; the rest, which
    the dictionaries have not seen, calibrate the score.  Rows with a null id or label are
    left out.  Without examples of both classes every score is the share of toxic ones.
    """
    order = F.xxhash64("doc_id")
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("toxic") == 1).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(order, "doc_id")
        .limit(sample_rows)
        .withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0)
    )
    texts = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic", "calibrates")
    counts = {(r["calibrates"], r["toxic"]): r["count"] for r in chosen.groupBy("calibrates", "toxic").count().collect()}
    n_toxic, n_ordinary = (counts.get((False, side), 0) for side in (True, False))
    known = (
        rows.where("not calibrates")
        .select("text", "toxic")
        .mapInArrow(_document_words, "word bigint, t bigint, o bigint")
        .groupBy("word")
        .agg(F.sum("t").alias("t"), F.sum("o").alias("o"))
        .where(F.greatest("t", "o") >= LEAST_DOCUMENTS)
    )
    toxic, ordinary = _dictionaries(known.cache(), n_toxic, n_ordinary)
    known.unpersist()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = window_features(batch["text"], toxic, ordinary)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), batch["toxic"]], ["a", "b", "c", "toxic"])

    held = rows.where("calibrates").select("text", "toxic").mapInArrow(measure, "a double, b double, c double, toxic boolean")
    table = held.toArrow()
    label = table["toxic"].to_numpy().astype(float)
    if not 0 < label.sum() < len(label):
        share = float(np.clip(label.mean() if len(label) else 0.0, 1e-6, 1 - 1e-6))
        return CompressionModel(b"", b"", (0.0,) * 3, (1.0,) * 3, (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0))
    centre, scale, weights = _fit(np.stack([table[c].to_numpy() for c in "abc"], 1), label)
    return CompressionModel(toxic, ordinary, tuple(centre), tuple(scale), tuple(weights))


def score(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every row of ``docs``, from its whole text.

    Null texts score like empty ones, null ids are kept, repeated rows each get their row,
    an empty table gives none, and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = model.scores(window_features(batch["text"], model.toxic, model.ordinary))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    columns = docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text")
    return columns.mapInArrow(run, "doc_id bigint, score double")


def held_out(doc_id: str = "doc_id"):
    """Documents that are never learnt from: a quarter, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision for every document, learnt from the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels").where(~held_out()))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
