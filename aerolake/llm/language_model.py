"""Score texts with a trigram language model counted over the whole corpus.

The counts of a large corpus fit neither the driver nor any single task, and a block of
documents only needs a small part of them.  So every block asks for the counts of the
n-grams that it holds, tasks that each own a range of n-gram hashes add up all blocks'
counts and answer, and the block then builds its part of the model: a trie whose levels are
Elias-Fano coded and memory-mapped.  Scores are those of the model over all documents.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import elias_fano
from aerolake.llm.words import mix, slices, split_words, text_bytes
from aerolake.sources.tables import read_table

BLOCK_BYTES = 6 << 20  # text of a block of documents
RANGE_BYTES = 16 << 20  # text whose n-grams one range of hashes takes
PACKED_BYTES = 16 << 20  # text that is dealt to blocks at a time
HELD_WORDS = 4 << 20  # distinct words that a task holds before it passes them on
# Weight of the shorter context, in occurrences, for bigrams and trigrams; chosen on learnable texts.
PRIOR = (3000.0, 5.0)
BEGIN, END = np.uint64(1), np.uint64(2)  # hashes that stand for a text's begin and end
KEY_BITS = 36  # that stand for an n-gram within its range of hashes; about one in 100,000 is mistaken
LEVELS = 1 << 16  # steps of a quantised probability


class Trie:
    """N-grams of a block by level, in one memory-mapped file.

    A level holds, for each node of the level above, its sorted successor words.  Words are
    stored relative to their context: context number times vocabulary size plus word, which
    makes the whole level one increasing sequence.  Pointers tell where each context's
    successors begin.  Every node has its quantised log10 probability and, as a context, the
    quantised log10 weight that it leaves to the shorter one.
    """

    def __init__(self, words: int):
        self.words = words
        self._file = tempfile.TemporaryFile()
        self._levels = []

    def add(self, context: np.ndarray, word: np.ndarray, contexts: int, probability: np.ndarray, backoff: np.ndarray):
        """Add a level; its nodes are sorted by context, then word."""
        pointers = np.searchsorted(context, np.arange(contexts + 1))
        parts = [
            np.frombuffer(elias_fano.encode(context * self.words + word, max(1, contexts * self.words)), np.uint8),
            np.frombuffer(elias_fano.encode(pointers, len(context) + 1), np.uint8),
        ]
        ranges = []
        for values in (probability, backoff):
            least, most = (float(values.min()), float(values.max())) if len(values) else (0.0, 0.0)
            step = (most - least) / (LEVELS - 1) or 1.0
            parts.append(np.round((values - least) / step).astype("<u2").view(np.uint8))
            ranges.append((least, step))
        places = []
        for part in parts:
            places.append((self._file.seek(0, 2), len(part)))
            self._file.write(part)
        self._file.flush()
        self._levels.append((places, ranges))

    def level(self, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Successors, pointers, probabilities and backoffs of a level."""
        places, ranges = self._levels[number]
        raw = [
            np.memmap(self._file, np.uint8, "r", offset, (size,)) if size else np.empty(0, np.uint8)
            for offset, size in places
        ]
        values = [least + step * np.frombuffer(x, "<u2") for x, (least, step) in zip(raw[2:], ranges)]
        return elias_fano.decode(raw[0]).astype(np.int64), elias_fano.decode(raw[1]).astype(np.int64), *values

    def find(self, successors: np.ndarray, pointers: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Node of ``word`` after each ``context`` node, or -1; a context of -1 has no successors."""
        wanted = context * self.words + word
        at = np.searchsorted(successors, wanted)
        inside = (context >= 0) & (at < pointers[np.maximum(context, 0) + 1])
        return np.where(inside & (successors[np.minimum(at, len(successors) - 1)] == wanted), at, -1) if len(successors) else np.full(len(word), -1)


_PACKS = "block bigint, doc_ids array<bigint>, learnt array<boolean>, sizes array<bigint>, texts binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts on their way to the same block travel together and compressed."""
    compress = zstandard.ZstdCompressor().compress
    for batch in slices(batches, "text", PACKED_BYTES):
        batch = batch.take(pc.sort_indices(batch["block"]))
        block = batch["block"].to_numpy()
        data, bounds = text_bytes(batch["text"])
        first = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        parts = list(zip(first.tolist(), [*first[1:].tolist(), len(block)]))
        columns = [
            pa.array(block[first]),
            pa.array([batch["doc_id"][a:b].to_pylist() for a, b in parts], pa.list_(pa.int64())),
            pa.array([batch["learnt"][a:b].to_pylist() for a, b in parts]),
            pa.array([np.diff(bounds[a : b + 1]) for a, b in parts]),
            pa.array([compress(data[bounds[a] : bounds[b]].tobytes()) for a, b in parts]),
        ]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _PACKS.split(", ")])


def _unpack(packs: pa.Table) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Ids, marks and texts of a block's documents."""
    flat = lambda name: packs[name].combine_chunks().flatten()
    read = zstandard.ZstdDecompressor().decompress
    data = b"".join(read(x) for x in packs["texts"].to_pylist())
    ends = np.r_[0, np.cumsum(flat("sizes").to_numpy())].astype(np.int64)
    texts = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data))
    return flat("doc_ids"), flat("learnt").to_numpy(zero_copy_only=False).astype(bool), texts


class Block:
    """Tokens of a block of documents, and its distinct n-grams with their own counts."""

    def __init__(self, packs: pa.Table):
        self.doc_ids, learnt, texts = _unpack(packs)
        words = split_words(texts)
        counts = words.counts
        self.lengths = counts + 1
        self.first = np.r_[0, np.cumsum(counts + 2)]
        tokens = np.empty(self.first[-1], np.uint64)
        tokens[self.first[:-1]] = BEGIN
        tokens[self.first[1:] - 1] = END
        inner = np.ones(len(tokens), bool)
        inner[self.first[:-1]] = inner[self.first[1:] - 1] = False
        tokens[inner] = words.hashes
        self.learnt = np.repeat(learnt, counts + 2)
        self.vocabulary, self.ids = np.unique(tokens, return_inverse=True)
        size = len(self.vocabulary)
        start = np.zeros(len(tokens), bool)
        start[self.first[:-1]] = True
        self.second = np.flatnonzero(~start)  # places with a word before them
        self.third = np.flatnonzero(~start & ~np.r_[True, start[:-1]])
        pairs, self.pair = np.unique(self.ids[self.second - 1] * size + self.ids[self.second], return_inverse=True)
        self.pairs = pairs // size, pairs % size
        self.pair_at = np.full(len(tokens), -1)
        self.pair_at[self.second] = self.pair
        triples, self.triple = np.unique(self.pair_at[self.third - 1] * size + self.ids[self.third], return_inverse=True)
        self.triples = triples // size, triples % size
        hashed = mix(self.vocabulary[self.pairs[0]] ^ mix(self.vocabulary[self.pairs[1]]))
        self.keys = np.concatenate([hashed, mix(hashed[self.triples[0]] + self.vocabulary[self.triples[1]])])
        self.order = np.argsort(self.keys, kind="stable")

    def own_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in documents to learn from: of words, and of pairs followed by triples."""
        count = lambda at, places, n: np.bincount(at[self.learnt[places]], minlength=n)
        everywhere = np.arange(len(self.ids))
        longer = [
            count(self.pair, self.second, len(self.pairs[0])),
            count(self.triple, self.third, len(self.triples[0])),
        ]
        return count(self.ids, everywhere, len(self.vocabulary)), np.concatenate(longer)


def _small(values: np.ndarray) -> bytes:
    """Counts with a byte for their width in front."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _counts(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def _bounds(sorted_keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2**bits ranges begins in sorted keys, and the end."""
    return np.r_[np.searchsorted(sorted_keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), len(sorted_keys)] if bits else np.array([0, len(sorted_keys)])


def _ask(bits: int):
    def run(table: pa.Table) -> pa.Table:
        block = Block(table)
        words, longer = block.own_counts()
        keys = block.keys[block.order]
        longer = longer[block.order]
        short = (keys >> np.uint64(64 - KEY_BITS - bits)) & np.uint64((1 << KEY_BITS) - 1)
        rows = []
        for r, (a, b, c, d) in enumerate(zip(*(x for at in (_bounds(block.vocabulary, bits), _bounds(keys, bits)) for x in (at[:-1], at[1:])))):
            rows.append((r, block.vocabulary[a:b].tobytes(), _small(words[a:b]), elias_fano.encode(short[c:d], 1 << KEY_BITS), _small(longer[c:d])))
        names = ["range", "words", "word_counts", "ngrams", "ngram_counts"]
        out = pa.table({name: list(column) for name, column in zip(names, zip(*rows))})
        return out.append_column("block", pa.array([table["block"][0].as_py()] * len(rows), pa.int64()))

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Add up the counts of one range of hashes, and give every block the totals it asked for."""
    answers = []
    for keys, counts in (("words", "word_counts"), ("ngrams", "ngram_counts")):
        read = elias_fano.decode if keys == "ngrams" else lambda x: np.frombuffer(x, np.uint64)
        asked = [read(x) for x in table[keys].to_pylist()]
        ends = np.cumsum([0, *map(len, asked)])
        _, at = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(at, np.concatenate([_counts(x) for x in table[counts].to_pylist()])).astype(np.int64)[at]
        answers.append([_small(totals[a:b]) for a, b in zip(ends[:-1], ends[1:])])
    return pa.table({"block": table["block"], "range": table["range"], "words": answers[0], "ngrams": answers[1]})


def _build(block: Block, words: np.ndarray, longer: np.ndarray, tokens: int, distinct: int, prior: tuple[float, float]) -> Trie:
    """The block's part of the model, from counts over the whole corpus."""
    pairs, triples = longer[: len(block.pairs[0])], longer[len(block.pairs[0]) :]
    single = (words + 1) / (tokens + distinct + 1)
    left = lambda count, weight: np.log10(weight / (count + weight))
    trie = Trie(len(words))
    trie.add(np.zeros(len(words), np.int64), np.arange(len(words)), 1, np.log10(single), left(words, prior[0]))
    a, b = block.pairs
    double = (pairs + prior[0] * single[b]) / (words[a] + prior[0])
    known = np.flatnonzero(pairs)
    trie.add(a[known], b[known], len(words), np.log10(double[known]), left(pairs[known], prior[1]))
    node = np.full(len(pairs), -1)
    node[known] = np.arange(len(known))
    context, word = block.triples
    # The shorter context of a triple's last word is the pair of its last two words.
    place = np.searchsorted(a * len(words) + b, b[context] * len(words) + word)
    third = (triples + prior[1] * double[place]) / (pairs[context] + prior[1])
    seen = np.flatnonzero((triples > 0) & (pairs[context] > 0))
    trie.add(node[context[seen]], word[seen], len(known), np.log10(third[seen]), np.zeros(len(seen)))
    return trie


def _log_probabilities(block: Block, trie: Trie) -> np.ndarray:
    """Of every token after up to two before it, from the longest n-gram that the trie knows."""
    _, _, single, single_left = trie.level(0)
    successors, pointers, double, double_left = trie.level(1)
    pair = trie.find(successors, pointers, *block.pairs)
    value2 = np.where(pair >= 0, double[pair] if len(double) else 0, single_left[block.pairs[0]] + single[block.pairs[1]])
    left2 = np.where(pair >= 0, double_left[pair] if len(double) else 0, 0.0)
    successors, pointers, third, _ = trie.level(2)
    triple = trie.find(successors, pointers, pair[block.triples[0]], block.triples[1])
    out = np.zeros(len(block.ids))
    out[block.second] = value2[block.pair]
    context = block.triples[0][block.triple]
    longest = triple[block.triple]
    out[block.third] = np.where(longest >= 0, third[longest] if len(third) else 0, left2[context] + out[block.third])
    return out


def _score(tokens: int, distinct: int, prior: tuple[float, float]):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        answers = answers.sort_by("range")
        words = np.concatenate([_counts(x) for x in answers["words"].to_pylist()])
        longer = np.empty(len(block.keys), np.int64)
        longer[block.order] = np.concatenate([_counts(x) for x in answers["ngrams"].to_pylist()])
        values = _log_probabilities(block, _build(block, words, longer, tokens, distinct, prior))
        base = np.log10((words + 1) / (tokens + distinct + 1))[block.ids]
        known = (words > 0)[block.ids]
        base[block.first[:-1]] = 0
        known[block.first[:-1]] = False
        add = lambda x: np.add.reduceat(x, block.first[:-1]) if len(x) else x
        columns = {"n_tokens": block.lengths.astype(np.int64), "n_known": add(known.astype(np.int64))}
        return pa.table({"doc_id": block.doc_ids, **columns, "base_score": add(base), "score": add(values)})

    return run


def _vocabulary(bits: int):
    """A task's distinct words by range of hashes, and once the number of all its words."""

    def rows(words: np.ndarray, tokens: int) -> pa.RecordBatch:
        at = _bounds(words, bits)
        size = 1 << (64 - bits)
        codes = [elias_fano.encode(words[a:b] - np.uint64(r * size), size) for r, (a, b) in enumerate(zip(at[:-1], at[1:]))]
        columns = [pa.array(np.arange(len(codes)), pa.int32()), pa.array(codes), pa.array([tokens] + [0] * (len(codes) - 1))]
        return pa.RecordBatch.from_arrays(columns, names=["range", "words", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [np.empty(0, np.uint64)], 0
        for batch in slices(batches, "text"):
            words = split_words(batch["text"]).hashes
            tokens += len(words)
            held.append(np.unique(words))
            if sum(map(len, held)) > HELD_WORDS:
                held = [np.unique(np.concatenate(held))]
                if len(held[0]) > HELD_WORDS // 2:
                    yield rows(held[0], tokens)
                    held, tokens = [held[0][:0]], 0
        yield rows(np.unique(np.concatenate(held)), tokens)

    return run


def _distinct(table: pa.Table) -> pa.Table:
    words = np.unique(np.concatenate([elias_fano.decode(x) for x in table["words"].to_pylist()]))
    return pa.table({"words": [len(words)], "tokens": [sum(table["tokens"].to_pylist())]})


def score_documents(docs: DataFrame, learnt: Column, prior: tuple[float, float] = PRIOR) -> DataFrame:
    """Log10 probabilities of all texts of ``docs`` (``doc_id``, ``text``).

    The model learns from all rows for which ``learnt`` holds.  Tokens are a text's words, A-Z in
    lower case, and one end.  A word's probability after two others mixes its share after both
    with that after the last one, and this with its overall share; ``prior`` is the weight of
    the shorter context (Dirichlet smoothing), so it needs nothing but counts.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the learnt texts hold),
    ``train_tokens``, ``base_score`` (by overall shares with one added to each count) and
    ``score``.  Null texts are empty and consist of the end.  Null ids are kept, repeated rows
    count and are scored each time, and an empty table gives no rows.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(learnt, F.lit(False)).alias("learnt"),
    )
    size, rows = docs.agg(F.sum(F.octet_length("text")), F.count_if("learnt")).first()
    size = size or 0
    bits = int(size // RANGE_BYTES).bit_length()
    sums = (
        docs.where("learnt")
        .select("text")
        .mapInArrow(_vocabulary(bits), "range int, words binary, tokens bigint")
        .groupBy("range")
        .applyInArrow(_distinct, "words bigint, tokens bigint")
        .agg(F.sum("words"), F.sum("tokens"))
        .first()
    )
    distinct, tokens = (sums[0] or 0) + (rows > 0), (sums[1] or 0) + rows  # with the ends
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(size // BLOCK_BYTES + 1))
    blocks = docs.withColumn("block", block.cast("long")).mapInArrow(_pack, _PACKS)
    asked = blocks.groupBy("block").applyInArrow(
        _ask(bits),
        "range bigint, words binary, word_counts binary, ngrams binary, ngram_counts binary, block bigint",
    )
    answers = asked.groupBy("range").applyInArrow(_answer, "block bigint, range bigint, words binary, ngrams binary")
    scored = (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _score(tokens, distinct, prior),
            "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double",
        )
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def held_out() -> Column:
    """Documents that the model never learns from: a seventh, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document."""
    return score_documents(read_table(spark, root, "documents"), ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
