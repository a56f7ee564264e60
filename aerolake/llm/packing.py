"""Pack tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from aerolake.llm.words import slices
from aerolake.sources.tables import read_table

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE_LENGTH = 2048
GROUP_TOKENS = 4 << 20  # tokens that one packing group holds in memory
SCHEMA = (
    "input_ids binary, cumulative_lengths array<int>, position_resets array<int>, "
    "doc_ids array<bigint>, doc_offsets array<bigint>"
)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


# White space as the split pattern has it.  The tokenizer gives up on runs of about a million.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text, the same as from the encoding itself, however long its white space is.

    The pattern splits a run of white space before its last character if more text follows.  So
    long runs are cut out there and encoded as the single piece that they are.
    """
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


class CapacityTree:
    """Segment tree over free space 0..capacity: finds the fullest open bin that still fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)  # bins below each node
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, free: int, number: int) -> None:
        self.bins[free].append(number)
        self._add(free, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (free, bin) with the least free >= needed, or None."""
        at = needed + self.leaves
        while not self.open[at]:
            while at & 1:  # a right child: nothing further right below its parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        free = at - self.leaves
        self._add(free, -1)
        return free, self.bins[free].pop()

    def _add(self, free: int, change: int) -> None:
        at = free + self.leaves
        while at:
            self.open[at] += change
            at >>= 1


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Items (numbers into ``lengths``, each at most ``capacity``) per bin."""
    lengths = np.asarray(lengths)
    tree, bins = CapacityTree(capacity), []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        found = tree.take(length)
        if found is None:
            bins.append([])
            found = capacity, len(bins) - 1
        free, number = found
        bins[number].append(item)
        tree.put(free - length, number)
    return bins


def _packed(pieces: list[tuple], length: int, fill: int, kind: type) -> pa.RecordBatch:
    rows: dict[str, list] = {name.split()[0]: [] for name in SCHEMA.split(", ")}
    for items in best_fit_decreasing([len(ids) for _, _, ids in pieces], length):
        ids = np.full(length, fill, kind)
        ends = np.cumsum([0, *(len(pieces[i][2]) for i in items)])
        for i, at in zip(items, ends):
            ids[at : at + len(pieces[i][2])] = pieces[i][2]
        rows["input_ids"].append(ids.tobytes())
        rows["cumulative_lengths"].append(ends.astype(np.int32))
        rows["position_resets"].append(ends[:-1].astype(np.int32))
        rows["doc_ids"].append([pieces[i][0] for i in items])
        rows["doc_offsets"].append([pieces[i][1] for i in items])
    types = (pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types)], names=list(rows))


def pack_documents(
    docs: DataFrame, ranks_path: str, length: int = SEQUENCE_LENGTH, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Token ids of ``docs`` (``doc_id``, ``text``) in sequences of ``length`` ids.

    Every text is followed by an end mark, the id after the last rank.  Documents longer than
    a sequence are split, nothing is cut off.  Each row is one line of the id matrix:
    ``input_ids`` (little-endian uint16, or uint32 for larger vocabularies, filled up with the
    end mark), ``cumulative_lengths`` of its segments from 0, ``position_resets`` (where
    positions start again at 0), and per segment ``doc_ids`` and ``doc_offsets``, the
    segment's first token within its document.

    Each task packs its own documents, ``group_tokens`` at a time, by best fit in decreasing
    length; there is no shuffle.  Null and empty texts give the end mark alone, null ids are
    kept, repeated rows are packed as rows of their own, an empty table gives no sequences,
    and other columns are not read.
    """
    ranks = read_ranks(ranks_path)
    end = max(ranks.values()) + 1
    kind = np.dtype("<u2") if end < 1 << 16 else np.dtype("<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        pieces, held = [], 0
        for batch in slices(batches, "text"):
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode_text(encoding, text.as_py() or ""), end], kind)
                pieces += [(doc, at, ids[at : at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= group_tokens:
                    yield _packed(pieces, length, end, kind)
                    pieces, held = [], 0
        if pieces:
            yield _packed(pieces, length, end, kind)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(pack, SCHEMA)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed token-id sequences."""
    return pack_documents(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
