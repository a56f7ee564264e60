"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop over rows.

Texts are handled as one byte buffer.  A word's hash is the sum over its bytes of
``R[byte] * B**position`` (mod 2**64), read off a running sum, with ``R`` 256 random
values; the chance that two given words collide is below 2**-55.  The tables come from a
fixed seed, so hashes agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2B  # 3 mod 8, so that differences of its powers keep few factors of two

_space = np.zeros(256, bool)
_space[[0x20, *range(0x09, 0x0E)]] = True
NOT_SPACE = ~_space
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_random = np.random.default_rng(20240229).integers(1, 2**64, 256, np.uint64, endpoint=False)
_random[0x41:0x5B] = _random[0x61:0x7B]  # A-Z count as a-z


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_pow = _powers(_BASE, SEGMENT_BYTES)
_inverse = _powers(pow(_BASE, -1, 2**64), SEGMENT_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


@dataclass
class Words:
    """Words of a run of texts: ``hashes``, byte ranges ``starts``/``ends`` in ``data``,
    and per text the range ``first[i]:first[i + 1]`` of its words."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's offsets in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    if data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(column: pa.Array, inside: np.ndarray = NOT_SPACE) -> Words:
    """Runs of bytes that ``inside`` allows, per text; A-Z and a-z give the same hash."""
    data, bounds = text_bytes(column)
    hashes, starts, ends, at = [], [], [], 0
    while at < len(data):
        stop = _cut(data, bounds, at, inside)
        part = data[at:stop]
        own = inside[part]
        before, after = np.empty_like(own), np.empty_like(own)
        before[1:], before[0] = own[:-1], False
        after[:-1], after[-1] = own[1:], False
        edges = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, stop)] - at
        before[edges] = False
        after[edges[edges > 0] - 1] = False
        s, e = np.flatnonzero(own & ~before), np.flatnonzero(own & ~after) + 1
        n = len(part)
        power, inverse = (_pow, _inverse) if n <= SEGMENT_BYTES else (_powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_random[part] * power[:n], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * inverse[s]))
        starts.append(s + at)
        ends.append(e + at)
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    starts = join(starts, np.int64)
    return Words(data, join(hashes, np.uint64), starts, join(ends, np.int64), np.searchsorted(starts, bounds))


def _cut(data: np.ndarray, bounds: np.ndarray, at: int, inside: np.ndarray) -> int:
    """End of the next segment: a text's end or a gap between words, never inside a word."""
    stop = at + SEGMENT_BYTES
    if stop >= len(data):
        return len(data)
    edge = int(bounds[np.searchsorted(bounds, stop, "right") - 1])
    gaps = np.flatnonzero(~inside[data[at:stop]])
    best = max(edge, at + int(gaps[-1]) + 1 if len(gaps) else at)
    while best <= at:  # one word longer than a segment
        gaps = np.flatnonzero(~inside[data[stop : stop + SEGMENT_BYTES]])
        edge = int(bounds[np.searchsorted(bounds, stop)])
        found = stop + int(gaps[0]) + 1 if len(gaps) else len(data)
        if len(gaps) or stop + SEGMENT_BYTES >= edge:
            best = min(found, edge)
        stop += SEGMENT_BYTES
    return best


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of ``size`` words, sorted, and their number per text.

    A text with fewer words has its whole sequence as its only shingle, one without words
    has none.
    """
    counts, texts = words.counts, len(words.first) - 1
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.r_[0, np.cumsum(n)]
    out = np.empty(first[-1], np.uint64)
    long = np.repeat(counts >= size, n)
    begin = np.repeat(words.first[:-1] - first[:-1], n) + np.arange(len(out))
    for length in range(1, size + 1):
        rows = np.flatnonzero(long if length == size else np.repeat(counts == length, n))
        h = np.full(len(rows), length, np.uint64)
        for i in range(length):
            h = mix(h ^ words.hashes[begin[rows] + i])
        out[rows] = h
    for i in range(texts):
        out[first[i] : first[i + 1]].sort()
    owner = np.repeat(np.arange(texts), n)
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[keep], np.bincount(owner[keep], minlength=texts)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a piece holds ``most_bytes`` of text, or one longer text."""
    for batch in batches:
        _, bounds = text_bytes(batch[column])
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
