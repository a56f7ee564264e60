"""Elias-Fano coding of sorted integers: about two bits each above the size of their gaps."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, universe: int) -> bytes:
    """``values``: non-decreasing, from 0 to below ``universe``."""
    n = len(values)
    low = min(63, max(0, (universe // max(n, 1)).bit_length() - 1))
    values = values.astype(np.uint64)
    high = np.zeros(n + (universe >> low) + 1, bool)
    high[(values >> np.uint64(low)).astype(np.int64) + np.arange(n)] = True
    rest = np.empty((n, low), np.uint8)
    for bit in range(low):
        rest[:, bit] = (values >> np.uint64(bit)).astype(np.uint8) & 1
    return np.array([n, low], np.int64).tobytes() + np.packbits(rest.ravel()).tobytes() + np.packbits(high).tobytes()


def decode(code: bytes | np.ndarray) -> np.ndarray:
    code = np.frombuffer(code, np.uint8)
    n, low = (int(x) for x in code[:16].view(np.int64))
    split = 16 + -(-n * low // 8)
    high = np.flatnonzero(np.unpackbits(code[split:]))[:n] - np.arange(n)
    values = high.astype(np.uint64) << np.uint64(low)
    rest = np.unpackbits(code[16:split], count=n * low).reshape(n, low)
    for bit in range(low):
        values |= rest[:, bit].astype(np.uint64) << np.uint64(bit)
    return values
