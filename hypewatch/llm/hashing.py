"""Hashes of byte windows for whole Arrow batches of texts, without a loop over bytes.

The bytes of all texts lie in one buffer. A running sum of ``code[byte] * B**i``
modulo 2^64 gives the hash of any window as a difference of two sums, divided by
``B**start`` (B is odd, so it has an inverse), hence equal for equal windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = 0x9E3779B97F4A7C15
U64 = np.uint64


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


CODES = mix(np.arange(1, 257, dtype=U64) * U64(MULTIPLIER))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Windows:
    """Window hashes of buffers of at most ``size`` bytes; keeps the powers of B."""

    def __init__(self, size: int):
        self.size = size
        self.up = _powers(MULTIPLIER, size + 1)
        self.down = _powers(pow(MULTIPLIER, -1, 1 << 64), size + 1)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """The running sum over bytes, or over units that are 64-bit hashes already."""
        out = np.zeros(len(data) + 1, dtype=U64)
        np.cumsum((CODES[data] if data.dtype == np.uint8 else data) * self.up[:len(data)], out=out[1:])
        return out

    def hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * self.down[start])


def portions(batches: Iterator[pa.RecordBatch], column: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches of about ``size`` bytes of text, so that memory does not depend on their number."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        low = 0
        while low < len(batch):
            done = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(low, high - low)
            low = high


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and where each text starts and ends; NULL is empty."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]
