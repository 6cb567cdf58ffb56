"""Whole-column string hashing on Arrow text batches, without one Python object per word.

The texts of a batch lie in one byte buffer; words and byte strings are hashed there with
prefix sums of a polynomial modulo 2**64. Equal strings get equal 64-bit hashes in every
process, so hashes can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's first byte (one more at the end); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about CHUNK_BYTES: first row, row after the last, bytes, row starts."""
    raw, starts = buffers(texts)
    row, n = 0, len(starts) - 1
    while row < n:
        end = int(np.searchsorted(starts, starts[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end, raw[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
        row = end


class Strings:
    """Hashes of any substrings of one byte buffer."""

    def __init__(self, raw: np.ndarray, lower: bool = False):
        table = _LOWER if lower else _BYTE
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(table[raw] * powers(_BASE, len(raw)), out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each [start, end)."""
        shift = powers(_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * shift[start] + (end - start).astype(np.uint64))

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each position that has as many."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[size:] - self.sums[:n]) * powers(_INVERSE, n) + np.uint64(size))


def words(raw: np.ndarray, starts: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a chunk in order, and each row's first word (one more at the end).

    Words are runs without ASCII white space; ``lower`` reads A-Z as a-z.
    """
    solid = np.zeros(len(raw) + 2, bool)
    solid[1:-1] = ~_WHITE[raw]
    first = solid[1:-1] & ~solid[:-2]
    last = solid[1:-1] & ~solid[2:]
    # A word ends with its row, also where the next row starts with a word.
    inner = starts[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]
    first[inner] = solid[inner + 1]
    last[inner - 1] = solid[inner]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Strings(raw, lower).hashes(begin, end), np.searchsorted(begin, starts)


def shingles(hashed: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words inside each row, and the row of each.

    A row with fewer words gives one run of all its words; a row without words gives none.
    """
    counts = np.diff(rows)
    out = np.zeros(len(hashed), np.uint64)
    n = len(hashed) - size + 1
    if n > 0:
        for k in range(size):
            out[:n] = out[:n] * np.uint64(_BASE) + hashed[k:n + k]
    of = np.repeat(np.arange(len(counts)), counts)
    keep = np.arange(len(hashed)) <= rows[1:][of] - size
    short = np.flatnonzero((counts > 0) & (counts < size))
    at, value = rows[short], np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = k < counts[short]
        value[more] = value[more] * np.uint64(_BASE) + hashed[at[more] + k]
    out[at], keep[at] = value + counts[short].astype(np.uint64), True
    return mix(out[keep]), of[keep]
