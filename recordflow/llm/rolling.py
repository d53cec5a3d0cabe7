"""Window fingerprints over batches of texts, computed with numpy inside tasks.

A batch of texts is one flat array of symbols (UTF-8 bytes or word
fingerprints) and the bounds of each text in it. Fingerprints are polynomials
modulo 2**64 over scrambled 64-bit symbols, so the fingerprint of any stretch
is the difference of two prefix sums times a power.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Texts are worked on in batches of about this many bytes; a longer text is a batch of its own.
BATCH_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of ``column``."""
    for batch in batches:
        sizes = np.append(0, np.cumsum(pc.binary_length(batch.column(column)).to_numpy(), dtype=np.int64))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(sizes, sizes[at] + BATCH_BYTES, side="right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column without nulls as one byte array, and the bounds of its texts."""
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which words begin, and for every byte whether it is part of a word.

    A word is a run of characters other than space, tab, line feed, vertical
    tab, form feed and carriage return; words do not cross texts.
    """
    word = (data > 32) | (data < 9) | ((data > 13) & (data < 32))
    first = word.copy()
    first[1:] &= ~word[:-1]
    # The first byte of a text begins a word even when the text before it ended in one.
    inner = bounds[:-1][bounds[:-1] < len(data)]
    first[inner] = word[inner]
    return np.flatnonzero(first), word


def flat_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words of all texts in one array, and the bounds of the texts."""
    data, bounds = flat_bytes(column)
    begin, word = word_starts(data, bounds)
    if not len(begin):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    # Separators count as zero, so a word's sum may run on to the next word's start.
    terms = (data + np.uint64(1)) * _powers(_BASE, len(data))
    terms *= word
    return mix(np.add.reduceat(terms, begin) * _powers(_INVERSE, len(data))[begin]), np.searchsorted(begin, bounds)


class Stretches:
    """Fingerprints of any stretches of a symbol array."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(symbols * _powers(_BASE, n), out=self.sums[1:])
        self.back = _powers(_INVERSE, n + 1)

    def at(self, start: np.ndarray, length) -> np.ndarray:
        """Fingerprints of ``length`` symbols from each ``start``."""
        return mix((self.sums[start + length] - self.sums[start]) * self.back[start])

    def all(self, length: int) -> np.ndarray:
        """Fingerprints of the ``length`` symbols from every start that has as many."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length : length + n] - self.sums[:n]) * self.back[:n])


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the index of its least value, the first of equals.

    Values are compared by their upper bits; the lower ones carry the index.
    """
    bits = np.uint64(max(1, len(values)).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span < width and len(least):
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least & low).astype(np.int64)
