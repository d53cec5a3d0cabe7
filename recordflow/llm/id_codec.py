"""Compress blocks of token ids with an adaptive context-mixing range coder.

A block is cut into lanes, which are coded side by side with numpy, one id of
each at a time. For every id the two last ids (order 2) and the last one
(order 1) each propose the id that followed them before, with a confidence
learned from how such proposals did. The two are mixed with adaptive weights;
an id that neither proposes is coded by adaptive frequencies (order 0). The
lanes of a block share one model, which learns from all of them at once, a few
steps at a time. Every block starts from an empty model and carries a checksum,
so it can be read alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

# Most ids in a lane, and in a block; coding a block takes about 30 bytes of memory an id.
LANE_IDS = 1024
BLOCK_IDS = 4096 * LANE_IDS
# A short block has shorter lanes, down to this many ids, so that there are more of them.
_SHORT_LANE = 256
# Most steps between two updates of the model.
_REFRESH = 32
_IDS = 1 << 16
# Contexts of order 2 that a block tells apart.
_PAIRS = 1 << 17
# Probabilities are whole multiples of 2 ** -28, and frequencies of order 0 of 2 ** -20.
_BITS = 28
_TOTAL, _SLOTS = 1 << _BITS, 1 << 20
_HEADER = np.dtype([("ids", "<u4"), ("crc", "<u4")])


class _Guess:
    """What the contexts of some ids propose: one array for each order, 1 first."""

    def __init__(self, model: _Model, last: np.ndarray, before: np.ndarray):
        self.slots = last, (last * 40503 + before * 30011) & (_PAIRS - 1)
        known = [table.take(at) for table, at in zip(model.known, self.slots, strict=True)]
        self.trust = [k & 3 for k in known]
        self.first, self.second = (k >> 2 for k in known)
        case = (self.trust[0] << 3) | (self.trust[1] << 1) | (self.first == self.second)
        # The interval from 0 to ``one`` stands for the proposal of order 2, from there to ``two`` for that of
        # order 1; the rest is for other ids, in steps of ``unit``.
        self.one, self.two, self.unit = model.one.take(case), model.two.take(case), model.unit.take(case)


class _Model:
    """Predictions of the next id from the two before it.

    Writer and reader must come to the same numbers on any machine, so sums are
    of whole numbers, or of a few fractions in a fixed order.
    """

    def __init__(self) -> None:
        # Proposed id times 4, plus its trust: none made yet, made once, and held once or more often in a row.
        self.known = np.zeros(_IDS, dtype=np.int32), np.zeros(_PAIRS, dtype=np.int32)
        # Ids so far by trust in order 1, trust in order 2, whether order 1 was right and whether order 2 was.
        self.seen = np.zeros((4, 4, 2, 2), dtype=np.int64)
        self.weight = np.full((4, 4), 0.5)
        self.counts = np.ones(_IDS, dtype=np.int64)
        self._refresh()

    def _refresh(self) -> None:
        right = self.seen.sum(axis=(1, 3)), self.seen.sum(axis=(0, 2))
        sure = [np.clip((n[:, 1] + 0.4) / (n[:, 0] + n[:, 1] + 1), 0.001, 0.97) for n in right]
        first, second = sure[0][:, None], sure[1][None, :]
        # The weight of order 2 is its share in the probability of what came, on average.
        share, total = np.ones((4, 4)), np.full((4, 4), 2.0)
        for a, b in ((0, 0), (0, 1), (1, 0), (1, 1)):
            ours = self.weight * (second if b else 1 - second)
            theirs = (1 - self.weight) * (first if a else 1 - first)
            share += self.seen[:, :, a, b] * (ours / (ours + theirs))
            total += self.seen[:, :, a, b]
        self.weight = np.clip(share / total, 0.02, 0.98)
        alone = self.weight * second
        both = alone + (1 - self.weight) * first
        # Every second entry is for equal proposals, which are one.
        self.one = (np.stack([alone, both], axis=2) * _TOTAL).astype(np.int64).reshape(-1)
        self.two = (np.stack([both, both], axis=2) * _TOTAL).astype(np.int64).reshape(-1)
        self.unit = (_TOTAL - self.two) // _SLOTS
        self.width = 1 + self.counts * (_SLOTS - _IDS) // self.counts.sum()
        self.start = np.cumsum(self.width) - self.width

    def learn(self, guess: _Guess, ids: np.ndarray) -> None:
        held = guess.first == ids, guess.second == ids
        for table, at, trust, h in zip(self.known, guess.slots, guess.trust, held, strict=True):
            # Where a context repeats, its last id stays.
            table[at] = (ids << 2) | np.where(h, np.minimum(trust + 1, 3), 1)
        kind = (guess.trust[0] << 4) | (guess.trust[1] << 2) | (held[0] * 2) | held[1]
        self.seen += np.bincount(kind, minlength=64).reshape(4, 4, 2, 2)
        self.counts += 32 * np.bincount(ids[~(held[0] | held[1])], minlength=_IDS)
        self._refresh()


class _Writer:
    """Intervals of up to 48 bits, of which 16-bit words are written once they are narrow.

    A word is kept with its carry, which is added to the words before it at the end.
    """

    def __init__(self, lanes: int, steps: int):
        self.low = np.zeros(lanes, dtype=np.int64)
        self.range = np.full(lanes, 1 << 48, dtype=np.int64)
        self.words = np.zeros((2 * steps + 3, lanes), dtype=np.int32)
        self.size = np.zeros(lanes, dtype=np.int64)

    def put(self, start: np.ndarray, width: np.ndarray) -> None:
        part = self.range >> _BITS
        self.low += start * part
        self.range = part * width
        due = np.flatnonzero(self.range < 1 << 32)
        while len(due):
            self._write(due)
            due = due[self.range[due] < 1 << 32]

    def _write(self, due: np.ndarray) -> None:
        low, size = self.low[due], self.size[due]
        self.words[size, due] = low >> 32
        self.size[due] = size + 1
        self.low[due] = (low & 0xFFFFFFFF) << 16
        self.range[due] <<= 16

    def close(self) -> bytes:
        """The number of words of each lane, and then the words."""
        for _ in range(3):
            self._write(np.arange(len(self.low)))
        rows = int(self.size.max())
        for row in range(rows - 1, 0, -1):
            self.words[row - 1] += self.words[row] >> 16
        words = self.words[:rows].astype("<u2").T[np.arange(rows) < self.size[:, None]]
        return self.size.astype("<u2").tobytes() + words.tobytes()


class _Reader:
    """Follows the intervals of :class:`_Writer`; ``code`` is counted from the start of the interval."""

    def __init__(self, data: bytes, lanes: int):
        sizes = np.frombuffer(data, dtype="<u2", count=lanes).astype(np.int64)
        self.words = np.frombuffer(data, dtype="<u2", offset=2 * lanes)
        self.next = np.cumsum(sizes) - sizes
        self.code = np.zeros(lanes, dtype=np.int64)
        self.range = np.ones(lanes, dtype=np.int64)
        for _ in range(3):
            self._read(np.arange(lanes))

    def _read(self, due: np.ndarray) -> None:
        at = self.next[due]
        # Damaged blocks may ask for words past their end.
        self.code[due] = (self.code[due] << 16) | self.words.take(at, mode="clip")
        self.next[due] = at + 1
        self.range[due] <<= 16

    def peek(self) -> np.ndarray:
        self.part = self.range >> _BITS
        # Exact: the code has fewer than 53 bits.
        return (self.code / self.part).astype(np.int64)

    def take(self, start: np.ndarray, width: np.ndarray) -> None:
        self.code -= start * self.part
        self.range = self.part * width
        due = np.flatnonzero(self.range < 1 << 32)
        while len(due):
            self._read(due)
            due = due[self.range[due] < 1 << 32]


def _shape(n: int) -> tuple[int, int]:
    """Steps and lanes of a block of ``n`` ids."""
    steps = min(n, LANE_IDS, max(_SHORT_LANE, n // 1024))
    return steps, -(-n // steps)


def _windows(steps: int) -> Iterator[tuple[int, int]]:
    """Steps between updates of the model: few at first, as it knows nothing yet."""
    at = 0
    while at < steps:
        stop = min(steps, at + min(_REFRESH, max(1, at)))
        yield at, stop
        at = stop


def _encode(ids: np.ndarray) -> bytes:
    steps, lanes = _shape(len(ids))
    padded = np.zeros(steps * lanes, dtype=np.int64)
    padded[: len(ids)] = ids
    # Two rows of zeros stand before the first ids.
    table = np.zeros((steps + 2, lanes), dtype=np.int64)
    table[2:] = padded.reshape(lanes, steps).T
    model, coder = _Model(), _Writer(lanes, steps)
    for at, stop in _windows(steps):
        before, last, now = (table[at + i : stop + i].reshape(-1) for i in range(3))
        guess = _Guess(model, last, before)
        second, first = guess.second == now, guess.first == now
        start = np.where(second, 0, np.where(first, guess.one, guess.two + model.start.take(now) * guess.unit))
        width = np.where(second, guess.one, np.where(first, guess.two - guess.one, model.width.take(now) * guess.unit))
        for step in range(stop - at):
            coder.put(start[step * lanes : (step + 1) * lanes], width[step * lanes : (step + 1) * lanes])
        model.learn(guess, now)
    return coder.close()


def _decode(data: bytes, n: int) -> np.ndarray:
    steps, lanes = _shape(n)
    table = np.zeros((steps + 2, lanes), dtype=np.int64)
    model, coder = _Model(), _Reader(data, lanes)
    for at, stop in _windows(steps):
        ids = np.repeat(np.arange(_IDS, dtype=np.uint16), model.width)
        for step in range(at, stop):
            guess = _Guess(model, table[step + 1], table[step])
            value = coder.peek()
            second, first = value < guess.one, value < guess.two
            other = ids.take(((value - guess.two) / guess.unit).astype(np.int64), mode="clip")
            start = np.where(second, 0, np.where(first, guess.one, guess.two + model.start.take(other) * guess.unit))
            coder.take(start, np.where(second, guess.one, np.where(first, guess.two - guess.one, model.width.take(other) * guess.unit)))
            table[step + 2] = np.where(second, guess.second, np.where(first, guess.first, other))
        before, last, now = (table[at + i : stop + i].reshape(-1) for i in range(3))
        model.learn(_Guess(model, last, before), now)
    return table[2:].T.astype("<u4").reshape(-1)[:n]


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Cut ids below 65536 into equal blocks of at most ``BLOCK_IDS`` and compress each."""
    if len(ids) and int(ids.max()) >= _IDS:
        raise ValueError("ids must be below 65536")
    out: list[bytes] = []
    for part in np.array_split(ids.astype("<u4"), -(-len(ids) // BLOCK_IDS)) if len(ids) else []:
        out.append(np.array([(len(part), zlib.crc32(part.tobytes()))], dtype=_HEADER).tobytes() + _encode(part))
    return out


def decode_blocks(blocks: list[bytes]) -> list[np.ndarray]:
    """The ids of each block. Raises ``ValueError`` if a checksum does not hold."""
    out: list[np.ndarray] = []
    for block in blocks:
        head = np.frombuffer(block, dtype=_HEADER, count=1)[0]
        ids = _decode(block[_HEADER.itemsize :], int(head["ids"]))
        if zlib.crc32(ids.tobytes()) != int(head["crc"]):
            raise ValueError("a block of ids does not match its checksum")
        out.append(ids)
    return out
