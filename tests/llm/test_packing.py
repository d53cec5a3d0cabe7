import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordflow.llm.packing import best_fit, fillings, pack_documents, plan_sequences


def sequences(plan) -> int:
    return sum(copies for _, copies in plan)


def least_sequences(lengths: tuple[int, ...], capacity: int) -> int:
    """The optimum for a handful of lengths, by trying every place for each."""

    def place(i: int, rooms: tuple[int, ...]) -> int:
        if i == len(lengths):
            return len(rooms)
        options = [place(i + 1, (*rooms, capacity - lengths[i]))]
        options += [place(i + 1, tuple(r - lengths[i] * (j == k) for j, r in enumerate(rooms))) for k, r0 in enumerate(rooms) if r0 >= lengths[i]]
        return min(options)

    return place(0, ())


@pytest.mark.parametrize("seed", range(12))
def test_small_plans_are_optimal(seed):
    lengths = tuple(np.random.default_rng(seed).integers(1, 13, 7).tolist())
    counts = np.bincount(lengths, minlength=17)
    assert sequences(plan_sequences(counts, 16)) == least_sequences(lengths, 16)


def test_plan_of_thousands_of_few_lengths_is_optimal():
    # They fit exactly as 900+700+448, 850+850+348 and 800+800+448.
    counts = np.zeros(2049, dtype=np.int64)
    counts[[900, 700, 348]], counts[[850, 800, 448]] = 2000, 4000
    assert sequences(plan_sequences(counts, 2048)) == 6000


def test_fillings_are_all_undominated_ones():
    for seed in range(30):
        rng = np.random.default_rng(seed)
        counts, room = np.append(0, rng.integers(0, 3, 7)), int(rng.integers(0, 16))
        expected = set()
        for taken in product(*(range(c + 1) for c in counts)):
            waste = room - sum(n * k for n, k in enumerate(taken))
            if waste >= 0 and not any(taken[n] < counts[n] for n in range(1, min(waste, 7) + 1)):
                expected.add(taken)
        found = [tuple(np.bincount(f, minlength=8).tolist()) if f else (0,) * 8 for f in fillings(counts, room)]
        assert len(found) == len(set(found)) and set(found) == expected


@pytest.mark.parametrize("seed", range(4))
def test_plans_hold_every_document_and_beat_best_fit(seed):
    rng = np.random.default_rng(seed)
    counts = rng.integers(0, 300, 2049) * (rng.random(2049) < 0.3)
    counts[0] = 0
    plan = plan_sequences(counts, 2048)
    placed = np.zeros_like(counts)
    for lengths, copies in plan:
        assert sum(lengths) <= 2048 and copies > 0
        np.add.at(placed, list(lengths), copies)
    assert np.array_equal(placed, counts)
    assert -(-int(counts @ np.arange(2049)) // 2048) <= sequences(plan) <= sequences(best_fit(counts, 2048))


def test_pieces_fill_sequences_without_gaps(odd_docs, odd_rows, tokenizer):
    found = pack_documents(odd_docs, tokenizer, end_id=0, capacity=128).collect()
    plain, expected = Tokenizer.from_file(tokenizer), []
    for i, text in odd_rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        edges = [0, *range(len(ids) - 128 * ((len(ids) - 1) // 128), len(ids) + 1, 128)]
        expected += [(i, p, a, b - a, zlib.crc32(ids[a:b].tobytes())) for p, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128


def test_no_documents(no_docs, tokenizer):
    assert pack_documents(no_docs, tokenizer, end_id=0).count() == 0
