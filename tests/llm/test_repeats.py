"""Removal of repeated words and bytes against a plain count of all windows."""

from collections import Counter

import pytest

from recordflow.llm.byte_dedup import drop_repeated_bytes
from recordflow.llm.substring_dedup import drop_repeated_passages
from tests.llm.conftest import made, passages


def without_repeats(texts: list, window: int) -> list[tuple[int, int, list]]:
    """For each sequence its length, the number of symbols removed, and those left."""
    seen = Counter(tuple(t[i : i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = set()
        for i in range(len(t) - window + 1):
            if seen[tuple(t[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(t), len(gone), [s for i, s in enumerate(t) if i not in gone]))
    return out


@pytest.mark.parametrize("window", [7, 35])
def test_words_equal_brute_force(odd_docs, odd_rows, window):
    words = [(t or "").encode().split() for _, t in odd_rows]
    expected = [(i, n, gone, b" ".join(left).decode()) for (i, _), (n, gone, left) in zip(odd_rows, without_repeats(words, window), strict=True)]
    found = drop_repeated_passages(odd_docs, window=window)
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("length", [40, 400])
def test_bytes_equal_brute_force(spark, odd_rows, length):
    rows = [(i, t) for i, t in odd_rows if len(t or "") < 3000] + [(9000 + i, t) for i, t in enumerate(passages(2, 60, 120))] + [(1, "ab" * 900), (2, "x" * 399), (5, "x" * 400)]
    data = [(t or "").encode() for _, t in rows]
    expected = [(i, n, gone, bytes(left)) for (i, _), (n, gone, left) in zip(rows, without_repeats(data, length), strict=True)]
    found = drop_repeated_bytes(made(spark, rows), length=length).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == sorted(expected)
    for r in found:
        assert sum(s.stop - s.start for s in r.removed) == r.n_removed
        assert all(a.stop < b.start for a, b in zip(r.removed, r.removed[1:], strict=False))


def test_no_documents(no_docs):
    assert drop_repeated_passages(no_docs).count() == drop_repeated_bytes(no_docs).count() == 0
