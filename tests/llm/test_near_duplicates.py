from collections import defaultdict

from recordflow.llm.near_duplicates import drop_near_duplicates, near_duplicate_links
from tests.llm.conftest import made, passages


def grams(text: str | None, n: int = 5) -> frozenset:
    words = (text or "").encode().split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def brute_force(rows: list[tuple[int, str | None]], threshold: float) -> dict[int, tuple[int, int]]:
    """Class and number of links of each id."""
    sets = {i: grams(t) for i, t in rows}
    texts = {i: t or "" for i, t in rows}
    near = defaultdict(set)
    for i in sets:
        for j in sets:
            if i != j and (texts[i] == texts[j] or (sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9)):
                near[i].add(j)
    found = {}
    for i in sorted(sets):
        reached, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        found[i] = (min(reached), len(near[i]))
    return found


def test_links_equal_brute_force(spark, odd_rows):
    rows = list(dict(odd_rows).items()) + [(9000 + i, t) for i, t in enumerate(passages(3, 150, 200))]
    found = {r.doc_id: (r.class_id, r.links) for r in near_duplicate_links(made(spark, rows), recall=0.9999).collect()}
    assert found == brute_force(rows, 0.8)


def test_large_group_of_edited_copies(spark):
    base = passages(4, 1, 400)[0].split() + [f"w{i}" for i in range(200)]
    rows = []
    for i in range(700):
        words = list(base)
        words[i % len(words)] = f"edit{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicate_links(made(spark, rows), recall=0.9999).collect()
    assert {r.class_id for r in found} == {0}
    assert {r.links for r in found} == {699}


def test_no_pair_at_the_threshold_is_lost(spark):
    # One word of 49 differs: 40 of 50 runs of five words are shared.
    rows = []
    for i in range(1500):
        words = [f"{i}w{k}" for k in range(49)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:20], "other", *words[21:]]))]
    found = near_duplicate_links(made(spark, rows)).collect()
    assert [r.doc_id for r in found if r.class_id != r.doc_id // 2 * 2 or r.links != 1] == []


def test_one_of_each_class_stays(spark, odd_rows):
    rows = [*dict(odd_rows).items(), (None, "no id")]
    kept = drop_near_duplicates(made(spark, rows))
    assert kept.columns == made(spark, []).columns
    classes = {c for c, _ in brute_force([r for r in rows if r[0] is not None], 0.8).values()}
    assert {r.doc_id for r in kept.collect()} == classes | {None}


def test_no_documents(no_docs):
    assert near_duplicate_links(no_docs).count() == drop_near_duplicates(no_docs).count() == 0
