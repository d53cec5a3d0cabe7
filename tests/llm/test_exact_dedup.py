from collections import defaultdict
from hashlib import sha256

from recordflow.llm.exact_dedup import drop_duplicates, mark_duplicates
from recordflow.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.conftest import duck_rows, rows_of
from tests.llm.conftest import made


def test_groups_equal_brute_force(odd_docs, odd_rows):
    groups = defaultdict(list)
    for i, text in odd_rows:
        groups[text or ""].append(i)
    expected = [
        (i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), sha256((t or "").encode()).hexdigest()) for i, t in odd_rows
    ]
    assert rows_of(mark_duplicates(odd_docs)) == sorted(expected, key=repr)


def test_one_row_of_each_text_stays(odd_docs, odd_rows):
    kept = drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    last: dict[str, int] = {}
    for i, text in odd_rows:
        last[text or ""] = max(i, last.get(text or "", i))
    assert sorted((r.text or "", r.doc_id) for r in kept.collect()) == sorted(last.items())


def test_rows_without_id_give_way(spark):
    found = mark_duplicates(made(spark, [(None, "a"), (4, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.group_size, r.kept) for r in found) == [(0, 1, True), (0, 2, False), (4, 2, True)]


def test_no_documents(no_docs):
    assert mark_duplicates(no_docs).count() == drop_duplicates(no_docs).count() == 0


def test_query_equals_sql(spark, sf01):
    assert rows_of(exact_duplicates(spark, sf01)) == duck_rows(sf01, EXACT_DUPLICATES_SQL)
