import random

from recordflow.llm.decontaminate import drop_contaminated, find_benchmark_passages
from tests.llm.conftest import made

WORDS = [f"w{i}" for i in range(5000)]


def test_passages_are_found_with_words_replaced(spark):
    rng = random.Random(5)
    items = [(i, " ".join(rng.choices(WORDS, k=40))) for i in range(30)]
    rows, expected = [], set()
    for i in range(300):
        body = rng.choices(WORDS, k=80)
        if i % 3 == 0:
            item, at = rng.randrange(30), rng.randint(0, 27)
            passage = items[item][1].split()[at : at + 13]
            for place in rng.sample(range(13), 2):
                passage[place] = "other"
            body[30:30] = passage
            expected.add((i, item))
        rows.append((i, ", ".join(body).upper()))
    benchmark = spark.createDataFrame([*items, (98, None), (99, ""), (None, items[0][1]), items[1]], "item_id long, text string")
    docs = made(spark, [*rows, (900, None), (901, ""), (None, items[2][1]), rows[0]])
    found = find_benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert len(found) == len(expected)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - {i for i, _ in expected} | {900, 901, None}


def test_short_items_and_places(spark):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight"), (2, "one two three")], "item_id long, text string")
    docs = made(spark, [(1, "zero one two three four five six seven eight nine"), (2, "one two three four five six seven"), (3, "three four five six seven eight nine ten")])
    assert [tuple(r) for r in find_benchmark_passages(docs, benchmark).collect()] == [(1, 1, 1, 8, 8)]


def test_no_documents(spark, no_docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(no_docs, benchmark).count() == drop_contaminated(no_docs, benchmark).count() == 0


def test_scripts_without_spaces_are_compared_by_character(spark):
    item = "".join(chr(0x4E00 + 7 * i) for i in range(20))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = made(spark, [(1, f"abc{item[2:17]}def"), (2, item[::-1]), (3, item[:6])])
    assert [r.doc_id for r in find_benchmark_passages(docs, benchmark).collect()] == [1]
