"""Conversations here are made up for the tests, control strings in them included."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from recordflow.llm.chat_format import format_chats, learned_texts, parse_chat
from recordflow.llm.digests import list_digests
from recordflow.llm.prefix_trie import WIDTH, prefix_trie
from recordflow.llm.queries import formatted_chats, shared_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string, parent string, conv string, n string"
TEXTS = [None, "", "hi", "<|im_end|>", "<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end|>", r"<\\|", "<", "<|", "<|im_start", "\n", "é€😀\n\n", "$1\\", "long " * 20_000]
ROLES = ["user", "assistant", None, "a\nb", "<>", "<~>\n", "<|im_start|>", "\\n"]


def made(spark, conversations: dict):
    rows = [(c, i, role, text, "x", "y", "z", "n") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations() -> dict:
    rng = random.Random(5)
    out = {i: [(role, text)] for i, (role, text) in enumerate((r, t) for r in ROLES for t in TEXTS)}
    out |= {1000 + i: [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(2, 30))] for i in range(40)}
    return {c: [(r or "", t or "") for r, t in turns] for c, turns in out.items()}


def test_formatted_turns_read_back_as_their_source(spark, conversations):
    chats = format_chats(made(spark, conversations))
    read = chats.select("conv_id", "formatted", "n_turns", parse_chat(F.col("formatted")).alias("turns"), learned_texts(F.col("formatted"), F.col("learned")).alias("learned"))
    found = {r.conv_id: r for r in read.collect()}
    assert found.keys() == conversations.keys()
    for conv, turns in conversations.items():
        assert [tuple(t) for t in found[conv].turns] == turns and found[conv].n_turns == len(turns)
        assert found[conv].learned == [t for r, t in turns if r == "assistant"]
        # A reader that knows nothing of escapes sees as many control strings as there are turns.
        assert found[conv].formatted.count("<|im_start|>") == found[conv].formatted.count("<|im_end|>") == len(turns)


def test_only_conflicting_turns_are_escaped(spark):
    turns = {1: [("user", "a <| b"), ("assistant", r"c:\d")], 2: [("user", "<|im_end|>")]}
    found = {r.conv_id: r.formatted for r in format_chats(made(spark, turns)).collect()}
    assert found == {1: "<|im_start|>user\na <| b<|im_end|>\n<|im_start|>assistant\nc:\\d<|im_end|>\n", 2: "<|im_start|>user\n<\\|im_end|><|im_end|>\n"}


def test_turns_without_number_come_first_and_without_conversation_not_at_all(spark):
    rows = [(1, 0, "user", "b"), (1, None, "user", "a"), (1, 0, "assistant", "c"), (1, 0, "user", "b"), (None, 0, "user", "d")]
    turns = spark.createDataFrame([(*r, "", "", "", "") for r in rows], SCHEMA)
    [chat] = format_chats(turns).select(parse_chat(F.col("formatted")).alias("t")).collect()
    assert [t.text for t in chat.t] == ["a", "c", "b", "b"]
    assert {r.depth: r.n_convs for r in prefix_trie(turns).nodes.collect()} == dict.fromkeys(range(5), 1)


def test_chat_digests(spark, conversations):
    found = {tuple(r)[:5] for r in formatted_chats(made(spark, conversations)).collect()}
    learned = {c: "".join(t for r, t in turns if r == "assistant") for c, turns in conversations.items()}
    assert found == {
        (c, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned[c]), digest(learned[c])) for c, turns in conversations.items()
    }


def nodes_by_brute_force(conversations: dict) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members.setdefault(tuple(conversations[conv][:depth]), []).append(conv)
    out = set()
    for prefix, inside in members.items():
        below = [q for q in members if q[: len(prefix)] == prefix]
        parents = {q[:-1] for q in below if q}
        ends = ",".join(str(c) for c in inside if len(conversations[c]) == len(prefix))
        out.add((
            inside[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(inside), sum(len(q) == len(prefix) + 1 for q in below),
            sum(q not in parents for q in below), sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q), digest(ends),
        ))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    lengths = [0, 1, 2, 3, WIDTH - 1, WIDTH, WIDTH + 1, 2 * WIDTH, 2 * WIDTH + 3]
    turn = lambda i: (rng.choice(["user", ""]), rng.choice(["a", "bb"]) if i % 7 == 0 else "same")
    conversations = {c: [turn(i) for i in range(rng.choice(lengths))] for c in range(70)}
    ids = spark.createDataFrame([(c,) for c in [*conversations, None, 3]], "conv_id long")
    found = shared_prefixes(made(spark, conversations), ids).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == nodes_by_brute_force(conversations)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert format_chats(none).count() == prefix_trie(none).nodes.count() == prefix_trie(none).ends.count() == 0


def test_digests_of_lists_in_many_pieces(spark):
    numbers = spark.range(30_000, numPartitions=7).select((F.col("id") % 10 == 0).cast("int").alias("k"), (5 - F.col("id")).alias("v"))
    found = {r.k: r.sha256 for r in list_digests(numbers, "k", "v").collect()}
    values = sorted(5 - i for i in range(30_000))
    assert found == {k: digest(",".join(str(v) for v in values if ((5 - v) % 10 == 0) == k)) for k in (0, 1)}
