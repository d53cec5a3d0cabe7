"""The fixed patterns against plain regular expressions, and what the tagger adds. All data are made up."""

import itertools
import random
import re

import numpy as np

from recordflow.llm.personal_data import (
    KINDS,
    MARK,
    _respelled,
    _stretches,
    find_personal_data,
    luhn,
    pattern_spans,
    tagged_spans,
    train_tagger,
    training_texts,
    training_windows,
)
from recordflow.llm.tagger import Tagger
from tests.llm.conftest import made

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, found: str) -> bool:
    digits = re.sub(r"[^0-9]", "", found)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in found.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def test_patterns_equal_plain_expressions():
    rng = random.Random(6)
    parts = ["@", "@", ".", "a.b", "-", "+", " ", "x", "1", "25", "255.", "(", ")", "4111 1111 1111 1111", "+49 30 ", "é", "\n", "me@x.org", "10.0.0.1", "0005"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        expected = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if holds(k, m.group())]
        assert pattern_spans(text) == expected, text


def test_check_digit():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_gradients_follow_the_likelihood():
    tagger, rng = Tagger(3, embed=3, hidden=2), np.random.default_rng(1)
    ids, tags = rng.integers(0, 97, (2, 5)), rng.integers(0, 3, (2, 5))

    def loss() -> float:
        total = 0.0
        for scores, right in zip(tagger.emissions(ids), tags, strict=True):
            paths = np.indices((3,) * 5).reshape(5, -1).T
            value = lambda p: scores[np.arange(5), p].sum() + tagger.p["moves"][p[:-1], p[1:]].sum()
            total += np.log(sum(np.exp(value(p)) for p in paths)) - value(right)
        return total

    for name, grad in tagger._gradients(ids, tags).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        tagger.p[name][at] += 1e-5
        above = loss()
        tagger.p[name][at] -= 2e-5
        below = loss()
        tagger.p[name][at] += 1e-5
        assert abs((above - below) / 2e-5 - grad[at]) < 1e-4, name


def test_texts_decoded_together_get_their_own_best_tags():
    tagger, rng = Tagger(3, embed=3, hidden=2), np.random.default_rng(4)
    tagger.p["moves"] = rng.normal(0, 1, (3, 3))
    several = [rng.normal(0, 1, (size, 3)) for size in (4, 1, 6, 4, 2)]
    found = tagger.decode_all(np.concatenate(several), np.array([0, 4, 5, 11, 15, 17]))
    value = lambda scores, p: sum(row[k] for row, k in zip(scores, p, strict=True)) + sum(tagger.p["moves"][a, b] for a, b in itertools.pairwise(p))
    best = [max(itertools.product(range(3), repeat=len(scores)), key=lambda p, scores=scores: value(scores, p)) for scores in several]
    assert found.tolist() == [tag for path in best for tag in path]
    assert [tuple(tagger.decode(scores).tolist()) for scores in several] == best


def test_scoring_agrees_with_the_states_of_training():
    tagger, ids = Tagger(3), np.random.default_rng(1).integers(0, 97, (4, 9))
    states = np.concatenate([tagger._run(tagger.p["embed"][ids], side)[0] for side in "fb"], axis=2)
    assert np.allclose(tagger.emissions(ids), states @ tagger.p["out"] + tagger.p["bias"], rtol=0, atol=1e-12)


def test_marks_are_digits_signs_and_the_word_at():
    gap = "-" * 60
    for text, marks in (("cat atom bat", 0), ("at", 1), ("x" + gap + "At" + gap + "2024" + gap + "@", 3), ("at 7", 1), ("é at\n", 1), ("", 0)):
        assert len(_stretches(text)) == marks, text
        assert (re.search(MARK, text) is not None) == (marks > 0), text


def test_spans_are_whole_however_long_and_without_an_at_sign():
    class Lines(Tagger):
        """Tags each line as an address that begins with its capital A."""

        def emissions(self, ids):
            return 9.0 * np.eye(9)[np.where(ids == 96, 0, np.where(ids == 33, 1, 2))]

    for address in ("Anna.schmidt @ informatik.uni-heidelberg.de", "Anna (at) host (dot) org", "Anna @ " + "long-" * 60 + "name.org"):
        text = "\n" * 70 + address + "\n" * 70
        assert tagged_spans([text], Lines(9)) == [[("email", 70, 70 + len(address))]]


def test_training_windows_hold_every_kind_alike():
    rare = "Call +49 30 1234567 now."
    texts = ["Mail a.b@host.org or see 10.0.0.1 today."] * 300 + [rare] + ["In 1999 there were 12 of them."] * 300
    inputs, tags = training_windows(texts, number=400)
    assert inputs.shape == tags.shape and len(tags) == 400 and 180 <= (tags > 0).any(axis=1).sum() <= 200
    held = [int((tags == 1 + 2 * KINDS.index(kind)).any(axis=1).sum()) for kind in ("email", "ip", "phone")]
    assert min(held) >= 60
    assert training_windows(["no marks here"])[0].shape == training_windows([])[0].shape == (0, 64)


def test_training_texts_are_bounded_and_few_leave_each_task(spark, no_docs):
    docs = made(spark, [(i, f"room {i}" if i % 2 else "no mark") for i in range(20_000)])
    texts = training_texts(docs, number=500)
    assert len(set(texts)) == 500 and all(t.startswith("room") for t in texts)
    assert sorted(training_texts(docs, number=10_001)) == sorted(f"room {i}" for i in range(1, 20_000, 2))
    assert training_texts(no_docs) == []


def test_tagger_finds_respelled_data_in_texts_it_has_not_seen(spark, sf01):
    """Trained on four fifths of the documents, it finds most respelled spans in the others, and leaves the rest alone."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").where("text IS NOT NULL")
    tagger, rng = train_tagger(docs.where("doc_id % 5 != 0")), np.random.default_rng(2)
    texts, respelled, places = [r.text for r in docs.where("doc_id % 5 = 0").collect()], [], []
    for text in texts:
        for kind, a, b in pattern_spans(text):
            other, before = _respelled(kind, text[a:b], rng), text[max(0, a - 150) : a]
            respelled.append(before + other + text[b : b + 150])
            places.append((kind, len(before), len(before) + len(other)))
    hits = [place in found for place, found in zip(places, tagged_spans(respelled, tagger), strict=True)]
    assert len(hits) >= 10 and sum(hits) >= 0.7 * len(hits)
    added = [s for t, found in zip(texts, tagged_spans(texts, tagger), strict=True) for s in found if not any(s[1] < b and a < s[2] for _, a, b in pattern_spans(t))]
    assert len(added) <= 0.02 * len(texts)


def test_tagger_adds_other_spellings(spark, odd_docs, no_docs, odd_rows):
    rng = random.Random(7)
    person = lambda: "".join(rng.choices("abcdefghij", k=6))
    spelled = [f"Please write to {person()}@{person()}.org or call +49 30 {rng.randint(1000000, 9999999)} before {rng.randint(2, 28)} May." for _ in range(600)]
    tagger = train_tagger(made(spark, list(enumerate(spelled))))
    texts = [f"Please write to {person()} @ {person()}.org before {rng.randint(2, 28)} May." for _ in range(50)]
    found = find_personal_data(made(spark, list(enumerate(texts))), tagger).collect()
    assert not any(r.base for r in found)
    hits = [texts[r.doc_id][s.start : s.stop] for r in found for s in r.added if s.kind == "email"]
    assert len(hits) >= 25 and all(" @ " in h or "@" in h for h in hits)
    assert find_personal_data(odd_docs, tagger).count() == len(odd_rows)
    assert find_personal_data(no_docs, tagger).count() == 0
