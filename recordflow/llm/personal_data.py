"""Find e-mail addresses, IP addresses, card and phone numbers in texts.

Fixed patterns find the usual spellings. A character-level tagger, trained on
the spans that the patterns find and on copies of them with other values and
spellings, adds those written otherwise. All four kinds hold a digit, an at sign or the word "at", so
the tagger looks at the text around those: overlapping windows are scored, their
scores averaged, and the tags of the whole stretch decoded at once. A stretch
that ends inside a span is widened until the span has ended.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.rolling import text_batches
from recordflow.llm.tagger import Tagger, symbols

KINDS = ("email", "ip", "card", "phone")

# Training reads at most this many texts that hold a mark of personal data, none longer than MAX_TRAINING_CHARS.
TRAINING_TEXTS = 3_000
MAX_TRAINING_CHARS = 100_000
TRAINING_WINDOWS = 2_400

WINDOW = 64
MARGIN = 24

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looking back only after "at" was read spares a look at every other character.
_WORD_AT = "[Aa][Tt](?<![A-Za-z]..)(?![A-Za-z])"
_AT = f"(?:@|{_WORD_AT})"
_DOT = r"(?:\.|(?<![A-Za-z])[Dd][Oo][Tt](?![A-Za-z]))"
MARK = f"[0-9@]|{_WORD_AT}"
_SIGNS, _WORDS_AT = re.compile("[0-9@]+"), re.compile(_WORD_AT)
_SPELLED_EMAIL = re.compile(f"{_AT}.*{_DOT}", re.DOTALL)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def valid(kind: str, found: str) -> bool:
    """Whether a span can be of its kind, by its digits; spelling does not matter."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "email":
        return _SPELLED_EMAIL.search(found) is not None
    if kind == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by kind, then start: leftmost matches that do not overlap and are valid."""
    out = [("email", a, b) for a, b in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        out += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m.group())]
    return out


def _stretches(text: str) -> list[tuple[int, int]]:
    """The text around digits, at signs and the word "at", joined where it meets."""
    out: list[tuple[int, int]] = []
    # Two plain patterns are searched for much faster than one that joins them.
    for first, last in heapq.merge(*(map(re.Match.span, pattern.finditer(text)) for pattern in (_SIGNS, _WORDS_AT))):
        start, stop = max(0, first - MARGIN), min(len(text), last + MARGIN)
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], stop)
        else:
            out.append((start, stop))
    return out


def _respelled(kind: str, span: str, rng: np.random.Generator) -> str:
    """Another usual way to write the same data."""
    if kind == "email":
        at, dot = [(" @ ", "."), ("@ ", "."), (" (at) ", " (dot) "), (" at ", " dot ")][int(rng.integers(4))]
        name, _, host = span.partition("@")
        return name + at + host.replace(".", dot)
    if kind == "ip":
        return span.replace(".", " . ") if rng.random() < 0.5 else span.replace(".", "-")
    digits = re.sub("[^0-9]", "", span)
    mark = str(rng.choice([".", "/", " "]))
    if kind == "card":
        return mark.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return str(rng.choice(["00", "", "("])) + mark.join([digits[:-7], digits[-7:-4], digits[-4:]])


def _renewed(kind: str, span: str, words: list[str], rng: np.random.Generator) -> str:
    """The same form with other numbers or names, so that a few examples teach the form and not their values."""
    if kind == "email" and not words:
        return span
    if kind == "email":
        name, _, host = span.partition("@")
        first, dot, rest = host.partition(".")
        name, first = (re.sub("[A-Za-z]{3,}", lambda _: words[rng.integers(len(words))], part) for part in (name, first))
        return f"{name}@{first}{dot}{rest}"
    if kind == "ip":
        return ".".join(str(n) for n in rng.integers(0, 256, 4))
    return re.sub("[0-9]", lambda _: str(rng.integers(10)), span)


def _example(text: str, start: int, stop: int, spans: list[Span], words: list[str], rng: np.random.Generator) -> tuple[str, list[int]]:
    """The text of a stretch, its spans renewed and half of them respelled, and the tag of every character."""
    piece, tags, at = "", [], start
    for kind, a, b in spans:
        if a < at:
            continue
        found = _renewed(kind, text[a:b], words, rng)
        found = found if rng.random() < 0.5 else _respelled(kind, found, rng)
        first = 1 + 2 * KINDS.index(kind)
        piece += text[at:a] + found
        tags += [0] * (a - at) + [first] + [first + 1] * (len(found) - 1)
        at = b
    return piece + text[at:stop], tags + [0] * (stop - at)


def training_windows(texts: list[str], seed: int = 11, number: int = TRAINING_WINDOWS) -> tuple[np.ndarray, np.ndarray]:
    """``number`` windows around marks of personal data, with a tag for every character: 0, or two for each kind (first, later).

    Half of them hold spans, of all kinds alike, however rare these are in
    ``texts``; a stretch that is drawn again gets other values and spellings.
    """
    rng = np.random.default_rng(seed)
    held: dict[str, list] = {}
    for text in texts:
        spans = pattern_spans(text)
        for start, stop in _stretches(text):
            # Spans that cross an end are taken whole.
            across = [s for s in spans if s[1] < stop and start < s[2]]
            start, stop = min([start, *(s[1] for s in across)]), max([stop, *(s[2] for s in across)])
            inside = sorted((s for s in spans if start <= s[1] and s[2] <= stop), key=lambda s: s[1])
            for kind in {s[0] for s in inside} or {""}:
                held.setdefault(kind, []).append((text, start, stop, inside))
    if not held:
        return np.zeros((0, WINDOW), np.int64), np.zeros((0, WINDOW), np.int64)
    words = re.findall("[A-Za-z]{3,12}", " ".join(text[start:stop] for found in held.values() for text, start, stop, _ in found))
    plain, kinds = held.pop("", []), [k for k in KINDS if k in held]
    inputs, tags = np.zeros((number, WINDOW), np.int64), np.zeros((number, WINDOW), np.int64)
    for i in range(number):
        stretches = plain if not kinds or (plain and i % 2) else held[kinds[i // 2 % len(kinds)]]
        piece, marks = _example(*stretches[rng.integers(len(stretches))], words, rng)
        cut = int(rng.integers(0, max(1, len(piece) - WINDOW + 1)))
        window = symbols(piece[cut : cut + WINDOW])
        inputs[i, : len(window)], tags[i, : len(window)] = window, marks[cut : cut + WINDOW]
    return inputs, tags


def training_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", number: int = TRAINING_TEXTS) -> list[str]:
    """Up to ``number`` texts of ``docs`` that hold a mark of personal data, chosen by a hash of their id.

    They are counted first, so that each task sends its share and not ``number`` texts of its own.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    placed, marked = rows.withColumn("place", F.xxhash64("id")), F.col("text").rlike(MARK) & (F.length("text") <= MAX_TRAINING_CHARS)
    # A tenth and a hundred more than needed, as shares of a hash are not exact.
    share = (1.1 * number + 100) / max(1, placed.where(marked).count())
    # The hash goes first, so that few texts are searched again.
    near = placed.where(F.pmod("place", F.lit(1 << 40)) < int(min(1.0, share) * (1 << 40))).where(marked)
    return [r.text for r in near.orderBy("place", "text").limit(number).collect()]


def train_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Tagger:
    """Train on the windows of up to ``TRAINING_TEXTS`` texts of ``docs``."""
    tagger = Tagger(1 + 2 * len(KINDS))
    inputs, tags = training_windows(training_texts(docs, id_col, text_col))
    return tagger.fit(inputs, tags) if len(inputs) else tagger


def _tags(texts: list[str], places: list[tuple[int, int, int]], tagger: Tagger) -> list[np.ndarray]:
    """The tags of the characters of each place (text, start, stop)."""
    starts = [(p, at) for p, (_, a, b) in enumerate(places) for at in range(a, max(a + 1, b - WINDOW // 2), WINDOW // 2)]
    bounds = np.append(0, np.cumsum([b - a for _, a, b in places]))
    sums, seen = np.zeros((bounds[-1], len(tagger.p["bias"]))), np.zeros((bounds[-1], 1))
    for first in range(0, len(starts), 2048):
        part = starts[first : first + 2048]
        windows = [symbols(texts[places[p][0]][at : min(at + WINDOW, places[p][2])]) for p, at in part]
        inputs = np.zeros((len(part), WINDOW), np.int64)
        for row, window in zip(inputs, windows, strict=True):
            row[: len(window)] = window
        for (p, at), window, score in zip(part, windows, tagger.emissions(inputs), strict=True):
            begin = bounds[p] + at - places[p][1]
            sums[begin : begin + len(window)] += score[: len(window)]
            seen[begin : begin + len(window)] += 1
    sums /= np.maximum(seen, 1)
    return np.split(tagger.decode_all(sums, bounds), bounds[1:-1])


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Valid spans that the tagger finds in each text, by start; they do not overlap."""
    places = [(i, a, b) for i, text in enumerate(texts) for a, b in _stretches(text)]
    found: list[set[Span]] = [set() for _ in texts]
    more = WINDOW
    while places:
        wider = []
        for (i, a, b), path in zip(places, _tags(texts, places, tagger), strict=True):
            low, high = a - more * bool(path[0]), b + more * bool(path[-1])
            if max(low, 0) < a or min(high, len(texts[i])) > b:
                wider.append((i, max(low, 0), min(high, len(texts[i]))))
                continue
            for first in np.flatnonzero(path % 2 == 1).tolist():
                stop = first + 1
                while stop < len(path) and path[stop] == path[first] + 1:
                    stop += 1
                kind, span = KINDS[path[first] // 2], texts[i][a + first : a + stop]
                if valid(kind, span):
                    left = len(span) - len(span.lstrip())
                    found[i].add((kind, a + first + left, a + first + left + len(span.strip())))
        places, more = wider, 2 * more
    out: list[list[Span]] = [[] for _ in texts]
    for spans, kept in zip(found, out, strict=True):
        # Widened stretches may hold the same place twice: the longer span stays.
        for s in sorted(spans, key=lambda s: (s[1], -s[2])):
            if not kept or s[1] >= kept[-1][2]:
                kept.append(s)
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``base`` (spans of the fixed patterns) and ``added`` (further spans of the tagger).

    A span has ``kind``, ``start`` and ``stop``, in characters of the whole
    text. Added spans overlap no base span and hold digits that are valid for
    their kind. A null or empty text has no spans.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = batch.column("text").to_pylist()
            base = [pattern_spans(t) if t else [] for t in texts]
            added = [
                [s for s in found if not any(s[1] < b and a < s[2] for _, a, b in known)] for found, known in zip(tagged_spans(texts, tagger), base, strict=True)
            ]
            columns = [pa.array([[dict(zip(("kind", "start", "stop"), s, strict=True)) for s in spans] for spans in found], span) for found in (base, added)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "base", "added"])

    kind = docs.schema[id_col].dataType.simpleString()
    layout = "array<struct<kind: string, start: int, stop: int>>"
    # Texts without a mark need not leave the JVM.
    rows = docs.select(F.col(id_col).alias("id"), F.when(F.col(text_col).rlike(MARK), F.col(text_col)).otherwise("").alias("text"))
    return rows.mapInArrow(find, f"id {kind}, base {layout}, added {layout}").withColumnRenamed("id", id_col)
