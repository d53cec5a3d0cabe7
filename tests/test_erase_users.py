"""Erasing users from envelope files. All envelopes are made up for the test."""

from __future__ import annotations

from pathlib import Path

import pytest

from recordflow.functions.bson import from_json
from recordflow.plans import envelopes
from recordflow.sources.envelopes import TERMINATOR, envelope_spans

LONG = from_json('{"a": "x\\u0000\\u0000\\u0000\\u0000\\n\\u0000\\u0000\\u0000\\u0000\\ny", "b": 1}')


def envelope(user: str, document: bytes) -> bytes:
    return user.encode() + b"\x07f" * 6 + b"\x07pre!" + document


def test_envelopes_end_where_their_documents_do():
    plain = envelope("ann", from_json('{"b": 1}')) + TERMINATOR
    whole = envelope("bob", LONG) + TERMINATOR
    swallowed = envelope("cid", from_json('{"n": 0}')[:-4]) + TERMINATOR
    # The length reaches over the next envelopes, but no valid document has it.
    wrong = envelope("dan", b"\xff\x00\x00\x00 no document") + TERMINATOR
    short, rest = b"eve\x07x" + TERMINATOR, b"fay"
    parts = [plain, whole, swallowed, wrong, short, TERMINATOR, plain, rest]
    data = b"".join(parts)
    found = list(envelope_spans(data))
    assert [data[a:b] for a, b, _ in found] == parts
    assert [k for *_, k in found] == [b"ann", b"bob", b"cid", b"dan", b"eve", b"", b"ann", b"fay"]
    assert list(envelope_spans(b"")) == []


def test_only_the_listed_users_go(spark, scratch):
    ann, bob = envelope("ann", LONG) + TERMINATOR, envelope("bob", LONG) + TERMINATOR
    rows = [("2015/a.dat", bytearray(ann + bob + ann)), ("2015/b.dat", bytearray(bob + b"tail")), ("c.dat", bytearray(ann)), ("empty.dat", bytearray())]
    files = spark.createDataFrame(rows, "file_path string, content binary")
    users = spark.createDataFrame([(bytearray(b"ann"),)], "user_key binary")
    for _ in range(2):
        report = envelopes.erase_envelopes(files, f"{scratch}/out", lambda found: found.join(users, "user_key", "left_semi"))
    assert {r.file_path: (r.erased, bytes(r.content)) for r in report.collect()} == {
        "2015/a.dat": (2, bob), "2015/b.dat": (0, bob + b"tail"), "c.dat": (1, b""), "empty.dat": (0, b"")
    }
    assert {r.file_path: bytes(r.content) for r in report.collect()} == {n: Path(scratch, "out", n).read_bytes() for n, _ in rows}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_archive_keeps_all_other_bytes(spark, data_dir, tables):
    folder = str(data_dir / tables)
    before = {r.file_path: bytes(r.content) for r in envelopes.envelope_files(spark, folder).collect()}
    found = envelopes.erase_users_from_envelopes(spark, folder).collect()
    assert {r.file_path for r in found} == set(before) and sum(r.erased for r in found) > 0
    for r in found:
        spans = list(envelope_spans(before[r.file_path]))
        kept = [before[r.file_path][a:b] for a, b, key in spans if key != b"u0000000001" and not key.endswith(b"7")]
        assert bytes(r.content) == b"".join(kept) and r.erased == len(spans) - len(kept)
