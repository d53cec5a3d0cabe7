"""The change log of documents. The documents of the first test are made up."""

from __future__ import annotations

from datetime import datetime

import pytest

from recordflow.functions import bson as codec
from recordflow.operators.documents import field_values
from recordflow.plans import captures


def test_fields_added_removed_and_changed(spark, scratch):
    one, two = '"_id": {"$oid": "' + "0a" * 12 + '"}', '"_id": {"$oid": "' + "0b" * 12 + '"}'
    day = lambda d: datetime(2020, 1, d)
    made = [
        (5, day(1), "{" + one + ', "a": 5, "b": null, "same": [1]}'),
        (4, day(2), "{" + one + ', "same": [1], "a": {"$numberLong": "5"}, "c": "x"}'),
        (6, day(2), "{" + one + ', "same": [1], "a": {"$numberLong": "5"}, "c": "y"}'),
        (7, day(1), "{" + two + ', "a": 1}'),
    ]
    rows = [(i, at, bytearray(codec.from_json(text))) for i, at, text in made]
    docs = spark.createDataFrame(rows, "row_id long, captured_at timestamp, bson binary").withColumn("f", field_values("bson"))
    found = captures.field_changes(docs.select("row_id", "captured_at", "f.oid", "f.fields"), f"{scratch}/versions").collect()
    assert {(r.row_id, r.field): (r.prev_row_id, r.change, r.old_json is None, r.new_json is None) for r in found} == {
        (4, "a"): (5, "changed", False, False),
        (4, "b"): (5, "removed", False, True),
        (4, "c"): (5, "added", True, False),
        (6, "c"): (4, "changed", False, False),
    }
    assert {r.old_json for r in found if r.field == "b"} == {"null"} and {r.oid for r in found} == {"0a" * 12}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_log_equals_a_sequential_comparison(spark, data_dir, tables):
    folder, versions = str(data_dir / tables), {}
    for r in sorted(captures.captured(spark, folder).where("bson IS NOT NULL").collect(), key=lambda r: (r.captured_at, r.row_id)):
        try:
            values = codec.top_level_values(bytes(r.bson))
        except codec.BsonError:
            continue
        ident = values.get("_id", (b"", ""))[0]
        if ident[:1] == b"\x07":
            versions.setdefault(ident[1:].hex(), []).append((r.row_id, values))
    expected = set()
    for oid, held in versions.items():
        for (before, old), (row, new) in zip(held, held[1:], strict=False):
            for name in old.keys() | new.keys():
                a, b = old.get(name, (None, None)), new.get(name, (None, None))
                if a[0] != b[0]:
                    expected.add((row, name, oid, before, "added" if a[0] is None else "removed" if b[0] is None else "changed", a[1], b[1]))
    found = [tuple(r) for r in captures.document_change_log(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected and found
