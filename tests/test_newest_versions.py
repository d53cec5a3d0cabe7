"""Jobs that keep the newest envelope or document, and the envelope history."""

from __future__ import annotations

from datetime import datetime

import pytest

from recordflow.plans import captures, envelopes
from tests.conftest import rows_of


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_latest_envelopes_follow_the_day_field(spark, data_dir, tables):
    folder = str(data_dir / tables)
    latest = {r.c0: (r.c1, r.c3) for r in envelopes.envelope_latest_by_date(spark, folder).collect()}
    found = envelopes.latest_envelopes_to_json(spark, folder).collect()
    assert found and len({r.c0 for r in found}) == len(found)
    assert all(latest[r.c0] == (r.c1, r.c3) for r in found)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_history_counts_every_valid_envelope(spark, data_dir, tables):
    folder = str(data_dir / tables)
    history = envelopes.envelope_history_to_parquet(spark, folder)
    assert dict(history.dtypes)["c3"] == "string"
    valid = envelopes.convert_all_envelopes(spark, folder).where("error IS NULL")
    found = history.collect()
    assert sum(r.copies for r in found) == valid.count()
    split = {(r.file_path, r.byte_offset): (r.c0, r.c3) for r in envelopes.split_envelopes(spark, folder).collect()}
    assert all(split[r.file_path, r.byte_offset] == (r.c0, r.c3) for r in found)


def test_newest_document_wins(spark):
    early, late = datetime(2015, 1, 1), datetime(2015, 1, 2)
    rows = [
        ("a", "bson", 9, early, b"1"), ("a", "json", 1, late, b"2"),
        ("b", "bson", 1, late, b"3"), ("b", "json", 2, late, b"4"),
        ("c", "bson", 5, late, b"5"), ("c", "json", 5, late, b"6"),
    ]
    docs = spark.createDataFrame(rows, "oid string, source string, row_id long, seen_at timestamp_ntz, bson binary")
    assert [(r.oid, bytes(r.bson)) for r in captures.newest_documents(docs).orderBy("oid").collect()] == [("a", b"2"), ("b", b"4"), ("c", b"5")]


def test_store_holds_each_document_once(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = rows_of(captures.merged_document_store(spark, folder).select("oid"))
    single = captures.document_id_dedup(spark, folder).select("oid").union(captures.json_rows_dedup_by_id(spark, folder).select("oid"))
    assert found == rows_of(single.distinct())
