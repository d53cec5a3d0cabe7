"""Queries without reference SQL, checked against brute-force Python over the same tables."""

from __future__ import annotations

import collections
from pathlib import Path

import duckdb
import pytest

from recordflow.functions import bson as codec
from recordflow.plans import captures, envelopes, landing
from recordflow.sources.envelopes import cut_records
from tests.conftest import rows_of

TABLES = ["sf0.01", "odd"]


def duck(folder, sql):
    con = duckdb.connect()
    for p in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


@pytest.fixture(params=TABLES)
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_approx_distinct_keys_by_day(spark, folder):
    exact = dict(
        duck(
            folder,
            "SELECT CAST(regexp_extract(file_path, 'dt=([0-9-]+)/', 1) AS DATE), count(DISTINCT split_part(line, ',', 1)) FROM record_lines GROUP BY 1",
        )
    )
    got = {r.day: r.est_keys for r in landing.approx_distinct_keys_by_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_top_keys_bounds(spark, folder):
    counts = dict(duck(folder, "SELECT split_part(line, ',', 1), count(*) FROM record_lines GROUP BY 1"))
    n = sum(counts.values())
    got = {r.rec_key: r.est_lines for r in landing.approx_top_keys(spark, folder).collect()}
    for k, c in counts.items():
        if c > 0.02 * n:
            assert k in got
        if c < 0.01 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.005 * n


def test_approx_line_length_quantiles(spark, folder):
    lengths = sorted(r[0] for r in duck(folder, "SELECT octet_length(encode(line)) FROM record_lines"))

    def exact(q):
        return lengths[min(len(lengths) - 1, max(0, int(q * len(lengths)) - 1))]

    for r in landing.approx_line_length_quantiles(spark, folder).collect():
        assert exact(r.q - 0.01) <= r.len_bytes <= exact(r.q + 0.01)


def _captured(folder):
    return duck(folder, "SELECT row_id, collection, bson FROM bson_rows")


def _valid(b):
    if b is None:
        return None
    try:
        return codec.parse(b)
    except codec.BsonError:
        return None


def test_bson_validation_counts(spark, folder):
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for _, col, b in _captured(folder):
        w = want[col]
        w[0] += 1
        if b is None:
            w[1] += 1
        elif _valid(b) is None:
            w[2] += 1
        else:
            w[3] += 1
    got = {r.collection: [r.rows, r.null_rows, r.invalid_rows, r.valid_rows] for r in captures.bson_rows_validation(spark, folder).collect()}
    assert got == dict(want)


def test_document_id_dedup_and_distinct_ids(spark, folder):
    best = {}
    per_collection = collections.defaultdict(set)
    for rid, col, b in _captured(folder):
        items = _valid(b)
        if items is None:
            continue
        oid = codec.object_id(b)
        if oid is None:
            continue
        per_collection[col].add(oid)
        if oid not in best or rid > best[oid][0]:
            best[oid] = (rid, col)
    got = {r.oid: (r.row_id, r.collection) for r in captures.document_id_dedup(spark, folder).collect()}
    assert got == best
    est = {r.collection: r.est_ids for r in captures.approx_distinct_payload_ids(spark, folder).collect()}
    for col, ids in per_collection.items():
        assert abs(est[col] - len(ids)) <= 0.05 * len(ids)


def test_round_trip_all_same(spark, folder):
    rows = captures.bson_json_round_trip(spark, folder).collect()
    assert rows and all(r.same for r in rows)


def test_json_rows_dedup_by_id(spark, folder):
    best = {}
    for rid, text in duck(folder, "SELECT row_id, json FROM json_rows"):
        try:
            raw = codec.from_json(text)
        except codec.BsonError:
            continue
        oid = codec.object_id(raw)
        if oid is not None:
            best[oid] = max(best.get(oid, rid), rid)
    got = {r.oid: r.row_id for r in captures.json_rows_dedup_by_id(spark, folder).collect()}
    assert got == best


def test_payload_columns_from_json_and_bson_agree(spark, folder):
    cols = captures.bson_rows_payload_columns(spark, folder)
    for r in cols.limit(50).collect():
        raw = [b for rid, _, b in _captured(folder) if rid == r.row_id][0]
        fields = codec.payload_columns(raw)
        assert r.oid == fields["oid"] and r.n == fields["n"] and r.tags == fields["tags"]
    js = captures.json_rows_payload_columns(spark, folder)
    assert js.count() == sum(1 for _, t in duck(folder, "SELECT row_id, json FROM json_rows") if _converts(t))


def _converts(text):
    try:
        codec.from_json(text)
        return True
    except codec.BsonError:
        return False


def _records(folder):
    out = []
    for path, content in duck(folder, "SELECT file_path, content FROM envelope_files"):
        for off, rec in cut_records(bytes(content)):
            out.append((path, off, rec))
    return out


def _split(rec):
    parts = rec.split(b"\x07", 7)
    if len(parts) < 8:
        return None
    return [p.decode("utf-8", "replace") for p in parts[:7]], parts[7]


def _doc(payload):
    body = payload[4:] + b"\x00" * 4
    n = int.from_bytes(body[:4], "little", signed=True)
    if n < 5 or n > len(body):
        return None
    return body[:n]


def test_envelope_reports_match_brute_force(spark, folder):
    recs = _records(folder)
    reasons = collections.Counter()
    inventory = collections.Counter()
    profile = collections.defaultdict(lambda: [0, set()])
    latest = {}
    for path, off, rec in recs:
        sp = _split(rec)
        if sp is None:
            reasons["fields"] += 1
            continue
        fields, payload = sp
        prof = profile[fields[2]]
        prof[0] += 1
        prof[1].add(fields[0])
        cur = latest.get(fields[0])
        if cur is None or fields[3] > cur[1]:
            latest[fields[0]] = (fields[1], fields[3], path, off)
        doc = _doc(payload)
        if doc is None:
            reasons["length"] += 1
            continue
        try:
            types = set(codec.top_level_types(doc))
        except codec.BsonError:
            reasons["bson"] += 1
            continue
        reasons["ok"] += 1
        for t in types:
            inventory[t] += 1
    assert {r.reason: r.envelopes for r in envelopes.envelope_reject_summary(spark, folder).collect()} == dict(reasons)
    assert {(r.field, r.bson_type): r.docs for r in envelopes.payload_field_inventory(spark, folder).collect()} == dict(inventory)
    assert {r.c2: (r.envelopes, r.users) for r in envelopes.envelope_event_type_profile(spark, folder).collect()} == {
        k: (v[0], len(v[1])) for k, v in profile.items()
    }
    got = {r.c0: (r.c1, r.c3, r.file_path, r.byte_offset) for r in envelopes.envelope_latest_by_date(spark, folder).collect()}
    assert got == latest


def test_envelope_dedup_reports_match_brute_force(spark, folder):
    recs = sorted(_records(folder))
    last = {}
    copies = collections.defaultdict(lambda: [0, set()])
    for path, off, rec in recs:
        key = rec.split(b"\x07", 1)[0].decode("utf-8", "replace")
        last[key] = (path, off, rec)
        c = copies[rec]
        c[0] += 1
        c[1].add(path)
    got = {r.rec_key: (r.file_path, r.byte_offset, bytes(r.record)) for r in envelopes.envelope_last_raw_record(spark, folder).collect()}
    assert got == last
    dup = {bytes(r.record): (r.copies, r.files) for r in envelopes.exact_duplicate_envelopes(spark, folder).collect()}
    assert dup == {k: (v[0], len(v[1])) for k, v in copies.items() if v[0] >= 2}
    want = {}
    for key, (_, _, rec) in last.items():
        sp = _split(rec)
        if sp is None:
            continue
        doc = _doc(sp[1])
        if doc is None:
            continue
        try:
            want[sp[0][0]] = codec.to_json(doc)
        except codec.BsonError:
            continue
    conv = {r.c0: r.json for r in envelopes.envelopes_to_json(spark, folder).collect()}
    assert conv == want
    assert rows_of(envelopes.envelope_payload_columns(spark, folder).select("c0")) == sorted((k,) for k in want)


def test_envelope_resends_per_user(spark, folder):
    per = collections.defaultdict(collections.Counter)
    for _, _, rec in _records(folder):
        per[rec.split(b"\x07", 1)[0].decode("utf-8", "replace")][rec] += 1
    want = {k: (sum(c.values()), len(c), sum(c.values()) - len(c)) for k, c in per.items()}
    got = {r.rec_key: (r.envelopes, r.distinct_envelopes, r.resent) for r in envelopes.envelope_resends_per_user(spark, folder).collect()}
    assert got == want


def test_duplicate_keys_are_counted_without_a_copy_of_each_line_per_count(spark, tmp_path):
    # Made-up lines, one of them null.
    rows = [("f", 0, "a,1"), ("f", 4, "a,1"), ("g", 0, "a,2"), ("g", 4, "b,1"), ("g", 8, None), ("h", 0, None)]
    spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string").write.parquet(str(tmp_path / "record_lines.parquet"))
    report = landing.duplicate_key_report(spark, str(tmp_path))
    assert rows_of(report) == sorted([("a", 3, 2, 2), (None, 2, 0, 2)], key=repr)
    assert "Expand" not in report._jdf.queryExecution().optimizedPlan().toString()
