"""Envelope framing, splitting, document extraction and the envelope job."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordflow.functions import bson as codec
from recordflow.operators.envelopes import FIELD_NAMES, extract_document, split_envelope
from recordflow.plans.envelopes import envelopes_to_json_job, last_per_key
from recordflow.sources import envelopes as envelope_source
from recordflow.sources.envelopes import TERMINATOR, cut_records, cut_records_by_length, frame_records, frame_records_by_length

INT_DOC = bytes.fromhex("0c0000001061000100000000")
STRING_DOC = bytes.fromhex("160000000268656c6c6f0006000000776f726c640000")
DELIM_DOC = bytes.fromhex("13000000106100070000001062000a00000000")
DOUBLE_DOC = bytes.fromhex("14000000016400000000000000f83f0874000100")
COLLISION_DOC = bytes.fromhex("0f000000106100000000000a620000")


def envelope(key: str, doc: bytes, fields=None, prefix=b"\xde\xad\xbe\xef") -> bytes:
    fields = fields or [key, "1", "Login", "2015-01-01", "node-1", "", ""]
    return b"\x07".join(f.encode() for f in fields) + b"\x07" + prefix + doc


def test_cut_records_rebuilds_the_file():
    data = envelope("u1", STRING_DOC) + TERMINATOR + TERMINATOR + envelope("u2", INT_DOC) + TERMINATOR + b"tail"
    recs = list(cut_records(data))
    assert [r for _, r in recs][1] == b""
    rebuilt = b"".join(r + TERMINATOR for _, r in recs[:-1]) + recs[-1][1]
    assert rebuilt == data
    assert all(data[o : o + len(r)] == r for o, r in recs)


def brute_cut(data: bytes):
    out, pos = [], 0
    while pos < len(data):
        i = data.find(TERMINATOR, pos)
        if i < 0:
            out.append((pos, data[pos:]))
            break
        out.append((pos, data[pos:i]))
        pos = i + 5
    return out


def test_framing_matches_brute_force_on_the_table(spark, sf01):
    files = spark.read.parquet(f"{sf01}/envelope_files.parquet").select("file_path", "content")
    got = sorted((r.file_path, r.byte_offset, bytes(r.record)) for r in frame_records(files).collect())
    want = sorted((r.file_path, o, rec) for r in files.collect() for o, rec in brute_cut(bytes(r.content)))
    assert got == want


def test_framing_does_not_depend_on_partitioning(spark):
    rows = [(f"f{i}", envelope(f"u{i}", STRING_DOC) + TERMINATOR + envelope("u9", INT_DOC)) for i in range(12)]
    df = spark.createDataFrame(rows, "file_path string, content binary")
    a = sorted(map(tuple, frame_records(df).collect()))
    b = sorted(map(tuple, frame_records(df.repartition(7)).collect()))
    assert a == b and len(a) == 24


def test_split_fields_and_payload_keep_bel_lf_and_bytes(spark):
    recs = [envelope("u1", DELIM_DOC), envelope("u2", DOUBLE_DOC), b"a\x07b\x07c"]
    df = spark.createDataFrame([("f", i, r) for i, r in enumerate(recs)], "file_path string, byte_offset long, record binary")
    rows = {r.byte_offset: r for r in split_envelope(df).collect()}
    assert bytes(rows[0].payload) == b"\xde\xad\xbe\xef" + DELIM_DOC
    assert bytes(rows[1].payload) == b"\xde\xad\xbe\xef" + DOUBLE_DOC
    assert [rows[0][c] for c in FIELD_NAMES] == ["u1", "1", "Login", "2015-01-01", "node-1", "", ""]
    assert rows[2].error and rows[2].c0 is None and rows[2].payload is None


def test_extract_document_both_terminator_layouts(spark):
    payloads = [b"1234" + INT_DOC, b"1234" + INT_DOC[:-4], b"12", b"1234" + b"\xff\x00\x00\x00" + INT_DOC]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p binary")
    got = {r.i: (r.x.doc, r.x.error) for r in df.select("i", extract_document(F.col("p")).alias("x")).collect()}
    assert bytes(got[0][0]) == INT_DOC and bytes(got[1][0]) == INT_DOC
    assert got[2][0] is None and got[2][1]
    assert got[3][0] is None and got[3][1]


def test_length_framing_keeps_documents_with_terminator_bytes():
    data = envelope("u1", COLLISION_DOC) + TERMINATOR + envelope("u2", INT_DOC[:-4]) + TERMINATOR + b"x\x07y" + TERMINATOR + envelope("u3", STRING_DOC)
    recs = list(cut_records_by_length(data))
    assert recs[0] == (0, envelope("u1", COLLISION_DOC), None)
    assert recs[1][1] == envelope("u2", INT_DOC[:-4]) and recs[1][2] is None
    assert recs[2][1] == b"x\x07y" and recs[2][2]
    assert recs[3][1] == envelope("u3", STRING_DOC) and recs[3][2] is None
    split = list(cut_records(data))
    assert len(split) == 5


def test_envelope_job_keeps_last_per_key_and_rejects(spark, scratch):
    data = (
        envelope("u1", INT_DOC)
        + TERMINATOR
        + envelope("u2", DELIM_DOC)
        + TERMINATOR
        + envelope("u1", STRING_DOC)
        + TERMINATOR
        + b"short\x07record"
        + TERMINATOR
        + envelope("u3", INT_DOC[:-4])
        + TERMINATOR
        + envelope("u4", COLLISION_DOC)
        + TERMINATOR
        + envelope("u5", STRING_DOC)
    )
    files = spark.createDataFrame([("inbox/a.dat", data)], "file_path string, content binary")
    out = os.path.join(scratch, "job")
    rows = {r.c0: r for r in envelopes_to_json_job(frame_records(files), out).collect()}
    assert rows["u1"].json == '{"hello":"world"}'
    assert rows["u2"].json == '{"a":7,"b":10}'
    assert rows["u3"].json == '{"a":1}'
    assert rows["u5"].json == '{"hello":"world"}'
    assert "u4" not in rows and "short" not in rows
    text = sorted(r.value for r in spark.read.text(os.path.join(out, "lines")).collect())
    assert "u1\x071\x07Login\x072015-01-01\x07node-1\x07\x07\x07{\"hello\":\"world\"}" in text
    assert not any(t.startswith("\t") for t in text)
    rejects = spark.read.parquet(os.path.join(out, "rejects")).collect()
    assert {r.rec_key for r in rejects} >= {"short", "u4"}
    with_length = {r.c0 for r in envelopes_to_json_job(frame_records_by_length(files).where("error IS NULL").drop("error"), os.path.join(scratch, "len")).collect()}
    assert "u4" in with_length


def test_last_per_key_uses_file_then_offset(spark):
    recs = [("b.dat", 0, b"k\x07new"), ("a.dat", 99, b"k\x07old"), ("b.dat", 5, b"k\x07newest")]
    df = spark.createDataFrame(recs, "file_path string, byte_offset long, record binary")
    assert bytes(last_per_key(df).collect()[0].record) == b"k\x07newest"


def test_real_documents_convert(spark, sf01):
    files = spark.read.parquet(f"{sf01}/envelope_files.parquet").select("file_path", "content")
    docs = split_envelope(frame_records(files)).where("error IS NULL").select(extract_document(F.col("payload")).alias("x"))
    ok = [bytes(r.x.doc) for r in docs.collect() if r.x.doc is not None]
    assert ok
    good = 0
    for d in ok:
        try:
            codec.to_json(d)
            good += 1
        except codec.BsonError:
            pass
    assert good > 0.9 * len(ok)
    assert pq is not None


def test_byte_range_reader_matches_whole_file_framing(spark, sf01, scratch):
    from recordflow.sources.envelopes import read_envelope_records

    files = spark.read.parquet(f"{sf01}/envelope_files.parquet").select("file_path", "content")
    root = os.path.join(scratch, "raw")
    for r in files.collect():
        target = os.path.join(root, r.file_path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(bytes(r.content))
    want = sorted((r.file_path, r.byte_offset, bytes(r.record)) for r in frame_records(files).collect())
    for split in (997, 4096, 65536, 1 << 27):
        got = sorted((r.file_path, r.byte_offset, bytes(r.record)) for r in read_envelope_records(spark, root, split).collect())
        assert got == want, split


def test_invalid_utf8_in_key_and_fields_becomes_replacement(spark):
    rec = b"u\xff1\x07\xc3\x07Login\x07d\x07n\x07\x07\x07" + b"1234" + INT_DOC
    df = spark.createDataFrame([("f", 0, rec)], "file_path string, byte_offset long, record binary")
    row = split_envelope(df).collect()[0]
    assert row.c0 == b"u\xff1".decode("utf-8", "replace") and row.c1 == "�"
    assert last_per_key(df).collect()[0].rec_key == "u�1"


@pytest.mark.parametrize("by_length", [False, True])
def test_batches_of_long_records_are_bounded_by_their_bytes(by_length, monkeypatch):
    monkeypatch.setattr(envelope_source, "_BATCH_BYTES", 1000)
    content = b"".join(b"u\x07" + b"x" * 400 + TERMINATOR for _ in range(50))
    files = pa.RecordBatch.from_pydict({"file_path": ["f"], "content": [content]})
    batches = list(envelope_source._framer(by_length, TERMINATOR)(iter([files])))
    assert sum(b.num_rows for b in batches) == 50
    assert max(b.num_rows for b in batches) == 3
