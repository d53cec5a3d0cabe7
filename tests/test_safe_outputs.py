"""Inputs are never overwritten, previous outputs survive a failure, and every reject is reported."""

from __future__ import annotations

import math
import os
import struct
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from recordflow.operators.dedup import dedup_latest
from recordflow.operators.documents import bson_to_json, json_to_bson, payload_columns
from recordflow.plans import jobs
from recordflow.plans.envelopes import envelopes_to_json_job
from recordflow.sinks.documents import write_json_documents
from recordflow.sinks.files import write_lines
from recordflow.sinks.paths import OverlappingPathError
from recordflow.sources.envelopes import frame_records_by_length
from recordflow.sources.lines import read_lines

LINES = "file_path string, byte_offset bigint, line string"


def test_output_over_its_own_input_is_refused(spark, scratch):
    source = Path(scratch, "in")
    source.mkdir()
    (source / "a.csv").write_text("1,a\n1,b\n")
    for job in (jobs.dedup_text, jobs.dedup_sequence_file, jobs.records_to_sequence_file, jobs.text_to_parquet):
        with pytest.raises(OverlappingPathError):
            job(read_lines(spark, str(source)), str(source))
    assert (source / "a.csv").read_text() == "1,a\n1,b\n"


def test_failed_rerun_keeps_the_previous_output(spark, scratch):
    out = os.path.join(scratch, "out")
    rows = spark.createDataFrame([("a",), ("b",)], "line string")
    write_lines(rows, out, value="line")
    with pytest.raises(Exception, match="stopped"):
        write_lines(rows, out, value=F.raise_error(F.lit("stopped")).cast("string"))
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["a", "b"]


def test_empty_shards_get_no_file(spark, scratch):
    out = os.path.join(scratch, "out")
    jobs.dedup_text(spark.createDataFrame([("f", 0, "b,1")], LINES), out, shards=3, inputs=[])
    assert len(list(Path(out).glob("part-*"))) == 1


def test_files_are_sorted_without_a_single_output_task(spark, scratch):
    out = os.path.join(scratch, "out")
    lines = spark.createDataFrame([("f", i, f"{i * 7919 % 4001},x") for i in range(4000)], LINES)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.dedup_text(lines, out, shards=None, inputs=[])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [[line.split(",")[0] for line in p.read_text().splitlines()] for p in Path(out).glob("part-*")]
    assert len(files) > 1 and sum(map(len, files)) == 4000
    assert all(keys == sorted(keys) for keys in files)


def test_rejected_records_are_returned(spark, scratch):
    lines = spark.createDataFrame([("f", 0, "1\ta\tb"), ("f", 9, "x\ta\tb"), ("f", 20, "2\ta")], LINES)
    rejects = jobs.records_to_sequence_file(lines, os.path.join(scratch, "out"), inputs=[])
    assert sorted((r.byte_offset, r.reason) for r in rejects.collect()) == [(9, "id"), (20, "fields")]


def test_unframed_envelopes_are_reported(spark, scratch):
    # A made-up envelope with an empty document, and one that declares an impossible length.
    head = b"\x07".join([b"u1", b"1", b"view", b"2015-01-01", b"n", b"", b"", b"\0\0\0\0"])
    content = head + struct.pack("<i", 5) + b"\0" + b"\0\0\0\0\n" + head.replace(b"u1", b"u2") + struct.pack("<i", 3) + b"\0\0\0\0\0\n"
    framed = frame_records_by_length(spark.createDataFrame([("f", bytearray(content))], "file_path string, content binary"))
    bad = framed.where("error IS NOT NULL")
    assert bad.count() == 1
    out = os.path.join(scratch, "out")
    good = envelopes_to_json_job(framed.where("error IS NULL").drop("error"), out, rejected=bad)
    assert [r.c0 for r in good.collect()] == ["u1"]
    assert spark.read.parquet(f"{out}/rejects").count() == 1


def test_documents_of_one_name_are_refused(spark, scratch):
    docs = spark.createDataFrame([("a", "{}"), ("a", "{}"), ("b", "{}")], "name string, json string")
    with pytest.raises(ValueError, match="unique"):
        write_json_documents(docs, os.path.join(scratch, "out"), name="name")


def test_bad_dates_give_error_rows(spark):
    rows = spark.createDataFrame([('{"at":{"$date":{"$numberLong":"abc"}}}',), ('{"a":1}',)], "json string")
    found = rows.select(json_to_bson("json").alias("r")).select("r.*").collect()
    assert sorted((r.bson is None, r.error is None) for r in found) == [(False, True), (True, False)]


def test_typed_columns_keep_nan_and_all_64_bits(spark):
    def document(*fields: bytes) -> bytearray:
        body = b"".join(fields) + b"\0"
        return bytearray(struct.pack("<i", len(body) + 4) + body)

    rows = [(0, document(b"\x01amount\0" + struct.pack("<d", math.nan), b"\x12n\0" + struct.pack("<q", 2**53 + 1))), (1, document()), (2, None)]
    df = spark.createDataFrame(rows, "i int, bson binary").coalesce(1).select("i", payload_columns("bson").alias("p")).select("i", "p.*")
    first, second, third = sorted(df.collect(), key=lambda r: r.i)
    assert math.isnan(first.amount) and first.n == 2**53 + 1
    assert second.amount is None and second.n is None and second.error is None
    assert third.error is not None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_local_times_do_not_depend_on_the_zone(spark, zone):
    # 02:30 does not exist in New York on that day.
    rows = [("k", "f", 0, datetime(2015, 3, 8, 2, 30)), ("k", "f", 1, datetime(2015, 3, 8, 3, 10))]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(rows, "rec_key string, file_path string, byte_offset bigint, t timestamp_ntz")
        assert [r.byte_offset for r in dedup_latest(df, ["rec_key"], "t").collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("depth, fits", [(100, True), (101, False), (3000, False)])
def test_deeply_nested_documents_give_error_rows(spark, depth, fits):
    # Made-up documents that hold nothing but one another.
    text, data = '{"a":' * (depth - 1) + "{}" + "}" * (depth - 1), struct.pack("<i", 5) + b"\0"
    for _ in range(depth - 1):
        data = struct.pack("<i", len(data) + 8) + b"\x03a\0" + data + b"\0"
    row = spark.createDataFrame([(text, bytearray(data))], "json string, bson binary")
    found = row.select(json_to_bson("json").alias("b"), bson_to_json("bson", "strict").alias("j")).first()
    assert (found.b.error is None, found.j.error is None) == (fits, fits)
    if fits:
        assert bytes(found.b.bson) == data and found.j.json.replace(" ", "") == text
