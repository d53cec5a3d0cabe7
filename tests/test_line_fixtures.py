"""Small literal inputs through the line jobs: keys, survivors, layout and sinks."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recordflow.functions.text import legacy_shard, line_version, record_key
from recordflow.operators.dedup import dedup_last, dedup_latest
from recordflow.plans import jobs
from recordflow.sinks.files import read_sequence_file, write_parquet
from recordflow.sinks.paths import OverlappingPathError


def lines_df(spark, lines, path="in/a.csv"):
    rows, off = [], 0
    for ln in lines:
        rows.append((path, off, ln))
        off += len(ln.encode()) + 1
    return spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string")


def text_of(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return [open(p, encoding="utf-8").read() for p in parts]


def test_sample_file_with_one_shard(spark, scratch):
    df = lines_df(spark, ["1,ann,red", "2,bo,blue"])
    out = os.path.join(scratch, "out")
    jobs.dedup_text(df, out, shards=1, inputs=[])
    assert text_of(out) == ["\t1,ann,red\n\t2,bo,blue\n"]


DUPLICATES = ["2,a", "10,b", "2,c", "02,d", "", ",e", "solo", '"a,b",f', " 2,g"]


def test_last_line_per_key_in_byte_order(spark, scratch):
    df = lines_df(spark, DUPLICATES)
    out = os.path.join(scratch, "out")
    jobs.dedup_text(df, out, shards=1, inputs=[])
    want = [",e", " 2,g", '"a,b",f', "02,d", "10,b", "2,c", "solo"]
    assert text_of(out) == ["".join("\t" + w + "\n" for w in want)]


def test_zero_shards_writes_every_line_with_its_key(spark, scratch):
    df = lines_df(spark, DUPLICATES)
    out = os.path.join(scratch, "out")
    jobs.dedup_text(df, out, shards=0, inputs=[])
    got = sorted("".join(text_of(out)).splitlines())
    assert got == sorted(record_key_py(x) + "\t" + x for x in DUPLICATES)


def record_key_py(line):
    return line.split(",", 1)[0]


def test_legacy_shard_numbers(spark):
    df = spark.createDataFrame([(k,) for k in ["2", "", "9", "1", "10", "é", "日本語"]], "k string")
    got = dict(df.select("k", legacy_shard("k", 3).alias("s")).collect())
    assert got == {"2": 0, "": 1, "9": 1, "1": 2, "10": 2, "é": 2, "日本語": 2}


def _hadoop_hash(key: str) -> int:
    h = 1
    for b in key.encode():
        h = (31 * h + (b - 256 if b > 127 else b)) & 0xFFFFFFFF
    return h & 0x7FFFFFFF


def test_legacy_shard_matches_brute_force(spark):
    keys = ["acct-0000000001", " x", "ACCT", "Ωmega", "🙂", "a" * 50, "\x7f"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = dict(df.select("k", legacy_shard("k", 16).alias("s")).collect())
    assert got == {k: _hadoop_hash(k) % 16 for k in keys}


def test_one_file_per_shard_sorted(spark, scratch):
    keys = [f"k{i}" for i in range(40)]
    df = lines_df(spark, [k + ",v" for k in keys])
    out = os.path.join(scratch, "out")
    jobs.dedup_text(df, out, shards=3, inputs=[])
    files = text_of(out)
    assert 1 <= len(files) <= 3
    seen = []
    for content in files:
        ks = [ln[1:].split(",")[0] for ln in content.splitlines()]
        assert ks == sorted(ks, key=lambda s: s.encode())
        shards = {_hadoop_hash(k) % 3 for k in ks}
        assert len(shards) == 1
        seen += ks
    assert sorted(seen) == sorted(keys)


VERSIONED = [
    "a,new\x7f2015-03-01",
    "a,old\x7f2015-01-01",
    "b,one\x7f2015-02-01",
    "b,two\x7f2015-02-01",
    "c,ten\x7f10",
    "c,nine\x7f9",
    "d,x\x7f2015-04-01\x7f",
]


def test_latest_version_with_ties_and_text_order(spark):
    df = jobs.survivors(lines_df(spark, VERSIONED), latest=True)
    got = {r.rec_key: r.line for r in df.collect()}
    assert got == {"a": VERSIONED[0], "b": VERSIONED[2], "c": VERSIONED[5], "d": VERSIONED[6]}


def test_versions(spark):
    df = spark.createDataFrame([(x,) for x in ["a,x\x7f2015-03-01", "d,x\x7f2015-04-01\x7f", "b,y", "", "\x7f\x7f"]], "l string")
    assert [r[0] for r in df.select(line_version("l")).collect()] == ["2015-03-01", "2015-04-01", "b,y", "", ""]


def test_keys(spark):
    df = spark.createDataFrame([(x,) for x in ['"a,b",c', " 2,x", "ACCT-1,y", "", ",z", "solo"]], "l string")
    assert [r[0] for r in df.select(record_key("l")).collect()] == ['"a', " 2", "ACCT-1", "", "", "solo"]


TYPED = [
    "1\talice\tfirst",
    "01\talice\tsecond",
    "+2\tbob\tx\textra",
    "3\t\tno name",
    "4\tdan\t",
    "5\teve\t\tz",
    "6\tfay",
    " 7\tgus\tx",
    "8.0\thal\tx",
    "9223372036854775808\tivy\tx",
    "-0\tjo\tx",
    "",
    "10\tkim\tx",
    "id\tname\tdescription",
    "10\tlee\t\t",
]


def test_typed_records_to_sequence_file(spark, scratch):
    out = os.path.join(scratch, "seq")
    jobs.records_to_sequence_file(lines_df(spark, TYPED, "in/t.tsv"), out, shards=1, inputs=[])
    back = [(r.key, r.value) for r in read_sequence_file(spark, out).collect()]
    assert back == [("", TYPED[i]) for i in (10, 1, 12, 2, 3, 5)]
    part = sorted(glob.glob(os.path.join(out, "part-*")))[0]
    head = open(part, "rb").read(64)
    assert head.startswith(b"SEQ") and head.count(b"org.apache.hadoop.io.Text") == 2


def test_typed_rejects_and_reasons(spark):
    df = jobs.valid_typed_lines(lines_df(spark, TYPED, "in/t.tsv"))
    reasons = {r.line: r.reason for r in df.collect()}
    assert reasons["4\tdan\t"] == "fields"
    assert reasons["6\tfay"] == "fields"
    assert reasons[" 7\tgus\tx"] == "id"
    assert reasons["8.0\thal\tx"] == "id"
    assert reasons["9223372036854775808\tivy\tx"] == "id"
    assert reasons[""] == "id"
    assert reasons["id\tname\tdescription"] == "id"
    assert reasons["10\tlee\t\t"] == "fields"
    assert reasons["5\teve\t\tz"] is None
    good = {r.line: r.id for r in df.where("reason IS NULL").collect()}
    assert good["-0\tjo\tx"] == 0 and good["+2\tbob\tx\textra"] == 2 and good["01\talice\tsecond"] == 1


def test_text_to_parquet_required_columns(spark, scratch):
    out = os.path.join(scratch, "pq")
    rejects = jobs.text_to_parquet(lines_df(spark, ["1,ann,red", "2,bo,blue", "3,cy"]), out, inputs=[])
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [("1", "ann", "red"), ("2", "bo", "blue")]
    assert [r.line for r in rejects.collect()] == ["3,cy"]
    f = pq.ParquetFile(sorted(glob.glob(os.path.join(out, "part-*.parquet")))[0])
    schema = f.schema
    assert all(schema.column(i).max_definition_level == 0 for i in range(3))
    assert f.metadata.row_group(0).column(0).compression == "UNCOMPRESSED"


def test_required_column_rejects_null(spark, scratch):
    df = spark.createDataFrame([("X", None, "Z")], "x string, y string, z string")
    with pytest.raises(Exception):
        write_parquet(df, os.path.join(scratch, "pq"), required_columns=("x", "y", "z"))


def test_refuses_output_that_overlaps_input(spark, scratch):
    src = os.path.join(scratch, "in")
    spark.createDataFrame([("a/b.csv", 0, "1,x")], "file_path string, byte_offset bigint, line string").write.parquet(src)
    df = spark.read.parquet(src)
    with pytest.raises(OverlappingPathError):
        jobs.dedup_text(df, src)
    with pytest.raises(OverlappingPathError):
        jobs.dedup_text(df, os.path.join(src, "inner"))
    assert spark.read.parquet(src).count() == 1


def test_rerun_replaces_previous_output(spark, scratch):
    out = os.path.join(scratch, "out")
    jobs.dedup_text(lines_df(spark, ["1,a", "2,b", "3,c"]), out, inputs=[])
    jobs.dedup_text(lines_df(spark, ["9,z"]), out, inputs=[])
    assert text_of(out) == ["\t9,z\n"]


def test_bzip2_text_output_reads_back(spark, scratch):
    out = os.path.join(scratch, "bz")
    jobs.dedup_text(lines_df(spark, DUPLICATES), out, compression="bzip2", inputs=[])
    parts = glob.glob(os.path.join(out, "part-*"))
    assert parts and all(p.endswith(".bz2") for p in parts)
    assert open(parts[0], "rb").read(3) == b"BZh"
    back = sorted(r.value for r in spark.read.text(out).collect())
    assert len(back) == 7


def test_dedup_is_idempotent_and_split_independent(spark):
    df = lines_df(spark, DUPLICATES + VERSIONED)
    once = sorted(tuple(r) for r in jobs.survivors(df).select("rec_key", "line").collect())
    again_src = jobs.survivors(df).select("file_path", "byte_offset", "line")
    twice = sorted(tuple(r) for r in jobs.survivors(again_src).select("rec_key", "line").collect())
    split = sorted(tuple(r) for r in jobs.survivors(df.repartition(5)).select("rec_key", "line").collect())
    assert once == twice == split


def test_dedup_operators_on_null_order(spark):
    df = spark.createDataFrame([("k", None, "a"), ("k", None, "b")], "k string, o bigint, v string")
    assert dedup_last(df, ["k"], order=("o",)).count() == 1
    df2 = spark.createDataFrame([("k", None, 1, "a"), ("k", None, 2, "b")], "k string, ver string, o int, v string")
    assert dedup_latest(df2, ["k"], "ver", order=("o",)).collect()[0].v == "a"
    assert df2.select(F.lit(1)).count() == 2


def test_compressed_outputs_record_their_codec(spark, sf01):
    import pyarrow.parquet as pq2

    from recordflow.plans import landing
    from recordflow.session import shared_dir

    back = landing.compressed_dedup_outputs(spark, sf01)
    root = sorted(glob.glob(os.path.join(shared_dir(spark).replace("file:", ""), "recordflow", "compressed-outputs-*")))[-1]
    text_parts = glob.glob(os.path.join(root, "text", "part-*"))
    assert text_parts and all(open(p, "rb").read(3) == b"BZh" for p in text_parts)
    seq = sorted(glob.glob(os.path.join(root, "sequence", "part-*")))[0]
    head = open(seq, "rb").read(200)
    codec_at = head.index(b"org.apache.hadoop.io.compress.BZip2Codec")
    assert head[:4] == b"SEQ\x06"
    # Two flag bytes (compressed, block-compressed) precede the codec name's length byte.
    assert head[codec_at - 3 : codec_at - 1] == b"\x01\x01"
    pq_part = sorted(glob.glob(os.path.join(root, "parquet", "part-*.parquet")))[0]
    assert pq2.ParquetFile(pq_part).metadata.row_group(0).column(0).compression == "SNAPPY"
    assert back.count() == spark.read.parquet(os.path.join(root, "parquet")).count()
    assert sorted(r.value for r in read_sequence_file(spark, os.path.join(root, "sequence")).collect()) == sorted(
        r.line for r in back.collect()
    )


def test_parse_records_with_a_schema_and_split_rejects(spark):
    from pyspark.sql import types as T

    from recordflow.operators.records import parse_records, split_rejects

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("description", T.StringType())])
    df = parse_records(lines_df(spark, TYPED, "in/t.tsv"), schema)
    expected = {r.line: r.id for r in jobs.valid_typed_lines(lines_df(spark, TYPED, "in/t.tsv")).collect()}
    got = {r.line: r.id for r in df.collect()}
    assert got == expected
    good, rejects, counts = split_rejects(df)
    n_good = good.count()
    assert n_good + rejects.count() == len(TYPED)
    assert counts.get == {"good": n_good, "rejected": len(TYPED) - n_good}
    reasons = {r.line: r.reason for r in rejects.collect()}
    assert reasons["6\tfay"] == "fields" and reasons[" 7\tgus\tx"] == "id"


def test_stopped_write_keeps_the_previous_output_and_rerun_completes(spark, scratch):
    from recordflow.operators.layout import shard_by_key
    from recordflow.sinks.files import write_lines

    df = lines_df(spark, DUPLICATES)
    out = os.path.join(scratch, "out")
    jobs.dedup_text(df, out, inputs=[])
    survivors = shard_by_key(jobs.survivors(df), "rec_key", 1)
    # The greatest key fails inside the write task, after the other lines were written.
    stopping = survivors.withColumn("line", F.when(F.col("rec_key") == "solo", F.raise_error(F.lit("stop"))).otherwise(F.col("line")))
    with pytest.raises(Exception):
        write_lines(stopping, out, value="line", key=F.lit(""), inputs=[])
    # The previous output stays whole until a run succeeds.
    assert len("".join(text_of(out)).splitlines()) == 7
    jobs.dedup_text(df, out, inputs=[])
    assert len("".join(text_of(out)).splitlines()) == 7
