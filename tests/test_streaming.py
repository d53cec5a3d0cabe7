"""Keyed streams: files arrive in two deliveries with a restart between them."""

from __future__ import annotations

import os

from recordflow.plans import jobs
from recordflow.streaming import keyed
from tests.conftest import rows_of


def _deliver(spark, rows, folder, name):
    df = spark.createDataFrame(rows, keyed.LINES_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_latest_lines_stream_survives_restart(spark, scratch):
    # Made-up landing lines: a late line in the second delivery must not win.
    first = [
        ("landing/dt=2015-01-01/a.csv", 0, "a,1\x7f2015-01-02"),
        ("landing/dt=2015-01-01/a.csv", 20, "b,1\x7f2015-01-01"),
    ]
    second = [
        ("landing/dt=2015-01-02/a.csv", 0, "a,2\x7f2015-01-01"),
        ("landing/dt=2015-01-02/a.csv", 20, "b,2\x7f2015-01-03"),
        ("landing/dt=2015-01-02/a.csv", 40, "c,1\x7f2015-01-02"),
    ]
    src, sink, ckpt = (os.path.join(scratch, n) for n in ("src", "sink", "ckpt"))
    os.makedirs(src)
    _deliver(spark, first, src, "d1")
    keyed.latest_lines_stream(spark, os.path.join(src, "*"), sink, ckpt).awaitTermination()
    _deliver(spark, second, src, "d2")
    keyed.latest_lines_stream(spark, os.path.join(src, "*"), sink, ckpt).awaitTermination()
    keyed.latest_lines_stream(spark, os.path.join(src, "*"), sink, ckpt).awaitTermination()
    got = rows_of(keyed.current_table(spark, sink, ["rec_key"]).select("rec_key", "line", "version"))
    all_lines = spark.createDataFrame(first + second, keyed.LINES_SCHEMA)
    want = rows_of(jobs.survivors(all_lines, latest=True).select("rec_key", "line", "version"))
    assert got == want
    assert dict((k, v) for k, v, _ in got)["a"] == "a,1\x7f2015-01-02"


def test_last_valid_records_stream_reports_rejects(spark, scratch):
    rows = [
        ("exports/run=20150101/r.tsv", 0, "1\tann\tx"),
        ("exports/run=20150101/r.tsv", 10, "01\tbo\ty"),
        ("exports/run=20150101/r.tsv", 20, "x\tcy\tz"),
        ("exports/run=20150101/r.tsv", 30, "2\tdee"),
    ]
    src, sink, ckpt = (os.path.join(scratch, n) for n in ("src", "sink", "ckpt"))
    os.makedirs(src)
    _deliver(spark, rows, src, "d1")
    keyed.last_valid_records_stream(spark, os.path.join(src, "*"), sink, ckpt).awaitTermination()
    assert sorted(tuple(r) for r in keyed.current_table(spark, sink, ["id"]).select("id", "line").collect()) == [(1, "01\tbo\ty")]
    rejects = {r.line: r.reason for r in spark.read.parquet(os.path.join(sink, "rejects")).collect()}
    assert rejects == {"x\tcy\tz": "id", "2\tdee": "fields"}
