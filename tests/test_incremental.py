"""Upserts by file: equal to a full recompute whatever arrives when, resumable, and idempotent."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recordflow.functions.text import arrival_day, export_run
from recordflow.plans import incremental, jobs
from recordflow.plans.incremental import (
    committed_merges,
    incremental_dedup_upsert,
    incremental_typed_records_upsert,
    merge_last_valid,
    merge_latest,
    upsert_files,
)
from recordflow.plans.landing_sql import INCREMENTAL_DEDUP_UPSERT_SQL
from recordflow.plans.typed_sql import INCREMENTAL_TYPED_RECORDS_UPSERT_SQL
from tests.conftest import duck_rows, rows_of


def day_lines(spark):
    # Made-up landing lines over three arrival days, with a late line and a tie.
    rows = [
        ("landing/dt=2015-01-01/p0.csv", 0, "a,1\x7f2015-01-01 10:00:00"),
        ("landing/dt=2015-01-01/p0.csv", 30, "b,1\x7f2015-01-01 09:00:00"),
        ("landing/dt=2015-01-02/p0.csv", 0, "a,2\x7f2014-12-30 00:00:00"),
        ("landing/dt=2015-01-02/p0.csv", 30, "b,2\x7f2015-01-01 09:00:00"),
        ("landing/dt=2015-01-02/p1.csv", 0, "c,1\x7f2015-01-02"),
        ("landing/dt=2015-01-03/p0.csv", 0, "a,3\x7f2015-01-03 00:00:00"),
        ("landing/dt=2015-01-03/p0.csv", 30, ""),
    ]
    return spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string")


def latest(lines):
    return rows_of(jobs.survivors(lines, latest=True).select("rec_key", "line", "version"))


def test_upsert_equals_full_recompute(spark, scratch):
    lines = day_lines(spark)
    table = upsert_files(spark, lines, os.path.join(scratch, "store"), arrival_day, merge_latest)
    assert rows_of(table.select("rec_key", "line", "version")) == latest(lines)
    days = {r.rec_key: str(r.day) for r in table.collect()}
    assert days == {"a": "2015-01-03", "b": "2015-01-01", "c": "2015-01-02", "": "2015-01-03"}


def test_late_days_and_late_files_are_merged(spark, scratch):
    lines, store = day_lines(spark), os.path.join(scratch, "store")
    late = spark.createDataFrame(
        [("landing/dt=2015-01-03/p9.csv", 0, "c,9\x7f2015-01-09"), ("landing/manual/p0.csv", 0, "d,1\x7f2015-01-01")], lines.schema
    )
    upsert_files(spark, lines.where(~F.col("file_path").contains("2015-01-02")), store, arrival_day, merge_latest)
    table = upsert_files(spark, lines.unionByName(late), store, arrival_day, merge_latest)
    assert rows_of(table.select("rec_key", "line", "version")) == latest(lines.unionByName(late))
    assert len(committed_merges(spark, store)) == 5


def test_late_export_runs_are_merged(spark, scratch):
    rows = [(f"exports/run=2015010{d}/r.tsv", n, f"{n}\tname\tday {d}") for d in (1, 2, 3) for n in range(d, 6)] + [("exports/run=20150102/r.tsv", 90, "x\ty")]
    lines, store = spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string"), os.path.join(scratch, "store")
    upsert_files(spark, lines.where(~F.col("file_path").contains("20150102")), store, export_run, merge_last_valid(store))
    table = upsert_files(spark, lines, store, export_run, merge_last_valid(store))
    assert rows_of(table.select("id", "line")) == rows_of(jobs.typed_survivors(lines).select("id", "line"))
    assert [r.line for r in spark.read.parquet(f"{store}/rejects/*").collect()] == ["x\ty"]


def test_resume_after_a_stop_and_repeat_is_a_no_op(spark, scratch):
    lines, store, calls = day_lines(spark), os.path.join(scratch, "store"), []

    def stopping(stored, new, name):
        calls.append(name)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return merge_latest(stored, new, name)

    with pytest.raises(RuntimeError, match="stopped"):
        upsert_files(spark, lines, store, arrival_day, stopping)
    assert committed_merges(spark, store) == calls[:1]
    table = upsert_files(spark, lines, store, arrival_day, merge_latest)
    assert len(committed_merges(spark, store)) == 3
    again = upsert_files(spark, lines, store, arrival_day, merge_latest)
    assert rows_of(table.select("rec_key", "line", "version")) == latest(lines)
    assert rows_of(again) == rows_of(table)


def test_queries_equal_sql(spark, sf01):
    assert rows_of(incremental_dedup_upsert(spark, sf01)) == duck_rows(sf01, INCREMENTAL_DEDUP_UPSERT_SQL)
    assert rows_of(incremental_typed_records_upsert(spark, sf01)) == duck_rows(sf01, INCREMENTAL_TYPED_RECORDS_UPSERT_SQL)


def test_merging_a_day_twice_changes_nothing(spark):
    lines = day_lines(spark)
    once = merge_latest(None, lines, "2015-01-03")
    twice = merge_latest(once, lines, "2015-01-03")
    assert rows_of(once) == rows_of(twice)


@pytest.mark.parametrize("after", [1, 2, 16])
def test_a_batch_stores_its_own_lines_only_and_compaction_changes_nothing(spark, scratch, monkeypatch, after):
    monkeypatch.setattr(incremental, "COMPACT_AFTER", after)
    lines, store = day_lines(spark), os.path.join(scratch, "store")
    for day in ("2015-01-03", "2015-01-01", "2015-01-02"):
        table = upsert_files(spark, lines.where(F.col("file_path").contains(day)), store, arrival_day, merge_latest)
    assert rows_of(table.select("rec_key", "line", "version")) == latest(lines)
    stored = [spark.read.parquet(f"{store}/snapshots/{m}") for m in committed_merges(spark, store)]
    assert [sorted(r.rec_key for r in s.collect()) for s in stored] == [["", "a"], ["a", "b"], ["a", "b", "c"]]
    assert os.path.exists(f"{store}/compacted") == (after < 3)


def test_a_run_with_many_batches_rewrites_the_table_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "COMPACT_AFTER", 1)
    lines, store = day_lines(spark), os.path.join(scratch, "store")
    table = upsert_files(spark, lines, store, arrival_day, merge_latest)
    assert len(committed_merges(spark, store)) == 3
    assert len(os.listdir(f"{store}/compacted")) == 1
    assert rows_of(table.select("rec_key", "line", "version")) == latest(lines)


def test_runs_of_one_export_are_merged_from_their_own_lines(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "COMPACT_AFTER", 1)
    rows = [(f"exports/run=2015010{d}/r.tsv", n, f"{n}\tname\tday {d}") for d in (1, 2, 3) for n in range(d, 6)]
    lines, store, seen = spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string"), os.path.join(scratch, "store"), []

    def merge(stored, new, name):
        seen.append("PartitionFilters: [(_batch" in new._jdf.queryExecution().toString() if new is not None else None)
        return merge_last_valid(store)(stored, new, name)

    table = upsert_files(spark, lines, store, export_run, merge)
    assert rows_of(table.select("id", "line")) == rows_of(jobs.typed_survivors(lines).select("id", "line"))
    assert seen == [True, True, True, None, None]


def test_a_merge_only_plans_so_that_rejects_of_many_are_written_together(spark, scratch):
    lines = spark.createDataFrame([("exports/run=20150101/r.tsv", 0, "1\tname\ttext"), ("exports/run=20150101/r.tsv", 9, "x\ty")], "file_path string, byte_offset bigint, line string")
    survivors, others = merge_last_valid(scratch)(None, lines, "first")
    assert not os.path.exists(f"{scratch}/rejects")
    assert [r.line for r in survivors.collect()] == ["1\tname\ttext"]
    assert {path: [r.line for r in rows.collect()] for path, rows in others.items()} == {f"{scratch}/rejects/first": ["x\ty"]}
