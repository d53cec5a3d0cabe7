"""The history of records: intervals over keys that spread over many ranges, and the state at any cutoff."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.operators.scan import next_in_key
from recordflow.plans import jobs, landing
from tests.conftest import rows_of


def test_next_row_across_ranges(spark, scratch):
    # One key holds most rows, so that it fills several ranges.
    rows = [("hot", f"{i:04d}") for i in range(900)] + [(f"k{i}", "a") for i in range(50)] + [("two", "a"), ("two", "b")]
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = next_in_key(spark.createDataFrame(rows, "k string, v string"), "k", ["v"], f"{scratch}/ranges")
        assert spark.read.parquet(f"{scratch}/ranges").where("k = 'hot'").select("_range").distinct().count() > 3
        following = {(r.k, r.v): r.next and r.next.v for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(following) == len(rows)
    for k, v in rows:
        assert following[k, v] == min((w for key, w in rows if key == k and w > v), default=None)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_history_gives_the_state_at_any_time(spark, data_dir, tables):
    folder = str(data_dir / tables)
    history = landing.record_history_to_parquet(spark, folder)
    newest = history.where("valid_to IS NULL").select("rec_key", "line", F.col("valid_from").alias("version"))
    assert rows_of(newest) == rows_of(landing.dedup_lines_latest(spark, folder))
    cutoff = "2016-01-01 00:00:00"
    then = history.where((F.col("valid_from") <= cutoff) & (F.col("valid_to").isNull() | (F.col("valid_to") > cutoff)))
    assert rows_of(then.select("rec_key", "line", F.col("valid_from").alias("version"))) == rows_of(landing.snapshot_as_of(spark, folder, cutoff))


def test_late_line_splits_an_interval_and_a_rerun_replaces(spark, scratch):
    lines = [("b", 0, "k,new\x7f3"), ("b", 9, "k,late\x7f2"), ("a", 0, "k,old\x7f1"), ("c", 0, "k,again\x7f3")]
    df = spark.createDataFrame(lines, "file_path string, byte_offset long, line string")
    for _ in range(2):
        jobs.history_to_parquet(df, f"{scratch}/history", inputs=[])
    found = spark.read.parquet(f"{scratch}/history").orderBy("valid_from").collect()
    assert [tuple(r) for r in found] == [("k", "1", "2", "k,old\x7f1"), ("k", "2", "3", "k,late\x7f2"), ("k", "3", None, "k,new\x7f3")]
