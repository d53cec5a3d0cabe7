"""Which row ``dedup_latest`` keeps, and what it sends through its shuffle."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from recordflow.operators.dedup import dedup_latest


def test_other_versions_are_dropped_before_the_shuffle(spark):
    df = spark.createDataFrame([("k", "1", "f", 0)], "k string, ver string, file_path string, byte_offset bigint")
    plan = dedup_latest(df, ["k"], "ver")._jdf.queryExecution().executedPlan().toString()
    kept, sent = plan.split("Exchange")
    assert "Final" in kept and "WindowGroupLimit" in sent and "Partial" in sent
    assert "hex(" not in plan


@pytest.mark.parametrize(
    "kind, versions, first",
    [
        ("string", ["9", "é", "", None, "é"], 1),
        ("string", ["a", "ab", "a\x00"], 1),
        ("string", [None, None], 0),
        ("binary", [b"\x7f", b"\xff", b"\xff\x00", None], 2),
        ("bigint", [None, -5, 3, 3], 2),
        ("double", [math.nan, 1.0, None], 1),
        ("double", [None, math.nan], 1),
        ("timestamp", [datetime(1969, 1, 1), datetime(2015, 1, 1), None], 1),
    ],
)
def test_the_greatest_version_stays_and_of_equal_ones_the_first(spark, kind, versions, first):
    rows = [(key, v, i) for key in ("k", None) for i, v in enumerate(versions)]
    df = spark.createDataFrame(rows, f"k string, ver {kind}, o int").repartition(3)
    assert {(r.k, r.o) for r in dedup_latest(df, ["k"], "ver", order=("o",)).collect()} == {("k", first), (None, first)}


def test_rows_at_the_same_place_are_told_apart_by_their_text(spark):
    df = spark.createDataFrame([("k", "1", 0, "b"), ("k", "1", 0, "a"), ("k", "1", 0, "a")], "k string, ver string, o int, v string")
    assert [r.v for r in dedup_latest(df.repartition(3), ["k"], "ver", order=("o",)).collect()] == ["a"]
