"""Incremental upserts: merge arriving files into a stored table by key.

Each merge stores the survivors among its own lines under
``store/snapshots/<merge>``, and the input files it took in under
``store/files/<merge>``; the table is the survivors of all merges. Once a run
leaves more than ``COMPACT_AFTER`` of them, they are written together to
``store/compacted``, so reading stays cheap. A merge counts once its empty marker
``store/_committed/<merge>`` exists, written only after both are complete, so a
rerun after a stop takes up whatever files are not merged yet.

The lines of new files are first laid out by batch, in one pass over the input.
A merge then reads its own lines only, so many batches cost no more than few
large ones, and as merges don't depend on one another, several run at a time.

New files are merged by arrival day or export run, in ascending order. A file
that arrives late, or for a day that is merged already, is merged like any
other: survivors are chosen by version and by the line's place in the input,
never by the order of merging, so the table always equals a full recompute.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import arrival_day, export_run
from recordflow.operators.dedup import dedup_last, dedup_latest
from recordflow.plans import jobs
from recordflow.plans.landing import landing_lines
from recordflow.plans.typed import export_lines
from recordflow.session import job_dir
from recordflow.sinks.paths import remove_own


# Merges that a reader of the table combines at most, besides the compacted ones.
COMPACT_AFTER = 16
# Merges that are written at the same time; most are too small to keep a cluster busy.
MERGES_AT_ONCE = 8

# What a merge gives: the survivors, or these and further tables to store with them, by path.
Merged = DataFrame | tuple[DataFrame, dict[str, DataFrame]]


def _hfs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _hfs(spark, folder)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def committed_merges(spark: SparkSession, store: str) -> list[str]:
    """Names of the merges the store holds, in order."""
    return _names(spark, f"{store}/_committed")


def _mark(spark: SparkSession, path: str) -> None:
    fs, p = _hfs(spark, path)
    fs.create(p, False).close()


def _parts(spark: SparkSession, store: str, done: list[str]) -> list[str]:
    """Folders that together hold the survivors of all merges ``done``: the last compacted one, and what followed."""
    compacted = _names(spark, f"{store}/_compacted")[-1:]
    later = [m for m in done if not compacted or m > compacted[0]]
    return [*(f"{store}/compacted/{c}" for c in compacted), *(f"{store}/snapshots/{m}" for m in later)]


def _write_merge(new: DataFrame, merged: Merged, store: str, name: str) -> None:
    survivors, others = merged if isinstance(merged, tuple) else (merged, {})
    for path, rows in others.items():
        rows.write.parquet(path)
    new.select("file_path").distinct().write.parquet(f"{store}/files/{name}")
    survivors.write.parquet(f"{store}/snapshots/{name}")


def upsert_files(
    spark: SparkSession,
    lines: DataFrame,
    store: str,
    batch_of: Callable[[Column], Column],
    merge: Callable[[DataFrame | None, DataFrame | None, str], Merged],
) -> DataFrame:
    """Merge every file of ``lines`` that the store has not taken in; return the current table.

    ``batch_of(file_path)`` gives a file's day as a DATE column; files without
    one are merged first, together. ``merge(stored, new_lines, name)`` returns
    the survivors among stored rows and new lines; either may be None. It only
    plans: what it gives for new lines is written while other merges are, so a
    merge that has more to store returns that too (see ``Merged``).
    """
    done = committed_merges(spark, store)
    new = lines.where("file_path IS NOT NULL").withColumn("_batch", batch_of(F.col("file_path")))
    if done:
        new = new.join(spark.read.parquet(*[f"{store}/files/{m}" for m in done]), "file_path", "left_anti")
    pending = f"{store}/pending/{uuid.uuid4().hex[:12]}"
    new.hint("rebalance", "_batch").write.partitionBy("_batch").parquet(pending)
    laid = spark.read.schema(new.schema).parquet(pending)
    writes: deque = deque()

    def commit() -> None:
        name, write = writes.popleft()
        write.result()
        _mark(spark, f"{store}/_committed/{name}")
        done.append(name)

    with ThreadPoolExecutor(MERGES_AT_ONCE) as pool:
        first = len(done)
        try:
            for n, (batch,) in enumerate(laid.select("_batch").distinct().orderBy("_batch").collect(), first):
                name = f"{n:06d}-{uuid.uuid4().hex[:12]}"
                own = laid.where(F.col("_batch").eqNullSafe(F.lit(batch))).select(*lines.columns)
                writes.append((name, pool.submit(_write_merge, own, merge(None, own, name), store, name)))
                if len(writes) == MERGES_AT_ONCE:
                    commit()
        finally:
            # After a failure too, the merges before it count.
            while writes:
                commit()
    remove_own(spark, pending)
    parts = _parts(spark, store, done)
    if len(parts) > COMPACT_AFTER:
        # Named after the last merge in it; a stopped attempt leaves no marker and is not read.
        whole = f"{done[-1]}-{uuid.uuid4().hex[:12]}"
        merge(spark.read.parquet(*parts), None, done[-1]).write.parquet(f"{store}/compacted/{whole}")
        _mark(spark, f"{store}/_compacted/{whole}")
    if not done:
        raise ValueError("no file has been merged into the store")
    return merge(spark.read.parquet(*_parts(spark, store, done)), None, done[-1])


def _together(*rows: DataFrame | None) -> DataFrame:
    return reduce(DataFrame.unionByName, [r for r in rows if r is not None])


def merge_latest(stored: DataFrame | None, new: DataFrame | None, name: str) -> DataFrame:
    """Upsert rule of the landing table: the greatest version stays, a tie going to the first line of the input."""
    columns = ["rec_key", "file_path", "byte_offset", "line", "version"]
    both = _together(
        None if stored is None else stored.select(*columns), None if new is None else jobs.versioned_lines(new).select(*columns)
    )
    return dedup_latest(both, ["rec_key"], "version").withColumn("day", arrival_day(F.col("file_path")))


def incremental_dedup_upsert(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Merge each arrival day into a stored latest-version table; equals a full recompute."""
    store = store or job_dir(spark, "landing-upsert")
    table = upsert_files(spark, landing_lines(spark, tables), store, arrival_day, merge_latest)
    return table.select("rec_key", "line", "version", "day")


def merge_last_valid(store: str) -> Callable[[DataFrame | None, DataFrame | None, str], Merged]:
    """Upsert rule of the typed table: the valid line that is last in the input stays for each id.

    Invalid lines are stored in ``store/rejects/<merge>`` with their reason.
    """

    def merge(stored: DataFrame | None, new: DataFrame | None, name: str) -> Merged:
        columns, good, rejects = ["id", "file_path", "byte_offset", "line"], None, {}
        if new is not None:
            parsed = jobs.valid_typed_lines(new)
            rejects[f"{store}/rejects/{name}"] = parsed.where("reason IS NOT NULL").select("file_path", "byte_offset", "line", "reason")
            good = parsed.where("reason IS NULL").select(*columns)
        both = _together(None if stored is None else stored.select(*columns), good)
        survivors = dedup_last(both, ["id"]).withColumn("run", export_run(F.col("file_path")))
        return (survivors, rejects) if rejects else survivors

    return merge


def incremental_typed_records_upsert(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Merge each export run's valid records into a stored table by id; equals a full recompute."""
    store = store or job_dir(spark, "typed-upsert")
    table = upsert_files(spark, export_lines(spark, tables), store, export_run, merge_last_valid(store))
    return table.select("id", "line", "run")
