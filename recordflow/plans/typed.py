"""Jobs and reports over tab-separated export lines (``typed_lines``, ``export_drops``).

A typed line is ``id TAB name TAB description``. It is valid when, after
trailing empty fields are dropped, at least three fields remain and the
first is a 64-bit integer written as an optional sign and ASCII digits.
Validation always comes before deduplication, so an invalid line never
displaces a valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import export_run, line_version
from recordflow.functions.typed import typed_record
from recordflow.operators.dedup import dedup_last
from recordflow.plans import jobs
from recordflow.plans.landing import table
from recordflow.session import job_dir
from recordflow.sinks.files import read_sequence_file, write_parquet, write_sequence_file


def export_lines(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "typed_lines").select("file_path", "byte_offset", "line")


def records_to_sequence_file(spark: SparkSession, tables: str, shards: int | None = None) -> DataFrame:
    """Last valid line per id, stored as ``('', line)`` in a SequenceFile; read back."""
    out = job_dir(spark, "records-to-seq")
    jobs.records_to_sequence_file(export_lines(spark, tables), out, shards=shards)
    back = read_sequence_file(spark, out)
    return back.select(typed_record(F.col("value"))["id"].alias("id"), F.col("value").alias("line"))


def parse_typed_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid line as a 64-bit id, a name and a description."""
    parsed = jobs.valid_typed_lines(export_lines(spark, tables))
    return parsed.where(F.col("reason").isNull()).select("file_path", "byte_offset", "id", "name", "description")


def typed_record_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Every invalid line with its reason: ``'id'`` (checked first) or ``'fields'``."""
    parsed = jobs.valid_typed_lines(export_lines(spark, tables))
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "byte_offset", "line", "reason")


def typed_reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected lines per export run and reason."""
    rej = typed_record_rejects(spark, tables)
    return rej.groupBy(export_run(F.col("file_path")).alias("run"), "reason").agg(F.count("*").alias("lines"))


def typed_id_spelling_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Ids written in several spellings (leading zeros, a sign) that canonical ids merge."""
    parsed = jobs.valid_typed_lines(export_lines(spark, tables)).where(F.col("reason").isNull())
    per = parsed.groupBy("id", "spelling").agg(F.count("*").alias("n"))
    grouped = per.groupBy("id").agg(F.array_sort(F.collect_list("spelling")).alias("spellings"), F.sum("n").alias("lines"))
    return grouped.where(F.size("spellings") >= 2)


def typed_records_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Last valid record per id as a Parquet table of required typed columns; read back."""
    lines = export_lines(spark, tables)
    out = job_dir(spark, "typed-to-parquet")
    surv = jobs.typed_survivors(lines).select("id", "name", "description")
    write_parquet(surv, out, required_columns=("id", "name", "description"), inputs=lines.inputFiles())
    return spark.read.parquet(out)


def dropped_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Export lines whose runs are delivered out of order."""
    return table(spark, tables, "export_drops").select("file_path", "byte_offset", "line")


def latest_records_to_sequence_file(spark: SparkSession, tables: str) -> DataFrame:
    """Valid line with the greatest modification version per id, stored in a SequenceFile; read back."""
    out = job_dir(spark, "latest-records")
    rejects = jobs.records_to_sequence_file(dropped_lines(spark, tables), f"{out}/records", shards=None, latest=True)
    write_parquet(rejects, f"{out}/rejects")
    back = read_sequence_file(spark, f"{out}/records")
    return back.select(typed_record(F.col("value"))["id"].alias("id"), F.col("value").alias("line"), line_version(F.col("value")).alias("version"))


def typed_records_latest_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Line of the most recent export run per id, even if an older run is delivered later.

    Lines outside a run folder count as older than every run. Invalid lines
    are written to a table of rejects.
    """
    parsed = jobs.valid_typed_lines(dropped_lines(spark, tables))
    rejects = parsed.where(F.col("reason").isNotNull()).select("file_path", "byte_offset", "line", "reason")
    write_parquet(rejects, f"{job_dir(spark, 'latest-by-run')}/rejects")
    good = parsed.where(F.col("reason").isNull()).select("id", export_run(F.col("file_path")).alias("run"), "file_path", "byte_offset", "line")
    return dedup_last(good, ["id"], order=("run", "file_path", "byte_offset")).select("id", "line", "run")


def record_job_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """What the record job does with every line: stored, replaced by a later line of its id, or rejected.

    The stored lines go to a SequenceFile and the rejected ones to a table,
    both written from this report.
    """
    out, lines = job_dir(spark, "line-report"), export_lines(spark, tables)
    kept = jobs.typed_survivors(lines).select("file_path", "byte_offset", F.lit(True).alias("kept"))
    outcome = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("kept"), "stored").otherwise("replaced")
    # Joined by position, not by id, so that an id with many lines stays spread out.
    joined = jobs.valid_typed_lines(lines).join(kept, ["file_path", "byte_offset"], "left")
    write_parquet(joined.select("file_path", "byte_offset", outcome.alias("outcome"), "id", "reason", "line"), f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    stored = report.where("outcome = 'stored'").withColumn("id_text", F.col("id").cast("string"))
    write_sequence_file(stored.sortWithinPartitions("id_text"), f"{out}/stored", value="line")
    write_parquet(report.where("outcome = 'rejected'").select("file_path", "byte_offset", "line", "reason"), f"{out}/rejects")
    return report.drop("line")
