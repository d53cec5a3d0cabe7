"""Jobs and reports over the landing lines table ``record_lines``.

``record_lines`` holds one row per line of the comma-separated landing files:
``file_path``, ``byte_offset`` and ``line``. Input order is ``file_path``
(bytes), then ``byte_offset``. Every function takes the SparkSession and the
folder that holds the tables and returns a DataFrame; the jobs also write
their outputs under the session's shared folder and return what they wrote,
read back from disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.text import (
    DEL,
    arrival_day,
    descending_text,
    has_field_sep,
    legacy_shard,
    line_version,
    record_key,
    utf8_length,
)
from recordflow.operators.dedup import dedup_latest
from recordflow.operators.layout import rank_in_shard
from recordflow.operators.scan import running_max_before
from recordflow.plans import jobs
from recordflow.session import job_dir
from recordflow.sinks.files import read_sequence_file, write_lines, write_parquet, write_sequence_file
from recordflow.sinks.paths import mark_finished, replace_with, staging_path


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def landing_lines(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "record_lines").select("file_path", "byte_offset", "line")


def written_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an output of ``TAB line`` rows, as ``(rec_key, line)``."""
    line = F.expr("substr(value, 2)")
    return spark.read.text(path).select(record_key(line).alias("rec_key"), line.alias("line"))


# ---------------------------------------------------------------- jobs


def dedup_lines_last(spark: SparkSession, tables: str, shards: int = 1) -> DataFrame:
    """Last line per key of the table of lines, written as ``TAB line`` text sorted by key bytes."""
    out = job_dir(spark, "dedup-lines-last")
    jobs.dedup_text(landing_lines(spark, tables), out, shards=shards)
    return written_lines(spark, out)


def dedup_lines_latest(spark: SparkSession, tables: str, shards: int | None = None) -> DataFrame:
    """Greatest-version line per key (ties to the first), written as sorted text."""
    out = job_dir(spark, "dedup-lines-latest")
    jobs.dedup_text(landing_lines(spark, tables), out, shards=shards, latest=True)
    back = written_lines(spark, out)
    return back.withColumn("version", line_version(F.col("line")))


def dedup_lines_latest_sequence_file(spark: SparkSession, tables: str, shards: int | None = None) -> DataFrame:
    """Greatest-version line per key stored as ``('', line)`` SequenceFile pairs."""
    out = job_dir(spark, "dedup-lines-latest-seq")
    jobs.dedup_sequence_file(landing_lines(spark, tables), out, shards=shards, latest=True)
    back = read_sequence_file(spark, out)
    return back.select(record_key(F.col("value")).alias("rec_key"), F.col("key").alias("seq_key"), F.col("value").alias("seq_value"))


def text_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Last line per key split into required ``x, y, z`` strings in Parquet."""
    out = job_dir(spark, "text-to-parquet")
    jobs.text_to_parquet(landing_lines(spark, tables), out)
    return spark.read.parquet(out)


def latest_lines_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Greatest-version line per key as a Parquet table with the modification date in its own column."""
    out = job_dir(spark, "latest-lines-to-parquet")
    rejects = jobs.latest_text_to_parquet(landing_lines(spark, tables), f"{out}/records")
    write_parquet(rejects, f"{out}/rejects")
    return spark.read.parquet(f"{out}/records")


def record_history_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of each key's line with the interval in which it was the newest, as a Parquet table."""
    out = job_dir(spark, "record-history")
    jobs.history_to_parquet(landing_lines(spark, tables), out)
    return spark.read.parquet(out)


def map_only_keyed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Zero reducers: every line written as ``key TAB line``, no shuffle, no sort."""
    lines = landing_lines(spark, tables)
    out = job_dir(spark, "map-only")
    jobs.dedup_text(lines, out, shards=0)
    keyed = jobs.keyed_lines(lines)
    return keyed.select("file_path", "byte_offset", F.concat("rec_key", F.lit("\t"), "line").alias("out_line"))


def compressed_dedup_outputs(spark: SparkSession, tables: str) -> DataFrame:
    """Survivors written as BZip2 text, BZip2 block SequenceFile and Snappy Parquet.

    The survivors are computed once and stored as the Parquet output; the
    two other outputs are written from that table, so the dedup runs once.
    """
    root = job_dir(spark, "compressed-outputs")
    lines = landing_lines(spark, tables)
    inputs = lines.inputFiles()
    surv = jobs.survivors(lines).select("rec_key", "line")
    write_parquet(surv, f"{root}/parquet", compression="snappy", inputs=inputs)
    ordered = spark.read.parquet(f"{root}/parquet").sortWithinPartitions("rec_key")
    write_lines(ordered, f"{root}/text", value="line", key=F.lit(""), compression="bzip2", inputs=inputs)
    write_sequence_file(ordered, f"{root}/sequence", value="line", compression="bzip2", inputs=inputs)
    return written_lines(spark, f"{root}/text")


def multi_format_export(spark: SparkSession, tables: str) -> DataFrame:
    """One dedup result as text, SequenceFile and Parquet, published together.

    The three outputs are staged in one fresh folder and moved into place
    only after all of them are complete; ``in_all`` says whether each key's
    line is identical in the three read-back outputs.
    """
    root = job_dir(spark, "multi-format")
    staged = staging_path(root)
    lines = landing_lines(spark, tables)
    inputs = lines.inputFiles()
    surv = jobs.survivors(lines).select("rec_key", "line")
    write_parquet(surv, f"{staged}/parquet", inputs=inputs)
    ordered = spark.read.parquet(f"{staged}/parquet").sortWithinPartitions("rec_key")
    write_lines(ordered, f"{staged}/text", value="line", key=F.lit(""), inputs=inputs)
    write_sequence_file(ordered, f"{staged}/sequence", value="line", inputs=inputs)
    mark_finished(spark, staged)
    replace_with(spark, staged, root)
    text = written_lines(spark, f"{root}/text").withColumnRenamed("line", "text_line")
    seq = read_sequence_file(spark, f"{root}/sequence").select(
        record_key(F.col("value")).alias("rec_key"), F.col("value").alias("seq_line"), (F.col("key") == "").alias("seq_empty_key")
    )
    pq = spark.read.parquet(f"{root}/parquet").withColumnRenamed("line", "pq_line")
    joined = text.join(seq, "rec_key", "full").join(pq, "rec_key", "full")
    in_all = (
        F.col("text_line").isNotNull()
        & F.col("seq_empty_key")
        & (F.col("text_line") == F.col("seq_line"))
        & (F.col("text_line") == F.col("pq_line"))
    )
    return joined.select(
        "rec_key",
        F.coalesce("text_line", "pq_line", "seq_line").alias("line"),
        F.coalesce(in_all, F.lit(False)).alias("in_all"),
    )


def shard_by_key(spark: SparkSession, tables: str, shards: int = 16) -> DataFrame:
    """Distinct keys with their legacy-hash shard and byte-order rank in the shard.

    Written as one text file per non-empty shard, keys in rank order.
    """
    keys = jobs.keyed_lines(landing_lines(spark, tables)).select("rec_key")
    ranked = rank_in_shard(keys, "rec_key", shards)
    out = job_dir(spark, "shard-by-key")
    laid = ranked.repartitionById(shards, F.col("shard")).sortWithinPartitions("rank")
    write_lines(laid, out, value="rec_key")
    return ranked


def shard_balance_report(spark: SparkSession, tables: str, shards: int = 16) -> DataFrame:
    """Keys and output bytes per shard of the deduplicated output (TAB + line + LF)."""
    surv = jobs.survivors(landing_lines(spark, tables))
    return (
        surv.withColumn("shard", legacy_shard(F.col("rec_key"), shards))
        .groupBy("shard")
        .agg(F.count("*").alias("keys"), F.sum(utf8_length("line") + 2).alias("bytes"))
    )


# ---------------------------------------------------------------- per-line projections


def key_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line's record key: the text before the first comma."""
    lines = landing_lines(spark, tables)
    return lines.select("file_path", "byte_offset", record_key(F.col("line")).alias("rec_key"))


def line_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Every line's version: the last DEL field once trailing empty fields are dropped."""
    lines = landing_lines(spark, tables)
    return lines.select("file_path", "byte_offset", line_version(F.col("line")).alias("version"))


def version_format_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per spelling class of the version, to find versions that misorder as text."""
    lines = landing_lines(spark, tables)
    v = line_version(F.col("line"))
    fmt = (
        F.when(~has_field_sep(F.col("line"), DEL), F.lit("none"))
        .when(v.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.lit("datetime"))
        .when(v.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit("date"))
        .when(v.rlike(r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), F.lit("slash_date"))
        .when(v.rlike(r"\A[0-9]+\z"), F.lit("digits"))
        .otherwise(F.lit("other"))
    )
    return lines.groupBy(fmt.alias("format")).agg(F.count("*").alias("lines"))


# ---------------------------------------------------------------- versions


def dedup_latest_parsed_time(spark: SparkSession, tables: str) -> DataFrame:
    """Per key, the line with the latest modification time parsed as a timestamp.

    Only ``YYYY-MM-DD HH:MM:SS`` and ``YYYY-MM-DD`` with a real calendar date
    parse; other spellings are null and lose to any time.
    """
    lines = jobs.versioned_lines(landing_lines(spark, tables))
    v = F.col("version")
    t = (
        F.when(v.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), v.try_cast("timestamp_ntz"))
        .when(v.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), v.try_cast("timestamp_ntz"))
    )
    df = lines.select("rec_key", "file_path", "byte_offset", "line", t.alias("version_time"))
    return dedup_latest(df, ["rec_key"], "version_time").select("rec_key", "line", "version_time")


def snapshot_as_of(spark: SparkSession, tables: str, cutoff: str = "2016-01-01 00:00:00") -> DataFrame:
    """The latest-version table as it stood at ``cutoff``: later versions are ignored."""
    lines = jobs.versioned_lines(landing_lines(spark, tables)).where(F.col("version") <= F.lit(cutoff))
    df = lines.select("rec_key", "file_path", "byte_offset", "line", "version")
    return dedup_latest(df, ["rec_key"], "version").select("rec_key", "line", "version")


def key_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per key, all distinct versions in byte order and the number of lines.

    Lines are first counted per ``(key, version)`` so a key with many
    repeated versions is reduced before its versions are gathered.
    """
    lines = jobs.versioned_lines(landing_lines(spark, tables))
    per_version = lines.groupBy("rec_key", "version").agg(F.count("*").alias("n"))
    return per_version.groupBy("rec_key").agg(
        F.array_sort(F.collect_list("version")).alias("versions"),
        F.sum("n").alias("lines"),
    )


def late_version_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose version is below the greatest version seen earlier for their key."""
    lines = jobs.versioned_lines(landing_lines(spark, tables)).select("rec_key", "file_path", "byte_offset", "version")
    seen = running_max_before(lines, "rec_key", "version")
    return seen.where(F.col("version") < F.col("seen_version")).select(
        "file_path", "byte_offset", "rec_key", "version", "seen_version"
    )


def last_latest_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    """Keys where the last line seen and the greatest-version line differ."""
    lines = jobs.versioned_lines(landing_lines(spark, tables))
    agg = lines.groupBy("rec_key").agg(
        F.max(F.struct("file_path", "byte_offset", "line")).alias("last"),
        F.min(F.struct(descending_text(F.col("version")).alias("d"), "file_path", "byte_offset", "line")).alias("latest"),
    )
    differ = (F.col("last.file_path") != F.col("latest.file_path")) | (F.col("last.byte_offset") != F.col("latest.byte_offset"))
    return agg.where(differ).select(
        "rec_key",
        F.col("last.line").alias("last_line"),
        F.col("latest.line").alias("latest_line"),
        (F.col("last.line") == F.col("latest.line")).alias("same_text"),
    )


def version_tie_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose greatest version is on two or more lines, where the tie rule decides."""
    lines = jobs.versioned_lines(landing_lines(spark, tables))
    texts = lines.groupBy("rec_key", "version", "line").agg(F.count("*").alias("n"))
    per_version = texts.groupBy("rec_key", "version").agg(
        F.sum("n").alias("tied_lines"), F.count("*").alias("distinct_texts")
    )
    top = per_version.groupBy("rec_key").agg(F.max(F.struct("version", "tied_lines", "distinct_texts")).alias("t"))
    return top.where(F.col("t.tied_lines") >= 2).select(
        "rec_key", F.col("t.version").alias("version"), F.col("t.tied_lines").alias("tied_lines"), F.col("t.distinct_texts").alias("distinct_texts")
    )


def daily_change_set(spark: SparkSession, tables: str) -> DataFrame:
    """Per arrival day, the keys whose latest-version line is new or replaced that day.

    Lines are reduced to the best line per ``(key, day)`` first, so the
    window that compares a key's days runs over at most one row per day.
    """
    lines = jobs.versioned_lines(landing_lines(spark, tables)).withColumn("day", arrival_day(F.col("file_path")))
    df = lines.select("rec_key", "day", "file_path", "byte_offset", "line", "version")
    day_best = dedup_latest(df, ["rec_key", "day"], "version")
    w = Window.partitionBy("rec_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prev = day_best.withColumn("prev_max", F.max("version").over(w)).withColumn(
        "prev_days", F.count("*").over(w)
    )
    changed = prev.where((F.col("prev_days") == 0) | (F.col("version") > F.col("prev_max")))
    return changed.select(
        "day",
        "rec_key",
        F.when(F.col("prev_days") == 0, F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        "line",
    )


# ---------------------------------------------------------------- key and line reports


def duplicate_key_report(spark: SparkSession, tables: str) -> DataFrame:
    """Keys on more than one line: line count, distinct texts and files spanned.

    Texts and files are counted apart, so no task holds each text once for every
    file and every count.
    """
    lines = landing_lines(spark, tables)
    texts = jobs.keyed_lines(lines.groupBy("line").agg(F.count("*").alias("n")))
    files = jobs.keyed_lines(lines).select("rec_key", "file_path").distinct()
    none = F.lit(0).cast("long")
    counts = texts.groupBy("rec_key").agg(F.sum("n").alias("line_count"), F.count("line").alias("distinct_lines"), none.alias("file_count"))
    spans = files.groupBy("rec_key").agg(none.alias("line_count"), none.alias("distinct_lines"), F.count("file_path").alias("file_count"))
    rep = counts.unionByName(spans).groupBy("rec_key").agg(*[F.sum(c).alias(c) for c in ("line_count", "distinct_lines", "file_count")])
    return rep.where(F.col("line_count") >= 2)


def exact_duplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Line texts that occur more than once, with copies and files spanned."""
    lines = landing_lines(spark, tables)
    per_file = lines.groupBy("line", "file_path").agg(F.count("*").alias("n"))
    rep = per_file.groupBy("line").agg(F.sum("n").alias("copies"), F.count("*").alias("files"))
    return rep.where(F.col("copies") >= 2)


def dedup_yield_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per input file, its lines and how many survive last-line deduplication."""
    lines = landing_lines(spark, tables)
    per_file = lines.groupBy("file_path").agg(F.count("*").alias("lines"))
    surv = jobs.survivors(lines).groupBy("file_path").agg(F.count("*").alias("survivors"))
    return per_file.join(surv, "file_path", "left").select(
        "file_path", "lines", F.coalesce("survivors", F.lit(0)).cast("long").alias("survivors")
    )


def top_keys_by_lines(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most lines (ties by key bytes), to spot skew."""
    keyed = jobs.keyed_lines(landing_lines(spark, tables))
    counts = keyed.groupBy("rec_key").agg(F.count("*").alias("line_count"))
    top = counts.orderBy(F.col("line_count").desc(), F.col("rec_key").asc()).limit(k)
    w = Window.orderBy(F.col("line_count").desc(), F.col("rec_key").asc())
    return top.select(F.row_number().over(w).alias("rank"), "rec_key", "line_count")


def _simple_lower(c):
    # Unicode simple case mapping: Java's String.toLowerCase uses the full
    # mapping for these two letters, so map them to their simple lower case
    # first (capital I with dot above, capital sigma).
    return F.lower(F.translate(c, "İΣ", "iσ"))


def key_variant_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Keys that differ only in case or surrounding spaces and tabs."""
    keyed = jobs.keyed_lines(landing_lines(spark, tables))
    per_key = keyed.groupBy("rec_key").agg(F.count("*").alias("n"))
    norm = _simple_lower(F.trim(F.col("rec_key"), F.lit(" \t")))
    grouped = per_key.groupBy(norm.alias("norm_key")).agg(
        F.array_sort(F.collect_list("rec_key")).alias("variants"), F.sum("n").alias("lines")
    )
    return grouped.where(F.size("variants") >= 2)


def normalized_content_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of one key that differ only in case or spacing."""
    keyed = jobs.keyed_lines(landing_lines(spark, tables))
    texts = keyed.groupBy("rec_key", "line").agg(F.count("*").alias("n"))
    norm = F.trim(F.regexp_replace(_simple_lower(F.col("line")), r"[ \t]+", " "), F.lit(" "))
    grouped = texts.groupBy("rec_key", norm.alias("norm_line")).agg(
        F.count("*").alias("variants"), F.sum("n").alias("lines")
    )
    return grouped.where(F.col("variants") >= 2)


# ---------------------------------------------------------------- sketches


def approx_distinct_keys_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct keys per arrival day (HyperLogLog++, 1% relative deviation)."""
    keyed = jobs.keyed_lines(landing_lines(spark, tables))
    return keyed.groupBy(arrival_day(F.col("file_path")).alias("day")).agg(
        F.approx_count_distinct("rec_key", 0.01).cast("double").alias("est_keys")
    )


def approx_top_keys(spark: SparkSession, tables: str, share: float = 0.02) -> DataFrame:
    """Keys holding over ``share`` of all lines, with estimated counts, in one pass.

    A frequent-items sketch tracks up to 10,000 items per task and is merged
    across tasks; its count error stays far below 0.5% of the lines. Keys
    are reported from three quarters of ``share`` up, so no key above
    ``share`` is missed and none below half of it appears.
    """
    keyed = jobs.keyed_lines(landing_lines(spark, tables))
    limit = int(1 / (share * 0.5)) + 1
    sk = keyed.agg(
        F.expr(f"approx_top_k(rec_key, {limit}, 10000)").alias("top"),
        F.count("*").alias("n"),
    )
    items = sk.select(F.explode("top").alias("t"), "n")
    return items.where(F.col("t.count") >= F.col("n") * (share * 0.75)).select(
        F.col("t.item").alias("rec_key"), F.col("t.count").cast("double").alias("est_lines")
    )


def approx_line_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line length in UTF-8 bytes."""
    qs = [0.5, 0.9, 0.99]
    lines = landing_lines(spark, tables)
    est = lines.agg(F.percentile_approx(utf8_length("line"), qs, 10000).alias("v"))
    return est.select(
        F.posexplode("v").alias("i", "len_bytes")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), F.col("len_bytes").cast("long"))


def dedup_lines_sharded(spark: SparkSession, tables: str, shards: int = 16) -> DataFrame:
    """Last line per key written over ``shards`` legacy-hash files, each sorted by key.

    Read back with the shard taken from each part file's number, so the
    result shows where every key landed.
    """
    out = job_dir(spark, "dedup-lines-sharded")
    jobs.dedup_text(landing_lines(spark, tables), out, shards=shards)
    line = F.expr("substr(value, 2)")
    part = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
    return spark.read.text(out).select(record_key(line).alias("rec_key"), line.alias("line"), part.alias("shard"))
