"""The end-to-end jobs: deduplicate flat records and store them in a format.

Each job takes a DataFrame of lines ``(file_path, byte_offset, line)`` (from
``recordflow.sources.lines.read_lines`` or an existing table) and an output
path, and runs as one Spark plan: project the key, partial-aggregate the
survivor per key, shuffle once by key, then lay survivors out by shard.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.text import DEL, has_field_sep, legacy_shard, line_version, record_key
from recordflow.functions.typed import typed_record
from recordflow.operators.dedup import dedup_last, dedup_latest
from recordflow.operators.layout import shard_by_key
from recordflow.operators.records import parse_records
from recordflow.operators.scan import next_in_key
from recordflow.session import job_dir
from recordflow.sinks.files import write_lines, write_parquet, write_sequence_file, write_sorted_lines
from recordflow.sinks.paths import known_inputs


def keyed_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Lines with their record key ``rec_key``; the line itself is kept whole, byte for byte.

    In a key, bytes that are not valid UTF-8 are replaced by U+FFFD.
    """
    return lines.withColumn("rec_key", F.make_valid_utf8(record_key(F.col("line"), sep)))


def versioned_lines(lines: DataFrame, sep: str = ",", version_sep: str = DEL) -> DataFrame:
    """Keyed lines with their text version, the last ``version_sep`` field."""
    return keyed_lines(lines, sep).withColumn("version", line_version(F.make_valid_utf8("line"), version_sep))


def survivors(lines: DataFrame, latest: bool = False, sep: str = ",", version_sep: str = DEL) -> DataFrame:
    """One line per key: the last in input order, or the greatest version (ties to the first)."""
    if latest:
        df = versioned_lines(lines, sep, version_sep).select("rec_key", "file_path", "byte_offset", "line", "version")
        return dedup_latest(df, ["rec_key"], "version")
    df = keyed_lines(lines, sep).select("rec_key", "file_path", "byte_offset", "line")
    return dedup_last(df, ["rec_key"])


def _laid_out(rows: DataFrame, key: str, shards: int | None) -> DataFrame:
    """Rows by shard, or as they are partitioned; sorted by key in each partition."""
    return rows.sortWithinPartitions(key) if shards is None else shard_by_key(rows, key, shards)


def dedup_text(
    lines: DataFrame,
    output: str,
    shards: int | None = 1,
    latest: bool = False,
    leading_tab: bool = True,
    compression: str | None = None,
    inputs: Iterable[str] | None = None,
) -> None:
    """Deduplicate lines by key and write them as text.

    ``shards=n`` writes ``n`` files by legacy key hash, each sorted by key
    bytes (``1`` is a total order); ``shards=None`` sorts within the partitions
    that the dedup made and skips the second shuffle; ``shards=0`` runs map
    only: no dedup, no sort, every line written as ``key TAB line``.
    """
    inputs = known_inputs(lines, output, inputs)
    if shards == 0:
        out = keyed_lines(lines)
        write_lines(out, output, value="line", key="rec_key", compression=compression, inputs=inputs)
        return
    out, key = survivors(lines, latest=latest), F.lit("") if leading_tab else None
    if shards is None:
        write_lines(out.sortWithinPartitions("rec_key"), output, value="line", key=key, compression=compression, inputs=inputs)
    else:
        shard = F.lit(0) if shards == 1 else legacy_shard("rec_key", shards)
        write_sorted_lines(out, output, "line", "rec_key", shard, key=key, compression=compression, inputs=inputs)


def dedup_sequence_file(
    lines: DataFrame,
    output: str,
    shards: int | None = 1,
    latest: bool = True,
    compression: str | None = None,
    inputs: Iterable[str] | None = None,
) -> None:
    """Deduplicate lines by key and store ``('', line)`` pairs in a SequenceFile."""
    inputs = known_inputs(lines, output, inputs)
    out = _laid_out(survivors(lines, latest=latest), "rec_key", shards)
    write_sequence_file(out, output, value="line", compression=compression, inputs=inputs)


def valid_typed_lines(lines: DataFrame) -> DataFrame:
    """Typed lines with ``id, name, description, spelling, reason`` columns."""
    return lines.withColumn("_rec", typed_record(F.col("line"))).select(
        *lines.columns, *[F.col(f"_rec.{c}").alias(c) for c in ("id", "name", "description", "spelling", "reason")]
    )


def typed_survivors(lines: DataFrame, latest: bool = False) -> DataFrame:
    """One valid line per canonical id: the last, or the greatest version (ties to the first).

    Invalid lines are dropped before the dedup.
    """
    good = valid_typed_lines(lines).where(F.col("reason").isNull())
    good = good.select("id", "file_path", "byte_offset", "line", "name", "description")
    return dedup_latest(good.withColumn("version", line_version(F.col("line"))), ["id"], "version") if latest else dedup_last(good, ["id"])


def records_to_sequence_file(
    lines: DataFrame,
    output: str,
    shards: int | None = 1,
    compression: str | None = None,
    inputs: Iterable[str] | None = None,
    latest: bool = False,
) -> DataFrame:
    """Validate typed lines, keep the last valid line per id (or the latest version), store original lines.

    Files are sorted by the id's decimal text as bytes (``'10'`` before
    ``'2'``): ids are keyed and sorted as text. Returns the rejected lines
    ``(file_path, byte_offset, line, reason)`` as a lazy DataFrame.
    """
    inputs = known_inputs(lines, output, inputs)
    out = typed_survivors(lines, latest).withColumn("id_text", F.col("id").cast("string"))
    write_sequence_file(_laid_out(out, "id_text", shards), output, value="line", compression=compression, inputs=inputs)
    return valid_typed_lines(lines).where(F.col("reason").isNotNull()).select("file_path", "byte_offset", "line", "reason")


TRIPLE_SCHEMA = T.StructType([T.StructField(n, T.StringType(), False) for n in ("x", "y", "z")])


def split_triples(survivors_df: DataFrame, sep: str = ",", schema: T.StructType = TRIPLE_SCHEMA) -> DataFrame:
    """Split survivor lines on every ``sep`` into the schema's columns by position.

    Trailing empty fields are dropped first; a line with fewer fields than
    columns gets a ``reason`` and no values.
    """
    parsed = parse_records(survivors_df.select("rec_key", "line"), schema, line="line", sep=sep)
    return parsed.select("rec_key", "line", *schema.fieldNames(), "reason")


def text_to_parquet(
    lines: DataFrame,
    output: str,
    compression: str = "none",
    inputs: Iterable[str] | None = None,
) -> DataFrame:
    """Deduplicate lines (last per key) and store survivors as required ``x, y, z`` strings.

    A survivor with fewer than three fields is rejected: its key gives no
    row, and no earlier line of the key takes its place. Returns the
    rejects ``(rec_key, line, reason)`` as a lazy DataFrame.
    """
    inputs = known_inputs(lines, output, inputs)
    parsed = split_triples(survivors(lines))
    good = parsed.where(F.col("reason").isNull()).select(*TRIPLE_SCHEMA.fieldNames())
    write_parquet(good, output, required_columns=TRIPLE_SCHEMA.fieldNames(), compression=compression, inputs=inputs)
    return parsed.where(F.col("reason").isNotNull()).select("rec_key", "line", "reason")


VERSIONED_SCHEMA = T.StructType([T.StructField(n, T.StringType(), False) for n in ("rec_key", "name", "attr", "modified")])


def latest_text_to_parquet(
    lines: DataFrame,
    output: str,
    schema: T.StructType = VERSIONED_SCHEMA,
    compression: str = "none",
    block_size: int = 128 << 20,
    page_size: int = 1 << 20,
    dictionary: bool = True,
    inputs: Iterable[str] | None = None,
) -> DataFrame:
    """Keep the greatest version per key and store its fields and version as required strings.

    The text before a line's first DEL is split on every comma into all
    columns of ``schema`` but the last, which takes the version (``''`` for a
    line without one). A survivor with fewer fields is rejected: its key gives
    no row. Returns the rejects ``(rec_key, line, reason)`` as a lazy DataFrame.
    """
    inputs = known_inputs(lines, output, inputs)
    *names, version = schema.fieldNames()
    chosen = survivors(lines, latest=True).withColumn("_fields", F.split(F.substring_index("line", DEL, 1), ",", -1))
    enough = F.size("_fields") >= len(names)
    good = chosen.where(enough).select(
        *[F.get("_fields", i).alias(n) for i, n in enumerate(names)],
        F.when(has_field_sep("line"), F.col("version")).otherwise("").alias(version),
    )
    write_parquet(good, output, schema.fieldNames(), compression, block_size, page_size, dictionary, inputs)
    return chosen.where(~enough).select("rec_key", "line", F.lit("fields").alias("reason"))


def history_to_parquet(lines: DataFrame, output: str, inputs: Iterable[str] | None = None) -> None:
    """Store every version of each key's line with the interval in which it was the newest.

    One row per key and distinct version: ``rec_key``, ``valid_from`` (the
    version), ``valid_to`` (the key's next greater version, null for its
    greatest) and ``line``, the first in input order with that version. The
    state at a cutoff is the rows with ``valid_from`` up to it and ``valid_to``
    beyond it or null, whenever and in whatever order the lines arrived.
    """
    inputs = known_inputs(lines, output, inputs)
    first = F.min(F.struct("file_path", "byte_offset", "line")).alias("first")
    states = versioned_lines(lines).groupBy("rec_key", F.col("version").alias("valid_from")).agg(first)
    ordered = next_in_key(states.select("rec_key", "valid_from", "first.line"), "rec_key", ["valid_from"], job_dir(lines.sparkSession, "line-states"))
    write_parquet(ordered.select("rec_key", "valid_from", F.col("next.valid_from").alias("valid_to"), "line"), output, ("rec_key", "valid_from", "line"), inputs=inputs)


def archives_to_parquet(records: DataFrame, output: str, inputs: Iterable[str] | None = None) -> DataFrame:
    """Merge archived records (``archive``, ``run`` and ``value``, a typed line) into one table of current ones.

    The record of the greatest run stays for each id; a record without a run is
    older than all others, and of equal runs the last archive by name counts.
    Writes ``id``, ``name`` and ``description`` (without a modification time
    after it) as required columns, and ``run``. Returns the records that are no
    valid lines ``(archive, run, value, reason)`` as a lazy DataFrame.
    """
    inputs = known_inputs(records, output, inputs)
    parsed = valid_typed_lines(records.withColumnRenamed("value", "line"))
    current = dedup_last(parsed.where("reason IS NULL").select("id", "run", "archive", "line", "name", "description"), ["id"], order=("run", "archive", "line"))
    table = current.select("id", "name", F.substring_index("description", DEL, 1).alias("description"), "run")
    write_parquet(table, output, required_columns=("id", "name", "description"), inputs=inputs)
    return parsed.where("reason IS NOT NULL").select("archive", "run", F.col("line").alias("value"), "reason")
