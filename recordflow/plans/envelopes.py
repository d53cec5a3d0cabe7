"""Jobs and reports over binary envelope files (table ``envelope_files``).

Pipeline of the envelope job: frame records on the five-byte terminator,
key each record by its bytes before the first BEL, keep the last record per
key (file path, then byte offset), and only then split the survivors into
fields, cut out their BSON document and convert it to JSON. Deduplicating
before decoding means the Python conversion sees one envelope per key,
never the duplicates.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.dedup import dedup_last, dedup_latest
from recordflow.operators.documents import bson_error, bson_to_json, field_types, payload_columns
from recordflow.operators.envelopes import FIELD_NAMES, LATIN1, extract_document, format_record, record_key, remove_ranges, split_envelope
from recordflow.plans.captures import PAYLOAD_FIELDS
from recordflow.plans.landing import table
from recordflow.session import job_dir
from recordflow.sinks.documents import write_files
from recordflow.sinks.files import write_lines, write_parquet
from recordflow.sinks.paths import known_inputs, refuse_overlap
from recordflow.sources.envelopes import frame_records, frame_records_by_length, locate_envelopes


def envelope_files(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "envelope_files").select("file_path", "content")


def framed(spark: SparkSession, tables: str) -> DataFrame:
    return frame_records(envelope_files(spark, tables))


def _documents(df: DataFrame) -> DataFrame:
    """Split envelopes and cut out their documents; ``error`` is the first failure."""
    split = split_envelope(df)
    ex = split.withColumn("_x", extract_document(F.col("payload")))
    return ex.select(
        *[c for c in ex.columns if c not in ("_x", "error")],
        F.col("_x.doc").alias("doc"),
        F.coalesce(F.col("error"), F.col("_x.error")).alias("error"),
    )


def convert_envelopes(df: DataFrame, dialect: str) -> DataFrame:
    """Documents converted to JSON; a bad document sets ``error``."""
    docs = _documents(df)
    conv = docs.withColumn("_j", bson_to_json(F.col("doc"), dialect))
    return conv.select(
        *[c for c in conv.columns if c not in ("_j", "error")],
        F.col("_j.json").alias("json"),
        F.coalesce(F.col("error"), F.col("_j.error")).alias("error"),
    )


def last_per_key(records: DataFrame) -> DataFrame:
    """The last record of each key (bytes before the first BEL) in file then offset order."""
    keyed = records.select(record_key(F.col("record")).alias("rec_key"), "file_path", "byte_offset", "record")
    return dedup_last(keyed, ["rec_key"])


def latest_per_user(records: DataFrame) -> DataFrame:
    """Per first field, the record with the greatest day field ``c3`` (ties to the first).

    Records with too few fields do not compete.
    """
    split = split_envelope(records).where(F.col("error").isNull())
    keyed = split.select(F.col("c0").alias("rec_key"), "c3", "file_path", "byte_offset", "record")
    return dedup_latest(keyed, ["rec_key"], "c3").drop("c3")


def envelopes_to_json_job(
    records: DataFrame, output: str, dialect: str = "strict", inputs=None, rejected: DataFrame | None = None, latest: bool = False
) -> DataFrame:
    """Deduplicate envelopes by key, convert survivors, write BEL-joined lines.

    Writes ``output/lines`` (c0..c6 and the JSON joined by BEL, no key, no
    TAB) and ``output/rejects`` (Parquet of rejected survivors with their
    reason). The survivors are converted once and stored in
    ``output/_converted-<id>`` so both outputs read the same result.
    ``rejected`` are envelopes that could not be framed (file_path,
    byte_offset, error); they are reported with the others. ``latest`` keeps
    the envelope with the latest day of each user instead of the last one.
    """
    inputs = known_inputs(records, output, inputs)
    refuse_overlap(records.sparkSession, output, inputs)
    conv = convert_envelopes(latest_per_user(records) if latest else last_per_key(records), dialect)
    stage = f"{output}/_converted-{uuid.uuid4().hex[:12]}"
    conv.select("rec_key", "file_path", "byte_offset", *FIELD_NAMES, "json", "error").write.parquet(stage)
    stored = records.sparkSession.read.parquet(stage)
    good = stored.where(F.col("error").isNull())
    write_lines(good, f"{output}/lines", value=format_record([F.col(c) for c in FIELD_NAMES] + [F.col("json")]), inputs=inputs)
    rejects = stored.where(F.col("error").isNotNull()).select("rec_key", "file_path", "byte_offset", "error")
    if rejected is not None:
        rejects = rejects.unionByName(rejected.select("file_path", "byte_offset", "error"), allowMissingColumns=True)
    write_parquet(rejects, f"{output}/rejects", inputs=inputs)
    return good.select(*FIELD_NAMES, "json")


def envelopes_to_json(spark: SparkSession, tables: str) -> DataFrame:
    """Last envelope per user key with its payload as strict JSON; written as BEL lines."""
    out = job_dir(spark, "envelopes-to-json")
    return envelopes_to_json_job(framed(spark, tables), out, "strict", inputs=envelope_files(spark, tables).inputFiles())


def latest_envelopes_to_json(spark: SparkSession, tables: str) -> DataFrame:
    """Envelope with the latest day per user with its payload as strict JSON; written as BEL lines."""
    records, out = framed(spark, tables), job_dir(spark, "latest-envelopes-to-json")
    short = split_envelope(records).where(F.col("error").isNotNull()).select("file_path", "byte_offset", "error")
    inputs = envelope_files(spark, tables).inputFiles()
    return envelopes_to_json_job(records, out, "strict", inputs=inputs, rejected=short, latest=True)


def envelope_history_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct envelope as a typed event, in Parquet partitioned by its day field ``c3``.

    ``file_path`` and ``byte_offset`` are those of the first of ``copies``.
    """
    first = F.min(F.struct("file_path", "byte_offset")).alias("first")
    distinct = framed(spark, tables).groupBy("record").agg(first, F.count("*").alias("copies"))
    docs = _documents(distinct.select("first.file_path", "first.byte_offset", "copies", "record"))
    fields = ("oid", "kind", "n", "amount", "ok", "at")
    typed = docs.withColumn("p", payload_columns("doc")).select(
        "file_path", "byte_offset", "copies", "c0", "c1", "c2", "c3", *[f"p.{c}" for c in fields], F.coalesce("error", "p.error").alias("error")
    )
    out = job_dir(spark, "envelope-history")
    # Both outputs read these rows, so framing and decoding run once.
    typed.write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    write_parquet(checked.where("error IS NOT NULL").select("file_path", "byte_offset", "copies", "error"), f"{out}/rejects")
    good = checked.where("error IS NULL").drop("error")
    # A rebalance puts a day's events into few files and still splits a large day.
    good.hint("rebalance", "c3").write.partitionBy("c3").parquet(f"{out}/events")
    # With the schema given, days stay text; an empty one comes back as null.
    events = spark.read.schema(good.schema).parquet(f"{out}/events")
    return events.withColumn("c3", F.coalesce("c3", F.lit(""))).select(*good.columns)


def envelopes_to_json_plain(spark: SparkSession, tables: str) -> DataFrame:
    """As ``envelopes_to_json`` with plain JSON: bare 64-bit numbers, ISO dates."""
    out = job_dir(spark, "envelopes-to-json-plain")
    return envelopes_to_json_job(framed(spark, tables), out, "plain", inputs=envelope_files(spark, tables).inputFiles())


def envelopes_to_json_length_framed(spark: SparkSession, tables: str) -> DataFrame:
    """As ``envelopes_to_json``, framing envelopes by the document's declared length.

    Envelopes that cannot be framed are rejected before deduplication.
    """
    files = envelope_files(spark, tables)
    framed_rows = frame_records_by_length(files)
    good, bad = framed_rows.where(F.col("error").isNull()).drop("error"), framed_rows.where(F.col("error").isNotNull())
    out = job_dir(spark, "envelopes-to-json-length")
    return envelopes_to_json_job(good, out, "strict", inputs=files.inputFiles(), rejected=bad)


def envelopes_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Surviving envelope per user as Parquet: text fields and exact document bytes."""
    files = envelope_files(spark, tables)
    docs = _documents(last_per_key(frame_records(files)))
    out = job_dir(spark, "envelopes-to-parquet")
    # Both outputs read these rows, so framing and checking run once.
    docs.withColumn("error", F.coalesce(F.col("error"), bson_error(F.col("doc")))).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    write_parquet(checked.where(F.col("error").isNull()).select(*FIELD_NAMES, "doc"), f"{out}/envelopes", inputs=files.inputFiles())
    write_parquet(checked.where(F.col("error").isNotNull()).select("rec_key", "file_path", "byte_offset", "error"), f"{out}/rejects", inputs=files.inputFiles())
    return spark.read.parquet(f"{out}/envelopes")


def frame_envelope_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every terminated record of every file with its byte offset."""
    return framed(spark, tables)


def frame_envelope_records_by_length(spark: SparkSession, tables: str) -> DataFrame:
    """Every record framed by its document's declared length, with framing errors."""
    return frame_records_by_length(envelope_files(spark, tables))


def split_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Every framed record split into seven text fields and its payload bytes."""
    return split_envelope(framed(spark, tables)).select("file_path", "byte_offset", *FIELD_NAMES, "payload", "error")


def extract_bson_payload(spark: SparkSession, tables: str) -> DataFrame:
    """Every well-split envelope's BSON document, cut to its declared length."""
    split = split_envelope(framed(spark, tables)).where(F.col("error").isNull())
    x = split.select("file_path", "byte_offset", extract_document(F.col("payload")).alias("x"))
    return x.select("file_path", "byte_offset", F.col("x.doc").alias("doc"), F.col("x.error").alias("error"))


def convert_all_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Every envelope, without dedup, as a BEL-joined line of its fields and strict JSON."""
    conv = convert_envelopes(framed(spark, tables), "strict")
    line = F.when(F.col("error").isNull(), format_record([F.col(c) for c in FIELD_NAMES] + [F.col("json")]))
    return conv.select("file_path", "byte_offset", line.alias("out_line"), "error")


def envelope_last_raw_record(spark: SparkSession, tables: str) -> DataFrame:
    """Last raw record per key, nothing decoded."""
    return last_per_key(framed(spark, tables)).select("rec_key", "file_path", "byte_offset", "record")


def envelope_latest_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Per user key, the envelope with the greatest day field ``c3`` (ties to the first)."""
    split = split_envelope(framed(spark, tables)).where(F.col("error").isNull())
    df = split.select("c0", "file_path", "byte_offset", "c1", "c3")
    return dedup_latest(df, ["c0"], "c3").select("c0", "c1", "c3", "file_path", "byte_offset")


def exact_duplicate_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-identical envelopes delivered more than once, with copies and files."""
    recs = framed(spark, tables)
    per_file = recs.groupBy("record", "file_path").agg(F.count("*").alias("n"))
    dup = per_file.groupBy("record").agg(F.sum("n").alias("copies"), F.count("*").alias("files")).where(F.col("copies") >= 2)
    return dup.select(record_key(F.col("record")).alias("rec_key"), "record", "copies", "files")


def _classified(spark: SparkSession, tables: str) -> DataFrame:
    split = split_envelope(framed(spark, tables))
    x = split.withColumn("_x", extract_document(F.col("payload")))
    doc_err = F.when(F.col("error").isNull() & F.col("_x.error").isNull(), bson_error(F.col("_x.doc")))
    reason = (
        F.when(F.col("error").isNotNull(), F.lit("fields"))
        .when(F.col("_x.error").isNotNull(), F.lit("length"))
        .when(doc_err.isNotNull(), F.lit("bson"))
        .otherwise(F.lit("ok"))
    )
    return x.select("file_path", "byte_offset", "c0", "c2", F.col("_x.doc").alias("doc"), reason.alias("reason"))


def envelope_reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Envelopes per first failing class: fields, length, bson, or ok."""
    return _classified(spark, tables).groupBy("reason").agg(F.count("*").alias("envelopes"))


def payload_field_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Top-level payload fields and the BSON types each carries, over all good envelopes.

    One parse per document gives both its validity and its fields.
    """
    split = split_envelope(framed(spark, tables)).where(F.col("error").isNull())
    docs = split.select(extract_document(F.col("payload")).alias("x")).where(F.col("x.error").isNull())
    ft = docs.select(field_types(F.col("x.doc")).alias("t")).where(F.col("t.error").isNull())
    ex = ft.select(F.explode(F.array_distinct(F.col("t.fields"))).alias("e"))
    return ex.groupBy(F.col("e.field").alias("field"), F.col("e.bson_type").alias("bson_type")).agg(F.count("*").alias("docs"))


def envelope_payload_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Surviving envelope per user as typed columns read from its BSON payload."""
    docs = _documents(last_per_key(framed(spark, tables))).where(F.col("error").isNull())
    cols = docs.select("c0", "c1", payload_columns(F.col("doc")).alias("p")).where(F.col("p.error").isNull())
    return cols.select("c0", "c1", *[F.col(f"p.{c}").alias(c) for c in PAYLOAD_FIELDS])


def envelope_event_type_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Envelopes and distinct users per event kind ``c2`` (case kept)."""
    split = split_envelope(framed(spark, tables)).where(F.col("error").isNull())
    per_user = split.groupBy("c2", "c0").agg(F.count("*").alias("n"))
    return per_user.groupBy("c2").agg(F.sum("n").alias("envelopes"), F.count("*").alias("users"))


def envelope_resends_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Per user key: envelopes delivered, distinct envelopes, and resent copies.

    Records are first counted per ``(key, bytes)``, so a user with many
    copies of one envelope is reduced before the per-user totals.
    """
    recs = framed(spark, tables).select(record_key(F.col("record")).alias("rec_key"), "record")
    per_record = recs.groupBy("rec_key", "record").agg(F.count("*").alias("n"))
    per_user = per_record.groupBy("rec_key").agg(F.sum("n").alias("envelopes"), F.count("*").alias("distinct_envelopes"))
    return per_user.withColumn("resent", F.col("envelopes") - F.col("distinct_envelopes"))


def erase_envelopes(files: DataFrame, output: str, users: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write ``files`` below ``output``, at their own relative paths, without the envelopes of some users.

    ``users`` takes the located envelopes (``file_path``, ``start``, ``stop`` and
    ``user_key`` as bytes) and returns those to erase: a filter, or a semi join
    with a table of users of any size. All other bytes stay in their order, and
    a file of which nothing is left stays as an empty one. Returns ``file_path``,
    ``erased`` and ``content`` for each file.
    """
    refuse_overlap(files.sparkSession, output, known_inputs(files, output, ()))
    spark = files.sparkSession
    kept = f"{job_dir(spark, 'erased-envelopes')}/files"
    # Written once, so that names are checked and files written without erasing again.
    remove_ranges(files, users(locate_envelopes(files))).write.parquet(kept)
    report = spark.read.parquet(kept)
    write_files(report, output, "content", "file_path", folders=True)
    return report


def erase_users_from_envelopes(
    spark: SparkSession, tables: str, users: tuple[str, ...] = ("u0000000001",), endings: tuple[str, ...] = ("7",)
) -> DataFrame:
    """The envelope archive without the listed users and those whose key has one of the endings."""

    def listed(envelopes: DataFrame) -> DataFrame:
        key = F.decode("user_key", LATIN1)
        ends = [key.endswith(e) for e in endings]
        return envelopes.where(reduce(or_, ends, key.isin(*users)))

    return erase_envelopes(envelope_files(spark, tables), f"{job_dir(spark, 'envelope-archive')}/files", listed)
