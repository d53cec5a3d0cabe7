"""Conversions and reports over captured document columns.

``bson_rows`` holds one BSON document per row (``row_id``, ``collection``,
``captured_at``, ``bson``); ``json_rows`` one JSON object text per row
(``row_id``, ``received_at``, ``json``). Row ids rise with capture time, so
"the latest version" of a document is the one with the greatest row id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.dedup import dedup_last
from recordflow.operators.documents import bson_error, bson_to_json, field_values, json_to_bson, payload_columns
from recordflow.operators.scan import next_in_key
from recordflow.plans.landing import table
from recordflow.session import job_dir
from recordflow.sinks.files import write_parquet

PAYLOAD_FIELDS = ("oid", "kind", "n", "amount", "ok", "at", "tags", "meta_src", "meta_seq")


def captured(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "bson_rows").select("row_id", "collection", "captured_at", "bson")


def received(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "json_rows").select("row_id", "received_at", "json")


def _converted(df: DataFrame, col: str, dialect: str) -> DataFrame:
    conv = df.select("row_id", bson_to_json(col, dialect).alias("c"))
    return conv.select("row_id", F.col("c.json").alias("json"), F.col("c.error").alias("error"))


def bson_to_json_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Every captured document as strict JSON (type tags kept), or the reason it is invalid."""
    return _converted(captured(spark, tables), "bson", "strict")


def bson_to_json_plain(spark: SparkSession, tables: str) -> DataFrame:
    """Every captured document as readable JSON: bare 64-bit numbers, ISO dates."""
    return _converted(captured(spark, tables), "bson", "plain")


def bson_to_json_driver_text(spark: SparkSession, tables: str) -> DataFrame:
    """Every captured document in the legacy driver's spaced JSON text."""
    return _converted(captured(spark, tables), "bson", "driver")


def json_to_bson_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every received JSON object as BSON bytes, or the reason it cannot convert."""
    conv = received(spark, tables).select("row_id", json_to_bson("json").alias("c"))
    return conv.select("row_id", F.col("c.bson").alias("bson"), F.col("c.error").alias("error"))


def bson_json_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Valid documents converted to strict JSON and back: are the bytes unchanged?"""
    src = captured(spark, tables).where(F.col("bson").isNotNull())
    strict = src.select("row_id", "bson", bson_to_json("bson", "strict").alias("c")).where(F.col("c.error").isNull())
    back = strict.select("row_id", "bson", json_to_bson(F.col("c.json")).alias("b"))
    return back.select("row_id", F.coalesce(F.col("b.bson") == F.col("bson"), F.lit(False)).alias("same"))


def bson_rows_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Captured values per collection: valid, null or invalid."""
    src = captured(spark, tables).select("collection", "bson", bson_error("bson").alias("err"))
    return src.groupBy("collection").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("bson").isNull()).alias("null_rows"),
        F.count_if(F.col("err").isNotNull()).alias("invalid_rows"),
        F.count_if(F.col("bson").isNotNull() & F.col("err").isNull()).alias("valid_rows"),
    )


def _payload(df: DataFrame, col: str, keep: tuple[str, ...]) -> DataFrame:
    cols = df.select(*keep, payload_columns(col).alias("p")).where(F.col("p.error").isNull())
    return cols.select(*keep, *[F.col(f"p.{c}").alias(c) for c in PAYLOAD_FIELDS])


def bson_rows_payload_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid captured document as a row of typed columns."""
    src = captured(spark, tables).where(F.col("bson").isNotNull())
    return _payload(src, "bson", ("row_id", "collection"))


def json_rows_payload_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Every convertible received JSON object as typed columns; tags read by meaning."""
    conv = received(spark, tables).select("row_id", json_to_bson("json").alias("c")).where(F.col("c.bson").isNotNull())
    return _payload(conv.select("row_id", F.col("c.bson").alias("bson")), "bson", ("row_id",))


def _oids(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    cols = df.select(*keep, payload_columns("bson").alias("p")).where(F.col("p.error").isNull() & F.col("p.oid").isNotNull())
    return cols.select(*keep, F.col("p.oid").alias("oid"))


def document_id_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Latest captured version (greatest row id) of each document ``_id``."""
    ids = _oids(captured(spark, tables).where(F.col("bson").isNotNull()), ("row_id", "collection"))
    return dedup_last(ids, ["oid"], order=("row_id",)).select("oid", "row_id", "collection")


def json_rows_dedup_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """Last received version (greatest row id) of each JSON document ``_id``."""
    conv = received(spark, tables).select("row_id", json_to_bson("json").alias("c")).where(F.col("c.bson").isNotNull())
    ids = _oids(conv.select("row_id", F.col("c.bson").alias("bson")), ("row_id",))
    return ids.groupBy("oid").agg(F.max("row_id").alias("row_id"))


def approx_distinct_payload_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct document ids per collection (HyperLogLog++, 1% deviation)."""
    ids = _oids(captured(spark, tables).where(F.col("bson").isNotNull()), ("collection",))
    return ids.groupBy("collection").agg(F.approx_count_distinct("oid", 0.01).cast("double").alias("est_ids"))


def newest_documents(documents: DataFrame) -> DataFrame:
    """Per ``oid`` the document seen last; equal times go to the greater row id, then to source ``bson``."""
    ranked = documents.withColumn("_rank", (F.col("source") == "bson").cast("int"))
    return dedup_last(ranked, ["oid"], order=("seen_at", "row_id", "_rank")).select("oid", "source", "row_id", "seen_at", "bson")


def merged_document_store(spark: SparkSession, tables: str) -> DataFrame:
    """Newest version of every document, captured as BSON or received as JSON, in one BSON table.

    Rows that hold no valid document, or one whose ``_id`` is no ObjectId, are
    written to a table of rejects; null values are skipped.
    """
    native = captured(spark, tables).where("bson IS NOT NULL").select(
        F.lit("bson").alias("source"), "row_id", F.col("captured_at").alias("seen_at"), "bson", F.lit(None).cast("string").alias("failure")
    )
    text = received(spark, tables).where("json IS NOT NULL").withColumn("c", json_to_bson("json")).select(
        F.lit("json").alias("source"), "row_id", F.col("received_at").alias("seen_at"), "c.bson", F.col("c.error").alias("failure")
    )
    read = native.unionByName(text).withColumn("p", payload_columns("bson"))
    no_id = F.when(F.col("p.oid").isNull(), "the _id is not an ObjectId")
    out = job_dir(spark, "document-store")
    # Both outputs read these rows, so documents are converted once.
    read.select("source", "row_id", "seen_at", "bson", "p.oid", F.coalesce("failure", "p.error", no_id).alias("reason")).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    write_parquet(checked.where("reason IS NOT NULL").select("source", "row_id", "reason"), f"{out}/rejects")
    write_parquet(newest_documents(checked.where("reason IS NULL").drop("reason")), f"{out}/store")
    return spark.read.parquet(f"{out}/store")


def field_changes(documents: DataFrame, folder: str) -> DataFrame:
    """What changed, field by field, between successive versions of each document.

    ``documents`` has ``row_id`` (unique), ``captured_at``, ``oid`` and ``fields``
    as :func:`field_values` gives them. Versions follow each other by time, then
    row id. Only ids and times are ordered, in ranges written to ``folder``; the
    fields of two neighbouring versions meet by row id and name, so a document
    with very many versions spreads over all tasks.
    """
    versions = next_in_key(documents.select("oid", "captured_at", "row_id"), "oid", ["captured_at", "row_id"], folder)
    pairs = versions.where("next IS NOT NULL").select("oid", F.col("row_id").alias("prev_row_id"), F.col("next.row_id").alias("row_id"))
    fields = documents.select("row_id", F.inline("fields"))
    earlier = pairs.join(fields.withColumnRenamed("row_id", "prev_row_id"), "prev_row_id")
    sides = pairs.join(fields, "row_id").withColumn("side", F.lit("new")).unionByName(earlier.withColumn("side", F.lit("old")))
    value = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    both = sides.groupBy("row_id", "field", "oid", "prev_row_id").agg(
        value("old", "value").alias("old"), value("new", "value").alias("new"), value("old", "json").alias("old_json"), value("new", "json").alias("new_json")
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where("NOT old <=> new").select("row_id", "field", "oid", "prev_row_id", change.alias("change"), "old_json", "new_json")


def document_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """Every top-level field added, removed or changed between successive captured versions of a document.

    Rows that hold no valid document, or one whose ``_id`` is no ObjectId, are
    written to a table of rejects; null values are skipped.
    """
    out = job_dir(spark, "document-changes")
    no_id = F.when(F.col("f.oid").isNull(), "the _id is not an ObjectId")
    read = captured(spark, tables).where("bson IS NOT NULL").withColumn("f", field_values("bson"))
    read.select("row_id", "captured_at", "f.oid", "f.fields", F.coalesce("f.error", no_id).alias("reason")).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    write_parquet(checked.where("reason IS NOT NULL").select("row_id", "reason"), f"{out}/rejects")
    return field_changes(checked.where("reason IS NULL"), f"{out}/versions")
