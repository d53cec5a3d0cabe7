"""Document folders in and out (table ``document_files``, and the document columns).

Loaders take the folder table (one row per file: ``file_name``,
``modified_at``, ``content``); exporters write named files or part files
and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.documents import bson_to_json, json_object, json_to_bson
from recordflow.plans.captures import captured, received
from recordflow.plans.landing import table
from recordflow.session import job_dir
from recordflow.sinks.documents import write_bson_as_text, write_bson_documents, write_json_documents
from recordflow.sources.documents import (
    is_bson_file,
    is_json_file,
    load_bson_documents,
    load_json_documents,
    read_document_folder,
    read_named_documents,
    split_bson_files,
)


def document_folder(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "document_files").select("file_name", "content")


def load_json_document_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every ``.json`` file as one compact object, or the reason it is not one object."""
    return load_json_documents(document_folder(spark, tables))


def load_bson_document_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of every ``.bson`` file, with a fault row where a file breaks off."""
    return load_bson_documents(document_folder(spark, tables))


def document_file_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Files the loaders ignore (other suffixes, ``_decoded.bson``) or reject, and why."""
    files = document_folder(spark, tables)
    name = F.col("file_name")
    ignored = files.where(~is_json_file(name) & ~is_bson_file(name)).select("file_name", F.lit("ignored").alias("action"))
    bad_json = load_json_documents(files).where(F.col("error").isNotNull()).select(
        F.concat(F.col("name"), F.lit(".json")).alias("file_name"), F.lit("rejected").alias("action")
    )
    bad_bson = (
        load_bson_documents(files)
        .where(F.col("error").isNotNull())
        .select(F.concat(F.col("name"), F.lit(".bson")).alias("file_name"), F.lit("rejected").alias("action"))
    )
    return ignored.unionByName(bad_json).unionByName(bad_bson)


def json_files_to_bson_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every ``.json`` file's object converted to BSON, or the reason it cannot be."""
    loaded = load_json_documents(document_folder(spark, tables))
    conv = loaded.select("name", "error", json_to_bson(F.col("json")).alias("b"))
    return conv.select(
        "name",
        F.col("b.bson").alias("bson"),
        F.coalesce(F.col("error"), F.col("b.error")).alias("error"),
    )


def bson_files_to_json_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid document of the ``.bson`` files as one line of strict JSON (JSON Lines)."""
    docs = load_bson_documents(document_folder(spark, tables)).where(F.col("error").isNull())
    conv = docs.select("name", "seq", bson_to_json(F.col("bson"), "strict").alias("j")).where(F.col("j.error").isNull())
    out = job_dir(spark, "bson-files-json-lines")
    stored = conv.select("name", "seq", F.col("j.json").alias("json"))
    stored.write.parquet(f"{out}/_converted")
    result = spark.read.parquet(f"{out}/_converted")
    write_json_documents(result, f"{out}/lines", json="json")
    return result


def _spread(rows: DataFrame) -> DataFrame:
    """Deal rows over all tasks: converting one and writing its file costs far more than moving it.

    A table stored as few row groups would otherwise be exported by as few tasks.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row_id")


def _named_back(written: DataFrame, path: str, suffix: str, as_text: bool) -> DataFrame:
    """The files of the documents ``written``, as they are in storage."""
    value = F.decode(F.col("content"), "UTF-8") if as_text else F.col("content")
    return read_named_documents(written, path, suffix).select("name", value.alias("json" if as_text else "bson"))


def export_json_document_files(spark: SparkSession, tables: str) -> DataFrame:
    """Valid JSON objects written as ``<row_id>.json`` files (and JSON Lines part files); read back."""
    src = _spread(received(spark, tables)).select(F.col("row_id").cast("string").alias("name"), json_object(F.col("json")).alias("json"))
    good = src.where(F.col("json").isNotNull())
    out = job_dir(spark, "export-json")
    good.write.parquet(f"{out}/_accepted")
    accepted = spark.read.parquet(f"{out}/_accepted")
    write_json_documents(accepted, f"{out}/named", name="name")
    write_json_documents(accepted, f"{out}/lines")
    return _named_back(accepted, f"{out}/named", ".json", True)


def export_bson_document_files(spark: SparkSession, tables: str) -> DataFrame:
    """JSON objects converted to BSON and written as ``<row_id>_encoded.bson`` files; read back."""
    conv = _spread(received(spark, tables)).select(F.col("row_id").cast("string").alias("name"), json_to_bson(F.col("json")).alias("b"))
    good = conv.where(F.col("b.bson").isNotNull()).select("name", F.col("b.bson").alias("bson"))
    out = job_dir(spark, "export-bson")
    good.write.parquet(f"{out}/_accepted")
    accepted = spark.read.parquet(f"{out}/_accepted")
    write_bson_documents(accepted, f"{out}/named", name="name")
    write_bson_documents(accepted, f"{out}/parts")
    return _named_back(accepted, f"{out}/named", "_encoded.bson", False)


def read_bson_parts(spark: SparkSession, path: str) -> DataFrame:
    """Documents of back-to-back BSON part files, split by their length prefixes."""
    files = read_document_folder(spark, path).where(F.col("file_name").startswith("part-"))
    return split_bson_files(files, F.col("file_name"))


def export_decoded_bson_files(spark: SparkSession, tables: str) -> DataFrame:
    """Valid captured documents as plain JSON text in ``<row_id>_decoded.bson`` files; read back."""
    conv = _spread(captured(spark, tables)).select(F.col("row_id").cast("string").alias("name"), bson_to_json(F.col("bson"), "plain").alias("j"))
    good = conv.where(F.col("j.json").isNotNull()).select("name", F.col("j.json").alias("json"))
    out = job_dir(spark, "export-decoded")
    good.write.parquet(f"{out}/_accepted")
    accepted = spark.read.parquet(f"{out}/_accepted")
    write_bson_as_text(accepted, f"{out}/named", name="name")
    return _named_back(accepted, f"{out}/named", "_decoded.bson", True)
