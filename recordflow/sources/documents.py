"""Document folders: JSON files holding one object, BSON files of back-to-back documents.

The input is a DataFrame with one row per file (``file_name`` and its
``content`` bytes), for example ``read_document_folder`` over a folder or
an existing table. Suffixes are matched exactly, so ``.JSON`` is not JSON;
``_decoded.bson`` files hold readable text and are not BSON.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions import bson as codec
from recordflow.operators.udf import evaluated_once

JSON_SUFFIX = ".json"
BSON_SUFFIX = ".bson"
DECODED_SUFFIX = "_decoded.bson"

BSON_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("bson", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)
_BATCH_BYTES = 16 << 20
_ARROW_DOCS = pa.schema([("name", pa.string()), ("seq", pa.int32()), ("bson", pa.binary()), ("error", pa.string())])
JSON_FILE_RESULT = T.StructType([T.StructField("json", T.StringType()), T.StructField("error", T.StringType())])


def read_document_folder(spark: SparkSession, path: str) -> DataFrame:
    """One row per file of a folder: ``file_name`` (base name), ``modified_at``, ``content``."""
    df = spark.read.format("binaryFile").load(path)
    return df.select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def read_named_documents(names: DataFrame, path: str, suffix: str) -> DataFrame:
    """``name`` and ``content`` of the file ``<path>/<name><suffix>`` for each ``name``; a missing file is an error.

    The folder is not listed: with millions of files that would take longer, and
    more memory in one place, than reading them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(path)
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(contents, pa.binary())], ["name", "content"])
        found, contents, size = [], [], 0
        for name in (n for b in batches for n in b.column("name").to_pylist()):
            with fs.open_input_file(f"{base.rstrip('/')}/{name}{suffix}") as file:
                contents.append(file.read())
            found.append(name)
            size += len(contents[-1])
            if len(found) >= 4096 or size >= _BATCH_BYTES:
                yield batch()
                found, contents, size = [], [], 0
        if found:
            yield batch()

    return names.select("name").mapInArrow(read, "name string, content binary")


def is_json_file(name: Column) -> Column:
    return name.endswith(F.lit(JSON_SUFFIX))


def is_bson_file(name: Column) -> Column:
    return name.endswith(F.lit(BSON_SUFFIX)) & ~name.endswith(F.lit(DECODED_SUFFIX))


def _strip(name: Column, suffix: str) -> Column:
    return F.substr(name, F.lit(1), F.length(name) - F.lit(len(suffix)))


@evaluated_once(JSON_FILE_RESULT)
def _json_file(contents: pd.Series) -> pd.DataFrame:
    js, errs = [], []
    for data in contents:
        try:
            text = bytes(data).decode("utf-8")
            js.append(codec.json_object_text(text))
            errs.append(None)
        except UnicodeDecodeError:
            js.append(None)
            errs.append("the file is not UTF-8 text")
        except codec.BsonError as e:
            js.append(None)
            errs.append(str(e))
    return pd.DataFrame({"json": js, "error": errs})


def load_json_documents(files: DataFrame) -> DataFrame:
    """``.json`` files as ``(name, json, error)``: compact object text, or why the file is not one object."""
    src = files.where(is_json_file(F.col("file_name")))
    parsed = src.select(_strip(F.col("file_name"), JSON_SUFFIX).alias("name"), _json_file("content").alias("r"))
    return parsed.select("name", F.col("r.json").alias("json"), F.col("r.error").alias("error"))


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols: dict[str, list] = {n: [] for n in _ARROW_DOCS.names}
    for batch in batches:
        names = batch.column("name").to_pylist()
        contents = batch.column("content")
        for i, name in enumerate(names):
            data = contents[i].as_py() or b""
            docs, fault = codec.split_documents(data)
            for seq, doc in enumerate(docs):
                cols["name"].append(name)
                cols["seq"].append(seq)
                cols["bson"].append(doc)
                cols["error"].append(None)
            if fault is not None:
                cols["name"].append(name)
                cols["seq"].append(len(docs))
                cols["bson"].append(None)
                cols["error"].append(fault)
            if len(cols["name"]) >= 4096:
                yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_DOCS)
                cols = {n: [] for n in _ARROW_DOCS.names}
    if cols["name"]:
        yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_DOCS)


def split_bson_files(files: DataFrame, name: Column) -> DataFrame:
    """Cut each file's bytes into back-to-back documents: ``(name, seq, bson, error)``.

    A file that does not split exactly gives its documents before the
    fault, then one row with a null document and the fault.
    """
    return files.select(name.alias("name"), "content").mapInArrow(_split_files, BSON_DOCS_SCHEMA)


def load_bson_documents(files: DataFrame) -> DataFrame:
    """``.bson`` files (not ``_decoded.bson``) as ``(name, seq, bson, error)`` rows."""
    src = files.where(is_bson_file(F.col("file_name")))
    return split_bson_files(src, _strip(F.col("file_name"), BSON_SUFFIX))
