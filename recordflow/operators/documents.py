"""Document conversion over table columns: BSON to JSON, JSON to BSON.

Spark has no BSON type or codec, so each conversion is a pandas UDF: rows
travel to Python in Arrow batches, each value is converted by the small
codec in ``recordflow.functions.bson``, and the result comes back as a
struct of the converted value and an error text (null when it converted).
Select the needed columns before calling these: Catalyst cannot prune
through a Python function.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from recordflow.functions import bson as codec
from recordflow.operators.udf import evaluated_once

JSON_RESULT = T.StructType([T.StructField("json", T.StringType()), T.StructField("error", T.StringType())])
BSON_RESULT = T.StructType([T.StructField("bson", T.BinaryType()), T.StructField("error", T.StringType())])

PAYLOAD_COLUMNS = T.StructType(
    [
        T.StructField("oid", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("meta_src", T.StringType()),
        T.StructField("meta_seq", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

FIELD_TYPES = T.StructType(
    [
        T.StructField(
            "fields",
            T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("bson_type", T.StringType())])),
        ),
        T.StructField("error", T.StringType()),
    ]
)

_VALUE = T.StructType([T.StructField("field", T.StringType()), T.StructField("value", T.BinaryType()), T.StructField("json", T.StringType())])
FIELD_VALUES = T.StructType([T.StructField("oid", T.StringType()), T.StructField("fields", T.ArrayType(_VALUE)), T.StructField("error", T.StringType())])


def _to_json_series(values: pd.Series, dialect: str) -> pd.DataFrame:
    js, errs = [], []
    for v in values:
        if v is None:
            js.append(None)
            errs.append(None)
            continue
        try:
            js.append(codec.to_json(v, dialect))
            errs.append(None)
        except codec.BsonError as e:
            js.append(None)
            errs.append(str(e))
    return pd.DataFrame({"json": js, "error": errs})


@evaluated_once(JSON_RESULT)
def _strict_json(values: pd.Series) -> pd.DataFrame:
    return _to_json_series(values, "strict")


@evaluated_once(JSON_RESULT)
def _plain_json(values: pd.Series) -> pd.DataFrame:
    return _to_json_series(values, "plain")


@evaluated_once(JSON_RESULT)
def _driver_json(values: pd.Series) -> pd.DataFrame:
    return _to_json_series(values, "driver")


def bson_to_json(col: Column | str, dialect: str = "strict") -> Column:
    """Struct ``(json, error)`` of a BSON column; null input gives two nulls.

    ``strict`` keeps type tags, ``plain`` writes bare 64-bit numbers and ISO
    dates, ``driver`` writes the legacy document driver's spaced text.
    """
    c = F.col(col) if isinstance(col, str) else col
    fn = {"strict": _strict_json, "plain": _plain_json, "driver": _driver_json}[dialect]
    return fn(c)


@evaluated_once(BSON_RESULT)
def _json_bson(values: pd.Series) -> pd.DataFrame:
    out, errs = [], []
    for v in values:
        if v is None:
            out.append(None)
            errs.append(None)
            continue
        try:
            out.append(codec.from_json(v))
            errs.append(None)
        except codec.BsonError as e:
            out.append(None)
            errs.append(str(e))
    return pd.DataFrame({"bson": out, "error": errs})


def json_to_bson(col: Column | str) -> Column:
    """Struct ``(bson, error)`` of a JSON object column in either dialect."""
    return _json_bson(F.col(col) if isinstance(col, str) else col)


@evaluated_once(T.StringType())
def _bson_error(values: pd.Series) -> pd.Series:
    out = []
    for v in values:
        if v is None:
            out.append(None)
            continue
        try:
            codec.parse(v)
            out.append(None)
        except codec.BsonError as e:
            out.append(str(e))
    return pd.Series(out, dtype=object)


def bson_error(col: Column | str) -> Column:
    """Null when the value is exactly one valid BSON document (or null), else why not."""
    return _bson_error(F.col(col) if isinstance(col, str) else col)


def _payload_rows(values: pa.Array) -> pa.Array:
    rows = []
    for v in values.to_pylist():
        try:
            rows.append({"error": "no value"} if v is None else codec.payload_columns(v))
        except codec.BsonError as e:
            rows.append({"error": str(e)})
    # Built with explicit types: NaN stays apart from null, and integers keep all 64 bits.
    return pa.array(rows, to_arrow_type(PAYLOAD_COLUMNS))


# Marked so for the reason given in ``evaluated_once``.
_payload_columns = arrow_udf(_payload_rows, PAYLOAD_COLUMNS).asNondeterministic()


def payload_columns(col: Column | str) -> Column:
    """Typed top-level fields of an event document (``oid, kind, n, amount, ok, at,
    tags, meta_src, meta_seq``) plus ``error`` for a value that is not valid BSON."""
    return _payload_columns(F.col(col) if isinstance(col, str) else col)


@evaluated_once(FIELD_TYPES)
def _field_types(values: pd.Series) -> pd.DataFrame:
    fields, errs = [], []
    for v in values:
        try:
            fields.append([{"field": f, "bson_type": t} for f, t in codec.top_level_types(v)])
            errs.append(None)
        except codec.BsonError as e:
            fields.append(None)
            errs.append(str(e))
    return pd.DataFrame({"fields": fields, "error": errs})


def field_types(col: Column | str) -> Column:
    """Struct ``(fields, error)``: the top-level field names and BSON type names."""
    return _field_types(F.col(col) if isinstance(col, str) else col)


@evaluated_once(FIELD_VALUES)
def _field_values(values: pd.Series) -> pd.DataFrame:
    rows = []
    for v in values:
        try:
            found = codec.top_level_values(v) if v is not None else {}
        except codec.BsonError as e:
            rows.append((None, None, str(e)))
            continue
        ident = found.get("_id", (b"", ""))[0]
        fields = [{"field": name, "value": value, "json": text} for name, (value, text) in found.items()]
        rows.append((ident[1:].hex() if ident[:1] == b"\x07" else None, fields, None))
    return pd.DataFrame(rows, columns=["oid", "fields", "error"])


def field_values(col: Column | str) -> Column:
    """Struct ``(oid, fields, error)``: the ``_id`` if it is an ObjectId, and each top-level
    field's name, encoded value (type byte first) and strict JSON. A null has no fields."""
    return _field_values(F.col(col) if isinstance(col, str) else col)


@evaluated_once(T.StringType())
def _json_object(values: pd.Series) -> pd.DataFrame:
    out = []
    for v in values:
        try:
            out.append(codec.json_object_text(v))
        except codec.BsonError:
            out.append(None)
    return pd.Series(out, dtype=object)


def json_object(col: Column | str) -> Column:
    """Compact text of a value that is exactly one JSON object, else null."""
    return _json_object(F.col(col) if isinstance(col, str) else col)
