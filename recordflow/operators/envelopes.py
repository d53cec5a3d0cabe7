"""Envelope records: key, fields, payload document, output line.

An envelope is seven text fields and a payload separated by BEL (``07``):
``c0 BEL c1 ... c6 BEL payload``; the payload is four opaque bytes followed
by one BSON document. The key and the document cut are built-in
expressions: the record is read as ISO-8859-1 text, which maps each of the
256 byte values to one character, so string functions cannot corrupt bytes
that are not UTF-8. The field split is one Arrow-batched function.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.udf import evaluated_once

BEL = "\x07"
FIELD_NAMES = [f"c{i}" for i in range(7)]
LATIN1 = "ISO-8859-1"


def _bytes_text(c: Column) -> Column:
    return F.decode(c, LATIN1)


def utf8_text(b: Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD (``decode`` would raise)."""
    return F.make_valid_utf8(b.cast("string"))


def record_key(record: Column) -> Column:
    """The bytes before the first BEL, as UTF-8 (invalid bytes become U+FFFD)."""
    head = F.substring_index(_bytes_text(record), BEL, 1)
    return utf8_text(F.encode(head, LATIN1))


_SPLIT_RESULT = T.StructType(
    [T.StructField(n, T.StringType()) for n in FIELD_NAMES]
    + [T.StructField("payload", T.BinaryType()), T.StructField("error", T.StringType())]
)


@evaluated_once(_SPLIT_RESULT)
def _split_records(records: pd.Series) -> pd.DataFrame:
    rows = []
    empty = [None] * 8
    for rec in records:
        parts = bytes(rec).split(b"\x07", 7) if rec is not None else []
        if len(parts) < 8:
            rows.append(empty + ["fewer than eight BEL-separated fields"])
        else:
            rows.append([p.decode("utf-8", "replace") for p in parts[:7]] + [parts[7], None])
    return pd.DataFrame(rows, columns=FIELD_NAMES + ["payload", "error"])


def split_envelope(df: DataFrame, record: str = "record") -> DataFrame:
    """Add ``c0..c6`` (UTF-8 text), ``payload`` (exact bytes) and ``error``.

    The record is split at its first seven BELs; the payload keeps any BEL
    or LF inside it. With fewer than seven BELs the fields and payload are
    null and ``error`` says why. The split runs in Arrow batches: as one
    function result it is computed once per record even when later filters
    and projections refer to several of its fields.
    """
    out = df.withColumn("_split", _split_records(F.col(record)))
    return out.select(*df.columns, *[F.col(f"_split.{n}").alias(n) for n in FIELD_NAMES + ["payload", "error"]])


def _le_int32(b: Column) -> Column:
    """The little-endian signed 32-bit integer in the first four bytes of ``b``."""
    digits = F.hex(F.substring(b, 1, 4))
    value = F.conv(F.concat(*[F.substring(digits, i, 2) for i in (7, 5, 3, 1)]), 16, 10).cast("long")
    return F.when(value >= 1 << 31, value - (1 << 32)).otherwise(value)


def extract_document(payload: Column, skip: int = 4, pad: int = 4) -> Column:
    """Struct ``(doc, error)``: the payload's BSON document.

    Drops ``skip`` prefix bytes, appends ``pad`` zero bytes (a terminator
    may have swallowed the document's own last zero bytes) and keeps exactly
    the declared little-endian length ``L``. ``L`` below 5, or more bytes
    declared than present, gives a null document and an error.
    """
    body = F.concat(F.substring(payload, skip + 1, (1 << 31) - 1), F.unhex(F.lit("00" * pad)))
    length = _le_int32(body)
    bad = (length < 5) | (length > F.octet_length(body))
    doc = F.when(~bad, F.substring(body, 1, length.cast("int")))
    error = F.when(
        bad,
        F.concat(F.lit("declared document length "), length.cast("string"), F.lit(" does not fit the "), F.octet_length(body).cast("string"), F.lit(" bytes present")),
    )
    return F.struct(doc.alias("doc"), error.alias("error"))


def format_record(cols: list[Column], sep: str = BEL) -> Column:
    """Fields joined by ``sep``; a null field is written empty so positions never shift."""
    return F.concat_ws(sep, *[F.coalesce(c, F.lit("")) for c in cols])


@evaluated_once(T.BinaryType())
def _without(contents: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    out = []
    for data, a, b in zip(contents, starts, stops, strict=True):
        kept = zip([0, *b], [*a, len(data)], strict=True) if a is not None else [(0, len(data))]
        out.append(b"".join(data[i:j] for i, j in kept))
    return pd.Series(out, dtype=object)


def remove_ranges(files: DataFrame, ranges: DataFrame) -> DataFrame:
    """``file_path``, ``erased`` (how many ranges) and ``content`` without the bytes of ``ranges`` (``file_path``, ``start``, ``stop``).

    The ranges of a file must not overlap; they are gathered beside its content,
    which is one row already. A file without ranges stays as it is.
    """
    per_file = ranges.groupBy("file_path").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("cuts"))
    joined = files.where("content IS NOT NULL").select("file_path", "content").join(per_file, "file_path", "left")
    erased = F.when(F.col("cuts").isNull(), 0).otherwise(F.size("cuts")).cast("long")
    return joined.select("file_path", erased.alias("erased"), _without("content", "cuts.start", "cuts.stop").alias("content"))
