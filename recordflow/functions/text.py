"""Column expressions over text records.

Every function here returns a built-in Spark ``Column``: they run inside
whole-stage code generation and never move rows into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field delimiters of the record formats: the key ends at the first comma,
# fields of a versioned record are DEL separated, typed exports use TAB and
# envelopes use BEL.
COMMA = ","
DEL = "\x7f"
TAB = "\t"
BEL = "\x07"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_key(line: Column | str, sep: str = COMMA) -> Column:
    """Text before the first ``sep``; the whole line when it has none.

    No quoting, trimming or case folding: ``'"a,b",c'`` has the key ``'"a'``
    and a blank line shares the key ``''`` with a line that starts with ``sep``.
    """
    return F.substring_index(_col(line), sep, 1)


def strip_trailing(line: Column | str, sep: str) -> Column:
    """Drop trailing empty fields, i.e. every trailing ``sep`` character."""
    return F.rtrim(_col(line), F.lit(sep))


def line_version(line: Column | str, sep: str = DEL) -> Column:
    """The last ``sep`` separated field once trailing empty fields are dropped.

    A line without ``sep`` is its own version (without trailing ``sep``); a
    blank line gives ``''``. The version stays text.
    """
    return F.substring_index(strip_trailing(line, sep), sep, -1)


def has_field_sep(line: Column | str, sep: str = DEL) -> Column:
    """True when the line still holds ``sep`` after trailing ``sep`` are dropped."""
    return F.instr(strip_trailing(line, sep), sep) > 0


def descending_text(c: Column | str) -> Column:
    """A string whose ascending byte order is the descending byte order of ``c``.

    Each UTF-8 byte becomes two hex digits (an order-preserving spelling),
    every digit is mirrored (0<->F, 1<->E, ...) and a ``Z``, greater than any
    digit, ends the text so that a longer string with the same prefix sorts
    first. This lets ``min(struct(...))`` pick the greatest version while
    breaking ties towards the earliest position, in one aggregate.
    """
    return F.concat(
        F.translate(F.hex(_col(c)), "0123456789ABCDEF", "FEDCBA9876543210"),
        F.lit("Z"),
    )


def legacy_shard(key: Column | str, shards: int) -> Column:
    """Shard of a text key as Hadoop's ``HashPartitioner`` puts it.

    ``h`` starts at 1 and becomes ``31 * h + b`` for every UTF-8 byte ``b``
    taken as signed, wrapping at 32 bits; the shard is
    ``(h & 0x7fffffff) % shards``. Computed with built-in higher-order
    functions on longs kept in ``[0, 2^32)``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    byte_hex = F.regexp_extract_all(F.hex(_col(key)), F.lit("(..)"), 1)
    signed = F.transform(
        byte_hex,
        lambda h: F.conv(h, 16, 10).cast("long")
        - F.when(F.conv(h, 16, 10).cast("long") > 127, F.lit(256)).otherwise(F.lit(0)),
    )
    h = F.aggregate(
        signed,
        F.lit(1).cast("long"),
        lambda acc, b: F.pmod(acc * 31 + b, F.lit(1 << 32).cast("long")),
    )
    return F.pmod(F.pmod(h, F.lit(1 << 31).cast("long")), F.lit(shards)).cast("int")


def folder_date(path: Column | str, name: str, fmt: str) -> Column:
    """The date in a ``name=VALUE`` folder of a file path, e.g. ``dt=2015-02-03``."""
    value = F.regexp_extract(_col(path), rf"(?:^|/){name}=([^/]+)/", 1)
    return F.try_to_date(F.nullif(value, F.lit("")), fmt)


def arrival_day(file_path: Column | str) -> Column:
    """Arrival day of a landing file, from its ``dt=YYYY-MM-DD`` folder."""
    return folder_date(file_path, "dt", "yyyy-MM-dd")


def export_run(file_path: Column | str) -> Column:
    """Run date of an export file, from its ``run=YYYYMMDD`` folder."""
    return folder_date(file_path, "run", "yyyyMMdd")


def utf8_length(c: Column | str) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(c))
