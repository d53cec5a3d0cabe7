"""Column expressions that parse delimited typed records.

A record line is split on every delimiter after its trailing empty fields
are dropped (the rule of Java's one-argument ``String.split``). A 64-bit id
is an optional sign followed by ASCII digits only, within the signed 64-bit
range: spaces, decimal points and digits of other scripts are not ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.text import TAB, strip_trailing

# Whole-text pattern of a Java long literal: optional sign, ASCII digits.
LONG_PATTERN = r"\A[+-]?[0-9]+\z"


def fields(line: Column | str, sep: str = TAB) -> Column:
    """Array of fields after trailing empty fields are dropped."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(strip_trailing(line, sep), _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    # Spark's split takes a regular expression; quote the delimiter.
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def parse_long(text: Column) -> Column:
    """The text as a LONG when it is an optional sign and ASCII digits, else null.

    ``try_cast`` alone would accept surrounding spaces; the pattern guard
    keeps the strict Java rule, and ``try_cast`` turns overflow into null.
    """
    return F.when(text.rlike(LONG_PATTERN), text.try_cast("long"))


def typed_record(line: Column | str, sep: str = TAB, min_fields: int = 3) -> Column:
    """Struct ``(id, name, description, spelling, reason)`` of a typed line.

    ``reason`` is ``'id'`` when the first field is not a 64-bit integer (this
    is checked first), ``'fields'`` when fewer than ``min_fields`` fields
    remain, else null; the other members are set only for valid lines.
    """
    parts = fields(line, sep)
    first = F.get(parts, 0)
    ident = parse_long(first)
    reason = (
        F.when(ident.isNull(), F.lit("id"))
        .when(F.size(parts) < min_fields, F.lit("fields"))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, ident).alias("id"),
        F.when(ok, F.get(parts, 1)).alias("name"),
        F.when(ok, F.get(parts, 2)).alias("description"),
        F.when(ok, first).alias("spelling"),
        reason.alias("reason"),
    )
