"""Keep one whole record per key.

Both operators drop rows in every map task before their one shuffle:
``dedup_last`` by a partial ``max(struct)``, ``dedup_latest`` by a window whose
first row Spark already picks there. A key that holds a large share of all rows
reaches the exchange as one row per map task and never gathers in one task. The
survivor is chosen by a total order, so the result does not depend on how input
is split or in which order tasks run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Input order of a table of lines: file path (as bytes), then byte offset.
LINE_ORDER = ("file_path", "byte_offset")


def _payload(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def dedup_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """One row per key: the last row in ``order`` (ascending, unique per row).

    ``max`` of a struct whose leading fields are the order columns returns the
    row at the greatest position; the struct is never null, so keys whose
    order values are null still yield a row.
    """
    keys = list(keys)
    rest = _payload(df, keys + list(order))
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest])


def _greatest_first(df: DataFrame, name: str) -> Column:
    """Sort order of a version column: greatest first, nulls last; a NaN comes after all numbers."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.StringType, T.BinaryType, T.TimestampType, T.DateType, T.TimestampNTZType)):
        return F.col(name).desc_nulls_last()
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return (-F.col(name)).asc_nulls_last()
    raise TypeError(f"cannot order {name} of type {dtype} descending")


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    order: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """One row per key: the greatest ``version``, a tie going to the first in ``order``.

    Null versions lose to any value, but a key whose versions are all null
    still yields its first row. Rows that tie in ``order`` too are told apart by
    their other columns.
    """
    keys, order = list(keys), list(order)
    rest = _payload(df, keys + order)
    ranked = Window.partitionBy(*keys).orderBy(_greatest_first(df, version), *order, *rest)
    first = df.withColumn("_place", F.row_number().over(ranked)).where("_place = 1")
    return first.select(*keys, *order, *rest)
