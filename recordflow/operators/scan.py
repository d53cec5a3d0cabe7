"""Running (prefix) aggregates per key in input order, safe for hot keys.

A plain window ``partitionBy(key).orderBy(position)`` sends every row of a
key to one task; a key holding a third of the input would then be scanned
by a single task. Here the input order is cut into blocks (a file and a
range of byte offsets): each row first sees the maximum of the earlier rows
of its own block, a window over at most one block of one key; then every
block sees the maximum of the earlier blocks of its key, a window over one
row per block. The two are joined back on ``(key, file, block)``, so the
work of a hot key spreads over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Byte span of one block of input order. A block of one key holds at most
# this many bytes of lines, which bounds the rows of any single window.
BLOCK_BYTES = 64 * 1024 * 1024


def running_max_before(
    df: DataFrame,
    key: str,
    value: str,
    file_col: str = "file_path",
    offset_col: str = "byte_offset",
    out: str = "seen_version",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same key.

    Earlier means before in ``(file_col, offset_col)`` order; the first row
    of a key gets null.
    """
    blk = F.floor(F.col(offset_col) / F.lit(block_bytes)).cast("long")
    rows = df.withColumn("_blk", blk)
    inner = Window.partitionBy(key, file_col, "_blk").orderBy(offset_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_block", F.max(value).over(inner))
    blocks = rows.groupBy(key, file_col, "_blk").agg(F.max(value).alias("_block_max"))
    outer = Window.partitionBy(key).orderBy(file_col, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_block_max").over(outer)).drop("_block_max")
    joined = rows.join(blocks, [key, file_col, "_blk"])
    return joined.withColumn(out, F.greatest("_in_block", "_before")).drop("_blk", "_in_block", "_before")


def next_in_key(df: DataFrame, key: str, order: Sequence[str], folder: str, out: str = "next") -> DataFrame:
    """Add ``out``: the ``order`` columns, as a struct, of the key's next row; null for its last.

    ``(key, *order)`` must be unique and ``key`` not null. The rows are written
    to ``folder``, a new one, in ranges of that order, so a key with many rows
    spreads over several ranges. Each row finds the next one in its own range;
    the last row of a range takes the key's first row in the next range.
    """
    df.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    rows, place = df.sparkSession.read.parquet(folder), F.struct(*order)
    firsts = rows.groupBy(key, "_range").agg(F.min(place).alias("_first"))
    following = F.lead("_first").over(Window.partitionBy(key).orderBy("_range"))
    borders = firsts.withColumn("_following", following).where("_following IS NOT NULL").drop("_first")
    inside = rows.withColumn("_inside", F.lead(place).over(Window.partitionBy(key, "_range").orderBy(*order)))
    joined = inside.join(borders, [key, "_range"], "left")
    return joined.withColumn(out, F.coalesce("_inside", "_following")).drop("_range", "_inside", "_following")
