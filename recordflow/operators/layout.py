"""Output layout: shards by legacy key hash, each sorted by key bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.text import legacy_shard
from recordflow.session import shared_dir


def with_shard(df: DataFrame, key: str, shards: int, name: str = "shard") -> DataFrame:
    """Add the shard number of ``key`` under the legacy hash rule."""
    return df.withColumn(name, legacy_shard(F.col(key), shards))


def shard_by_key(df: DataFrame, key: str, shards: int, shard_col: str = "shard") -> DataFrame:
    """Spread rows over ``shards`` partitions by key hash; sort each by key bytes.

    Partition ``i`` holds exactly the rows of shard ``i`` (``repartitionById``
    uses the shard number as the partition id), so a file sink writes one
    file per non-empty shard and ``shards=1`` is a total order by key.
    """
    if shard_col not in df.columns:
        df = with_shard(df, key, shards, shard_col)
    return df.repartitionById(shards, F.col(shard_col)).sortWithinPartitions(key)


def rank_in_shard(df: DataFrame, key: str, shards: int) -> DataFrame:
    """One row per distinct key with its shard and 1-based byte-order rank in the shard.

    Keys are range-partitioned and sorted by ``(shard, key)`` over all the
    session's shuffle partitions, so the sort is spread over many tasks
    instead of one task per shard. Each key's rank is its position inside
    its sorted partition plus the number of keys of the same shard in the
    earlier partitions. Those offsets form a table of at most
    ``partitions x shards`` rows, which is what gets broadcast. The sorted
    keys are checkpointed first so partition numbers and positions stay
    fixed while both are read.
    """
    keys = with_shard(df.select(key).distinct(), key, shards)
    ordered = keys.orderBy("shard", key).select(
        key,
        "shard",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    shared_dir(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    blocks = ordered.groupBy("_part", "shard").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranked = ordered.join(F.broadcast(offsets), ["_part", "shard"])
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    return ranked.select(key, "shard", rank.alias("rank"))
