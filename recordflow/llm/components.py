"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import job_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``); a component is named by its least node.

    Alternating star steps: every node's larger, then its smaller neighbours are
    tied to the least one it knows. Edges become stars around the least nodes
    after about log n steps. Each step is written to the shared folder, and a
    node with any number of neighbours reaches the shuffle as one row per task.
    """
    spark, path, step = edges.sparkSession, job_dir(edges.sparkSession, "components"), 0
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges.write.parquet(f"{path}/0")
    edges, before = spark.read.parquet(f"{path}/0"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # Larger neighbours of each node, tied to the least node it knows.
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        # Smaller neighbours and the node itself, tied to the least of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct(F.col("a").alias("v"), "m"), F.struct(F.col("b").alias("v"), "m"))).alias("e"))
        step += 1
        small.select(F.col("e.v").alias("a"), F.col("e.m").alias("b")).where("a <> b").distinct().write.parquet(f"{path}/{step}")
        edges = spark.read.parquet(f"{path}/{step}")
        now = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
