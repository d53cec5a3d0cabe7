"""A trie of conversations: every sequence of first turns that some conversation starts with.

Serving and training can share the work on a common prefix; the trie says how
many conversations do and how much text that saves. The turns of a conversation
stand side by side in columns, one identifier per position, and a ROLLUP over
these columns counts all prefixes at once. A conversation longer than one block
of columns goes on in further rows, which are grouped by the node that the block
before ended in.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import job_dir

# Turn columns of one block.
WIDTH = 8
_TURNS = [f"t{i}" for i in range(WIDTH)]


class Trie(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


def _blocks(turns: DataFrame, ids: DataFrame | None, columns: tuple[str, str, str, str]) -> DataFrame:
    """One row per conversation and ``WIDTH`` turns: their identifiers, and the node reached before and after each."""
    conv, turn, role, text = columns
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    said = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    # From here on a turn is 16 bytes of its digest and a length.
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.unhex(F.substring(said, 1, 32)).alias("id"), F.length(text).cast("long").alias("size"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.where("conv IS NOT NULL").withColumn("n", F.row_number().over(order).cast("long"))
    # A node is named by two sums over its turns and their places.
    rows = rows.withColumn("h1", F.xxhash64("n", "id")).withColumn("h2", F.xxhash64("id", "n"))
    rows = rows.select(
        "conv", "n", "id", "size", "h1", "h2", *(F.bit_xor(h).over(so_far).alias(k) for h, k in (("h1", "k1"), ("h2", "k2"))),
        F.sum("size").over(so_far).alias("upto"), F.sum("size").over(Window.partitionBy("conv")).alias("total"),
    )
    slot = F.pmod(F.col("n") - 1, F.lit(WIDTH))
    before = F.struct((F.col("n") - 1).alias("n"), F.col("k1").bitwiseXOR(F.col("h1")).alias("k1"), F.col("k2").bitwiseXOR(F.col("h2")).alias("k2"), (F.col("upto") - F.col("size")).alias("upto"))
    blocks = rows.groupBy("conv", F.floor((F.col("n") - 1) / WIDTH).alias("block")).agg(
        *(F.max(F.when(slot == i, F.col("id"))).alias(t) for i, t in enumerate(_TURNS)),
        F.array_sort(F.array_append(F.collect_list(F.struct("n", "k1", "k2", "upto")), F.min(before))).alias("steps"),
        F.max("total").alias("total"),
    )
    if ids is None:
        return blocks
    # A conversation without turns is a member of the root alone.
    root = F.array(F.struct(*(F.lit(0).cast("long").alias(c) for c in ("n", "k1", "k2", "upto"))))
    silent = ids.select(F.col(conv).alias("conv")).where("conv IS NOT NULL").distinct().join(blocks.select("conv"), "conv", "left_anti")
    zero = F.lit(0).cast("long")
    return blocks.unionByName(silent.select("conv", zero.alias("block"), *(F.lit(None).cast("binary").alias(t) for t in _TURNS), root.alias("steps"), zero.alias("total")))


def _rolled_up(blocks: DataFrame, carried: str, sums: str = "") -> DataFrame:
    """All nodes, each with its number of members and ``first``, the fields ``carried`` of its smallest member."""
    present = " + ".join(f"int({t} IS NOT NULL)" for t in _TURNS)
    rolled = blocks.sparkSession.sql(
        f"""SELECT block, {", ".join(_TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level,
                   count(*) AS n_convs, min(struct(conv, steps, {carried})) AS first {sums}
            FROM {{blocks}}
            GROUP BY block, steps[0].k1, steps[0].k2, ROLLUP({", ".join(_TURNS)})""",
        blocks=blocks,
    )
    # A shorter conversation has no node at the levels it doesn't reach, and a block begins where the one before ended.
    rolled = rolled.where(f"level = {present} AND (level > 0 OR block = 0)")
    here, above = F.get("first.steps", F.col("level")), F.get("first.steps", F.col("level") - 1)
    name = lambda step: F.when(step.isNotNull(), F.struct(step["k1"].alias("k1"), step["k2"].alias("k2")))
    return rolled.select(
        "*", F.col("first.conv").alias("conv"), here["n"].alias("depth"), name(here).alias("node"), name(above).alias("parent"),
        F.coalesce(above["upto"], F.lit(0)).alias("above"), here["upto"].alias("upto"),
    ).drop(*_TURNS)


def prefix_trie(
    turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> Trie:
    """The prefixes that conversations share: ``nodes``, and ``ends``, the node that each conversation ends in.

    A node is a distinct sequence of first turns, from the root without any;
    turns are equal if role and text are. ``nodes`` has one row for each: the id
    of its smallest member, ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children
    in its subtree), ``saved_chars`` (characters in the subtree that need not be
    repeated for a further member) and ``node``, its name, which ``ends`` refers
    to. Turns are ordered by number, those without one first; equal numbers by
    digest. A null role or text counts as empty, repeated rows are turns of
    their own, and rows without a conversation id are left out. ``ids`` may name
    conversations that have no turns.
    """
    spark, path = turns.sparkSession, job_dir(turns.sparkSession, "prefix-trie")
    _blocks(turns, ids, (id_col, turn_col, role_col, text_col)).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    _rolled_up(blocks, "total").select("conv", "node", "parent", (F.col("upto") - F.col("above")).alias("size")).write.parquet(f"{path}/prefixes")
    prefixes = spark.read.parquet(f"{path}/prefixes")
    children = prefixes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    # A conversation owns the nodes that it is the smallest member of: the end of its path, with one leaf at most.
    owned = prefixes.join(children, "node", "left").groupBy("conv").agg(F.sum("size").alias("own"), F.sum(F.when(F.col("n_children").isNull(), 1).otherwise(0)).alias("leaf"))
    valued = blocks.join(owned, "conv", "left").na.fill(0, ["own", "leaf"])
    sums = ", sum(total) AS total, sum(own) AS own, sum(leaf) AS n_leaves"
    _rolled_up(valued, "total, own", sums).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    # Texts of all members from this node on, less one copy of each text in the subtree.
    distinct = F.col("own") - F.col("first.own") + F.col("first.total") - F.col("above")
    saved = F.col("total") - F.col("n_convs") * F.col("above") - distinct
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    found = nodes.join(children, "node", "left").join(parents, "parent", "left")
    ends = blocks.groupBy("conv").agg(F.max(F.element_at("steps", -1)).alias("last"))
    return Trie(
        found.select(
            F.col("conv").alias(id_col), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves", saved.alias("saved_chars"), "node",
        ),
        ends.select(F.col("conv").alias(id_col), F.struct("last.k1", "last.k2").alias("node")),
    )
