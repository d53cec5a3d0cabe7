"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Only documents that share a length are compared by prefix, and only those that
also share a prefix are read and hashed in full. All steps are Spark
expressions. What repeats is counted with rows combined in each task and stored
as a table of its own; documents are then joined with plain tables, so Spark can
split a length, prefix or text that very many of them share over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.storage import stored
from recordflow.session import job_dir

# Characters of a text's beginning that the second comparison looks at.
PREFIX_CHARS = 64


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text that several rows share: ``text_sha256``, ``keep_id``, ``group_size`` and ``same_id``.

    Texts are equal when identical; a null text counts as empty. ``keep_id`` is
    the group's largest id (null if no row of the group has one) and ``same_id``
    the number of rows that have it.
    """
    text, path = _text(text_col), job_dir(docs.sparkSession, "duplicates")
    keys = docs.select(
        F.col(id_col).alias("_id"), text.alias("_text"), F.octet_length(text).alias("_length"), F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("_prefix")
    )
    repeated = lambda rows, *by: rows.groupBy(*by).count().where("count > 1").select(*by)
    lengths = stored(repeated(keys, "_length"), f"{path}/lengths")
    # Lengths and prefixes are compared without the texts, which move once at most.
    alike = keys.select("_length", "_prefix").join(lengths, "_length", "left_semi")
    prefixes = stored(repeated(alike, "_length", "_prefix"), f"{path}/prefixes")
    suspects = keys.join(prefixes, ["_length", "_prefix"], "left_semi")
    rows = suspects.groupBy(F.sha2("_text", 256).alias("text_sha256"), "_id").agg(F.count("*").alias("n"))
    last = F.max(F.struct("_id", "n"))
    groups = rows.groupBy("text_sha256").agg(last["_id"].alias("keep_id"), F.sum("n").alias("group_size"), last["n"].alias("same_id"))
    return stored(groups.where("group_size > 1"), f"{path}/groups")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest id is kept. Rows without an id are
    kept only where no row of their group has one. Rows that repeat both id and
    text are all marked alike; :func:`drop_duplicates` leaves one of them.
    """
    hashed = docs.select(F.col(id_col), F.sha2(_text(text_col), 256).alias("text_sha256"))
    found = hashed.join(duplicate_groups(docs, id_col, text_col), "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return found.select(
        id_col,
        F.when(alone, F.col(id_col)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | F.col(id_col).eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each group of equal texts.

    The row with the largest id stays; of rows that also repeat that id, any one.
    """
    rows = docs.select(F.struct("*").alias("row"), F.sha2(_text(text_col), 256).alias("text_sha256"))
    groups = duplicate_groups(docs, id_col, text_col)
    marked = rows.join(groups, "text_sha256", "left")
    last = marked.where(F.col("group_size").isNull() | F.col("row")[id_col].eqNullSafe(F.col("keep_id")))
    if not groups.where("same_id > 1").isEmpty():
        # Only rows that repeat both id and text still share a hash.
        last = last.dropDuplicates(["text_sha256"])
    return last.select("row.*")
