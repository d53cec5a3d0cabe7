"""Chat transcripts as training text that can be read back exactly.

Each turn becomes ``<|im_start|>role``, a line feed, its text and
``<|im_end|>``. A turn whose text holds such control strings, or something that
looks like an escaped one, would be read back as something else. So every
rendered turn is parsed again and compared with its source, and only where the
two differ is its content escaped. The finished conversation is then parsed and
compared as a whole. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def _escaped(text: Column) -> Column:
    r"""``<|`` as ``<\|``, ``<\|`` as ``<\\|`` and so on: no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that the escaping of a turn's text began with."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    """A role ends with its line, so a line feed in it becomes ``<>``, ``<>`` becomes ``<~>`` and so on."""
    return F.replace(F.regexp_replace(_escaped(role), "<(~*)>", "<~$1>"), F.lit("\n"), F.lit("<>"))


def _unescaped_role(role: Column) -> Column:
    return unescaped(F.regexp_replace(F.replace(role, F.lit("<>"), F.lit("\n")), "<~(~*)>", "<$1>"))


def _head(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation, an array of ``role`` and ``text``.

    The grammar is ``(START role LF text END LF)*``; role and text hold neither
    control string. A turn that breaks it comes back without a text.
    """
    pieces = F.split(formatted, r"<\|im_start\|>", -1)

    def turn(piece: Column) -> Column:
        body = F.substring_index(piece, END, 1)
        role = F.substring_index(body, "\n", 1)
        whole = (piece == F.concat(body, F.lit(END + "\n"))) & (F.length(body) > F.length(role))
        return F.struct(_unescaped_role(role).alias("role"), F.when(whole, unescaped(F.substr(body, F.length(role) + 2))).alias("text"))

    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: the id, ``formatted``, ``learned`` and ``n_turns``.

    ``learned`` is the loss mask: start and stop, in UTF-8 bytes of
    ``formatted``, of each text of the assistant, as escaped there; see
    :func:`learned_texts`. Turns are ordered by number, those without one
    first; equal numbers by role, then text. A null role or text counts as
    empty, repeated rows are turns of their own, and rows without a
    conversation id are left out. A conversation is one row, so it has to fit
    into one; other columns are not looked at.
    """
    rows = turns.select(
        F.col(id_col).alias("_id"),
        F.col(turn_col).alias("_turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).where("_id IS NOT NULL")
    # Rendered after this shuffle, which the window and the grouping below share.
    rows = rows.repartition("_id")
    source = F.array(F.struct("role", "text"))
    render = lambda role, text: F.concat(_head(role), text, F.lit(END + "\n"))
    as_it_is = parse_chat(render(F.col("role"), F.col("text"))) == source
    rows = rows.withColumn("_plain", as_it_is)
    rows = rows.withColumn("_head", _head(F.when(F.col("_plain"), F.col("role")).otherwise(_escaped_role(F.col("role")))))
    rows = rows.withColumn("_body", F.when(F.col("_plain"), F.col("text")).otherwise(_escaped(F.col("text"))))
    rows = rows.withColumn("_size", F.octet_length("_head") + F.octet_length("_body") + len(END) + 1)
    order = Window.partitionBy("_id").orderBy(F.col("_turn").asc_nulls_first(), "role", "text")
    start = F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size") + F.octet_length("_head")
    placed = rows.select("_id", "role", "text", "_head", "_body", F.row_number().over(order).alias("n"), start.alias("start"))
    parts = F.array_sort(F.collect_list(F.struct("n", "role", "text", "_head", "_body", "start")))
    chats = placed.groupBy("_id").agg(parts.alias("parts"))
    text = F.array_join(F.transform("parts", lambda t: F.concat(t["_head"], t["_body"], F.lit(END + "\n"))), "")
    said = F.filter("parts", lambda t: t["role"] == LEARNED_ROLE)
    learned = F.transform(said, lambda t: F.struct(t["start"].alias("start"), (t["start"] + F.octet_length(t["_body"])).alias("stop")))
    chats = chats.select("_id", text.alias("formatted"), learned.alias("learned"), "parts")
    same = parse_chat(F.col("formatted")) == F.transform("parts", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation does not read back as its source")).cast("string"))
    return chats.select(F.col("_id").alias(id_col), checked.alias("formatted"), "learned", F.size("parts").cast("long").alias("n_turns"))


def learned_texts(formatted: Column, learned: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    data = F.encode(formatted, "UTF-8")
    cut = lambda s: F.substring(data, (s["start"] + 1).cast("int"), (s["stop"] - s["start"]).cast("int"))
    return F.transform(learned, lambda s: unescaped(F.decode(cut(s), "UTF-8")))
