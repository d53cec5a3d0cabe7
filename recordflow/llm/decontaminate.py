"""Find benchmark passages in documents, with some words replaced.

Spaced seeds: a fixed mask picks some of the words around a position and
ignores the others, so a passage is still found when ignored words differ.
Masked hashes of benchmark items and documents are joined; around each hit the
two texts are laid side by side and their equal words counted. Everything is a
Spark expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words compared around a hit, and how many of them have to be equal.
WINDOW = 13
EQUAL = 11
# Words that a seed looks at; it ignores those between. However 2 of 13 words are
# replaced, this mask fits somewhere between them.
MASK = (0, 1, 3, 6, 7)
# Benchmark seeds that may be broadcast (16 bytes each); more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000
# Scripts that put no spaces between words: Thai and Lao, Myanmar, Khmer, Japanese and Chinese.
# Plain ranges of characters are many times faster here than the names of the scripts.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"


def word_hashes(text: Column) -> Column:
    """Hashes of the words of ``text``: runs of letters and digits, without case.

    In scripts without spaces each character counts as a word.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    words = F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(texts: DataFrame) -> DataFrame:
    """(id, at, seed) for the mask at every position of ``words``."""
    places = F.greatest(F.size("words") - MASK[-1], F.lit(0))
    seen = F.arrays_zip(*[F.slice("words", offset + 1, places).alias(f"w{offset}") for offset in MASK])
    rows = texts.select("id", F.posexplode(seen).alias("at", "w"))
    return rows.select("id", "at", F.xxhash64(*[F.col(f"w.w{offset}") for offset in MASK]).alias("seed"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    They do if ``EQUAL`` of ``WINDOW`` consecutive words are equal side by side,
    or all words of an item of 8 to 10 words. Items of fewer words name no
    passage. Returns the two ids, ``doc_word`` (where the item's first word
    falls in the document, counted from 0; negative if it lies before its
    start), ``equal_words`` and ``item_words``, for the closest place. Null or
    empty texts and ids share nothing; repeated rows give one row.
    """
    items = benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("words")).where("item IS NOT NULL").distinct()
    texts = docs.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("words")).where("id IS NOT NULL")
    wanted = seeds(items.withColumnRenamed("item", "id")).select(F.col("id").alias("item"), F.col("at").alias("item_at"), "seed")
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    hits = seeds(texts).join(wanted, "seed").select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    sizes = items.select("item", F.size("words").alias("size")).distinct()
    # One row per hit, with no more of the document than lies beside the item.
    beside = texts.join(hits.join(sizes, "item"), "id")
    near = F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.get("words", F.col("shift") + i))
    beside = beside.select("id", "item", "shift", near.alias("near"))
    # Whether each word of the item equals the word beside it.
    equal = F.zip_with("words", "near", lambda w, n: F.when(w == n, 1).otherwise(0))
    same = F.size("words") == F.size("near")
    found = beside.join(items, "item").where(same).select("id", "item", "shift", equal.alias("equal"))
    size = F.size("equal")
    starts = F.sequence(F.lit(0), F.greatest(size - WINDOW, F.lit(0)))
    total = lambda i: reduce(lambda a, b: a + b, [F.coalesce(F.get("equal", i + k), F.lit(0)) for k in range(WINDOW)])
    best = F.array_max(F.transform(starts, total))
    close = found.where(best >= F.least(F.lit(EQUAL), size))
    count = F.aggregate("equal", F.lit(0), lambda a, b: a + b)
    closest = F.max_by(F.struct("shift", count.alias("equal_words"), size.alias("item_words")), F.struct(count, -F.col("shift")))
    return close.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(closest.alias("c")).select(
        id_col, item_col, F.col("c.shift").alias("doc_word"), "c.equal_words", "c.item_words"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, all columns."""
    found = find_benchmark_passages(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(*docs.columns)
