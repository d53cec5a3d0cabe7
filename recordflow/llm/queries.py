"""The corpus operators applied to whole tables, with digests of their outputs.

Each function takes the session and the folder of the tables, reads
``documents`` (and ``labels`` or ``benchmark`` where needed) and returns one
row per document, piece or match. The folder of tokenizer files is named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import (
    byte_dedup,
    chat_format,
    decontaminate,
    exact_dedup,
    language,
    near_duplicates,
    packing,
    personal_data,
    prefix_trie,
    quality,
    substring_dedup,
    token_store,
    whitening,
)
from recordflow.llm.digests import list_digests
from recordflow.session import job_dir

# The same result as exact_duplicates, for DuckDB.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A number below ``folds`` for each document, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _only(kind: str) -> Callable[[Column], Column]:
    return lambda value: F.when(value == kind, value)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """For each document the copy that stays, the size of its group and the hash of its text."""
    return exact_dedup.mark_duplicates(_read(spark, tables, "documents"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts and a digest of pattern matches, and all spans as text."""
    docs = _read(spark, tables, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))
    order = F.array(*[F.lit(k) for k in personal_data.KINDS])
    spell = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))
    listed = lambda spans: F.array_join(
        F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("n"), s["start"], s["stop"], s["kind"]))), spell), ","
    )
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, _only(k)))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.concat("base", "added")).alias("spans"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    return decontaminate.find_benchmark_passages(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the words of passages of 35 words that occur more than once."""
    found = substring_dedup.drop_repeated_passages(_read(spark, tables, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of each document; a fifth of them is held out from training."""
    docs = _read(spark, tables, "documents")
    model = language.train(*language.training_texts(docs.where(_fold(5) != 0)))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Each document without the bytes of strings of 400 bytes that occur more than once."""
    found = byte_dedup.drop_repeated_bytes(_read(spark, tables, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of all documents, written to a compressed store and read back, as checksums."""
    path = job_dir(spark, "token-store")
    token_store.write_token_store(_read(spark, tables, "documents"), path, tokenizer_file(), end_id=2)
    return token_store.checksum(token_store.read_token_store(spark, path)).withColumnRenamed("id", "doc_id")


def near_duplicates_by_words(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near duplicates of each document: similarity of 0.8 or more over five words."""
    return near_duplicates.near_duplicate_links(_read(spark, tables, "documents"), threshold=0.8, n=5)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of each document; a third of them is held out from training."""
    docs, labels = _read(spark, tables, "documents"), _read(spark, tables, "labels")
    model = quality.train_quality(docs, labels.where(_fold(3) != 1))
    found = quality.score_quality(docs, model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    found = packing.pack_documents(_read(spark, tables, "documents"), tokenizer_file(), end_id=0, capacity=2048)
    return found.withColumnRenamed("id", "doc_id")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding on the four directions in which embeddings vary most, scaled to unit variance; one row per component."""
    rows = _read(spark, tables, "embeddings")
    model = whitening.fit_whitening(rows, components=4)
    each = whitening.whiten(rows, model).select("vec_id", F.posexplode("whitened").alias("at", "whitened"), F.col("deviation").cast("long").alias("deviation"))
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values]).cast("array<double>")
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def shared_prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The trie of the conversations in ``turns`` and ``ids``: one row per node, with a digest of the conversations that end there."""
    trie = prefix_trie.prefix_trie(turns, ids)
    found = trie.nodes.join(list_digests(trie.ends, "node", "conv_id"), "node", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def formatted_chats(turns: DataFrame) -> DataFrame:
    """The conversations of ``turns`` as formatted text, read back: digests of their turns and of the text to learn."""
    chats = chat_format.format_chats(turns)
    told = F.transform(chat_format.parse_chat(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = chats.select("conv_id", "formatted", told.alias("told"), F.array_join(chat_format.learned_texts(F.col("formatted"), F.col("learned")), "").alias("loss"))
    return read.select(
        "conv_id", F.size("told").cast("long").alias("n_turns"), F.sha2(F.array_join("told", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
