"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes the session, the documents that the stage before kept and the
folder of the tables, and returns what it keeps; the last one returns the
packed pieces. Between stages documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.llm import decontaminate, exact_dedup, near_duplicates, packing, quality
from recordflow.llm.queries import tokenizer_file
from recordflow.session import job_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, does not reject."""
    model = quality.train_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return quality.keep_good(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, threshold=0.8, n=5)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, one row per piece."""
    return packing.pack_documents(docs, tokenizer_file(), end_id=0, capacity=2048).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good_quality),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("benchmark_passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder ``tables``."""
    path = job_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
