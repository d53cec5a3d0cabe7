"""Structured Streaming versions of the dedup jobs.

Files arrive in a source folder; each run of a query picks up the files
not yet processed (the file source records them in the checkpoint), so a
stop and restart neither loses nor repeats a file. The survivor per key is
kept in Spark's state store by a streaming aggregation whose result does
not depend on arrival order (``min``/``max`` of a struct, as in the batch
operators), so late lines are never dropped for lateness. Each micro-batch
emits the keys it changed (``update`` mode); ``foreachBatch`` writes them
to ``sink/updates/batch=<id>``, overwriting that folder when a batch is
retried, which makes the sink exactly-once. The current table is the
newest update of each key (``current_table``).

For large key spaces use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), set before the first run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.text import descending_text, line_version, record_key
from recordflow.functions.typed import typed_record
from recordflow.operators.dedup import dedup_last
from recordflow.operators.envelopes import FIELD_NAMES
from recordflow.operators.envelopes import record_key as envelope_key
from recordflow.plans.envelopes import convert_envelopes
from recordflow.sources.envelopes import frame_records

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that appear in ``source``, all new ones at once unless a number is given."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(source)


def _run(
    agg: DataFrame,
    sink: str,
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{sink}/updates/batch={batch_id}")

    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_table(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The newest update of every key written by a keyed stream."""
    updates = spark.read.parquet(f"{sink}/updates")
    cols = [c for c in updates.columns if c not in keys + ["_batch", "batch"]]
    return dedup_last(updates.select(*keys, "_batch", *cols), keys, order=("_batch",)).drop("_batch")


def latest_lines_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the greatest-version line per key (ties to the earliest line) over a stream of line files."""
    lines = read_stream(spark, source, LINES_SCHEMA, files_per_trigger)
    v = line_version(F.col("line"))
    keyed = lines.select(record_key(F.col("line")).alias("rec_key"), "file_path", "byte_offset", "line", v.alias("version"))
    best = F.min(F.struct(descending_text(F.col("version")).alias("d"), "file_path", "byte_offset", "line", "version")).alias("b")
    agg = keyed.groupBy("rec_key").agg(best)

    def flat(batch: DataFrame) -> DataFrame:
        return batch.select("rec_key", "b.line", "b.version")

    return _run(agg, sink, checkpoint, flat)


def last_valid_records_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the last valid typed line per id; rejects of each micro-batch go to ``sink/rejects``."""
    lines = read_stream(spark, source, LINES_SCHEMA, files_per_trigger)
    parsed = lines.withColumn("r", typed_record(F.col("line")))
    valid = parsed.where(F.col("r.reason").isNull()).select(F.col("r.id").alias("id"), "file_path", "byte_offset", "line")
    agg = valid.groupBy("id").agg(F.max(F.struct("file_path", "byte_offset", "line")).alias("b"))

    def flat(batch: DataFrame) -> DataFrame:
        return batch.select("id", "b.line")

    query = _run(agg, sink, checkpoint, flat)
    reject_query = (
        parsed.where(F.col("r.reason").isNotNull())
        .select("file_path", "byte_offset", "line", F.col("r.reason").alias("reason"))
        .writeStream.format("parquet")
        .option("path", f"{sink}/rejects")
        .option("checkpointLocation", f"{checkpoint}-rejects")
        .trigger(availableNow=True)
        .start()
    )
    reject_query.awaitTermination()
    return query


def envelopes_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, dialect: str = "strict", files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep the last envelope per user key over a stream of envelope files, converted to JSON.

    Each file is framed once, inside the micro-batch that reads it. Only the
    keys a micro-batch changed are decoded; a rejected survivor is stored
    with its reason, so its key has no row in the current table.
    """
    files = read_stream(spark, source, FILES_SCHEMA, files_per_trigger)
    recs = frame_records(files)
    keyed = recs.select(envelope_key(F.col("record")).alias("rec_key"), "file_path", "byte_offset", "record")
    agg = keyed.groupBy("rec_key").agg(F.max(F.struct("file_path", "byte_offset", "record")).alias("b"))

    def prepare(batch: DataFrame) -> DataFrame:
        survivors = batch.select("rec_key", "b.file_path", "b.byte_offset", "b.record")
        conv = convert_envelopes(survivors, dialect)
        return conv.select("rec_key", *FIELD_NAMES, "json", "error")

    return _run(agg, sink, checkpoint, prepare)
