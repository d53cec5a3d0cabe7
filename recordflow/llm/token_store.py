"""Store a corpus as compressed token ids in document order, and read it back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.id_codec import decode_blocks, encode_blocks
from recordflow.llm.rolling import text_batches
from recordflow.llm.tokens import encoder

# Ids coded together; one row of the store holds the blocks of about this many.
CHUNK_IDS = 4_000_000


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write their ids, each text followed by ``end_id``, in order of id.

    ``tokenizer`` is a byte-level BPE file that every executor can read. The
    store is a Parquet folder, written by Spark's own commit protocol, so lost
    executors leave nothing half done. A row is a chunk of consecutive texts:
    ``part`` and ``chunk`` (their order is the order of the ids), ``docs`` (id
    and number of ids of each text) and ``blocks`` (see
    :mod:`recordflow.llm.id_codec`). A null text counts as empty and is stored
    as the end id alone; rows with equal ids stay, next to each other.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(partitions, "id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        number, part = 0, 0

        def chunk() -> pa.RecordBatch:
            docs = pa.StructArray.from_arrays(
                [pa.concat_arrays([h[0] for h in held]), pa.array(np.concatenate([h[1] for h in held]), pa.int64())], ["id", "ids"]
            )
            blocks = encode_blocks(np.concatenate([h[2] for h in held]))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([number], pa.int32()),
                    pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                    pa.array([blocks], pa.list_(pa.binary())),
                ],
                ["part", "chunk", "docs", "blocks"],
            )

        for batch in text_batches(batches):
            part = batch.column("part")[0].as_py()
            ids, bounds = encoder(tokenizer).encode(batch.column("text"))
            held.append((batch.column("id"), np.diff(bounds) + 1, np.insert(ids, bounds[1:], end_id)))
            if sum(len(h[2]) for h in held) >= CHUNK_IDS:
                yield chunk()
                number, held = number + 1, []
        if held:
            yield chunk()

    layout = f"part int, chunk int, docs array<struct<id: {kind}, ids: bigint>>, blocks array<binary>"
    ordered.mapInArrow(chunks, layout).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored text: ``id``, ``start`` (ids of all texts before it), ``n_tokens`` and ``ids`` as binary.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    A damaged block raises an error.
    """
    store = spark.read.parquet(path)
    sizes = store.select("part", "chunk", F.aggregate("docs.ids", F.lit(0).cast("long"), lambda a, b: a + b).alias("total"))
    # One row per chunk of millions of ids, summed first within parts and then over them.
    parts = sizes.groupBy("part").agg(F.sum("total").alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("part_start"))
    inside = F.sum("total").over(Window.partitionBy("part").orderBy("chunk")) - F.col("total")
    starts = sizes.withColumn("chunk_start", inside).join(before, "part").select("part", "chunk", (F.col("part_start") + F.col("chunk_start")).alias("start"))
    kind = store.schema["docs"].dataType.elementType["id"].dataType.simpleString()

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs = batch.column("docs").slice(row, 1).flatten()
                ids = np.concatenate(decode_blocks(batch.column("blocks")[row].as_py()))
                sizes = docs.field(1).to_numpy()
                ends = np.cumsum(sizes)
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        docs.field(0),
                        pa.array(batch.column("start")[row].as_py() + ends - sizes, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary()),
                    ],
                    ["id", "start", "n_tokens", "ids"],
                )

    return store.join(starts, ["part", "chunk"]).mapInArrow(texts, f"id {kind}, start long, n_tokens long, ids binary")


def checksum(ids: DataFrame) -> DataFrame:
    """Replace ``ids`` of :func:`read_token_store` by ``ids_crc32``, their unsigned CRC-32."""
    return ids.select("id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
