"""Text, SequenceFile and Parquet sinks.

Every sink replaces a previous output at its path and refuses a path that
overlaps what its rows are read from, or one of ``inputs``. Output is written to a fresh folder beside its
target and moved into place once the whole job has succeeded, so a failed or
stopped job leaves the previous output as it was, and a failure is raised
rather than reported as success.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.sinks.joined import join_parts
from recordflow.sinks.paths import drop_empty_part, prepare_output, replace_with, staging_path

TEXT = "org.apache.hadoop.io.Text"
SEQUENCE_OUTPUT = "org.apache.hadoop.mapred.SequenceFileOutputFormat"

# Hadoop codec classes by short name, for the RDD-based SequenceFile sink.
CODECS = {
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
    "lz4": "org.apache.hadoop.io.compress.Lz4Codec",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def write_lines(
    df: DataFrame,
    path: str,
    value: Column | str,
    key: Column | str | None = None,
    compression: str | None = None,
    inputs: Iterable[str] = (),
) -> None:
    """Write ``key TAB value`` lines, or the value alone when ``key`` is None.

    An empty key still writes its TAB, so every line of a keyed output
    starts with a TAB when the key is ``''``. Null keys and values are
    written as empty text. Rows keep their partitioning and order: one part
    file per non-empty partition.
    """
    prepare_output(df, path, inputs)
    v = F.coalesce(_col(value), F.lit(""))
    out = v if key is None else F.concat(F.coalesce(_col(key), F.lit("")), F.lit("\t"), v)
    writer, staged = df.select(out.alias("value")).write, staging_path(path)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(staged)
    drop_empty_part(df.sparkSession, staged)
    replace_with(df.sparkSession, staged, path)


def write_sorted_lines(
    df: DataFrame,
    path: str,
    value: Column | str,
    sort_key: str,
    shard: Column | str,
    key: Column | str | None = None,
    compression: str | None = None,
    inputs: Iterable[str] = (),
) -> None:
    """As :func:`write_lines`, in one file per ``shard`` number, sorted by ``sort_key`` as bytes.

    No task sorts a whole shard: rows are sorted in ranges over all tasks, each
    writes its range, and the parts of a shard, which follow one another, are then
    joined in storage. Compressed parts are joined too; readers take them as one text.
    """
    spark = df.sparkSession
    prepare_output(df, path, inputs)
    v = F.coalesce(_col(value), F.lit(""))
    out = v if key is None else F.concat(F.coalesce(_col(key), F.lit("")), F.lit("\t"), v)
    ranges = df.select(_col(shard).alias("_shard"), F.col(sort_key).alias("_key"), out.alias("value")).orderBy("_shard", "_key")
    writer, parts, staged = ranges.select("_shard", "value").write.partitionBy("_shard"), staging_path(path), staging_path(path)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(parts)
    join_parts(spark, parts, staged)
    replace_with(spark, staged, path)


def write_sequence_file(
    df: DataFrame,
    path: str,
    value: Column | str,
    key: Column | str | None = None,
    compression: str | None = None,
    compression_type: str = "BLOCK",
    inputs: Iterable[str] = (),
) -> None:
    """Write a SequenceFile of ``(Text, Text)`` pairs, one file per partition.

    ``key=None`` stores an empty key. Spark has no DataFrame writer for
    SequenceFiles, so the pairs go through the RDD API; values must be valid
    UTF-8. The output is staged in a fresh sibling folder and moved into
    place once complete, replacing an earlier finished output.
    """
    spark = df.sparkSession
    prepare_output(df, path, inputs)
    k = F.lit("") if key is None else F.coalesce(_col(key), F.lit(""))
    pairs = df.select(k.alias("k"), F.coalesce(_col(value), F.lit("")).alias("v")).rdd.map(tuple)
    conf = {}
    codec = None
    if compression:
        codec = CODECS.get(compression.lower(), compression)
        conf["mapreduce.output.fileoutputformat.compress.type"] = compression_type
        conf["mapred.output.compression.type"] = compression_type
    staged = staging_path(path)
    pairs.saveAsHadoopFile(
        staged,
        SEQUENCE_OUTPUT,
        keyClass=TEXT,
        valueClass=TEXT,
        conf=conf or None,
        compressionCodecClass=codec,
    )
    replace_with(spark, staged, path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``(Text, Text)`` SequenceFile back as ``(key, value)`` strings."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT, TEXT)
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
    return spark.createDataFrame(rdd, schema)


def write_parquet(
    df: DataFrame,
    path: str,
    required_columns: Sequence[str] = (),
    compression: str = "snappy",
    block_size: int | None = None,
    page_size: int | None = None,
    dictionary: bool | None = None,
    inputs: Iterable[str] = (),
) -> None:
    """Write Parquet; ``required_columns`` become ``required`` in the footer.

    A null in a required column fails the job. Block size, page size and
    dictionary encoding map to the Parquet writer's own options.
    """
    prepare_output(df, path, inputs)
    fills = {
        T.StringType: "",
        T.LongType: 0,
        T.IntegerType: 0,
        T.BinaryType: bytearray(),
        T.BooleanType: False,
        T.DoubleType: 0.0,
    }
    cols = []
    for f in df.schema.fields:
        if f.name in required_columns:
            fill = fills.get(type(f.dataType))
            if fill is None:
                raise TypeError(f"required column {f.name} of type {f.dataType} is not supported")
            lit = F.lit(fill) if not isinstance(fill, bytearray) else F.unhex(F.lit(""))
            cols.append(F.coalesce(F.col(f.name), F.raise_error(F.lit(f"null value in required column {f.name}")), lit).alias(f.name))
        else:
            cols.append(F.col(f.name))
    writer, staged = df.select(*cols).write.option("compression", compression), staging_path(path)
    if block_size is not None:
        writer = writer.option("parquet.block.size", str(block_size))
    if page_size is not None:
        writer = writer.option("parquet.page.size", str(page_size))
    if dictionary is not None:
        writer = writer.option("parquet.enable.dictionary", str(dictionary).lower())
    writer.parquet(staged)
    replace_with(df.sparkSession, staged, path)
