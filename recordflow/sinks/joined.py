"""Join the part files of a partitioned output, one file per partition value."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from recordflow.sinks.paths import mark_finished, remove_own

_COPY = 8 << 20


def join_parts(spark: SparkSession, parts: str, output: str) -> None:
    """Join ``parts/<column>=<number>/part-*`` to ``output/part-<number>``, parts in the order of their names.

    Each file is copied by a task of its own, in bounded memory, so nothing
    passes through the driver. ``parts`` is a folder that this run has written;
    it is removed afterwards.
    """

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(output)
        fs.create_dir(base, recursive=True)
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                source, below = pafs.FileSystem.from_uri(folder)
                files = sorted(i.path for i in source.get_file_info(pafs.FileSelector(below)) if i.base_name.startswith("part-"))
                suffix = files[0].rsplit(".txt", 1)[1]
                # A retried task writes the same file again.
                with fs.open_output_stream(f"{base}/part-{int(folder.rsplit('=', 1)[1]):05d}.txt{suffix}", compression=None) as out:
                    for path in files:
                        with source.open_input_stream(path, compression=None) as data:
                            while block := data.read(_COPY):
                                out.write(block)
                yield pa.RecordBatch.from_pydict({"done": [folder]})

    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parts)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [(s.getPath().toString(),) for s in fs.listStatus(path) if s.isDirectory() and "=" in s.getPath().getName()]
    if folders:
        rows = spark.createDataFrame(folders, "folder string").repartition(len(folders))
        rows.mapInArrow(copy, "done string").count()
    mark_finished(spark, output)
    remove_own(spark, parts)
