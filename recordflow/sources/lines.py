"""Text files as one row per line, with each line's file and byte position.

Spark's text source gives no byte positions, and the dedup jobs need a
total input order (file, then position). This Python data source reads a
folder of text files in byte-range splits, in parallel: the task for range
``[a, b)`` of a file owns the lines that start inside it. It finds its
first line start by scanning from ``a - 1`` for a line end, and reads past
``b`` to finish its last line, so every line is read exactly once whatever
the split size. Small ranges share tasks, so that a large input does not become
more tasks than are worth starting. LF, CRLF and a lone CR each end a line; an unterminated
last line counts. Files and folders whose names start with ``_`` or ``.``
are skipped, as Hadoop's input formats do. Files are opened through
``pyarrow.fs``, so the folder must be on storage every executor can reach.

A file whose name ends in a suffix of ``CODECS`` is decompressed; positions
count in the uncompressed text, and the suffix is no part of ``file_path``, so
a compressed file gives the rows of its plain form. It cannot be entered in the
middle: one task reads it.

Lines are bytes. They travel as they are, whether or not they are valid UTF-8,
and text sinks write them back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SPLIT_BYTES = 128 * 1024 * 1024
# Compressed text by file name suffix, and suffixes of compressed text that cannot be read.
CODECS = {".bz2": "bz2", ".gz": "gzip", ".zst": "zstd"}
UNREADABLE = (".deflate", ".lz4", ".lzo", ".snappy")
_EOL = re.compile(rb"\r\n|\r|\n")
_BLOCK = 1 << 20
_BATCH_LINES, _BATCH_BYTES = 8192, 8 << 20
_SCHEMA = pa.schema([("file_path", pa.string()), ("byte_offset", pa.int64()), ("line", pa.binary())])


@dataclass
class _Range:
    """The lines of a file that start in ``[start, end)``; a compressed file has no known end."""

    path: str
    rel: str
    start: int
    end: int | None
    codec: str | None = None


@dataclass
class _Task(InputPartition):
    """The ranges that one task reads, one after another."""

    ranges: list[_Range]


def share_out(ranges: list[tuple[_Range, int]], tasks: int) -> list[_Task]:
    """Ranges, given with their bytes, in about ``tasks`` tasks; none gets more than ``SPLIT_BYTES`` by it."""
    enough = min(SPLIT_BYTES, sum(size for _, size in ranges) // max(tasks, 1))
    out, held = [], enough
    for part, size in ranges:
        if held + size > enough:
            out.append(_Task([]))
            held = 0
        out[-1].ranges.append(part)
        held += size
    return out


def list_files(root: str) -> list[tuple[str, str, int]]:
    """``(path, path relative to root, size)`` of the visible files under ``root``, by relative path."""
    import pyarrow.fs as pafs

    fs, base = pafs.FileSystem.from_uri(root)
    base = base.rstrip("/")
    out = []
    for info in fs.get_file_info(pafs.FileSelector(base, recursive=True)):
        if info.type != pafs.FileType.File:
            continue
        rel = info.path[len(base) + 1 :]
        if any(part.startswith(("_", ".")) for part in rel.split("/")):
            continue
        out.append((info.path, rel, info.size))
    return sorted(out, key=lambda t: t[1])


def lines_from(stream, start: int, block: int = _BLOCK) -> Iterator[tuple[int, bytes]]:
    """``(offset, line)`` for every line that starts at ``start`` or later, read ``block`` bytes at a time."""
    # One byte back there is the line end that makes ``start`` the start of a line.
    base, data, scanned, skip = max(start - 1, 0), b"", 0, start > 0
    if base:
        stream.seek(base)
    while True:
        # A line longer than a block doubles what is read next.
        chunk = stream.read(max(block, len(data)))
        data += chunk
        at = 0
        for end in _EOL.finditer(data, scanned):
            # A CR at the end of what was read may be the first half of CRLF.
            if end.end() == len(data) and end.group() == b"\r" and chunk:
                break
            if not skip:
                yield base + at, data[at : end.start()]
            at, skip = end.end(), False
        data, base = data[at:], base + at
        scanned = max(len(data) - 1, 0)
        if not chunk:
            if data and not skip:
                yield base, data
            return


def read_range(stream, rel: str, start: int, end: int | None) -> Iterator[pa.RecordBatch]:
    """Arrow batches of the lines that start in ``[start, end)``."""
    offsets: list[int] = []
    lines: list[bytes] = []
    size = 0
    batch = lambda: pa.RecordBatch.from_pydict({"file_path": [rel] * len(lines), "byte_offset": offsets, "line": lines}, schema=_SCHEMA)
    # A small range reads little beyond its end.
    block = _BLOCK if end is None else min(_BLOCK, end - start + 1)
    for offset, line in lines_from(stream, start, block):
        if end is not None and offset >= end:
            break
        offsets.append(offset)
        lines.append(line)
        size += len(line)
        if len(lines) >= _BATCH_LINES or size >= _BATCH_BYTES:
            yield batch()
            offsets, lines, size = [], [], 0
    if lines:
        yield batch()


class _LinesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.root = options["path"]
        self.split = int(options.get("split_bytes", SPLIT_BYTES))
        self.tasks = int(options.get("tasks", 1000))

    def partitions(self):
        files = list_files(self.root)
        names, parts = {rel for _, rel, _ in files}, []
        for path, rel, size in files:
            plain, dot, suffix = rel.rpartition(".")
            codec = CODECS.get(dot + suffix)
            if dot + suffix in UNREADABLE:
                raise ValueError(f"{path} is compressed in a way that cannot be read here")
            if codec:
                # Beside a plain file of the same name, the compressed one keeps its own.
                parts.append((_Range(path, rel if plain in names else plain, 0, None, codec), size))
            else:
                ends = [(a, min(a + self.split, size)) for a in range(0, size, self.split)]
                parts += [(_Range(path, rel, a, b), b - a) for a, b in ends]
        return share_out(parts, self.tasks) or [_Task([])]

    def read(self, partition: _Task):
        import pyarrow.fs as pafs

        fs, _ = pafs.FileSystem.from_uri(self.root)
        for (path, codec), ranges in groupby(partition.ranges, lambda r: (r.path, r.codec)):
            with fs.open_input_stream(path, compression=codec) if codec else fs.open_input_file(path) as stream:
                for part in ranges:
                    yield from read_range(stream, part.rel, part.start, part.end)


class LinesDataSource(DataSource):
    """``spark.read.format("recordflow_lines").option("path", folder)``."""

    @classmethod
    def name(cls) -> str:
        return "recordflow_lines"

    def schema(self) -> str:
        return "file_path string, byte_offset bigint, line binary"

    def reader(self, schema) -> DataSourceReader:
        return _LinesReader(self.options)


def read_lines(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row per line of every text file under ``path``: ``file_path`` (relative), ``byte_offset``, ``line``.

    ``line`` holds the exact bytes of the line, as text: Spark's own functions and
    the text sinks leave them as they are, even where they are not valid UTF-8.
    """
    spark.dataSource.register(LinesDataSource)
    # Some tasks for each core, so that a slow one does not hold up the others.
    tasks = 8 * spark.sparkContext.defaultParallelism
    found = spark.read.format("recordflow_lines").options(path=path, split_bytes=split_bytes, tasks=tasks).load()
    return found.withColumn("line", found["line"].cast("string"))
