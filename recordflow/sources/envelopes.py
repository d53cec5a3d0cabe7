"""Binary envelope files framed into records.

An envelope file is a run of records, each ended by the five bytes
``00 00 00 00 0A``. The input is a DataFrame with one row per file
(``file_path`` and its ``content`` bytes), such as ``read_binary_files`` or
an existing table. Framing runs in ``mapInArrow``: each task cuts the files
of its rows with ``bytes.find`` (C speed) and yields Arrow batches of
records, so no file is ever split across tasks and every record comes out
exactly once whatever the input partitioning. Spark's ``lineSep`` option is
not used: it can merge neighbouring records when a record ends in NUL.

For raw files on storage, ``read_envelope_records`` and
``read_envelope_records_by_length`` split each file into byte ranges read by
separate tasks, so a single large file is framed in parallel (and is not
limited by the 2 GiB that one ``binaryFile`` row can hold).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from recordflow.functions.bson import is_document
from recordflow.sources.lines import list_files

TERMINATOR = b"\x00\x00\x00\x00\n"
BEL = 0x07
FIELDS = 7
PREFIX = 4

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("record", T.BinaryType()),
    ]
)
FRAMED_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("error", T.StringType())])

_ARROW_RECORDS = pa.schema([("file_path", pa.string()), ("byte_offset", pa.int64()), ("record", pa.binary())])
_ARROW_FRAMED = pa.schema(
    [("file_path", pa.string()), ("byte_offset", pa.int64()), ("record", pa.binary()), ("error", pa.string())]
)
_BATCH, _BATCH_BYTES = 8192, 8 << 20


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per file: ``file_path``, ``modified_at`` and ``content``."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.option("recursiveFileLookup", "true").load(path)
    return df.selectExpr("path AS file_path", "CAST(modificationTime AS TIMESTAMP_NTZ) AS modified_at", "content")


def cut_records(data: bytes, terminator: bytes = TERMINATOR) -> Iterator[tuple[int, bytes]]:
    """``(offset, record)`` for each record, cutting after every terminator left to right.

    Bytes after the last terminator form a final record when not empty.
    """
    pos, n, step = 0, len(data), len(terminator)
    while pos < n:
        hit = data.find(terminator, pos)
        if hit < 0:
            yield pos, data[pos:]
            return
        yield pos, data[pos:hit]
        pos = hit + step


def cut_records_by_length(data: bytes, terminator: bytes = TERMINATOR) -> Iterator[tuple[int, bytes, str | None]]:
    """``(offset, record, error)`` framing each envelope by its document's declared length.

    From a record start: seven BEL-ended fields, four prefix bytes, then a
    document whose first four bytes give its length ``L`` (little-endian).
    The record ends before the first terminator that starts at or after
    ``L - 4`` bytes into the document, which covers a terminator that
    follows the document and one that overlaps its last four zero bytes.
    When fewer than seven BELs precede the next terminator, or ``L`` is
    below 5, the record ends at that next terminator and carries an error.
    Without a terminator after it, a record runs to the end of the file.
    """
    pos, n, step = 0, len(data), len(terminator)
    while pos < n:
        nxt = data.find(terminator, pos)
        limit = n if nxt < 0 else nxt
        p, ok = pos, True
        for _ in range(FIELDS):
            bel = data.find(b"\x07", p, limit)
            if bel < 0:
                ok = False
                break
            p = bel + 1
        error = None
        if not ok:
            error = "fewer than seven fields before the terminator"
        else:
            doc = p + PREFIX
            if doc + 4 > n:
                error = "document length cut off"
            else:
                length = int.from_bytes(data[doc : doc + 4], "little", signed=True)
                if length < 5:
                    error = f"declared document length {length} is below 5"
                else:
                    end = data.find(terminator, max(doc + length - 4, pos))
                    stop = n if end < 0 else end
                    yield pos, data[pos:stop], None
                    pos = n if end < 0 else end + step
                    continue
        yield pos, data[pos:limit], error
        pos = n if nxt < 0 else nxt + step


def envelope_spans(data: bytes, terminator: bytes = TERMINATOR) -> Iterator[tuple[int, int, bytes]]:
    """``(start, stop, key)`` of each envelope, its terminator included; together they cover ``data``.

    An envelope ends at the next terminator, unless seven BELs come before that
    and a valid document after them reaches past it: then at the first one that
    starts with the document's last four bytes or later. A wrong length, which
    no valid document has, hides no other envelope. The key is what comes before
    the first BEL, or the whole envelope.
    """
    start = 0
    while start < len(data):
        end = data.find(terminator, start)
        limit = len(data) if end < 0 else end
        key = data[start:limit].split(b"\x07", 1)[0]
        at = start
        for _ in range(FIELDS):
            at = data.find(b"\x07", at, limit) + 1
            if not at:
                break
        else:
            document = at + PREFIX
            stop = document + int.from_bytes(data[document : document + 4], "little", signed=True)
            if end >= 0 and end < stop - 4 and stop <= len(data) and is_document(data[document:stop]):
                end = data.find(terminator, stop - 4)
        after = len(data) if end < 0 else end + len(terminator)
        yield start, after, key
        start = after


def locate_envelopes(files: DataFrame) -> DataFrame:
    """Where the envelopes of ``files`` (``file_path``, ``content``) lie: ``file_path``, ``start``, ``stop`` and ``user_key`` as bytes."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("file_path"), batch.column("content"), strict=True):
                spans = envelope_spans(content.as_py() or b"")
                while part := list(islice(spans, _BATCH)):
                    starts, stops, keys = zip(*part, strict=True)
                    columns = [pa.array([path.as_py()] * len(part), pa.string()), pa.array(starts, pa.int64()), pa.array(stops, pa.int64()), pa.array(keys, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["file_path", "start", "stop", "user_key"])

    return files.select("file_path", "content").mapInArrow(locate, "file_path string, start long, stop long, user_key binary")


def _framer(by_length: bool, terminator: bytes):
    schema = _ARROW_FRAMED if by_length else _ARROW_RECORDS

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cols: dict[str, list] = {name: [] for name in schema.names}
        size = 0

        def flush():
            batch = pa.RecordBatch.from_pydict(cols, schema=schema)
            for v in cols.values():
                v.clear()
            return batch

        for batch in batches:
            paths = batch.column("file_path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                data = contents[i].as_py()
                if data is None:
                    continue
                cut = cut_records_by_length(data, terminator) if by_length else cut_records(data, terminator)
                for item in cut:
                    cols["file_path"].append(path)
                    cols["byte_offset"].append(item[0])
                    cols["record"].append(item[1])
                    if by_length:
                        cols["error"].append(item[2])
                    size += len(item[1])
                    if len(cols["file_path"]) >= _BATCH or size >= _BATCH_BYTES:
                        yield flush()
                        size = 0
        if cols["file_path"]:
            yield flush()

    return frame


def frame_records(files: DataFrame, terminator: bytes = TERMINATOR) -> DataFrame:
    """One row per terminated record: ``file_path``, ``byte_offset``, ``record``.

    Concatenating a file's records, each followed by the terminator except
    an unterminated last one, rebuilds the file.
    """
    src = files.select("file_path", "content")
    return src.mapInArrow(_framer(False, terminator), RECORD_SCHEMA)


def frame_records_by_length(files: DataFrame, terminator: bytes = TERMINATOR) -> DataFrame:
    """Records framed by the payload document's declared length, with an ``error`` column."""
    src = files.select("file_path", "content")
    return src.mapInArrow(_framer(True, terminator), FRAMED_SCHEMA)


# ---------------------------------------------------------------- raw files in byte ranges

SPLIT_BYTES = 128 * 1024 * 1024
_READ = 1 << 20


class _Window:
    """The bytes of a stream from ``base`` on, read as far as they are looked at.

    Positions are those of the file. What lies before the last ``forget`` is gone.
    """

    def __init__(self, stream, base: int):
        self.stream, self.base, self.data, self.eof = stream, base, b"", False
        stream.seek(base)

    def reach(self, stop: int) -> bool:
        """Read on until ``stop`` bytes of the file are known; false if it is shorter."""
        while self.base + len(self.data) < stop and not self.eof:
            # Twice as much each time, so that a long record is not copied again and again.
            chunk = self.stream.read(max(_READ, len(self.data)))
            self.data += chunk
            self.eof = not chunk
        return self.base + len(self.data) >= stop

    def find(self, what: bytes, start: int) -> int:
        """The first ``what`` at or after ``start``, or -1."""
        while True:
            at = self.data.find(what, start - self.base) if self.reach(start) else -1
            if at >= 0:
                return self.base + at
            if self.eof:
                return -1
            start = max(start, self.base + len(self.data) - len(what) + 1)
            self.reach(self.base + len(self.data) + 1)

    def cut(self, start: int, stop: int | None) -> bytes:
        return self.data[start - self.base : None if stop is None else stop - self.base]

    def forget(self, before: int) -> None:
        if before - self.base >= _READ:
            self.data, self.base = self.data[before - self.base :], before


def _first_start(stream, start: int, terminator: bytes) -> tuple[_Window, int | None]:
    """The first position at or after ``start`` that follows a terminator, or 0.

    This is exact because ``00 00 00 00 0A`` cannot overlap a copy of itself, so
    its occurrences are the same wherever the search begins.
    """
    if start == 0:
        return _Window(stream, 0), 0
    window = _Window(stream, max(0, start - len(terminator)))
    at = window.find(terminator, window.base)
    return window, None if at < 0 else at + len(terminator)


def records_in_range(stream, start: int, end: int, terminator: bytes = TERMINATOR) -> Iterator[tuple[int, bytes]]:
    """``(offset, record)`` for the records of a file that start in ``[start, end)``.

    A record starts at 0 or right after a terminator. The last one is read to
    its end, past ``end`` if need be.
    """
    window, at = _first_start(stream, start, terminator)
    while at is not None and at < end and window.reach(at + 1):
        stop = window.find(terminator, at)
        yield at, window.cut(at, None if stop < 0 else stop)
        at = None if stop < 0 else stop + len(terminator)
        if at:
            window.forget(at)


def records_by_length(window: _Window, at: int, end: int, terminator: bytes = TERMINATOR) -> Iterator[tuple[int, bytes, str | None, int]]:
    """``(offset, record, error, next offset)`` from a record's start ``at``, up to the first that starts at ``end`` or later.

    The rule is that of :func:`cut_records_by_length`.
    """
    while at < end and window.reach(at + 1):
        following = window.find(terminator, at)
        p, stop, error = at, following, None
        for _ in range(FIELDS):
            bel = window.find(b"\x07", p)
            if bel < 0 or 0 <= following < bel:
                error = "fewer than seven fields before the terminator"
                break
            p = bel + 1
        else:
            document = p + PREFIX
            if not window.reach(document + 4):
                error = "document length cut off"
            else:
                length = int.from_bytes(window.cut(document, document + 4), "little", signed=True)
                if length < 5:
                    error = f"declared document length {length} is below 5"
                else:
                    stop = window.find(terminator, max(document + length - 4, at))
        record = window.cut(at, None if stop < 0 else stop)
        after = stop + len(terminator) if stop >= 0 else at + len(record)
        yield at, record, error, after
        at = after
        window.forget(at)


@dataclass
class _FileRange(InputPartition):
    """The records of a file that start in ``[start, end)``; the first is known to start at ``begin``, if that is set."""

    root: str
    path: str
    rel: str
    start: int
    end: int
    begin: int | None = None


class _EnvelopeReader(DataSourceReader):
    """Records cut at every terminator, or by declared length; or only where the ranges of the latter begin and end."""

    def __init__(self, options: dict):
        self.root = options["path"]
        self.split = int(options.get("split_bytes", SPLIT_BYTES))
        self.by_length = options.get("framing") == "length"
        self.borders = options.get("only") == "borders"
        # Starts of first records by file and range, where they are not those that a terminator suggests.
        self.begins = json.loads(options.get("begins", "{}"))

    def partitions(self):
        parts = [
            _FileRange(self.root, path, rel, a, min(a + self.split, size), self.begins.get(rel, {}).get(str(a)))
            for path, rel, size in list_files(self.root)
            for a in range(0, size, self.split)
        ]
        if self.borders and self.begins:
            parts = [p for p in parts if p.begin is not None]
        return parts or [_FileRange(self.root, "", "", 0, 0)]

    def read(self, partition: _FileRange):
        if not partition.path:
            return
        import pyarrow.fs as pafs

        fs, _ = pafs.FileSystem.from_uri(partition.root)
        with fs.open_input_file(partition.path) as stream:
            if self.borders:
                yield self._border(stream, partition)
                return
            schema, rows, size = _ARROW_FRAMED if self.by_length else _ARROW_RECORDS, [], 0
            for record in self._records(stream, partition):
                rows.append((partition.rel, *record))
                size += len(record[1])
                if len(rows) >= _BATCH or size >= 16 * _READ:
                    yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*rows, strict=True), strict=True)), schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*rows, strict=True), strict=True)), schema=schema)

    def _records(self, stream, partition: _FileRange) -> Iterator[tuple]:
        if not self.by_length:
            yield from records_in_range(stream, partition.start, partition.end)
            return
        window, at = self._begin(stream, partition)
        if at is not None:
            yield from (record[:3] for record in records_by_length(window, at, partition.end))

    def _begin(self, stream, partition: _FileRange) -> tuple[_Window, int | None]:
        if partition.begin is not None:
            return _Window(stream, partition.begin), partition.begin
        return _first_start(stream, partition.start, TERMINATOR)

    def _border(self, stream, partition: _FileRange) -> pa.RecordBatch:
        window, at = self._begin(stream, partition)
        after = at
        if at is not None:
            for *_, after in records_by_length(window, at, partition.end):
                pass
        return pa.RecordBatch.from_pylist([{"file_path": partition.rel, "start": partition.start, "stop": partition.end, "begin": at, "after": after}], schema=_ARROW_BORDERS)


_ARROW_BORDERS = pa.schema([("file_path", pa.string())] + [(n, pa.int64()) for n in ("start", "stop", "begin", "after")])


class EnvelopeRecordsDataSource(DataSource):
    """``spark.read.format("recordflow_envelopes").option("path", folder)``: the records of raw files."""

    @classmethod
    def name(cls) -> str:
        return "recordflow_envelopes"

    def schema(self) -> str:
        if self.options.get("only") == "borders":
            return "file_path string, start bigint, stop bigint, begin bigint, after bigint"
        return "file_path string, byte_offset bigint, record binary" + ", error string" * (self.options.get("framing") == "length")

    def reader(self, schema) -> DataSourceReader:
        return _EnvelopeReader(self.options)


def read_envelope_records(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Terminated records of every file under ``path``, read in parallel byte ranges.

    Unlike ``frame_records`` over whole-file rows, a file of any size is
    split over many tasks; the rows are the same at every split size.
    """
    spark.dataSource.register(EnvelopeRecordsDataSource)
    return spark.read.format("recordflow_envelopes").option("path", path).option("split_bytes", str(split_bytes)).load()


def wrong_begins(borders: dict[str, dict[int, tuple[int, int | None, int | None]]]) -> dict[str, dict[int, int]]:
    """Ranges whose first record starts elsewhere, by file and start, with the right position.

    ``borders`` holds each range's stop, begin and the start of the first record
    after it. A range begins where the one before it ended.
    """
    wrong: dict[str, dict[int, int]] = {}
    for name, ranges in borders.items():
        at = 0
        for start, (stop, begin, after) in sorted(ranges.items()):
            if at >= stop:
                # One record covers the whole range.
                if begin is not None and begin < stop:
                    wrong.setdefault(name, {})[start] = at
            elif begin != at:
                wrong.setdefault(name, {})[start] = at
                at = after if after is not None else at
            else:
                at = after
    return wrong


def read_envelope_records_by_length(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of every file under ``path``, framed by declared document length in parallel byte ranges, with ``error``.

    Where a record starts depends on all before it. Each range is first framed
    from the terminator next to its start, which is wrong only if that lies inside
    a document. A range has to begin where the one before it ended; those that
    don't are framed again from there, until all fit. The driver sees four
    numbers for each range, as many as there are tasks.
    """
    spark.dataSource.register(EnvelopeRecordsDataSource)
    source = lambda **more: spark.read.format("recordflow_envelopes").options(path=path, split_bytes=split_bytes, framing="length", **more).load()
    borders: dict[str, dict[int, tuple]] = {}
    begins: dict[str, dict[int, int]] = {}
    again: dict[str, dict[int, int]] = {}
    while True:
        for r in source(only="borders", begins=json.dumps(again)).collect():
            borders.setdefault(r.file_path, {})[r.start] = (r.stop, r.begin, r.after)
        again = wrong_begins(borders)
        if not again:
            return source(begins=json.dumps(begins))
        for name, starts in again.items():
            begins.setdefault(name, {}).update(starts)
