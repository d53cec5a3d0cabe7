"""Document sinks: one file per named document, or part files.

Spark writes JSON Lines part files natively (``write.text``). Two layouts
need a writer of their own, a Python data source whose tasks write files
straight to storage through ``pyarrow.fs``:

* ``named``: one file ``<name><suffix>`` per row (``a.json``,
  ``a_encoded.bson``, ``a_decoded.bson``); as ``tree``, names may hold folders;
* ``parts``: each task writes documents back to back into part files,
  starting a new part before it would reach ``roll_bytes`` (below the 2 GiB
  that a single ``binaryFile`` row can hold).

Every sink writes into a fresh staging folder and moves it into place when
the whole job has succeeded, so a failed write leaves the previous output
untouched and no partial files visible.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from recordflow.sinks.paths import mark_finished, prepare_output, remove_own, replace_with, staging_path

ROLL_BYTES = 1 << 30


@dataclass
class _Written(WriterCommitMessage):
    """The attempt whose files count; its size does not depend on how many they are."""

    attempt: str


def _fs(path: str):
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(path)


def _checked(name: str, folders: bool) -> str:
    """``name`` if it stays inside the output folder."""
    parts = name.split("/") if folders else [name]
    if "\\" in name or any("/" in p or p in ("", ".", "..") for p in parts):
        raise ValueError(f"document name {name!r} is not a plain file name" + " with folders" * folders)
    return name


class _FilesWriter(DataSourceWriter):
    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")
        self.layout = options.get("layout", "named")
        self.suffix = options.get("suffix", "")
        self.roll = int(options.get("roll_bytes", ROLL_BYTES))

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        attempt = f"part-{ctx.partitionId() if ctx else 0:05d}-{uuid.uuid4().hex[:8]}"
        fs, base = _fs(self.path)
        fs.create_dir(base, recursive=True)
        if self.layout == "parts":
            self._write_parts(iterator, fs, f"{base}/{attempt}")
        else:
            self._write_named(iterator, fs, base)
        return _Written(attempt)

    def _write_named(self, iterator, fs, base: str) -> None:
        made = {base}
        for row in iterator:
            name, content = row["name"], row["content"]
            if name is None or content is None:
                continue
            # The staging folder is published only after the job, and a retried
            # attempt writes the same names again, so files are written in place.
            target = f"{base}/{_checked(name, self.layout == 'tree')}{self.suffix}"
            folder = target.rsplit("/", 1)[0]
            if folder not in made:
                fs.create_dir(folder, recursive=True)
                made.add(folder)
            with fs.open_output_stream(target) as out:
                out.write(bytes(content))

    def _write_parts(self, iterator, fs, start: str) -> None:
        seq, size, out = 0, 0, None
        try:
            for row in iterator:
                if row["content"] is None:
                    continue
                data = bytes(row["content"])
                if out is None or (size and size + len(data) > self.roll):
                    if out is not None:
                        out.close()
                    out = fs.open_output_stream(f"{start}-{seq:03d}{self.suffix}")
                    seq, size = seq + 1, 0
                out.write(data)
                size += len(data)
        finally:
            if out is not None:
                out.close()

    def commit(self, messages):
        """Keep the part files of the successful attempts only.

        A task that failed and was retried may have left part files in the
        staging folder (made by this run); they are removed before the folder is
        published. Named files need no such care: the retry has replaced them.
        """
        if self.layout != "parts":
            return
        import pyarrow.fs as pafs

        keep = {m.attempt for m in messages if m is not None}
        fs, base = _fs(self.path)
        for info in fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
            if info.type == pafs.FileType.File and info.base_name.rsplit("-", 1)[0] not in keep:
                fs.delete_file(info.path)


class FilesDataSource(DataSource):
    """Write ``(name, content)`` rows as files; see the module docstring for layouts."""

    @classmethod
    def name(cls) -> str:
        return "recordflow_files"

    def schema(self) -> str:
        return "name string, content binary"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _FilesWriter(self.options)


def _register(spark) -> None:
    spark.dataSource.register(FilesDataSource)


def write_files(
    df: DataFrame,
    path: str,
    content: Column | str,
    name: Column | str | None = None,
    suffix: str = "",
    roll_bytes: int = ROLL_BYTES,
    inputs=(),
    folders: bool = False,
) -> None:
    """Write one file per row named ``<name><suffix>``, or part files when ``name`` is None.

    With ``folders``, names are paths below the output, such as ``2015/a.dat``.
    Raises ``ValueError`` before anything is written if a document with content
    has no name, or two have the same: one file would replace the other. Rows
    without content are no documents and get no file.
    """
    spark = df.sparkSession
    prepare_output(df, path, inputs)
    _register(spark)
    c = F.col(content) if isinstance(content, str) else content
    if name is None:
        rows = df.select(F.lit(None).cast("string").alias("name"), c.cast("binary").alias("content"))
        layout = "parts"
    else:
        n = F.col(name) if isinstance(name, str) else name
        rows = df.select(n.cast("string").alias("name"), c.cast("binary").alias("content"))
        layout = "tree" if folders else "named"
        clashes = rows.where("content IS NOT NULL").groupBy("name").count().where("name IS NULL OR count > 1")
        clash = clashes.first()
        if clash:
            raise ValueError(f"{clash['count']} documents are named {clash['name']!r}; names must be given and unique")
    staged = staging_path(path)
    try:
        (
            rows.write.format("recordflow_files")
            .mode("append")
            .option("path", staged)
            .option("layout", layout)
            .option("suffix", suffix)
            .option("roll_bytes", str(roll_bytes))
            .save()
        )
    except Exception:
        remove_own(spark, staged)
        raise
    mark_finished(spark, staged)
    replace_with(spark, staged, path)


def write_json_documents(df: DataFrame, path: str, json: str = "json", name: str | None = None, inputs=()) -> None:
    """JSON documents as ``<name>.json`` files, or JSON Lines part files by default."""
    if name is None:
        prepare_output(df, path, inputs)
        staged = staging_path(path)
        df.select(F.col(json).alias("value")).write.text(staged)
        replace_with(df.sparkSession, staged, path)
        return
    write_files(df, path, F.encode(F.col(json), "UTF-8"), name, suffix=".json", inputs=inputs)


def write_bson_documents(df: DataFrame, path: str, bson: str = "bson", name: str | None = None, inputs=()) -> None:
    """BSON documents as ``<name>_encoded.bson`` files, or back to back in part files."""
    if name is None:
        write_files(df, path, F.col(bson), None, suffix=".bson", inputs=inputs)
        return
    write_files(df, path, F.col(bson), name, suffix="_encoded.bson", inputs=inputs)


def write_bson_as_text(df: DataFrame, path: str, json: str = "json", name: str | None = None, inputs=()) -> None:
    """Readable (plain JSON) forms of BSON documents as ``<name>_decoded.bson`` files,
    or JSON Lines part files by default."""
    if name is None:
        write_json_documents(df, path, json, None, inputs)
        return
    write_files(df, path, F.encode(F.col(json), "UTF-8"), name, suffix="_decoded.bson", inputs=inputs)
