"""Output path rules shared by every sink.

A job must never write where it reads: an output folder that contains, or lies
inside, an input would take the input's place. Paths are compared after Hadoop
qualifies them (scheme, authority, absolute path). Outputs are staged beside
their target and moved into place once complete, so a failed run keeps the
previous output.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (``file:/...``, ``hdfs://nn/...``)."""
    fs, hpath = _jvm_fs(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")


def _has_scheme(path: str) -> bool:
    return re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", path) is not None


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def _normal(spark: SparkSession, path: str) -> str:
    """Qualify a path; paths that already carry a scheme (as Spark lists input
    files) are only normalised, so a table of many files costs no lookups."""
    if _has_scheme(path):
        return re.sub(r"^file:/+", "file:/", path).rstrip("/")
    return qualify(spark, path)


def _contains(parent: str, child: str) -> bool:
    return child == parent or child.startswith(parent + "/")


class OverlappingPathError(ValueError):
    """The output path is an input path, lies inside one, or contains one."""


def source_paths(df: DataFrame) -> list[str]:
    """The files and folders that ``df`` reads, as its sources were given them.

    They are taken from the plan, so a source written in Python counts like one
    of Spark's own, and a folder counts as a whole, with files yet to come.
    Tables made from rows or from a checkpoint name none.
    """
    leaves, found = df._jdf.queryExecution().analyzed().collectLeaves(), []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        kind = leaf.getClass().getSimpleName()
        if kind == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            found += [roots.apply(k).toString() for k in range(roots.size())]
        elif kind == "DataSourceV2Relation":
            options = leaf.options()
            found += [options.get("path")] if options.get("path") else json.loads(options.get("paths") or "[]")
    return found


def refuse_overlap(spark: SparkSession, output: str, inputs: Iterable[str]) -> None:
    """Raise ``OverlappingPathError`` when ``output`` overlaps any input path.

    An input file's folder counts too: an output inside the folder that
    holds input files would be read back as input by the next run. Storage is
    asked only about inputs that lie beside the output or above it.
    """
    out = _normal(spark, qualify(spark, output))
    for src in inputs:
        q = _normal(spark, src)
        if _contains(out, q) or _contains(q, out):
            raise OverlappingPathError(f"output {out} overlaps input {q}")
        folder = q.rsplit("/", 1)[0]
        if _contains(folder, out) and _is_file(spark, src):
            raise OverlappingPathError(f"output {out} lies inside input folder {folder}")


def known_inputs(df: DataFrame, output: str, inputs: Iterable[str] | None) -> list[str]:
    """The paths that ``df`` reads, and ``inputs``.

    Where neither names any, an ``output`` that exists could be the input
    itself, so it is refused until the caller names the inputs.
    """
    found = [*source_paths(df), *(inputs or ())]
    if not found and inputs is None:
        fs, target = _jvm_fs(df.sparkSession, output)
        if fs.exists(target):
            raise OverlappingPathError(f"{output} exists and may be the input; name the input paths with inputs=")
    return found


def prepare_output(df: DataFrame, output: str, inputs: Iterable[str] = ()) -> None:
    """Before a write: refuse an ``output`` over what ``df`` reads, and finish a replacement that was stopped."""
    refuse_overlap(df.sparkSession, output, [*source_paths(df), *inputs])
    finish_replacement(df.sparkSession, output)


def drop_empty_part(spark: SparkSession, staged: str) -> None:
    """Remove the empty file that Spark writes for an empty first partition, if others hold rows.

    ``staged`` is a folder that this run has just written.
    """
    fs, folder = _jvm_fs(spark, staged)
    parts = [s for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
    for status in parts:
        if status.getLen() == 0 and len(parts) > 1:
            fs.delete(status.getPath(), False)


def mark_finished(spark: SparkSession, staged: str) -> None:
    """Put the marker of a finished job into a folder that this run has written."""
    fs, marker = _jvm_fs(spark, f"{staged.rstrip('/')}/_SUCCESS")
    fs.create(marker, True).close()


def remove_own(spark: SparkSession, staged: str) -> None:
    """Remove a staging folder that this run has made."""
    fs, folder = _jvm_fs(spark, staged)
    fs.delete(folder, True)


def staging_path(output: str) -> str:
    """A fresh sibling folder of ``output`` to stage a write before it replaces ``output``."""
    return f"{output.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"


def finish_replacement(spark: SparkSession, output: str) -> None:
    """Bring an output back whose replacement was stopped half way.

    :func:`replace_with` notes both moves in ``<output>.replacing`` before the
    first. If the note is still there and the output is not, the new output is
    moved into place, or else the earlier one is moved back. The note is kept as
    ``<output>.resumed-<id>``.
    """
    fs, target = _jvm_fs(spark, output)
    note = _path(spark, f"{output.rstrip('/')}.replacing")
    if not fs.exists(note):
        return
    if not fs.exists(target):
        written = spark.read.text(note.toString(), wholetext=True).first()
        moves = json.loads(written[0]) if written else {}
        for name in (moves.get("staged"), moves.get("aside")):
            if name and fs.exists(_path(spark, name)):
                _move(fs, _path(spark, name), target)
                break
    _move(fs, note, _path(spark, f"{output.rstrip('/')}.resumed-{uuid.uuid4().hex[:12]}"))


def _path(spark: SparkSession, *parts):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(*parts)


def _move(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not move {source.toString()} to {target.toString()}")


def replace_with(spark: SparkSession, staged: str, output: str) -> None:
    """Move a finished staged output into place of an earlier one.

    Only a folder that a previous job finished (it holds ``_SUCCESS``) is
    replaced; any other existing path is refused. The earlier output is kept
    beside the new one as ``<output>.replaced-<id>``, for its owner to remove.
    After a stop between the two moves the next run puts the output in place
    again; see :func:`finish_replacement`.
    """
    finish_replacement(spark, output)
    fs, target = _jvm_fs(spark, output)
    if not fs.exists(target):
        _move(fs, _path(spark, staged), target)
        return
    if not fs.exists(_path(spark, target, "_SUCCESS")):
        raise FileExistsError(f"{output} exists and is not a finished job output; not replacing it")
    aside = f"{output.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}"
    note = _path(spark, f"{output.rstrip('/')}.replacing")
    stream = fs.create(note, False)
    stream.write(bytearray(json.dumps({"staged": staged, "aside": aside}).encode()))
    stream.close()
    _move(fs, target, _path(spark, aside))
    _move(fs, _path(spark, staged), target)
    fs.delete(note, False)
