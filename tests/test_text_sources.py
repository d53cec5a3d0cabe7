"""Text files are read byte for byte, compressed or not, and outputs never fall into inputs."""

from __future__ import annotations

import bz2
import gzip
import json
import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from recordflow.plans import jobs
from recordflow.plans.envelopes import envelopes_to_json_job
from recordflow.sinks.files import write_lines
from recordflow.sinks.paths import OverlappingPathError, source_paths
from recordflow.sources.envelopes import read_envelope_records
from recordflow.sources.lines import LinesDataSource, read_lines

# Made-up files: every kind of line end, bytes that are not UTF-8, and lines longer than a read.
FILES = {
    "a/one.csv": b"1,caf\xe9\r\n\r\n2,b\r3,c\n\n\n4,\xf0\x9f\x98\x80",
    "a/two.csv": b"\n",
    "b.csv": b"k\xff\xfe,x\nk\xff\xfe,y\n\xe2\x82,z\r",
    "empty.csv": b"",
    "long.csv": b"5," + b"x" * 3_000_000 + b"\r\n6,end",
}


def write(folder: Path, packed: dict[str, str]) -> str:
    for name, data in FILES.items():
        suffix = packed.get(name, "")
        target = folder / (name + suffix)
        target.parent.mkdir(parents=True, exist_ok=True)
        half = len(data) // 2
        # Two members, one after the other, are one text.
        pack = {"": lambda d: d, ".gz": gzip.compress, ".bz2": bz2.compress}[suffix]
        target.write_bytes(pack(data[:half]) + pack(data[half:]))
    return str(folder)


def expected() -> list[tuple[str, int, bytes]]:
    out = []
    for name, data in FILES.items():
        at = 0
        while at < len(data):
            ends = [i for i in (data.find(b"\r", at), data.find(b"\n", at)) if i >= 0]
            end = min(ends, default=len(data))
            out.append((name, at, data[at:end]))
            at = end + (2 if data[end : end + 2] == b"\r\n" else 1)
    return sorted(out)


def read(spark, folder: str, **options) -> list[tuple[str, int, bytes]]:
    rows = read_lines(spark, folder, **options).withColumn("line", F.col("line").cast("binary"))
    return sorted((r.file_path, r.byte_offset, bytes(r.line)) for r in rows.collect())


@pytest.mark.parametrize("packed", [{}, {"a/one.csv": ".gz", "b.csv": ".bz2", "empty.csv": ".gz"}, {n: ".bz2" for n in FILES}])
def test_compressed_files_give_the_lines_of_their_plain_form(spark, tmp_path, packed):
    assert read(spark, write(tmp_path / "in", packed)) == expected()


@pytest.mark.parametrize("split", [1, 2, 3, 7])
def test_any_split_size_gives_the_same_lines(spark, tmp_path, split):
    data = b"".join(random.Random(split).choices([b"\r", b"\n", b"\r\n", b"ab", b"c,", b"\xe9"], k=60))
    (tmp_path / "f.txt").write_bytes(data)
    assert read(spark, str(tmp_path), split_bytes=split) == read(spark, str(tmp_path))


def test_a_compressed_file_beside_its_plain_form_keeps_its_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"1,a\n")
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"1,b\n"))
    assert [r[0] for r in read(spark, str(tmp_path))] == ["a.csv", "a.csv.gz"]


def test_unreadable_compression_is_refused(spark, tmp_path):
    (tmp_path / "a.csv.snappy").write_bytes(b"...")
    with pytest.raises(Exception, match="compressed"):
        read_lines(spark, str(tmp_path)).count()


def test_surviving_lines_are_written_back_byte_for_byte(spark, tmp_path):
    source, out = write(tmp_path / "in", {"b.csv": ".gz"}), str(tmp_path / "out")
    jobs.dedup_text(read_lines(spark, source), out)
    lines = b"".join(p.read_bytes() for p in Path(out).glob("part-*")).split(b"\n")[:-1]
    last = {line.split(b",")[0].decode(errors="replace"): line for _, _, line in expected()}
    assert lines == [b"\t" + last[k] for k in sorted(last, key=str.encode)]
    # The output is itself an input, with the key of every line now empty.
    assert read_lines(spark, out).count() == len(last)


JOBS = {
    "text": jobs.dedup_text, "sequence": jobs.dedup_sequence_file, "records": jobs.records_to_sequence_file,
    "parquet": jobs.text_to_parquet, "latest": jobs.latest_text_to_parquet,
}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("scheme", ["", "file://"])
def test_new_folder_inside_the_input_is_refused(spark, tmp_path, job, scheme):
    source = write(tmp_path / "in", {})
    before = sorted(p for p in Path(source).rglob("*"))
    for output in (f"{source}/out", f"{source}/a/out", source, str(tmp_path)):
        with pytest.raises(OverlappingPathError):
            JOBS[job](read_lines(spark, scheme + source), output)
    assert sorted(p for p in Path(source).rglob("*")) == before


def test_envelope_job_never_writes_into_its_input(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.dat").write_bytes(b"u1\x07\0\0\0\0\n")
    for output in (tmp_path / "in", tmp_path / "in/new"):
        with pytest.raises(OverlappingPathError):
            envelopes_to_json_job(read_envelope_records(spark, str(tmp_path / "in")), str(output))
    assert os.listdir(tmp_path / "in") == ["a.dat"]


def test_output_beside_the_input_is_accepted(spark, tmp_path):
    source = "file://" + write(tmp_path / "in", {})
    jobs.dedup_text(read_lines(spark, source), str(tmp_path / "out"), inputs=[source])
    assert (tmp_path / "out/_SUCCESS").exists()


def test_sources_are_found_in_the_plan(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "table"))
    both = read_lines(spark, str(tmp_path)).select("line").union(spark.read.parquet(str(tmp_path / "table")).selectExpr("string(id)"))
    assert [p.removeprefix("file:") for p in source_paths(both.distinct())] == [str(tmp_path), str(tmp_path / "table")]
    assert source_paths(spark.range(3)) == []


@pytest.mark.parametrize("new_is_there", [True, False])
def test_replacement_stopped_between_its_moves_is_finished_by_the_next_run(spark, tmp_path, new_is_there):
    out, rows = str(tmp_path / "out"), lambda text: spark.createDataFrame([(text,)], "line string")
    write_lines(rows("old"), out, value="line")
    # The state that a stop after the first move leaves: no output, and a note of both moves.
    os.rename(out, f"{out}.replaced-1")
    if new_is_there:
        write_lines(rows("new"), f"{out}.staging-1", value="line")
    Path(f"{out}.replacing").write_text(json.dumps({"staged": f"{out}.staging-1", "aside": f"{out}.replaced-1"}))
    with pytest.raises(Exception, match="stopped again"):
        write_lines(rows("newer"), out, value=F.raise_error(F.lit("stopped again")).cast("string"))
    assert [r.value for r in spark.read.text(out).collect()] == ["new" if new_is_there else "old"]
    write_lines(rows("newer"), out, value="line")
    assert [r.value for r in spark.read.text(out).collect()] == ["newer"]
    assert not os.path.exists(f"{out}.replacing")


def test_small_ranges_share_tasks_and_lose_no_line(tmp_path):
    text = b"".join(b"line %d\n" % n for n in range(1000))
    (tmp_path / "a.txt").write_bytes(text)
    (tmp_path / "b.txt").write_bytes(text)
    reader = LinesDataSource({"path": str(tmp_path), "split_bytes": "64", "tasks": "4"}).reader(None)
    tasks = reader.partitions()
    assert 4 <= len(tasks) <= 6
    found = [(path, line) for t in tasks for b in reader.read(t) for path, line in zip(b["file_path"].to_pylist(), b["line"].to_pylist(), strict=True)]
    assert found == [(name, b"line %d" % n) for name in ("a.txt", "b.txt") for n in range(1000)]
