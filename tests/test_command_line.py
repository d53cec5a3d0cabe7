import os
import subprocess
import sys
from pathlib import Path

from recordflow.plans import jobs
from recordflow.sources.lines import read_lines

ROOT = Path(__file__).resolve().parents[1]


def run(*args: str) -> subprocess.CompletedProcess:
    env = os.environ | {"PYTHONPATH": f"{ROOT}:{os.environ.get('PYTHONPATH', '')}", "SPARK_CONF_DIR": os.environ.get("SPARK_CONF_DIR", "")}
    return subprocess.run([sys.executable, "-m", "recordflow", *args], env=env, cwd=ROOT, capture_output=True, text=True, timeout=300, check=False)


def test_archives_of_two_runs_become_one_table_and_a_table_of_rejects(spark, tmp_path):
    for run_name, text in {"run=20150102": "1\ta\tnew\x7f2015\n3\tc\t\n", "run=20150101": "1\ta\told\n2\tb\tx\n", "manual": "2\tb\tlost\n4\td\ty\n"}.items():
        (tmp_path / "in" / run_name).mkdir(parents=True)
        (tmp_path / "in" / run_name / "f.tsv").write_text(text)
        # Archives as an earlier job left them, but for one record that is no valid line.
        lines = read_lines(spark, str(tmp_path / "in" / run_name))
        jobs.write_sequence_file(lines, str(tmp_path / "archives" / run_name), value="line")
    done = run("archives-to-parquet", str(tmp_path / "archives"), str(tmp_path / "out"))
    assert done.returncode == 0, done.stderr[-2000:]
    found = sorted((r.id, r.name, r.description, r.run and r.run.isoformat()) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert found == [(1, "a", "new", "2015-01-02"), (2, "b", "x", "2015-01-01"), (4, "d", "y", None)]
    assert [(r.value, r.reason) for r in spark.read.parquet(str(tmp_path / "out.rejects")).collect()] == [("3\tc\t", "fields")]


def test_output_inside_the_input_fails(tmp_path):
    (tmp_path / "a.csv").write_text("1,a\n")
    done = run("dedup-text", str(tmp_path), str(tmp_path / "out"))
    assert done.returncode != 0 and os.listdir(tmp_path) == ["a.csv"]
