"""SequenceFile archives that record jobs have stored, one folder for each run.

Spark's own reader of SequenceFiles gives pairs without saying where they come
from, so each archive is read on its own and its records carry its run.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from recordflow.sinks.files import TEXT

_SCHEMA = "archive string, run date, key string, value string"


def find_archives(spark: SparkSession, root: str) -> list[tuple[str, date | None]]:
    """The folders right below ``root``, each with the date in its name ``run=YYYYMMDD``, or None without one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            run = re.fullmatch(r"run=([0-9]{8})", name)
            found.append((status.getPath().toString(), datetime.strptime(run[1], "%Y%m%d").date() if run else None))
    return found


def read_archives(spark: SparkSession, archives: Iterable[tuple[str, date | None]]) -> DataFrame:
    """The text pairs of all archives: ``archive`` (its path), ``run``, ``key`` and ``value``."""
    sc = spark.sparkContext
    read = lambda path, run: sc.sequenceFile(path, TEXT, TEXT).map(lambda pair: (path, run, *pair))
    found = [read(path, run) for path, run in archives]
    return spark.createDataFrame(sc.union(found), _SCHEMA) if found else spark.createDataFrame([], _SCHEMA)
