"""Session helpers: where jobs keep intermediate and output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    When the setting is absent on a local master (tests, a laptop) a fresh
    folder is made and registered as the checkpoint folder; on a cluster
    the setting is required, because a machine-local folder is not visible
    to other executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        if sc.getCheckpointDir() is None:
            # The setting is named but not yet applied to this context.
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    base = tempfile.mkdtemp(prefix="recordflow-")
    sc.setCheckpointDir(base)
    return base


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/recordflow/{name}-{uuid.uuid4().hex[:12]}"
