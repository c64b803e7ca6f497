"""The shared folder for job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    A cluster session must name one. A local-mode session, where the Spark driver and
    executors share one machine, gets a new temporary folder recorded in the
    session's settings.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty location under the shared checkpoint folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/orderlens/{job}/{uuid.uuid4().hex}"
