"""Session helpers: where jobs keep intermediate and published files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only for local runs that set none.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder and is
    used as is; a cluster session without one is an error, since a folder on
    one machine is not visible to the executors of the others. A single-machine
    session (``local`` master) that sets none gets a fresh folder of its own.
    """
    found = checkpoint_dir(spark)
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        found = tempfile.mkdtemp(prefix="hubrisk-checkpoints-")
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir() or found
    return found


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the session's checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/hubrisk/{name}-{uuid.uuid4().hex[:12]}"
