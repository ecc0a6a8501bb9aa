"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall clock for window bounds and ISO output,
# last-wins duplicate JSON keys, and adaptive execution for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast conversion by real size).
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on and return the session."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, state and written tables.

    The cluster names it in ``spark.checkpoint.dir``; every executor must be able to read
    it. A session whose tasks run inside its own process can do without the setting and
    gets a fresh temporary folder; any other one without it is refused.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or (os.path.dirname(current) if current else None)
    if not folder:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="streamstats-")
    if not current:
        context.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the working folder."""
    return os.path.join(work_dir(spark), job, uuid.uuid4().hex)
