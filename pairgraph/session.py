"""Session settings and the shared work folder used for checkpoints and job output.

Jobs that write tables (feature tables, quarantines, streaming sinks and their progress logs)
put them under the folder named by ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage that every executor can reach, so it is read from the session, never invented.
Only a local-mode session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins from real sizes (a
# join side becomes a broadcast only when its measured size is under the threshold), splits
# skewed partitions of hub keys, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in RECOMMENDED_CONF to a running session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A local-mode
    session without one gets a fresh temporary folder, which is also registered as its
    checkpoint folder; a cluster session without one is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder reachable from every executor"
        )
    root = tempfile.mkdtemp(prefix="pairgraph-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder, and return it."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unused folder path under the work root for one run of job ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
