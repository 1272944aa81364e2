"""Where jobs keep the tables they write when the caller names no folder.

Jobs that must write (quarantine tables, report outputs, archives, checkpoints) take explicit
paths.  When a caller leaves a path out, the job writes under the shared folder the cluster names
in `spark.checkpoint.dir`.  Only a local session without that setting gets a fresh scratch folder,
and it is recorded back as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh scratch folder only in local mode."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="salonspark-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint root for one run of a job named `name`."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """The rows written once under the checkpoint root, for steps that read them several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


# Target size of one shuffle partition and one input split: large enough to keep the task count
# manageable on big histories, small enough that a task's share fits an executor core's memory.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(total_cores: int, largest_shuffle_bytes: int = 0) -> dict[str, str]:
    """Spark settings for running the reports over a large history on `total_cores` executor cores.

    `largest_shuffle_bytes` is the expected size of the biggest shuffle (for the row-level daily
    reports, roughly the projected size of the session columns they read).  The shuffle starts with
    enough partitions for both the cores and that size, and adaptive execution then merges small
    partitions, splits skewed join partitions and turns joins whose side proves small into
    broadcasts at run time.
    """
    by_size = -(-largest_shuffle_bytes // PARTITION_BYTES)
    partitions = max(4 * total_cores, by_size, 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    }
