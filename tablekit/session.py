"""Session-level helpers: the shared work folder and table loading.

Intermediate tables, checkpoints and job-owned outputs live under the folder that the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private folder of its own, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job-owned tables.

    Reads the checkpoint folder already set on the context, then the
    ``spark.checkpoint.dir`` setting.  A local session with neither gets a fresh
    private folder; a cluster session with neither is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablekit-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root, unique to this call."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def kept(rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``rows`` at a storage level for several reports, and release them at the end.

    Finish the reports' output before leaving the block.
    """
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
