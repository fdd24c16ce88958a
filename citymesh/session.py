"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size of a dimension that is broadcast to every task.
BROADCAST_MAX_BYTES = 64 << 20


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there so that every executor can
    read them.  Only a local session without the setting gets a fresh
    scratch folder of its own; a cluster session must name the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="citymesh-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def broadcast_if_bounded(df: DataFrame, max_rows: int | None, row_bytes: int = 100) -> DataFrame:
    """Broadcast ``df`` when its size is proven to be small.

    ``max_rows`` is a bound known from parameters or a cheap count of the
    source (e.g. the days of a date range, the features of a zone layer), and
    ``row_bytes`` the size of its largest row.  Without a bound, or above
    ``BROADCAST_MAX_BYTES``, the join is left to Spark.
    """
    if max_rows is not None and max_rows * row_bytes <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    return df


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iterative plan by a reliable checkpoint in the work root."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
