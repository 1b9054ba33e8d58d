"""Session-level helpers: the shared work folder, lineage cuts and broadcast guards."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have before it is hinted as a broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  When that is unset and
    Spark runs in local mode, a private folder is created and registered as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to the executors.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="phenoanchor-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the work folder for one run's output."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back.

    This cuts the lineage, fixes the result of non-deterministic steps, and
    lets later stages survive lost executors without recomputing the input.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` as a broadcast side only after checking its row count.

    Larger inputs are returned unhinted so that the optimizer (and AQE at run
    time) picks a shuffle join instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
