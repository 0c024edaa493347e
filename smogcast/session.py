"""Session helpers: a local session for development, the shared working folder, and a
broadcast hint that is only applied after the small side's size has been checked."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows; otherwise the join is left
# to the planner (sort-merge or shuffled hash join, with AQE skew handling).
DEFAULT_BROADCAST_ROWS = 1_000_000


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "smogcast",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the settings this library is designed for (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("SMOGCAST_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: wall-clock times are zone-free, so pin UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stage tables and checkpoints.

    The folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder) is
    used when set. Only a local-mode session without one gets a fresh temporary folder; a
    cluster session without a shared folder is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stage tables and checkpoints")
    path = tempfile.mkdtemp(prefix="smogcast-work-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the working folder for one written table."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet table in the shared folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of recomputing the
    plan) and lets later steps reuse the result without recomputation.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count is one extra (cheap, column-pruned) job on a side that is expected to be
    small, such as a catalog; a side that turns out larger is joined by shuffle instead.
    """
    n = df.select(F.lit(1)).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
