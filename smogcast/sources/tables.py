"""Reading the delivered tables and writing stage tables.

Delivered tables are Parquet files named after the table inside one data folder. Every
reader selects the columns it needs, so Parquet scans are column-pruned, and filters
placed after them are pushed into the scan by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("stations", "readings", "station_files", "forecast_requests", "forecast_log")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write a stage table as Parquet, optionally partitioned by some columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
