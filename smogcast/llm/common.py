"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_ROWS_PER_BATCH = 1000


def limit_text_batches(spark: SparkSession, rows: int = TEXT_ROWS_PER_BATCH) -> None:
    """Bound the rows per Arrow batch, so that a Python worker holds few long texts at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size_col: str, share: int = 1000) -> DataFrame:
    """Join every row with the one row that describes its group, whatever the size of the group.

    ``size_col`` of ``groups`` counts the rows of each. Fewer than ``share`` groups can hold more than
    that part of all rows, so those are broadcast. The rest are shuffled, and none is large.
    """
    limit = (groups.agg(F.sum(size_col)).first()[0] or 0) // share
    large = F.broadcast(groups.where(F.col(size_col) > limit))
    others = rows.join(large.select(key), key, "left_anti").join(groups.where(F.col(size_col) <= limit), key)
    return rows.join(large, key).unionByName(others)
