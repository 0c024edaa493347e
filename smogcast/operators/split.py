"""Time-aware splits: the chronological train/test wall and expanding-window folds.

Folds cut the training rows by position in (date, city_id) order. Positions are computed
without a global sort of the rows: rows are counted per date (one row per calendar day),
running offsets are summed over that small table, and each row adds its rank among the
rows of its own date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.functions import standards as S


def split_part(date: Column, cutoff=S.CUTOFF_DATE) -> Column:
    """'train' for dates before the cutoff, 'test' otherwise (the feature date decides)."""
    return F.when(date < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))


def train_rows(features: DataFrame, cutoff=S.CUTOFF_DATE) -> DataFrame:
    return features.where(F.col("date") < F.lit(cutoff))


def test_rows(features: DataFrame, cutoff=S.CUTOFF_DATE) -> DataFrame:
    return features.where(F.col("date") >= F.lit(cutoff))


def split_summary(features: DataFrame, cutoff=S.CUTOFF_DATE) -> DataFrame:
    """Per part: rows, distinct cities, first and last date; both parts always listed."""
    spark = features.sparkSession
    parts = spark.createDataFrame([("train", 0), ("test", 1)], "part string, _o int")
    stats = features.groupBy(split_part(F.col("date"), cutoff).alias("part")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("city_id").alias("cities"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    out = parts.join(stats, "part", "left").orderBy("_o")
    return out.select("part", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"), "first_date", "last_date")


def unseen_test_cities(features: DataFrame, cutoff=S.CUTOFF_DATE) -> DataFrame:
    """Cities with test rows but no training rows, and their number of test rows."""
    test = test_rows(features, cutoff).groupBy("city_id").agg(F.count(F.lit(1)).alias("test_rows"))
    train = train_rows(features, cutoff).select("city_id").distinct()
    return test.join(train, "city_id", "left_anti").select("city_id", F.col("test_rows").cast("bigint"))


def with_positions(rows: DataFrame, order=("date", "city_id")) -> DataFrame:
    """Add ``position`` 0..n-1 in (date, city_id) order, and ``n``.

    The per-date count table has one row per calendar date, so the running sum over it is
    small whatever the number of rows; the rank within a date spans at most one row per city.
    """
    date_col, tie = order
    per_date = rows.groupBy(date_col).agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_date.select(
        date_col,
        F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("n"),
    )
    within = F.row_number().over(Window.partitionBy(date_col).orderBy(tie)) - 1
    return rows.join(F.broadcast(offsets), date_col).withColumn("position", (F.col("_offset") + within).cast("bigint")).drop("_offset")


def fold_assignment(positioned: DataFrame, folds: int = S.CV_FOLDS) -> DataFrame:
    """Add ``valid_fold``: the fold (0..folds-1) that validates the row, or null.

    With ``s = n div (folds + 1)``, fold ``i`` validates positions
    ``[n - (folds - i) * s, n - (folds - 1 - i) * s)`` and trains on all earlier positions.
    """
    s = F.floor(F.col("n") / (folds + 1))
    start = F.col("n") - s * folds
    fold = F.when((s > 0) & (F.col("position") >= start), F.floor((F.col("position") - start) / s))
    return positioned.withColumn("valid_fold", fold.cast("int")).withColumn("_fold_start", start.cast("bigint")).withColumn(
        "_fold_size", s.cast("bigint"))




def fold_summary(train: DataFrame, folds: int = S.CV_FOLDS) -> DataFrame:
    """One row per fold: training and validation sizes and date ranges."""
    assigned = fold_assignment(with_positions(train), folds)
    spark = train.sparkSession
    fold_ids = spark.range(folds).select(F.col("id").cast("int").alias("fold"))
    rows = assigned.select("date", "position", "valid_fold", "_fold_start", "_fold_size")
    # A row trains fold i when its position is before fold i's first validation position.
    exploded = rows.withColumn(
        "_train_folds",
        F.filter(F.sequence(F.lit(0), F.lit(folds - 1)),
                 lambda i: F.col("position") < F.col("_fold_start") + F.col("_fold_size") * i),
    )
    train_stats = exploded.select("date", F.explode("_train_folds").alias("fold")).groupBy("fold").agg(
        F.count(F.lit(1)).alias("train_rows"), F.min("date").alias("train_first"), F.max("date").alias("train_last"))
    valid_stats = rows.where(F.col("valid_fold").isNotNull()).groupBy(F.col("valid_fold").alias("fold")).agg(
        F.count(F.lit(1)).alias("valid_rows"), F.min("date").alias("valid_first"), F.max("date").alias("valid_last"))
    out = fold_ids.join(train_stats, "fold", "left").join(valid_stats, "fold", "left").orderBy("fold")
    return out.select(
        "fold",
        F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        "train_first", "train_last", "valid_first", "valid_last",
    )
