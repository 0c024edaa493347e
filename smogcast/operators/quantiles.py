"""Exact quantiles with bounded memory, per group or over a whole column.

An exact percentile aggregate keeps every value of a group in one buffer. Here the values are never
gathered. Each becomes a whole number of 64 bits in the same order, and a radix selection finds the
wanted ranks: four passes count the rows by one digit of 16 bits each, among those rows that share the
digits found so far. A pass shuffles at most 65,536 counts per task, group and rank, whatever the
number of rows, and nothing but the number of open ranks reaches the driver.

The value at position (n - 1) * p is interpolated between the two order statistics around it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from smogcast.session import DEFAULT_BROADCAST_ROWS, materialize

DEFAULT_ACCURACY = 10_000
DIGIT_BITS = 16
_LOW_BITS = np.int64(2**63 - 1)


def _flip(bits: np.ndarray) -> np.ndarray:
    """Turn the bits of doubles into whole numbers of the same order, or back."""
    return np.where(bits < 0, bits ^ _LOW_BITS, bits)


@F.pandas_udf(LongType())
def _ordered(values: pd.Series) -> pd.Series:
    x = values.to_numpy(np.float64) + 0.0  # makes -0.0 equal 0.0
    return pd.Series(_flip(np.where(np.isnan(x), np.nan, x).view(np.int64)))


@F.pandas_udf(DoubleType())
def _value(ordered: pd.Series) -> pd.Series:
    return pd.Series(_flip(ordered.to_numpy(np.int64)).view(np.float64))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by`` (one row without groups): ``n`` and ``q0, q1, ...`` for ``probs``.

    Null values are ignored and NaN is the largest value; a group without values is absent (one row of
    nulls and ``n = 0`` without groups). ``df`` is computed once.
    """
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
    keys = materialize(df.where(F.col(value).isNotNull()).select(
        group.alias("group"), _ordered(F.col(value).cast("double")).alias("bits")), "quantile-keys")
    sides = [(side((F.col("n") - 1) * F.lit(float(p)))).cast("long") for p in probs for side in (F.floor, F.ceil)]

    def digit_at_rank(counts: DataFrame, *together: str) -> DataFrame:
        """The digit in which each rank falls; ``left`` becomes the rank among the rows that have it."""
        upto = F.sum("rows").over(Window.partitionBy(*together).orderBy("digit"))
        found = counts.withColumn("before", upto - F.col("rows"))
        if "n" not in counts.columns:
            found = found.withColumn("n", F.sum("rows").over(Window.partitionBy(*together))).withColumn(
                "rank", F.explode(F.array_distinct(F.array(*sides)))).withColumn("left", F.col("rank"))
        return found.where((F.col("left") >= F.col("before")) & (F.col("left") < F.col("before") + F.col("rows"))).select(
            "group", "n", "rank", (F.col("left") - F.col("before")).alias("left"), F.col("digit").alias("prefix"))

    shifts = range(64 - DIGIT_BITS, -1, -DIGIT_BITS)
    first = keys.groupBy("group", F.shiftright("bits", shifts[0]).alias("digit")).agg(F.count("*").alias("rows"))
    ranks = materialize(digit_at_rank(first, "group"), "quantile-ranks")
    few = ranks.count() <= DEFAULT_BROADCAST_ROWS  # later passes have as many ranks as the first
    for shift in shifts[1:]:
        rows = keys.select("group", F.shiftright("bits", shift + DIGIT_BITS).alias("prefix"), F.shiftright("bits", shift).alias("digit"))
        counts = rows.join(F.broadcast(ranks) if few else ranks, ["group", "prefix"]).groupBy(
            "group", "n", "rank", "left", "digit").agg(F.count("*").alias("rows"))
        ranks = digit_at_rank(counts, "group", "rank")

    at = lambda side: F.max(F.when(F.col("rank") == side, F.col("value")))
    ends = ranks.withColumn("value", _value("prefix")).groupBy("group", "n").agg(
        *(at(side).alias(f"end{i}") for i, side in enumerate(sides)))
    quantiles = []
    for i, p in enumerate(probs):
        low, high, position = F.col(f"end{2 * i}"), F.col(f"end{2 * i + 1}"), (F.col("n") - 1) * F.lit(float(p))
        between = low + (high - low) * (position - F.floor(position))
        quantiles.append(F.when(low == high, low).otherwise(between).alias(f"q{i}"))
    if by:
        return ends.select(*(F.col("group")[c].alias(c) for c in by), "n", *quantiles)
    nothing = df.sparkSession.range(1).select(F.lit(0).alias("all"))
    whole = nothing.join(ends.select(F.col("group.all").alias("all"), "n", *quantiles), "all", "left").drop("all")
    return whole.fillna(0, "n")


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``percentile_approx`` per group: input values whose rank is within n / accuracy of the target."""
    by = list(by)
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
