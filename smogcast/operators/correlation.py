"""Pearson correlations of many pairs of columns, in one pass and without nulls of either side.

Each task keeps, for every pair, the count, the means and the sums of squared and multiplied deviations of
the rows where both columns have a value. These moments are merged on the executors, by the distance
of each task's means from the common ones, so large values lose no digits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MOMENTS = ["n", "mean_a", "mean_b", "aa", "bb", "ab"]


def _batch_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """One row of moments for each column of ``x`` against ``y``; NaN is no value."""
    x, y = x[~np.isnan(y)], y[~np.isnan(y), None]
    if not len(y):
        return np.zeros((x.shape[1], len(_MOMENTS)))
    both = ~np.isnan(x)
    n = both.sum(axis=0)

    def deviations(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Measured from one of the values first, so that equal values deviate by exactly nothing.
        start = values[both.argmax(axis=0), np.arange(x.shape[1])]
        moved = np.where(both, values - start, 0)
        mean = moved.sum(axis=0) / np.maximum(n, 1)
        return np.where(n, start + mean, 0), np.where(both, moved - mean, 0)

    (mean_a, a), (mean_b, b) = deviations(x), deviations(np.broadcast_to(y, x.shape))
    return np.column_stack([n, mean_a, mean_b, (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)])


def _merged(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    n1, n2 = one[:, 0], two[:, 0]
    n = np.maximum(n1 + n2, 1)
    apart_a, apart_b = two[:, 1] - one[:, 1], two[:, 2] - one[:, 2]
    apart = np.column_stack([apart_a * apart_a, apart_b * apart_b, apart_a * apart_b]) * (n1 * n2 / n)[:, None]
    means = one[:, 1:3] + np.column_stack([apart_a, apart_b]) * (n2 / n)[:, None]
    return np.column_stack([n1 + n2, np.where(n1[:, None] > 0, means, two[:, 1:3]), one[:, 3:] + two[:, 3:] + apart])


def correlations(df: DataFrame, partners: Mapping[str, Sequence[str]]) -> DataFrame:
    """``a, b, r, n`` for each column ``b`` and each of its partners ``a``.

    ``n`` counts the rows where both have a value (NaN is none). ``r`` is null with fewer than two such
    rows or where one side is constant on them. Without rows, every pair has ``n = 0``.
    """
    pairs = [(a, b) for b, columns in partners.items() for a in columns]
    needed = sorted({c for pair in pairs for c in pair})

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(pairs), len(_MOMENTS)))
        for batch in batches:
            found = [_batch_moments(batch[list(columns)].to_numpy(np.float64), batch[b].to_numpy(np.float64))
                     for b, columns in partners.items()]
            total = _merged(total, np.concatenate(found))
        yield pd.DataFrame(total, columns=_MOMENTS).assign(pair=range(len(pairs)))[lambda t: t["n"] > 0]

    parts = df.select(*(F.col(c).cast("double").alias(c) for c in needed)).mapInPandas(
        gather, ", ".join(f"{m} double" for m in _MOMENTS) + ", pair int")
    same = Window.partitionBy("pair")

    # A window can't refer to another one, so the first value is a column of its own.
    parts = parts.withColumns({f"start_{s}": F.min(f"mean_{s}").over(same) for s in "ab"})
    shift = {s: F.col(f"mean_{s}") - F.col(f"start_{s}") for s in "ab"}
    apart = parts.withColumns({f"d{s}": shift[s] - F.sum(F.col("n") * shift[s]).over(same) / F.sum("n").over(same) for s in "ab"})
    total = lambda s, t: F.sum(F.col(s + t) + F.col("n") * F.col(f"d{s}") * F.col(f"d{t}")).alias(s + t)
    sums = apart.groupBy("pair").agg(F.sum("n").cast("long").alias("n"), total("a", "a"), total("b", "b"), total("a", "b"))
    r = F.when(F.col("a") == F.col("b"), 1.0).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("ab") / F.sqrt("aa") / F.sqrt("bb"))))
    varies = (F.col("aa") > 0) & (F.col("bb") > 0)
    names = df.sparkSession.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "pair int, a string, b string")
    return names.join(sums, "pair", "left").select("a", "b", F.when(varies, r).alias("r"), F.coalesce("n", F.lit(0)).alias("n"))
