"""Ridge regression from cross-product sums, for many penalties or many training sets at once.

One pass adds up the products of all pairs of prepared inputs and the target. The sums of partitions
add up to those of the table, whatever its size, and hold all that ridge needs: one decomposition of
them gives the solution for every penalty. Predictions are plain column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.models.base import TARGET
from smogcast.models.prep import Preparation, fit_preparation


@dataclass
class Ridge:
    """A fitted line over prepared inputs; without training rows there is none, and predictions are null."""

    prep: Preparation
    rows: int
    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    def prediction(self) -> Column:
        if not self.rows:
            return F.lit(None).cast("double")
        terms = [x * F.lit(w) for x, w in zip(self.prep.expressions(), self.weights)]
        return reduce(Column.__add__, terms, F.lit(self.intercept))


def cross_products(rows: DataFrame, columns: Sequence[Column]) -> np.ndarray:
    """The sums of the products of all pairs of ``columns`` over all rows, as a symmetric matrix."""
    size = len(columns)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                total += x.T @ x
        yield pd.DataFrame({"place": np.arange(size * size), "total": total.ravel()})

    parts = rows.select(F.array(*columns).alias("x")).mapInPandas(add, "place int, total double")
    result = np.zeros(size * size)
    for r in parts.groupBy("place").agg(F.sum("total").alias("total")).collect():
        result[r["place"]] = r["total"]
    return result.reshape(size, size)


def fit_penalties(train: DataFrame, alphas: Sequence[float], prep: Preparation | None = None, target: str = TARGET) -> list[Ridge]:
    """The ridge solution for each penalty, all from one pass; the intercept is not penalised.

    Rows without a target are left out.
    """
    train = train.where(F.col(target).isNotNull())
    prep = prep or fit_preparation(train)
    sums = cross_products(train, [F.lit(1.0), *prep.expressions(), F.col(target).cast("double")])
    n = sums[0, 0]
    if not n:
        return [Ridge(prep, 0) for _ in alphas]
    mean = sums[0] / n
    centred = sums - n * np.outer(mean, mean)
    values, axes = np.linalg.eigh(centred[1:-1, 1:-1])
    along = axes.T @ centred[1:-1, -1]
    found = []
    for alpha in alphas:
        weights = axes @ (along / (np.maximum(values, 0) + alpha))
        found.append(Ridge(prep, int(n), float(mean[-1] - mean[1:-1] @ weights), tuple(map(float, weights))))
    return found
