"""Linear regressors of tomorrow's AQI, with penalties stated as the usual textbook objectives.

* ridge  ``Σ(y − b − xw)² + α‖w‖²``, by MLlib. It scales penalties by the label's standard deviation
  and the row count, so that ``regParam = α σy / n``, with the population's σy;
* lasso  ``(1/2n)Σ(...)² + α‖w‖₁``;
* elastic net ``(1/2n)Σ(...)² + αρ‖w‖₁ + α(1−ρ)/2 ‖w‖²``.

Lasso and elastic net need only the sums of products of all inputs and the target. One pass over the rows
adds them up, and coordinate descent on that small matrix finds the minimum.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.models.base import TARGET, Fitted, prepared
from smogcast.models.prep import Preparation, fit_preparation
from smogcast.models.ridge import cross_products

LASSO_MODELS = ("reg_lasso", "reg_elastic_net")
MAX_SWEEPS = 100_000
TOLERANCE = 1e-12


def _label_stats(train: DataFrame) -> tuple[int, float]:
    r = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(TARGET).alias("s")).first()
    return int(r["n"]), float(r["s"] or 0.0)


def _predict_mllib(fitted: Fitted, df: DataFrame) -> DataFrame:
    x = fitted.prep.transform(df, drop_last_season=fitted.extra.get("drop_last_season", False))
    out = fitted.model.transform(x)
    return out.drop("features")


def _fit_mllib(name: str, estimator, train: DataFrame, prep: Preparation | None, drop_last_season: bool = False) -> Fitted:
    prep, x = prepared(train, prep, drop_last_season)
    model = estimator.setFeaturesCol("features").setLabelCol(TARGET).setPredictionCol("prediction").fit(x)
    return Fitted(name, "regression", prep, model, predict_fn=_predict_mllib,
                  extra={"drop_last_season": drop_last_season})


def fit_linear(train: DataFrame, prep: Preparation | None = None, **_) -> Fitted:
    """Ordinary least squares. One season indicator is dropped: with the intercept the full
    set is collinear, and any minimiser gives the same predictions."""
    est = LinearRegression(regParam=0.0, elasticNetParam=0.0, standardization=False, solver="normal",
                           fitIntercept=True)
    return _fit_mllib("reg_linear", est, train, prep, drop_last_season=True)


def fit_ridge(train: DataFrame, prep: Preparation | None = None, alpha: float = 1.0, **_) -> Fitted:
    # A constant input makes the normal equations singular; MLlib then iterates, up to this tolerance.
    n, sy = _label_stats(train)
    reg = alpha * sy / n if n else 0.0
    est = LinearRegression(regParam=reg, elasticNetParam=0.0, standardization=False, solver="normal",
                           fitIntercept=True, maxIter=5000, tol=1e-12)
    return _fit_mllib("reg_ridge", est, train, prep)


def _least(products: np.ndarray, target: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """The w that minimises ``½ w·Gw − c·w + l1 ‖w‖₁ + l2/2 ‖w‖²``, by cyclic coordinate descent."""
    w = np.zeros(len(target))
    for _ in range(MAX_SWEEPS):
        largest = 0.0
        for j in np.flatnonzero(np.diag(products) > 0):
            pull = target[j] - products[j] @ w + products[j, j] * w[j]
            new = np.sign(pull) * max(abs(pull) - l1, 0.0) / (products[j, j] + l2)
            largest = max(largest, abs(new - w[j]))
            w[j] = new
        if largest <= TOLERANCE * max(1.0, np.abs(w).max(initial=0.0)):
            break
    return w


def _fit_penalised(name: str, train: DataFrame, prep: Preparation | None, l1: float, l2: float) -> Fitted:
    prep = prep or fit_preparation(train)
    sums = cross_products(train.where(F.col(TARGET).isNotNull()), [F.lit(1.0), *prep.expressions(), F.col(TARGET).cast("double")])
    n = sums[0, 0]
    if not n:
        raise ValueError("there are no training rows")
    mean = sums[0] / n
    centred = sums / n - np.outer(mean, mean)
    w = _least(centred[1:-1, 1:-1], centred[1:-1, -1], l1, l2)
    model = {"intercept": float(mean[-1] - mean[1:-1] @ w), "weights": w.tolist()}
    return Fitted(name, "regression", prep, model, predict_fn=predict_line)


def predict_line(fitted: Fitted, df: DataFrame) -> DataFrame:
    """Add ``prediction``, a weighted sum of the prepared inputs."""
    terms = (x * F.lit(w) for x, w in zip(fitted.prep.expressions(), fitted.model["weights"]))
    return df.withColumn("prediction", reduce(Column.__add__, terms, F.lit(fitted.model["intercept"])))


def fit_lasso(train: DataFrame, prep: Preparation | None = None, alpha: float = 1.0, **_) -> Fitted:
    return _fit_penalised("reg_lasso", train, prep, alpha, 0.0)


def fit_elastic_net(train: DataFrame, prep: Preparation | None = None, alpha: float = 1.0, l1_ratio: float = 0.5,
                    **_) -> Fitted:
    return _fit_penalised("reg_elastic_net", train, prep, alpha * l1_ratio, alpha * (1 - l1_ratio))
