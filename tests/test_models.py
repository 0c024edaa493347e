"""Forecasters against NumPy references on a small made-up feature table."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from smogcast.models.prep import fit_preparation

TYPES = {"city_id": "string", "city": "string", "state": "string", "date": "date", "aqi_bucket": "string",
         "season": "string", "target_bucket": "string", "month": "int", "day_of_year": "int", "day_of_week": "int",
         "is_weekend": "int"}


def _design(prep, df, order=("city_id", "date")):
    rows = prep.transform(df, as_array="_x").orderBy(*order).select("_x", "target_aqi", "target_bucket").collect()
    return (np.array([r["_x"] for r in rows]), np.array([r["target_aqi"] for r in rows]),
            [r["target_bucket"] for r in rows])


def _predictions(fitted, test, col="prediction"):
    return [r[col] for r in fitted.predict(test).orderBy("city_id", "date").select(col).collect()]


def test_preparation_statistics(spark):
    df = spark.createDataFrame([(1.0, 5.0, None, "Winter"), (2.0, 5.0, None, "Summer"), (3.0, 5.0, None, "Winter"),
                                (10.0, 5.0, None, None)], "a double, b double, c double, season string")
    prep = fit_preparation(df, inputs=("a", "b", "c"))
    assert prep.median["a"] == 2.5 and prep.median["c"] is None
    assert prep.scale("b") == 1.0 and prep.used_inputs == ["a", "b"]
    assert prep.seasons == ["Summer", "Winter"]
    assert prep.std["a"] == pytest.approx(np.std([1.0, 2.0, 3.0, 10.0]))


def _coordinate_descent(x, y, l1, l2, iters=20000):
    """Minimise (1/2n)|y - b - xw|^2 + l1|w|_1 + (l2/2)|w|^2 by cyclic coordinate descent."""
    n, d = x.shape
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.zeros(d)
    sq = (xc ** 2).sum(axis=0) / n
    r = yc.copy()
    for _ in range(iters):
        old = w.copy()
        for j in range(d):
            if sq[j] == 0:
                continue
            r += xc[:, j] * w[j]
            rho = xc[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - l1, 0) / (sq[j] + l2)
            r -= xc[:, j] * w[j]
        if np.max(np.abs(w - old)) < 1e-12:
            break
    return w, ym - xm @ w
