"""Metrics from confusion counts (published matrix), regression scores, exact quantiles."""

from __future__ import annotations

import random

import numpy as np
import pytest
from smogcast.operators import metrics as M
from smogcast.operators.quantiles import exact_quantiles

# Published hold-out confusion matrix of the balanced logistic model (rows actual, columns predicted).
GOLDEN = [
    [6780, 865, 46, 6, 2, 14],
    [4126, 10200, 1758, 165, 21, 18],
    [214, 3088, 9426, 2568, 309, 120],
    [10, 64, 714, 2122, 744, 199],
    [10, 25, 79, 691, 1544, 453],
    [5, 5, 5, 29, 40, 129],
]


def test_confusion_lists_every_cell(spark):
    df = spark.createDataFrame([("a", "Good", "Poor"), ("a", "Good", "Poor"), ("b", "Severe", "Severe")],
                               "run string, obs string, pred string")
    conf = M.confusion(df, "obs", "pred", by=["run"])
    assert conf.count() == 72
    got = {(r["run"], r["actual"], r["predicted"]): r["count"] for r in conf.where("count > 0").collect()}
    assert got == {("a", "Good", "Poor"): 2, ("b", "Severe", "Severe"): 1}


def test_regression_scores(spark):
    rng = np.random.default_rng(3)
    y = rng.normal(100, 30, 200)
    p = y + rng.normal(0, 10, 200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, p double")
    s = M.regression_scores(df, "y", "p").first()
    assert s["mae"] == pytest.approx(np.mean(np.abs(y - p)))
    assert s["rmse"] == pytest.approx(np.sqrt(np.mean((y - p) ** 2)))
    assert s["r2"] == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2))
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "y double, p double")
    assert M.regression_scores(const, "y", "p").first()["r2"] is None


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(11)
    rows = [(g, float(rng.choice([rng.randint(0, 50), 7]))) for g in ("a", "b", "c") for _ in range(rng.randint(1, 400))]
    rows += [("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.25, 0.5, 0.75)
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for gg, v in rows if gg == g])
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(np.quantile(vals, p))
    assert "d" not in got
    one = exact_quantiles(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double"), "v", (0.5,)).first()
    assert one["q0"] == 2.5 and one["n"] == 4


def test_exact_quantiles_of_odd_values(spark):
    values = [-1e300, -2.5, -0.0, 0.0, 5e-324, 1.0, 1.0000000000000002, 1e300, float("inf")]
    rows = [(None, v) for v in values] + [("x", -3.0), ("x", -1.0), ("x", None), ("all null", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [i / 8 for i in range(9)]
    got = {r["g"]: list(r)[1:] for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    assert got == {None: [9, *values], "x": [2, *(-3 + 2 * p for p in probs)]}
    assert tuple(exact_quantiles(df.where("g = 'all null'"), "v", (0.5,)).first()) == (0, None)
