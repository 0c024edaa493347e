"""Trees and forests: depth without a limit, and the same trees whether or not a node fits into one task."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from smogcast.models import forest
from smogcast.models.prep import Preparation


def _days(spark, x, y):
    """Made-up rows with the inputs x0, x1, ..., already prepared."""
    frame = pd.DataFrame(x.astype(float), columns=[f"x{j}" for j in range(x.shape[1])])
    frame["date"] = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(len(x))]
    frame["city_id"], frame["season"], frame["y"] = "A, S", None, y.astype(float)
    inputs = [f"x{j}" for j in range(x.shape[1])]
    prep = Preparation(inputs, dict.fromkeys(inputs, 0.0), dict.fromkeys(inputs, 0.0), dict.fromkeys(inputs, 1.0))
    types = ", ".join(f"{c} double" for c in inputs)
    return spark.createDataFrame(frame, f"{types}, date date, city_id string, season string, y double"), prep


def _predicted(model, prep, rows, task="regression", classes=()):
    fitted = forest.Fitted("made up", task, prep, model, list(classes), forest.predict)
    return [r[-1] for r in fitted.predict(rows).select("date", "prediction").orderBy("date").collect()]


def test_a_tree_grows_as_deep_as_its_rows_need(spark):
    x = np.arange(45)[:, None]
    y = 2.0 ** np.arange(45)  # each best cut takes off the highest day, so the tree is about as deep as it has rows
    rows, prep = _days(spark, x, y)
    model = forest.grow(rows, prep, F.col("y"), F.lit(1.0), forest.Settings(1, 1, 1, 0, False, 1))
    np.testing.assert_allclose(_predicted(model, prep, rows), y, rtol=1e-9, atol=0.01)


def test_nodes_too_large_for_one_task_are_split_alike(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 90, (300, 1))  # with one input, no two splits are equally good
    y = x[:, 0] * 5 + rng.normal(size=300)
    rows, prep = _days(spark, x, y)
    settings = forest.Settings(4, 1, 1, 0, True, 7)
    whole, parted = (forest.grow(rows, prep, F.col("y"), F.lit(1.0), settings, task_rows=n) for n in (1000, 40))
    assert [len(t.feature) for t in whole["tops"]] == [1] * 4
    assert all(len(t.feature) > 5 for t in parted["tops"])
    np.testing.assert_allclose(_predicted(parted, prep, rows), _predicted(whole, prep, rows))
