"""Boosted trees that share their passes: the chosen splits, independence of layout, and fits side by side."""

from dataclasses import replace

import numpy as np
import pandas as pd

from smogcast.models.boosting import BINS, DEPTHWISE, SHALLOW, Settings, _cell_sums, _gradients, grow, score_rows


def _rows(spark, x, y, data=0):
    frame = pd.DataFrame({"data": data, "x": [list(map(float, r)) for r in x], "y": y.astype(float), "w": 1.0})
    return spark.createDataFrame(frame, "data int, x array<double>, y double, w double")


def _best_cut(x, y):
    """The split with the least squared error, by trying all."""
    tried = [(((y[x[:, j] <= c] - y[x[:, j] <= c].mean()) ** 2).sum() + ((y[x[:, j] > c] - y[x[:, j] > c].mean()) ** 2).sum(), j, c)
             for j in range(x.shape[1]) for c in np.unique(x[:, j])[:-1]]
    return min(tried)[1:]


def test_first_split_and_leaf_means_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 40, (120, 3))
    y = np.where(x[:, 1] > 17, 30, -10) + rng.integers(0, 5, 120)
    start = [float(y.mean())]
    trees = grow(_rows(spark, x, y), [Settings(rounds=1, rate=1.0, depth=1)], [start], 3)[0].trees
    feature, cut = _best_cut(x, y)
    assert (trees[0][1][0], trees[0][2][0]) == (feature, cut)
    below = x[:, feature] <= cut
    expected = np.where(below, y[below].mean(), y[~below].mean())
    np.testing.assert_allclose(score_rows(start, trees, x)[:, 0], expected, atol=1e-4)


def test_fits_side_by_side_equal_fits_alone_in_any_layout(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 3))
    y = (x[:, 0] > 0) + (x[:, 1] * x[:, 0] > 0.2)
    settings = Settings(rounds=12, rate=0.3, leaves=6, min_rows=5)
    start = [0.0, 0.0, 0.0]
    alone = grow(_rows(spark, x, y).coalesce(1), [settings], [start], 3)[0].trees
    # Passes by level until few rows are left give the same trees as whole trees in one task.
    assert grow(_rows(spark, x, y).repartition(3), [replace(settings, rounds=3)], [start], 3, task_rows=40)[0].trees == alone[:9]
    half = _rows(spark, x[:150], y[:150], data=1)
    both = grow(_rows(spark, x, y).repartition(5).union(half), [settings, Settings(rounds=2, depth=2)], [start, start], 3)
    assert both[0].trees == alone
    assert len(both[1].trees) == 2 * 3
    assert all(tree[1].count(-1) <= 6 for tree in alone)
    assert (score_rows(start, alone, x).argmax(axis=1) == y).mean() > 0.95


def test_fits_share_a_table_whatever_its_size(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(240, 4))
    rows = _rows(spark, x, x[:, 0] * 10 + rng.normal(size=240)).union(_rows(spark, x[:90], x[:90, 1], data=1)).repartition(4)
    settings = [Settings(rounds=4, leaves=5, subsample=0.7, colsample=0.5), DEPTHWISE, Settings(rounds=3, depth=2), SHALLOW]
    settings = [replace(s, rounds=min(s.rounds, 12)) for s in settings]
    start, tables = [[0.0], [1.0], [0.5], [0.0]], [0, 0, 1, 0]
    in_one_task = grow(rows, settings, start, 4, tables)
    in_passes = grow(rows, settings, start, 4, tables, task_rows=30)
    assert [g.trees for g in in_one_task] == [g.trees for g in in_passes]
    assert all(g.seconds > 0 for g in in_one_task)
    assert [len(g.trees) for g in in_one_task] == [4, 12, 3, 12]


def test_one_task_grows_all_rounds_of_a_middling_table(spark):
    day = np.arange(60_000)
    found = grow(_rows(spark, day[:, None] % 50, day % 50), [Settings(rounds=2, depth=3)], [[0.0]], 1)[0]
    assert found.seconds is not None and len(found.trees) == 2


def test_sums_by_bin_are_exact_for_any_weights_and_only_for_allowed_inputs():
    rng = np.random.default_rng(9)
    bins = rng.integers(0, BINS, (500, 3)).astype(np.uint8)
    groups = [np.arange(0, 200), np.arange(0, 0), np.arange(300, 500)]
    for weight in (1.0, 2.0**30):  # the large weight leaves no room for the row count beside the sum
        gradients = np.stack(_gradients(rng.normal(size=(500, 2)), rng.integers(0, 2, 500), np.full(500, weight)))[:, :, 0]
        found = _cell_sums(groups, bins, gradients, np.array([True, False, True]))
        expected = np.zeros((3, 3, 3, BINS))
        for slot, rows in enumerate(groups):
            for j in (0, 2):
                for i, values in enumerate((*gradients[:, rows], 1)):
                    np.add.at(expected[i, slot, j], bins[rows, j], values)
        np.testing.assert_array_equal(found, expected)
