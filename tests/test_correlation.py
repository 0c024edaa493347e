"""Correlations agree with NumPy for columns with gaps, large offsets and constant parts."""

from __future__ import annotations

import numpy as np
import pytest

from smogcast.operators.correlation import correlations


def test_correlations_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 4))
    x[:, 1] += x[:, 0]
    x[:, 2] = x[:, 2] * 1e-3 + 1e6
    x[:, 3] = np.where(x[:, 0] > 0, 0.1, x[:, 3])
    x[rng.random(x.shape) < 0.2] = np.nan
    names = ["p", "q", "far", "part"]
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) + ((0.3 if r[0] > 0 else None), None) for r in x]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*names, "constant", "empty"])).repartition(5)
    found = {(r["a"], r["b"]): r for r in correlations(df, {"q": names, "part": ["constant", "p"], "p": ["empty"]}).collect()}
    assert len(found) == 7
    for a in ("p", "far", "part"):
        both = x[~np.isnan(x[:, names.index(a)]) & ~np.isnan(x[:, 1])]
        assert found[a, "q"]["n"] == len(both)
        assert found[a, "q"]["r"] == pytest.approx(np.corrcoef(both[:, names.index(a)], both[:, 1])[0, 1], abs=1e-9)
    assert found["q", "q"]["r"] == 1
    # Where "constant" has a value, "part" doesn't vary either.
    assert found["constant", "part"]["r"] is None and found["constant", "part"]["n"] > 100
    assert tuple(found["empty", "p"])[2:] == (None, 0)
    assert [tuple(r) for r in correlations(df.limit(0), {"p": ["q"]}).collect()] == [("q", "p", None, 0)]
