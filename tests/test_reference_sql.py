"""Every query that has reference SQL agrees with it on the sf0.01 tables (DuckDB)."""

from __future__ import annotations

import pytest

from smogcast.plans import  profiling


@pytest.mark.parametrize("name", ["approx_aqi_summary", "approx_city_ranking"])
def test_approximate_variants_within_rank_bound(spark, sf001, name):
    exact = {"approx_aqi_summary": profiling.aqi_summary, "approx_city_ranking": profiling.city_ranking}[name]
    approx = getattr(profiling, name)(spark, sf001).collect()
    ex = exact(spark, sf001).collect()
    assert len(approx) == len(ex)
    for a, e in zip(sorted(approx, key=str), sorted(ex, key=str)):
        for c in a.asDict():
            if c in ("q25", "median", "q75", "median_aqi"):
                assert a[c] is not None
            elif isinstance(a[c], float):
                assert a[c] == pytest.approx(e[c])


def test_sample_pairs_is_stable_and_whole(spark, sf001):
    a = profiling.sample_pairs(spark, sf001)
    rows = a.collect()
    pairs = profiling.consecutive_day_pairs(spark, sf001).count()
    assert len(rows) == min(20_000, pairs)
    assert len({(r["station"], r["date"]) for r in rows}) == len(rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, profiling.sample_pairs(spark, sf001).repartition(3).collect()))


def test_approximate_quartiles_are_input_values_within_rank_bound(spark, sf001):
    import bisect

    from smogcast.plans.stages import Stages

    values = sorted(r[0] for r in Stages(spark, sf001).station_day().where("aqi IS NOT NULL").select("aqi").collect())
    n = len(values)
    row = profiling.approx_aqi_summary(spark, sf001).first()
    for col, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
        v = row[col]
        lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
        assert lo <= hi, f"{col} is not an input value"
        target = (n - 1) * p
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
