"""Pollution episodes on made-up days, and monthly forecast errors against the reference SQL."""

from __future__ import annotations

import datetime as dt

from smogcast.operators.audits import pollution_episodes
from smogcast.plans import evaluation
from tests.conftest import assert_same_rows, duck_rows


def test_episodes_end_at_better_unlabelled_and_missing_days(spark):
    day = lambda n: dt.date(2020, 12, 28) + dt.timedelta(days=n)
    buckets = ["Poor", "Severe", "Severe", "Good", "Very Poor", None, "Poor"]
    aqi = [210.0, 450.0, 450.0, 20.0, 310.0, None, 250.0]
    rows = [("a", day(i), aqi[i], buckets[i]) for i in range(7)] + [("a", day(8), 220.0, "Poor"), ("b", day(0), 205.0, "Poor")]
    found = pollution_episodes(spark.createDataFrame(rows, "city_id string, date date, aqi double, aqi_bucket string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", day(0), day(2), 3, 2, 450.0, day(1)), ("a", day(4), day(4), 1, 0, 310.0, day(4)),
        ("a", day(6), day(6), 1, 0, 250.0, day(6)), ("a", day(8), day(8), 1, 0, 220.0, day(8)),
        ("b", day(0), day(0), 1, 0, 205.0, day(0))]


def test_monthly_forecast_errors(spark, sf001):
    assert_same_rows(evaluation.forecast_error_by_month(spark, sf001), duck_rows(sf001, evaluation.FORECAST_ERROR_BY_MONTH_SQL),
                     key=["run_id", "model", "city_id", "target_month"])
