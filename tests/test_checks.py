"""Validations flag broken stage tables; results do not depend on row order or partitioning."""

from __future__ import annotations

import datetime as dt

import pytest

from smogcast.operators import checks


def _report(df):
    return {(r["stage"], r["check"]): r["violations"] for r in df.collect()}


def test_city_day_checks_flag_gaps_duplicates_and_labels(spark):
    rows = [("X, S", dt.date(2020, 1, 1), 50.0, "Good"), ("X, S", dt.date(2020, 1, 1), 50.0, "Good"),
            ("X, S", dt.date(2020, 1, 4), None, "Good"), ("Y, S", dt.date(2020, 1, 1), 10.0, "Good")]
    df = spark.createDataFrame(rows, "city_id string, date date, aqi double, aqi_bucket string")
    got = _report(checks.check_city_day(df, min_days=2))
    assert got[("city_day", "duplicate_key")] == 1
    assert got[("city_day", "missing_dates")] == 2
    assert got[("city_day", "label_mismatch")] == 1
    assert got[("city_day", "thin_city")] == 1
    with pytest.raises(checks.ValidationError):
        checks.enforce(checks.check_city_day(df, min_days=2))


def test_station_day_checks_flag_range_and_nulls(spark):
    rows = [(None, "st", dt.date(2020, 1, 1), 501.0), ("C", "st", dt.date(2020, 1, 2), -1.0),
            ("C", "st", dt.date(2020, 1, 3), 250.0)]
    df = spark.createDataFrame(rows, "city string, station string, date date, aqi double")
    got = _report(checks.check_station_day(df))
    assert got[("station_day", "aqi_out_of_range")] == 2 and got[("station_day", "null_city")] == 1
    assert got[("station_day", "empty")] == 0 and got[("station_day", "duplicate_key")] == 0


def test_empty_table_is_flagged(spark):
    df = spark.createDataFrame([], "city string, station string, datetime timestamp_ntz")
    assert _report(checks.check_hourly(df))[("hourly", "empty")] == 1
