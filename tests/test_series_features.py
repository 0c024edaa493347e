"""Pooling, history threshold, grid, capped fill, feature windows, calendar, splits and folds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from smogcast.operators.split import fold_summary, split_part, with_positions, fold_assignment


def test_calendar_fields(spark):
    from smogcast.functions.calendar import calendar_columns

    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 12, 31),), (dt.date(2024, 7, 6),)], "date date")
    cal = calendar_columns("date")
    rows = df.select(*[c.alias(n) for n, c in cal.items()]).collect()
    assert (rows[0]["day_of_week"], rows[0]["season"], rows[0]["is_weekend"]) == (0, "Winter", 0)
    assert rows[1]["day_of_year"] == 366
    assert (rows[2]["day_of_week"], rows[2]["is_weekend"], rows[2]["season"]) == (5, 1, "Monsoon")


def test_split_wall(spark):
    df = spark.createDataFrame([(dt.date(2022, 3, 31),), (dt.date(2022, 4, 1),)], "date date")
    assert [r[0] for r in df.select(split_part(F.col("date"))).collect()] == ["train", "test"]


def test_folds_of_twenty_rows(spark):
    start = dt.date(2019, 1, 1)
    rows = [(f"c{i % 2}", start + dt.timedelta(days=i // 2)) for i in range(20)]
    train = spark.createDataFrame(rows, "city_id string, date date")
    assigned = fold_assignment(with_positions(train)).collect()
    valid = {}
    for r in assigned:
        if r["valid_fold"] is not None:
            valid.setdefault(r["valid_fold"], []).append(r["position"])
    assert {k: sorted(v) for k, v in valid.items()} == {
        0: [5, 6, 7], 1: [8, 9, 10], 2: [11, 12, 13], 3: [14, 15, 16], 4: [17, 18, 19]}
    summary = {r["fold"]: r for r in fold_summary(train).collect()}
    assert summary[0]["train_rows"] == 5 and summary[4]["train_rows"] == 17 and summary[4]["valid_rows"] == 3
    assert sorted(r["position"] for r in assigned) == list(range(20))
