"""Reports must describe bad tables, not fail on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from smogcast.operators import checks
from smogcast.plans import cleaning


def _violations(report):
    return {r["check"]: r["violations"] for r in report.collect()}


def test_reports_answer_when_no_city_has_enough_history(spark, sf0001):
    summary = {r[0]: r for r in cleaning.table_summary(spark, sf0001).collect()}
    assert len(summary) >= 3
    report = [(r["stage"], r["check"], r["violations"]) for r in cleaning.quality_report(spark, sf0001).collect()]
    assert ("city_day", "empty", 1) in report


def test_split_check_finds_rows_on_the_wrong_side(spark):
    rows = spark.createDataFrame([(dt.date(2022, 3, 31),), (dt.date(2022, 4, 1),)], "date date")
    early, late = rows.where("date < '2022-04-01'"), rows.where("date >= '2022-04-01'")
    assert _violations(checks.check_parts(early, late, rows)) == {"misplaced": 0}
    assert _violations(checks.check_parts(late, early, rows)) == {"misplaced": 2}
    assert _violations(checks.check_parts(early, late.limit(0), rows)) == {"misplaced": 1}
    assert _violations(checks.check_split(rows)) == {"misplaced": 0}


def test_calendar_check_counts_impossible_months(spark):
    days = spark.createDataFrame([(dt.date(2023, 1, 2),)] * 4, "date date")
    rows = days.select("date", F.lit(2).alias("day_of_year"), F.lit(0).alias("day_of_week"), F.lit(0).alias("is_weekend"),
                       F.lit("Winter").alias("season"), F.explode(F.array(*map(F.lit, (0, 1, 13, -1)))).alias("month")).distinct()
    found = _violations(checks.check_calendar(rows))
    assert found["month_range"] == 3
    assert found["season_map"] >= 3
