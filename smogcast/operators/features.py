"""Feature table: next-day targets, AQI lags, rolling statistics and calendar fields.

All window columns share one window specification (city by date), so the optimizer plans a
single shuffle and sort for all of them. Windows count rows, and the city-day series has one
row per consecutive day, so "k rows back" is "k days back".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.functions.calendar import calendar_columns
from smogcast.operators.series import series_window

FEATURE_COLUMNS = (
    ("city_id", "city", "state", "date", "aqi", "aqi_bucket", "season")
    + S.MODELLED_POLLUTANTS
    + S.LAG_COLUMNS
    + S.ROLLING_COLUMNS
    + S.CALENDAR_COLUMNS
    + S.TARGET_COLUMNS
)


def _rolling(stat: str, w: int) -> Column:
    frame = series_window().rowsBetween(1 - w, 0)
    full = F.count("aqi").over(frame) == w
    value = F.avg("aqi") if stat == "mean" else F.stddev_samp("aqi")
    return F.when(full, value.over(frame))


def add_features(city_day: DataFrame) -> DataFrame:
    """Every feature column on every city-day row, before rows with gaps are dropped."""
    cal = calendar_columns("date")
    cols = {
        "target_aqi": F.lead("aqi", 1).over(series_window()),
        "target_bucket": F.lead("aqi_bucket", 1).over(series_window()),
    }
    for k in S.LAGS:
        cols[f"aqi_lag_{k}"] = F.lag("aqi", k).over(series_window())
    for w in S.ROLLING_WINDOWS:
        for stat in ("mean", "std"):
            cols[f"aqi_roll_{stat}_{w}"] = _rolling(stat, w)
    cols.update(cal)
    out = city_day.select("*", *[c.alias(n) for n, c in cols.items()])
    return out.select(*FEATURE_COLUMNS)


def structural_complete(df: DataFrame) -> Column:
    cond = F.lit(True)
    for c in S.STRUCTURAL_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def assemble(pre_drop: DataFrame) -> DataFrame:
    """Keep rows whose lags, rolling values and targets all exist; pollutant nulls remain."""
    return pre_drop.where(structural_complete(pre_drop)).select(*FEATURE_COLUMNS)


def scorable(pre_drop: DataFrame) -> DataFrame:
    """Rows that can be forecast from: as :func:`assemble`, but tomorrow's values need not be known yet."""
    inputs = [c for c in S.STRUCTURAL_COLUMNS if not c.startswith("target_")]
    return pre_drop.dropna(subset=inputs).select(*FEATURE_COLUMNS)


def build_features(city_day: DataFrame) -> DataFrame:
    """City-day series → feature table (one row per city-day with aqi on days T-7 ... T+1)."""
    return assemble(add_features(city_day))
