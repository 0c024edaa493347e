"""Stage validations as data: each check returns ``(stage, check, violations)`` rows.

Every stage's checks are computed in one aggregate pass (plus one grouped pass for key
uniqueness), never by collecting rows. ``enforce`` turns a report into an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogcast.functions import standards as S
from smogcast.functions.calendar import calendar_columns

REPORT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType(), False),
    T.StructField("check", T.StringType(), False),
    T.StructField("violations", T.LongType(), False),
])

# Checks that describe the data rather than flag an error.
INFORMATIONAL = {("features", "pollutant_nulls")}


class ValidationError(AssertionError):
    """A stage table failed one of its checks."""


def _report(stage: str, checks: dict[str, Column], df: DataFrame) -> DataFrame:
    row = df.agg(*[F.coalesce(c.cast("bigint"), F.lit(0)).alias(name) for name, c in checks.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return row.select(F.lit(stage).alias("stage"),
                      F.expr(f"stack({len(checks)}, {stack}) AS (check, violations)"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-row frame: rows minus distinct keys (0 when the key is unique)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_key"))


def _with_duplicates(stage: str, base: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    dup = duplicate_keys(df, keys).select(F.lit(stage).alias("stage"), F.lit("duplicate_key").alias("check"),
                                          F.col("duplicate_key").alias("violations"))
    return base.unionByName(dup)


def check_hourly(hourly: DataFrame) -> DataFrame:
    """Non-empty, city present, (station, datetime) unique."""
    base = _report("hourly", {
        "empty": F.when(F.count(F.lit(1)) == 0, 1).otherwise(0),
        "null_city": F.count_if(F.col("city").isNull()),
    }, hourly)
    return _with_duplicates("hourly", base, hourly, ["station", "datetime"])


def check_station_day(station_day: DataFrame) -> DataFrame:
    """Non-empty, city present, (station, date) unique, AQI within 0..500."""
    aqi = F.col("aqi")
    base = _report("station_day", {
        "empty": F.when(F.count(F.lit(1)) == 0, 1).otherwise(0),
        "null_city": F.count_if(F.col("city").isNull()),
        "aqi_out_of_range": F.count_if(aqi.isNotNull() & ((aqi < S.INDEX_MIN) | (aqi > S.INDEX_MAX))),
    }, station_day)
    return _with_duplicates("station_day", base, station_day, ["station", "date"])


def city_day_stats(city_day: DataFrame) -> DataFrame:
    """Per city: labelled days, rows, distinct dates and span (for the gap and history checks)."""
    return city_day.groupBy("city_id").agg(
        F.count("aqi").alias("labelled"),
        F.count_distinct("date").alias("dates"),
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("span"),
    )


def check_city_day(city_day: DataFrame, min_days: int = S.MIN_LABELLED_DAYS) -> DataFrame:
    """Non-empty, unique, >= ``min_days`` labelled days per city, gap-free, value and label null together."""
    base = _report("city_day", {
        "empty": F.when(F.count(F.lit(1)) == 0, 1).otherwise(0),
        "label_mismatch": F.count_if(F.col("aqi").isNull() != F.col("aqi_bucket").isNull()),
    }, city_day)
    per_city = city_day_stats(city_day).agg(
        F.count_if(F.col("labelled") < min_days).alias("thin_city"),
        F.sum(F.col("span") - F.col("dates")).alias("missing_dates"),
    )
    per_city = per_city.select(F.lit("city_day").alias("stage"),
                               F.expr("stack(2, 'thin_city', thin_city, 'missing_dates', missing_dates) AS (check, violations)"))
    per_city = per_city.select("stage", "check", F.coalesce(F.col("violations").cast("bigint"), F.lit(0)).alias("violations"))
    return _with_duplicates("city_day", base.unionByName(per_city), city_day, ["city_id", "date"])


def check_consecutive(df: DataFrame, entity: str = "city_id", date: str = "date") -> int:
    """Number of rows whose date is not the day after the entity's previous row."""
    w = Window.partitionBy(entity).orderBy(date)
    gaps = df.select(F.datediff(F.col(date), F.lag(date).over(w)).alias("_gap"))
    return gaps.select(F.count_if(F.col("_gap").isNotNull() & (F.col("_gap") != 1)).alias("n")).first()["n"]


def check_features(features: DataFrame) -> DataFrame:
    """Non-empty, unique, no structural nulls; the pollutant-null count is informational."""
    structural = F.lit(False)
    for c in S.STRUCTURAL_COLUMNS:
        structural = structural | F.col(c).isNull()
    pollutant = F.lit(False)
    for c in S.MODELLED_POLLUTANTS:
        pollutant = pollutant | F.col(c).isNull()
    base = _report("features", {
        "empty": F.when(F.count(F.lit(1)) == 0, 1).otherwise(0),
        "structural_nulls": F.count_if(structural),
        "pollutant_nulls": F.count_if(pollutant),
    }, features)
    return _with_duplicates("features", base, features, ["city_id", "date"])


def check_split(features: DataFrame, cutoff=S.CUTOFF_DATE) -> DataFrame:
    """Rows that the split puts on the wrong side of the cutoff, on both sides or on none."""
    from smogcast.operators.split import test_rows, train_rows

    return check_parts(train_rows(features, cutoff), test_rows(features, cutoff), features, cutoff)


def check_parts(train: DataFrame, test: DataFrame, features: DataFrame, cutoff=S.CUTOFF_DATE) -> DataFrame:
    """The same for given parts of ``features``."""
    dated = (train.select("date", F.lit(1).alias("side")).unionAll(test.select("date", F.lit(2).alias("side")))
             .unionAll(features.where(F.col("date").isNotNull()).select("date", F.lit(0).alias("side"))))
    late = F.col("date") >= F.lit(cutoff)
    wrong = F.count_if((F.col("side") == 1) & late) + F.count_if((F.col("side") == 2) & ~late)
    lost = F.abs(F.count_if(F.col("side") == 0) - F.count_if(F.col("side") > 0))
    return _report("split", {"misplaced": wrong + lost}, dated)


def check_calendar(features: DataFrame) -> DataFrame:
    """Calendar fields of the feature table checked for range, nulls and agreement with the date."""
    cal = calendar_columns("date")
    m, doy, dow, wk, season = (F.col(c) for c in ("month", "day_of_year", "day_of_week", "is_weekend", "season"))
    expected_season = cal["season"]
    checks = {
        "month_range": F.count_if(m.isNull() | (m < 1) | (m > 12)),
        "day_of_year_range": F.count_if(doy.isNull() | (doy < 1) | (doy > 366)),
        "day_of_week_range": F.count_if(dow.isNull() | (dow < 0) | (dow > 6)),
        "weekend_flag": F.count_if(
            wk.isNull() | dow.isNull() | (wk != F.when(dow >= 5, 1).otherwise(0))),
        "season_map": F.count_if(~season.eqNullSafe(
            F.get(F.array(*[F.lit(s) for s in _season_by_month()]), m.cast("int") - 1)) | season.isNull()),
        "date_agreement": F.count_if(
            ~(m.eqNullSafe(cal["month"]) & doy.eqNullSafe(cal["day_of_year"]) & dow.eqNullSafe(cal["day_of_week"])
              & wk.eqNullSafe(cal["is_weekend"]) & season.eqNullSafe(expected_season))),
    }
    row = features.agg(*[F.coalesce(c.cast("bigint"), F.lit(0)).alias(n) for n, c in checks.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in checks)
    return row.select(F.expr(f"stack({len(checks)}, {stack}) AS (check, violations)"))


def _season_by_month() -> list[str]:
    by_month = [""] * 12
    for name, months in S.SEASON_MONTHS.items():
        for mo in months:
            by_month[mo - 1] = name
    return by_month


def enforce(report: DataFrame, what: str = "stage") -> DataFrame:
    """Raise :class:`ValidationError` listing every failing, non-informational check."""
    rows = report.collect()
    failing = [r for r in rows if r["violations"] and (r["stage"], r["check"]) not in INFORMATIONAL]
    if failing:
        detail = ", ".join(f"{r['stage']}.{r['check']}={r['violations']}" for r in failing)
        raise ValidationError(f"{what} failed validation: {detail}")
    return report

