"""Audits of the cleaning and feature steps: gaps, fill effect, null runs, drop reasons,
funnel, independent rebuilds (leakage audit, table diff).

Inputs from pooling on have at most one row per (city, day), so every table here is
bounded by cities × calendar days; all work is still expressed as Spark aggregates,
windows and joins, never as driver loops over rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogcast.functions import standards as S
from smogcast.functions.calendar import calendar_columns
from smogcast.operators.features import FEATURE_COLUMNS
from smogcast.operators.series import CityDaySteps


def _stack(row: DataFrame, names: Sequence[str], key: str, value: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return row.select(F.expr(f"stack({len(names)}, {pairs}) AS ({key}, {value})"))


def grid_gaps(thick: DataFrame) -> DataFrame:
    """Per modelled city: first and last labelled day, expected, present and missing days."""
    g = thick.groupBy("city_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("actual"),
    )
    expected = (F.datediff("last_date", "first_date") + 1).cast("bigint")
    return g.select(
        "city_id", "first_date", "last_date", expected.alias("expected"),
        F.col("actual").cast("bigint").alias("actual"),
        (expected - F.col("actual")).cast("bigint").alias("missing"),
        (expected == F.col("actual")).alias("complete"),
    )


def worst_gap_cities(gaps: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` cities by missing days and the city with the most days (ties: smaller city_id)."""
    missing = gaps.orderBy(F.col("missing").desc(), F.col("city_id")).limit(k).select(
        F.lit("missing").alias("list"), "city_id", F.col("missing").alias("value"))
    most = gaps.orderBy(F.col("actual").desc(), F.col("city_id")).limit(1).select(
        F.lit("rows").alias("list"), "city_id", F.col("actual").alias("value"))
    both = missing.unionByName(most)
    rank = F.row_number().over(Window.partitionBy("list").orderBy(F.col("value").desc(), F.col("city_id")))
    return both.select("list", rank.cast("int").alias("rank"), "city_id", F.col("value").cast("bigint"))


def fill_effect(gridded: DataFrame, filled: DataFrame, columns=S.MODELLED_POLLUTANTS) -> DataFrame:
    """Percent null per pollutant before and after the carry-forward, and points recovered."""
    def nulls(df: DataFrame, suffix: str) -> DataFrame:
        row = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        per = row.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("pollutant"), F.col(c).alias("nulls"), F.col("rows").alias("rows"))
            for c in columns])).alias("r")).select("r.*")
        return per.select("pollutant", F.col("nulls").alias(f"nulls_{suffix}"), F.col("rows").alias(f"rows_{suffix}"))

    both = nulls(gridded, "b").join(nulls(filled, "a"), "pollutant")
    return both.select(
        "pollutant",
        F.try_divide(F.lit(100.0) * F.col("nulls_b"), F.col("rows_b")).alias("pct_before"),
        F.try_divide(F.lit(100.0) * F.col("nulls_a"), F.col("rows_a")).alias("pct_after"),
        (F.col("nulls_b") - F.col("nulls_a")).cast("bigint").alias("recovered"),
    )


def null_run_lengths(gridded: DataFrame, columns=S.MODELLED_POLLUTANTS + ("aqi",), long_run: int = 3) -> DataFrame:
    """Per city and column: number of runs of consecutive null days, the longest, runs > ``long_run``.

    Columns are unpivoted, then a running count of non-null values gives every null row the
    id of its run (gaps-and-islands), all cities at once.
    """
    long = gridded.select("city_id", "date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).isNull().alias("is_null")) for c in columns
    ])).alias("v")).select("city_id", "date", "v.column", "v.is_null")
    w = Window.partitionBy("city_id", "column").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    island = F.sum(F.when(~F.col("is_null"), 1).otherwise(0)).over(w)
    runs = long.withColumn("_run", island).where("is_null").groupBy("city_id", "column", "_run").agg(
        F.count(F.lit(1)).alias("length"))
    stats = runs.groupBy("city_id", "column").agg(
        F.count(F.lit(1)).alias("runs"), F.max("length").alias("longest"),
        F.count_if(F.col("length") > long_run).alias("over_3"))
    keys = long.select("city_id", "column").distinct()
    out = keys.join(stats, ["city_id", "column"], "left")
    return out.select("city_id", "column",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("runs", "longest", "over_3")])


def drop_attribution(pre_drop: DataFrame) -> DataFrame:
    """Why feature rows are dropped: nulls per column, structural/pollutant/either, rows and cities."""
    structural = F.lit(False)
    for c in S.STRUCTURAL_COLUMNS:
        structural = structural | F.col(c).isNull()
    pollutant = F.lit(False)
    for c in S.MODELLED_POLLUTANTS:
        pollutant = pollutant | F.col(c).isNull()
    items: dict[str, Column] = {}
    for c in S.STRUCTURAL_COLUMNS + S.MODELLED_POLLUTANTS:
        items[c] = F.count_if(F.col(c).isNull())
    items["structural"] = F.count_if(structural)
    items["pollutant"] = F.count_if(pollutant)
    items["either"] = F.count_if(structural | pollutant)
    items["rows_before"] = F.count(F.lit(1))
    items["rows_after"] = F.count_if(~structural)
    items["cities_before"] = F.count_distinct("city_id")
    items["cities_after"] = F.count_distinct(F.when(~structural, F.col("city_id")))
    row = pre_drop.agg(*[c.cast("bigint").alias(n) for n, c in items.items()])
    return _stack(row, list(items), "item", "count")


def stage_funnel(station_day: DataFrame, steps: CityDaySteps, features: DataFrame, cutoff=S.CUTOFF_DATE) -> DataFrame:
    """Rows and cities after each cleaning, feature and split step."""
    pair = F.count_distinct("city", "state")
    cid = F.count_distinct("city_id")
    stages = [
        (1, "station_day", station_day, pair),
        (2, "from_2018", steps.from_start, pair),
        (3, "pooled", steps.pooled, cid),
        (4, "labelled", steps.labelled, cid),
        (5, "thick", steps.thick, cid),
        (6, "gridded", steps.gridded, cid),
        (7, "features", features, cid),
        (8, "train", features.where(F.col("date") < F.lit(cutoff)), cid),
        (9, "test", features.where(F.col("date") >= F.lit(cutoff)), cid),
    ]
    out = None
    for no, name, df, cities in stages:
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), cities.cast("bigint").alias("cities")).select(
            F.lit(no).cast("int").alias("step_no"), F.lit(name).alias("step"), "rows", "cities")
        out = part if out is None else out.unionByName(part)
    return out


def dated_features(city_day: DataFrame) -> DataFrame:
    """The feature table rebuilt by date arithmetic instead of row positions.

    Targets and lags come from equi-joins on shifted dates, and rolling values from windows
    whose frame is a range of days, so a missing day would show up as a difference.
    """
    base = city_day.select("city_id", "date", "aqi", "aqi_bucket")

    def on_day(offset: int, name: str, col: str = "aqi") -> DataFrame:
        # The value of day d + offset, keyed by day d.
        return base.select("city_id", F.date_sub("date", offset).alias("date"), F.col(col).alias(name))

    out = city_day
    out = out.join(on_day(1, "target_aqi"), ["city_id", "date"], "left")
    out = out.join(on_day(1, "target_bucket", "aqi_bucket"), ["city_id", "date"], "left")
    for k in S.LAGS:
        out = out.join(on_day(-k, f"aqi_lag_{k}"), ["city_id", "date"], "left")
    day = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    out = out.withColumn("_day", day)
    for w in S.ROLLING_WINDOWS:
        frame = Window.partitionBy("city_id").orderBy("_day").rangeBetween(1 - w, 0)
        full = F.count("aqi").over(frame) == w
        out = out.withColumn(f"aqi_roll_mean_{w}", F.when(full, F.avg("aqi").over(frame)))
        out = out.withColumn(f"aqi_roll_std_{w}", F.when(full, F.stddev_samp("aqi").over(frame)))
    cal = calendar_columns("date")
    out = out.select("*", *[c.alias(n) for n, c in cal.items()])
    complete = F.lit(True)
    for c in S.STRUCTURAL_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return out.where(complete).select(*FEATURE_COLUMNS)


def _differs(a: Column, b: Column, dtype: T.DataType, rel: float) -> Column:
    one_null = a.isNull() != b.isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        scale = F.greatest(F.abs(a), F.abs(b))
        return one_null | (a.isNotNull() & b.isNotNull() & (F.abs(a - b) > F.lit(rel) * scale))
    return one_null | (a.isNotNull() & b.isNotNull() & (a != b))


def table_diff(a: DataFrame, b: DataFrame, key: Sequence[str] = ("city_id", "date"), rel: float = 1e-9) -> DataFrame:
    """Per column of ``a``: keys only in ``a``, only in ``b``, and keys in both whose values differ.

    A final ``*schema*`` row counts the columns whose name or type differs.
    """
    key = list(key)
    types_a = {f.name: f.dataType for f in a.schema.fields}
    types_b = {f.name: f.dataType for f in b.schema.fields}
    schema_diff = len(set(types_a) ^ set(types_b)) + sum(
        1 for n in set(types_a) & set(types_b) if types_a[n] != types_b[n])
    common = [c for c in a.columns if c in types_b and c not in key]
    left = a.select(*key, *[F.col(c).alias(f"a_{c}") for c in common], F.lit(True).alias("_in_a"))
    right = b.select(*key, *[F.col(c).alias(f"b_{c}") for c in common], F.lit(True).alias("_in_b"))
    joined = left.join(right, key, "full")
    in_a = F.col("_in_a").isNotNull()
    in_b = F.col("_in_b").isNotNull()
    aggs = [F.count_if(in_a & ~in_b).alias("only_in_a"), F.count_if(in_b & ~in_a).alias("only_in_b")]
    for c in common:
        aggs.append(F.count_if(in_a & in_b & _differs(F.col(f"a_{c}"), F.col(f"b_{c}"), types_a[c], rel)).alias(f"m_{c}"))
    row = joined.agg(*aggs)
    parts = []
    for c in a.columns:
        mismatched = F.col(f"m_{c}") if c in common else F.lit(0)
        parts.append(F.struct(F.lit(c).alias("column"), F.col("only_in_a").cast("bigint").alias("only_in_a"),
                              F.col("only_in_b").cast("bigint").alias("only_in_b"),
                              mismatched.cast("bigint").alias("mismatched")))
    parts.append(F.struct(F.lit("*schema*").alias("column"), F.lit(0).cast("bigint").alias("only_in_a"),
                          F.lit(0).cast("bigint").alias("only_in_b"), F.lit(schema_diff).cast("bigint").alias("mismatched")))
    return row.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


def leakage_audit(features: DataFrame, city_day: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Rebuild target, lags and the 3-day mean of every feature row by date lookups; count mismatches."""
    base = city_day.select("city_id", "date", "aqi")

    def looked_up(days: int, name: str) -> DataFrame:
        return base.select("city_id", F.date_add("date", days).alias("date"), F.col("aqi").alias(name))

    f = features.select("city_id", "date", "target_aqi", *S.LAG_COLUMNS, "aqi_roll_mean_3")
    f = f.join(looked_up(-1, "_t"), ["city_id", "date"], "left")
    for k in S.LAGS:
        f = f.join(looked_up(k, f"_l{k}"), ["city_id", "date"], "left")
    f = f.join(looked_up(0, "_d0"), ["city_id", "date"], "left")
    f = f.join(looked_up(1, "_d1"), ["city_id", "date"], "left")
    f = f.join(looked_up(2, "_d2"), ["city_id", "date"], "left")

    def bad(a: Column, b: Column) -> Column:
        return a.isNull() | b.isNull() | (F.abs(a - b) > F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))

    lag_bad = F.lit(False)
    for k in S.LAGS:
        lag_bad = lag_bad | bad(F.col(f"aqi_lag_{k}"), F.col(f"_l{k}"))
    mean3 = (F.col("_d0") + F.col("_d1") + F.col("_d2")) / 3.0
    return f.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_checked"),
        F.count_if(bad(F.col("target_aqi"), F.col("_t"))).cast("bigint").alias("target_mismatch"),
        F.count_if(lag_bad).cast("bigint").alias("lag_mismatch"),
        F.count_if(bad(F.col("aqi_roll_mean_3"), mean3)).cast("bigint").alias("roll_mismatch"),
    )


def series_endpoints(features: DataFrame) -> DataFrame:
    """First and last feature row of each city (aqi and lag 1 first; aqi and target last)."""
    g = features.groupBy("city_id").agg(
        F.min_by(F.struct("date", "aqi", "aqi_lag_1"), "date").alias("f"),
        F.max_by(F.struct("date", "aqi", "target_aqi"), "date").alias("l"),
    )
    return g.select("city_id", F.col("f.date").alias("first_date"), F.col("f.aqi").alias("first_aqi"),
                    F.col("f.aqi_lag_1").alias("first_lag_1"), F.col("l.date").alias("last_date"),
                    F.col("l.aqi").alias("last_aqi"), F.col("l.target_aqi").alias("last_target"))


def calendar_distribution(features: DataFrame) -> DataFrame:
    """Feature rows per season, their share of all rows, and the weekend share within each."""
    g = features.groupBy("season").agg(F.count(F.lit(1)).alias("rows"), F.avg("is_weekend").alias("weekend_share"))
    total = F.sum("rows").over(Window.partitionBy())
    return g.select("season", F.col("rows").cast("bigint"), (F.col("rows") / total).alias("share"),
                    F.col("weekend_share").cast("double"))


def city_date_range(features: DataFrame) -> DataFrame:
    """First and last forecastable date and row count of each city."""
    return features.groupBy("city_id").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                           F.count(F.lit(1)).cast("bigint").alias("rows"))


def city_options(features: DataFrame) -> DataFrame:
    """Distinct cities with their 1-based position in binary string order."""
    cities = features.select("city_id").distinct()
    return cities.select("city_id", F.row_number().over(Window.orderBy("city_id")).cast("int").alias("position"))


def table_summary(station_day: DataFrame, city_day: DataFrame, features: DataFrame) -> DataFrame:
    """Rows, distinct cities (names for station-days, ids after), first and last date per stage."""
    def one(name: str, df: DataFrame, city: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_distinct(city).cast("bigint").alias("cities"),
                      F.min("date").alias("first_date"), F.max("date").alias("last_date")).select(
            F.lit(name).alias("stage"), "rows", "cities", "first_date", "last_date")

    return one("station_day", station_day, "city").unionByName(one("city_day", city_day, "city_id")).unionByName(
        one("features", features, "city_id"))


def pollution_episodes(city_day: DataFrame, unhealthy: tuple[str, ...] = S.CATEGORIES[3:]) -> DataFrame:
    """One row per longest run of consecutive dates on which a city's air was unhealthy.

    Within a run, the date less the day's number stays the same, so that difference names the run.
    """
    days = city_day.where(F.col("aqi_bucket").isin(*unhealthy)).select("city_id", "date", "aqi", "aqi_bucket")
    number = F.row_number().over(Window.partitionBy("city_id").orderBy("date"))
    peak = F.max_by("date", F.struct("aqi", -F.unix_date("date")))
    return days.withColumn("_run", F.date_sub("date", number)).groupBy("city_id", "_run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days"),
        F.count_if(F.col("aqi_bucket") == unhealthy[-1]).alias("severe_days"), F.max("aqi").alias("peak_aqi"),
        peak.alias("peak_date")).drop("_run")
