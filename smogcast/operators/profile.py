"""Profiling of the station-day table: coverage, distributions, persistence, rankings,
correlations and key collisions.

City groupings here use the city **name** alone (a name in two states is one group), as
the profiling views do; pass another key where the (city, state) identity is wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.functions.calendar import season_of_month
from smogcast.functions.labels import category_bands
from smogcast.operators.correlation import correlations
from smogcast.operators.quantiles import approx_quantiles, exact_quantiles
from smogcast.operators.series import city_id
from smogcast.session import broadcast_if_small

COVERAGE_THRESHOLDS = (100, 365, 730, 1825, 3650)
CORRELATION_COLUMNS = S.POLLUTANTS + ("aqi",)


def city_coverage(station_day: DataFrame, key: str = "city") -> DataFrame:
    """Per city name: station-days, distinct days and stations, first/last day, span, completeness."""
    g = station_day.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("date").alias("n_unique_days"),
        F.count_distinct("station").alias("n_stations"), F.min("date").alias("first_day"),
        F.max("date").alias("last_day"))
    span = (F.datediff("last_day", "first_day") + 1).cast("bigint")
    return g.select(key, F.col("n_rows").cast("bigint"), F.col("n_unique_days").cast("bigint"),
                    F.col("n_stations").cast("bigint"), "first_day", "last_day", span.alias("span_days"),
                    (F.col("n_unique_days") / span).alias("completeness"))


def coverage_thresholds(coverage: DataFrame, thresholds: Sequence[int] = COVERAGE_THRESHOLDS) -> DataFrame:
    """Number of cities with at least each threshold of distinct days (zero counts listed)."""
    row = coverage.agg(*[F.count_if(F.col("n_unique_days") >= t).cast("bigint").alias(f"t{t}") for t in thresholds])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(t).cast("int").alias("threshold"), F.col(f"t{t}").alias("cities")) for t in thresholds
    ])).alias("r")).select("r.*")


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram between the smallest and largest non-null value.

    Bin i (1..bins) holds [lo + (i-1)w, lo + i*w); the last bin also holds the maximum. With
    lo = hi the range becomes lo - 0.5 .. lo + 0.5. Empty bins are listed; no values gives
    no rows. The range comes from one aggregate; the counting is one grouped pass.
    """
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    r = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if r is None or r["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(r["lo"]), float(r["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col("x")
    guess = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))

    def lower_of(b: Column) -> Column:
        return F.lit(lo) + (b - 1).cast("double") * F.lit(width)

    def upper_of(b: Column) -> Column:
        return F.lit(lo) + b.cast("double") * F.lit(width)

    # Correct the guess by one bin where rounding put it across a stated edge.
    adjusted = F.when((guess > 1) & (x < lower_of(guess)), guess - 1).when(
        (guess < bins) & (x >= upper_of(guess)), guess + 1).otherwise(guess)
    counts = vals.groupBy(adjusted.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    b = F.col("bin")
    return out.select(b, lower_of(b).alias("lower"), upper_of(b).alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def missingness(df: DataFrame) -> DataFrame:
    """Percent null per column, worst first (the order is for presentation)."""
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    parts = [F.struct(F.lit(c).alias("column"),
                      F.try_divide(F.lit(100.0) * F.col(f"`{c}`"), F.col("_rows")).alias("missing_pct"))
             for c in df.columns]
    return row.select(F.explode(F.array(*parts)).alias("r")).select("r.*").orderBy(
        F.col("missing_pct").desc(), F.col("column"))


def _moments(x: str) -> list[Column]:
    return [F.count(x).cast("bigint").alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max"), F.skewness(x).alias("_g1")]


def _adjusted_skew() -> Column:
    n = F.col("count").cast("double")
    return F.when((F.col("count") >= 3) & (F.col("std") > 0),
                  F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))


def value_summary(df: DataFrame, column: str = "aqi", approximate: bool = False) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max and adjusted sample skewness of a column."""
    vals = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    m = vals.agg(*_moments("x"))
    probs = (0.25, 0.5, 0.75)
    q = approx_quantiles(vals, "x", probs) if approximate else exact_quantiles(vals, "x", probs)
    q = q.select(F.col("q0").alias("q25"), F.col("q1").alias("median"), F.col("q2").alias("q75"))
    mrow = m.first()
    qrow = q.first()
    spark = df.sparkSession
    one = spark.range(1).select(
        *[F.lit(mrow[c]).cast("bigint" if c == "count" else "double").alias(c) for c in m.columns],
        *[F.lit(qrow[c] if qrow is not None else None).cast("double").alias(c) for c in q.columns])
    return one.select("count", "mean", "std", "min", "q25", "median", "q75", "max",
                      _adjusted_skew().alias("skew"))


def class_balance(df: DataFrame, column: str = "aqi_bucket") -> DataFrame:
    """Count and share per category in severity order, and the largest : smallest ratio."""
    spark = df.sparkSession
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("category")).agg(
        F.count(F.lit(1)).alias("count"))
    bands = category_bands(spark).select("ordinal", "category")
    out = bands.join(counts, "category", "left").select(
        "ordinal", "category", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    mx, mn = F.max("count").over(Window.partitionBy()), F.min("count").over(Window.partitionBy())
    return out.select(F.col("ordinal").cast("int"), "category", "count",
                      F.try_divide(F.lit(100.0) * F.col("count"), total).alias("share_pct"),
                      F.when(mn > 0, mx / mn).alias("imbalance_ratio")).orderBy("ordinal")


def monthly_profile(station_day: DataFrame) -> DataFrame:
    lab = station_day.where(F.col("aqi").isNotNull())
    return lab.groupBy(F.month("date").cast("int").alias("month")).agg(
        F.avg("aqi").alias("mean_aqi"), F.count(F.lit(1)).cast("bigint").alias("rows"))


def seasonal_profile(station_day: DataFrame) -> DataFrame:
    lab = station_day.where(F.col("aqi").isNotNull())
    return lab.groupBy(season_of_month(F.month("date")).alias("season")).agg(
        F.avg("aqi").alias("mean_aqi"), F.count(F.lit(1)).cast("bigint").alias("rows"))


def yearly_profile(station_day: DataFrame) -> DataFrame:
    return station_day.groupBy(F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count("aqi").cast("bigint").alias("labelled"),
        F.avg("aqi").alias("mean_aqi"))


def consecutive_day_pairs(station_day: DataFrame) -> DataFrame:
    """Each labelled station-day with the station's next labelled day, kept when it is the next date.

    The window is partitioned by station over station-days, whose number per station is
    bounded by the calendar.
    """
    lab = station_day.where(F.col("aqi").isNotNull()).select("station", "city", "date", "aqi")
    w = Window.partitionBy("station").orderBy("date")
    nxt = lab.select("*", F.lead("date").over(w).alias("next_date"), F.lead("aqi").over(w).alias("aqi_tomorrow"))
    return nxt.where(F.col("next_date") == F.date_add("date", 1))


def persistence_signal(pairs: DataFrame) -> DataFrame:
    """MAE, RMSE and Pearson correlation of today's AQI against tomorrow's."""
    d = F.col("aqi_tomorrow") - F.col("aqi")
    return pairs.agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"), F.avg(F.abs(d)).alias("mae"),
        F.sqrt(F.avg(d * d)).alias("rmse"), pearson("aqi", "aqi_tomorrow").alias("corr"))


def pearson(a: str, b: str) -> Column:
    """Pearson r over rows where both are non-null; null with < 2 rows or a constant side."""
    sxy = F.regr_sxy(F.col(b), F.col(a))
    sxx, syy = F.regr_sxx(F.col(b), F.col(a)), F.regr_syy(F.col(b), F.col(a))
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))


def sample_pairs(pairs: DataFrame, n: int = 20_000, seed: int = S.SEED) -> DataFrame:
    """Exactly min(n, pairs) pairs, chosen by a seeded hash of the key, so the choice depends
    only on the seed and the keys, not on row order or partitioning. The top-n is computed
    per partition and merged, so no more than n rows per task reach the final step."""
    h = F.xxhash64(F.lit(seed), F.col("station"), F.col("date"))
    return pairs.orderBy(h, "station", "date").limit(n)


def eligible_city_rows(station_day: DataFrame, min_days: int = S.MIN_LABELLED_DAYS, key: str = "city") -> DataFrame:
    """Labelled station-days of city names with at least ``min_days`` distinct labelled dates."""
    lab = station_day.where(F.col("aqi").isNotNull())
    ok = lab.groupBy(key).agg(F.count_distinct("date").alias("_d")).where(F.col("_d") >= min_days).select(key)
    return lab.join(broadcast_if_small(ok), key, "left_semi").select(
        "station", "city", "state", "date", "aqi", "aqi_bucket")


def city_means(eligible: DataFrame, key: str = "city") -> DataFrame:
    return eligible.groupBy(key).agg(F.avg("aqi").alias("mean_aqi"), F.count(F.lit(1)).cast("bigint").alias("n_days"))


def city_ranking(eligible: DataFrame, approximate: bool = False, key: str = "city") -> DataFrame:
    """Mean and median AQI and station-day count per city, dirtiest first (order is presentation)."""
    means = city_means(eligible, key)
    q = (approx_quantiles if approximate else exact_quantiles)(eligible, "aqi", (0.5,), by=[key])
    out = means.join(q.select(key, F.col("q0").alias("median_aqi")), key, "left")
    return out.select(key, "mean_aqi", "median_aqi", "n_days").orderBy(F.col("mean_aqi").desc(), key)


def stations_per_city(eligible: DataFrame, key: str = "city") -> DataFrame:
    g = eligible.groupBy(key).agg(F.count_distinct("station").cast("bigint").alias("stations"))
    return g.select(key, "stations", (F.col("stations") > 1).alias("multi_station"))


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """All ordered pairs (a, b): Pearson r over rows where both are non-null, and that row count.

    Each unordered pair is computed once, so r(a, b) = r(b, a) exactly and r(a, a) is 1 (or null).
    """
    half = correlations(df, {b: columns[:i + 1] for i, b in enumerate(columns)})
    both_ways = F.explode(F.array_distinct(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    return half.select(both_ways.alias("pair"), "r", "n").select("pair.a", "pair.b", "r", "n")


def aqi_drivers(df: DataFrame, pollutants: Sequence[str] = S.POLLUTANTS) -> DataFrame:
    """Pollutants ranked by signed correlation with AQI (nulls last, ties by name)."""
    rank = F.row_number().over(Window.orderBy(F.col("r").desc_nulls_last(), F.col("pollutant")))
    return correlations(df, {"aqi": pollutants}).select(F.col("a").alias("pollutant"), "r").withColumn("rank", rank)


def extreme_cities(coverage: DataFrame, ranking: DataFrame, k: int = 10, key: str = "city") -> DataFrame:
    """Top and bottom ``k`` cities by distinct days and by mean AQI; rank 1 most extreme, ties by name.

    Both rankings are one row per city, so the windows below sort one small table per ranking.
    """
    values = coverage.select(F.lit("coverage").alias("ranking"), F.col(key).alias("city"),
                             F.col("n_unique_days").cast("double").alias("value")).unionByName(
        ranking.select(F.lit("mean_aqi").alias("ranking"), F.col(key).alias("city"),
                       F.col("mean_aqi").cast("double").alias("value")))
    by = Window.partitionBy("ranking")
    ranked = values.select(
        "ranking", "city", "value",
        F.row_number().over(by.orderBy(F.col("value").desc_nulls_last(), "city")).alias("_top"),
        F.row_number().over(by.orderBy(F.col("value").asc_nulls_last(), "city")).alias("_bottom"))
    ends = F.explode(F.array(
        F.struct(F.lit("top").alias("end"), F.col("_top").alias("rank")),
        F.struct(F.lit("bottom").alias("end"), F.col("_bottom").alias("rank"))))
    out = ranked.select("ranking", "city", "value", ends.alias("e")).where(F.col("e.rank") <= k)
    return out.select("ranking", F.col("e.end").alias("end"), F.col("e.rank").cast("int").alias("rank"), "city", "value")


def key_collisions(station_day: DataFrame, start=S.START_DATE) -> DataFrame:
    """City names used in more than one state: per (city, state) its days and the days shared."""
    days = station_day.where((F.col("date") >= F.lit(start)) & F.col("state").isNotNull()).select(
        "city", "state", "date").distinct()
    multi = days.groupBy("city").agg(F.count_distinct("state").alias("_s")).where(F.col("_s") >= 2).select("city")
    days = days.join(broadcast_if_small(multi), "city", "left_semi")
    per_date = days.groupBy("city", "date").agg(F.count(F.lit(1)).alias("_states"))
    tagged = days.join(per_date, ["city", "date"])
    g = tagged.groupBy("city", "state").agg(
        F.count(F.lit(1)).cast("bigint").alias("city_days"),
        F.count_if(F.col("_states") > 1).cast("bigint").alias("shared_days"))
    return g.select("city", "state", city_id().alias("city_id"), "city_days", "shared_days")
