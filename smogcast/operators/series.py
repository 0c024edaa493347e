"""City-day series: pool stations per city and day, index, keep long histories, grid, fill.

The steps are separate functions so that audits (gaps, fill effect, null runs, funnel) can
observe the intermediate tables; :func:`build_city_day` chains them in the required order.

From pooling on, a table has at most one row per (city, day). Windows are partitioned by
city and hold at most one row per calendar day, so their size is bounded by the time span.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.functions.aqi import with_aqi

CITY_DAY_COLUMNS = ("city_id", "city", "state", "date") + S.MODELLED_POLLUTANTS + ("aqi", "aqi_bucket")
MEASURES = S.MODELLED_POLLUTANTS + ("aqi", "aqi_bucket")

def series_window():
    """Each city's rows in date order (the window every series column shares)."""
    return Window.partitionBy("city_id").orderBy("date")


def city_id(city: Column | str = "city", state: Column | str = "state") -> Column:
    """``city + ', ' + state``; null when either part is null (one name can exist in two states)."""
    c = F.col(city) if isinstance(city, str) else city
    s = F.col(state) if isinstance(state, str) else state
    return F.concat(c, F.lit(", "), s)


def modelling_window(station_day: DataFrame, start=S.START_DATE) -> DataFrame:
    """Keep station-days from ``start`` on and drop the sparse aromatics.

    The date is compared with a literal so the filter reaches the Parquet scan (and prunes
    year partitions of a written station-day table).
    """
    return station_day.where(F.col("date") >= F.lit(start)).drop(*S.AROMATICS)


def pool_stations(station_day: DataFrame) -> DataFrame:
    """Mean of each modelled pollutant over a city's stations per day, then the AQI of the pool.

    Every station counts, with or without an AQI of its own. The composite index is
    recomputed from the pooled values, not averaged.
    """
    pooled = station_day.groupBy("city", "state", "date").agg(
        *[F.avg(p).alias(p) for p in S.MODELLED_POLLUTANTS]
    )
    pooled = with_aqi(pooled)
    return pooled.select(city_id().alias("city_id"), *CITY_DAY_COLUMNS[1:])


def city_bulletin(station_day: DataFrame) -> DataFrame:
    """Each city's AQI, category and prominent pollutant on every day that has an AQI.

    The values are pooled over the stations of one city and state. The prominent pollutant is the one
    whose sub-index is the AQI; on ties, the first in the order of the index pollutants.
    """
    pooled = station_day.groupBy("city", "state", "date").agg(
        F.count_distinct("station").alias("stations"), *(F.avg(p).alias(p) for p in S.INDEX_POLLUTANTS))
    prominent = F.coalesce(*(F.when(F.col(f"si_{p}") == F.col("aqi"), p) for p in S.INDEX_POLLUTANTS))
    return with_aqi(pooled, keep_sub_indices=True).where(F.col("aqi").isNotNull()).select(
        "city", "state", "date", "stations", "aqi", "aqi_bucket", prominent.alias("prominent_pollutant"))


def labelled_days(pooled: DataFrame) -> DataFrame:
    return pooled.where(F.col("aqi").isNotNull())


def long_histories(labelled: DataFrame, min_days: int = S.MIN_LABELLED_DAYS) -> DataFrame:
    """Keep cities with at least ``min_days`` labelled days (one row per city-day here)."""
    n = F.count(F.lit(1)).over(Window.partitionBy("city_id"))
    return labelled.withColumn("_n", n).where(F.col("_n") >= min_days).drop("_n")


def daily_grid(series: DataFrame) -> DataFrame:
    """Insert an all-null row for every missing day between a city's first and last day.

    Each row expands to itself plus the missing days up to the city's next row; identity
    columns are kept on added rows and every measure is null there.
    """
    with_next = series.withColumn("_next", F.lead("date").over(series_window()))
    upto = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("date"))
    expanded = with_next.select("*", F.explode(F.sequence(F.col("date"), upto)).alias("_day"))
    original = F.col("_day") == F.col("date")
    return expanded.select(
        "city_id", "city", "state", F.col("_day").alias("date"),
        *[F.when(original, F.col(m)).alias(m) for m in MEASURES],
    )


def carry_forward(grid: DataFrame, limit: int = S.FILL_LIMIT_DAYS, columns=S.MODELLED_POLLUTANTS) -> DataFrame:
    """A null pollutant takes the latest non-null value among the city's ``limit`` previous rows.

    The first ``limit`` days of any gap are filled, long gaps included; AQI and category are
    never filled, and not recomputed.
    """
    w = series_window().rowsBetween(-limit, 0)
    filled = {c: F.last(c, ignorenulls=True).over(w).alias(c) for c in columns}
    return grid.select(*[filled.get(c, F.col(c)) for c in grid.columns])


@dataclass(frozen=True)
class CityDaySteps:
    """Every intermediate table of the cleaning job (all lazy)."""

    from_start: DataFrame
    pooled: DataFrame
    labelled: DataFrame
    thick: DataFrame
    gridded: DataFrame
    city_day: DataFrame


def city_day_steps(station_day: DataFrame, start=S.START_DATE, min_days: int = S.MIN_LABELLED_DAYS,
                   fill_limit: int = S.FILL_LIMIT_DAYS) -> CityDaySteps:
    from_start = modelling_window(station_day, start)
    pooled = pool_stations(from_start)
    labelled = labelled_days(pooled)
    thick = long_histories(labelled, min_days)
    gridded = daily_grid(thick)
    city_day = carry_forward(gridded, fill_limit).select(*CITY_DAY_COLUMNS)
    return CityDaySteps(from_start, pooled, labelled, thick, gridded, city_day)


def build_city_day(station_day: DataFrame, **kwargs) -> DataFrame:
    """Station-day table → gap-free, filled city-day series (see :func:`city_day_steps`)."""
    return city_day_steps(station_day, **kwargs).city_day
