"""Station-day table: daily pollutant values, valid-reading counts, AQI and category.

Daily values are plain means of the day's readings, except CO and O3, whose daily value is
the largest 8-reading rolling mean (at least 6 valid) ending on one of the day's rows. The
8-reading window runs over a station's rows in time order, across midnight and outages.

Scale: a window partitioned by station alone would put all rows of a station in one task,
and one station may hold a large share of all readings. Here every window is partitioned by
(station, date) instead; a day holds at most 86,400 rows, since times have one-second
resolution and (station, datetime) is unique. The 7 rows that precede a day's first row are
taken from a small per-day table of each day's last 7 rows and added to that day as "halo"
rows, so each day's windows see exactly the rows they would see in one station-wide pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.functions.aqi import with_aqi
from smogcast.operators.hourly import attach_station, first_line_per_key

STATION_DAY_COLUMNS = (
    ("city", "state", "station", "date")
    + S.POLLUTANTS
    + tuple(f"{p}_n" for p in S.INDEX_POLLUTANTS)
    + ("aqi", "aqi_bucket")
)

_HALO = S.ROLLING_ROWS - 1


def reading_date(hourly: DataFrame) -> DataFrame:
    """Add ``date``, the calendar day of the reading's start time."""
    return hourly.withColumn("date", F.to_date("datetime"))


def day_tails(rows: DataFrame, width: int = _HALO) -> DataFrame:
    """Per (station, date), the last ``width`` rows of the rolling pollutants, as an array."""
    w = Window.partitionBy("station", "date").orderBy(F.col("datetime").desc())
    last = rows.select("station", "date", "datetime", *S.ROLLING_POLLUTANTS).withColumn(
        "_rn", F.row_number().over(w)
    ).where(F.col("_rn") <= width)
    return last.groupBy("station", "date").agg(
        F.collect_list(F.struct("datetime", *S.ROLLING_POLLUTANTS)).alias("tail")
    )


def day_halos(tails: DataFrame, width: int = _HALO) -> DataFrame:
    """Per (station, date), the ``width`` rows of the station that precede the day.

    Every station-day has at least one row, so those rows lie within the tails of the
    ``width`` previous station-days. This window runs over one row per station-day, whose
    count per station is bounded by the calendar, not by the number of readings.
    """
    w = Window.partitionBy("station").orderBy("date").rowsBetween(-width, -1)
    before = F.array_sort(F.flatten(F.collect_list("tail").over(w)))
    start = F.greatest(F.size(before) - (width - 1), F.lit(1))
    return tails.select("station", "date", F.slice(before, start, width).alias("halo"))


def rolling_daily_max(rows: DataFrame, halos: DataFrame) -> DataFrame:
    """Add ``<p>_8h`` for CO and O3: the 8-row mean ending at the row, null with < 6 valid."""
    halo_rows = halos.select("station", "date", F.explode("halo").alias("h")).select(
        "station", "date", F.col("h.datetime").alias("datetime"),
        *[F.col(f"h.{p}").alias(p) for p in S.ROLLING_POLLUTANTS],
        F.lit(True).alias("_halo"),
    )
    own = rows.withColumn("_halo", F.lit(False))
    both = own.unionByName(halo_rows, allowMissingColumns=True)
    w = Window.partitionBy("station", "date").orderBy("datetime").rowsBetween(-_HALO, 0)
    rolled = [
        F.when(F.count(p).over(w) >= S.ROLLING_MIN_VALID, F.avg(p).over(w)).alias(f"{p}_8h")
        for p in S.ROLLING_POLLUTANTS
    ]
    return both.select("*", *rolled).where(~F.col("_halo")).drop("_halo")


def daily_values(rows: DataFrame, counted: tuple[str, ...] = S.INDEX_POLLUTANTS) -> DataFrame:
    """One row per (station, date): means, 8-row maxima and valid-reading counts, in one aggregate."""
    aggs = []
    for p in S.POLLUTANTS:
        if p in S.ROLLING_POLLUTANTS:
            aggs.append(F.max(f"{p}_8h").alias(p))
        else:
            aggs.append(F.avg(p).alias(p))
    aggs += [F.count(p).alias(f"{p}_n") for p in counted]
    return rows.groupBy("city", "state", "station", "date").agg(*aggs)


def _located_days(hourly: DataFrame, counted: tuple[str, ...] = S.INDEX_POLLUTANTS) -> DataFrame:
    """Daily values of the stations whose city and state are known."""
    rows = reading_date(hourly.where(F.col("city").isNotNull() & F.col("state").isNotNull()))
    return daily_values(rolling_daily_max(rows, day_halos(day_tails(rows))), counted)


def city_weather(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean weather per city, state and date from conformed lines: first per station, then over the stations."""
    kept = first_line_per_key(lines.where(F.col("datetime").isNotNull()), values=S.WEATHER)
    means = [F.avg(v).alias(v) for v in S.WEATHER]
    by_station = reading_date(attach_station(kept, catalog)).groupBy("city", "state", "date", "station").agg(*means)
    return by_station.groupBy("city", "state", "date").agg(*means)


def build_station_day(hourly: DataFrame) -> DataFrame:
    """Hourly table → station-day table with AQI and category.

    Rows with a null city or state are ignored. One reading is enough for a daily value;
    no minimum-hours rule is applied.
    """
    return with_aqi(_located_days(hourly)).select(*STATION_DAY_COLUMNS)


def station_day_min_hours(hourly: DataFrame, min_hours: int = S.MIN_HOURS) -> DataFrame:
    """Station-days whose values need at least ``min_hours`` valid readings, beside the default AQI.

    A pollutant with fewer readings on a day is null there. CO and O3 keep their own rule, six valid
    readings of eight. ``aqi`` and ``aqi_bucket`` follow from what is left, ``default_aqi`` and
    ``default_bucket`` from all values. Days without any value keep their row.
    """
    daily = with_aqi(_located_days(hourly, S.POLLUTANTS), aqi_col="default_aqi", bucket_col="default_bucket")
    enough = {p: F.when(F.col(f"{p}_n") >= min_hours, F.col(p)) for p in S.MEAN_POLLUTANTS}
    return with_aqi(daily.withColumns(enough)).select(
        "city", "state", "station", "date", *S.POLLUTANTS, "aqi", "aqi_bucket", "default_aqi", "default_bucket")


def station_day_sub_indices(station_day: DataFrame) -> DataFrame:
    """The seven sub-indices of each station-day next to its composite AQI and category."""
    out = with_aqi(station_day.drop("aqi", "aqi_bucket"), keep_sub_indices=True)
    return out.select("station", "date", *[f"si_{p}" for p in S.INDEX_POLLUTANTS], "aqi", "aqi_bucket")
