"""The four stage jobs (hourly → station-day → city-day → features) and their tables.

Each job builds its table lazily, writes it as Parquet to the shared working folder,
validates the written table and returns it read back from storage. Later stages read the
written table, not the plan that produced it, so a lost executor costs a re-read rather
than a recomputation from raw lines.

:class:`Stages` runs each job at most once per Spark application and data folder, as a
team would reuse the stage tables of one build.
"""

from __future__ import annotations

import logging
import os
import threading

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.operators import checks
from smogcast.operators.daily import build_station_day
from smogcast.operators.features import add_features, assemble
from smogcast.operators.hourly import build_hourly
from smogcast.operators.series import city_day_steps
from smogcast.session import configure, new_table_path
from smogcast.sources.catalog import filter_cities, station_catalog
from smogcast.sources.readings import conform_readings, conform_station_files
from smogcast.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

# Above this many allowed stations the allow-list is applied by a join, not a pushed IN list.
MAX_PUSHED_CODES = 10_000


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_catalog(read_table(spark, data_dir, "stations"))


def hourly_frame(spark: SparkSession, data_dir: str, cities=None, include_files: bool = True) -> DataFrame:
    """Lazy hourly table of ``data_dir`` (optionally only stations of some city names)."""
    configure(spark)
    cat = filter_cities(catalog(spark, data_dir), cities)
    readings = read_table(spark, data_dir, "readings")
    files = read_table(spark, data_dir, "station_files") if include_files else None
    if cities is not None:
        codes = [r["station"] for r in cat.select("station").limit(MAX_PUSHED_CODES + 1).collect()]
        if not codes:
            raise ValueError(f"no catalogued station belongs to any of the cities {list(cities)!r}")
        if len(codes) <= MAX_PUSHED_CODES:
            # A literal IN list reaches the Parquet scan, so other stations' row groups are skipped.
            readings = readings.where(F.col("station").isin(codes))
            files = files.where(F.col("file_name").isin(codes)) if files is not None else None
        else:
            readings = readings.join(cat.select("station"), "station", "left_semi")
            if files is not None:
                files = files.join(cat.select(F.col("station").alias("file_name")), "file_name", "left_semi")
    return build_hourly(conform_readings(readings),
                        conform_station_files(files) if files is not None else None, cat)


def hourly_job(spark: SparkSession, data_dir: str, cities=None, out: str | None = None,
               include_files: bool = True, validate: bool = True) -> DataFrame:
    """Ingest job: build, write and validate the hourly table; an empty result is an error."""
    hourly = hourly_frame(spark, data_dir, cities, include_files)
    path = out or new_table_path(spark, "hourly")
    write_table(hourly, path)
    table = spark.read.parquet(path)
    if validate:
        checks.enforce(checks.check_hourly(table), "hourly table")
    return table


def station_day_job(hourly: DataFrame, out: str | None = None, validate: bool = True) -> DataFrame:
    """Daily job: station-days with AQI, written partitioned by year, validated, counts reported."""
    spark = hourly.sparkSession
    daily = build_station_day(hourly)
    obs = Observation("station_day_counts")
    daily = daily.observe(obs, F.count(F.lit(1)).alias("rows"), F.count("aqi").alias("labelled"))
    path = out or new_table_path(spark, "station_day")
    write_table(daily.withColumn("year", F.year("date")), path, partition_by=["year"])
    counts = obs.get
    log.info("station_day: %s labelled of %s rows", counts.get("labelled"), counts.get("rows"))
    table = spark.read.parquet(path).drop("year")
    if validate:
        checks.enforce(checks.check_station_day(table), "station-day table")
    return table


def city_day_job(station_day: DataFrame, out: str | None = None, min_days: int = S.MIN_LABELLED_DAYS,
                 validate: bool = True) -> DataFrame:
    """Cleaning job: pooled, gap-free, filled city-day series, written and validated."""
    spark = station_day.sparkSession
    steps = city_day_steps(station_day, min_days=min_days)
    path = out or new_table_path(spark, "city_day")
    write_table(steps.city_day, path)
    table = spark.read.parquet(path)
    if validate:
        checks.enforce(checks.check_city_day(table, min_days), "city-day table")
    return table


def features_job(city_day: DataFrame, out: str | None = None, validate: bool = True) -> DataFrame:
    """Feature job: checks the series is consecutive, builds, writes and validates features."""
    spark = city_day.sparkSession
    gaps = checks.check_consecutive(city_day) if validate else 0
    if gaps:
        raise checks.ValidationError(f"city-day dates are not consecutive on {gaps} rows")
    features = assemble(add_features(city_day))
    path = out or new_table_path(spark, "features")
    write_table(features, path)
    table = spark.read.parquet(path)
    if not validate:
        return table
    report = checks.enforce(checks.check_features(table), "feature table")
    nulls = [r["violations"] for r in report.collect() if r["check"] == "pollutant_nulls"]
    log.info("features: %s rows keep a pollutant null", nulls[0] if nulls else 0)
    return table


class Stages:
    """Stage tables of one data folder, each built and written at most once per application.

    With ``enforce=False``, tables that fail their validation are returned as they are, for
    reports that say what is wrong with them.
    """

    _tables: dict[tuple[str, str, bool], dict[str, DataFrame]] = {}
    _lock = threading.Lock()

    def __init__(self, spark: SparkSession, data_dir: str, enforce: bool = True):
        self.spark = configure(spark)
        self.enforce = enforce
        self.data_dir = data_dir
        key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), enforce)
        with self._lock:
            self._built = self._tables.setdefault(key, {})
            # A table that has passed its validation serves reports as well.
            self._passed = self._tables.setdefault((*key[:2], True), {})

    def hourly(self) -> DataFrame:
        return self._get("hourly", lambda: hourly_job(self.spark, self.data_dir, validate=self.enforce))

    def station_day(self) -> DataFrame:
        def build():
            path = new_table_path(self.spark, "station_day")
            self._built["station_day_path"] = path
            return station_day_job(self.hourly(), out=path, validate=self.enforce)
        return self._get("station_day", build)

    def station_day_since(self, start=S.START_DATE) -> DataFrame:
        """Station-days from ``start`` on, read with a partition filter on the year folders."""
        self.station_day()
        path = self._find("station_day_path")
        table = self.spark.read.parquet(path).where(F.col("year") >= start.year).drop("year")
        return table.where(F.col("date") >= F.lit(start))

    def city_day(self) -> DataFrame:
        return self._get("city_day", lambda: city_day_job(self.station_day_since(), validate=self.enforce))

    def features(self) -> DataFrame:
        return self._get("features", lambda: features_job(self.city_day(), validate=self.enforce))

    def derived(self, name: str, build) -> DataFrame:
        """A table derived from the stages (such as a leaderboard), built and written once."""
        return self._get(name, build)

    def _get(self, name: str, build) -> DataFrame:
        table = self._find(name)
        if table is None:
            table = build()
            self._built[name] = table
        return table

    def _find(self, name: str):
        return self._built.get(name, None if self.enforce else self._passed.get(name))
