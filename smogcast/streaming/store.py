"""Incrementally maintained station-day table.

The store keeps three Parquet tables under one root, all partitioned by
(``bucket`` = hash of the station into a fixed number of buckets, ``month`` of the date):

* ``hourly``: the winning line per (station, datetime) so far, with its ``line_no``;
* ``tails``: per station-day, its last 7 rows of CO and O3 (the rows the next day's
  8-row windows reach back to);
* ``station_day``: the station-day table.

A merge of new lines touches only the partitions of the days it changes:

1. new lines are conformed, joined to the catalog and combined with the stored winners of
   their partitions; per (station, datetime) the lowest ``line_no`` wins, whichever arrived
   first, so re-delivered or late lines resolve exactly as in a batch build;
2. the days holding a new winner get new tails;
3. from the tails, each affected station's day halos are rebuilt (one row per station-day,
   bounded by the calendar), and the days whose halo contains a new winner are affected
   too: a late line can change the CO/O3 values of up to 7 later rows;
4. the affected days are recomputed from their stored rows plus halos, and every touched
   partition is written anew.

Nothing stored is ever overwritten. A merge writes new versions of the partitions it touches and,
at its very end, one file that names them as current. Until then readers see the versions before, so
a merge that breaks off loses nothing and leaves nothing visible. Its content follows from the lines
alone, so a repeated merge (or a re-run micro-batch after a failure) leaves the same rows, none twice.
Versions that are no longer current stay in storage until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogcast.functions import standards as S
from smogcast.functions.aqi import with_aqi
from smogcast.operators.daily import (
    STATION_DAY_COLUMNS,
    daily_values,
    day_halos,
    day_tails,
    reading_date,
    rolling_daily_max,
)
from smogcast.operators.hourly import attach_station, first_line_per_key
from smogcast.session import new_table_path
from smogcast.sources.readings import conform_readings

# Layout settings: more buckets keep partitions small as stations are added; they do not
# change any result.
DEFAULT_BUCKETS = 4
PARTS = ["bucket", "month"]
VERSIONS_SCHEMA = "name string, bucket int, month string, version string"

_D = T.DoubleType()
HOURLY_SCHEMA = T.StructType(
    [T.StructField("station", T.StringType()), T.StructField("datetime", T.TimestampNTZType()),
     T.StructField("line_no", T.LongType()), T.StructField("city", T.StringType()),
     T.StructField("state", T.StringType())]
    + [T.StructField(p, _D) for p in S.POLLUTANTS]
    + [T.StructField("bucket", T.IntegerType()), T.StructField("month", T.StringType())])
_TAIL = T.ArrayType(T.StructType([T.StructField("datetime", T.TimestampNTZType())]
                                 + [T.StructField(p, _D) for p in S.ROLLING_POLLUTANTS]))
TAILS_SCHEMA = T.StructType([T.StructField("station", T.StringType()), T.StructField("date", T.DateType()),
                             T.StructField("tail", _TAIL), T.StructField("bucket", T.IntegerType()),
                             T.StructField("month", T.StringType())])
STATION_DAY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("city", "state", "station")]
    + [T.StructField("date", T.DateType())]
    + [T.StructField(p, _D) for p in S.POLLUTANTS]
    + [T.StructField(f"{p}_n", T.LongType()) for p in S.INDEX_POLLUTANTS]
    + [T.StructField("aqi", _D), T.StructField("aqi_bucket", T.StringType()),
       T.StructField("bucket", T.IntegerType()), T.StructField("month", T.StringType())])


class StationDayStore:
    """Station-day table under ``root``, kept up to date by :meth:`merge`."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    # ------------------------------------------------------------ layout
    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self) -> DataFrame:
        return self.spark.read.schema(VERSIONS_SCHEMA).parquet(self._path("versions"))

    def _read(self, name: str, schema: T.StructType, written: DataFrame | None = None) -> DataFrame:
        """The current rows of a table; ``written`` names versions that the running merge has added."""
        named = self._versions() if written is None else self._versions().unionByName(written)
        # One row for each partition of the layout, so it is small whatever the number of readings.
        current = named.where(F.col("name") == name).groupBy(*PARTS).agg(F.max("version").alias("version"))
        stored = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())]))
        return stored.parquet(self._path(name)).join(F.broadcast(current), [*PARTS, "version"], "left_semi").select(
            *schema.fieldNames())

    def _next_version(self) -> str:
        """Later merges sort behind earlier ones; an attempt that broke off shares its name with no other."""
        last = self._versions().agg(F.max("version")).first()[0]
        return f"{int(last.split('-')[0]) + 1 if last else 1:010d}-{uuid.uuid4().hex}"

    def _named(self, name: str, parts: Sequence[tuple[int, str]], version: str) -> DataFrame:
        return self.spark.createDataFrame([(name, b, m, version) for b, m in parts], VERSIONS_SCHEMA)

    def _part_cols(self, station: str = "station", date: str = "date") -> list:
        return [F.pmod(F.xxhash64(F.col(station)), F.lit(self.buckets)).cast("int").alias("bucket"),
                F.date_format(F.col(date), "yyyy-MM").alias("month")]

    def _add(self, name: str, df: DataFrame, version: str) -> None:
        """Write the partitions present in ``df`` under a new version."""
        df.withColumn("version", F.lit(version)).write.mode("append").partitionBy(*PARTS, "version").parquet(self._path(name))

    def initialize(self) -> "StationDayStore":
        """Create the empty tables (a no-op for tables that already exist)."""
        for name, schema in (("hourly", HOURLY_SCHEMA), ("tails", TAILS_SCHEMA), ("station_day", STATION_DAY_SCHEMA)):
            self._add(name, self.spark.createDataFrame([], schema), "")
        self.spark.createDataFrame([], VERSIONS_SCHEMA).write.mode("append").parquet(self._path("versions"))
        return self

    def station_day(self) -> DataFrame:
        """The maintained station-day table, in the columns of the batch job."""
        return self._read("station_day", STATION_DAY_SCHEMA).select(*STATION_DAY_COLUMNS)

    # ------------------------------------------------------------ merge
    def merge(self, lines: DataFrame, catalog: DataFrame) -> int:
        """Merge raw reading lines; returns the number of station-days recomputed."""
        spark = self.spark
        new = conform_readings(lines).where(F.col("datetime").isNotNull())
        new = attach_station(new, catalog)
        new = first_line_per_key(new, values=("line_no", "city", "state") + S.POLLUTANTS).withColumn(
            "date", F.to_date("datetime"))
        new = new.select("*", *self._part_cols()).drop("date")
        touched = [(r["bucket"], r["month"]) for r in new.select(*PARTS).distinct().collect()]
        if not touched:
            return 0
        version = self._next_version()
        old = _in_parts(self._read("hourly", HOURLY_SCHEMA), touched)
        both = old.unionByName(new.select(*HOURLY_SCHEMA.fieldNames()))
        merged = first_line_per_key(both, values=("line_no", "city", "state") + S.POLLUTANTS + tuple(PARTS))
        merged_path = new_table_path(spark, "merged_hourly")
        merged.write.mode("error").parquet(merged_path)
        merged = spark.read.parquet(merged_path)
        # Winners that came from this batch (a stored line with a lower line_no keeps its place).
        winners = merged.join(new.select("station", "datetime", "line_no"), ["station", "datetime", "line_no"],
                              "left_semi").select("station", "datetime")
        winners_path = new_table_path(spark, "batch_winners")
        winners.write.mode("error").parquet(winners_path)
        winners = spark.read.parquet(winners_path)
        self._add("hourly", merged, version)
        written = self._named("hourly", touched, version)

        changed_days = winners.select("station", F.to_date("datetime").alias("date")).distinct()
        day_rows = reading_date(merged.drop(*PARTS)).join(changed_days, ["station", "date"], "left_semi")
        new_tails = day_tails(day_rows).select("*", *self._part_cols())
        stations = changed_days.select("station").distinct()
        buckets = sorted({b for b, _ in touched})
        tails = self._read("tails", TAILS_SCHEMA).where(F.col("bucket").isin(buckets)).join(stations, "station", "left_semi")
        tails = tails.join(new_tails.select("station", "date"), ["station", "date"], "left_anti").unionByName(new_tails)
        tails_path = new_table_path(spark, "station_tails")
        tails.write.mode("error").parquet(tails_path)
        tails = spark.read.parquet(tails_path)

        halos = day_halos(tails.select("station", "date", "tail"))
        # A day is affected when it holds a new winner or its halo (the 7 rows before it)
        # holds one: halo rows are exploded (at most 7 per day) and equi-joined to the winners.
        halo_rows = halos.select("station", "date", F.explode("halo.datetime").alias("datetime"))
        reach = halo_rows.join(winners, ["station", "datetime"], "left_semi").select("station", "date")
        affected = changed_days.unionByName(reach).distinct()
        affected_path = new_table_path(spark, "affected_days")
        affected.select("*", *self._part_cols()).write.mode("error").parquet(affected_path)
        affected = spark.read.parquet(affected_path)
        day_parts = [(r["bucket"], r["month"]) for r in affected.select(*PARTS).distinct().collect()]

        rows = reading_date(_in_parts(self._read("hourly", HOURLY_SCHEMA, written), day_parts).drop(*PARTS))
        rows = rows.where(F.col("city").isNotNull() & F.col("state").isNotNull()).join(
            affected.select("station", "date"), ["station", "date"], "left_semi")
        day_halo = halos.join(affected.select("station", "date"), ["station", "date"], "left_semi")
        fresh = with_aqi(daily_values(rolling_daily_max(rows.drop("line_no"), day_halo))).select(*STATION_DAY_COLUMNS)
        fresh = fresh.select("*", *self._part_cols())
        kept = _in_parts(self._read("station_day", STATION_DAY_SCHEMA), day_parts).join(
            affected.select("station", "date"), ["station", "date"], "left_anti")
        self._add("station_day", kept.unionByName(fresh), version)

        tail_parts = [(r["bucket"], r["month"]) for r in new_tails.select(*PARTS).distinct().collect()]
        kept_tails = _in_parts(self._read("tails", TAILS_SCHEMA), tail_parts).join(
            new_tails.select("station", "date"), ["station", "date"], "left_anti")
        self._add("tails", kept_tails.unionByName(spark.read.parquet(tails_path).join(
            new_tails.select("station", "date"), ["station", "date"], "left_semi")), version)
        # From here on the new versions are current, all at once: one file names them.
        written = written.union(self._named("station_day", day_parts, version)).union(self._named("tails", tail_parts, version))
        written.coalesce(1).write.mode("append").parquet(self._path("versions"))
        return affected.count()


def _in_parts(df: DataFrame, parts: Sequence[tuple[int, str]]) -> DataFrame:
    """Rows of the listed (bucket, month) partitions; literal predicates prune the scan."""
    if not parts:
        return df.where(F.lit(False))
    by_bucket: dict[int, list[str]] = {}
    for b, m in parts:
        by_bucket.setdefault(int(b), []).append(m)
    cond = F.lit(False)
    for b, months in by_bucket.items():
        cond = cond | ((F.col("bucket") == b) & F.col("month").isin(months))
    return df.where(cond)
