"""Incremental maintenance of the station-day table (upsert of newly arrived readings)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.plans import stage_sql as Q
from smogcast.plans.stages import catalog
from smogcast.session import configure, new_table_path
from smogcast.sources.tables import read_table
from smogcast.streaming.store import StationDayStore

DEFAULT_CUT = dt.datetime(2023, 7, 1)


def station_day_upsert(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Build the stored station-day table from lines ingested before ``cut``, then merge every
    later line as an upsert on (station, date); only the touched partitions are rewritten."""
    configure(spark)
    readings = read_table(spark, data_dir, "readings")
    cat = catalog(spark, data_dir)
    store = StationDayStore(spark, new_table_path(spark, "station_day_store")).initialize()
    cut_at = F.lit(cut).cast("timestamp_ntz")
    store.merge(readings.where(F.col("ingested_at") < cut_at), cat)
    store.merge(readings.where(F.col("ingested_at") >= cut_at), cat)
    return store.station_day()


STATION_DAY_UPSERT_SQL = Q.with_stages(Q.STATION_DAY_READINGS_CTE, "SELECT * FROM station_day")
