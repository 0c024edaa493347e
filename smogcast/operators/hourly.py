"""Hourly table: conformed readings of catalogued stations, one row per (station, datetime)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.session import broadcast_if_small

HOURLY_COLUMNS = ("datetime", "station", "city", "state") + S.POLLUTANTS


def attach_station(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join of readings to the current catalog (broadcast when the catalog is small).

    Readings of codes missing from the catalog are dropped here.
    """
    return rows.join(broadcast_if_small(catalog.select("station", "city", "state")), "station")


def first_line_per_key(rows: DataFrame, keys=("station", "datetime"), order: str = "line_no",
                       values=S.POLLUTANTS) -> DataFrame:
    """Keep, per key, the row with the lowest ``order`` value, nulls and all.

    Re-delivered copies and corrections are collapsed inside each map task before the shuffle, so
    even a key that holds a large share of all lines sends only one row per task across the
    network. Nearly every line has a key of its own, so lines are ranked by sorting: a hash table would
    keep all of them, with ``order`` beside every value, and spill where the lines outgrow the memory.
    """
    first = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())
    return rows.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1).select(*keys, *values)


def build_hourly(readings: DataFrame | None, station_files: DataFrame | None, catalog: DataFrame) -> DataFrame:
    """Conformed rows of both sources → hourly table.

    Lines whose start time did not parse are dropped, only catalogued stations are kept
    with the catalog's city and state, and per (station, datetime) the line with the lowest
    ``line_no`` survives.
    """
    parts = [p for p in (readings, station_files) if p is not None]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.where(F.col("datetime").isNotNull())
    return attach_station(first_line_per_key(rows), catalog).select(*HOURLY_COLUMNS)
