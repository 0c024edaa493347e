"""Ingest and daily rules: header matching, strict times, first line wins, 8-row windows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from smogcast.sources.catalog import station_catalog
from smogcast.sources.readings import conform_station_files


def catalog(spark, rows):
    return station_catalog(spark.createDataFrame(rows, "file_name string, state string, city string, row_no bigint"))


def test_catalog_last_entry_wins_and_keeps_text(spark):
    cat = catalog(spark, [("A1", "North ", "Old", 1), ("A1", "South", "New", 5), ("B2", None, "Solo", 2)])
    got = {r["station"]: (r["city"], r["state"]) for r in cat.collect()}
    assert got == {"A1": ("New", "South"), "B2": ("Solo", None)}


def test_station_files_match_headers_by_name(spark):
    lines = [
        ("F1", 1, "From Date,To Date,NH3 (ug/m3),PM2.5 (ug/m3),WS (m/s)"),
        ("F1", 2, "2020-01-01 00:00:00,2020-01-01 01:00:00,7.5,12.0,1.1"),
        ("F1", 3, "2020-01-01 01:00:00,2020-01-01 02:00:00,NA,NaN,1.1"),
        ("F2", 1, "PM2.5 (ug/m3),From Date"),
        ("F2", 2, "33.0,2020-01-01 00:00:00"),
        ("F2", 3, ",bad"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {(r["station"], r["datetime"].hour): (r["pm25"], r["nh3"]) for r in conform_station_files(df).collect()
           if r["datetime"] is not None}
    assert got == {("F1", 0): (12.0, 7.5), ("F1", 1): (None, None), ("F2", 0): (33.0, None)}


def _eight_row_reference(values):
    """Per row: mean of the non-null values among it and the 7 before, if at least 6."""
    out = []
    for i in range(len(values)):
        win = [v for v in values[max(0, i - 7): i + 1] if v is not None]
        out.append(sum(win) / len(win) if len(win) >= 6 else None)
    return out
