"""Conforming the two raw reading sources to one schema.

Both conformers return ``station, datetime, <12 pollutants>, line_no``; other ``values``, such as
weather readings, can be asked for in place of the pollutants. ``datetime`` is a
zone-free timestamp parsed strictly as ``yyyy-MM-dd HH:mm:ss``; anything else (junk, other
layouts, impossible dates) gives null and is dropped by the hourly builder. NaN becomes
null. Values are not otherwise cleaned: negative readings stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.session import broadcast_if_small


def parse_timestamp(text: Column | str) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` parse to TIMESTAMP_NTZ; null when it is not a real time."""
    t = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(t, F.lit(S.TIMESTAMP_FORMAT)).cast("timestamp_ntz")


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c).cast("double")


def conform_readings(readings: DataFrame, values: Sequence[str] = S.POLLUTANTS) -> DataFrame:
    """Delivered readings (one row per line of a station's hourly feed) to the common schema."""
    return readings.select(
        F.col("station"),
        parse_timestamp("from_date").alias("datetime"),
        *[nan_to_null(v).alias(v) for v in values],
        F.col("line_no").cast("bigint").alias("line_no"),
    )


def header_columns(header: Column) -> list[Column]:
    """The 1-based position of each known raw header in a header line (0 if absent).

    Headers are matched by exact name, so files with reordered or missing columns are read
    correctly; unknown headers (such as ``To Date``) are ignored.
    """
    names = F.split(header, ",", -1)
    return [F.array_position(names, F.lit(raw)).cast("int").alias(f"pos_{name}") for raw, name in (S.RAW_HEADERS | S.WEATHER_HEADERS).items()]


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file, where its first line has the known headers."""
    return lines.where(F.col("line_no") == 1).select("file_name", *header_columns(F.col("line")))


def _cell(cells: Column, name: str) -> Column:
    pos = F.col(f"pos_{name}")
    return F.when(pos > 0, F.try_element_at(cells, pos))


def _number(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(text.isNull() | text.isin(*S.MISSING_CELLS), F.lit(None).cast("double")).otherwise(
        F.when(~F.isnan(value), value)
    )


def conform_station_files(lines: DataFrame, broadcast_rows: int | None = None, values: Sequence[str] = S.POLLUTANTS) -> DataFrame:
    """Legacy raw CSV exports (one row per text line) to the common schema; line 1 of each file is its header."""
    return conform_lines(lines, header_positions(lines), F.col("line_no") > 1, broadcast_rows, values)


def conform_lines(lines: DataFrame, positions: DataFrame, is_body: Column, broadcast_rows: int | None = None,
                  values: Sequence[str] = S.POLLUTANTS) -> DataFrame:
    """Raw CSV lines to the common schema, given where each file has its columns.

    The header positions form a table with one row per file, which is joined to the body lines
    (broadcast when its size allows), so every line is split and typed by plain column expressions;
    no per-row Python.
    """
    positions = broadcast_if_small(positions) if broadcast_rows is None else broadcast_if_small(positions, broadcast_rows)
    joined = lines.select("file_name", "line_no", "line").join(positions, "file_name").where(is_body)
    cells = F.split(F.col("line"), ",", -1)
    return joined.select(
        F.col("file_name").alias("station"),
        parse_timestamp(_cell(cells, "datetime")).alias("datetime"),
        *[_number(_cell(cells, v)).alias(v) for v in values],
        "line_no",
    )
