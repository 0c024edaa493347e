"""Station catalog: the current (city, state) of every station code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_catalog(stations: DataFrame) -> DataFrame:
    """One row per station code: the catalog entry with the highest ``row_no`` wins.

    City and state are kept exactly as written (no trimming), and a null state stays null.
    Entries sharing a ``row_no`` are copies, so the choice does not depend on row order.
    ``max_by`` is a partial aggregate, so repeated codes are combined before the shuffle.
    """
    return (
        stations.groupBy(F.col("file_name").alias("station"))
        .agg(F.max_by(F.struct("city", "state"), "row_no").alias("entry"))
        .select("station", F.col("entry.city").alias("city"), F.col("entry.state").alias("state"))
    )


def filter_cities(catalog: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    """Keep stations whose current city name is one of ``cities`` (any state).

    ``None`` keeps every station; names match exactly, so one name shared by two states
    keeps the stations of both.
    """
    if cities is None:
        return catalog
    return catalog.where(F.col("city").isin(list(cities)))
