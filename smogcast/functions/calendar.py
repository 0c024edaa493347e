"""Calendar columns used as model inputs: month, day of year, weekday, weekend flag, season."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogcast.functions import standards as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_of_month(month: Column | str) -> Column:
    """Indian season of a month number 1..12 (Winter Dec-Feb, Summer Mar-May,
    Monsoon Jun-Sep, Post-Monsoon Oct-Nov); null for a null month."""
    by_month = [None] * 12
    for name, months in S.SEASON_MONTHS.items():
        for m in months:
            by_month[m - 1] = name
    return F.element_at(F.array(*[F.lit(s) for s in by_month]), _col(month).cast("int"))


def day_of_week(date: Column | str) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(date)).cast("int")


def calendar_columns(date: Column | str = "date") -> dict[str, Column]:
    """The four calendar inputs and the season, keyed by output column name."""
    d = _col(date)
    dow = day_of_week(d)
    return {
        "month": F.month(d).cast("int"),
        "day_of_year": F.dayofyear(d).cast("int"),
        "day_of_week": dow,
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
        "season": season_of_month(F.month(d)),
    }


SEASON_SQL_CASE = (
    "CASE "
    + " ".join(
        f"WHEN {{m}} IN ({', '.join(str(m) for m in months)}) THEN '{name}'"
        for name, months in S.SEASON_MONTHS.items()
    )
    + " END"
)


def season_sql(month_sql: str) -> str:
    """SQL form of :func:`season_of_month`."""
    return "(" + SEASON_SQL_CASE.replace("{m}", month_sql) + ")"
