"""Column builders for the CPCB sub-indices, the composite AQI and its health category.

All builders return plain Spark ``Column`` expressions, so they run inside whole-stage
codegen and can be used in ``select``/``withColumn`` over tables of any size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from smogcast.functions import standards as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sub_index(concentration: Column | str, pollutant: str) -> Column:
    """Sub-index of one pollutant.

    The first band whose upper concentration is at least ``c`` gives
    ``(i_hi - i_lo) / (c_hi - c_lo) * (c - c_lo) + i_lo``, clamped to 0..500. A value above
    every band gives 500. Values between two bands therefore extrapolate from the higher
    band (30.5 ug/m3 of PM2.5 gives 50.155...). Null stays null; NaN is treated as null.
    """
    c = _col(concentration)
    c = F.when(~F.isnan(c), c)
    bands = S.CONCENTRATION_BANDS[pollutant]
    expr = None
    for (c_lo, c_hi), (i_lo, i_hi) in zip(bands, S.INDEX_BANDS):
        slope = (i_hi - i_lo) / (c_hi - c_lo)
        value = F.lit(slope) * (c - F.lit(c_lo)) + F.lit(i_lo)
        value = F.least(F.greatest(value, F.lit(S.INDEX_MIN)), F.lit(S.INDEX_MAX))
        cond = c <= F.lit(c_hi)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(expr.otherwise(F.lit(S.INDEX_MAX)))


def sub_indices(values: Mapping[str, Column | str] | None = None) -> dict[str, Column]:
    """Sub-index column for each of the seven index pollutants, keyed by pollutant."""
    values = values or {p: p for p in S.INDEX_POLLUTANTS}
    return {p: sub_index(values[p], p) for p in S.INDEX_POLLUTANTS}


def composite_aqi(subs: Mapping[str, Column | str]) -> Column:
    """Largest sub-index, or null unless at least three exist and one is PM2.5 or PM10."""
    cols = [_col(subs[p]) for p in S.INDEX_POLLUTANTS]
    present = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    particulate = F.lit(False)
    for p in S.PARTICULATES:
        particulate = particulate | _col(subs[p]).isNotNull()
    return F.when((present >= S.MIN_SUB_INDICES) & particulate, F.greatest(*cols))


def aqi_category(aqi: Column | str) -> Column:
    """Health category of an (unrounded) AQI value; inclusive upper bounds, Severe above 400."""
    a = _col(aqi)
    expr = None
    for name, upper in zip(S.CATEGORIES[:-1], S.CATEGORY_UPPER[:-1]):
        cond = a <= F.lit(upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(S.CATEGORIES[-1])))


def with_aqi(df, values: Mapping[str, Column | str] | None = None, keep_sub_indices: bool = False,
             aqi_col: str = "aqi", bucket_col: str = "aqi_bucket"):
    """Add ``aqi`` and ``aqi_bucket`` computed from the daily values of ``df``.

    Each sub-index is computed once and reused for the composite; with
    ``keep_sub_indices`` the seven ``si_<pollutant>`` columns are kept.
    """
    subs = sub_indices(values)
    names = {p: f"si_{p}" for p in S.INDEX_POLLUTANTS}
    out = df.select("*", *[subs[p].alias(names[p]) for p in S.INDEX_POLLUTANTS])
    out = out.withColumn(aqi_col, composite_aqi({p: names[p] for p in S.INDEX_POLLUTANTS}))
    out = out.withColumn(bucket_col, aqi_category(aqi_col))
    if not keep_sub_indices:
        out = out.drop(*names.values())
    return out


def sub_index_sql(value_sql: str, pollutant: str) -> str:
    """The same sub-index rule as a SQL expression, for cross-checks on other engines."""
    bands = S.CONCENTRATION_BANDS[pollutant]
    parts = []
    for (c_lo, c_hi), (i_lo, i_hi) in zip(bands, S.INDEX_BANDS):
        slope = f"((CAST({i_hi!r} AS DOUBLE) - CAST({i_lo!r} AS DOUBLE)) / (CAST({c_hi!r} AS DOUBLE) - CAST({c_lo!r} AS DOUBLE)))"
        value = f"{slope} * ({value_sql} - CAST({c_lo!r} AS DOUBLE)) + CAST({i_lo!r} AS DOUBLE)"
        parts.append(f"WHEN {value_sql} <= CAST({c_hi!r} AS DOUBLE) THEN least(greatest({value}, 0.0), 500.0)")
    return f"(CASE WHEN {value_sql} IS NULL THEN NULL {' '.join(parts)} ELSE 500.0 END)"


def composite_aqi_sql(sub_sql: Mapping[str, str]) -> str:
    """SQL form of :func:`composite_aqi` over the given sub-index expressions."""
    present = " + ".join(f"(CASE WHEN {sub_sql[p]} IS NULL THEN 0 ELSE 1 END)" for p in S.INDEX_POLLUTANTS)
    particulate = " OR ".join(f"{sub_sql[p]} IS NOT NULL" for p in S.PARTICULATES)
    # greatest() must skip nulls, as Spark's does.
    values = ", ".join(f"coalesce({sub_sql[p]}, -1.0)" for p in S.INDEX_POLLUTANTS)
    return f"(CASE WHEN ({present}) >= {S.MIN_SUB_INDICES} AND ({particulate}) THEN greatest({values}) END)"


def aqi_category_sql(aqi_sql: str) -> str:
    """SQL form of :func:`aqi_category`."""
    whens = " ".join(
        f"WHEN {aqi_sql} <= {upper!r} THEN '{name}'"
        for name, upper in zip(S.CATEGORIES[:-1], S.CATEGORY_UPPER[:-1])
    )
    return f"(CASE WHEN {aqi_sql} IS NULL THEN NULL {whens} ELSE '{S.CATEGORIES[-1]}' END)"
