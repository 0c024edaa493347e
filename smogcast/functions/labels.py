"""Category label codec (severity ordinal 0..5), category bands and health advice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogcast.functions import standards as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_ordinal(category: Column | str) -> Column:
    """Severity ordinal of an exact category name (Good 0 ... Severe 5); null if unknown."""
    pos = F.array_position(F.array(*[F.lit(c) for c in S.CATEGORIES]), _col(category))
    return F.when(pos > 0, (pos - 1).cast("int"))


def category_of_ordinal(ordinal: Column | str) -> Column:
    """Category name of a severity ordinal; null outside 0..5."""
    o = _col(ordinal).cast("int")
    return F.when((o >= 0) & (o < len(S.CATEGORIES)),
                  F.element_at(F.array(*[F.lit(c) for c in S.CATEGORIES]), o + 1))


def is_known_category(category: Column | str) -> Column:
    """True when the value is exactly one of the six category names (case and spaces matter)."""
    return _col(category).isin(*S.CATEGORIES)


def advisory(category: Column | str) -> Column:
    """Fixed health message for a category."""
    m = F.create_map(*[x for k, v in S.ADVISORY.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, _col(category))


def category_bands(spark: SparkSession) -> DataFrame:
    """Six-row dimension: ordinal, category and its index range (lower = previous upper)."""
    rows = []
    lower = 0.0
    for i, (name, upper) in enumerate(zip(S.CATEGORIES, S.CATEGORY_UPPER)):
        rows.append((i, name, lower, upper))
        lower = upper
    schema = T.StructType([
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("lower", T.DoubleType(), False),
        T.StructField("upper", T.DoubleType(), False),
    ])
    return spark.createDataFrame(rows, schema)
