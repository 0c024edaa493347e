"""Shared pieces of every forecaster: the training frame, labels, weights and the fitted wrapper.

A forecaster is fitted on raw feature rows: it fits its own preparation on those rows, so
cross-validation refits everything per fold and validation rows never reach a statistic.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.functions.labels import category_ordinal
from smogcast.models.prep import Preparation, fit_preparation

TARGET = "target_aqi"
TARGET_BUCKET = "target_bucket"
KEY = ("city_id", "date")
LAYOUT_ROWS = 50_000  # rows per partition in a fixed layout


def class_counts(train: DataFrame, label: str = TARGET_BUCKET) -> dict[int, int]:
    """Training rows per present category ordinal (a handful of rows reach the driver)."""
    rows = train.groupBy(category_ordinal(label).alias("o")).count().where(F.col("o").isNotNull()).collect()
    return {int(r["o"]): int(r["count"]) for r in rows}


def balanced_weight_map(counts: dict[int, int]) -> dict[int, float]:
    """n / (k * count) per present category."""
    n, k = sum(counts.values()), len(counts)
    return {o: n / (k * c) for o, c in counts.items()}


def weight_column(weights: dict[int, float] | None, label: str = TARGET_BUCKET) -> Column:
    if not weights:
        return F.lit(1.0)
    m = F.create_map(*[x for o, w in sorted(weights.items()) for x in (F.lit(o), F.lit(float(w)))])
    return F.coalesce(F.element_at(m, category_ordinal(label)), F.lit(1.0))


def label_index(classes: list[int], label: str = TARGET_BUCKET) -> Column:
    """Contiguous 0..k-1 index of the row's category among the classes present in training."""
    pos = F.array_position(F.array(*[F.lit(o) for o in classes]), category_ordinal(label))
    return (pos - 1).cast("double")


def index_to_category(index: Column, classes: list[int]) -> Column:
    """Category name of a contiguous class index."""
    names = [S.CATEGORIES[o] for o in classes]
    return F.element_at(F.array(*[F.lit(n) for n in names]), index.cast("int") + 1)


@dataclass
class Fitted:
    """A fitted forecaster: its preparation, classes (for classifiers) and the fitted model."""

    name: str
    task: str
    prep: Preparation
    model: Any
    classes: list[int] = field(default_factory=list)
    predict_fn: Any = None
    extra: dict = field(default_factory=dict)
    seconds: float | None = None  # the fit's own time, where it is known

    def predict(self, df: DataFrame) -> DataFrame:
        return self.predict_fn(self, df)


def prepared(train: DataFrame, prep: Preparation | None = None, drop_last_season: bool = False):
    prep = prep or fit_preparation(train)
    return prep, prep.transform(train, drop_last_season=drop_last_season)


def fixed_layout(train: DataFrame) -> DataFrame:
    """The rows dealt out and ordered by city and date, in a number of partitions that only their count decides.

    With this layout, sums over the rows are added up in one order, and a forest depends on its
    training rows and seed alone, however the rows were stored.
    """
    parts = max(-(-train.count() // LAYOUT_ROWS), 1)
    return train.repartition(parts, *KEY).sortWithinPartitions(*KEY)
