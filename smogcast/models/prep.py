"""Model input preparation: median imputation, standard scaling, season indicators.

Fitted on training rows only. Each numeric input is filled with its exact training median
(mean of the two middle values for an even count), then centred by the training mean and
divided by the population standard deviation computed after the fill (by 1 when that is 0).
An input null on every training row is left out. Each season seen in training gets a 0/1
indicator (alphabetical order); an unseen season gives all zeros.

The fitted statistics are a few numbers per input. They are applied as plain column
expressions, so preparing a table of any size is one projection with no Python per row.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.operators.quantiles import exact_quantiles


@dataclass
class Preparation:
    """Fitted preparation: per input (median, mean, std, scale) and the season levels."""

    inputs: list[str]
    median: dict[str, float | None]
    mean: dict[str, float | None]
    std: dict[str, float | None]
    seasons: list[str] = field(default_factory=list)

    @property
    def used_inputs(self) -> list[str]:
        return [c for c in self.inputs if self.median.get(c) is not None]

    def scale(self, c: str) -> float:
        s = self.std[c]
        return 1.0 if not s else float(s)

    @property
    def columns(self) -> list[str]:
        """Names of the prepared columns, in design-matrix order."""
        return self.used_inputs + [f"season={s}" for s in self.seasons]

    def expressions(self, drop_last_season: bool = False) -> list[Column]:
        cols = []
        for c in self.used_inputs:
            filled = F.coalesce(F.col(c).cast("double"), F.lit(float(self.median[c])))
            cols.append((filled - F.lit(float(self.mean[c]))) / F.lit(self.scale(c)))
        seasons = self.seasons[:-1] if drop_last_season and self.seasons else self.seasons
        for s in seasons:
            cols.append(F.when(F.col(S.CATEGORICAL_INPUT) == F.lit(s), 1.0).otherwise(0.0))
        return cols

    def transform(self, df: DataFrame, output: str = "features", as_array: str | None = None,
                  drop_last_season: bool = False) -> DataFrame:
        """Add the prepared inputs as a vector column (and optionally as an array column)."""
        arr = F.array(*self.expressions(drop_last_season))
        out = df.withColumn(as_array or "_x", arr)
        out = out.withColumn(output, array_to_vector(F.col(as_array or "_x")))
        return out if as_array else out.drop("_x")

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Preparation":
        return cls(**json.loads(text))


def fit_preparation(train: DataFrame, inputs=S.NUMERIC_INPUTS) -> Preparation:
    """Fit medians, means and scales of ``inputs`` and the season levels on ``train``.

    The medians of all inputs come from one exact-quantile job over the unpivoted inputs
    (grouped by input name); means and standard deviations from one aggregate after the fill.
    """
    inputs = list(inputs)
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in inputs
    ])).alias("p")).select("p.feature", "p.v")
    med_rows = exact_quantiles(long, "v", (0.5,), by=["feature"]).collect()
    median = {c: None for c in inputs}
    for r in med_rows:
        median[r["feature"]] = r["q0"]
    aggs = []
    for c in inputs:
        if median[c] is None:
            continue
        filled = F.coalesce(F.col(c).cast("double"), F.lit(float(median[c])))
        aggs += [F.avg(filled).alias(f"m_{c}"), F.stddev_pop(filled).alias(f"s_{c}")]
    row = train.agg(*aggs).first() if aggs else None
    mean = {c: (row[f"m_{c}"] if row is not None and median[c] is not None else None) for c in inputs}
    std = {c: (row[f"s_{c}"] if row is not None and median[c] is not None else None) for c in inputs}
    seasons = sorted(r[0] for r in train.select(S.CATEGORICAL_INPUT).where(
        F.col(S.CATEGORICAL_INPUT).isNotNull()).distinct().collect())
    return Preparation(inputs, median, mean, std, seasons)


def statistics_frame(prep: Preparation, spark) -> DataFrame:
    """The fitted preparation as a table: one row per numeric input, then one per season level."""
    rows = []
    for c in prep.inputs:
        m = prep.median[c]
        rows.append((c, m, prep.mean[c], prep.std[c], prep.scale(c) if m is not None else None))
    for s in prep.seasons:
        rows.append((f"season={s}", None, None, None, None))
    return spark.createDataFrame(rows, "feature string, median double, mean double, std double, scale double")
