"""Single-model forecasts (fit on training rows, apply to test rows) and fitted preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogcast.functions import standards as S
from smogcast.functions.labels import category_of_ordinal
from smogcast.models import roster
from smogcast.models.base import balanced_weight_map, class_counts
from smogcast.models.prep import fit_preparation, statistics_frame
from smogcast.operators.split import test_rows, train_rows
from smogcast.plans import stage_sql as Q
from smogcast.plans.stages import Stages
from smogcast.session import materialize

KEY = ["city_id", "date"]


def _parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    f = Stages(spark, data_dir).features()
    return train_rows(f), test_rows(f)


def holdout_predictions(spark: SparkSession, data_dir: str, name: str, **params) -> DataFrame:
    """Fit ``name`` on the training part and predict the test part; result written and read back."""
    train, test = _parts(spark, data_dir)
    fitted = roster.fit(name, train, **params)
    out = fitted.predict(test)
    cols = KEY + (["prediction"] if fitted.task == "regression" else
                  ["predicted_bucket"] + (["p_severe"] if name == "clf_logistic" else []))
    return materialize(out.select(*cols), name)


def reg_linear(spark, data_dir):
    """Ordinary least squares forecast of tomorrow's AQI."""
    return holdout_predictions(spark, data_dir, "reg_linear")


def reg_ridge(spark, data_dir):
    """Ridge (alpha 1) forecast of tomorrow's AQI, the served regressor."""
    return holdout_predictions(spark, data_dir, "reg_ridge")


def reg_lasso(spark, data_dir):
    return holdout_predictions(spark, data_dir, "reg_lasso")


def reg_elastic_net(spark, data_dir):
    return holdout_predictions(spark, data_dir, "reg_elastic_net")


def reg_knn(spark, data_dir):
    """Mean next-day AQI of the five nearest training days (exact)."""
    return holdout_predictions(spark, data_dir, "reg_knn")


def reg_knn_approx(spark, data_dir):
    """Mean next-day AQI of five approximate nearest training days."""
    return holdout_predictions(spark, data_dir, "reg_knn_approx")


def reg_tree(spark, data_dir):
    return holdout_predictions(spark, data_dir, "reg_tree")


def reg_forest(spark, data_dir):
    return holdout_predictions(spark, data_dir, "reg_forest")


def reg_boost_depthwise(spark, data_dir):
    return holdout_predictions(spark, data_dir, "reg_boost_depthwise")


def reg_boost_shallow(spark, data_dir):
    return holdout_predictions(spark, data_dir, "reg_boost_shallow")


def clf_logistic(spark, data_dir):
    """Balanced multinomial logistic regression: category and probability of Severe."""
    return holdout_predictions(spark, data_dir, "clf_logistic")


def clf_gaussian_nb(spark, data_dir):
    return holdout_predictions(spark, data_dir, "clf_gaussian_nb")


def clf_linear_svm(spark, data_dir):
    return holdout_predictions(spark, data_dir, "clf_linear_svm")


def clf_tree(spark, data_dir):
    return holdout_predictions(spark, data_dir, "clf_tree")


def clf_forest(spark, data_dir):
    return holdout_predictions(spark, data_dir, "clf_forest")


def clf_boost_depthwise(spark, data_dir):
    return holdout_predictions(spark, data_dir, "clf_boost_depthwise")


def clf_boost_shallow(spark, data_dir):
    return holdout_predictions(spark, data_dir, "clf_boost_shallow")


def preprocessing_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians, means and scales of the 21 numeric inputs, and the season levels."""
    train, _ = _parts(spark, data_dir)
    return statistics_frame(fit_preparation(train), spark)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category training weights n / (k * count)."""
    train, _ = _parts(spark, data_dir)
    counts = class_counts(train)
    weights = balanced_weight_map(counts)
    rows = [(o, counts[o], weights[o]) for o in sorted(counts)]
    df = spark.createDataFrame(rows, "ordinal int, rows bigint, weight double")
    return df.select(category_of_ordinal("ordinal").alias("category"), "rows", "weight")


# ---------------------------------------------------------------- reference SQL

_TRAIN = Q.FEATURES_CTE + f""",
train AS (SELECT * FROM features WHERE date < DATE '{S.CUTOFF_DATE.isoformat()}')"""


def _stat_sql(c: str) -> str:
    med = f"(SELECT quantile_cont({c}, 0.5) FROM train)"
    filled = f"coalesce(CAST({c} AS DOUBLE), {med})"
    return (f"SELECT '{c}' AS feature, {med} AS median, CASE WHEN {med} IS NOT NULL THEN avg({filled}) END AS mean, "
            f"CASE WHEN {med} IS NOT NULL THEN stddev_pop({filled}) END AS std, "
            f"CASE WHEN {med} IS NOT NULL THEN CASE WHEN stddev_pop({filled}) = 0 THEN 1.0 ELSE stddev_pop({filled}) END END AS scale "
            f"FROM train")


PREPROCESSING_STATISTICS_SQL = Q.with_stages(_TRAIN, "\nUNION ALL\n".join(
    [_stat_sql(c) for c in S.NUMERIC_INPUTS]
    + ["SELECT 'season=' || season, NULL, NULL, NULL, NULL FROM (SELECT DISTINCT season FROM train WHERE season IS NOT NULL)"]))

BALANCED_WEIGHTS_SQL = Q.with_stages(_TRAIN, """
SELECT target_bucket AS category, CAST(count(*) AS BIGINT) AS rows,
       (SELECT count(*) FROM train) / ((SELECT count(DISTINCT target_bucket) FROM train) * count(*)) AS weight
FROM train GROUP BY target_bucket
""")
