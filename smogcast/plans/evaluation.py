"""Scoring of forecasts: the archived backtest runs and the persistence baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.functions.labels import is_known_category
from smogcast.operators import metrics as M
from smogcast.operators.split import test_rows
from smogcast.plans import stage_sql as Q
from smogcast.plans.stages import Stages
from smogcast.sources.tables import read_table

LABEL_COLUMNS = ("predicted_bucket", "observed_bucket")


def forecast_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived forecasts with rows repeated in full counted once."""
    return read_table(spark, data_dir, "forecast_log").dropDuplicates()


def _runs(log: DataFrame) -> DataFrame:
    return log.groupBy("run_id").agg(F.max("model").alias("model"), F.count(F.lit(1)).alias("_rows"))


def run_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per backtest run: n, MAE, RMSE, R², RMSE − MAE of the forecast values, and rows left out."""
    log = forecast_archive(spark, data_dir)
    usable = log.where(F.col("predicted_aqi").isNotNull() & F.col("observed_aqi").isNotNull()
                       & ~F.isnan("predicted_aqi") & ~F.isnan("observed_aqi"))
    scores = M.regression_scores(usable, "observed_aqi", "predicted_aqi", by=["run_id"])
    out = _runs(log).join(scores, "run_id", "left")
    return out.select("run_id", "model", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mae", "rmse", "r2",
                      "rmse_minus_mae", (F.col("_rows") - F.coalesce("n", F.lit(0))).cast("bigint").alias("excluded"))


def _used(log: DataFrame) -> DataFrame:
    return log.where(M.known_labels(*LABEL_COLUMNS))


def _confusion(log: DataFrame) -> DataFrame:
    return M.confusion(_used(log), "observed_bucket", "predicted_bucket", by=["run_id"],
                       groups=log.select("run_id").distinct())


def run_classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per backtest run: accuracy, weighted and macro F1, Severe recall, and rows left out."""
    log = forecast_archive(spark, data_dir)
    scores = M.classification_scores(_confusion(log), by=["run_id"])
    out = _runs(log).join(scores, "run_id", "left")
    return out.select("run_id", "model", F.col("n").cast("bigint"),
                      F.when(F.col("n") > 0, F.col("accuracy")).alias("accuracy"),
                      F.when(F.col("n") > 0, F.col("weighted_f1")).alias("weighted_f1"),
                      F.when(F.col("n") > 0, F.col("macro_f1")).alias("macro_f1"), "severe_recall",
                      (F.col("_rows") - F.col("n")).cast("bigint").alias("excluded"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed × predicted category counts per run, all 36 cells."""
    return _confusion(forecast_archive(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per category and run, with macro and weighted averages."""
    return M.classification_report(_confusion(forecast_archive(spark, data_dir)), by=["run_id"])


def severe_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the truly Severe days of each run: caught, missed and called safe."""
    return M.severe_misses(_confusion(forecast_archive(spark, data_dir)), by=["run_id"])


def forecast_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each run per city and target month; rows without both values are only counted."""
    predicted, observed = F.nanvl("predicted_aqi", F.lit(None)), F.nanvl("observed_aqi", F.lit(None))
    error = predicted - observed
    return forecast_archive(spark, data_dir).groupBy(
        "run_id", "model", "city_id", F.trunc("target_date", "month").alias("target_month")).agg(
        F.count(error).alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"), F.count_if(error.isNull()).alias("excluded"))


FORECAST_ERROR_BY_MONTH_SQL = """
WITH log AS (
    SELECT DISTINCT * FROM forecast_log
), scored AS (
    SELECT *, CASE WHEN NOT isnan(predicted_aqi) AND NOT isnan(observed_aqi) THEN predicted_aqi - observed_aqi END AS e
    FROM log
)
SELECT run_id, model, city_id, date_trunc('month', target_date)::DATE AS target_month, count(e) AS n,
       avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS bias, count(*) - count(e) AS excluded
FROM scored GROUP BY ALL
"""


def label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unmappable category labels of the archive as stored (repeats included)."""
    log = read_table(spark, data_dir, "forecast_log")
    aggs = []
    for c in LABEL_COLUMNS:
        unknown = F.col(c).isNotNull() & ~is_known_category(c)
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"), F.count_if(unknown).alias(f"{c}_unknown"),
                 F.array_sort(F.collect_set(F.when(unknown, F.col(c)))).alias(f"{c}_values")]
    row = log.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("rows").cast("bigint").alias("rows"),
                 F.col(f"{c}_nulls").cast("bigint").alias("nulls"), F.col(f"{c}_unknown").cast("bigint").alias("unknown"),
                 F.col(f"{c}_values").alias("unknown_values"))
        for c in LABEL_COLUMNS])).alias("r")).select("r.*")


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_rows(Stages(spark, data_dir).features())


def persistence_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Tomorrow equals today' on the hold-out: n, MAE, RMSE, R², RMSE − MAE."""
    return M.regression_scores(holdout(spark, data_dir), "target_aqi", "aqi")


def persistence_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Tomorrow's category equals today's' on the hold-out: accuracy, F1s, Severe recall."""
    conf = M.confusion(holdout(spark, data_dir), "target_bucket", "aqi_bucket")
    return M.classification_scores(conf)


# ---------------------------------------------------------------- reference SQL

_CATS = ", ".join(f"'{c}'" for c in S.CATEGORIES)
_CAT_VALUES = ", ".join(f"({i}, '{c}')" for i, c in enumerate(S.CATEGORIES))

LOG_CTE = """
log AS (SELECT DISTINCT * FROM forecast_log),
runs AS (SELECT run_id, max(model) AS model, count(*) AS total FROM log GROUP BY run_id)"""

RUN_REGRESSION_SCORES_SQL = Q.with_stages(LOG_CTE + """,
used AS (SELECT * FROM log WHERE predicted_aqi IS NOT NULL AND observed_aqi IS NOT NULL
         AND NOT isnan(predicted_aqi) AND NOT isnan(observed_aqi)),
s AS (SELECT run_id, count(*) AS n, avg(abs(observed_aqi - predicted_aqi)) AS mae,
             avg((observed_aqi - predicted_aqi) * (observed_aqi - predicted_aqi)) AS mse, var_pop(observed_aqi) AS v
      FROM used GROUP BY run_id)""", """
SELECT r.run_id, r.model, CAST(coalesce(s.n, 0) AS BIGINT) AS n, s.mae, sqrt(s.mse) AS rmse,
       CASE WHEN s.n >= 2 AND s.v > 0 THEN 1 - s.mse / s.v END AS r2, sqrt(s.mse) - s.mae AS rmse_minus_mae,
       CAST(r.total - coalesce(s.n, 0) AS BIGINT) AS excluded
FROM runs r LEFT JOIN s USING (run_id)
""")


def _confusion_cte(source: str, actual: str, predicted: str, group: str, groups: str) -> str:
    return f""",
cats AS (SELECT * FROM (VALUES {_CAT_VALUES}) t(ordinal, category)),
cm_used AS (SELECT * FROM {source} WHERE {actual} IN ({_CATS}) AND {predicted} IN ({_CATS})),
cm AS (
  SELECT g.{group}, a.category AS actual, p.category AS predicted, CAST(a.ordinal AS INTEGER) AS actual_ordinal,
         CAST(p.ordinal AS INTEGER) AS predicted_ordinal,
         CAST((SELECT count(*) FROM cm_used u WHERE u.{group} = g.{group} AND u.{actual} = a.category
               AND u.{predicted} = p.category) AS BIGINT) AS count
  FROM {groups} g, cats a, cats p
),
pc AS (
  SELECT a.{group}, a.actual AS category, a.actual_ordinal AS ordinal, a.support, a.tp, p.predicted_n,
         coalesce(a.tp / nullif(p.predicted_n, 0), 0.0) AS precision, coalesce(a.tp / nullif(a.support, 0), 0.0) AS recall
  FROM (SELECT {group}, actual, actual_ordinal, sum(count) AS support, sum(CASE WHEN actual = predicted THEN count ELSE 0 END) AS tp
        FROM cm GROUP BY ALL) a
  JOIN (SELECT {group}, predicted, sum(count) AS predicted_n FROM cm GROUP BY ALL) p
    ON a.{group} = p.{group} AND a.actual = p.predicted
),
pcf AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM pc),
scores AS (
  SELECT {group}, CAST(sum(support) AS BIGINT) AS n, sum(tp) / nullif(sum(support), 0) AS accuracy,
         sum(f1 * support) / nullif(sum(support), 0) AS weighted_f1,
         avg(CASE WHEN support > 0 OR predicted_n > 0 THEN f1 END) AS macro_f1,
         coalesce(max(CASE WHEN category = '{S.CATEGORIES[-1]}' THEN recall END), 0.0) AS severe_recall
  FROM pcf GROUP BY {group}
)"""


_RUN_CM = LOG_CTE + _confusion_cte("log", "observed_bucket", "predicted_bucket", "run_id", "runs")

CONFUSION_MATRIX_SQL = Q.with_stages(_RUN_CM, "SELECT * FROM cm")

RUN_CLASSIFICATION_SCORES_SQL = Q.with_stages(_RUN_CM, """
SELECT r.run_id, r.model, s.n, s.accuracy, s.weighted_f1, s.macro_f1, s.severe_recall,
       CAST(r.total - s.n AS BIGINT) AS excluded
FROM runs r JOIN scores s USING (run_id)
""")

CLASSIFICATION_REPORT_SQL = Q.with_stages(_RUN_CM, """
SELECT run_id, category AS label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM pcf
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM pcf GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / nullif(sum(support), 0), sum(recall * support) / nullif(sum(support), 0),
       sum(f1 * support) / nullif(sum(support), 0), CAST(sum(support) AS BIGINT) FROM pcf GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(tp) / nullif(sum(support), 0), CAST(sum(support) AS BIGINT) FROM pcf GROUP BY run_id
""")

SEVERE_MISS_REPORT_SQL = Q.with_stages(_RUN_CM, f"""
SELECT run_id, CAST(sum(CASE WHEN actual = 'Severe' THEN count ELSE 0 END) AS BIGINT) AS severe_days,
       CAST(sum(CASE WHEN actual = 'Severe' AND predicted = 'Severe' THEN count ELSE 0 END) AS BIGINT) AS caught,
       CAST(sum(CASE WHEN actual = 'Severe' AND predicted <> 'Severe' THEN count ELSE 0 END) AS BIGINT) AS missed,
       CAST(sum(CASE WHEN actual = 'Severe' AND predicted IN ({', '.join(repr(c) for c in S.SAFE_CATEGORIES)}) THEN count ELSE 0 END) AS BIGINT) AS called_safe
FROM cm GROUP BY run_id
""")

LABEL_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count_if({c} IS NULL) AS BIGINT) AS nulls,
       CAST(count_if({c} IS NOT NULL AND {c} NOT IN ({_CATS})) AS BIGINT) AS unknown,
       coalesce(list_sort(list_distinct(list({c}) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({_CATS})))), []) AS unknown_values
FROM forecast_log""" for c in LABEL_COLUMNS)

_HOLDOUT = Q.FEATURES_CTE + f""",
holdout AS (SELECT *, 1 AS one FROM features WHERE date >= DATE '{S.CUTOFF_DATE.isoformat()}'),
one_group AS (SELECT 1 AS one)"""

PERSISTENCE_REGRESSION_SQL = Q.with_stages(_HOLDOUT, """
SELECT CAST(count(*) AS BIGINT) AS n, avg(abs(target_aqi - aqi)) AS mae, sqrt(avg((target_aqi - aqi) * (target_aqi - aqi))) AS rmse,
       CASE WHEN count(*) >= 2 AND var_pop(target_aqi) > 0 THEN 1 - avg((target_aqi - aqi) * (target_aqi - aqi)) / var_pop(target_aqi) END AS r2,
       sqrt(avg((target_aqi - aqi) * (target_aqi - aqi))) - avg(abs(target_aqi - aqi)) AS rmse_minus_mae
FROM holdout
""")

PERSISTENCE_CLASSIFICATION_SQL = Q.with_stages(
    _HOLDOUT + _confusion_cte("holdout", "target_bucket", "aqi_bucket", "one", "one_group"),
    "SELECT n, accuracy, weighted_f1, macro_f1, severe_recall FROM scores")
