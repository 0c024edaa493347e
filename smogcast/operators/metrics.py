"""Forecast skill metrics, per group (run, model, fold) or overall.

Regression: n, MAE, RMSE, R², RMSE − MAE in one aggregate. Classification: everything is
derived from the long-form confusion counts (group × actual × predicted), so accuracy,
per-class precision/recall/F1, weighted and macro F1 and Severe recall come from a few
small aggregates, and absent classes are handled explicitly: a class with no predictions
has precision 0, one with no rows recall 0, and macro F1 averages over the classes seen
in truth or prediction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.functions.labels import is_known_category


def regression_scores(df: DataFrame, truth: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """n, mae, rmse, r2 (1 − SSE / SST; null for n < 2 or constant truth) and rmse − mae."""
    by = list(by)
    e = F.col(truth) - F.col(pred)
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("_mse"),
        F.var_pop(truth).alias("_var"))
    rmse = F.sqrt("_mse")
    r2 = F.when((F.col("n") >= 2) & (F.col("_var") > 0), F.lit(1.0) - F.col("_mse") / F.col("_var"))
    return g.select(*by, F.col("n").cast("bigint"), "mae", rmse.alias("rmse"), r2.alias("r2"),
                    (rmse - F.col("mae")).alias("rmse_minus_mae"))


def confusion(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = (),
              groups: DataFrame | None = None) -> DataFrame:
    """All 36 cells per group: ``by..., actual, predicted, actual_ordinal, predicted_ordinal, count``.

    Rows must hold known categories in both columns. ``groups`` lists the groups to report
    (default: those present in ``df``); each group row is expanded to the 36 cells with a
    generator, then the observed counts are joined on.
    """
    by = list(by)
    counts = df.groupBy(*by, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    keys = (groups if groups is not None else df.select(*by).distinct()) if by else None
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                 F.lit(i).alias("actual_ordinal"), F.lit(j).alias("predicted_ordinal"))
        for i, a in enumerate(S.CATEGORIES) for j, p in enumerate(S.CATEGORIES)]))
    if keys is None:
        grid = df.sparkSession.range(1).select(cells.alias("c")).select("c.*")
    else:
        grid = keys.select(*by, cells.alias("c")).select(*by, "c.*")
    out = grid.join(counts, by + ["actual", "predicted"], "left")
    return out.select(*by, "actual", "predicted", F.col("actual_ordinal").cast("int"),
                      F.col("predicted_ordinal").cast("int"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def per_class(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group and category: tp, support (actual count), predicted count, precision, recall, f1."""
    by = list(by)
    actual = conf.groupBy(*by, F.col("actual").alias("category"), F.col("actual_ordinal").alias("ordinal")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0)).alias("tp"))
    pred = conf.groupBy(*by, F.col("predicted").alias("category")).agg(F.sum("count").alias("predicted"))
    c = actual.join(pred, by + ["category"])
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    c = c.select(*by, "category", F.col("ordinal").cast("int"), F.col("tp").cast("bigint"),
                 F.col("support").cast("bigint"), F.col("predicted").cast("bigint"),
                 precision.cast("double").alias("precision"), recall.cast("double").alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return c.withColumn("f1", f1)


def classification_scores(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n, accuracy, weighted F1, macro F1 (classes seen in truth or prediction), Severe recall."""
    by = list(by)
    pc = per_class(conf, by)
    seen = (F.col("support") > 0) | (F.col("predicted") > 0)
    g = pc.groupBy(*by).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("_tp"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf1"),
        F.avg(F.when(seen, F.col("f1"))).alias("macro_f1"),
        F.max(F.when(F.col("category") == S.CATEGORIES[-1], F.col("recall"))).alias("severe_recall"))
    return g.select(*by, F.col("n").cast("bigint"), F.try_divide(F.col("_tp"), F.col("n")).cast("double").alias("accuracy"),
                    F.try_divide(F.col("_wf1"), F.col("n")).cast("double").alias("weighted_f1"),
                    F.col("macro_f1").cast("double"), F.coalesce("severe_recall", F.lit(0.0)).alias("severe_recall"))


def classification_report(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: one row per category, then 'macro avg' (all six), 'weighted avg' and 'accuracy'."""
    by = list(by)
    pc = per_class(conf, by)
    rows = pc.select(*by, F.col("category").alias("label"), "ordinal", "precision", "recall", "f1", "support")
    g = pc.groupBy(*by).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("_tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    n = F.col("n").cast("bigint")
    summary = g.select(*by, F.explode(F.array(
        F.struct(F.lit("macro avg").alias("label"), F.lit(6).alias("ordinal"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.lit(7).alias("ordinal"),
                 F.try_divide(F.col("wp"), F.col("n")).alias("precision"),
                 F.try_divide(F.col("wr"), F.col("n")).alias("recall"),
                 F.try_divide(F.col("wf"), F.col("n")).alias("f1"), n.alias("support")),
        F.struct(F.lit("accuracy").alias("label"), F.lit(8).alias("ordinal"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), F.try_divide(F.col("_tp"), F.col("n")).alias("f1"),
                 n.alias("support")),
    )).alias("r")).select(*by, "r.*")
    out = rows.unionByName(summary)
    return out.orderBy(*by, "ordinal").select(*by, "label", F.col("precision").cast("double"),
                                              F.col("recall").cast("double"), F.col("f1").cast("double"),
                                              F.col("support").cast("bigint"))


def severe_misses(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Of the truly Severe rows per group: total, caught, missed, called safe (Good..Moderate)."""
    by = list(by)
    severe = F.col("actual") == S.CATEGORIES[-1]
    g = conf.groupBy(*by).agg(
        F.sum(F.when(severe, F.col("count")).otherwise(0)).alias("severe_days"),
        F.sum(F.when(severe & (F.col("predicted") == S.CATEGORIES[-1]), F.col("count")).otherwise(0)).alias("caught"),
        F.sum(F.when(severe & F.col("predicted").isin(*S.SAFE_CATEGORIES), F.col("count")).otherwise(0)).alias("called_safe"))
    return g.select(*by, F.col("severe_days").cast("bigint"), F.col("caught").cast("bigint"),
                    (F.col("severe_days") - F.col("caught")).cast("bigint").alias("missed"),
                    F.col("called_safe").cast("bigint"))




def known_labels(*columns: str) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & is_known_category(c)
    return cond
