"""Model bake-offs, hold-out comparisons and hyper-parameter searches over one data folder."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.models import boosting, roster
from smogcast.models import selection as SEL
from smogcast.operators import metrics as M
from smogcast.operators.split import test_rows, train_rows
from smogcast.plans.stages import Stages
from smogcast.session import materialize


def _parts(spark: SparkSession, data_dir: str):
    f = Stages(spark, data_dir).features()
    return train_rows(f), test_rows(f)


def _folds(spark: SparkSession, data_dir: str) -> list[SEL.PreparedFold]:
    """The five folds of the training rows, prepared once for all comparisons of this data folder."""
    return Stages(spark, data_dir).derived("prepared_folds", lambda: SEL.prepared_folds(_parts(spark, data_dir)[0]))


def regression_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine regressors cross-validated over five expanding folds: mean MAE, RMSE, R², fit time."""
    def build():
        train, _ = _parts(spark, data_dir)
        cands = [SEL.Candidate(name, name) for name in roster.REGRESSORS]
        res = SEL.cross_validate(train, cands, prepared=_folds(spark, data_dir))
        board = SEL.summarize(spark, res, SEL.REGRESSION_METRICS).withColumnRenamed("label", "model")
        return materialize(board.select("model", "cv_mae", "cv_rmse", "cv_r2", "fit_seconds"), "regression_leaderboard")
    return Stages(spark, data_dir).derived("regression_leaderboard", build).orderBy("cv_mae", "model")


def classification_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven classifiers, balanced and not, over five folds: weighted F1, macro F1, Severe recall.

    Models that never use weights are fitted once and reported under both settings.
    """
    def build():
        train, _ = _parts(spark, data_dir)
        cands = []
        for name in roster.CLASSIFIERS:
            settings = (True,) if name in roster.NEVER_WEIGHTED else (True, False)
            for b in settings:
                cands.append(SEL.Candidate(f"{name}|{b}", name, {"balanced": b}))
        res = SEL.cross_validate(train, cands, prepared=_folds(spark, data_dir))
        board = SEL.summarize(spark, res, SEL.CLASSIFICATION_METRICS)
        parts = F.split("label", r"\|")
        board = board.select(parts[0].alias("model"), (parts[1] == "True").alias("balanced"),
                             "cv_weighted_f1", "cv_macro_f1", "cv_severe_recall", "fit_seconds")
        # Unweighted models were fitted once; their unbalanced row is the same row.
        copies = board.where(F.col("model").isin(*sorted(roster.NEVER_WEIGHTED))).withColumn("balanced", F.lit(False))
        board = board.unionByName(copies)
        return materialize(board, "classification_leaderboard")
    return Stages(spark, data_dir).derived("classification_leaderboard", build).orderBy(
        F.col("cv_weighted_f1").desc(), "model", "balanced")


def balance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per classifier: Severe-recall gain and F1 changes from class balancing."""
    board = classification_leaderboard(spark, data_dir)
    b = board.where("balanced").alias("b")
    u = board.where(~F.col("balanced")).alias("u")
    j = b.join(u, "model")
    return j.select(
        "model", F.col("b.cv_severe_recall").alias("recall_balanced"), F.col("u.cv_severe_recall").alias("recall_unbalanced"),
        (F.col("b.cv_severe_recall") - F.col("u.cv_severe_recall")).alias("recall_gain"),
        (F.col("b.cv_weighted_f1") - F.col("u.cv_weighted_f1")).alias("weighted_f1_change"),
        (F.col("b.cv_macro_f1") - F.col("u.cv_macro_f1")).alias("macro_f1_change"),
    ).orderBy(F.col("recall_balanced").desc(), "model")


def holdout_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regressor fitted on the training part and scored on the test part, against persistence."""
    train, test = _parts(spark, data_dir)
    res = SEL.fit_and_score(train, test, [SEL.Candidate(n, n) for n in roster.REGRESSORS])
    bar = M.regression_scores(test, "target_aqi", "aqi").first()
    rows = [("persistence", bar["mae"], bar["rmse"], bar["r2"])] + [(r["label"], r["mae"], r["rmse"], r["r2"]) for r in res]
    df = spark.createDataFrame(rows, "model string, mae double, rmse double, r2 double")
    bar_mae = F.lit(bar["mae"]).cast("double")
    return df.select("model", "mae", "rmse", "r2", (F.col("mae") < bar_mae).alias("beats_bar"),
                     (F.col("mae") - bar_mae).alias("vs_bar")).orderBy("mae")


def holdout_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two balanced finalists against persistence on the test part."""
    train, test = _parts(spark, data_dir)
    res = SEL.fit_and_score(train, test, [SEL.Candidate("clf_boost_shallow", "clf_boost_shallow", {"balanced": True}),
                                          SEL.Candidate("clf_logistic", "clf_logistic", {"balanced": True})])
    bar = M.classification_scores(M.confusion(test, "target_bucket", "aqi_bucket")).first()
    rows = [("persistence", bar["weighted_f1"], bar["macro_f1"], bar["severe_recall"])] + [
        (r["label"], r["weighted_f1"], r["macro_f1"], r["severe_recall"]) for r in res]
    return spark.createDataFrame(rows, "model string, weighted_f1 double, macro_f1 double, severe_recall double")


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge penalty grid by cross-validated MAE; the best alpha is refitted on all training rows."""
    train, _ = _parts(spark, data_dir)
    summary, best, _refit = SEL.ridge_search(train, S.RIDGE_ALPHAS, prepared=_folds(spark, data_dir))
    rows = [(s["value"], s["mae"], s["rmse"], s["r2"], s["value"] == best) for s in summary]
    return spark.createDataFrame(rows, "alpha double, cv_mae double, cv_rmse double, cv_r2 double, best boolean")


def logistic_c_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse penalty C of the balanced logistic model by cross-validated macro F1, then refit."""
    train, _ = _parts(spark, data_dir)
    summary, best, _refit = SEL.grid_search(train, "clf_logistic", "c", S.LOGISTIC_CS, "macro_f1", maximize=True,
                                            fixed={"balanced": True}, prepared=_folds(spark, data_dir))
    rows = [(s["value"], s["macro_f1"], s["weighted_f1"], s["severe_recall"], s["value"] == best) for s in summary]
    return spark.createDataFrame(rows, "c double, cv_macro_f1 double, cv_weighted_f1 double, cv_severe_recall double, "
                                       "best boolean")


def _boost_params(setting: dict) -> dict:
    params = {"rounds": setting["n_estimators"], "leaves": setting["num_leaves"], "rate": setting["learning_rate"],
              "min_rows": setting["min_child_samples"]}
    if "subsample" in setting:
        params["subsample"] = setting["subsample"]
        params["colsample"] = setting["colsample_bytree"]
    return params


def boost_search(spark: SparkSession, data_dir: str, model: str, space: dict, n_settings: int, metrics: tuple[str, ...],
                 maximize: bool) -> DataFrame:
    """Seeded random search of boosting settings, by the first of ``metrics`` over the five folds; best first.

    All trials of a fold share one binned table. The table written is kept, so that a report can read it.
    """
    def build():
        train, _ = _parts(spark, data_dir)
        settings = SEL.random_settings(space, n_settings)
        res = SEL.cross_validate(train, [SEL.Candidate(str(i), model, _boost_params(s)) for i, s in enumerate(settings)],
                                 prepared=_folds(spark, data_dir))
        spec = spark.createDataFrame([(str(i), json.dumps(s)) for i, s in enumerate(settings)], "label string, setting string")
        board = SEL.summarize(spark, res, metrics).join(spec, "label").withColumn("trial", F.col("label").cast("int"))
        return materialize(board.select("trial", "setting", *(f"cv_{m}" for m in metrics), "fit_seconds"), f"{model}_search")
    first = F.col(f"cv_{metrics[0]}")
    return Stages(spark, data_dir).derived(f"{model}_search", build).orderBy(
        first.desc_nulls_last() if maximize else first.asc_nulls_last(), "trial")


def regression_boost_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """25 seeded settings of 1,728 for the shallow boosted regressor, by cross-validated MAE."""
    return boost_search(spark, data_dir, "reg_boost_shallow", S.REGRESSION_BOOST_SPACE, 25, SEL.REGRESSION_METRICS, False)


def classification_boost_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 seeded settings of 108 for the balanced boosted classifier, by cross-validated macro F1."""
    return boost_search(spark, data_dir, "clf_boost_shallow", S.CLASSIFICATION_BOOST_SPACE, 10,
                        ("macro_f1", "weighted_f1", "severe_recall"), True)


def tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned against default settings, per tuned model and metric, from the grid and random searches.

    For the ridge penalty (default alpha 1), the balanced logistic inverse penalty (default C 1) and
    the two boosted models: the cross-validated metric at the default and at the best setting, the
    lift (improvement, positive when tuning helps), and for the tuned regressors their hold-out
    scores after refitting on all training rows.

    The searches share their folds and run side by side, so that the last fits of one leave no core idle.
    """
    train, test = _parts(spark, data_dir)
    prepared = _folds(spark, data_dir)
    higher_better = {"r2", *SEL.CLASSIFICATION_METRICS}

    def report(model: str, setting: str, default: dict, tuned: dict, holdout: dict) -> list[tuple]:
        rows = []
        for m in SEL.REGRESSION_METRICS if model.startswith("reg_") else SEL.CLASSIFICATION_METRICS:
            lift = None
            if default[m] is not None and tuned[m] is not None:
                lift = (tuned[m] - default[m]) * (1 if m in higher_better else -1)
            rows.append((model, setting, m, default[m], tuned[m], lift, holdout.get(m)))
        return rows

    def ridge() -> list[tuple]:
        summary, best, refit = SEL.ridge_search(train, S.RIDGE_ALPHAS, prepared=prepared)
        by_value = {s["value"]: s for s in summary}
        scored = M.regression_scores(test.withColumn("prediction", refit.prediction()), "target_aqi", "prediction").first()
        return report("reg_ridge", f"alpha={best!r}", by_value[1.0], by_value[best], scored.asDict())

    def logistic() -> list[tuple]:
        summary, best, _ = SEL.grid_search(train, "clf_logistic", "c", S.LOGISTIC_CS, "macro_f1", True, fixed={"balanced": True},
                                           prepared=prepared)
        by_value = {s["value"]: s for s in summary}
        return report("clf_logistic", f"c={best!r}", by_value[1.0], by_value[best], {})

    def boosted(model: str, search) -> list[tuple]:
        best = search(spark, data_dir).first().asDict()
        metrics = SEL.REGRESSION_METRICS if model.startswith("reg_") else SEL.CLASSIFICATION_METRICS
        default = SEL.summarize(spark, SEL.cross_validate(train, [SEL.Candidate(model, model)], prepared=prepared), metrics).first()
        params = _boost_params(json.loads(best["setting"]))
        holdout = SEL.score(boosting.fit(model, train, **params), test) if model.startswith("reg_") else {}
        return report(model, best["setting"], *({m: r[f"cv_{m}"] for m in metrics} for r in (default, best)), holdout)

    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = [pool.submit(ridge), pool.submit(logistic), pool.submit(boosted, "reg_boost_shallow", regression_boost_search),
                 pool.submit(boosted, "clf_boost_shallow", classification_boost_search)]
        rows = [row for part in parts for row in part.result()]
    return spark.createDataFrame(rows, "model string, setting string, metric string, untuned_cv double, "
                                       "tuned_cv double, lift double, holdout double")
