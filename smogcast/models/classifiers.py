"""Classifiers of tomorrow's category.

Every classifier maps the categories present in its training rows to contiguous indices
0..k-1 (in severity order) and back, so a category missing from one training set does not
renumber the others. Optional balanced weights ``n / (k * count)`` are recomputed from each
training set.

* logistic: multinomial logistic regression, ``C Σ w·(−log p) + ½‖W‖²``, solved by Newton
  steps over partition sums (a handful of passes, converged to the unique probabilities).
* Gaussian naive Bayes: per-class means and population variances from one Spark aggregate,
  with variance smoothing of 1e-9 × the largest input variance; scored by column expressions.
* linear SVM: one-vs-rest squared hinge with a penalised intercept, solved by Newton steps
  whose gradient and Hessian are summed over partitions (one pass per step).

Trees and forests are in :mod:`smogcast.models.forest`, boosted trees in :mod:`smogcast.models.boosting`.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.models.base import (
    Fitted,
    balanced_weight_map,
    class_counts,
    index_to_category,
    label_index,
    weight_column,
)
from smogcast.models.prep import Preparation, fit_preparation

SEVERE = len(S.CATEGORIES) - 1


def _setup(train: DataFrame, prep: Preparation | None, balanced: bool):
    prep = prep or fit_preparation(train)
    counts = class_counts(train)
    classes = sorted(counts)
    weights = balanced_weight_map(counts) if balanced else None
    x = prep.transform(train).withColumn("label", label_index(classes)).withColumn("weight", weight_column(weights))
    return prep, classes, weights, counts, x


def _decode(fitted: Fitted, out: DataFrame, index_col: str = "prediction") -> DataFrame:
    return out.withColumn("predicted_bucket", index_to_category(F.col(index_col), fitted.classes))


def _softmax_pass(coef: np.ndarray, intercept: np.ndarray):
    """Per partition: weighted log-loss, its gradient and Hessian for the given parameters."""
    k, d = coef.shape
    dim = k * (d + 1)

    def run(batches):
        loss, grad, hess = 0.0, np.zeros(dim), np.zeros((dim, dim))
        for b in batches:
            if len(b) == 0:
                continue
            x = np.vstack(b["_x"].to_numpy())
            xt = np.hstack([x, np.ones((x.shape[0], 1))])
            w = b["weight"].to_numpy().astype(float)
            y = np.eye(k)[b["label"].to_numpy().astype(int)]
            z = x @ coef.T + intercept
            z -= z.max(axis=1, keepdims=True)
            p = np.exp(z)
            p /= p.sum(axis=1, keepdims=True)
            loss += -(w * np.log(np.maximum((p * y).sum(axis=1), 1e-300))).sum()
            r = (p - y) * w[:, None]
            grad += (r.T @ xt).ravel()
            for a in range(k):
                for c in range(a, k):
                    s = w * p[:, a] * ((1.0 if a == c else 0.0) - p[:, c])
                    block = (xt * s[:, None]).T @ xt
                    hess[a * (d + 1):(a + 1) * (d + 1), c * (d + 1):(c + 1) * (d + 1)] += block
                    if c != a:
                        hess[c * (d + 1):(c + 1) * (d + 1), a * (d + 1):(a + 1) * (d + 1)] += block.T
        yield pd.DataFrame({"loss": [loss], "grad": [grad.tolist()], "hess": [hess.ravel().tolist()]})
    return run


def fit_logistic(train: DataFrame, prep: Preparation | None = None, balanced: bool = True, c: float = 1.0,
                 max_iter: int = 100, tol: float = 1e-12, **_) -> Fitted:
    """Multinomial logistic regression over the categories present in training.

    Minimises ``C Σ w·(−log p(y | x)) + ½‖W‖²`` (intercepts not penalised) by Newton steps:
    each step is one pass in which every partition sums its loss, gradient and Hessian with
    NumPy; the small system (categories × inputs) is solved on the driver. Probabilities are
    unique; intercepts are kept centred.
    """
    prep, classes, weights, counts, x = _setup(train, prep, balanced)
    k, d = len(classes), len(prep.columns)
    rows = prep.transform(train, as_array="_x").select(
        "_x", label_index(classes).cast("int").alias("label"), weight_column(weights).alias("weight")).persist()
    schema = "loss double, grad array<double>, hess array<double>"
    dim = k * (d + 1)
    penal = np.ones((k, d + 1))
    penal[:, -1] = 0.0
    penal = penal.ravel()

    def evaluate(theta):
        t = theta.reshape(k, d + 1)
        parts = rows.mapInPandas(_softmax_pass(t[:, :-1], t[:, -1]), schema).collect()
        loss = sum(p["loss"] for p in parts)
        grad = np.sum([np.array(p["grad"]) for p in parts], axis=0)
        hess = np.sum([np.array(p["hess"]).reshape(dim, dim) for p in parts], axis=0)
        obj = c * loss + 0.5 * float((penal * theta * theta).sum())
        return obj, c * grad + penal * theta, c * hess + np.diag(penal)

    theta = np.zeros(dim)
    try:
        obj, grad, hess = evaluate(theta)
        for _ in range(max_iter):
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
            t = 1.0
            for _ls in range(30):
                cand = theta - t * step
                new_obj, new_grad, new_hess = evaluate(cand)
                if new_obj <= obj + 1e-12 * max(1.0, abs(obj)):
                    break
                t /= 2
            done = abs(obj - new_obj) <= tol * max(1.0, abs(obj)) or np.abs(t * step).max() < 1e-12
            theta, obj, grad, hess = cand, new_obj, new_grad, new_hess
            if done:
                break
    finally:
        rows.unpersist()
    t = theta.reshape(k, d + 1)
    icpt = t[:, -1] - t[:, -1].mean()
    model = {"coef": t[:, :-1].tolist(), "intercept": icpt.tolist()}
    return Fitted("clf_logistic", "classification", prep, model, classes, _predict_softmax,
                  extra={"balanced": bool(weights), "counts": counts, "objective": obj})


def _predict_softmax(fitted: Fitted, df: DataFrame) -> DataFrame:
    x = fitted.prep.transform(df, as_array="_x").drop("features")
    scores = []
    for wc, b in zip(fitted.model["coef"], fitted.model["intercept"]):
        s = F.lit(float(b))
        for j, v in enumerate(wc):
            s = s + F.col("_x")[j] * F.lit(float(v))
        scores.append(s)
    out = x.withColumn("_z", F.array(*scores))
    out = out.withColumn("_m", F.array_max("_z"))
    out = out.withColumn("_e", F.transform("_z", lambda z: F.exp(z - F.col("_m"))))
    total = F.aggregate("_e", F.lit(0.0), lambda a, e: a + e)
    p_sev = F.lit(0.0)
    if SEVERE in fitted.classes:
        p_sev = F.col("_e")[fitted.classes.index(SEVERE)] / total
    out = out.withColumn("p_severe", p_sev).withColumn("_idx", _argmax_first([F.col("_z")[i] for i in range(len(scores))]))
    return _decode(fitted, out, "_idx").drop("_x", "_z", "_m", "_e", "_idx")


# ---------------------------------------------------------------- Gaussian naive Bayes

def fit_gaussian_nb(train: DataFrame, prep: Preparation | None = None, smoothing: float = 1e-9, **_) -> Fitted:
    """Unweighted Gaussian naive Bayes from per-class means and population variances."""
    prep = prep or fit_preparation(train)
    counts = class_counts(train)
    classes = sorted(counts)
    arr = prep.transform(train, as_array="_x").drop("features")
    d = len(prep.columns)
    per_class = arr.groupBy(label_index(classes).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col("_x")[j]).alias(f"m{j}") for j in range(d)],
        *[F.var_pop(F.col("_x")[j]).alias(f"v{j}") for j in range(d)]).collect()
    overall = arr.agg(*[F.var_pop(F.col("_x")[j]).alias(f"v{j}") for j in range(d)]).first()
    eps = smoothing * max([overall[f"v{j}"] or 0.0 for j in range(d)] + [0.0])
    n = sum(counts.values())
    params = {}
    for r in per_class:
        i = int(r["label"])
        params[i] = {
            "log_prior": math.log(counts[classes[i]] / n),
            "mean": [float(r[f"m{j}"]) for j in range(d)],
            "var": [float(r[f"v{j}"] or 0.0) + eps for j in range(d)],
        }
    return Fitted("clf_gaussian_nb", "classification", prep, params, classes, _predict_nb)


def _argmax_first(scores: list[Column]) -> Column:
    """Index of the largest score, the first one on ties (the lower category ordinal)."""
    arr = F.array(*scores)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def _predict_nb(fitted: Fitted, df: DataFrame) -> DataFrame:
    x = fitted.prep.transform(df, as_array="_x").drop("features")
    scores = []
    for i in range(len(fitted.classes)):
        p = fitted.model[i]
        s = F.lit(p["log_prior"])
        for j, (m, v) in enumerate(zip(p["mean"], p["var"])):
            if v <= 0:
                continue
            s = s - F.lit(0.5 * math.log(2 * math.pi * v)) - (F.col("_x")[j] - F.lit(m)) ** 2 / F.lit(2 * v)
        scores.append(s)
    out = x.withColumn("_idx", _argmax_first(scores))
    return _decode(fitted, out, "_idx").drop("_x", "_idx")


# ---------------------------------------------------------------- squared-hinge linear SVM

def _svm_pass(weights: np.ndarray, classes: list[int], class_weight: dict[int, float]):
    """Per partition: objective terms, gradients and Hessians of every one-vs-rest problem."""
    k, d1 = weights.shape

    def run(batches):
        obj = np.zeros(k)
        grad = np.zeros((k, d1))
        hess = np.zeros((k, d1, d1))
        for b in batches:
            if len(b) == 0:
                continue
            x = np.vstack(b["_x"].to_numpy())
            x = np.hstack([x, np.ones((x.shape[0], 1))])
            lab = b["label"].to_numpy().astype(int)
            for c in range(k):
                y = np.where(lab == c, 1.0, -1.0)
                cw = np.where(lab == c, class_weight.get(classes[c], 1.0), 1.0)
                m = 1.0 - y * (x @ weights[c])
                act = m > 0
                if not act.any():
                    continue
                xa, ya, ma, ca = x[act], y[act], m[act], cw[act]
                obj[c] += (ca * ma * ma).sum()
                grad[c] += -2.0 * ((ca * ma * ya)[:, None] * xa).sum(axis=0)
                hess[c] += 2.0 * (xa * ca[:, None]).T @ xa
        yield pd.DataFrame({"obj": [obj.tolist()], "grad": [grad.ravel().tolist()], "hess": [hess.ravel().tolist()]})
    return run


def fit_linear_svm(train: DataFrame, prep: Preparation | None = None, balanced: bool = True, c: float = 1.0,
                   max_iter: int = 50, tol: float = 1e-8, **_) -> Fitted:
    """One-vs-rest ``½(‖w‖² + b²) + C Σ c_i max(0, 1 − y(w·x + b))²`` per present category.

    ``c_i`` is the category's balanced weight for its positive rows and 1 for the others.
    """
    prep = prep or fit_preparation(train)
    counts = class_counts(train)
    classes = sorted(counts)
    cw = balanced_weight_map(counts) if balanced else {}
    x = prep.transform(train, as_array="_x").select("_x", label_index(classes).cast("int").alias("label")).persist()
    d1 = len(prep.columns) + 1
    k = len(classes)
    w = np.zeros((k, d1))
    schema = "obj array<double>, grad array<double>, hess array<double>"

    def evaluate(wm):
        parts = x.mapInPandas(_svm_pass(wm, classes, cw), schema).collect()
        obj = 0.5 * (wm * wm).sum(axis=1) + c * np.sum([np.array(p["obj"]) for p in parts], axis=0)
        grad = wm + c * np.sum([np.array(p["grad"]).reshape(k, d1) for p in parts], axis=0)
        hess = np.eye(d1)[None, :, :] + c * np.sum([np.array(p["hess"]).reshape(k, d1, d1) for p in parts], axis=0)
        return obj, grad, hess

    try:
        obj, grad, hess = evaluate(w)
        for _ in range(max_iter):
            step = np.stack([np.linalg.solve(hess[i], grad[i]) for i in range(k)])
            t = np.ones(k)
            new_w = w - t[:, None] * step
            new_obj, new_grad, new_hess = evaluate(new_w)
            # Halve the step of any problem whose objective did not decrease.
            for _ls in range(20):
                worse = new_obj > obj + 1e-12
                if not worse.any():
                    break
                t = np.where(worse, t / 2, t)
                new_w = w - t[:, None] * step
                new_obj, new_grad, new_hess = evaluate(new_w)
            done = np.abs(obj - new_obj) <= tol * np.maximum(1.0, np.abs(obj))
            w, obj, grad, hess = new_w, new_obj, new_grad, new_hess
            if done.all():
                break
    finally:
        x.unpersist()
    return Fitted("clf_linear_svm", "classification", prep, w.tolist(), classes, _predict_svm,
                  extra={"balanced": balanced})


def _predict_svm(fitted: Fitted, df: DataFrame) -> DataFrame:
    x = fitted.prep.transform(df, as_array="_x").drop("features")
    scores = []
    for wc in fitted.model:
        s = F.lit(float(wc[-1]))
        for j, v in enumerate(wc[:-1]):
            s = s + F.col("_x")[j] * F.lit(float(v))
        scores.append(s)
    out = x.withColumn("_idx", _argmax_first(scores))
    return _decode(fitted, out, "_idx").drop("_x", "_idx")
