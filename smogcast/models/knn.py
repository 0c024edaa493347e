"""Nearest-neighbour regression: mean next-day AQI of the k most similar training days.

Exact search compares every test row with every training row, yet never forms all pairs as
rows and never routes either side through the driver. Training rows are split into blocks
of bounded size and test rows into bounded blocks as well; each (training block, test block)
pair is one ``cogroup`` group in which pandas/numpy computes distances and keeps the k best
candidates per test row. A final group-by per test row merges the k candidates of every
block. Memory per task is bounded by the block sizes, whatever the table sizes.

Approximate search partitions the training rows into k-means cells (MLlib ``KMeans``) and
visits, per test row, only the nearest cells that together hold at least ``probe_rows``
training rows; within the visited cells the search is the same exact blocked top-k.

Ties at equal distance go to the earlier (date, city_id) training row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogcast.functions import standards as S
from smogcast.models.base import TARGET, Fitted
from smogcast.models.prep import Preparation, fit_preparation

BLOCK_ROWS = 20_000

_CANDIDATE = T.StructType([
    T.StructField("qid", T.LongType()),
    T.StructField("dist", T.DoubleType()),
    T.StructField("tdate", T.DateType()),
    T.StructField("tcity", T.StringType()),
    T.StructField("target", T.DoubleType()),
])


def _block_top_k(k: int, margin: int = 16, chunk: int = 512):
    """Per (training block, test block): the k nearest training rows of every test row.

    Candidates are preselected with the expanded form |q|^2 + |a|^2 - 2 q.a (one matrix
    product per chunk of test rows), then re-ranked on exact squared differences, so that
    the order (and ties) match a direct computation.
    """
    def run(train: pd.DataFrame, test: pd.DataFrame) -> pd.DataFrame:
        cols = [f.name for f in _CANDIDATE.fields]
        if train.empty or test.empty:
            return pd.DataFrame({c: [] for c in cols})
        order = np.lexsort((train["city_id"].astype(str).to_numpy(), train["date"].astype(str).to_numpy()))
        tr = train.iloc[order].reset_index(drop=True)
        a = np.vstack(tr["x"].to_numpy()).astype(np.float64)
        a2 = (a * a).sum(axis=1)
        q_all = np.vstack(test["x"].to_numpy()).astype(np.float64)
        qids = test["qid"].to_numpy()
        kk = min(k, a.shape[0])
        pre = min(a.shape[0], kk + margin)
        rows = []
        for start in range(0, q_all.shape[0], chunk):
            q = q_all[start:start + chunk]
            approx = (q * q).sum(axis=1)[:, None] + a2[None, :] - 2.0 * (q @ a.T)
            cand = np.argpartition(approx, pre - 1, axis=1)[:, :pre] if pre < a.shape[0] else \
                np.tile(np.arange(a.shape[0]), (q.shape[0], 1))
            for r in range(q.shape[0]):
                c = np.sort(cand[r])
                exact = ((a[c] - q[r]) ** 2).sum(axis=1)
                best = c[np.lexsort((c, exact))[:kk]]
                for j in best:
                    rows.append((int(qids[start + r]), float(np.sqrt(((a[j] - q[r]) ** 2).sum())),
                                 tr["date"].iat[j], tr["city_id"].iat[j], float(tr["target"].iat[j])))
        return pd.DataFrame(rows, columns=cols)
    return run


def _blocked_search(train: DataFrame, test: DataFrame, k: int, block_rows: int) -> DataFrame:
    """``train``: part, x, target, date, city_id. ``test``: qid, x, parts (array of parts to visit).

    Returns the k nearest candidates per qid.
    """
    sizes = train.groupBy("part").agg(F.count(F.lit(1)).alias("_tn"))
    visits = test.select("qid", "x", F.explode("parts").alias("part"))
    qsizes = visits.groupBy("part").agg(F.count(F.lit(1)).alias("_qn"))
    blocks = sizes.join(qsizes, "part").select(
        "part", F.greatest(F.lit(1), F.ceil(F.col("_tn") / block_rows)).cast("int").alias("_tb"),
        F.greatest(F.lit(1), F.ceil(F.col("_qn") / block_rows)).cast("int").alias("_qb"))
    # One row per part (a single part for exact search, about sqrt(n) cells otherwise).
    blocks = F.broadcast(blocks)
    tr = train.join(blocks, "part").withColumn("_ts", F.pmod(F.xxhash64("date", "city_id"), F.col("_tb")).cast("int"))
    tr = tr.select("part", "_ts", F.explode(F.sequence(F.lit(0), F.col("_qb") - 1)).alias("_qs"),
                   "x", "target", "date", "city_id")
    qs = visits.join(blocks, "part").withColumn("_qs", F.pmod(F.xxhash64("qid"), F.col("_qb")).cast("int"))
    qs = qs.select("part", F.explode(F.sequence(F.lit(0), F.col("_tb") - 1)).alias("_ts"), "_qs", "qid", "x")
    cand = tr.groupBy("part", "_ts", "_qs").cogroup(qs.groupBy("part", "_ts", "_qs")).applyInPandas(
        _block_top_k(k), _CANDIDATE)
    best = cand.groupBy("qid").agg(F.slice(F.array_sort(F.collect_list(F.struct("dist", "tdate", "tcity", "target"))),
                                           1, k).alias("nn"))
    return best


def _prepared_rows(prep: Preparation, df: DataFrame) -> DataFrame:
    return prep.transform(df, as_array="x").drop("features")


def _neighbour_prediction(test: DataFrame, best: DataFrame) -> DataFrame:
    pred = best.select("qid", F.aggregate(F.transform("nn", lambda s: s["target"]), F.lit(0.0),
                                          lambda a, b: a + b).alias("_sum"), F.size("nn").alias("_k"))
    out = test.join(pred, "qid", "left").withColumn("prediction", F.col("_sum") / F.col("_k"))
    return out.drop("_sum", "_k", "qid", "x", "parts")


def _with_qid(df: DataFrame) -> DataFrame:
    return df.withColumn("qid", F.xxhash64("city_id", "date"))


def fit_knn(train: DataFrame, prep: Preparation | None = None, k: int = 5, block_rows: int = BLOCK_ROWS, **_) -> Fitted:
    """Exact k nearest neighbours; 'fitting' keeps the prepared training rows."""
    prep = prep or fit_preparation(train)
    rows = _prepared_rows(prep, train).select(
        F.pmod(F.xxhash64("date", "city_id"), F.lit(1)).cast("int").alias("part"), "x",
        F.col(TARGET).alias("target"), "date", "city_id")
    return Fitted("reg_knn", "regression", prep, rows, predict_fn=_predict_exact, extra={"k": k, "block_rows": block_rows})


def _predict_exact(fitted: Fitted, df: DataFrame) -> DataFrame:
    test = _prepared_rows(fitted.prep, _with_qid(df)).withColumn("parts", F.array(F.lit(0)))
    best = _blocked_search(fitted.model, test.select("qid", "x", "parts"), fitted.extra["k"], fitted.extra["block_rows"])
    return _neighbour_prediction(test, best)


def fit_knn_approx(train: DataFrame, prep: Preparation | None = None, k: int = 5, seed: int = S.SEED,
                   block_rows: int = BLOCK_ROWS, probe_rows: int | None = None, **_) -> Fitted:
    """Approximate k nearest neighbours over k-means cells (about sqrt(n) cells)."""
    prep = prep or fit_preparation(train)
    rows = prep.transform(train, as_array="x")
    n = rows.count()
    cells = max(1, int(math.sqrt(n)))
    km = KMeans(k=cells, seed=seed, featuresCol="features", predictionCol="part", maxIter=20).fit(rows)
    assigned = km.transform(rows).select(F.col("part").cast("int"), "x", F.col(TARGET).alias("target"), "date", "city_id")
    sizes = assigned.groupBy("part").count().collect()
    centers = np.array(km.clusterCenters())
    size_by_cell = np.zeros(len(centers), dtype=np.int64)
    for r in sizes:
        size_by_cell[int(r["part"])] = int(r["count"])
    probe = probe_rows or max(40 * k, int(8 * math.sqrt(max(n, 1))))
    return Fitted("reg_knn_approx", "regression", prep, assigned, predict_fn=_predict_approx,
                  extra={"k": k, "block_rows": block_rows, "centers": centers.tolist(),
                         "sizes": size_by_cell.tolist(), "probe_rows": probe})


def _predict_approx(fitted: Fitted, df: DataFrame) -> DataFrame:
    centers = np.array(fitted.extra["centers"])
    sizes = np.array(fitted.extra["sizes"])
    need = min(int(fitted.extra["probe_rows"]), int(sizes.sum()))

    def probe(batches):
        for b in batches:
            q = np.vstack(b["x"].to_numpy()) if len(b) else np.zeros((0, centers.shape[1]))
            d = ((q[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
            order = np.argsort(d, axis=1, kind="stable")
            parts = []
            for r in range(q.shape[0]):
                cum = np.cumsum(sizes[order[r]])
                m = int(np.searchsorted(cum, need) + 1)
                parts.append([int(c) for c in order[r][:m] if sizes[c] > 0])
            yield pd.DataFrame({"qid": b["qid"], "parts": parts})

    test = _prepared_rows(fitted.prep, _with_qid(df))
    visits = test.select("qid", "x").mapInPandas(probe, "qid long, parts array<int>")
    q = test.select("qid", "x").join(visits, "qid")
    best = _blocked_search(fitted.model, q, fitted.extra["k"], fitted.extra["block_rows"])
    return _neighbour_prediction(test, best)
