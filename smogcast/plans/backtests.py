"""How the served ridge model would have done: retrained every month, for more than a day ahead, or with weather inputs."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.functions.aqi import aqi_category
from smogcast.models.base import TARGET, TARGET_BUCKET
from smogcast.models.prep import fit_preparation
from smogcast.models.ridge import fit_penalties
from smogcast.models.selection import folds
from smogcast.operators import metrics as M
from smogcast.operators.daily import city_weather
from smogcast.operators.split import test_rows, train_rows
from smogcast.plans.stages import Stages, catalog
from smogcast.session import materialize, new_table_path
from smogcast.sources.readings import conform_readings, conform_station_files
from smogcast.sources.tables import read_table

log = logging.getLogger(__name__)

ALPHA = 1.0
HORIZONS = range(1, 8)
FITS_AT_ONCE = 8


def archive_forecasts(features: DataFrame) -> tuple[DataFrame, dict]:
    """Forecast every hold-out month by a model fitted on all earlier days; also each month's training rows.

    Returns the written archive, in the columns of the archived forecasts: a run for each month, and in each
    run the models ``ridge`` (fitted anew), ``ridge_frozen`` (fitted once, before the first month) and
    ``persistence``.
    """
    months = [r[0] for r in test_rows(features).select(F.trunc("date", "month").alias("m")).distinct().orderBy("m").collect()]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        models = dict(zip([None, *months], pool.map(
            lambda m: fit_penalties(features.where(F.col("date") < F.lit(m or S.CUTOFF_DATE)), [ALPHA])[0], [None, *months])))

    def run(month) -> DataFrame:
        rows = features.where(F.trunc("date", "month") == F.lit(month))
        forecasts = {"ridge": models[month].prediction(), "ridge_frozen": models[None].prediction(), "persistence": F.col("aqi")}
        each = F.explode(F.array(*(F.struct(F.lit(name).alias("model"), c.alias("value")) for name, c in forecasts.items())))
        return rows.withColumn("forecast", each).select(
            F.lit(month.year * 100 + month.month).cast("long").alias("run_id"), "forecast.model", "city_id",
            F.col("date").alias("issued_on"), F.date_add("date", 1).alias("target_date"),
            F.col("forecast.value").alias("predicted_aqi"), aqi_category("forecast.value").alias("predicted_bucket"),
            F.col(TARGET).alias("observed_aqi"), F.col(TARGET_BUCKET).alias("observed_bucket"))

    if not months:
        raise ValueError("there are no feature rows after the training part")
    return materialize(reduce(DataFrame.union, map(run, months)), "monthly-forecasts"), {m: models[m].rows for m in months}


def monthly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hold-out month: the error of the ridge model refitted on all earlier days, of a frozen one and of persistence."""
    archive, trained = archive_forecasts(Stages(spark, data_dir).features())
    error = lambda model: F.avg(F.when(F.col("model") == model, F.abs(F.col("observed_aqi") - F.col("predicted_aqi"))))
    sizes = spark.createDataFrame(list(trained.items()), "month date, train_rows long")
    scores = archive.groupBy(F.trunc("issued_on", "month").alias("month")).agg(
        F.count_if(F.col("model") == "ridge").alias("n"), error("ridge").alias("mae"),
        error("ridge_frozen").alias("frozen_mae"), error("persistence").alias("persistence_mae"))
    return sizes.join(scores, "month").select("month", "train_rows", "n", "mae", "frozen_mae", "persistence_mae").orderBy("month")


def horizon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the ridge model for one to seven days ahead, against persistence.

    No training target lies after the first hold-out day.
    """
    stages = Stages(spark, data_dir)
    # The series has a row for every day, so h rows ahead are h days ahead.
    days = Window.partitionBy("city_id").orderBy("date")
    ahead = stages.city_day().select("city_id", "date", *(F.lead("aqi", h).over(days).alias(f"aqi_{h}") for h in HORIZONS))
    rows = materialize(stages.features().join(ahead, ["city_id", "date"]), "horizon-targets")

    def score(h: int) -> tuple:
        target = f"aqi_{h}"
        known = rows.where(F.col(target).isNotNull())
        model = fit_penalties(known.where(F.date_add("date", h) <= F.lit(S.CUTOFF_DATE)), [ALPHA], target=target)[0]
        test = test_rows(known).withColumn("prediction", model.prediction())
        r, bar = (M.regression_scores(test, target, c).first() for c in ("prediction", "aqi"))
        scored = [r["mae"], r["rmse"], r["r2"]] if model.rows else [None] * 3
        beats = None if scored[0] is None else scored[0] < bar["mae"]
        return h, model.rows, r["n"], *scored, bar["mae"], beats

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        found = list(pool.map(score, HORIZONS))
    return spark.createDataFrame(found, "horizon int, train_rows long, n long, mae double, rmse double, r2 double, "
                                        "persistence_mae double, beats_bar boolean")


def features_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written feature table with each city-day's mean temperature, humidity and wind, null where unknown."""
    lines = conform_readings(read_table(spark, data_dir, "readings"), S.WEATHER).unionByName(
        conform_station_files(read_table(spark, data_dir, "station_files"), values=S.WEATHER))
    weather = city_weather(lines, catalog(spark, data_dir))
    return materialize(Stages(spark, data_dir).features().join(weather, ["city", "state", "date"], "left"), "features-weather")


def weather_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the ridge model without and with the weather among its inputs."""
    rows = features_with_weather(spark, data_dir)
    train, found = train_rows(rows), []
    for name, inputs in (("base", S.NUMERIC_INPUTS), ("weather", S.NUMERIC_INPUTS + S.WEATHER)):
        model = fit_penalties(train, [ALPHA], fit_preparation(train, inputs))[0]
        scores = M.regression_scores(test_rows(rows).withColumn("prediction", model.prediction()), TARGET, "prediction").first()
        found.append((name, scores["n"], scores["mae"], scores["rmse"], scores["r2"]))
    return spark.createDataFrame(found, "inputs string, n long, mae double, rmse double, r2 double")


def intervals(features: DataFrame, covered_tenths: int = 9) -> DataFrame:
    """Each hold-out forecast of the ridge model with a range that should hold so many tenths of the outcomes.

    Its half width is an order statistic of the errors that models of the validation folds made in the same
    city, none of which saw the rows they are measured on. Cities with too few errors have no range. A city
    has at most one error a day, so ranking them takes little memory.
    """
    train = train_rows(features)
    model = fit_penalties(train, [ALPHA])[0]
    if not model.rows:
        return features.limit(0).select("city_id", "date", *(F.lit(None).cast("double").alias(c) for c in ("prediction", "lower", "upper")),
                                        F.lit(None).cast("boolean").alias("covered"))

    def errors(fold: tuple) -> DataFrame:
        _, fit_rows, valid = fold
        return valid.select("city_id", F.abs(F.col(TARGET) - fit_penalties(fit_rows, [ALPHA])[0].prediction()).alias("error"))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        measured = reduce(DataFrame.union, pool.map(errors, folds(train))).where(F.col("error").isNotNull())
    city = Window.partitionBy("city_id")
    ranked = measured.select("city_id", "error", F.row_number().over(city.orderBy("error")).alias("rank"), F.count("*").over(city).alias("m"))
    widths = ranked.where(F.col("rank") == F.ceil(F.lit(covered_tenths) * (F.col("m") + 1) / 10)).select("city_id", F.col("error").alias("width"))
    rows = test_rows(features).withColumn("prediction", model.prediction()).join(widths, "city_id", "left")
    lower, upper = F.col("prediction") - F.col("width"), F.col("prediction") + F.col("width")
    return rows.select("city_id", "date", "prediction", lower.alias("lower"), upper.alias("upper"), F.col(TARGET).between(lower, upper).alias("covered"))


def forecast_intervals(spark: SparkSession, data_dir: str, coverage_to: str | None = None) -> DataFrame:
    """A 90% range around each hold-out forecast, and whether the outcome lies in it.

    The covered share of each city is written to the new folder ``coverage_to``, by default one in the shared
    working folder that the log names.
    """
    found = materialize(intervals(Stages(spark, data_dir).features()), "forecast_intervals")
    path = coverage_to or new_table_path(spark, "interval_coverage")
    found.groupBy("city_id").agg(F.count("covered").alias("n"), F.avg(F.col("covered").cast("int")).alias("covered_share")).write.parquet(path)
    log.info("share of outcomes within their range per city written to %s", path)
    return found


def _own_model_error(rows: pd.DataFrame) -> pd.DataFrame:
    """One city's hold-out error under a ridge model of its own rows, prepared as for all cities together."""
    trains = rows["trains"].to_numpy()
    error = None
    if trains.any() and not trains.all():
        x = rows[list(S.NUMERIC_INPUTS)].astype(float)
        x = x.loc[:, x[trains].notna().any()]
        x = x.fillna(x[trains].median())
        fit = x[trains]
        x = (x - fit.mean()) / fit.std(ddof=0).where(fit.max() > fit.min(), 1.0)
        seasons = [rows["season"] == s for s in sorted(rows["season"][trains].dropna().unique())]
        x, y = np.column_stack([x, *seasons]).astype(float), rows[TARGET].to_numpy(float)
        mean = x[trains].mean(axis=0)
        centred, level = x[trains] - mean, y[trains].mean()
        weights = np.linalg.solve(centred.T @ centred + ALPHA * np.eye(x.shape[1]), centred.T @ (y[trains] - level))
        error = float(np.abs((x[~trains] - mean) @ weights + level - y[~trains]).mean())
    return pd.DataFrame({"city_id": rows["city_id"].iloc[:1], "train_rows": trains.sum(), "own_mae": pd.Series([error], rows.index[:1], float)})


def per_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city with hold-out rows: the error of the model for all cities, of one for this city alone, and of persistence.

    A city has at most one row a day, so each city's model is fitted by one task.
    """
    features = Stages(spark, data_dir).features()
    pooled = fit_penalties(train_rows(features), [ALPHA])[0]
    error = lambda prediction: F.avg(F.abs(F.col(TARGET) - prediction))
    scores = test_rows(features).groupBy("city_id").agg(
        F.count("*").alias("n"), error(pooled.prediction()).alias("pooled_mae"), error(F.col("aqi")).alias("persistence_mae"))
    own = features.select("city_id", "season", TARGET, *S.NUMERIC_INPUTS, (F.col("date") < F.lit(S.CUTOFF_DATE)).alias("trains")).groupBy(
        "city_id").applyInPandas(_own_model_error, "city_id string, train_rows long, own_mae double")
    return scores.join(own, "city_id").select("city_id", "train_rows", "n", "pooled_mae", "own_mae", "persistence_mae")
