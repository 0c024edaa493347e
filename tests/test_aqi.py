"""Sub-index, composite AQI and category rules on hand-made values."""

from __future__ import annotations

import math

import pytest

from smogcast.functions.aqi import aqi_category, sub_index, with_aqi
from smogcast.functions.labels import advisory, category_of_ordinal, category_ordinal


def _sub(spark, pollutant, values):
    df = spark.createDataFrame([(v,) for v in values], "c double")
    return [r[0] for r in df.select(sub_index("c", pollutant)).collect()]


@pytest.mark.parametrize("pollutant, value, expected", [
    ("pm25", 45.0, 74.655172),
    ("pm10", 120.0, 113.624161),
    ("no2", 20.0, 25.0),
    ("pm25", 30.0, 50.0),
    ("pm25", 60.0, 100.0),
    ("pm25", 30.1, 49.479310),   # between bands: extrapolates from the higher band
    ("pm25", 30.5, 50.155172),
    ("pm25", 60.1, 97.927586),
    ("co", 1.05, 48.277778),
    ("pm25", -5.0, 0.0),         # negative readings clamp to 0
    ("pm25", 381.0, 500.0),      # above every band
])
def test_sub_index_values(spark, pollutant, value, expected):
    assert _sub(spark, pollutant, [value])[0] == pytest.approx(expected, abs=1e-6)


def test_sub_index_null_and_nan(spark):
    assert _sub(spark, "pm25", [None, float("nan")]) == [None, None]


def _aqi(spark, row: dict):
    cols = ["pm25", "pm10", "no", "no2", "nox", "nh3", "so2", "co", "o3"]
    df = spark.createDataFrame([tuple(row.get(c) for c in cols)], ", ".join(f"{c} double" for c in cols))
    r = with_aqi(df).select("aqi", "aqi_bucket").first()
    return r["aqi"], r["aqi_bucket"]


def test_composite_inside_bands(spark):
    aqi, bucket = _aqi(spark, {"pm25": 45.0, "pm10": 120.0, "no2": 20.0})
    assert aqi == pytest.approx(113.624161, abs=1e-6)
    assert bucket == "Moderate"


def test_too_few_sub_indices(spark):
    # NO and NOx are not index pollutants, so only two sub-indices exist.
    assert _aqi(spark, {"pm25": 40.0, "pm10": 60.0, "no": 5.0, "nox": 9.0}) == (None, None)


def test_no_particulates(spark):
    assert _aqi(spark, {"so2": 10.0, "no2": 10.0, "nh3": 10.0, "co": 0.5, "o3": 10.0}) == (None, None)


def test_category_edges_unrounded(spark):
    df = spark.createDataFrame([(50.0,), (50.16,), (100.0,), (400.0,), (400.01,), (None,)], "a double")
    got = [r[0] for r in df.select(aqi_category("a")).collect()]
    assert got == ["Good", "Satisfactory", "Satisfactory", "Very Poor", "Severe", None]


def test_label_codec_round_trip(spark):
    df = spark.createDataFrame([("Good",), ("Severe",), ("severe",), ("Very Poor ",), (None,)], "c string")
    rows = df.select(category_ordinal("c").alias("o")).select("o", category_of_ordinal("o").alias("c")).collect()
    assert [(r["o"], r["c"]) for r in rows] == [(0, "Good"), (5, "Severe"), (None, None), (None, None), (None, None)]
    adv = df.select(advisory("c")).collect()
    assert adv[0][0] and adv[1][0] and adv[2][0] is None


def test_no_python_udf_in_aqi_plan(spark):
    df = spark.createDataFrame([(45.0,)], "c double").select(sub_index("c", "pm25").alias("s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert not math.isnan(df.first()["s"])
