"""Physical plans of the data stages: JVM-side expressions only, every window partitioned."""

from __future__ import annotations

import re

from smogcast.plans.stages import Stages
from smogcast.operators.daily import build_station_day
from smogcast.operators.features import add_features
from smogcast.operators.hourly import first_line_per_key
from smogcast.operators.series import city_day_steps


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _windows_partitioned(plan: str) -> bool:
    # A Window operator prints its partition keys as its second list; an empty one means a
    # single-task window over all rows.
    return not re.search(r"Window \[[^\]]*\], \[\]", plan)


def test_stage_plans_have_no_python_and_partitioned_windows(spark, sf001):
    st = Stages(spark, sf001)
    stages = {
        "station_day": build_station_day(st.hourly()),
        "city_day": city_day_steps(st.station_day_since()).city_day,
        "features": add_features(st.city_day()),
    }
    for name, df in stages.items():
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert _windows_partitioned(plan), name


def test_scan_is_pruned_and_filtered(spark, sf001):


    steps = city_day_steps(Stages(spark, sf001).station_day_since())
    plan = _plan(steps.from_start.select("station", "date", "pm25"))
    assert re.search(r"PartitionFilters: \[[^\]]*year[^\]]*2018", plan), plan
    assert "ReadSchema: struct<station:string,date:date,pm25:double>" in plan


def test_first_lines_collapse_before_the_shuffle_without_a_hash_table(spark):
    rows = spark.createDataFrame([("a", 1, 2, 5.0, 4.0), ("a", 1, 1, None, 3.0), ("b", 1, 7, 1.0, None)],
                                 "station string, datetime int, line_no int, pm25 double, co double")
    first = first_line_per_key(rows, values=("pm25", "co"))
    plan = _plan(first)
    assert "Aggregate" not in plan
    assert "WindowGroupLimit" in plan[plan.index("Exchange"):], plan
    assert sorted(map(tuple, first.collect())) == [("a", 1, None, 3.0), ("b", 1, 1.0, None)]
