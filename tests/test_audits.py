"""The audits find faults that are put into made-up series."""

from __future__ import annotations

import datetime as dt

import pytest
from smogcast.operators.audits import leakage_audit, table_diff
from smogcast.operators.split import unseen_test_cities


def test_unseen_cities_are_those_without_training_rows(spark):
    rows = [("old", dt.date(2022, 3, 31)), ("old", dt.date(2022, 4, 2)), ("new", dt.date(2022, 4, 1)), ("new", dt.date(2022, 4, 2))]
    found = unseen_test_cities(spark.createDataFrame(rows, "city_id string, date date")).collect()
    assert [tuple(r) for r in found] == [("new", 2)]
