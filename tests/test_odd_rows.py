"""The stage jobs on the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from smogcast.plans import cleaning, evaluation
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path


def test_every_validation_is_clean(spark, odd_dir):
    report = {(r["stage"], r["check"]): r["violations"] for r in cleaning.quality_report(spark, odd_dir).collect()}
    failing = {k: v for k, v in report.items() if v and k != ("features", "pollutant_nulls")}
    assert not failing
    assert len(report) == 17


def test_repeated_archive_rows_count_once(spark, odd_dir):
    scores = {r["run_id"]: r for r in evaluation.run_classification_scores(spark, odd_dir).collect()}
    conf = evaluation.confusion_matrix(spark, odd_dir).groupBy("run_id").sum("count").collect()
    for r in conf:
        assert r["sum(count)"] == scores[r["run_id"]]["n"]
    labels = {r["column"]: r for r in evaluation.label_check(spark, odd_dir).collect()}
    assert set(labels) == {"predicted_bucket", "observed_bucket"}
    assert all(v == sorted(v) for v in (labels[c]["unknown_values"] for c in labels))
