"""The regressors and classifiers by name, with their default settings."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from smogcast.models import classifiers as C
from smogcast.models import boosting, forest, knn
from smogcast.models import regressors as R

REGRESSORS: dict[str, Callable] = {
    "reg_linear": R.fit_linear,
    "reg_ridge": R.fit_ridge,
    "reg_lasso": R.fit_lasso,
    "reg_elastic_net": R.fit_elastic_net,
    "reg_knn": knn.fit_knn,
    "reg_tree": partial(forest.fit, "reg_tree"),
    "reg_forest": partial(forest.fit, "reg_forest"),
    "reg_boost_depthwise": partial(boosting.fit, "reg_boost_depthwise"),
    "reg_boost_shallow": partial(boosting.fit, "reg_boost_shallow"),
}

APPROXIMATE_REGRESSORS: dict[str, Callable] = {
    "reg_knn_approx": knn.fit_knn_approx,
}

CLASSIFIERS: dict[str, Callable] = {
    "clf_logistic": C.fit_logistic,
    "clf_gaussian_nb": C.fit_gaussian_nb,
    "clf_linear_svm": C.fit_linear_svm,
    "clf_tree": partial(forest.fit, "clf_tree"),
    "clf_forest": partial(forest.fit, "clf_forest"),
    "clf_boost_depthwise": partial(boosting.fit, "clf_boost_depthwise"),
    "clf_boost_shallow": partial(boosting.fit, "clf_boost_shallow"),
}

# Classifiers that never use class weights, so their balanced and unbalanced fits agree.
NEVER_WEIGHTED = {"clf_gaussian_nb", "clf_boost_depthwise"}


def fit(name: str, train, prep=None, **params):
    """Fit the named model on raw feature rows (``prep`` may share a fitted preparation)."""
    fn = REGRESSORS.get(name) or APPROXIMATE_REGRESSORS.get(name) or CLASSIFIERS[name]
    return fn(train, prep=prep, **params)
