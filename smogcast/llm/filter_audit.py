"""How corpus filters interact: what each removes, repeats or costs, in every order they could run in.

Each document either passes or fails each filter, so a part of the corpus is described completely by
its counts of the 2^n patterns of failures. They form a tensor with one axis per filter. Every figure
of every order is a contraction of that tensor: along each axis it takes the documents that pass, those
that fail, or all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
FIGURES = ("kept", "removed", "redundant", "unique_fails")


def text_failures(text: Column, min_words: int = 200, min_distinct_percent: int = 50, max_capital_percent: int = 2,
                  symbols: str = "#$%&*|") -> dict[str, Column]:
    """Conditions under which a text fails: too short, too repetitive, too many capitals, odd symbols.

    Words are runs of characters other than ASCII white space, and capitals are A to Z. A null text
    counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < min_words,
        "B": 100 * F.size(F.array_distinct(words)) < min_distinct_percent * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > max_capital_percent * F.char_length(text),
        "D": F.regexp_count(text, F.lit("[" + "".join("\\" + s for s in symbols) + "]")) > 0,
    }


def judge_documents(documents: DataFrame, labels: DataFrame, failures: dict[str, Column], copies: str = "E",
                    id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``(part, n, good, toxic)`` and a boolean for each filter, true where a document fails it.

    Beside the given conditions there is the filter ``copies``: it fails a document whose text is
    identical to that of a document with a smaller id, anywhere in the table. ``labels`` has the
    columns ``quality`` and ``toxic``; several labels of one id count as one.

    Texts are reduced to digests before anything is shuffled. What follows is joined by document id,
    so that no group of copies meets in one task, however large. Null texts are empty, and a null part
    is the empty one. A row without an id has no label and isn't a copy of any other. Repeated rows of
    an id fail alike and are all counted. An empty table gives an empty result.
    """
    names = [*failures, copies]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(documents.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.sha2(text.cast("binary"), 256).alias("digest"), *(c.alias(name) for name, c in failures.items())), "judged")
    firsts = rows.where("id is not null").groupBy("digest").agg(F.min("id").alias("id"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    counted = rows.groupBy("id", "digest", "part", *failures).agg(F.count("*").alias("n"))
    known = (counted.where("id is not null").join(marks, "id", "left")
             .join(firsts.withColumn("first", F.lit(True)), ["id", "digest"], "left")
             .withColumn(copies, F.col("first").isNull()))
    unknown = counted.where("id is null").select("*", F.lit(0).alias("good"), F.lit(0).alias("toxic"), F.lit(False).alias(copies))
    loss = lambda c: F.coalesce(F.col(c), F.lit(0)) * F.col("n")
    columns = ["part", *names, "n", loss("good").alias("good"), loss("toxic").alias("toxic")]
    return known.select(*columns).union(unknown.select(*columns))


def _selectors(filters: Sequence[str]) -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every ``(order, step)``, and for each figure what it takes of each axis there: pass, fail or all."""
    steps, taken = [], {"kept": [], "removed": [], "failing": [], "unique_fails": []}
    for order in permutations(filters):
        for step, own in enumerate(order):
            steps.append(("".join(order), step + 1))
            before = set(order[:step])
            taken["kept"].append([PASS if f in before or f == own else ALL for f in filters])
            taken["removed"].append([FAIL if f == own else PASS if f in before else ALL for f in filters])
            taken["failing"].append([FAIL if f == own else ALL for f in filters])
            taken["unique_fails"].append([FAIL if f == own else PASS for f in filters])
    return steps, {name: np.array(rows, dtype=np.int64) for name, rows in taken.items()}


def _contract(counts: np.ndarray, selector: np.ndarray) -> np.ndarray:
    """Contract ``counts[measure, filter, ...]`` with each step's choice on every axis: ``[measure, step]``."""
    axes = [chr(ord("a") + i) for i in range(selector.shape[1])]
    return np.einsum(f"m{''.join(axes)},{','.join('s' + x for x in axes)}->ms", counts,
                     *selector.transpose(1, 0, 2), optimize="greedy")


def audit_filters(judged: DataFrame, filters: Sequence[str], losses: Sequence[str] = ("good", "toxic")) -> DataFrame:
    """What every filter does at every step of every order, for each part of the corpus.

    ``judged`` has ``part``, ``n`` (the documents a row stands for), a boolean for each filter, true if
    they fail, and a count for each of ``losses``. Returns a row per part, ``filter_order`` (the names of
    the filters, joined) and ``step``, with the documents

    * ``kept`` after the step and ``removed`` by it,
    * ``redundant``: failing this filter, but removed before, and ``unique_fails``: failing no other,
    * ``<loss>_lost``: of each loss, how many the step removes, and
    * ``shapley``: what the filter removes, summed over all orders.

    Each part arrives as at most 2^n sums, so no task holds its documents. An empty table has no parts.
    """
    steps, taken = _selectors(filters)
    own = np.array([order[0][order[1] - 1] for order in steps]) if all(len(f) == 1 for f in filters) else None
    if own is None:
        raise ValueError("filters are named by single characters")
    pattern = sum((F.col(f).cast("int") * (1 << i) for i, f in enumerate(reversed(filters))), F.lit(0))
    sums = judged.groupBy("part", pattern.alias("pattern")).agg(*(F.sum(c).alias(c) for c in ("n", *losses)))
    lost = [f"{name}_lost" for name in losses]

    def figures(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 + len(losses), 1 << len(filters)), dtype=np.int64)
        counts[:, part["pattern"]] = part[["n", *losses]].to_numpy().T
        counts = counts.reshape(-1, *(2,) * len(filters))
        result = {name: _contract(counts, selector) for name, selector in taken.items()}
        removed = result["removed"][0]
        return pd.DataFrame({
            "part": part["part"].iloc[0], "filter_order": [s[0] for s in steps], "step": [s[1] for s in steps],
            "kept": result["kept"][0], "removed": removed, "redundant": result["failing"][0] - removed,
            "unique_fails": result["unique_fails"][0], **dict(zip(lost, result["removed"][1:])),
            "shapley": pd.Series(removed).groupby(own).transform("sum")})

    columns = ", ".join(f"{c} long" for c in (*FIGURES, *lost, "shapley"))
    return sums.groupBy("part").applyInPandas(figures, f"part string, filter_order string, step int, {columns}")
