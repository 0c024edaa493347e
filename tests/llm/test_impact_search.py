"""The impact-ordered search finds what a scan of all vectors finds, and reads fewer postings."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogcast.llm import impact_search
from smogcast.llm.impact_search import ImpactIndex


def _scan(vectors: np.ndarray, q: int, k: int) -> list[tuple[int, int]]:
    scores = vectors @ vectors[q]
    order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:k]
    return [(int(i), int(scores[i])) for i in order]


def _vectors(n: int, seed: int = 7) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, 64))
    whole = centres[rng.integers(0, 20, n)] + rng.normal(size=(n, 64)) * 0.7
    return whole / np.linalg.norm(whole, axis=1, keepdims=True)


@pytest.mark.parametrize("block", [8192, 100])
def test_several_blocks_find_what_a_scan_finds(spark, monkeypatch, block):
    monkeypatch.setattr(impact_search, "BLOCK", block)
    whole = _vectors(600)
    whole[5] = whole[25] = whole[300]  # copies tie
    whole[40] = 0
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(whole)], "vec_id long, embedding array<double>")
    found = {}
    for r in impact_search.top_k(df, F.col("vec_id") % 5 == 0, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    counted = np.floor(whole * 64)
    assert found == {q: _scan(counted, q, 7) for q in range(0, 600, 5)}


def test_search_stops_before_it_has_read_all_postings():
    vectors = np.floor(_vectors(4000) * 64).astype(np.float32)
    ids, queries = np.arange(4000), np.arange(0, 4000, 40)
    index = ImpactIndex.build(ids, vectors)
    query_id, found, score = index.search(queries, vectors[queries], 20)
    for q in queries:
        assert list(zip(found[query_id == q], score[query_id == q])) == _scan(vectors, q, 20)
    assert index.touched < 0.85 * len(queries) * np.count_nonzero(vectors)


@pytest.mark.parametrize("vectors", [np.zeros((5, 3)), np.ones((1, 3)), np.full((6, 3), -2.0)])
def test_few_equal_or_zero_vectors(vectors):
    vectors = vectors.astype(np.float32)
    ids = np.arange(len(vectors))
    query_id, found, score = ImpactIndex.build(ids, vectors).search(ids, vectors, 4)
    for q in ids:
        assert list(zip(found[query_id == q], score[query_id == q])) == _scan(vectors, q, 4)
