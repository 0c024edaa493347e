"""Near-duplicate vectors against all cosines in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from smogcast.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, size int"


def plain_groups(rows) -> set:
    usable = {i: np.array(v, dtype=np.float64) for i, v in rows
              if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = sorted(usable)
    links = {i: [j for j in ids if j != i and len(usable[i]) == len(usable[j]) and
                 usable[i] @ usable[j] / np.linalg.norm(usable[i]) / np.linalg.norm(usable[j]) >= 0.9] for i in ids}
    component = {i: i for i, _ in rows}
    for i in ids:  # each component is reached from its least id first
        stack = [i] if component[i] == i else []
        while stack:
            for j in links[stack.pop()]:
                if component[j] > i:
                    component[j] = i
                    stack.append(j)
    return {(i, len(links.get(i, [])), component[i], component[i] == i) for i, _ in rows}


def near_copies(seed: int, n: int, dims: int) -> list:
    """Made-up vectors: loose ones, copies, a dense group, chains, scaled and turned ones."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, dims))
    vectors[n // 3:2 * n // 3] = vectors[0] + rng.normal(size=(n // 3 * 2 - n // 3, dims)) * 0.3
    for i in range(2 * n // 3, n - 20):
        vectors[i] = vectors[i - 1] + rng.normal(size=dims) * rng.choice([0.2, 0.6])
    vectors[-20:-10], vectors[-10:] = vectors[5], -3 * vectors[6]
    return [(int(i), [float(np.float32(x)) for x in v]) for i, v in zip(rng.permutation(n), vectors)]


def test_groups_match_all_pairs(spark, monkeypatch):
    rows = near_copies(2, 400, 24)
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.1], [3e38] * 24]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA).repartition(3)
    monkeypatch.setattr(vector_dedup, "BLOCK_BYTES", 4096)
    assert {tuple(r) for r in vector_dedup.near_duplicate_vectors(vectors).collect()} == plain_groups(rows)


@pytest.mark.parametrize("tile, few", [(1024, 0.01), (16, 0.5), (50, 0.0)])
def test_tiles_find_every_link(monkeypatch, tile, few):
    monkeypatch.setattr(vector_dedup, "TILE", tile)
    monkeypatch.setattr(vector_dedup, "FEW", few)
    rows = near_copies(3, 300, 16)
    want = {i: (n, component) for i, n, component, _ in plain_groups(rows)}
    vectors, ids = np.array([v for _, v in rows]), np.array([i for i, _ in rows])
    axes = vector_dedup.principal_axes(vector_dedup.unit(vectors))
    counts, roots = vector_dedup.linked(vectors, np.ones(len(ids)), axes, np.ones(len(ids), dtype=bool), 0.9)
    assert counts.tolist() == [want[i][0] for i in ids]
    assert len({(r, want[i][1]) for r, i in zip(roots, ids)}) == len(set(roots)) == len({c for _, c in want.values()})


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (None, [1.0, 0.0], 0), (3, None, 0)]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, None), (3, 0, 3, True)], key=str)
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
