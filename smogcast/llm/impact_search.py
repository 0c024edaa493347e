"""Exact top-k search by inner product over an impact-ordered index, score at a time.

Components are rounded down to integers. A vector has one posting for each component that isn't
zero. The index of a block of vectors keeps its postings in segments by the size of the component,
its impact, largest first. A search adds up one segment after another. What the segments still to
come can add to a vector's score is bounded by the lengths of the vector's part that they hold and of
the query's components that meet it (Cauchy-Schwarz). The exact scores of the k vectors that lead so
far are a bar: a vector that can't reach it is out. Each query stops once few vectors are left, and
their scores are then computed exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = 8192  # vectors in a block of the index, and at most so many queries in a block
QUERIES_AT_ONCE = 256
SEGMENT_ENDS = (0.6, 0.7, 0.8, 0.9, 1.0)  # the share of all postings up to the end of each segment, at least
FEW = 0.2  # a query goes on to exact scores once this share of the vectors is left
EXACT_FLOAT32 = 1 << 24


def quantised(vector: Column, scale: int) -> Column:
    """The vector's components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


@dataclass
class ImpactIndex:
    """One block: ids in ascending order, whole vectors, and the segments with what follows each."""

    ids: np.ndarray
    vectors: np.ndarray
    segments: list[np.ndarray]
    rest: list[tuple[np.ndarray, np.ndarray]]  # where later segments have postings, and each vector's length there
    touched: int = 0  # postings read by all searches so far

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> ImpactIndex:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        size = np.abs(vectors)
        # All postings of one impact lie in one segment.
        impacts, counts = np.unique(size[size > 0], return_counts=True)
        share = np.cumsum(counts[::-1])[::-1] / max(counts.sum(), 1)
        bounds = sorted({float(impacts[share >= end][-1]) for end in SEGMENT_ENDS} if len(impacts) else {1.0}, reverse=True)
        segments, rest, above = [], [], np.inf
        for bound in bounds:
            segments.append(np.where((size >= bound) & (size < above), vectors, 0))
            later = np.where(size < bound, vectors, 0)
            rest.append(((later != 0).astype(vectors.dtype), np.sqrt((later.astype(np.float64) ** 2).sum(axis=1))))
            above = bound
        return cls(ids, vectors, segments, rest)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """``(query id, id, score)`` columns of the best ``k`` of this block, without the query itself."""
        n = len(self.ids)
        scores = np.zeros((len(queries), n), queries.dtype)
        own = np.minimum(np.searchsorted(self.ids, query_ids), n - 1)
        itself = np.flatnonzero(self.ids[own] == query_ids)
        scores[itself, own[itself]] = -np.inf
        found = []
        for segment, (met, length) in zip(self.segments, self.rest):
            scores += queries @ segment.T
            self.touched += len(queries) * np.count_nonzero(segment)
            last = not length.any()
            possible = scores > -np.inf
            if n > k:
                leading = np.argpartition(scores, n - k, axis=1)[:, n - k:]
                bar = np.einsum("qkd,qd->qk", self.vectors[leading], queries, dtype=np.float64)
                bar[np.take_along_axis(scores, leading, axis=1) == -np.inf] = -np.inf
                reach = scores if last else scores + np.sqrt((queries * queries) @ met.T) * length.astype(scores.dtype) * (1 + 1e-5) + 1e-3
                possible &= reach >= bar.min(axis=1, keepdims=True)
            stop = (possible.mean(axis=1) <= FEW) | last
            for q in np.flatnonzero(stop):
                rows = np.flatnonzero(possible[q])
                exact = self.vectors[rows].astype(np.float64) @ queries[q].astype(np.float64)
                self.touched += np.count_nonzero(self.vectors[rows])
                best = np.argsort(-exact, kind="stable")[:k]  # rows ascend by id, so ties go to the smaller one
                found.append((np.full(len(best), query_ids[q]), self.ids[rows[best]], exact[best].astype(np.int64)))
            query_ids, queries, scores = query_ids[~stop], queries[~stop], scores[~stop]
            if not len(queries):
                break
        return [np.concatenate(x) for x in zip(*found)]


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of numbers; in single precision if every sum that can arise is exact in it."""
    whole = np.stack(vectors.to_numpy()).astype(np.float64)
    exact = whole.shape[1] * float(np.abs(whole).max(initial=0)) ** 2 < EXACT_FLOAT32
    return whole.astype(np.float32) if exact else whole


def top_k(vectors: DataFrame, query_condition: Column, k: int, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of highest integer inner product for each row that meets ``query_condition``.

    Returns ``(query_id, rank, id_col, score)``: all other rows are candidates, fewer than ``k``
    are returned if there are no more, and ties go to the smaller id. Ids are unique. Vectors that
    are null or empty, or hold a null or non-finite component, take no part, nor do rows without an
    id; only vectors of equal length are compared. Scores are exact up to 2^53.

    Queries and vectors are dealt into blocks, and each block of queries meets each block of the
    index in a task of its own. Blocks return their best ``k``, and the best of those are kept.
    """
    vector = F.col(vector_col)
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & (F.size(vector) > 0) & finite)
    rows = usable.select(F.col(id_col).cast("long").alias("id"), quantised(vector, scale).alias("vector"),
                         F.size(vector).alias("length"), F.coalesce(query_condition, F.lit(False)).alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-total // BLOCK) or 1, -(-asking // BLOCK) or 1
    own = F.xxhash64("id")
    index = rows.withColumn("block", F.pmod(own, F.lit(blocks))).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    queries = rows.where("asks").withColumn("query_block", F.pmod(own, F.lit(query_blocks)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def meet(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "id", "score"]
        if not len(asked) or not len(held):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
        both = _matrix(pd.concat([asked["vector"], held["vector"]]))
        block = ImpactIndex.build(held["id"].to_numpy(), both[len(asked):])
        ids, queries = asked["id"].to_numpy(), both[:len(asked)]
        found = [block.search(ids[i:i + QUERIES_AT_ONCE], queries[i:i + QUERIES_AT_ONCE], k)
                 for i in range(0, len(ids), QUERIES_AT_ONCE)]
        return pd.DataFrame(dict(zip(columns, (np.concatenate(x) for x in zip(*found)))))

    keys = ["query_block", "block", "length"]
    best = queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(meet, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
