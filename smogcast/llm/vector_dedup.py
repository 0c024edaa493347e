"""Near-duplicate vectors by cosine, compared in tiles whose dimensions are in order of variance.

Unit vectors are turned onto principal axes, so that the leading dimensions carry most of their length.
The products of two tiles are summed over leading dimensions first. What is left of a product can't
exceed the product of the lengths that are left, so most pairs are ruled out early, and a tile is done
once no pair can still reach the threshold.
"""

from __future__ import annotations

from math import acos

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.common import join_groups
from smogcast.llm.components import connected_components, least_reachable
from smogcast.session import materialize

SAMPLE = 8192  # vectors that the principal axes are fitted on
BLOCK_BYTES = 8 << 20
LEAST_BLOCKS = 8
TILE = 1024
STOPS = (8, 4, 2, 1)  # the parts of the dimensions after which a tile is looked at
FEW = 0.01  # below this share, what is left is finished pair by pair
SLACK = 1e-5  # rounding of the single-precision sums
SPREAD = 1e-6


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal axes as columns, those along which the unit vectors are longest first."""
    return np.linalg.svd(sample.T @ sample)[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, by their largest component first so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _tile_links(exact: tuple, turned: tuple, rest: tuple, stops: list[int], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs of two tiles, given as unit vectors and on the principal axes.

    ``rest[i]`` has the length that each vector of a tile has beyond ``stops[i]``.
    """
    total, done = np.zeros((len(turned[0]), len(turned[1])), dtype=np.float32), 0
    for i, stop in enumerate(stops):
        total += turned[0][:, done:stop] @ turned[1][:, done:stop].T
        done = stop
        possible = total + np.outer(rest[0][i], rest[1][i]) >= threshold - SLACK
        if np.count_nonzero(possible) <= FEW * possible.size:
            a, b = np.nonzero(possible)
            near = np.einsum("ij,ij->i", exact[0][a], exact[1][b]) >= threshold
            return a[near], b[near]
    return np.nonzero(exact[0] @ exact[1].T >= threshold)


def linked(vectors: np.ndarray, sizes: np.ndarray, axes: np.ndarray, first: np.ndarray, threshold: float
           ) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, how many others it links with, and the position of the first that links lead to.

    The vectors marked as ``first`` are compared with the others or, if there are no others, with one
    another. ``sizes`` tells how many copies each vector stands for.
    """
    exact = unit(vectors)
    turned = (exact @ axes).astype(np.float32)
    stops = sorted({-(-vectors.shape[1] // part) for part in STOPS})
    rest = np.stack([np.linalg.norm(turned[:, s:], axis=1) for s in stops])
    left, right = np.flatnonzero(first), np.flatnonzero(~first)
    alone = not len(right)
    right = left if alone else right
    counts, roots = np.zeros(len(vectors)), np.arange(len(vectors))
    for i in range(0, len(left), TILE):
        for j in range(i if alone else 0, len(right), TILE):
            tiles = left[i:i + TILE], right[j:j + TILE]
            a, b = _tile_links(*(tuple(x[t] for t in tiles) for x in (exact, turned)), tuple(rest[:, t] for t in tiles),
                               stops, threshold)
            a, b = tiles[0][a], tiles[1][b]
            if alone:
                a, b = a[a < b], b[a < b]
            counts += np.bincount(a, sizes[b], len(vectors)) + np.bincount(b, sizes[a], len(vectors))
            new = roots[a] != roots[b]  # the others hang together already
            if new.any():
                roots = least_reachable(len(vectors), roots[a[new]], roots[b[new]])[roots]
    return counts.astype(np.int64), roots


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``threshold``, in double precision.

    Returns ``(id_col, n_links, component_id, kept)`` per row: how many others it links with directly,
    the least id that links lead to, and whether that is its own. Vectors that are null, empty or zero,
    or hold a null or non-finite component, link with nothing, nor do rows without an id; only vectors of
    equal length are compared. Repeated rows are copies of one another, and different vectors of one id
    hang together. Other columns are ignored; an empty table gives an empty result.

    Equal vectors are compared once, for all their copies. The others are dealt into blocks by their angle
    to the first principal axis. Two vectors can only link if these angles differ by no more than the
    threshold's own, so a block meets only the blocks within that reach, each in a task of its own. A task
    returns a row for each linked vector, never the pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and not above 1")
    vector = F.col(vector_col)
    usable = (F.col(id_col).isNotNull() & F.exists(vector, lambda x: x != 0)
              & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    usable = F.coalesce(usable, F.lit(False))
    key = lambda v: F.concat_ws(":", F.xxhash64(v), F.xxhash64(F.lit(1), v))
    rows = materialize(vectors.select(F.col(id_col).alias("id"), F.when(usable, key(vector)).alias("key")), "vector-keys")
    held = vectors.where(usable).groupBy(vector.alias("vector")).agg(F.min(id_col).alias("node"), F.count("*").alias("size"))
    held = materialize(held.withColumns({"dims": F.size("vector"), "key": key(F.col("vector"))}), "vectors")

    sample = held.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector", "dims").toPandas()
    axes = {int(d): principal_axes(unit(np.stack(part["vector"]).astype(np.float64))) for d, part in sample.groupby("dims")}

    def axes_of(dims: int) -> np.ndarray:
        return axes[dims] if dims in axes else np.eye(dims)

    @F.pandas_udf("double")
    def angle(values: pd.Series) -> pd.Series:
        sizes = values.map(len)
        result = pd.Series(0.0, index=values.index)
        for dims in sizes.unique():
            part = values[sizes == dims]
            ahead = unit(np.stack(part.to_numpy()).astype(np.float64)) @ axes_of(dims)[:, 0]
            result[part.index] = np.arccos(np.clip(ahead, -1, 1))
        return result

    # A tiny shift by hash spreads vectors of one direction, however many, over several blocks.
    shift = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) * (SPREAD / (1 << 20))
    placed = materialize(held.withColumn("angle", angle("vector") + shift), "vector-angles")
    total = placed.agg(F.sum(F.col("dims") * 4)).first()[0] or 0
    blocks = max(LEAST_BLOCKS, -(-total // BLOCK_BYTES))
    cuts = placed.agg(F.percentile_approx("angle", [i / blocks for i in range(1, blocks)], 100 * blocks)).first()[0]
    cuts, reach = np.array(sorted(set(cuts or []))), acos(threshold) + 2 * SPREAD

    @F.pandas_udf("struct<block:int,low:int,high:int>")
    def block(angles: pd.Series) -> pd.DataFrame:
        at = lambda x: np.searchsorted(cuts, x, side="right").astype("int32")
        return pd.DataFrame({"block": at(angles), "low": at(angles - reach), "high": at(angles + reach)})

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        first = (pair["block"] == pair["block"].min()).to_numpy()
        result = {c: np.zeros(0, dtype=np.int64) for c in ("node", "links", "root")}
        if pair["a"].iloc[0] == pair["b"].iloc[0] or not first.all():
            counts, roots = linked(np.stack(pair["vector"]).astype(np.float64), pair["size"].to_numpy(),
                                   axes_of(pair["dims"].iloc[0]), first, threshold)
            node, some = pair["node"].to_numpy(), counts > 0
            result = {"node": node[some], "links": counts[some], "root": node[roots[some]]}
        return pd.DataFrame(result)

    met = (placed.withColumn("at", block("angle")).withColumn("block", F.col("at.block"))
           .withColumn("other", F.explode(F.sequence("at.low", "at.high")))
           .select("dims", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
                   "block", "node", "size", "vector"))
    found = materialize(met.groupBy("dims", "a", "b").applyInPandas(compare, "node long, links long, root long"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = held.select("node", "key", "size").join(links, "node", "left").join(components, "node", "left").select(
        "key", "size", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    classes = materialize(classes, "vector-classes")
    known = join_groups(rows.where("key is not null"), classes, "key", "size").select("id", "n_links", "component_id")
    alone = rows.where("key is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                     (F.col("id") == F.col("component_id")).alias("kept"))
