"""Decision trees and random forests of any depth, with the trees spread over the cores.

Inputs are cut into at most 256 bins. Every row draws, from a hash of itself, how often it takes part in
each tree. Nodes that hold too many rows for one task are split from sums by input and bin, which the
partitions add up. All rows of a smaller node meet in one task, which grows everything below it until its
leaves are pure. A single tree or a hundred thus take the same few passes over the rows.

A deep forest holds about as many leaves as there are rows, times its trees. So it stays a table of
subtrees, and rows are sent to the subtrees they reach; only the few nodes above them are known to
Spark's driver. The same training rows give the same trees, however they are stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.models.base import (
    KEY,
    TARGET,
    Fitted,
    balanced_weight_map,
    class_counts,
    fixed_layout,
    index_to_category,
    label_index,
    weight_column,
)
from smogcast.models.boosting import BINS, SUMS_HELD, leaf_of
from smogcast.models.prep import Preparation, fit_preparation
from smogcast.session import materialize

MODELS = ("reg_tree", "reg_forest", "clf_tree", "clf_forest")
SUMMARY_POINTS = 2048  # values by which a block of rows describes one input, if it has more
TASK_ROWS = 500_000  # everything below a node with no more rows than this is grown in one task
SEVERE = len(S.CATEGORIES) - 1
POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(18)])


@dataclass(frozen=True)
class Settings:
    """``tried`` inputs are looked at for each split; ``classes`` is 0 for a regression."""

    trees: int
    tried: int
    inputs: int
    classes: int
    bootstrap: bool
    seed: int


@dataclass
class Top:
    """The part of a tree above its subtrees. A node's right child follows its left one; leaves have feature -1."""

    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    large: list[int] = field(default_factory=list)  # leaves that hold too many rows for one task

    def arrays(self) -> tuple[np.ndarray, ...]:
        return np.array(self.feature, np.int16), np.array(self.cut, np.int16), np.array(self.left, np.int32)


def _to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = [b for b in batches if len(b)]
    if parts:
        rows = pd.concat(parts)
        yield pd.DataFrame([(int(rows["block"].iloc[0]), len(rows), np.stack(rows["x"].to_numpy()).T.tobytes(),
                             *(rows[c].to_numpy().tobytes() for c in ("y", "w", "draw")))],
                           columns=["block", "n", "x", "y", "w", "draw"])


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each block's values of each input and their numbers of rows, thinned out evenly by rank."""
    for block in (b for batch in batches for b in batch.itertuples()):
        found = []
        for j, column in enumerate(np.frombuffer(block.x).reshape(-1, block.n)):
            values, counts = np.unique(column, return_counts=True)
            if len(values) > SUMMARY_POINTS:
                upto = counts.cumsum()
                at = np.unique(np.searchsorted(upto, np.linspace(0, block.n, SUMMARY_POINTS + 1)[1:]))
                values, counts = values[at], np.diff(upto[at], prepend=0)
            found.append((j, values.tobytes(), counts.astype(np.int64).tobytes()))
        yield pd.DataFrame(found, columns=["input", "values", "counts"])


def _cuts(parts: pd.DataFrame) -> pd.DataFrame:
    """The upper ends of one input's bins, but for the last: all its values if they are few, else even ranks."""
    values, at = np.unique(np.concatenate([np.frombuffer(v) for v in parts["values"]]), return_inverse=True)
    upto = np.bincount(at, np.concatenate([np.frombuffer(c, np.int64) for c in parts["counts"]])).cumsum()
    if len(values) > BINS:
        values = values[np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, BINS) / BINS))]
    else:
        values = values[:-1]
    return pd.DataFrame({"input": parts["input"].iloc[:1], "cuts": [values.tolist()]})


def _binned(cuts: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(c, x) for c, x in zip(cuts, columns)]).astype(np.uint8)


def _bin_blocks(cuts: list[np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["x"] = [_binned(cuts, np.frombuffer(b.x).reshape(-1, b.n)).tobytes() for b in batch.itertuples()]
            yield batch
    return run


def _copies(draw: np.ndarray, settings: Settings, tree: int) -> np.ndarray:
    """How often each row takes part in a tree; depends on the row, the seed and the tree alone."""
    if not settings.bootstrap:
        return np.ones(len(draw))
    mixed = draw.view(np.uint64) ^ np.uint64((settings.seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(factor)
    return np.searchsorted(POISSON, (mixed >> np.uint64(11)) * 2.0**-53, side="right").astype(np.float64)


def _statistics(y: np.ndarray, w: np.ndarray, classes: int) -> np.ndarray:
    """Per row its weight, then its weighted target, or its weight in the place of its class."""
    return np.stack([w, *((w * (y == c) for c in range(classes)) if classes else [w * y])])


def _inputs_in_turn(settings: Settings, nodes: int, *seed: int) -> np.ndarray:
    """Per node, all inputs in the order in which they are tried."""
    if settings.tried >= settings.inputs:
        return np.tile(np.arange(settings.inputs), (nodes, 1))
    return np.random.default_rng([settings.seed, *seed]).random((nodes, settings.inputs)).argsort(axis=1)


def _best_cuts(cells: np.ndarray, running: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Per node the gain and bin of its best cut in one input; -inf where all its rows share a bin.

    ``cells`` are the used pairs of node and bin in order, ``running`` the sums up to each of them.
    """
    gain, cut = np.full(nodes, -np.inf), np.zeros(nodes, np.int64)
    node = cells // BINS
    last = np.flatnonzero(np.r_[node[1:] != node[:-1], True])
    ends = running[:, last]
    before = np.concatenate([np.zeros((len(running), 1)), ends[:, :-1]], axis=1)
    sizes = np.diff(last, prepend=-1)
    left = running - np.repeat(before, sizes, axis=1)
    right = np.repeat(ends, sizes, axis=1) - running
    right[0, last] = 1
    found = (left[1:] ** 2).sum(axis=0) / left[0] + (right[1:] ** 2).sum(axis=0) / right[0]
    found[last] = -np.inf
    best = np.maximum.reduceat(found, last - sizes + 1)
    hits = np.flatnonzero(found == np.repeat(best, sizes))
    hits = hits[np.r_[True, node[hits[1:]] != node[hits[:-1]]]]
    after = np.minimum(hits + 1, len(cells) - 1)
    gain[node[last]], cut[node[hits]] = best, (cells[hits] + cells[after]) // 2 % BINS  # halfway to the next used bin
    return gain, cut


def _running_sums(key: np.ndarray, statistics: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The used cells in order, and the sums of the rows up to each."""
    if size <= 2 * len(key):
        cells = np.flatnonzero(np.bincount(key, minlength=size))
        return cells, np.stack([np.bincount(key, s, size)[cells] for s in statistics]).cumsum(axis=1)
    shift = int(len(key)).bit_length()
    packed = np.sort(key << shift | np.arange(len(key)))  # sorts by cell and keeps each row's place
    key, order = packed >> shift, packed & ((1 << shift) - 1)
    last = np.flatnonzero(np.r_[key[1:] != key[:-1], True])
    return key[last], np.stack([s.take(order).cumsum().take(last) for s in statistics])


def grow_subtree(bins: np.ndarray, y: np.ndarray, w: np.ndarray, settings: Settings, *seed: int) -> tuple[np.ndarray, ...]:
    """Grow all that lies below one node, level by level, until no leaf can be divided further.

    ``bins`` has a row per input. Returns the features, cuts and left children of all nodes, and the leaves' values.
    """
    centre = 0.0 if settings.classes else np.average(y, weights=w)  # keeps sums small, and with them their errors
    statistics = _statistics(y - centre, w, settings.classes)
    total = statistics.sum(axis=1, keepdims=True)
    features, cuts, lefts, values = [np.array([-1])], [np.array([0])], [np.array([0])], [total[1:] / total[0]]
    where = np.zeros(1, np.int64)  # the open nodes' places in their level
    slot, made, level = np.zeros(len(y), np.int64), 1, 0
    while True:
        some = np.zeros(len(where))
        some[slot] = y
        impure = np.bincount(slot, y != some[slot], len(where)) > 0
        keep = impure[slot]
        if not keep.all():
            bins, y, statistics, slot = bins[:, keep], y[keep], statistics[:, keep], slot[keep]
        slot, where = (impure.cumsum() - 1)[slot], where[impure]
        nodes = len(where)
        if not nodes:
            break
        gain, feature, cut = np.full(nodes, -np.inf), np.full(nodes, -1), np.zeros(nodes, np.int64)
        turns = _inputs_in_turn(settings, nodes, *seed, level)
        for k in range(settings.inputs):
            if k >= settings.tried and (gain > -np.inf).all():
                break  # further inputs are tried only for nodes whose rows agree in all the others
            own = np.arange(nodes) if k < settings.tried else np.flatnonzero(gain == -np.inf)
            rows = slice(None) if len(own) == nodes else np.flatnonzero(np.isin(slot, own))
            if settings.tried >= settings.inputs:
                value = bins[k, rows]
            else:
                value = bins[turns[slot[rows], k], np.arange(len(slot))[rows]]
            cells, running = _running_sums(slot[rows] * BINS + value, statistics[:, rows], nodes * BINS)
            new, at = _best_cuts(cells, running, nodes)
            better = new > gain
            gain[better], feature[better], cut[better] = new[better], turns[better, k], at[better]
        divided = feature >= 0
        count = int(divided.sum())
        if not count:
            break
        features[-1][where[divided]], cuts[-1][where[divided]] = feature[divided], cut[divided]
        lefts[-1][where[divided]] = made + 2 * np.arange(count)
        keep = divided[slot]
        if not keep.all():
            bins, y, statistics, slot = bins[:, keep], y[keep], statistics[:, keep], slot[keep]
        right = bins[feature[slot], np.arange(len(slot))] > cut[slot]
        slot = 2 * (divided.cumsum() - 1)[slot] + right
        sums = np.stack([np.bincount(slot, s, 2 * count) for s in statistics])
        features.append(np.full(2 * count, -1))
        cuts.append(np.zeros(2 * count, np.int64))
        lefts.append(np.zeros(2 * count, np.int64))
        values.append(sums[1:] / sums[0])
        where, made, level = np.arange(2 * count), made + 2 * count, level + 1
    return (np.concatenate(features).astype(np.int16), np.concatenate(cuts).astype(np.int16),
            np.concatenate(lefts).astype(np.int32), np.concatenate(values, axis=1).T + centre)


def _sum_large(tops: list[Top], settings: Settings):
    """What each partition adds to the nodes that are too large for one task: sums by input and bin, and rows."""
    def flush(sums: dict[tuple[int, int], np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame([(*key, total.tobytes()) for key, total in sums.items()], columns=["tree", "node", "sums"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for block in (b for batch in batches for b in batch.itertuples()):
            bins = np.frombuffer(block.x, np.uint8).reshape(-1, block.n)
            y, w = np.frombuffer(block.y), np.frombuffer(block.w)
            for tree, top in enumerate(tops):
                if not top.large:
                    continue
                weight = w * _copies(np.frombuffer(block.draw, np.int64), settings, tree)
                leaf = np.where(weight > 0, leaf_of(top.arrays(), bins.T), -1)
                for node in top.large:
                    rows = np.flatnonzero(leaf == node)
                    # Sums of whole multiples of a small step do not depend on the order of the rows.
                    own = np.round(_statistics(y[rows], weight[rows], settings.classes) * 2**20) / 2**20
                    own = np.concatenate([own, np.ones((1, len(rows)))])
                    new = np.stack([[np.bincount(b, s, BINS) for b in bins[:, rows]] for s in own])
                    sums[tree, node] = sums.get((tree, node), 0) + new
                if sum(s.size for s in sums.values()) > SUMS_HELD:
                    yield flush(sums)
                    sums = {}
        if sums:
            yield flush(sums)
    return run


def _split_large(settings: Settings):
    def run(parts: pd.DataFrame) -> pd.DataFrame:
        """The best split of one large node, with the rows on both of its sides; feature -1 if there is none."""
        tree, node = int(parts["tree"].iloc[0]), int(parts["node"].iloc[0])
        sums = sum(np.frombuffer(p).reshape(-1, settings.inputs, BINS) for p in parts["sums"])
        best = (-np.inf, -1, 0, 0, 0)
        for k, j in enumerate(_inputs_in_turn(settings, 1, tree, node)[0]):
            if k >= settings.tried and best[1] >= 0:
                break
            cells = np.flatnonzero(sums[-1, j])
            gain, cut = _best_cuts(cells, sums[:-1, j, cells].cumsum(axis=1), 1)
            if gain[0] > best[0]:
                below = sums[-1, j, :cut[0] + 1].sum()
                best = gain[0], int(j), int(cut[0]), int(below), int(sums[-1, j].sum() - below)
        return pd.DataFrame([(tree, node, *best[1:])], columns=["tree", "node", "feature", "cut", "below", "above"])
    return run


def _grow_tops(blocks: DataFrame, rows: int, settings: Settings, task_rows: int) -> list[Top]:
    """Split the nodes that are too large for one task; each pass brings all trees a level further."""
    tops = [Top(large=[0] if rows > task_rows else []) for _ in range(settings.trees)]
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    while any(t.large for t in tops):
        found = blocks.coalesce(cores).mapInPandas(_sum_large(tops, settings), "tree int, node int, sums binary").groupBy(
            "tree", "node").applyInPandas(_split_large(settings), "tree int, node int, feature int, cut int, below long, above long")
        splits = sorted(found.collect())
        for top in tops:
            top.large = []
        for tree, node, feature, cut, *sides in splits:
            if feature < 0:
                continue
            top, first = tops[tree], len(tops[tree].feature)
            top.feature[node], top.cut[node], top.left[node] = feature, cut, first
            top.feature += [-1, -1]
            top.cut += [0, 0]
            top.left += [0, 0]
            top.large += [first + i for i, n in enumerate(sides) if n > task_rows]
    return tops


def _numbered(tops: list[Top]) -> dict[tuple[int, int], int]:
    """A number for each subtree, by its tree and the leaf of the upper part that it hangs from."""
    keys = [(tree, node) for tree, top in enumerate(tops) for node, feature in enumerate(top.feature) if feature < 0]
    return {key: i for i, key in enumerate(keys)}


def _parts_by_subtree(tops: list[Top], bins: np.ndarray, taking_part=lambda tree: slice(None)):
    """The number of each subtree that some rows reach, its tree, and the places of those rows."""
    numbers = _numbered(tops)
    for tree, top in enumerate(tops):
        rows = np.arange(bins.shape[1])[taking_part(tree)]
        leaf = leaf_of(top.arrays(), bins[:, rows].T) if len(top.feature) > 1 else np.zeros(len(rows), np.int64)
        for node in np.unique(leaf):
            yield numbers[tree, int(node)], tree, rows[leaf == node]


def _deal_rows(tops: list[Top], settings: Settings):
    """Each block's rows for each subtree in which they take part."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in (b for batch in batches for b in batch.itertuples()):
            bins, draw = np.frombuffer(block.x, np.uint8).reshape(-1, block.n), np.frombuffer(block.draw, np.int64)
            y, w = np.frombuffer(block.y), np.frombuffer(block.w)
            for number, tree, rows in _parts_by_subtree(tops, bins, lambda t: _copies(draw, settings, t) > 0):
                weight = w[rows] * _copies(draw[rows], settings, tree)
                yield pd.DataFrame([(number, block.block, bins[:, rows].tobytes(), y[rows].tobytes(), weight.tobytes())],
                                   columns=["subtree", "block", "x", "y", "w"])
    return run


def _grow_subtrees(settings: Settings):
    def grown(number: int, parts: list) -> pd.DataFrame:
        bins = np.concatenate([np.frombuffer(p.x, np.uint8).reshape(settings.inputs, -1) for p in parts], axis=1)
        y, w = (np.concatenate([np.frombuffer(v) for v in column]) for column in ([p.y for p in parts], [p.w for p in parts]))
        tree = grow_subtree(bins, y, w, settings, number)
        return pd.DataFrame([(number, *(a.tobytes() for a in tree))], columns=["subtree", "feature", "cut", "left", "value"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, parts = None, []
        for part in (p for batch in batches for p in batch.itertuples()):
            if part.subtree != number and parts:
                yield grown(number, parts)
                parts = []
            number = part.subtree
            parts.append(part)
        if parts:
            yield grown(number, parts)
    return run


def _by_subtree(df: DataFrame, subtrees: int, *order: str) -> DataFrame:
    """Everything about one subtree together, and the subtrees dealt out evenly."""
    tasks = min(subtrees, 8 * df.sparkSession.sparkContext.defaultParallelism)
    return df.repartitionById(tasks, F.col("subtree") % tasks).sortWithinPartitions("subtree", *order)


def grow(train: DataFrame, prep: Preparation, y, w, settings: Settings, task_rows: int = TASK_ROWS) -> dict:
    """Grow a forest for the target ``y`` with row weights ``w``."""
    rows = prep.transform(fixed_layout(train), as_array="x").select(
        F.spark_partition_id().alias("block"), "x", y.alias("y"), w.alias("w"), F.xxhash64(*KEY, *prep.inputs, S.CATEGORICAL_INPUT).alias("draw"))
    columns = "block int, n int, x binary, y binary, w binary, draw binary"
    raw = materialize(rows.where("y is not null").mapInPandas(_to_blocks, columns), "forest-rows")
    found = raw.mapInPandas(_summaries, "input int, values binary, counts binary").groupBy("input").applyInPandas(
        _cuts, "input int, cuts array<double>").collect()
    cuts = [np.array(r["cuts"], np.float64) for r in sorted(found)]
    if not cuts:
        raise ValueError("there are no training rows")
    blocks = materialize(raw.mapInPandas(_bin_blocks(cuts), columns), "forest-blocks")
    tops = _grow_tops(blocks, blocks.agg(F.sum("n")).first()[0], settings, task_rows)
    dealt = blocks.mapInPandas(_deal_rows(tops, settings), "subtree int, block int, x binary, y binary, w binary")
    subtrees = _by_subtree(dealt, len(_numbered(tops)), "block").mapInPandas(
        _grow_subtrees(settings), "subtree int, feature binary, cut binary, left binary, value binary")
    return {"cuts": cuts, "tops": tops, "settings": settings, "subtrees": materialize(subtrees, "forest")}


def parameters(model: dict) -> dict:
    """All of a forest but its subtrees, as plain values."""
    return {"cuts": [c.tolist() for c in model["cuts"]], "tops": [asdict(t) for t in model["tops"]],
            "settings": asdict(model["settings"])}


def restored(params: dict, subtrees: DataFrame) -> dict:
    return {"cuts": [np.array(c, np.float64) for c in params["cuts"]], "tops": [Top(**t) for t in params["tops"]],
            "settings": Settings(**params["settings"]), "subtrees": subtrees}


def _send_rows(cuts: list[np.ndarray], tops: list[Top]):
    """Each batch of rows for each subtree that they reach; the batch is named by its first row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b for b in batches if len(b)):
            ids = batch["_row"].to_numpy(np.int64)
            bins = _binned(cuts, np.stack(batch["_x"].to_numpy()).T)
            for number, _, rows in _parts_by_subtree(tops, bins):
                yield pd.DataFrame([(number, int(ids[0]), ids[rows].tobytes(), bins[:, rows].tobytes())],
                                   columns=["subtree", "batch", "ids", "x"])
    return run


def _leaf_values(inputs: int, width: int):
    """The values of the leaves that rows reach; a subtree comes before its rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = value = None
        for part in (p for batch in batches for p in batch.itertuples()):
            if part.batch is None or part.batch != part.batch:
                tree = np.frombuffer(part.feature, np.int16), np.frombuffer(part.cut, np.int16), np.frombuffer(part.left, np.int32)
                value = np.frombuffer(part.value).reshape(-1, width)
                continue
            leaf = leaf_of(tree, np.frombuffer(part.x, np.uint8).reshape(inputs, -1).T)
            yield pd.DataFrame([(part.subtree, int(part.batch), part.ids, value[leaf].tobytes())],
                               columns=["subtree", "batch", "ids", "value"])
    return run


def _mean_values(trees: int, width: int):
    def run(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("subtree")
        ids, at = np.unique(np.concatenate([np.frombuffer(i, np.int64) for i in parts["ids"]]), return_inverse=True)
        values = np.concatenate([np.frombuffer(v).reshape(-1, width) for v in parts["value"]])
        mean = np.stack([np.bincount(at, v, len(ids)) / trees for v in values.T], axis=1)
        return pd.DataFrame({"_row": ids, "_mean": list(mean)})
    return run


def predict(fitted: Fitted, df: DataFrame) -> DataFrame:
    """Add ``prediction``, the mean of the trees; or ``predicted_bucket``, the category with the highest mean
    probability (the lower one on ties), and ``p_severe``."""
    model, width = fitted.model, max(fitted.model["settings"].classes, 1)
    rows = materialize(fitted.prep.transform(df, as_array="_x").drop("features").withColumn(
        "_row", F.monotonically_increasing_id()), "forest-input")
    sent = rows.select("_row", "_x").mapInPandas(
        _send_rows(model["cuts"], model["tops"]), "subtree int, batch long, ids binary, x binary")
    met = _by_subtree(model["subtrees"].unionByName(sent, allowMissingColumns=True), len(_numbered(model["tops"])),
                      "batch")  # a subtree has no batch, and nulls come first
    means = met.mapInPandas(_leaf_values(len(model["cuts"]), width), "subtree int, batch long, ids binary, value binary").groupBy(
        "batch").applyInPandas(_mean_values(model["settings"].trees, width), "_row long, _mean array<double>")
    out = rows.drop("_x").join(means, "_row").drop("_row")
    if fitted.task == "regression":
        return out.withColumn("prediction", F.col("_mean")[0]).drop("_mean")
    best = F.array_position("_mean", F.array_max("_mean")) - 1
    severe = F.col("_mean")[fitted.classes.index(SEVERE)] if SEVERE in fitted.classes else F.lit(0.0)
    return out.withColumn("predicted_bucket", index_to_category(best, fitted.classes)).withColumn("p_severe", severe).drop("_mean")


def fit(name: str, train: DataFrame, prep: Preparation | None = None, balanced: bool = True, seed: int = S.SEED,
        num_trees: int = 100, task_rows: int = TASK_ROWS, **_) -> Fitted:
    """Fit ``reg_tree``, ``reg_forest``, ``clf_tree`` or ``clf_forest``.

    A forest's trees are grown on bootstrap samples; those of a classifier try the square root of the inputs per split.
    """
    prep = prep or fit_preparation(train)
    forest, inputs = name.endswith("_forest"), len(prep.columns)
    trees = num_trees if forest else 1
    if name.startswith("reg_"):
        settings = Settings(trees, inputs, inputs, 0, forest, seed)
        model = grow(train, prep, F.col(TARGET).cast("double"), F.lit(1.0), settings, task_rows)
        return Fitted(name, "regression", prep, model, predict_fn=predict)
    counts = class_counts(train)
    classes = sorted(counts)
    weights = balanced_weight_map(counts) if balanced else None
    settings = Settings(trees, max(1, math.isqrt(inputs)) if forest else inputs, inputs, len(classes), forest, seed)
    model = grow(train, prep, label_index(classes), weight_column(weights), settings, task_rows)
    return Fitted(name, "classification", prep, model, classes, predict, {"balanced": bool(weights), "counts": counts})
