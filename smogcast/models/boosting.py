"""Gradient-boosted trees, with many fits grown together.

Cross-validation needs one boosted model per fold, setting and category. Fitted one by one, each of
them costs hundreds of small Spark jobs. Here all fits share their passes: one pass sums the
gradients for every open node of every tree, and brings all trees a level further. Once the open nodes
of a tree hold few enough rows for one task, a single pass grows all the rest of it. A fit whose trees
are complete goes on to its next round without waiting for the others. Where all the rows of a fit are
that few, one task grows all its rounds, and the fits are spread over the cores.

Fits on the same rows share one table, whose inputs are cut into at most 256 bins once, by quantiles of
those rows. Each fit only adds its own scores to it. Partitions sum
gradients by node, input and bin; those sums are added up by tree, and only the trees reach the
Spark driver. Gradients are rounded to a fixed step, so that their sums do not depend on the order
of the rows: the same rows give the same trees however they are partitioned.
"""

from __future__ import annotations

import math
import pickle
import random
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass, field, fields, replace
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.functions import standards as S
from smogcast.models.base import (
    TARGET,
    Fitted,
    balanced_weight_map,
    class_counts,
    index_to_category,
    label_index,
    weight_column,
)
from smogcast.models.prep import Preparation, fit_preparation
from smogcast.session import materialize

BINS = 256
QUANTILE_ACCURACY = 10_000
SAVED_ROUNDS = 10  # the rows' scores are written anew after so many rounds
GRADIENT_STEP = 2.0**-20
BLOCK_ROWS = 50_000  # a fit's rows are dealt to as many partitions as it has blocks of this size
TASK_ROWS = 500_000  # a tree whose open nodes hold no more rows than this is completed in one task
SUMS_HELD = 16 << 20  # numbers that a task adds up before it passes them on
TREES = ("fit int, output int, feature array<int>, cut array<double>, left array<int>, value array<double>, open array<int>, "
         "rows long, level int")
BLOCKS = "data int, n int, bins binary, y binary, w binary, draw binary, score binary"


@dataclass(frozen=True)
class Settings:
    """How one model is boosted. ``depth`` and ``leaves`` bound a tree where they are given."""

    rounds: int = 100
    rate: float = 0.1
    depth: int | None = None
    leaves: int | None = None
    min_rows: int = 1
    min_weight: float = 1e-3
    l2: float = 0.0
    subsample: float = 1.0
    colsample: float = 1.0
    seed: int = S.SEED


DEPTHWISE = Settings(rate=0.3, depth=6, min_weight=1.0, l2=1.0)
SHALLOW = Settings(rate=0.1, leaves=31, min_rows=20)
MODELS = {
    "reg_boost_depthwise": DEPTHWISE,
    "reg_boost_shallow": SHALLOW,
    "clf_boost_depthwise": DEPTHWISE,
    "clf_boost_shallow": SHALLOW,
}
NEVER_WEIGHTED = "clf_boost_depthwise"


class Split(NamedTuple):
    """The best split of one open leaf, which is given by its place among the open ones."""

    slot: int
    feature: int
    cut: int
    gain: float
    left_value: float
    right_value: float
    rows: int


@dataclass
class Tree:
    """Nodes in lists; a node's right child follows its left one, and a leaf has feature -1."""

    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[float] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])
    open: list[int] = field(default_factory=lambda: [0])  # leaves that may still be split
    rows: int = 0  # in the open leaves, at most
    level: int = 0

    def arrays(self) -> tuple[np.ndarray, ...]:
        return (np.array(self.feature, np.int16), np.array(self.cut, np.int16), np.array(self.left, np.int32),
                np.array(self.value))

    def split(self, found: list[Split], settings: Settings) -> None:
        """Split open leaves, those with the largest gain first while the tree may have more leaves."""
        leaves = self.feature.count(-1)
        room = len(found) if settings.leaves is None else settings.leaves - leaves
        opened, self.open, self.rows = self.open, [], 0
        for s in sorted(found, key=lambda s: (-s.gain, s.slot))[:room]:
            node = opened[s.slot]
            self.feature[node], self.cut[node], self.left[node] = s.feature, s.cut, len(self.feature)
            self.open += [len(self.feature), len(self.feature) + 1]
            self.rows += s.rows
            self.feature += [-1, -1]
            self.cut += [0, 0]
            self.left += [0, 0]
            self.value += [s.left_value, s.right_value]
        self.level += 1
        if self.level == settings.depth or (settings.leaves and leaves + len(self.open) // 2 >= settings.leaves):
            self.open = []


@dataclass
class Progress:
    """One fit: its complete rounds, how many of them the written scores hold, and the trees in growth."""

    settings: Settings
    outputs: int
    inputs: int
    rows: int
    rounds: list[list[Tree]] = field(default_factory=list)
    packed: list[list[tuple]] = field(default_factory=list)  # the same as arrays
    saved: int = 0
    growing: list[Tree] = field(default_factory=list)

    def next_round(self) -> None:
        self.growing = [Tree(rows=self.rows) for _ in range(self.outputs)]

    @property
    def done(self) -> bool:
        return len(self.rounds) >= self.settings.rounds

    def unsaved(self) -> list[list[tuple]]:
        return self.packed[self.saved:]


class Grown(NamedTuple):
    """A complete fit: its trees, and its own time where one task grew them all."""

    trees: list[list]
    seconds: float | None = None


def allowed_inputs(settings: Settings, inputs: int, number: int) -> np.ndarray:
    """The inputs that the trees of round ``number`` may split on."""
    count = max(1, round(settings.colsample * inputs))
    drawn = random.Random(f"{settings.seed}-{number}").sample(range(inputs), count)
    return np.isin(np.arange(inputs), drawn)


def leaf_of(tree: Sequence[np.ndarray], x: np.ndarray) -> np.ndarray:
    """The leaf that each row of ``x`` reaches."""
    feature, cut, left = tree[:3]
    node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
    while True:
        split_on = feature[node]
        inner = split_on >= 0
        if not inner.any():
            return node
        node = np.where(inner, left[node] + (x[rows, split_on] > cut[node]), node)


def _to_blocks(cuts: dict[int, list[np.ndarray]], start: dict[int, list[float]]):
    """Rows as blocks of one table each, with binned inputs and all its fits' scores before the first round."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, rows in batch.groupby("data"):
                x = np.stack(rows["x"].to_numpy())
                bins = np.stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts[data])], axis=1)
                score = np.tile(np.array(start[data], np.float64), (len(rows), 1))
                yield pd.DataFrame([(data, len(rows), bins.astype(np.uint8).tobytes(), rows["y"].to_numpy(np.float64).tobytes(),
                                     rows["w"].to_numpy(np.float64).tobytes(), rows["draw"].to_numpy(np.int64).tobytes(),
                                     score.tobytes())], columns=["data", "n", "bins", "y", "w", "draw", "score"])
    return run


def _scores(block, bins: np.ndarray, part: slice, rounds: list[list[tuple]]) -> np.ndarray:
    """The block's scores for the fit that owns this part of its columns, after ``rounds`` more rounds."""
    score = np.frombuffer(block.score).reshape(block.n, -1)[:, part].copy()
    for trees in rounds:
        for c, tree in enumerate(trees):
            score[:, c] += tree[3][leaf_of(tree, bins)]
    return score


def _bins(block) -> np.ndarray:
    return np.frombuffer(block.bins, np.uint8).reshape(block.n, -1)


def _save_scores(unsaved: dict[int, list[tuple[slice, list]]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["score"] = [np.concatenate([_scores(b, _bins(b), part, rounds) for part, rounds in unsaved[b.data]],
                                             axis=1).tobytes() for b in batch.itertuples()]
            yield batch
    return run


def _gradients(score: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the loss: squared error for one output, else softmax."""
    if score.shape[1] == 1:
        first, second = score - y[:, None], np.ones_like(score)
    else:
        p = np.exp(score - score.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        first, second = p - (y[:, None] == np.arange(p.shape[1])), p * (1 - p)
    return tuple(np.round(v * w[:, None] / GRADIENT_STEP) * GRADIENT_STEP for v in (first, second))


def _drawn(draw: np.ndarray, number: int, share: float) -> np.ndarray:
    """Whether each row takes part in a round; depends on the row and the round alone."""
    mixed = (draw.view(np.uint64) ^ np.uint64(number * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(40)) < share * 2**24


def _cell_sums(groups: Sequence[np.ndarray], bins: np.ndarray, gradients: np.ndarray,
               allowed: np.ndarray | None = None) -> np.ndarray:
    """Sums of both gradients and row counts by group of rows, input and bin; only for allowed inputs, if given."""
    rows, slots = np.concatenate(groups), len(groups) * BINS
    start = np.repeat(np.arange(0, slots, BINS), [len(g) for g in groups])
    if len(groups) > 1 or len(rows) < len(bins):
        bins, gradients = bins.take(rows, axis=0), gradients.take(rows, axis=1)
    first, second = gradients
    total = np.zeros((3, len(groups), bins.shape[1], BINS))
    plain = (second == 1).all()  # then the second sum counts the rows
    # A row count above the bits of the second sum lets one number hold both, exactly while it has at most 53 bits.
    unit = 2.0 ** math.ceil(math.log2(second.sum() + 1))
    joined = None if plain or unit * (len(rows) + 1) > GRADIENT_STEP * 2.0**53 else second + unit
    for j in range(bins.shape[1]) if allowed is None else np.flatnonzero(allowed):
        cells = start + bins[:, j]
        total[0, :, j] = np.bincount(cells, first, slots).reshape(-1, BINS)
        if joined is None:
            total[2, :, j] = np.bincount(cells, minlength=slots).reshape(-1, BINS)
            total[1, :, j] = total[2, :, j] if plain else np.bincount(cells, second, slots).reshape(-1, BINS)
        else:
            both = np.bincount(cells, joined, slots).reshape(-1, BINS)
            total[2, :, j] = np.floor(both / unit)
            total[1, :, j] = both - total[2, :, j] * unit
    return total


def _open_rows(tree: Tree, bins: np.ndarray) -> list[np.ndarray]:
    """The rows in each open leaf."""
    node = leaf_of(tree.arrays(), bins)
    return [np.flatnonzero(node == leaf) for leaf in tree.open]


def _node_sums(tree: Tree, bins: np.ndarray, gradients: np.ndarray) -> np.ndarray:
    """Sums of both gradients and row counts by open node, input and bin."""
    return _cell_sums(_open_rows(tree, bins), bins, gradients).reshape(3, -1)


def _sum_gradients(work: dict[int, dict[int, dict]]):
    """What each partition adds to the trees in growth, given by table and fit.

    For a tree that one task can complete, these are the bins and gradients of its rows; for any other,
    the sums by open node, input and bin, without empty cells.
    """
    columns = ["fit", "output", "cells", "sums"]

    def flush(sums: dict[tuple[int, int], np.ndarray]) -> pd.DataFrame:
        rows = []
        for key, total in sums.items():
            cells = np.flatnonzero(total[2])
            rows.append((*key, cells.astype(np.int32).tobytes(), total[:, cells].tobytes()))
        return pd.DataFrame(rows, columns=columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for block, fit, job in ((b, *item) for batch in batches for b in batch.itertuples() for item in work.get(b.data, {}).items()):
            bins = _bins(block)
            gradients = np.stack(_gradients(
                _scores(block, bins, job["part"], job["unsaved"]), np.frombuffer(block.y), np.frombuffer(block.w)))
            if job["subsample"] < 1:
                part = _drawn(np.frombuffer(block.draw, np.int64), job["round"], job["subsample"])
                bins, gradients = bins[part], gradients[:, part]
            whole = []
            for output, tree in job["growing"].items():
                if tree.rows <= job["task_rows"]:
                    inside = np.isin(leaf_of(tree.arrays(), bins), tree.open)
                    whole.append((fit, output, bins[inside].tobytes(), gradients[:, inside, output].tobytes()))
                else:
                    sums[fit, output] = sums.get((fit, output), 0) + _node_sums(tree, bins, gradients[:, :, output])
            if whole:
                yield pd.DataFrame(whole, columns=columns)
            if sum(x.size for x in sums.values()) > SUMS_HELD:
                yield flush(sums)
                sums = {}
        if sums:
            yield flush(sums)
    return run


def _choose(total: np.ndarray, settings: Settings, allowed: np.ndarray) -> list[Split]:
    """The best split of each open node, from its sums by input and bin; none where nothing is gained.

    Only cells that hold rows are looked at: a cut after an empty bin splits the rows like the one before it.
    """
    cells = np.flatnonzero(total[2])
    if not len(cells):
        return []
    sums, column = total[:, cells], cells // BINS
    starts = np.flatnonzero(np.r_[True, column[1:] != column[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    running = sums.cumsum(axis=1)
    left = running - np.repeat(running[:, starts] - sums[:, starts], sizes, axis=1)
    whole = np.repeat(np.add.reduceat(sums, starts, axis=1), sizes, axis=1)
    right = whole - left
    valid = (np.minimum(left[2], right[2]) >= max(1, settings.min_rows)) & allowed[column % len(allowed)]
    valid &= np.minimum(left[1], right[1]) >= settings.min_weight

    def worth(part):
        return part[0] ** 2 / np.maximum(part[1] + settings.l2, 1e-12)

    gain = np.where(valid, worth(left) + worth(right) - worth(whole), 0)
    slot = column // len(allowed)
    chosen = []
    for own in np.split(np.arange(len(cells)), np.flatnonzero(np.diff(slot)) + 1):
        at = own[gain[own].argmax()]
        if gain[at] > 1e-9:
            values = [-settings.rate * part[0, at] / (part[1, at] + settings.l2) for part in (left, right)]
            chosen.append(Split(int(slot[at]), int(column[at] % len(allowed)), int(cells[at] % BINS), gain[at], *values,
                                int(whole[2, at])))
    return chosen


def _complete(tree: Tree, bins: np.ndarray, gradients: np.ndarray, settings: Settings, allowed: np.ndarray) -> Tree:
    """Grow all that is left of a tree, from all the rows in its open leaves.

    Of two new leaves, only the one with fewer rows is summed up. The other has what is left of their parent's
    sums, which is exact, as gradients are multiples of a fixed step.
    """
    if not tree.open:
        return tree
    groups = _open_rows(tree, bins)
    total = _cell_sums(groups, bins, gradients, allowed)
    while True:
        opened = tree.open
        tree.split(_choose(total.reshape(3, -1), settings, allowed), settings)
        if not tree.open:
            return tree
        place = {tree.left[leaf]: i for i, leaf in enumerate(opened) if tree.feature[leaf] >= 0}
        parents, children = [place[leaf] for leaf in tree.open[::2]], []
        for i in parents:
            right = bins[groups[i], tree.feature[opened[i]]] > tree.cut[opened[i]]
            children += [groups[i][~right], groups[i][right]]
        counts = np.array([len(rows) for rows in children])
        fewer = np.arange(0, len(counts), 2) + (counts[1::2] < counts[::2])
        summed = _cell_sums([children[i] for i in fewer], bins, gradients, allowed)
        rest = total[:, parents] - summed
        total = np.empty((3, len(counts), *summed.shape[2:]))
        total[:, fewer], total[:, fewer ^ 1] = summed, rest
        groups = children


def _grow_alone(settings: Sequence[Settings], start: Sequence[Sequence[float]]):
    """All rounds of each fit, from all its rows; a partition holds the rows of one fit."""
    def fitted(fit: int, parts: pd.DataFrame) -> tuple:
        began, own = time.perf_counter(), settings[fit]
        bins = np.concatenate([_bins(p) for p in parts.itertuples()])
        y, w, draw = (np.concatenate([np.frombuffer(p, kind) for p in parts[c]])
                      for c, kind in (("y", np.float64), ("w", np.float64), ("draw", np.int64)))
        score, rounds = np.tile(np.array(start[fit], np.float64), (len(y), 1)), []
        for number in range(own.rounds):
            gradients = np.stack(_gradients(score, y, w))
            drawn = bins
            if own.subsample < 1:
                part = np.flatnonzero(_drawn(draw, own.seed + number, own.subsample))
                drawn, gradients = bins[part], gradients[:, part]
            allowed = allowed_inputs(own, bins.shape[1], number)
            rounds.append([_complete(Tree(rows=len(y)), drawn, np.ascontiguousarray(gradients[:, :, c]), own, allowed)
                           for c in range(score.shape[1])])
            for c, tree in enumerate(rounds[-1]):
                score[:, c] += np.array(tree.value)[leaf_of(tree.arrays(), bins)]
        return fit, pickle.dumps(rounds), time.perf_counter() - began

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = list(batches)
        for fit, parts in pd.concat(blocks).groupby("fit") if blocks else ():
            yield pd.DataFrame([fitted(fit, parts)], columns=["fit", "rounds", "seconds"])
    return run


def _grow_trees(work: dict[int, dict]):
    """Bring each tree a level further, or to its end, from its parts, which arrive one after another."""
    def grown(fit: int, output: int, parts: list | np.ndarray) -> tuple:
        job = work[fit]
        tree, settings, allowed = job["growing"][output], job["settings"], job["allowed"]
        if isinstance(parts, list):
            bins = np.concatenate([np.frombuffer(p.cells, np.uint8).reshape(-1, len(allowed)) for p in parts])
            gradients = np.concatenate([np.frombuffer(p.sums).reshape(2, -1) for p in parts], axis=1)
            _complete(tree, bins, gradients, settings, allowed)
        else:
            tree.split(_choose(parts, settings, allowed), settings)
        return fit, output, *astuple(tree)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, parts, done = None, None, []
        for batch in batches:
            for part in batch.itertuples():
                job = work[part.fit]
                tree = job["growing"][part.output]
                if (part.fit, part.output) != key:
                    if key:
                        done.append(grown(*key, parts))
                    key = part.fit, part.output
                    parts = [] if tree.rows <= job["task_rows"] else np.zeros((3, len(tree.open) * len(job["allowed"]) * BINS))
                if isinstance(parts, list):
                    parts.append(part)
                else:
                    parts[:, np.frombuffer(part.cells, np.int32)] += np.frombuffer(part.sums).reshape(3, -1)
        if key:
            done.append(grown(*key, parts))
        yield pd.DataFrame(done, columns=["fit", "output", *(f.name for f in fields(Tree))])
    return run


def _cut_points(rows: DataFrame, inputs: int) -> tuple[dict[int, list[np.ndarray]], dict[int, int]]:
    """Per table and input, at most 255 values between the bins (a value belongs below its own cut); and each table's rows."""
    shares = F.array(*(F.lit(i / BINS) for i in range(1, BINS)))
    found = rows.groupBy("data").agg(F.count("*").alias("n"), *(
        F.percentile_approx(F.get("x", F.lit(j)), shares, QUANTILE_ACCURACY).alias(f"q{j}") for j in range(inputs))).collect()
    return ({r["data"]: [np.unique(r[f"q{j}"]) for j in range(inputs) if r[f"q{j}"] is not None] for r in found},
            {r["data"]: r["n"] for r in found})


def _dealt(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Each table's rows together, in as many partitions as they fill."""
    blocks = {i: -(-n // BLOCK_ROWS) for i, n in sorted(counts.items())}
    firsts = dict(zip(blocks, accumulate(blocks.values(), initial=0)))
    if not blocks:
        return rows
    width, first = (F.create_map(*(F.lit(v) for item in m.items() for v in item))[F.col("data")] for m in (blocks, firsts))
    part = first + F.pmod(F.monotonically_increasing_id(), width)
    return rows.withColumn("_part", part.cast("int")).repartitionById(sum(blocks.values()), "_part").drop("_part")


def _exploded(blocks: DataFrame, fits: dict[int, list[int]], work: Callable[[int], int]) -> DataFrame:
    """The blocks of some tables once for each of their fits, with every fit in a partition of its own.

    The fits with most work come first, so that none of them is left to run alone at the end.
    """
    members = F.create_map(*(x for data, own in fits.items() for x in (F.lit(data), F.array(*map(F.lit, own)))))
    order = {fit: i for i, fit in enumerate(sorted((f for own in fits.values() for f in own), key=work, reverse=True))}
    place = F.create_map(*(F.lit(x) for item in order.items() for x in item))
    found = blocks.where(F.col("data").isin(*fits)).withColumn("fit", F.explode(members[F.col("data")]))
    return found.repartitionById(len(order), place[F.col("fit")])


def grow(rows: DataFrame, settings: Sequence[Settings], start: Sequence[Sequence[float]], inputs: int,
         tables: Sequence[int] | None = None, task_rows: int = TASK_ROWS) -> list[Grown]:
    """Boost all fits together, from the scores ``start`` of each.

    ``rows(data, x, y, w)`` holds one or more tables; fit i uses the table ``tables[i]``, by default i. A
    fit with one starting score is a regression of ``y``; one with more classifies, and ``y`` is the class
    index. Returns each fit's trees as ``(output, feature, cut, left, value)`` lists, where rows with an
    input above the cut go to the right.
    """
    tables = tables or range(len(settings))
    rows = materialize(rows.withColumn("draw", F.xxhash64("x", "y")), "boosting-rows")
    cuts, counts = _cut_points(rows, inputs)
    members = {data: [i for i, t in enumerate(tables) if t == data] for data in cuts}
    small = {data: fits for data, fits in members.items() if counts[data] <= task_rows and fits}
    large = {data: fits for data, fits in members.items() if data not in small}
    parts = {fit: slice(at, at + len(start[fit])) for fits in large.values()
             for fit, at in zip(fits, accumulate((len(start[f]) for f in fits), initial=0))}
    first = {data: [x for fit in large.get(data, ()) for x in start[fit]] for data in members}
    blocks = materialize(_dealt(rows, counts).mapInPandas(_to_blocks(cuts, first), BLOCKS), "boosting-blocks")

    def named(fit: int, rounds: list[list[Tree]], seconds: float | None = None) -> Grown:
        own = cuts[tables[fit]]
        value = lambda j, b: float(own[j][int(b)]) if j >= 0 else 0.0
        return Grown([[c, t.feature, list(map(value, t.feature, t.cut)), t.left, t.value]
                      for trees in rounds for c, t in enumerate(trees)], seconds)

    done = {}
    if small:
        work = lambda i: counts[tables[i]] * settings[i].rounds * len(start[i])
        alone = _exploded(blocks, small, work).mapInPandas(_grow_alone(settings, start), "fit int, rounds binary, seconds double")
        done = {r["fit"]: named(r["fit"], pickle.loads(r["rounds"]), r["seconds"]) for r in alone.collect()}
    if large:
        fits = {i: Progress(settings[i], len(start[i]), len(cuts[data]), counts[data]) for data, own in large.items() for i in own}
        _grow_in_passes(blocks.where(F.col("data").isin(*large)), fits, large, parts, task_rows)
        done |= {i: named(i, f.rounds) for i, f in fits.items()}
    return [done.get(i, Grown([])) for i in range(len(settings))]


def _grow_in_passes(blocks: DataFrame, fits: dict[int, Progress], members: dict[int, list[int]], parts: dict[int, slice],
                    task_rows: int) -> None:
    """Grow fits whose rows are too many for one task; each pass serves all trees that are in growth."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    blocks = blocks.persist()
    for fit in fits.values():
        fit.next_round()
    while running := {i: f for i, f in fits.items() if not f.done}:
        if any(len(f.rounds) - f.saved >= SAVED_ROUNDS for f in running.values()):
            old = blocks
            unsaved = {data: [(parts[i], fits[i].unsaved()) for i in own] for data, own in members.items()}
            blocks = materialize(blocks.mapInPandas(_save_scores(unsaved), BLOCKS), "boosting-blocks").persist()
            old.unpersist()
            for f in fits.values():
                f.saved = len(f.rounds)
        growing = {i: {c: t for c, t in enumerate(f.growing) if t.open} for i, f in running.items()}
        summed = {data: {i: {
            "unsaved": fits[i].unsaved(), "round": fits[i].settings.seed + len(fits[i].rounds), "part": parts[i],
            "subsample": fits[i].settings.subsample, "growing": growing[i], "task_rows": task_rows} for i in own if i in running}
            for data, own in members.items()}
        chosen = {i: {"settings": f.settings, "allowed": allowed_inputs(f.settings, f.inputs, len(f.rounds)),
                      "growing": growing[i], "task_rows": task_rows} for i, f in running.items()}
        sums = blocks.mapInPandas(_sum_gradients(summed), "fit int, output int, cells binary, sums binary")
        tasks = min(cores, sum(map(len, growing.values())))
        trees = (sums.repartition(tasks, "fit", "output").sortWithinPartitions("fit", "output")
                 .mapInPandas(_grow_trees(chosen), TREES).collect())
        grown = {(t.fit, t.output): Tree(*t[2:]) for t in trees}
        for i, f in running.items():
            for c, tree in growing[i].items():
                f.growing[c] = grown.get((i, c)) or replace(tree, open=[])  # without any row there is nothing to split
            if not any(t.open for t in f.growing):
                f.rounds.append(f.growing)
                f.packed.append([t.arrays() for t in f.growing])
                f.next_round()
    blocks.unpersist()


def fit_together(jobs: Sequence[tuple[str, DataFrame, Preparation | None, dict]]) -> list[Fitted]:
    """Fit several boosted models in shared passes; each job is ``(name, train, prep, settings)``.

    ``balanced`` weights the categories evenly; the depth-wise classifier is never weighted.
    """
    fitted, start, tables = [], [], []
    known: dict[tuple, tuple] = {}  # each distinct table: its number, rows, starting scores and the model without trees
    counted: dict[int, dict] = {}
    for name, train, prep, params in jobs:
        regression = name.startswith("reg_")
        balanced = not regression and params.get("balanced", True) and name != NEVER_WEIGHTED
        key = id(train), id(prep), regression, balanced
        if key not in known:
            own = prep or fit_preparation(train)
            if regression:
                first = [train.agg(F.avg(TARGET)).first()[0] or 0.0]
                y, w, model = F.col(TARGET).cast("double"), F.lit(1.0), Fitted(name, "regression", own, None, [], predict)
            else:
                if id(train) not in counted:
                    counted[id(train)] = class_counts(train)
                counts = counted[id(train)]
                classes, total = sorted(counts), sum(counts.values())
                weights = balanced_weight_map(counts) if balanced else {}
                first = [math.log(counts[c] * weights.get(c, 1.0) / total) for c in classes]
                y, w = label_index(classes), weight_column(weights)
                model = Fitted(name, "classification", own, None, classes, predict, {"balanced": balanced, "counts": counts})
            rows = own.transform(train, as_array="x").select(F.lit(len(known)).alias("data"), "x", y.alias("y"), w.alias("w"))
            known[key] = len(known), rows.where("y is not null"), first, model
        number, _, first, model = known[key]
        tables.append(number)
        start.append(first)
        fitted.append(replace(model, name=name, extra=dict(model.extra)))
    settings = [replace(MODELS[name], **{k: v for k, v in params.items() if k != "balanced"}) for name, _, _, params in jobs]
    width = max(len(f.prep.columns) for f in fitted)
    rows = reduce(DataFrame.union, (table[1] for table in known.values()))
    for f, first, grown in zip(fitted, start, grow(rows, settings, start, width, tables)):
        f.model = {"start": first, "trees": grown.trees}
        f.seconds = grown.seconds
    return fitted


def fit(name: str, train: DataFrame, prep: Preparation | None = None, **params) -> Fitted:
    """Fit one boosted model."""
    return fit_together([(name, train, prep, params)])[0]


def score_rows(start: Sequence[float], trees: Sequence[list], x: np.ndarray) -> np.ndarray:
    """The scores of each row of ``x``, one column per output."""
    total = np.tile(np.array(start, np.float64), (len(x), 1))
    for output, *tree in trees:
        arrays = [np.array(a) for a in tree]
        total[:, output] += arrays[3][leaf_of(arrays, x)]
    return total


def predict(fitted: Fitted, df: DataFrame) -> DataFrame:
    """Add ``prediction``, or for classifiers ``predicted_bucket``: the category of the highest score (the lower one on ties)."""
    model = fitted.model

    @F.pandas_udf("array<double>")
    def scores(inputs: pd.Series) -> pd.Series:
        return pd.Series(list(score_rows(model["start"], model["trees"], np.stack(inputs.to_numpy()))) if len(inputs) else [],
                         dtype=object)

    out = fitted.prep.transform(df, as_array="_x").drop("features").withColumn("_z", scores("_x"))
    if fitted.task == "regression":
        return out.withColumn("prediction", F.col("_z")[0]).drop("_x", "_z")
    best = F.array_position("_z", F.array_max("_z")) - 1
    return out.withColumn("predicted_bucket", index_to_category(best, fitted.classes)).drop("_x", "_z")
