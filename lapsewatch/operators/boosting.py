"""Gradient-boosted trees for all candidates and folds of a search at once.

A search over the boosted trees needs hundreds of models with up to hundreds
of trees each. Fitted one by one, each tree costs several Spark jobs, however
small the table. Up to ``MODEL_ROWS`` customers, the models are dealt to the
tasks instead: the customers, as bins of a byte each, go to every task, which
grows its models to the end without waiting for others.

Beyond that size every model of the search grows its next tree level in
the same pass over the customers: a task adds up gradient histograms for the
open nodes of all models, and the sums, whose size is bounded, give the
splits. That takes some ``rounds x depth`` jobs in all, not for each
candidate. Both ways grow the same trees.

Boosting is the usual second-order one for the log loss: leaves are
``-G / (H + PENALTY)``, children need a hessian of ``MIN_CHILD_HESSIAN``, and a
row sample is drawn anew each round. Gradients are summed as whole numbers, and
samples follow a hash of the customer, so a model does not depend on how rows
are spread over partitions or on a task running twice.

Customers lie in blocks of rows. Where models grow together, blocks carry the
present score under every model. Each round derives new blocks from the last ones, which are kept in the
executors; every ``CHECKPOINT_ROUNDS`` they are written to the shared
checkpoint folder, so a lost executor costs few rounds. That takes per-partition
state over many short jobs, hence RDDs of blocks instead of DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import evaluate
from lapsewatch.schema import LABEL, SEED

BINS = 64
PENALTY = 1.0
MIN_CHILD_HESSIAN = 1.0
CHECKPOINT_ROUNDS = 25
BLOCK_ROWS = 1024
ROWS_PER_TASK = 8 * BLOCK_ROWS
# A task that grows whole models holds all customers, at about 250 bytes each.
MODEL_ROWS = 1 << 20
# Histograms that are added up at once, so that a deep grid does not fill the driver.
HISTOGRAM_BYTES = 1 << 24
# Gradients are rounded to a millionth, so that their sums are exact.
UNIT = float(1 << 20)
NO_FOLD = -1


@dataclass(frozen=True)
class Spec:
    """One model to fit: how its trees grow, and the fold left out of its fit (``NO_FOLD``: none)."""

    max_depth: int
    learning_rate: float
    subsample: float
    churn_weight: float
    held_out: int


@dataclass(frozen=True)
class Splits:
    """The questions a tree may ask: slot ``s`` sends a row right if its bin of ``feature[s]`` is at least ``bin[s]``."""

    feature: np.ndarray
    bin: np.ndarray
    threshold: np.ndarray
    last: np.ndarray  # the last slot of the same feature

    def __len__(self) -> int:
        return len(self.feature)


@dataclass(frozen=True)
class Block:
    """Rows of the training table with their score under every model."""

    bins: np.ndarray  # features x rows
    slots: np.ndarray  # rows x most features above their lowest bin; len(splits) stands for none
    label: np.ndarray
    fold: np.ndarray
    key: np.ndarray
    score: np.ndarray  # models x rows


@dataclass
class Trees:
    """One tree for each model, their nodes numbered together; the first nodes are the roots."""

    slot: np.ndarray  # the split of an inner node, else -1
    child: np.ndarray  # the left child; the right one follows it
    model: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray
    gain: np.ndarray
    value: np.ndarray


def candidate_splits(train: DataFrame, features: str, bins: int = BINS) -> Splits:
    """Thresholds halfway between quantiles of each feature, from a sketch of bounded size."""
    steps = [i / bins for i in range(bins)]
    # A row for each feature: as many columns take far longer to plan and compile than to compute.
    values = train.select(F.posexplode(vector_to_array(F.col(features))).alias("feature", "value"))
    found = values.groupBy("feature").agg(F.percentile_approx("value", steps, 10_000).alias("quantiles"), F.max("value").alias("most")).collect()
    feature, edge, threshold, last = [], [], [], []
    for i, quantiles, most in sorted(found):
        values = sorted({*quantiles, most})
        cuts = [(a + b) / 2 for a, b in zip(values, values[1:])]
        feature += [i] * len(cuts)
        edge += range(1, len(cuts) + 1)
        threshold += cuts
        last += [len(feature) - 1] * len(cuts)
    return Splits(np.array(feature, np.int32), np.array(edge, np.uint8), np.array(threshold, float), np.array(last, np.int32))


def _blocks(rows: Iterator, splits: Splits, n_features: int, n_models: int, start: float) -> Iterator[Block]:
    """Rows of a partition in blocks, features as bins and slots."""

    def block(part: list) -> Block:
        x = np.array([r[0] for r in part])
        bins = np.zeros((n_features, len(part)), np.uint8)
        for f in np.unique(splits.feature):
            bins[f] = np.searchsorted(splits.threshold[splits.feature == f], x[:, f], side="left")
        first = np.searchsorted(splits.feature, np.arange(n_features))
        slot = np.where(bins > 0, first[:, None] + bins.astype(np.int32) - 1, len(splits)).T
        slot = np.sort(slot, axis=1)
        most = max(1, int((slot < len(splits)).sum(axis=1).max()))
        return Block(
            bins, slot[:, :most].astype(np.int32), np.array([r[1] for r in part], float), np.array([r[2] for r in part], np.int16),
            np.array([r[3] for r in part], np.int64).astype(np.uint64), np.full((n_models, len(part)), start, np.float32),
        )

    part = []
    for row in rows:
        part.append(row)
        if len(part) == BLOCK_ROWS:
            yield block(part)
            part = []
    if part:
        yield block(part)


def _draw(key: np.ndarray, turn: int) -> np.ndarray:
    """A number in [0, 1) for each row of a round, whatever the partitioning."""
    x = key ^ np.uint64((turn * 0x9E3779B97F4A7C15 + SEED) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def _reached(block: Block, trees: Trees, splits: Splits, n_models: int) -> np.ndarray:
    """The node in which each row ends, models x rows."""
    rows = np.arange(len(block.label))
    node = np.repeat(np.arange(n_models)[:, None], len(rows), axis=1)
    while True:
        slot = trees.slot[node]
        inner = slot >= 0
        if not inner.any():
            return node
        right = block.bins[splits.feature[slot], rows] >= splits.bin[slot]
        node = np.where(inner, trees.child[node] + right, node)


def _slopes(score: np.ndarray, label: np.ndarray, churn_weight: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and hessian of each row, in whole units."""
    p = 1.0 / (1.0 + np.exp(-score.astype(float)))
    w = np.where(label == 1, churn_weight, 1.0) * UNIT
    return np.rint((p - label) * w), np.rint(p * (1.0 - p) * w)


def _add_up(total: np.ndarray, at: np.ndarray, slots: np.ndarray, slopes: tuple[np.ndarray, np.ndarray]) -> None:
    """Add rows to the histograms of the nodes that they are ``at``."""
    _, nodes, width = total.shape
    key = (at[:, None] * width + slots).ravel()
    for i, sums in enumerate(slopes):
        found = np.bincount(key, np.repeat(sums, slots.shape[1]), nodes * width).reshape(-1, width)
        found[:, -1] = np.bincount(at, sums, nodes)
        total[i] += found


def _histogram(blocks: Iterator[Block], trees: Trees, is_open: np.ndarray, splits: Splits, specs: list[Spec], turn: int) -> Iterator[np.ndarray]:
    """Sums of gradient and hessian for each open node and slot; the last slot has the node's own sums."""
    place = np.full(len(trees.slot), -1)
    place[is_open] = np.arange(len(is_open))
    subsample = np.array([s.subsample for s in specs])[:, None]
    held_out = np.array([s.held_out for s in specs])[:, None]
    weight = np.array([s.churn_weight for s in specs])
    width = len(splits) + 1
    total = np.zeros((2, len(is_open), width))
    for block in blocks:
        at = place[_reached(block, trees, splits, len(specs))]
        model, row = np.nonzero((at >= 0) & (_draw(block.key, turn) < subsample) & (block.fold != held_out))
        at = at[model, row]
        _add_up(total, at, block.slots[row], _slopes(block.score[model, row], block.label[row], weight[model]))
    yield total


def _best(sums: np.ndarray, splits: Splits) -> tuple[np.ndarray, ...]:
    """The best slot of each open node, its gain (0: none is allowed), the sums of the right child and its own."""
    whole, parts = sums[:, :, -1:], sums[:, :, :-1]
    running = parts.cumsum(axis=2)
    right = running[:, :, splits.last] - running + parts
    left = whole - right
    gain = left[0] ** 2 / (left[1] + PENALTY) + right[0] ** 2 / (right[1] + PENALTY) - whole[0] ** 2 / (whole[1] + PENALTY)
    allowed = (left[1] >= MIN_CHILD_HESSIAN) & (right[1] >= MIN_CHILD_HESSIAN) & (gain > 1e-9)
    gain = np.where(allowed, gain, 0.0)
    slot = gain.argmax(axis=1)
    rows = np.arange(len(slot))
    return slot, gain[rows, slot], right[:, rows, slot], sums[:, :, -1]


def _best_of_all(blocks: RDD, trees: Trees, is_open: np.ndarray, splits: Splits, specs: list[Spec], turn: int) -> tuple[np.ndarray, ...]:
    """The best splits over all blocks, for as many nodes at once as ``HISTOGRAM_BYTES`` hold."""
    at_once = max(1, HISTOGRAM_BYTES // (16 * (len(splits) + 1)))
    found = []
    for first in range(0, len(is_open), at_once):
        part = is_open[first : first + at_once]
        sums = blocks.mapPartitions(lambda b, o=part: _histogram(b, trees, o, splits, specs, turn)).treeReduce(np.add)
        found.append(_best(sums / UNIT, splits))
    return tuple(np.concatenate(values, axis=-1) for values in zip(*found))


def _grow(best_of: Callable[[Trees, np.ndarray], tuple[np.ndarray, ...]], specs: list[Spec]) -> Trees:
    """The next tree of every model, level by level; ``best_of`` finds the splits of the open nodes."""
    n = len(specs)
    depth_left = np.array([s.max_depth for s in specs])
    rate = np.array([s.learning_rate for s in specs])
    none = np.zeros(n)
    trees = Trees(np.full(n, -1), np.zeros(n, int), np.arange(n), none.copy(), none.copy(), none.copy(), none)
    is_open = np.arange(n)
    while len(is_open):
        slot, gain, right, whole = best_of(trees, is_open)
        trees.gradient[is_open], trees.hessian[is_open] = whole
        depth_left = depth_left - 1
        split = np.nonzero(gain > 0)[0]
        parent = is_open[split]
        first = len(trees.slot)
        trees.slot[parent], trees.gain[parent], trees.child[parent] = slot[split], gain[split], first + 2 * np.arange(len(split))
        both = np.stack([whole[:, split] - right[:, split], right[:, split]], axis=2).reshape(2, -1)
        new = both.shape[1]
        trees = Trees(
            np.append(trees.slot, np.full(new, -1)), np.append(trees.child, np.zeros(new, int)), np.append(trees.model, np.repeat(trees.model[parent], 2)),
            np.append(trees.gradient, both[0]), np.append(trees.hessian, both[1]), np.append(trees.gain, np.zeros(new)), trees.value,
        )
        child = np.arange(first, first + new)
        is_open = child[(depth_left[trees.model[child]] > 0) & (both[1] >= 2 * MIN_CHILD_HESSIAN)]
    trees.value = -trees.gradient / (trees.hessian + PENALTY) * rate[trees.model]
    return trees


def _advanced(block: Block, trees: Trees, splits: Splits, n_models: int) -> Block:
    return replace(block, score=(block.score + trees.value[_reached(block, trees, splits, n_models)]).astype(np.float32))


class Fit:
    """All rows under one model that grows in a single task."""

    def __init__(self, table: Block, splits: Splits, spec: Spec, start: float):
        self.table, self.splits, self.spec = table, splits, spec
        self.fitted = np.flatnonzero(table.fold != spec.held_out)
        self.score = np.full(len(table.label), start, np.float32)

    def next_tree(self, turn: int) -> Trees:
        """Grow a tree and add it to the rows' scores."""
        table = self.table
        self.row = self.fitted[_draw(table.key[self.fitted], turn) < self.spec.subsample]
        self.slopes = _slopes(self.score[self.row], table.label[self.row], self.spec.churn_weight)
        self.node, self.moving = np.zeros(len(table.label), int), np.arange(len(table.label))
        self.place = self.sums = None
        trees = _grow(self._best_of, [self.spec])
        self._descend(trees)
        self.score = (self.score + trees.value[self.node]).astype(np.float32)
        return trees

    def _descend(self, trees: Trees) -> None:
        """Rows of nodes that have just been split go to the child; the others stay where they are."""
        slot = trees.slot[self.node[self.moving]]
        self.moving, slot = self.moving[slot >= 0], slot[slot >= 0]
        right = self.table.bins[self.splits.feature[slot], self.moving] >= self.splits.bin[slot]
        self.node[self.moving] = trees.child[self.node[self.moving]] + right

    def _best_of(self, trees: Trees, is_open: np.ndarray) -> tuple[np.ndarray, ...]:
        if self.sums is not None:
            self._descend(trees)
        place = np.full(len(trees.slot), -1)
        place[is_open] = np.arange(len(is_open))
        at = place[self.node[self.row]]
        here = at >= 0
        at, self.row, self.slopes = at[here], self.row[here], tuple(s[here] for s in self.slopes)
        sums = np.zeros((2, len(is_open), len(self.splits) + 1))
        derived = np.zeros(len(is_open), bool)
        if self.sums is not None:
            # Of two open siblings the smaller one is counted; the other has the rest of their parent. Left children are odd.
            size = np.bincount(at, minlength=len(is_open))
            is_left = is_open % 2 == 1
            sibling = place[np.where(is_left, is_open + 1, is_open - 1)]
            derived = (sibling >= 0) & ((size > size[sibling]) | ((size == size[sibling]) & is_left))
        counted = np.flatnonzero(~derived[at])
        for first in range(0, len(counted), 8 * BLOCK_ROWS):
            own = counted[first : first + 8 * BLOCK_ROWS]
            _add_up(sums, at[own], self.table.slots[self.row[own]], tuple(s[own] for s in self.slopes))
        if derived.any():
            inner = np.flatnonzero(trees.slot >= 0)
            parent = np.zeros(len(trees.slot), int)
            parent[trees.child[inner]] = parent[trees.child[inner] + 1] = inner
            sums[:, derived] = self.sums[:, self.place[parent[is_open[derived]]]] - sums[:, sibling[derived]]
        self.place, self.sums = place, sums
        return _best(sums / UNIT, self.splits)


def _joined(blocks: list[Block], n_splits: int) -> Block:
    most = max(b.slots.shape[1] for b in blocks)
    slots = np.concatenate([np.pad(b.slots, ((0, 0), (0, most - b.slots.shape[1])), constant_values=n_splits) for b in blocks])
    label, fold, key = (np.concatenate([getattr(b, name) for b in blocks]) for name in ("label", "fold", "key"))
    return Block(np.concatenate([b.bins for b in blocks], axis=1), slots, label, fold, key, np.empty((0, len(label)), np.float32))


def _fits(blocks: RDD, splits: Splits, specs: list[Spec], start: float, results: Callable[[int, Fit], Iterator]) -> RDD:
    """``results`` of every model, by its number; the deepest ones are dealt to the tasks first."""
    parts = min(len(specs), 3 * blocks.context.defaultParallelism)
    order = sorted(range(len(specs)), key=lambda i: -specs[i].max_depth)

    def fit(part: int, rows: Iterator[tuple[int, Block]]) -> Iterator:
        table = _joined([block for _, block in rows], len(splits))
        for i in order[part::parts]:
            yield from results(i, Fit(table, splits, specs[i], start))

    return blocks.flatMap(lambda b: ((part, b) for part in range(parts))).partitionBy(parts, int).mapPartitionsWithIndex(fit)


def _held_out_scores(block: Block, model_of: np.ndarray) -> Iterator[tuple]:
    """For each candidate: every row's fold, label and score under the model that left its fold out."""
    rows = np.arange(len(block.label))
    for i, models in enumerate(model_of):
        yield i, block.fold.tolist(), block.label.astype(int).tolist(), block.score[models[block.fold], rows].astype(float).tolist()


def _mean_areas(spark: SparkSession, scored: RDD) -> dict[int, float]:
    """Each candidate's ROC-AUC, averaged over the folds that its models left out."""
    schema = "candidate int, fold array<int>, churn array<int>, probability array<double>"
    rows = spark.createDataFrame(scored, schema, verifySchema=False)
    scores = rows.select("candidate", F.inline(F.arrays_zip("fold", "churn", "probability")))
    areas: dict[int, list[float]] = {}
    # In the order of the folds, so that equal candidates get equal means.
    for r in sorted(evaluate.roc_auc(scores, ["candidate", "fold"]).collect(), key=lambda r: r["fold"]):
        if r["roc_auc"] is not None:
            areas.setdefault(r["candidate"], []).append(r["roc_auc"])
    return {candidate: sum(own) / len(own) for candidate, own in areas.items()}


def as_model(spark: SparkSession, forests: list[Trees], model: int, splits: Splits, start: float, n_features: int) -> GBTClassificationModel:
    """One model of the search as MLlib's own, which saves, loads and scores like any other.

    MLlib doubles a score before turning it into a probability, so leaves hold
    half of theirs; the common start is part of the first tree.
    """
    gateway = spark.sparkContext._gateway
    tree_package = gateway.jvm.org.apache.spark.ml.tree
    regression_tree = gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    variance = gateway.jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

    def node(trees: Trees, i: int, add: float):
        stats = gateway.new_array(gateway.jvm.double, 3)
        stats[0] = hessian = float(trees.hessian[i])
        stats = variance(stats, 0)
        value = float(trees.value[i] + add) / 2
        if trees.slot[i] < 0:
            return tree_package.LeafNode(value, 0.0, stats)
        left, right = (node(trees, int(trees.child[i]) + side, add) for side in (0, 1))
        slot = trees.slot[i]
        split = tree_package.ContinuousSplit(int(splits.feature[slot]), float(splits.threshold[slot]))
        return tree_package.InternalNode(value, 0.0, float(trees.gain[i]) / hessian, left, right, split, stats)

    grown, weights = gateway.new_array(regression_tree, len(forests)), gateway.new_array(gateway.jvm.double, len(forests))
    for i, trees in enumerate(forests):
        grown[i], weights[i] = regression_tree(f"boosted_{i}", node(trees, model, 0.0 if i else start), n_features), 1.0
    return GBTClassificationModel(gateway.jvm.org.apache.spark.ml.classification.GBTClassificationModel("boosted", grown, weights, n_features, 2))


def search(train: DataFrame, candidates: list[dict], features: str, churn_weight: float = 1.0) -> tuple[list[float], int, GBTClassificationModel]:
    """Mean held-out ROC-AUC of each candidate, the index of the best one, and
    that candidate fitted on all training rows.

    A candidate has ``rounds``, ``max_depth``, ``learning_rate``, ``subsample``
    and perhaps ``weighted`` (churned rows then count ``churn_weight`` times).
    Candidates that differ in rounds alone share their trees. ``train`` needs the
    label, ``customer_id``, ``fold`` (from 0 on) and the feature vector. The
    context needs a checkpoint folder.
    """
    spark = train.sparkSession
    n, churned, folds = train.agg(F.count("*"), F.sum(LABEL), F.max("fold") + 1).first()
    n_features = train.select(F.size(vector_to_array(F.col(features)))).first()[0]
    kind_of = [(c["max_depth"], c["learning_rate"], c["subsample"], churn_weight if c.get("weighted") else 1.0) for c in candidates]
    kinds = list(dict.fromkeys(kind_of))
    # All models start from the training rows' log odds.
    start = float(np.clip(np.log((churned + 0.5) / (n - churned + 0.5)), -5, 5))
    splits = candidate_splits(train, features)
    rows = train.select(vector_to_array(F.col(features)), F.col(LABEL).cast("int"), "fold", F.xxhash64("customer_id"))
    rows = rows.repartition(-(-n // ROWS_PER_TASK), "customer_id").rdd
    rounds = [c["rounds"] for c in candidates]
    fit = _search_apart if n <= MODEL_ROWS else _search_together
    metrics, best, forests, model = fit(spark, rows, splits, n_features, kinds, [kinds.index(kind) for kind in kind_of], rounds, folds, start)
    return metrics, best, as_model(spark, forests, model, splits, start, n_features)


def _first_best(metrics: list[float]) -> int:
    return max(range(len(metrics)), key=lambda i: (-1.0 if np.isnan(metrics[i]) else metrics[i], -i))


def _search_apart(
    spark: SparkSession, rows: RDD, splits: Splits, n_features: int, kinds: list[tuple], kind_of: list[int], rounds: list[int], folds: int, start: float
) -> tuple[list[float], int, list[Trees], int]:
    """The search with whole models in each task; only the best candidate is fitted on all rows."""
    blocks = rows.mapPartitions(lambda part: _blocks(part, splits, n_features, 0, start)).persist(StorageLevel.MEMORY_AND_DISK)
    specs = [Spec(*kind, held_out) for kind in kinds for held_out in range(folds)]

    def measured(i: int, fit: Fit) -> Iterator[tuple[int, int, float]]:
        own = {c: rounds[c] for c, kind in enumerate(kind_of) if kind == i // folds}
        # The task has the whole fold, so it measures the scores itself.
        out = np.flatnonzero(fit.table.fold == fit.spec.held_out)
        for turn in range(1, max(own.values()) + 1):
            fit.next_tree(turn)
            for c in own:
                if own[c] == turn:
                    yield c, fit.spec.held_out, evaluate.area(fit.score[out], fit.table.label[out])

    # In the order of the folds, so that equal candidates get equal means.
    areas = sorted(_fits(blocks, splits, specs, start, measured).collect())
    measures = [[area for c, _, area in areas if c == i and not np.isnan(area)] for i in range(len(kind_of))]
    metrics = [sum(own) / len(own) if own else float("nan") for own in measures]
    best = _first_best(metrics)
    refit = [Spec(*kinds[kind_of[best]], NO_FOLD)]
    forests = _fits(blocks, splits, refit, start, lambda _, fit: (fit.next_tree(turn) for turn in range(1, rounds[best] + 1))).collect()
    blocks.unpersist()
    return metrics, best, forests, 0


def _search_together(
    spark: SparkSession, rows: RDD, splits: Splits, n_features: int, kinds: list[tuple], kind_of: list[int], rounds: list[int], folds: int, start: float
) -> tuple[list[float], int, list[Trees], int]:
    """The search with all models growing in the same passes over the blocks."""
    specs = [Spec(*kind, held_out) for kind in kinds for held_out in (*range(folds), NO_FOLD)]
    blocks = rows.mapPartitions(lambda part: _blocks(part, splits, n_features, len(specs), start)).persist(StorageLevel.MEMORY_AND_DISK)
    # The models of candidate i: one for each fold left out, then the one fitted on all rows.
    models = np.array(kind_of)[:, None] * (folds + 1) + np.arange(folds + 1)
    forests, metrics, before = [], [float("nan")] * len(kind_of), None
    for turn in range(1, max(rounds) + 1):
        trees = _grow(lambda t, o, b=blocks, turn=turn: _best_of_all(b, t, o, splits, specs, turn), specs)
        forests.append(trees)
        if before is not None:
            before.unpersist()
        before, blocks = blocks, blocks.map(lambda b, t=trees: _advanced(b, t, splits, len(specs))).persist(StorageLevel.MEMORY_AND_DISK)
        if turn % CHECKPOINT_ROUNDS == 0:
            blocks.checkpoint()
            blocks.count()
        if turn in rounds:
            here = [i for i, r in enumerate(rounds) if r == turn]
            for i, area in _mean_areas(spark, blocks.flatMap(lambda b, m=models[here, :-1]: _held_out_scores(b, m))).items():
                metrics[here[i]] = area
    before.unpersist()
    blocks.unpersist()
    best = _first_best(metrics)
    return metrics, best, forests[: rounds[best]], int(models[best, -1])
