"""Distributed training of the four churn classifiers with MLlib.

All fits read one prepared table (design vector, label, split, fold and
weights) that the caller has written once, so every candidate of a grid
search scans the same materialized data instead of recomputing features.
Cross-validation uses the label-stratified ``fold`` column and exact
ROC-AUC. The candidates of a search share their trees: see ``forests`` and
``boosting``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import forests
from lapsewatch.schema import LABEL, SEED

FEATURES = "features"
UNIT_WEIGHT = "unit_weight"
# Spark's deepest tree stands in for an unlimited depth.
MAX_TREE_DEPTH = 30

# Random forest candidates: trees, depth (None = unlimited), minimum samples
# to split a node, class weighting.
FOREST_GRID = {
    "n_trees": [50, 100, 200],
    "max_depth": [10, 20, None],
    "min_split": [2, 5, 10],
    "class_weight": ["balanced", "none"],
}
# Boosted trees candidates: rounds, depth, learning rate, row subsample.
BOOSTED_GRID = {
    "rounds": [100, 200],
    "max_depth": [3, 5, 7],
    "learning_rate": [0.01, 0.1, 0.3],
    "subsample": [0.8, 0.9, 1.0],
}
# The same, without and with extra weight on churned customers.
WEIGHTED_BOOSTED_GRID = {"weighted": [False, True], **BOOSTED_GRID}


def grid_candidates(grid: dict) -> list[dict]:
    """Cartesian product in listed order, the first key varying slowest."""
    out = [{}]
    for key, values in grid.items():
        out = [dict(c, **{key: v}) for c in out for v in values]
    return out


def _evaluator() -> BinaryClassificationEvaluator:
    return BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="rawPrediction", metricName="areaUnderROC", numBins=0)


def churn_probability(scored: DataFrame) -> DataFrame:
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.withColumn("churn_probability", p).withColumn(
        "churn_prediction", F.when(F.col("churn_probability") > 0.5, F.lit(1)).otherwise(F.lit(0)).cast("long")
    )


def held_out_scores(model, prepared: DataFrame, splits: tuple[str, ...] = ("validation", "test")) -> DataFrame:
    """Scores of the validation and test customers, one row each."""
    rows = prepared.where(F.col("split").isin(*splits))
    scored = churn_probability(model.transform(rows))
    return scored.select("customer_id", "split", LABEL, "churn_probability", "churn_prediction")


def logistic_regression(train: DataFrame) -> LogisticRegression:
    """L2 logistic regression with C = 1 on balanced weights.

    With weights summing to n, an L2 strength of 1 / (C * n) on the
    weighted mean loss equals a penalty of 1/2 ||w||^2 against C times the
    summed loss. Inputs are already scaled, so no internal standardization.
    """
    n = train.count()
    return LogisticRegression(
        featuresCol=FEATURES,
        labelCol=LABEL,
        weightCol="weight",
        maxIter=1000,
        regParam=1.0 / max(n, 1),
        elasticNetParam=0.0,
        standardization=False,
    )


def forest_estimator(c: dict) -> RandomForestClassifier:
    """One random forest candidate.

    MLlib bounds leaves rather than splits: a minimum of ``m`` samples to
    split is mapped to at least ``max(1, m // 2)`` samples per child.
    """
    return RandomForestClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        weightCol="weight" if c["class_weight"] == "balanced" else UNIT_WEIGHT,
        numTrees=c["n_trees"],
        maxDepth=MAX_TREE_DEPTH if c["max_depth"] is None else c["max_depth"],
        minInstancesPerNode=max(1, c["min_split"] // 2),
        featureSubsetStrategy="sqrt",
        # Otherwise every task gets all trees grown so far at each level.
        cacheNodeIds=True,
        seed=SEED,
    )


def first_trees(forest: JavaObject, n: int) -> JavaObject:
    """The forest of the first ``n`` trees: trees are drawn independently, so it is one of that size."""
    trees = forest.trees()
    if n >= len(trees):
        return forest
    gateway = SparkSession.active().sparkContext._gateway
    few = gateway.new_array(gateway.jvm.org.apache.spark.ml.classification.DecisionTreeClassificationModel, n)
    for i in range(n):
        few[i] = trees[i]
    smaller = gateway.jvm.org.apache.spark.ml.classification.RandomForestClassificationModel(few, forest.numFeatures(), forest.numClasses())
    smaller.setFeaturesCol(FEATURES)
    return smaller


def fit_forests(train: DataFrame, candidates: list[dict]) -> Iterator[JavaObject]:
    """A forest for each candidate, given deepest first and, at a depth, largest first.

    Where no tree of a deeper fit passes a candidate's depth, the limit would
    have changed nothing, and that fit serves the candidate too. Smaller forests
    are the start of the largest. Forests stay in the JVM: PySpark's own model
    object reads every tree when it is made, which takes longer than a small fit.
    """
    forest, reached = None, None
    for c in candidates:
        limit = MAX_TREE_DEPTH if c["max_depth"] is None else c["max_depth"]
        if forest is None or reached > limit:
            forest = forest_estimator(c)._fit_java(train)
            reached = max(tree.depth() for tree in forest.trees())
        yield first_trees(forest, c["n_trees"])


def cross_validate(candidates: list[dict], train: DataFrame, finished: dict | None = None, keep=None):
    """Mean held-out ROC-AUC over the ``fold`` column per forest candidate, and
    the index of the best one; ties go to the earlier candidate.

    All candidates are measured on the same trees, see ``forests``. ``finished``
    has the ROC-AUC of earlier searches by (candidate, fold), which are not
    repeated, and ``keep`` is called with the new ones. Folds with one label alone
    have no ROC-AUC and do not count.
    """
    finished = dict(finished or {})
    folds = sorted(r[0] for r in train.select("fold").distinct().collect())
    new = [i for i in range(len(candidates)) if any((i, k) not in finished for k in folds)]
    if new:
        areas = forests.held_out_areas(train, [candidates[i] for i in new], folds, FEATURES, MAX_TREE_DEPTH)
        scores = {(i, k): areas.get((at, k), math.nan) for at, i in enumerate(new) for k in folds}
        if keep is not None:
            keep(scores)
        finished.update(scores)
    measured = [[finished[i, k] for k in folds if not math.isnan(finished[i, k])] for i in range(len(candidates))]
    metrics = [sum(own) / len(own) if own else math.nan for own in measured]
    best = max(range(len(metrics)), key=lambda i: (metrics[i] if not math.isnan(metrics[i]) else -1.0, -i))
    return metrics, best


def mlp(train: DataFrame, n_inputs: int, hidden=(64, 32), max_iter: int = 500, chunk: int = 25, patience: int = 2):
    """Two-hidden-layer network with early stopping on a 10% hold-out.

    MLlib's network trains with L-BFGS; it is fitted in chunks of ``chunk``
    iterations, each continuing from the previous weights, and the weights
    with the best hold-out ROC-AUC are kept. Training stops after
    ``patience`` chunks without improvement or at ``max_iter`` iterations.
    """
    hold = F.pmod(F.xxhash64(F.lit(SEED), F.col("customer_id")), F.lit(10)) == 0
    fit_rows = train.where(~hold)
    check_rows = train.where(hold)
    layers = [n_inputs, *hidden, 2]
    evaluator = _evaluator()
    best_model, best_score, weights, stale, done = None, -1.0, None, 0, 0
    while done < max_iter and stale < patience:
        est = MultilayerPerceptronClassifier(
            featuresCol=FEATURES, labelCol=LABEL, layers=layers, maxIter=chunk, seed=SEED, solver="l-bfgs"
        )
        if weights is not None:
            est.setInitialWeights(weights)
        model = est.fit(fit_rows)
        done += chunk
        weights = model.weights
        score = evaluator.evaluate(model.transform(check_rows)) if check_rows.take(1) else 0.0
        if math.isnan(score):
            score = 0.0
        if score > best_score + 1e-6:
            best_model, best_score, stale = model, score, 0
        else:
            stale += 1
    return best_model


def full_model(prep: PipelineModel, classifier) -> PipelineModel:
    """Preparation and classifier as one saveable pipeline."""
    return PipelineModel(stages=[*prep.stages, classifier])
