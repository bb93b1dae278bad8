"""Metrics over scored rows with known answers (rows made up for the test)."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from lapsewatch.operators import evaluate

SCORED = [
    (1, "m", "validation", 1, 0.9),
    (2, "m", "validation", 1, 0.7),
    (3, "m", "validation", 0, 0.7),
    (4, "m", "validation", 1, 0.5),
    (5, "m", "validation", 0, 0.4),
    (6, "m", "validation", 0, 0.1),
    (7, "m", "validation", 0, None),
]
SCHEMA = "customer_id bigint, model_name string, split string, churn bigint, probability double"


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(SCORED, SCHEMA)


def test_confusion_matrix(scored):
    got = {(r["churn"], r["prediction"]): r["n"] for r in evaluate.confusion_matrix(scored, ["model_name"]).collect()}
    assert got == {(1, 1): 2, (0, 1): 1, (1, 0): 1, (0, 0): 2}


def test_metrics(scored):
    row = evaluate.classification_metrics(scored, ["model_name"]).first()
    assert row["n"] == 6
    for name in ("accuracy", "precision", "recall", "f1"):
        assert row[name] == pytest.approx(2 / 3)


def test_metrics_tell_apart_without_fourth_row(scored):
    row = evaluate.classification_metrics(scored.where("customer_id != 4"), ["model_name"]).first()
    assert row["accuracy"] == pytest.approx(0.8)
    assert row["precision"] == pytest.approx(2 / 3)
    assert row["recall"] == pytest.approx(1.0)


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(1, "m", "t", 0, 0.1)], SCHEMA)
    row = evaluate.classification_metrics(df, ["model_name"]).first()
    assert row["precision"] == 0.0 and row["recall"] == 0.0 and row["f1"] == 0.0


def test_exact_auc_counts_ties_half(scored):
    row = evaluate.roc_auc(scored, ["model_name"]).first()
    assert (row["n_pos"], row["n_neg"]) == (3, 3)
    assert row["roc_auc"] == pytest.approx(5 / 6)


def test_auc_null_with_one_label(spark):
    df = spark.createDataFrame([(1, "m", "t", 1, 0.3), (2, "m", "t", 1, 0.6)], SCHEMA)
    assert evaluate.roc_auc(df, ["model_name"]).first()["roc_auc"] is None


def test_auc_invariant_under_monotone_transform(spark, data_root):
    scores = spark.read.parquet(f"{data_root}/sf0.01/holdout_scores.parquet")
    a = {(r[0], r[1]): r[4] for r in evaluate.roc_auc(scores, ["model_name", "split"]).collect()}
    squeezed = scores.withColumn("probability", F.col("probability") * F.col("probability") * 0.5)
    b = {(r[0], r[1]): r[4] for r in evaluate.roc_auc(squeezed, ["model_name", "split"]).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-12)


def test_binned_auc_within_a_hundredth(spark, data_root):
    scores = spark.read.parquet(f"{data_root}/sf0.1/holdout_scores.parquet")
    exact = {(r[0], r[1]): r[4] for r in evaluate.roc_auc(scores, ["model_name", "split"]).collect()}
    binned = {(r[0], r[1]): r for r in evaluate.roc_auc_binned(scores, ["model_name", "split"]).collect()}
    assert binned
    for k, row in binned.items():
        assert abs(row["roc_auc"] - exact[k]) <= 0.01


def test_select_best_breaks_ties_by_model_order(spark):
    board = spark.createDataFrame(
        [("mlp", 0.9, 0.9), ("random_forest", 0.9, 0.8), ("zeta", 0.9, 0.7)], "model_name string, f1 double, roc_auc double"
    )
    assert evaluate.select_best_model(board).first()["model_name"] == "random_forest"


def test_roc_area_of_crowded_scores(spark):
    """Scores all below a thousandth, thinly spread ones among them, and one value shared by a third of the rows (made up)."""
    rng = random.Random(8)
    rows = []
    for i in range(6_000):
        churn = int(rng.random() < 0.2)
        score = 1e-5 if i % 3 == 0 else 1e-4 * rng.random() ** (4 - 2 * churn)
        rows.append((churn, score * (1 if i % 50 else 9)))
    above = sum((a > b) + (a == b) / 2 for c, a in rows if c for d, b in rows if not d)
    n_churned = sum(c for c, _ in rows)
    expected = above / (n_churned * (len(rows) - n_churned))
    scores = spark.createDataFrame([("m", c, p) for c, p in rows], "model_name string, churn long, probability double").repartition(5)
    assert evaluate.roc_auc(scores, ["model_name"]).first()["roc_auc"] == pytest.approx(expected, abs=1e-12)
    assert evaluate.roc_auc_binned(scores, ["model_name"]).first()["roc_auc"] == pytest.approx(expected, abs=0.005)


def test_area_in_a_task_is_the_exact_one(spark):
    rng = np.random.default_rng(3)
    scores, churn = rng.integers(0, 40, 500) / 40, rng.integers(0, 2, 500)
    rows = spark.createDataFrame([(1, int(c), float(p)) for c, p in zip(churn, scores)], "g int, churn int, probability double")
    assert evaluate.area(scores, churn) == evaluate.roc_auc(rows, ["g"]).first()["roc_auc"]
    assert np.isnan(evaluate.area(scores, np.zeros(500, int)))
