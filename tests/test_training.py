"""Model wiring on the real tables: probabilities, reload, importances, quality floor.

Uses one-candidate grids to keep the test short; the registered jobs run
the full grids.
"""

import pytest
from pyspark.sql import functions as F

from lapsewatch.operators import evaluate, store, training
from lapsewatch.plans import training as jobs


@pytest.fixture(scope="module")
def prepared(spark, data_root):
    table, prep = jobs.prepared_table(spark, f"{data_root}/sf0.01")
    return table, prep


def test_prepared_table_is_complete(prepared):
    table, prep = prepared
    assert table.where(F.col("features").isNull()).count() == 0
    train = table.where(F.col("split") == "train")
    assert train.where(F.col("fold").isNull() | F.col("weight").isNull()).count() == 0


def test_logistic_quality_and_probability_range(prepared):
    table, _ = prepared
    scores = training.held_out_scores(jobs.fit_logistic(table), table)
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    auc = evaluate.roc_auc(scores.withColumnRenamed("churn_probability", "probability").where("split = 'test'"), ["split"]).first()
    assert auc["roc_auc"] >= 0.95


def test_forest_search_picks_best_and_saves(spark, prepared, tmp_path):
    table, prep = prepared
    grid = {"n_trees": [10], "max_depth": [5], "min_split": [2], "class_weight": ["balanced", "none"]}
    candidates = training.grid_candidates(grid)
    train = table.where("split = 'train'")
    metrics, best = training.cross_validate(candidates, train)
    model = training.forest_estimator(candidates[best]).fit(train)
    assert len(metrics) == 2 and metrics[best] == max(metrics)
    importances = model.featureImportances.toArray()
    assert importances.min() >= 0 and abs(importances.sum() - 1.0) < 1e-9
    full = training.full_model(prep, model)
    path = str(tmp_path / "model")
    store.save_model(spark, full, path)
    reloaded, features = store.load_model(spark, path)
    assert features[0] == "recency" and len(features) == 12


def test_shared_fits_equal_separate_ones(spark, prepared):
    train = prepared[0].where("split = 'train'")
    forest = {"n_trees": 5, "min_split": 2, "class_weight": "none"}
    deep, shallow = training.fit_forests(train, [forest | {"max_depth": None}, forest | {"max_depth": 20}])
    assert deep is shallow
    alone = training.forest_estimator(forest | {"max_depth": 20}).fit(train)
    assert shallow.toDebugString().split("\n")[1:] == alone.toDebugString.split("\n")[1:]


def test_a_stopped_search_goes_on(spark, prepared):
    train = prepared[0].where("split = 'train'")
    candidates = training.grid_candidates({"n_trees": [3], "max_depth": [2], "min_split": [2], "class_weight": ["balanced", "none"]})
    kept = {}
    metrics = training.cross_validate(candidates, train, keep=kept.update)
    again = {}
    assert training.cross_validate(candidates, train, kept, again.update) == metrics
    assert len(kept) == 10 and not again


def test_missing_model_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.load_model(spark, str(tmp_path / "nothing"))


def test_grid_order_is_listed_order():
    c = training.grid_candidates(training.FOREST_GRID)
    assert len(c) == 54
    assert c[0] == {"n_trees": 50, "max_depth": 10, "min_split": 2, "class_weight": "balanced"}
    assert c[1]["class_weight"] == "none"
    assert len(training.grid_candidates(training.BOOSTED_GRID)) == 54


def test_preparation_reads_the_split_without_ranking_customers_again(spark, data_root, monkeypatch):
    plans = []

    def fit(train, original=jobs.prepare.fit_preparation):
        plans.append(train._jdf.queryExecution().optimizedPlan().toString())
        return original(train)

    monkeypatch.setattr(jobs.prepare, "fit_preparation", fit)
    jobs.prepared_table(spark, f"{data_root}/sf0.001")
    assert len(plans) == 1 and "Window" not in plans[0]
