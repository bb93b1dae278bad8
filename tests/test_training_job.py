"""The whole training job and every job that uses its saved model, end to end.

Runs with one-candidate grids on a private copy of the tables, so the saved
model does not stand in for the full-grid model of the registered jobs.
"""

import shutil

import pytest
from lapsewatch.plans import training
from lapsewatch.schema import MODEL_ORDER
from lapsewatch.streaming import requests as request_stream

FOREST = {"n_trees": [20], "max_depth": [5], "min_split": [2], "class_weight": ["balanced"]}
BOOSTED = {"rounds": [10], "max_depth": [3], "learning_rate": [0.3], "subsample": [1.0]}


@pytest.fixture(scope="module")
def job(spark, data_root, tmp_path_factory):
    # A private copy of the tables gets its own workspace, so the small-grid
    # model never stands in for the registered jobs' model.
    data = tmp_path_factory.mktemp("tables")
    for name in ("invoice_lines", "score_requests", "scoring_records"):
        shutil.copyfile(f"{data_root}/sf0.01/{name}.parquet", data / f"{name}.parquet")
    data = str(data)
    out = training.run_training(spark, data, forest_grid=FOREST, boosted_grid=BOOSTED)
    return spark, data, out


def test_board(job):
    _, _, out = job
    rows = out["board"].collect()
    val = [r for r in rows if r["split"] == "validation"]
    test = [r for r in rows if r["split"] == "test"]
    assert sorted(r["model_name"] for r in val) == sorted(MODEL_ORDER)
    assert len(test) == 1 and test[0]["selected"]
    assert sum(r["selected"] for r in val) == 1
    best = max(val, key=lambda r: (r["f1"], -MODEL_ORDER.index(r["model_name"])))
    assert best["selected"] and best["model_name"] == out["selected"] == test[0]["model_name"]
    for r in rows:
        for m in ("accuracy", "precision", "recall", "f1", "roc_auc"):
            assert 0.0 <= r[m] <= 1.0


def test_confusion_matrix_agrees_with_the_test_row(job):
    spark, data, out = job
    cells = {(r["churn"], r["prediction"]): r["n"] for r in training.selected_model_confusion_matrix(spark, data).collect()}
    test = out["board"].where("split = 'test'").first()
    assert len(cells) == 4
    assert (cells[0, 0] + cells[1, 1]) / sum(cells.values()) == pytest.approx(test["accuracy"])


def test_redelivered_requests_are_scored_once_after_a_restart(job, tmp_path):
    spark, data, _ = job
    from lapsewatch.sources.tables import read_table

    requests = read_table(spark, data, "score_requests")
    table = f"{tmp_path}/score_requests.parquet"
    model, features = training.trained_model(spark, data)
    requests.where("request_id % 2 = 0").write.parquet(table)
    paths = request_stream.run_request_stream(spark, str(tmp_path), model, features)
    first = spark.read.parquet(paths["totals"]).count()
    requests.write.mode("append").parquet(table)
    request_stream.run_request_stream(spark, str(tmp_path), model, features)
    totals = spark.read.parquet(paths["totals"])
    assert 0 < first < totals.count() == totals.select("request_id").distinct().count()
    assert totals.count() == request_stream.request_totals(spark, data).count()
    saved = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{paths['checkpoint']}/state").select("path")
    assert saved.where("path LIKE '%.changelog' OR path LIKE '%.zip'").count() > 0


def test_grid_reports(job):
    spark, data, _ = job
    forest = training.grid_search_forest(spark, data, FOREST | {"n_trees": [3, 5]}).collect()
    boosted = training.grid_search_boosted_weighted(spark, data, {"weighted": [False, True], **BOOSTED}).collect()
    assert [r["n_trees"] for r in forest] == [3, 5] and [(r["weighted"], r["rounds"]) for r in boosted] == [(False, 10), (True, 10)]
    for report in (forest, boosted):
        best = max(range(2), key=lambda i: (report[i]["mean_auc"], -i))
        assert [r["is_best"] for r in report] == [i == best for i in range(2)] and 0.9 < report[best]["mean_auc"] <= 1
