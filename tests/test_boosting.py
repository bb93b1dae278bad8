"""Boosted trees grown together equal a plain version, learn what trees can learn, and do not depend on partitions."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from lapsewatch.operators import boosting
from lapsewatch.session import shared_dir


@pytest.fixture(scope="module")
def rows(spark):
    """400 made-up customers who churn where two inputs are both high or both low, which no single split tells."""
    shared_dir(spark)
    rng = np.random.default_rng(5)
    x = rng.integers(0, 20, (400, 3))
    churn = ((x[:, 0] > 9) == (x[:, 1] > 9)).astype(int)
    data = [(i, *map(float, v), int(c), i % 3) for i, (v, c) in enumerate(zip(x, churn))]
    table = spark.createDataFrame(data, "customer_id long, a double, b double, c double, churn long, fold int")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(table)


def _plain(x, y, rounds, depth, rate, start):
    """One boosted model over rows in memory, every threshold between two values tried in turn."""
    score = np.full(len(y), start)

    def grow(at, g, h, left):
        G, H, best = g[at].sum(), h[at].sum(), (1e-9, None)
        for f in range(x.shape[1]) if left else ():
            for t in np.unique(x[at, f])[1:]:
                right = at[x[at, f] >= t]
                gr, hr = g[right].sum(), h[right].sum()
                if min(hr, H - hr) >= boosting.MIN_CHILD_HESSIAN:
                    gain = gr**2 / (hr + 1) + (G - gr) ** 2 / (H - hr + 1) - G**2 / (H + 1)
                    if gain > best[0] + 1e-12:
                        best = (gain, (f, t))
        if best[1] is None:
            score[at] -= rate * G / (H + boosting.PENALTY)
        else:
            f, t = best[1]
            grow(at[x[at, f] < t], g, h, left - 1)
            grow(at[x[at, f] >= t], g, h, left - 1)

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        grow(np.arange(len(y)), p - y, p * (1 - p), depth)
    return 1 / (1 + np.exp(-score))


def _probabilities(model, rows):
    scored = model.transform(rows).orderBy("customer_id").select("probability").collect()
    return np.array([r[0][1] for r in scored])


CANDIDATE = {"rounds": 8, "max_depth": 3, "learning_rate": 0.3, "subsample": 1.0}


def test_equals_a_plain_version(rows):
    _, _, model = boosting.search(rows, [CANDIDATE], "features")
    data = rows.orderBy("customer_id").toPandas()
    y = data["churn"].to_numpy()
    start = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    expected = _plain(data[["a", "b", "c"]].to_numpy(), y, 8, 3, 0.3, start)
    assert np.abs(_probabilities(model, rows) - expected).max() < 1e-4


def test_candidates_do_not_depend_on_each_other_or_on_partitions(rows):
    shallow = CANDIDATE | {"max_depth": 1, "subsample": 0.8}
    weighted = CANDIDATE | {"subsample": 0.8, "weighted": True}
    together, best, model = boosting.search(rows.repartition(5), [shallow, weighted, CANDIDATE | {"rounds": 3}, CANDIDATE], "features", 1.5)
    alone = [boosting.search(rows.coalesce(1), [c], "features", 1.5)[0][0] for c in (shallow, weighted, CANDIDATE)]
    assert [together[0], together[1], together[3]] == alone
    assert together[0] < 0.8 < 0.95 < together[3] and together[best] == max(together)
    assert len(model.trees) in (3, 8)


def test_one_label_gives_no_split_and_no_area(rows):
    metrics, best, model = boosting.search(rows.withColumn("churn", F.lit(0).cast("long")), [CANDIDATE], "features")
    assert best == 0 and np.isnan(metrics[0])
    assert _probabilities(model, rows).max() < 0.05


def test_models_grown_apart_and_together_are_the_same(rows, monkeypatch):
    grid = [CANDIDATE | {"subsample": 0.8, "weighted": w, "rounds": r, "max_depth": d} for w in (False, True) for r in (2, 3) for d in (2, 4)]
    apart = boosting.search(rows, grid, "features", 1.5)
    monkeypatch.setattr(boosting, "MODEL_ROWS", 0)
    monkeypatch.setattr(boosting, "HISTOGRAM_BYTES", 20_000)
    together = boosting.search(rows, grid, "features", 1.5)
    assert apart[:2] == together[:2]
    assert np.array_equal(_probabilities(apart[2], rows), _probabilities(together[2], rows))


def test_a_search_takes_fewer_jobs_than_rounds(rows):
    context = rows.sparkSession.sparkContext
    context.setJobGroup("boosted-search", "a search of 50 rounds")
    boosting.search(rows, [CANDIDATE | {"rounds": 50}], "features")
    jobs = context.statusTracker().getJobIdsForGroup("boosted-search")
    context.setJobGroup("tests", "tests")
    assert 0 < len(jobs) < 50
