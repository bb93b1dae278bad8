"""The forest search measures every candidate on shared trees as separate fits would."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators import training

GRID = {"n_trees": [20, 40], "max_depth": [2, None], "min_split": [2, 10], "class_weight": ["balanced", "none"]}


@pytest.fixture(scope="module")
def rows(spark):
    """1,500 made-up customers whose churn follows two of four inputs, with noise."""
    rng = np.random.default_rng(11)
    x = rng.normal(size=(1500, 4))
    churn = (x[:, 0] * x[:, 1] + rng.normal(size=1500) * 0.5 > 0.4).astype(int)
    data = [(i, *map(float, v), int(c), i % 3, 1.0, 1.0) for i, (v, c) in enumerate(zip(x, churn))]
    table = spark.createDataFrame(data, "customer_id long, a double, b double, c double, d double, churn long, fold int, weight double, unit_weight double")
    return VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="features").transform(table).cache()


def test_one_label_has_no_area(rows):
    metrics, best = training.cross_validate(training.grid_candidates(GRID), rows.withColumn("churn", F.lit(0).cast("long")))
    assert best == 0 and np.isnan(metrics).all()
