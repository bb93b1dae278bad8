"""Split, fold and weight laws on the real feature table."""

import math

import pytest
from pyspark.sql import functions as F

from lapsewatch.operators import sampling
from lapsewatch.plans.customers import feature_table


@pytest.fixture(scope="module")
def customers(spark, data_root):
    return feature_table(spark, f"{data_root}/sf0.01").select("customer_id", "churn").cache()


@pytest.fixture(scope="module")
def split(customers):
    return sampling.stratified_split(customers).cache()


def test_sizes_are_exact_and_stratified(customers, split):
    n = customers.count()
    n_test = math.ceil(0.2 * n)
    n_val = math.ceil(0.25 * (n - n_test))
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert sizes == {"test": n_test, "validation": n_val, "train": n - n_test - n_val}
    per_label = {r["churn"]: r["count"] for r in customers.groupBy("churn").count().collect()}
    for name, size in (("test", n_test),):
        got = {r["churn"]: r["count"] for r in split.where(F.col("split") == name).groupBy("churn").count().collect()}
        for label, count in per_label.items():
            share = size * count / n
            assert math.floor(share) <= got.get(label, 0) <= math.ceil(share)


def test_every_customer_once(customers, split):
    assert split.count() == customers.count()
    assert split.select("customer_id").distinct().count() == customers.count()


def test_split_ignores_partitioning(customers, split):
    again = sampling.stratified_split(customers.repartition(3))
    a = {r["customer_id"]: r["split"] for r in split.collect()}
    b = {r["customer_id"]: r["split"] for r in again.collect()}
    assert a == b


def test_folds_balanced(split):
    folds = sampling.stratified_folds(split, 5)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    for label in (0, 1):
        per = [r["count"] for r in folds.where(F.col("churn") == label).groupBy("fold").count().collect()]
        assert max(per) - min(per) <= 1


def test_balanced_weights_laws(split):
    train = split.where(F.col("split") == "train")
    w = sampling.balanced_weights(train)
    n = train.count()
    total = w.agg(F.sum("weight")).first()[0]
    assert total == pytest.approx(n)
    for r in w.groupBy("churn").agg(F.sum("weight").alias("s"), F.countDistinct("weight").alias("k")).collect():
        assert r["s"] == pytest.approx(n / 2)
        assert r["k"] == 1
