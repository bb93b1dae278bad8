"""Imputed and prepared inputs against values worked out from the feature table in memory."""

import numpy as np
import pytest

from lapsewatch.operators import prepare
from lapsewatch.plans import customers, preparation
from lapsewatch.schema import NUMERIC_FEATURES


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    """(customer, feature) -> value after scaling and imputing, and the countries of training customers."""
    split = {r["customer_id"]: r["split"] for r in preparation.stratified_split(spark, small_dir).collect()}
    table = customers.feature_table(spark, small_dir).toPandas()
    train = table["customer_id"].map(split) == "train"
    values = {}
    for feature in NUMERIC_FEATURES:
        x = table[feature].astype(float)
        spread = np.nanstd(x[train])
        scaled = (x - np.nanmean(x[train])) / (spread or 1.0)
        filled = scaled.fillna(np.nanmean(scaled[train]))
        values |= {(c, feature): (v, bool(np.isnan(s))) for c, v, s in zip(table["customer_id"], filled, scaled)}
    return values, sorted(set(table["country"][train])), dict(zip(table["customer_id"], table["country"]))


def test_mean_impute(spark, small_dir, expected):
    rows = preparation.mean_impute(spark, small_dir).collect()
    assert len(rows) == len(expected[0])
    for r in rows:
        value, missing = expected[0][r["customer_id"], r["feature"]]
        assert r["imputed"] == missing and r["value"] == pytest.approx(value, abs=1e-9)


def test_preprocess_features(spark, small_dir, expected):
    values, countries, country_of = expected
    found = {(r["customer_id"], r["feature"]): r["value"] for r in preparation.preprocess_features(spark, small_dir).collect()}
    ones = {(c, f"country_{name}"): 1.0 for c, name in country_of.items() if name in countries}
    assert found == pytest.approx({k: v for k, (v, _) in values.items()} | ones, abs=1e-9)


def test_gaps_are_filled_after_scaling(spark):
    rows = spark.createDataFrame([(1.0,), (3.0,), (None,)], "recency double")
    scaled = prepare.fit_scaling(rows, ["recency"]).transform(rows)
    found = prepare.fit_imputer(scaled, ["recency"]).transform(scaled).orderBy("recency").collect()
    assert [r[prepare.imputed_name("recency")] for r in found] == [0.0, -1.0, 1.0]
