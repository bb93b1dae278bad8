"""Making churn probabilities of several models honest, and one out of many.

Both jobs learn from validation customers alone: scores of training customers
come from what the models were fitted on, and test customers serve to judge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Probabilities are kept this far from 0 and 1 before they become log-odds.
LEAST_ODDS = 1e-6


def _model_names(scores: DataFrame) -> list[str]:
    """The models of a score table: a handful, each of them fitted apart."""
    return [r["model_name"] for r in scores.select("model_name").distinct().orderBy("model_name").collect()]


def calibrate(scores: DataFrame) -> DataFrame:
    """Test scores with the churn rate that validation customers of such a score had.

    Each model gets the never-decreasing function of its probability that is
    closest to the labels, with straight lines between neighbouring validation
    probabilities. A model without validation rows gives nulls.
    """
    scored = scores.where(F.col("probability").isNotNull())
    test = scored.where(F.col("split") == "test").select("customer_id", "model_name", F.col("probability").alias("churn_probability"))
    # One row for each distinct probability carries all that the fit needs.
    labels = scored.where(F.col("split") == "validation").groupBy("model_name", "probability").agg(
        F.avg("churn").alias("churned"), F.count("*").cast("double").alias("customers")
    )
    isotonic = IsotonicRegression(featuresCol="churn_probability", labelCol="churned", weightCol="customers", predictionCol="calibrated")
    known, parts = _model_names(labels), []
    for name in known:
        one = F.col("model_name") == name
        fitted = isotonic.fit(labels.where(one).withColumnRenamed("probability", "churn_probability"))
        parts.append(fitted.transform(test.where(one)))
    parts.append(test.where(~F.col("model_name").isin(known)).withColumn("calibrated", F.lit(None).cast("double")))
    within = F.when(F.col("calibrated").isNotNull(), F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)))
    return reduce(DataFrame.unionByName, parts).select("customer_id", "model_name", "churn_probability", within.alias("calibrated_probability"))


def _log_odds(p: Column) -> Column:
    kept = F.least(F.greatest(p, F.lit(LEAST_ODDS)), F.lit(1 - LEAST_ODDS))
    return F.log(kept / (1 - kept))


def stack(scores: DataFrame) -> DataFrame:
    """One churn probability for each test customer from those of all models.

    A logistic regression on the models' log-odds. A score that is missing
    counts as even odds, with a weight of its own for its absence. Where
    validation customers are all of one label, there is nothing to learn and
    the probabilities are null.
    """
    scored = scores.where(F.col("probability").isNotNull() & F.col("split").isin("validation", "test"))
    names = _model_names(scored)
    inputs = [c for i in range(len(names)) for c in (f"odds{i}", f"missing{i}")]
    per_model = [F.max(F.when(F.col("model_name") == name, F.col("probability"))).alias(f"p{i}") for i, name in enumerate(names)]
    customers = scored.groupBy("split", "customer_id").agg(F.max("churn").alias("churn"), *per_model)
    for i in range(len(names)):
        p = F.col(f"p{i}")
        customers = customers.withColumn(f"odds{i}", F.coalesce(_log_odds(p), F.lit(0.0))).withColumn(f"missing{i}", p.isNull().cast("double"))
    known, test = (customers.where(F.col("split") == s) for s in ("validation", "test"))
    if known.select("churn").distinct().count() < 2:
        found = test.withColumn("churn_probability", F.lit(None).cast("double"))
    else:
        steps = [VectorAssembler(inputCols=inputs, outputCol="inputs"), LogisticRegression(featuresCol="inputs", labelCol="churn", regParam=1e-3)]
        fitted = Pipeline(stages=steps).fit(known)
        found = fitted.transform(test.drop("probability")).withColumn("churn_probability", vector_to_array("probability")[1])
    p = F.col("churn_probability")
    return found.select("customer_id", "churn", "churn_probability", F.when(p.isNotNull(), (p > 0.5).cast("long")).alias("churn_prediction"))
