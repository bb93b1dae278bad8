"""Forecasting what customers will spend from how they have bought so far."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# All are amounts or numbers of days, whose ratios matter more than their differences.
INPUTS = ["recency", "frequency", "monetary", "customer_tenure", "product_variety", "avg_basket_size", "avg_days_between_orders"]


def _with_logs(customers: DataFrame) -> DataFrame:
    logs = {f"log_{c}": F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in INPUTS}
    return customers.withColumns(logs | {"no_gap": F.col("avg_days_between_orders").isNull().cast("double")})


def forecast(earlier: DataFrame, customers: DataFrame, spent: str = "spent") -> DataFrame:
    """``customers`` with ``predicted_spend``, learned from what ``earlier`` customers then ``spent``.

    A linear regression between logarithms, brought back to money so that the
    forecasts for the earlier customers add up to what they spent. Without
    earlier customers, or if none of them spent anything, the forecast is 0.
    """
    known = _with_logs(earlier).withColumn("log_spent", F.log1p(spent))
    total = earlier.agg(F.sum(spent)).first()[0]
    if not total:
        return customers.withColumn("predicted_spend", F.lit(0.0))
    steps = [
        VectorAssembler(inputCols=[*[f"log_{c}" for c in INPUTS], "no_gap"], outputCol="inputs"),
        LinearRegression(featuresCol="inputs", labelCol="log_spent", predictionCol="log_predicted", regParam=1e-3, solver="normal"),
    ]
    fitted = Pipeline(stages=steps).fit(known)
    money = F.greatest(F.expm1("log_predicted"), F.lit(0.0))
    scale = total / (fitted.transform(known).agg(F.sum(money)).first()[0] or 1.0)
    # Whole pennies: the order in which rows are summed in the fit does not show.
    return fitted.transform(_with_logs(customers)).select(*customers.columns, F.round(money * scale, 2).alias("predicted_spend"))
