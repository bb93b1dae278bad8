"""Replay of monthly retraining: what a model that knew only the past would have found."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import evaluate, prepare, sampling, training
from lapsewatch.plans.history import customers_at
from lapsewatch.schema import CHURN_DAYS, LABEL
from lapsewatch.session import scratch_path

MONTHS = [dt.datetime(2022, m, 1) for m in range(1, 13)]
# Months replayed at the same time: a fit is many short jobs that leave executors idle in between.
MONTHS_AT_ONCE = 4


def backtest_monthly_retraining(spark: SparkSession, source_dir: str, months: list[dt.datetime] = MONTHS) -> DataFrame:
    """One row per month: a logistic regression fitted on what was known by then, tested on the customers of the day.

    Training customers are taken ``CHURN_DAYS`` before the month, so that their
    labels are complete when it starts. A month whose training customers are
    all churned or all retained has no model, and null metrics.
    """
    before = dt.timedelta(days=CHURN_DAYS)
    customers = customers_at(spark, source_dir, [date for month in months for date in (month - before, month)])
    folder = scratch_path(spark, source_dir, "backtest")

    def replay(month: dt.datetime) -> tuple[dt.date, int]:
        train, scored = (customers.where(F.col("as_of") == F.lit(date).cast("timestamp_ntz")) for date in (month - before, month))
        # Read many times by the fit, out of a table that holds all months.
        train = train.persist()
        n_train, n_labels = train.agg(F.count("*"), F.count_distinct(LABEL)).first()
        if n_labels == 2:
            prep = prepare.fit_preparation(train)
            rows = prep.transform(sampling.balanced_weights(train))
            model = training.logistic_regression(rows).fit(rows)
            scored = training.churn_probability(model.transform(prep.transform(scored)))
        else:
            scored = scored.withColumn("churn_probability", F.lit(None).cast("double"))
        probability = F.col("churn_probability").alias("probability")
        scored.select(F.lit(month.date()).alias("month"), "customer_id", LABEL, probability).write.parquet(f"{folder}/scored/{month:%Y-%m}")
        train.unpersist()
        return month.date(), n_train

    with ThreadPool(MONTHS_AT_ONCE) as pool:
        sizes = pool.map(replay, months, chunksize=1)
    scores = spark.read.parquet(*[f"{folder}/scored/{m:%Y-%m}" for m in months])
    flagged = F.sum((F.col("probability") > evaluate.THRESHOLD).cast("long")).alias("n_flagged")
    counts = scores.groupBy("month").agg(F.count("*").alias("n_scored"), F.count_if(F.col(LABEL) == 1).alias("n_churned"), flagged)
    metrics = evaluate.classification_metrics(scores, ["month"]).select("month", "precision", "recall")
    area = evaluate.roc_auc(scores, ["month"]).select("month", "roc_auc")
    table = spark.createDataFrame(sizes, "month date, n_train long").join(counts, "month", "left").join(metrics, "month", "left").join(area, "month", "left")
    return table.fillna(0, ["n_scored", "n_churned"]).select("month", "n_train", "n_scored", "n_churned", "n_flagged", "precision", "recall", "roc_auc")
