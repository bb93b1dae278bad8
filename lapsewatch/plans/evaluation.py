"""Jobs over a table of held-out model scores (``holdout_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions import tiers
from lapsewatch.operators import combine, evaluate
from lapsewatch.sources.tables import read_table

BY = ["model_name", "split"]

_SCORED_CTE = """
WITH s AS (
  SELECT model_name, split, churn, probability,
         CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM holdout_scores WHERE probability IS NOT NULL
),
counts AS (
  SELECT model_name, split,
         count(*) FILTER (WHERE churn = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE churn = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE churn = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE churn = 0 AND prediction = 0) AS tn
  FROM s GROUP BY model_name, split
),
metrics AS (
  SELECT model_name, split, tp + fp + fn + tn AS n,
         coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0) AS accuracy,
         coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
         coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
         coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
  FROM counts
),
ranked AS (
  SELECT model_name, split, churn,
         rank() OVER (PARTITION BY model_name, split ORDER BY probability) AS lo,
         count(*) OVER (PARTITION BY model_name, split, probability) AS c
  FROM s
),
auc AS (
  SELECT model_name, split, sum(churn) AS n_pos, sum(1 - churn) AS n_neg,
         CASE WHEN sum(churn) = 0 OR sum(1 - churn) = 0 THEN NULL
              ELSE (sum(CASE WHEN churn = 1 THEN lo + (c - 1) / 2.0 END) - sum(churn) * (sum(churn) + 1) / 2.0)
                   / (sum(churn) * sum(1 - churn)) END AS roc_auc
  FROM ranked GROUP BY model_name, split
),
board AS (
  SELECT m.model_name, m.accuracy, m.precision, m.recall, m.f1, a.roc_auc
  FROM metrics m JOIN auc a USING (model_name, split) WHERE m.split = 'validation'
),
best AS (
  SELECT model_name, f1, roc_auc FROM board
  ORDER BY f1 DESC,
           CASE model_name WHEN 'logistic_regression' THEN 1 WHEN 'random_forest' THEN 2
                           WHEN 'boosted_trees' THEN 3 WHEN 'mlp' THEN 4 ELSE 5 END,
           model_name
  LIMIT 1
)
"""

CONFUSION_MATRIX_SQL = _SCORED_CTE + """
SELECT model_name, split, cell.churn AS churn, cell.prediction AS prediction, cell.n AS n
FROM (SELECT model_name, split, unnest([
        {'churn': 0, 'prediction': 0, 'n': tn}, {'churn': 0, 'prediction': 1, 'n': fp},
        {'churn': 1, 'prediction': 0, 'n': fn}, {'churn': 1, 'prediction': 1, 'n': tp}]) AS cell
      FROM counts)
"""
CLASSIFICATION_METRICS_SQL = _SCORED_CTE + "SELECT * FROM metrics"
ROC_AUC_SQL = _SCORED_CTE + "SELECT * FROM auc"
COMPARE_MODELS_SQL = _SCORED_CTE + "SELECT * FROM board"
SELECT_BEST_MODEL_SQL = _SCORED_CTE + "SELECT * FROM best"
HOLDOUT_REPORT_SQL = _SCORED_CTE + """
SELECT m.model_name, m.n, m.accuracy, m.precision, m.recall, m.f1, a.roc_auc
FROM metrics m JOIN auc a USING (model_name, split)
WHERE m.split = 'test' AND m.model_name = (SELECT model_name FROM best)
"""

RISK_TIERS_SQL = """
SELECT customer_id, model_name, probability AS churn_probability,
       CASE WHEN probability IS NULL THEN NULL WHEN probability > 0.5 THEN 1 ELSE 0 END AS churn_prediction,
       CASE WHEN probability IS NULL THEN NULL WHEN probability >= 0.7 THEN 'high'
            WHEN probability >= 0.4 THEN 'medium' ELSE 'low' END AS risk_level,
       CASE WHEN probability IS NULL THEN NULL WHEN probability >= 0.4 THEN probability
            ELSE 1 - probability END AS confidence,
       CASE WHEN probability IS NULL THEN NULL
            WHEN probability >= 0.7 THEN 'Immediate retention action required'
            WHEN probability >= 0.4 THEN 'Proactive engagement recommended'
            ELSE 'Monitor for changes in behavior' END AS recommendation
FROM holdout_scores
"""

TIER_COUNTS_BY_MODEL_SQL = """
SELECT model_name, split,
       CASE WHEN probability >= 0.7 THEN 'high' WHEN probability >= 0.4 THEN 'medium' ELSE 'low' END AS risk_level,
       count(*) AS n, avg(churn) AS observed_churn_rate
FROM holdout_scores WHERE probability IS NOT NULL GROUP BY 1, 2, 3
"""

BATCH_SUMMARY_SQL = """
SELECT model_name, split, count(*) AS total_customers,
       count(*) FILTER (WHERE probability > 0.5) AS churn_count,
       coalesce(count(*) FILTER (WHERE probability > 0.5) / nullif(count(*), 0), 0.0) AS churn_rate
FROM holdout_scores WHERE probability IS NOT NULL GROUP BY 1, 2
"""


def holdout_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "holdout_scores")


def confusion_matrix(spark, source_dir):
    return evaluate.confusion_matrix(holdout_scores(spark, source_dir), BY)


def classification_metrics(spark, source_dir):
    return evaluate.classification_metrics(holdout_scores(spark, source_dir), BY)


def roc_auc(spark, source_dir):
    return evaluate.roc_auc(holdout_scores(spark, source_dir), BY)


def roc_auc_binned(spark, source_dir):
    return evaluate.roc_auc_binned(holdout_scores(spark, source_dir), BY)


def compare_models(spark, source_dir):
    return evaluate.compare_models(holdout_scores(spark, source_dir))


def select_best_model(spark, source_dir):
    return evaluate.select_best_model(compare_models(spark, source_dir))


def holdout_report(spark, source_dir):
    scores = holdout_scores(spark, source_dir)
    return evaluate.holdout_report(scores, evaluate.select_best_model(evaluate.compare_models(scores)))


def risk_tiers(spark, source_dir):
    s = holdout_scores(spark, source_dir)
    p = F.col("probability")
    level = tiers.risk_level(p)
    return s.select(
        "customer_id",
        "model_name",
        p.alias("churn_probability"),
        evaluate.predicted_class(p).alias("churn_prediction"),
        level.alias("risk_level"),
        tiers.confidence(p).alias("confidence"),
        tiers.recommendation(level).alias("recommendation"),
    )


def tier_counts_by_model(spark, source_dir):
    s = holdout_scores(spark, source_dir).where(F.col("probability").isNotNull())
    return s.groupBy(*BY, tiers.risk_level(F.col("probability")).alias("risk_level")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("churn").alias("observed_churn_rate")
    )


def batch_summary(spark, source_dir):
    s = evaluate.scored_rows(holdout_scores(spark, source_dir))
    return s.groupBy(*BY).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("prediction") == 1).alias("churn_count"),
    ).withColumn(
        "churn_rate",
        F.coalesce(F.try_divide(F.col("churn_count").cast("double"), F.col("total_customers").cast("double")), F.lit(0.0)),
    )


def calibrate_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test scores of each model as the churn rates they stand for, so that confidence and tiers can be trusted."""
    return combine.calibrate(holdout_scores(spark, source_dir))


def stacked_ensemble(spark: SparkSession, source_dir: str) -> DataFrame:
    """One churn probability for each test customer, learned from those of all models."""
    return combine.stack(holdout_scores(spark, source_dir))
