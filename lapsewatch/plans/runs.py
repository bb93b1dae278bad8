"""Jobs over training run records."""

from __future__ import annotations

from lapsewatch.sources import runs
from lapsewatch.sources.tables import read_table

_INFO_CTE = """
WITH j AS (SELECT run_id, written_at, CAST(body AS JSON) AS b FROM model_runs),
info AS (
  SELECT run_id, written_at,
         coalesce(b->>'$.model_name', 'Unknown') AS model_name,
         coalesce(b->>'$.model_type', 'Unknown') AS model_type,
         coalesce(b->>'$.training_date', 'Unknown') AS training_date,
         CAST(coalesce(json_array_length(b, '$.features'), json_array_length(b, '$.features_used'), 0) AS INTEGER) AS n_features,
         CAST(coalesce(b->>'$.test_performance.accuracy', b->>'$.performance.test_accuracy') AS DOUBLE) AS accuracy,
         CAST(coalesce(b->>'$.test_performance.precision', b->>'$.performance.test_precision') AS DOUBLE) AS precision,
         CAST(coalesce(b->>'$.test_performance.recall', b->>'$.performance.test_recall') AS DOUBLE) AS recall,
         CAST(coalesce(b->>'$.test_performance.f1', b->>'$.performance.test_f1') AS DOUBLE) AS f1,
         CAST(coalesce(b->>'$.test_performance.roc_auc', b->>'$.performance.test_roc_auc') AS DOUBLE) AS roc_auc,
         CAST(b->>'$.dataset_info.n_customers' AS BIGINT) AS n_customers,
         CAST(b->>'$.dataset_info.churn_rate' AS DOUBLE) AS churn_rate
  FROM j
)
"""

MODEL_INFO_SQL = _INFO_CTE + "SELECT * FROM info"
LATEST_RUN_PER_MODEL_SQL = _INFO_CTE + """
SELECT model_name, arg_max(run_id, (written_at, run_id)) AS run_id, max(written_at) AS written_at,
       arg_max(f1, (written_at, run_id)) AS f1, count(*) AS n_runs
FROM info GROUP BY model_name
"""


def model_info(spark, source_dir):
    return runs.model_info(read_table(spark, source_dir, "model_runs"))


def latest_run_per_model(spark, source_dir):
    return runs.latest_run_per_model(model_info(spark, source_dir))
