"""Jobs that roll clean invoice lines up to one row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import cleaning, features
from lapsewatch.plans.lines import TYPED_LINES_CTE, clean_lines
from lapsewatch.schema import FEATURE_TABLE_COLUMNS
from lapsewatch.session import scratch_path, table_path
from lapsewatch.sources.tables import read_invoice_lines

# Reference date used by the as-of recomputation and the leak-free labels.
AS_OF = "2022-09-01 00:00:00"
CUTOFF = "2022-09-01 00:00:00"

# The customer feature table as DuckDB SQL (modes by count, ties to the
# smallest value; gaps by a plain per-customer window over lines; spend in
# whole micro-pounds, as the Spark job sums it).
CUSTOMER_FEATURES_CTE = TYPED_LINES_CTE + """,
a AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS analysis_ts, max(invoice_ts) AS latest_ts,
             count(*) AS n_clean_lines FROM clean),
base AS (
  SELECT customer_id, count(*) AS n_lines, count(DISTINCT invoice) AS frequency,
         CAST(sum(CAST(round(total_price * 1000000) AS BIGINT)) AS DOUBLE) / 1000000 AS monetary,
         sum(quantity) AS total_quantity, count(DISTINCT stock_code) AS product_variety,
         CAST(sum(CAST(round(total_price * 1000000) AS BIGINT)) AS DOUBLE) / 1000000 / count(total_price) AS avg_basket_size,
         avg(quantity) AS avg_quantity_per_order, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
         coalesce(max(CASE WHEN quantity < 0 THEN 1 ELSE 0 END), 0) AS has_return_history
  FROM clean GROUP BY customer_id
),
country_mode AS (
  SELECT customer_id, v FROM (
    SELECT customer_id, country AS v,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) AS rn
    FROM clean WHERE country IS NOT NULL GROUP BY customer_id, country) WHERE rn = 1
),
day_mode AS (
  SELECT customer_id, v FROM (
    SELECT customer_id, isodow(invoice_ts) - 1 AS v,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, isodow(invoice_ts) - 1) AS rn
    FROM clean WHERE invoice_ts IS NOT NULL GROUP BY customer_id, isodow(invoice_ts) - 1) WHERE rn = 1
),
hour_mode AS (
  SELECT customer_id, v FROM (
    SELECT customer_id, hour(invoice_ts) AS v,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, hour(invoice_ts)) AS rn
    FROM clean WHERE invoice_ts IS NOT NULL GROUP BY customer_id, hour(invoice_ts)) WHERE rn = 1
),
gaps AS (
  SELECT customer_id, invoice_ts,
         CAST(floor((epoch_us(invoice_ts) - epoch_us(lag(invoice_ts) OVER (
           PARTITION BY customer_id ORDER BY invoice_ts NULLS LAST))) / 86400000000) AS BIGINT) AS gap_days
  FROM clean
),
gap_stats AS (
  SELECT customer_id, stddev_samp(gap_days) AS sd, avg(gap_days) AS mean_gap FROM gaps GROUP BY customer_id
),
features AS (
  SELECT b.customer_id,
         CAST(floor((epoch_us(a.analysis_ts) - epoch_us(b.last_ts)) / 86400000000) AS BIGINT) AS recency,
         b.frequency, b.monetary, b.total_quantity, b.product_variety,
         coalesce(cm.v, 'Unknown') AS country, b.avg_basket_size, b.avg_quantity_per_order,
         CASE WHEN b.n_lines = 1 THEN 0.0 ELSE g.sd END AS purchase_regularity,
         CAST(floor((epoch_us(a.analysis_ts) - epoch_us(b.first_ts)) / 86400000000) AS BIGINT) AS customer_tenure,
         CAST(coalesce(dm.v, -1) AS BIGINT) AS favorite_day,
         CAST(coalesce(hm.v, -1) AS BIGINT) AS favorite_hour,
         CASE WHEN floor((epoch_us(a.analysis_ts) - epoch_us(b.last_ts)) / 86400000000) > 90
              THEN 1 ELSE 0 END AS churn,
         b.has_return_history,
         CASE WHEN b.n_lines = 1 THEN 0.0 ELSE g.mean_gap END AS avg_days_between_orders
  FROM base b CROSS JOIN a
  LEFT JOIN country_mode cm USING (customer_id)
  LEFT JOIN day_mode dm USING (customer_id)
  LEFT JOIN hour_mode hm USING (customer_id)
  LEFT JOIN gap_stats g USING (customer_id)
)
"""

CUSTOMER_FEATURES_SQL = CUSTOMER_FEATURES_CTE + "SELECT * FROM features"
ANALYSIS_DATE_SQL = CUSTOMER_FEATURES_CTE + "SELECT analysis_ts, latest_ts, n_clean_lines FROM a"
CUSTOMER_RECENCY_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, recency FROM features"
CUSTOMER_FREQUENCY_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, frequency FROM features"
CUSTOMER_MONETARY_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, monetary FROM features"
CUSTOMER_TOTAL_QUANTITY_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, total_quantity FROM features"
CUSTOMER_PRODUCT_VARIETY_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, product_variety FROM features"
MODAL_COUNTRY_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, country FROM features"
AVG_BASKET_SIZE_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, avg_basket_size FROM features"
AVG_QUANTITY_PER_LINE_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, avg_quantity_per_order FROM features"
CUSTOMER_TENURE_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, customer_tenure FROM features"
FAVORITE_DAY_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, favorite_day FROM features"
FAVORITE_HOUR_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, favorite_hour FROM features"
CHURN_LABELS_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, recency, churn FROM features"
PURCHASE_REGULARITY_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, purchase_regularity FROM features"
AVG_DAYS_BETWEEN_ORDERS_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, avg_days_between_orders FROM features"
PURCHASE_GAPS_SQL = CUSTOMER_FEATURES_CTE + "SELECT customer_id, invoice_ts, gap_days FROM gaps"

RETURN_HISTORY_SQL = TYPED_LINES_CTE + """
SELECT customer_id, coalesce(max(CASE WHEN quantity < 0 THEN 1 ELSE 0 END), 0) AS has_return_history
FROM typed WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_FEATURES_AS_OF_SQL = TYPED_LINES_CTE + """
SELECT customer_id,
       CAST(floor((epoch_us(TIMESTAMP '2022-09-01 00:00:00') - epoch_us(max(invoice_ts))) / 86400000000) AS BIGINT) AS recency,
       CAST(floor((epoch_us(TIMESTAMP '2022-09-01 00:00:00') - epoch_us(min(invoice_ts))) / 86400000000) AS BIGINT) AS customer_tenure,
       CASE WHEN floor((epoch_us(TIMESTAMP '2022-09-01 00:00:00') - epoch_us(max(invoice_ts))) / 86400000000) > 90
            THEN 1 ELSE 0 END AS churn
FROM clean GROUP BY customer_id
"""

CUTOFF_CHURN_LABELS_SQL = TYPED_LINES_CTE + """
SELECT customer_id,
       CAST(floor((epoch_us(TIMESTAMP '2022-09-01 00:00:00')
                   - epoch_us(max(invoice_ts) FILTER (WHERE invoice_ts < TIMESTAMP '2022-09-01 00:00:00'))) / 86400000000) AS BIGINT) AS recency,
       count(DISTINCT invoice) FILTER (WHERE invoice_ts < TIMESTAMP '2022-09-01 00:00:00') AS frequency,
       CAST(sum(CAST(round(total_price * 1000000) AS BIGINT)) FILTER (WHERE invoice_ts < TIMESTAMP '2022-09-01 00:00:00') AS DOUBLE)
         / 1000000 AS monetary,
       CASE WHEN count(*) FILTER (WHERE invoice_ts >= TIMESTAMP '2022-09-01 00:00:00'
                                    AND invoice_ts < TIMESTAMP '2022-09-01 00:00:00' + INTERVAL 90 DAY) > 0
            THEN 0 ELSE 1 END AS churn
FROM clean WHERE invoice_ts IS NOT NULL
GROUP BY customer_id
HAVING count(*) FILTER (WHERE invoice_ts < TIMESTAMP '2022-09-01 00:00:00') > 0
"""


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer feature table computed lazily from the raw lines."""
    return features.customer_features(clean_lines(spark, source_dir))


def settled_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table of the lines as they are now, for jobs that read it several times.

    The lines are read once, into per-customer aggregates; the dated columns
    are attached to those.
    """
    path = scratch_path(spark, source_dir, "customer_aggregates")
    features.per_customer(clean_lines(spark, source_dir), features.UNDATED_COLUMNS).write.parquet(path)
    return features.with_dated_columns(spark.read.parquet(path))


def write_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer feature table, replacing any earlier one, and read it back."""
    path = table_path(spark, source_dir, "customer_features")
    settled_feature_table(spark, source_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_feature_table(spark, source_dir).select(*FEATURE_TABLE_COLUMNS)


def _one(spark: SparkSession, source_dir: str, *names: str) -> DataFrame:
    return features.per_customer(clean_lines(spark, source_dir), names)


def analysis_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.analysis_date(clean_lines(spark, source_dir))


def customer_recency(spark, source_dir):
    return _one(spark, source_dir, "recency")


def customer_frequency(spark, source_dir):
    return _one(spark, source_dir, "frequency")


def customer_monetary(spark, source_dir):
    return _one(spark, source_dir, "monetary")


def customer_total_quantity(spark, source_dir):
    return _one(spark, source_dir, "total_quantity")


def customer_product_variety(spark, source_dir):
    return _one(spark, source_dir, "product_variety")


def modal_country(spark, source_dir):
    return _one(spark, source_dir, "country")


def avg_basket_size(spark, source_dir):
    return _one(spark, source_dir, "avg_basket_size")


def avg_quantity_per_line(spark, source_dir):
    return _one(spark, source_dir, "avg_quantity_per_order")


def customer_tenure(spark, source_dir):
    return _one(spark, source_dir, "customer_tenure")


def favorite_day(spark, source_dir):
    return _one(spark, source_dir, "favorite_day")


def favorite_hour(spark, source_dir):
    return _one(spark, source_dir, "favorite_hour")


def churn_labels(spark, source_dir):
    return _one(spark, source_dir, "recency", "churn")


def purchase_regularity(spark, source_dir):
    return _one(spark, source_dir, "purchase_regularity")


def avg_days_between_orders(spark, source_dir):
    return _one(spark, source_dir, "avg_days_between_orders")


def purchase_gaps(spark, source_dir):
    return features.purchase_gaps(clean_lines(spark, source_dir))


def return_history(spark, source_dir):
    raw = read_invoice_lines(spark, source_dir)
    with_customer = cleaning.drop_missing_customer(raw).select(
        cleaning.customer_id_from_float(F.col("customer_id")).alias("customer_id"), "quantity"
    )
    return features.return_history(with_customer)


def customer_features_as_of(spark, source_dir, as_of: str = AS_OF):
    return features.per_customer(clean_lines(spark, source_dir), ["recency", "customer_tenure", "churn"], as_of=as_of)


def cutoff_churn_labels(spark, source_dir, cutoff: str = CUTOFF):
    return features.cutoff_churn_labels(clean_lines(spark, source_dir), cutoff)
