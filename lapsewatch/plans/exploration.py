"""Jobs that explore the customer feature table.

They read the feature table written for this input (writing it first when
there is none), the way a team explores the output of the feature job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import explore, features
from lapsewatch.plans.customers import CUSTOMER_FEATURES_CTE, feature_table, settled_feature_table
from lapsewatch.plans.lines import clean_lines
from lapsewatch.schema import EXPLORED_FEATURES, FEATURE_TABLE_COLUMNS

CORRELATED = EXPLORED_FEATURES + ["churn"]
NUMERIC_TABLE_COLUMNS = [c for c in FEATURE_TABLE_COLUMNS if c not in ("country", "churn")]


def _long_sql(cols: list[str], with_churn: bool = False) -> str:
    extra = ", churn" if with_churn else ""
    parts = [
        f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value{extra} FROM features WHERE {c} IS NOT NULL"
        for c in cols
    ]
    return "\nUNION ALL ".join(parts)


def _pearson_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN regr_sxx(CAST({a} AS DOUBLE), CAST({a} AS DOUBLE)) > 0 THEN 1.0 END"
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    return f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"


CHURN_RATE_SQL = CUSTOMER_FEATURES_CTE + """
SELECT count(*) AS n_customers, count(*) FILTER (WHERE churn = 1) AS n_churned, avg(churn) AS churn_rate FROM features
"""

FEATURE_CARDINALITY_SQL = CUSTOMER_FEATURES_CTE + "\nSELECT feature, n_distinct, n_distinct >= 2 AS plotted FROM (\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, count(DISTINCT CAST({c} AS DOUBLE)) AS n_distinct FROM features" for c in EXPLORED_FEATURES
) + ")"

_HISTOGRAM_CTE = CUSTOMER_FEATURES_CTE + ", long AS (" + _long_sql(EXPLORED_FEATURES) + """),
st AS (SELECT feature, min(value) AS lo, max(value) AS hi, count(*) AS n, stddev_samp(value) AS sd
       FROM long GROUP BY feature HAVING min(value) < max(value))
"""

FEATURE_HISTOGRAMS_SQL = _HISTOGRAM_CTE + """,
grid AS (SELECT feature, lo, hi, CAST(unnest(range(1, 31)) AS INTEGER) AS bin FROM st),
cnt AS (SELECT l.feature, CAST(least(floor((l.value - st.lo) * 30.0 / (st.hi - st.lo)) + 1, 30) AS INTEGER) AS bin,
               count(*) AS n
        FROM long l JOIN st USING (feature) GROUP BY 1, 2)
SELECT g.feature, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30.0) AS bin_lo,
       g.lo + g.bin * ((g.hi - g.lo) / 30.0) AS bin_hi, coalesce(cnt.n, 0) AS n
FROM grid g LEFT JOIN cnt USING (feature, bin)
"""

FEATURE_DENSITY_SQL = _HISTOGRAM_CTE + """,
pts AS (SELECT feature, lo, hi, n, sd * pow(n, -0.2) AS h, CAST(unnest(range(0, 200)) AS INTEGER) AS point FROM st),
grid AS (SELECT *, lo + point * ((hi - lo) / 199.0) AS x FROM pts)
SELECT g.feature, g.point, g.x,
       sum(exp(-0.5 * ((g.x - l.value) / g.h) * ((g.x - l.value) / g.h))) / (g.n * g.h * sqrt(2 * pi()))
         * g.n * (g.hi - g.lo) / 30.0 AS y
FROM grid g JOIN long l USING (feature)
GROUP BY g.feature, g.point, g.x, g.n, g.h, g.hi, g.lo
"""

CORRELATION_MATRIX_SQL = CUSTOMER_FEATURES_CTE + "\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_pearson_sql(a, b)} AS r FROM features"
    for a in CORRELATED
    for b in CORRELATED
)

RFM_BY_CHURN_SQL = CUSTOMER_FEATURES_CTE + ", long AS (" + _long_sql(["recency", "frequency", "monetary"], True) + """),
used AS (SELECT * FROM long WHERE feature <> 'monetary' OR value < 10000),
st AS (SELECT feature,
              CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
              CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
       FROM used GROUP BY feature),
grid AS (SELECT feature, lo, hi, CAST(unnest([0, 1]) AS BIGINT) AS churn FROM st),
grid2 AS (SELECT *, CAST(unnest(range(1, 31)) AS INTEGER) AS bin FROM grid),
cnt AS (SELECT u.feature, u.churn,
               CAST(least(floor((u.value - st.lo) * 30.0 / (st.hi - st.lo)) + 1, 30) AS INTEGER) AS bin, count(*) AS n
        FROM used u JOIN st USING (feature) GROUP BY 1, 2, 3)
SELECT g.feature, g.churn, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30.0) AS bin_lo,
       g.lo + g.bin * ((g.hi - g.lo) / 30.0) AS bin_hi, coalesce(cnt.n, 0) AS n
FROM grid2 g LEFT JOIN cnt USING (feature, churn, bin)
"""

CHURN_BY_COUNTRY_SQL = CUSTOMER_FEATURES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_customers DESC, country) AS INTEGER) AS rank, country, n_customers, churn_rate
FROM (SELECT country, count(*) AS n_customers, avg(churn) AS churn_rate FROM features GROUP BY country)
ORDER BY rank LIMIT 10
"""

CHURN_CORRELATIONS_SQL = CUSTOMER_FEATURES_CTE + "\nSELECT feature, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS rank FROM (\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, {_pearson_sql(c, 'churn')} AS r FROM features" for c in NUMERIC_TABLE_COLUMNS
) + ")"

DATASET_INFO_SQL = CUSTOMER_FEATURES_CTE + """
SELECT (SELECT count(*) FROM features) AS n_customers, (SELECT avg(churn) FROM features) AS churn_rate,
       strftime(analysis_ts, '%Y-%m-%dT%H:%M:%S') AS analysis_date FROM a
"""


def churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.churn_rate(feature_table(spark, source_dir))


def feature_cardinality(spark, source_dir):
    return explore.feature_cardinality(feature_table(spark, source_dir))


def feature_histograms(spark, source_dir):
    return explore.feature_histograms(settled_feature_table(spark, source_dir))


def feature_density(spark, source_dir):
    return explore.feature_density(settled_feature_table(spark, source_dir))


def correlation_matrix(spark, source_dir):
    return explore.correlation_matrix(feature_table(spark, source_dir), CORRELATED)


def rfm_by_churn(spark, source_dir):
    return explore.rfm_by_churn(settled_feature_table(spark, source_dir))


def churn_by_country(spark, source_dir):
    return explore.churn_by_country(feature_table(spark, source_dir))


def churn_correlations(spark, source_dir):
    return explore.churn_correlations(feature_table(spark, source_dir), NUMERIC_TABLE_COLUMNS)


def customer_facts(customers: DataFrame, analysis_date: Column) -> DataFrame:
    """One row: number of customers, churn rate and the given date."""
    return customers.agg(F.count(F.lit(1)).alias("n_customers"), F.avg("churn").alias("churn_rate")).withColumn("analysis_date", analysis_date)


def dataset_info(spark, source_dir):
    """Customers, churn rate and analysis date recorded with a trained model."""
    undated = features.per_customer(clean_lines(spark, source_dir), ["recency", "churn", "first_ts", "last_ts"])
    when = F.date_format(F.max("last_ts") + F.expr("INTERVAL 1 DAY"), "yyyy-MM-dd'T'HH:mm:ss")
    return undated.agg(F.count(F.lit(1)).alias("n_customers"), F.avg("churn").alias("churn_rate"), when.alias("analysis_date"))
