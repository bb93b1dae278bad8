"""Jobs that split customers and prepare model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsewatch.operators import prepare, sampling
from lapsewatch.plans.customers import CUSTOMER_FEATURES_CTE, settled_feature_table
from lapsewatch.schema import LABEL, MODEL_FEATURES, NUMERIC_FEATURES

MODEL_COLUMNS = ["customer_id", *MODEL_FEATURES, LABEL]

# The seeded split as DuckDB SQL: per-label cuts by largest remainder and
# positions by the md5 of "42:<customer_id>", exactly as the Spark job.
SPLIT_CTE = CUSTOMER_FEATURES_CTE + """,
labeled AS (SELECT customer_id, churn FROM features),
cnt AS (SELECT churn, count(*) AS n_c FROM labeled GROUP BY churn),
tot AS (SELECT sum(n_c) AS n, CAST(ceil(sum(n_c) * 0.2 - 1e-9) AS BIGINT) AS n_test FROM cnt),
t1 AS (SELECT churn, n_c, n, n_test, (n_c * n_test) // n AS base, (n_c * n_test) % n AS rem FROM cnt, tot),
t2 AS (SELECT *, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, churn) <= n_test - sum(base) OVER ()
                             THEN 1 ELSE 0 END AS t_c FROM t1),
t3 AS (SELECT *, n_c - t_c AS r_c, n - n_test AS rest, CAST(ceil((n - n_test) * 0.25 - 1e-9) AS BIGINT) AS n_val FROM t2),
t4 AS (SELECT *, (r_c * n_val) // rest AS vbase, (r_c * n_val) % rest AS vrem FROM t3),
plan AS (SELECT churn, t_c, vbase + CASE WHEN row_number() OVER (ORDER BY vrem DESC, churn) <= n_val - sum(vbase) OVER ()
                                         THEN 1 ELSE 0 END AS v_c FROM t4),
pos AS (SELECT customer_id, churn,
               row_number() OVER (PARTITION BY churn ORDER BY md5('42:' || CAST(customer_id AS VARCHAR)), customer_id) - 1 AS p
        FROM labeled),
splits AS (SELECT customer_id, churn,
                  CASE WHEN p < t_c THEN 'test' WHEN p < t_c + v_c THEN 'validation' ELSE 'train' END AS split,
                  p - t_c - v_c AS train_pos
           FROM pos JOIN plan USING (churn)),
train AS (SELECT f.* FROM features f JOIN splits s USING (customer_id) WHERE s.split = 'train')
"""

STRATIFIED_SPLIT_SQL = SPLIT_CTE + "SELECT customer_id, churn, split FROM splits"
SPLIT_SUMMARY_SQL = SPLIT_CTE + "SELECT split, count(*) AS n, avg(churn) AS churn_rate FROM splits GROUP BY split"
STRATIFIED_FOLDS_SQL = SPLIT_CTE + """,
tr AS (SELECT * FROM splits WHERE split = 'train'),
starts AS (SELECT churn, coalesce(sum(c) OVER (ORDER BY churn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS st
           FROM (SELECT churn, count(*) AS c FROM tr GROUP BY churn))
SELECT customer_id, churn, CAST((train_pos + st) % 5 AS INTEGER) AS fold FROM tr JOIN starts USING (churn)
"""
BALANCED_WEIGHTS_SQL = SPLIT_CTE + """
SELECT customer_id, churn, (SELECT count(*) FROM splits WHERE split = 'train') / (2.0 * count(*) OVER (PARTITION BY churn)) AS weight
FROM splits WHERE split = 'train'
"""
POSITIVE_CLASS_WEIGHT_SQL = SPLIT_CTE + """
SELECT count(*) FILTER (WHERE churn = 0) AS n_negative, count(*) FILTER (WHERE churn = 1) AS n_positive,
       count(*) FILTER (WHERE churn = 0) / nullif(count(*) FILTER (WHERE churn = 1), 0) AS weight
FROM splits WHERE split = 'train'
"""
SELECT_MODEL_COLUMNS_SQL = CUSTOMER_FEATURES_CTE + "SELECT " + ", ".join(MODEL_COLUMNS) + " FROM features"

ONE_HOT_COUNTRY_SQL = SPLIT_CTE + """,
vocab AS (SELECT country, CAST(row_number() OVER (ORDER BY country) - 1 AS INTEGER) AS slot
          FROM (SELECT DISTINCT country FROM train))
SELECT f.customer_id, s.split, f.country, v.slot AS country_slot, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS n_slots
FROM features f JOIN splits s USING (customer_id) LEFT JOIN vocab v USING (country)
"""

ENCODED_FEATURE_NAMES_SQL = SPLIT_CTE + """
SELECT CAST(slot AS INTEGER) AS slot, feature FROM (
  SELECT unnest(range(0, 11)) AS slot,
         unnest(['recency', 'frequency', 'monetary', 'avg_basket_size', 'product_variety', 'customer_tenure',
                 'purchase_regularity', 'favorite_day', 'favorite_hour', 'avg_days_between_orders',
                 'has_return_history']) AS feature
  UNION ALL
  SELECT 11 + row_number() OVER (ORDER BY country) - 1, 'country_' || country FROM (SELECT DISTINCT country FROM train)
)
"""

FEATURE_NAN_COUNTS_SQL = SPLIT_CTE + "SELECT * FROM (\n" + "\nUNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS slot, '{c}' AS feature, count(*) FILTER (WHERE {c} IS NULL) AS n FROM train"
    for i, c in enumerate(NUMERIC_FEATURES)
) + ") WHERE n > 0"


def _scaled_sql(c: str) -> str:
    x = f"CAST({c} AS DOUBLE)"
    m = f"(SELECT avg({x}) FROM train)"
    s = f"(SELECT CASE WHEN coalesce(stddev_pop({x}), 0) = 0 THEN 1.0 ELSE stddev_pop({x}) END FROM train)"
    return f"(CAST(f.{c} AS DOUBLE) - {m}) / {s} AS {c}"


STANDARDIZE_FEATURES_SQL = SPLIT_CTE + "SELECT f.customer_id, s.split, " + ", ".join(
    _scaled_sql(c) for c in NUMERIC_FEATURES
) + " FROM features f JOIN splits s USING (customer_id)"


def split_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written feature table with ``split`` (and the internal training position)."""
    return sampling.stratified_split(settled_feature_table(spark, source_dir))


def stratified_split(spark, source_dir):
    return split_customers(spark, source_dir).select("customer_id", LABEL, "split")


def split_summary(spark, source_dir):
    return split_customers(spark, source_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("churn_rate")
    )


def stratified_folds(spark, source_dir, k: int = 5):
    return sampling.stratified_folds(split_customers(spark, source_dir), k).select("customer_id", LABEL, "fold")


def balanced_weights(spark, source_dir):
    train = split_customers(spark, source_dir).where(F.col("split") == "train")
    return sampling.balanced_weights(train).select("customer_id", LABEL, "weight")


def positive_class_weight(spark, source_dir):
    train = split_customers(spark, source_dir).where(F.col("split") == "train")
    return sampling.positive_class_weight(train)


def select_model_columns(spark, source_dir):
    from lapsewatch.plans.customers import feature_table

    return feature_table(spark, source_dir).select(*MODEL_COLUMNS)


def standardize_features(spark, source_dir):
    customers = split_customers(spark, source_dir)
    scaled = prepare.fit_scaling(customers.where(F.col("split") == "train")).transform(customers)
    return scaled.select(
        "customer_id", "split", *[F.col(prepare.scaled_name(c)).alias(c) for c in NUMERIC_FEATURES]
    )


def mean_impute(spark, source_dir):
    customers = split_customers(spark, source_dir)
    scaler = prepare.fit_scaling(customers.where(F.col("split") == "train"))
    scaled = scaler.transform(customers)
    imputed = prepare.fit_imputer(scaled.where(F.col("split") == "train")).transform(scaled)
    items = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(prepare.imputed_name(c)).alias("value"),
            (F.col(prepare.scaled_name(c)).isNull() | F.isnan(prepare.scaled_name(c))).alias("imputed"),
        )
        for c in NUMERIC_FEATURES
    ]
    return imputed.select("customer_id", "split", F.explode(F.array(*items)).alias("c")).select(
        "customer_id", "split", "c.*"
    )


def one_hot_country(spark, source_dir):
    customers = split_customers(spark, source_dir)
    vocab = prepare.country_vocabulary(customers.where(F.col("split") == "train"))
    indexed = prepare.country_indexer(vocab).transform(customers)
    idx = F.col(prepare.COUNTRY_INDEX).cast("int")
    return indexed.select(
        "customer_id",
        "split",
        "country",
        F.when(idx < len(vocab), idx).alias("country_slot"),
        F.lit(len(vocab)).cast("int").alias("n_slots"),
    )


def preprocess_features(spark, source_dir):
    """The design matrix in long form, from the preparation that the training job
    also fits (on training customers only)."""
    customers = split_customers(spark, source_dir)
    prep = prepare.fit_preparation(customers.where(F.col("split") == "train"))
    names = prepare.slot_names(prep)
    long = prepare.design_matrix_long(prep.transform(customers), len(NUMERIC_FEATURES), ["customer_id", "split"])
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("slot") + 1)
    return long.select("customer_id", "split", "slot", name_of.alias("feature"), "value")


def encoded_feature_names(spark, source_dir):
    """Slot names: the numeric inputs, then one slot per training country."""
    customers = split_customers(spark, source_dir)
    countries = customers.where(F.col("split") == "train").where(F.col("country").isNotNull()).select("country").distinct()
    order = Window.orderBy("country")
    country_slots = countries.select(
        (F.lit(len(NUMERIC_FEATURES)) + F.row_number().over(order) - 1).cast("int").alias("slot"),
        F.concat(F.lit("country_"), F.col("country")).alias("feature"),
    )
    numeric = spark.range(1).select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature")) for i, c in enumerate(NUMERIC_FEATURES)])).alias("s")
    ).select(F.col("s.slot").cast("int").alias("slot"), F.col("s.feature").alias("feature"))
    return numeric.unionByName(country_slots)


def feature_nan_counts(spark, source_dir):
    customers = split_customers(spark, source_dir)
    train_rows = customers.where(F.col("split") == "train")
    train = prepare.fit_scaling(train_rows).transform(train_rows)
    counts = train.agg(
        *[
            F.count_if(F.col(prepare.scaled_name(c)).isNull() | F.isnan(prepare.scaled_name(c))).alias(f"n{i}")
            for i, c in enumerate(NUMERIC_FEATURES)
        ]
    )
    items = [
        F.struct(F.lit(i).cast("int").alias("slot"), F.lit(c).alias("feature"), F.col(f"n{i}").cast("long").alias("n"))
        for i, c in enumerate(NUMERIC_FEATURES)
    ]
    return counts.select(F.explode(F.array(*items)).alias("c")).select("c.*").where(F.col("n") > 0)
