"""Column names, model inputs and scoring bounds shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw invoice lines as stored in the landing table.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
RAW_LINE_COLUMNS = [f.name for f in RAW_LINE_SCHEMA.fields]

# Typed invoice lines written by the load job.
TYPED_LINE_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
    "loaded_at",
]

# The customer feature table, in column order.
FEATURE_TABLE_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "total_quantity",
    "product_variety",
    "country",
    "avg_basket_size",
    "avg_quantity_per_order",
    "purchase_regularity",
    "customer_tenure",
    "favorite_day",
    "favorite_hour",
    "churn",
    "has_return_history",
    "avg_days_between_orders",
]

# The twelve model inputs in training order: eleven numbers, then country.
NUMERIC_FEATURES = [
    "recency",
    "frequency",
    "monetary",
    "avg_basket_size",
    "product_variety",
    "customer_tenure",
    "purchase_regularity",
    "favorite_day",
    "favorite_hour",
    "avg_days_between_orders",
    "has_return_history",
]
CATEGORICAL_FEATURES = ["country"]
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
INTEGER_FEATURES = ["product_variety", "favorite_day", "favorite_hour", "has_return_history"]
FLOAT_FEATURES = [c for c in NUMERIC_FEATURES if c not in INTEGER_FEATURES]
LABEL = "churn"

# The six features explored with histograms, densities and correlations.
EXPLORED_FEATURES = [
    "recency",
    "frequency",
    "monetary",
    "avg_basket_size",
    "product_variety",
    "customer_tenure",
]

# Inclusive bounds a customer record must meet to be scored:
# field -> (minimum, maximum); country is bounded by its length in characters.
SCORING_BOUNDS = {
    "recency": (0, 365),
    "frequency": (1, 1000),
    "monetary": (0, 100000),
    "avg_basket_size": (0, 10000),
    "product_variety": (1, 1000),
    "customer_tenure": (0, 3650),
    "purchase_regularity": (0, 100),
    "favorite_day": (-1, 6),
    "favorite_hour": (-1, 23),
    "avg_days_between_orders": (0, 365),
    "has_return_history": (0, 1),
    "country": (2, 50),
}

# Model names in the order that breaks ties between equally good models.
MODEL_ORDER = ["logistic_regression", "random_forest", "boosted_trees", "mlp"]

# Risk tiers: lower probability bounds and the action suggested for each tier.
HIGH_RISK = 0.7
MEDIUM_RISK = 0.4
RECOMMENDATIONS = {
    "high": "Immediate retention action required",
    "medium": "Proactive engagement recommended",
    "low": "Monitor for changes in behavior",
}

CHURN_DAYS = 90
SEED = 42
