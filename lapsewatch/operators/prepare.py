"""Model input preparation, fitted on training customers only.

The fitted preparation is a ``PipelineModel`` of stock stages, so it saves
and loads with the classifier and applies the same statistics at scoring
time:

1. ``SQLTransformer`` with frozen training means and population standard
   deviations (a zero deviation becomes 1). MLlib's ``StandardScaler`` uses
   the sample deviation, hence the frozen SQL.
2. ``Imputer`` (mean) over the scaled values: imputation follows scaling,
   so a gap is filled with about 0 and never shrinks the deviation.
3. ``StringIndexerModel`` over the training countries sorted by code point,
   keeping unseen values in an extra index, and ``OneHotEncoder`` dropping
   that extra slot, so an unseen country encodes as all zeros.
4. ``VectorAssembler``: eleven numbers, then the country slots.

Only statistics (eleven means and deviations, the country vocabulary)
reach the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.schema import NUMERIC_FEATURES

SCALED_SUFFIX = "__scaled"
IMPUTED_SUFFIX = "__imputed"
COUNTRY_INDEX = "country__index"
COUNTRY_VECTOR = "country__onehot"
FEATURES_VECTOR = "features"


def scaled_name(c: str) -> str:
    return c + SCALED_SUFFIX


def imputed_name(c: str) -> str:
    return c + IMPUTED_SUFFIX


def fit_scaling(train: DataFrame, numeric: list[str] = NUMERIC_FEATURES) -> SQLTransformer:
    """Frozen ``(x - mean) / sd`` over non-null training values (population sd; 0 -> 1)."""
    stats = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(numeric)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(numeric)],
    ).first()
    parts = []
    for i, c in enumerate(numeric):
        m = stats[f"m{i}"]
        s = stats[f"s{i}"]
        m = 0.0 if m is None else float(m)
        s = 1.0 if (s is None or s == 0.0) else float(s)
        parts.append(f"(CAST(`{c}` AS DOUBLE) - ({m!r})) / ({s!r}) AS `{scaled_name(c)}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def country_vocabulary(train: DataFrame, col: str = "country") -> list[str]:
    """Distinct training values in code-point order (Spark's binary string order)."""
    rows = train.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).collect()
    return [r[0] for r in rows]


def fit_imputer(scaled_train: DataFrame, numeric: list[str] = NUMERIC_FEATURES):
    """Mean imputer over the scaled columns, fitted on scaled training rows."""
    return Imputer(strategy="mean", inputCols=[scaled_name(c) for c in numeric], outputCols=[imputed_name(c) for c in numeric]).fit(
        scaled_train
    )


def country_indexer(vocab: list[str], col: str = "country") -> StringIndexerModel:
    """Index of each country in ``vocab``; unseen and null values get ``len(vocab)``."""
    return StringIndexerModel.from_labels(vocab, inputCol=col, outputCol=COUNTRY_INDEX, handleInvalid="keep")


def fit_preparation(
    train: DataFrame, numeric: list[str] = NUMERIC_FEATURES, categorical: str = "country", impute: bool = True
) -> PipelineModel:
    """Fit the preparation on training rows; returns a ``PipelineModel``."""
    scaler = fit_scaling(train, numeric)
    scaled_train = scaler.transform(train)
    stages = [scaler]
    numeric_out = [scaled_name(c) for c in numeric]
    if impute:
        stages.append(fit_imputer(scaled_train, numeric))
        numeric_out = [imputed_name(c) for c in numeric]
    vocab = country_vocabulary(train, categorical)
    indexer = country_indexer(vocab, categorical)
    stages.append(indexer)
    encoder = OneHotEncoder(inputCols=[COUNTRY_INDEX], outputCols=[COUNTRY_VECTOR], dropLast=True, handleInvalid="error")
    indexed_train = indexer.transform(scaled_train)
    stages.append(encoder.fit(indexed_train))
    stages.append(
        VectorAssembler(inputCols=numeric_out + [COUNTRY_VECTOR], outputCol=FEATURES_VECTOR, handleInvalid="keep")
    )
    return PipelineModel(stages=stages)


def preparation_vocabulary(prep: PipelineModel) -> list[str]:
    for stage in prep.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
    raise ValueError("preparation has no country indexer")


def slot_names(prep: PipelineModel, numeric: list[str] = NUMERIC_FEATURES) -> list[str]:
    """Name of every design-matrix slot: the numeric inputs, then ``country_<value>``."""
    return list(numeric) + [f"country_{v}" for v in preparation_vocabulary(prep)]


def design_matrix_long(prepared: DataFrame, n_numeric: int, keys: list[str]) -> DataFrame:
    """Long form of the design matrix: every numeric slot, plus non-zero country slots."""
    from pyspark.ml.functions import vector_to_array

    exploded = prepared.select(*keys, F.posexplode(vector_to_array(F.col(FEATURES_VECTOR))).alias("slot", "value"))
    return exploded.where((F.col("slot") < n_numeric) | (F.col("value") != 0.0)).withColumn("slot", F.col("slot").cast("int"))

