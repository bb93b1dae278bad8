"""Training jobs: fit, tune, compare, select, test, save and score.

All fits read one prepared table written once per run (design vector,
label, split, fold, weights). The selected model is saved together with its
fitted preparation and ordered feature list, and a run record is appended
to the run table; scoring jobs load that model once.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import boosting, evaluate, prepare, sampling, store, training
from lapsewatch.plans.customers import CUTOFF, settled_feature_table, write_feature_table
from lapsewatch.plans.exploration import customer_facts, dataset_info
from lapsewatch.plans.history import customers_at
from lapsewatch.schema import LABEL, MODEL_FEATURES, MODEL_ORDER
from lapsewatch.session import scratch_path, shared_dir, table_path
from lapsewatch.sources.tables import table_location

PREPARED_COLUMNS = ["customer_id", "split", LABEL, "fold", "weight", training.UNIT_WEIGHT, training.FEATURES]


def prepared_table(
    spark: SparkSession, source_dir: str, customers: DataFrame | None = None, partitions: int | None = None
) -> tuple[DataFrame, PipelineModel]:
    """The prepared modelling table and its fitted preparation.

    Made from the lines as they are now, or from a given feature table.
    Learners sample rows by partition, so a model can change with their
    number; ``partitions`` fixes it, by default the table is read as written.
    """
    split = sampling.stratified_split(customers if customers is not None else settled_feature_table(spark, source_dir))
    # Written, as a dozen queries below read it and would each plan and rank the customers again.
    path = scratch_path(spark, source_dir, "split")
    split.write.parquet(path)
    customers = spark.read.parquet(path)
    train = customers.where(F.col("split") == "train")
    prep = prepare.fit_preparation(train)
    folds = sampling.stratified_folds(customers).select("customer_id", "fold")
    weights = sampling.balanced_weights(train).select("customer_id", "weight")
    table = (
        prep.transform(customers)
        .join(folds, "customer_id", "left")
        .join(weights, "customer_id", "left")
        .withColumn(training.UNIT_WEIGHT, F.lit(1.0))
        .select(*PREPARED_COLUMNS)
    )
    path = scratch_path(spark, source_dir, "prepared")
    (table.repartition(partitions, "customer_id") if partitions else table).write.parquet(path)
    return spark.read.parquet(path), prep


def _train_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("split") == "train")


def fit_logistic(prepared: DataFrame):
    train = _train_rows(prepared)
    return training.logistic_regression(train).fit(train)


def _digest(train: DataFrame) -> str:
    """A fingerprint of the training rows, whatever their order and the last bits of their scaling."""
    inputs = F.transform(vector_to_array(F.col(training.FEATURES)), lambda x: F.round(x, 9))
    row = F.xxhash64("customer_id", "fold", LABEL, inputs)
    found = train.select(row.alias("h")).agg(F.count("*").alias("n"), F.bit_xor("h").alias("x"), F.sum(F.col("h").cast("decimal(38,0)")).alias("s")).first()
    return hashlib.sha1(repr(tuple(found)).encode()).hexdigest()[:16]


def fit_forest(spark: SparkSession, source_dir: str, prepared: DataFrame, grid: dict = training.FOREST_GRID):
    """Forest search: the best candidate refitted on all training rows, the
    candidates, their mean ROC-AUC and the best one's index.

    The ROC-AUC of each candidate and fold is kept under a fingerprint of the
    training rows. A search that is repeated over the same rows fits nothing but
    the best model, and new lines start a new one.
    """
    train = _train_rows(prepared)
    folder = table_path(spark, source_dir, f"search/random_forest/{_digest(train)}")
    candidates = training.grid_candidates(grid)
    schema = "candidate string, fold int, auc double"
    done = {}
    if store.path_exists(spark, folder):
        done = {(r["candidate"], r["fold"]): r["auc"] for r in spark.read.schema(schema).option("recursiveFileLookup", True).json(folder).collect()}

    def keep(scores: dict) -> None:
        rows = [(repr(candidates[i]), fold, auc) for (i, fold), auc in scores.items()]
        # A folder for each search: writers that share one would remove each other's unfinished files.
        spark.createDataFrame(rows, schema).coalesce(1).write.json(f"{folder}/{uuid.uuid4().hex}")

    finished = {(i, fold): auc for i, c in enumerate(candidates) for (name, fold), auc in done.items() if name == repr(c)}
    metrics, best = training.cross_validate(candidates, train, finished, keep)
    return training.forest_estimator(candidates[best]).fit(train), candidates, metrics, best


def fit_boosted(spark: SparkSession, source_dir: str, prepared: DataFrame, grid: dict = training.BOOSTED_GRID):
    """Boosted-trees search: as ``fit_forest``, but all candidates and folds are grown together.

    The finished search is kept with its model under a fingerprint of the
    training rows and the grid, so jobs that need it again read it.
    """
    train = _train_rows(prepared)
    candidates = training.grid_candidates(grid)
    name = hashlib.sha1(repr(candidates).encode()).hexdigest()[:8]
    folder = table_path(spark, source_dir, f"search/boosted_trees/{_digest(train)}-{name}")
    if not store.path_exists(spark, f"{folder}/report/_SUCCESS"):
        shared_dir(spark)
        weight = sampling.positive_class_weight(train).first()["weight"] or 1.0
        metrics, best, model = boosting.search(train, candidates, training.FEATURES, weight)
        model.write().overwrite().save(f"{folder}/model")
        rows = [(i, metric, i == best) for i, metric in enumerate(metrics)]
        spark.createDataFrame(rows, "candidate int, auc double, is_best boolean").coalesce(1).write.mode("overwrite").parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report").orderBy("candidate").collect()
    best = next(r["candidate"] for r in report if r["is_best"])
    return GBTClassificationModel.load(f"{folder}/model"), candidates, [r["auc"] for r in report], best


def fit_mlp(prepared: DataFrame, prep: PipelineModel):
    n_inputs = len(prepare.slot_names(prep))
    return training.mlp(_train_rows(prepared), n_inputs)


def train_logistic(spark, source_dir):
    prepared, _ = prepared_table(spark, source_dir)
    return training.held_out_scores(fit_logistic(prepared), prepared)


def train_random_forest(spark, source_dir):
    prepared, _ = prepared_table(spark, source_dir)
    model, *_ = fit_forest(spark, source_dir, prepared)
    return training.held_out_scores(model, prepared)


def train_boosted_trees(spark, source_dir):
    prepared, _ = prepared_table(spark, source_dir)
    model, *_ = fit_boosted(spark, source_dir, prepared)
    return training.held_out_scores(model, prepared)


def train_mlp(spark, source_dir):
    prepared, prep = prepared_table(spark, source_dir)
    return training.held_out_scores(fit_mlp(prepared, prep), prepared)


def _grid_report(spark: SparkSession, candidates: list[dict], metrics: list[float], best: int, schema: str) -> DataFrame:
    """One row per candidate; ``schema`` names its parameters."""
    names = [field.split()[0] for field in schema.split(", ")]
    rows = [(*[c[name] for name in names], float(m), i == best) for i, (c, m) in enumerate(zip(candidates, metrics))]
    # The grid is at most a few dozen candidates: its report is built on the driver.
    return spark.createDataFrame(rows, f"{schema}, mean_auc double, is_best boolean")


def grid_search_forest(spark, source_dir, grid: dict = training.FOREST_GRID):
    prepared, _ = prepared_table(spark, source_dir)
    _, candidates, metrics, best = fit_forest(spark, source_dir, prepared, grid)
    return _grid_report(spark, candidates, metrics, best, "n_trees int, max_depth int, min_split int, class_weight string")


def grid_search_boosted(spark, source_dir, grid: dict = training.BOOSTED_GRID):
    prepared, _ = prepared_table(spark, source_dir)
    _, candidates, metrics, best = fit_boosted(spark, source_dir, prepared, grid)
    return _grid_report(spark, candidates, metrics, best, "rounds int, max_depth int, learning_rate double, subsample double")


def grid_search_boosted_weighted(spark, source_dir, grid: dict = training.WEIGHTED_BOOSTED_GRID):
    """The boosted-trees search with and without extra weight on churned customers.

    A weighted candidate counts each churned row as many times as there are
    retained rows for a churned one. Weights play no part in measuring.
    """
    prepared, _ = prepared_table(spark, source_dir)
    _, candidates, metrics, best = fit_boosted(spark, source_dir, prepared, grid)
    return _grid_report(spark, candidates, metrics, best, "rounds int, max_depth int, learning_rate double, subsample double, weighted boolean")


MODEL_TYPES = {
    "logistic_regression": "LogisticRegression",
    "random_forest": "RandomForestClassifier",
    "boosted_trees": "GBTClassifier",
    "mlp": "MultilayerPerceptronClassifier",
}


def run_training(
    spark: SparkSession,
    source_dir: str,
    forest_grid: dict = training.FOREST_GRID,
    boosted_grid: dict = training.BOOSTED_GRID,
    customers: DataFrame | None = None,
    analysis_date: str | None = None,
    folder: str = "",
) -> dict:
    """The whole training job. Returns the leaderboard DataFrame, the selected
    model name, its full pipeline and the run record.

    Starts by writing the customer feature table of the input, as the
    feature job does, unless ``customers`` gives one of a certain
    ``analysis_date``. Everything the job saves goes to ``folder`` in the
    workspace of the input.
    """
    state = store.folder_state(spark, table_location(source_dir, "invoice_lines"))
    prepared, prep = prepared_table(spark, source_dir, customers if customers is not None else write_feature_table(spark, source_dir))
    fits = {
        "logistic_regression": lambda: fit_logistic(prepared),
        "random_forest": lambda: fit_forest(spark, source_dir, prepared, forest_grid)[0],
        "boosted_trees": lambda: fit_boosted(spark, source_dir, prepared, boosted_grid)[0],
        "mlp": lambda: fit_mlp(prepared, prep),
    }
    # The four do not depend on each other, and their many short jobs leave executors idle in between.
    with ThreadPool(len(fits)) as pool:
        fitted = dict(zip(fits, pool.map(lambda fit: fit(), fits.values(), chunksize=1)))
    scored = None
    for name in MODEL_ORDER:
        s = training.held_out_scores(fitted[name], prepared).withColumn("model_name", F.lit(name))
        scored = s if scored is None else scored.unionByName(s)
    scored = scored.withColumnRenamed("churn_probability", "probability")
    path = table_path(spark, source_dir, f"{folder}training_scores")
    scored.write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)

    validation = evaluate.compare_models(scored, "validation")
    best_row = evaluate.select_best_model(validation).first()
    selected = best_row["model_name"]
    test = evaluate.holdout_report(scored, evaluate.select_best_model(validation), "test")

    board = validation.withColumn("split", F.lit("validation")).unionByName(
        test.drop("n").withColumn("split", F.lit("test"))
    )
    board = board.withColumn("selected", F.col("model_name") == F.lit(selected)).select(
        "model_name", "split", "accuracy", "precision", "recall", "f1", "roc_auc", "selected"
    )
    board_path = table_path(spark, source_dir, f"{folder}training_board")
    board.write.mode("overwrite").parquet(board_path)
    board = spark.read.parquet(board_path)

    model = training.full_model(prep, fitted[selected])
    store.save_model(spark, model, table_path(spark, source_dir, f"{folder}model"), MODEL_FEATURES)
    facts = dataset_info(spark, source_dir) if customers is None else customer_facts(customers, F.lit(analysis_date))
    record = run_record(selected, board, facts)
    store.append_run_record(record, table_path(spark, source_dir, f"{folder}runs"))
    spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("overwrite").text(table_path(spark, source_dir, f"{folder}trained_on"))
    return {"board": board, "selected": selected, "model": model, "record": record}


def run_record(selected: str, board: DataFrame, facts: DataFrame) -> DataFrame:
    """One run record: model, time, features, target, test metrics, dataset facts."""
    metrics = board.where((F.col("split") == "test") & F.col("selected")).select(
        "accuracy", "precision", "recall", "f1", "roc_auc"
    )
    now = _dt.datetime.now().isoformat(timespec="seconds")
    head = F.struct(
        F.lit(selected).alias("model_name"),
        F.lit(MODEL_TYPES.get(selected, selected)).alias("model_type"),
        F.lit(now).alias("training_date"),
        F.array(*[F.lit(c) for c in MODEL_FEATURES]).alias("features_used"),
        F.lit(LABEL).alias("target"),
    )
    return metrics.crossJoin(F.broadcast(facts)).select(
        head.alias("h"), "accuracy", "precision", "recall", "f1", "roc_auc", "n_customers", "churn_rate", "analysis_date"
    ).select("h.*", "accuracy", "precision", "recall", "f1", "roc_auc", "n_customers", "churn_rate", "analysis_date")


def train_on_present_lines(spark: SparkSession, source_dir: str) -> None:
    """Train unless the last training read the invoice lines as they are now."""
    path = table_path(spark, source_dir, "trained_on")
    state = store.folder_state(spark, table_location(source_dir, "invoice_lines"))
    if not store.path_exists(spark, path) or spark.read.text(path).first()[0] != state:
        run_training(spark, source_dir)


def latest_run_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """The record of the last training on the present lines, training first if there was none."""
    train_on_present_lines(spark, source_dir)
    return store.read_run_records(spark, table_path(spark, source_dir, "runs"))


def selected_model_confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The selected model's true against predicted churn counts on the test customers.

    Reads the scores and the choice that the training job wrote, after training
    again if lines have landed since.
    """
    train_on_present_lines(spark, source_dir)
    selected = spark.read.parquet(table_path(spark, source_dir, "training_board")).where("selected").select("model_name").distinct()
    scores = spark.read.parquet(table_path(spark, source_dir, "training_scores")).where(F.col("split") == "test")
    return evaluate.confusion_matrix(scores.join(F.broadcast(selected), "model_name"), ["model_name"])


def train_churn_model(spark, source_dir):
    return run_training(spark, source_dir)["board"]


def train_leak_free_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: str = CUTOFF,
    forest_grid: dict = training.FOREST_GRID,
    boosted_grid: dict = training.BOOSTED_GRID,
) -> DataFrame:
    """The training job on labels that the inputs cannot give away.

    Customers are taken as they stood at ``cutoff``; churn means no purchase in the
    ``CHURN_DAYS`` from then on. Model, feature table and run records are kept apart
    from those of ``train_churn_model``.
    """
    at = _dt.datetime.fromisoformat(cutoff)
    path = table_path(spark, source_dir, "leak_free/customer_features")
    customers_at(spark, source_dir, [at]).drop("as_of").write.mode("overwrite").parquet(path)
    out = run_training(spark, source_dir, forest_grid, boosted_grid, spark.read.parquet(path), at.isoformat(), "leak_free/")
    scores = spark.read.parquet(table_path(spark, source_dir, "leak_free/training_scores"))
    sizes = scores.groupBy("model_name", "split").agg(F.count("*").alias("n"))
    return out["board"].join(sizes, ["model_name", "split"]).select(
        "model_name", "split", "n", "accuracy", "precision", "recall", "f1", "roc_auc", "selected"
    )


def trained_model(spark: SparkSession, source_dir: str) -> tuple[PipelineModel, list[str]]:
    """The saved model of this data folder, training it first when none is saved."""
    path = table_path(spark, source_dir, "model")
    if not store.model_exists(spark, path):
        run_training(spark, source_dir)
    return store.load_model(spark, path)
