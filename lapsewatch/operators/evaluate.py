"""Classification metrics over scored tables.

A scored table has a true ``churn`` label and a class-1 ``probability``
(null where scoring failed; such rows are left out). The prediction is 1
when the probability is strictly above 0.5. Every metric is a grouped
aggregate, so it is computed per model and split in one pass with
map-side combining; nothing is collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.schema import MODEL_ORDER

THRESHOLD = 0.5
# Bins that split the exact ROC computation into tasks.
EXACT_BINS = 1000
# Thresholds of the approximate ROC area.
APPROX_THRESHOLDS = 1000
# Thresholds are looked up by run first, so a score is compared with about 60 of a thousand.
RUN = 32


def predicted_class(prob: Column, threshold: float = THRESHOLD) -> Column:
    return F.when(prob.isNull(), F.lit(None).cast("long")).when(prob > threshold, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))


def scored_rows(scores: DataFrame, prob_col: str = "probability") -> DataFrame:
    """Rows with a probability, plus ``prediction``."""
    return scores.where(F.col(prob_col).isNotNull()).withColumn("prediction", predicted_class(F.col(prob_col)))


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; a zero denominator gives 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(scores: DataFrame, by: list[str], prob_col: str = "probability") -> DataFrame:
    """Four rows per group: counts of (churn, prediction), empty cells as 0."""
    s = scored_rows(scores, prob_col)
    y, p = F.col("churn"), F.col("prediction")
    counts = s.groupBy(*by).agg(
        *[F.count_if((y == a) & (p == b)).alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)]
    )
    cells = F.array(
        *[
            F.struct(F.lit(a).cast("long").alias("churn"), F.lit(b).cast("long").alias("prediction"), F.col(f"c{a}{b}").cast("long").alias("n"))
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    return counts.select(*by, F.explode(cells).alias("cell")).select(*by, "cell.*")


def _metric_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    n = tp + fp + fn + tn
    return [
        _ratio(tp + tn, n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def classification_metrics(scores: DataFrame, by: list[str], prob_col: str = "probability") -> DataFrame:
    """``n``, accuracy, and precision, recall and F1 of class 1 per group."""
    s = scored_rows(scores, prob_col)
    y, p = F.col("churn"), F.col("prediction")
    counts = s.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn"))
    return counts.select(*by, (tp + fp + fn + tn).alias("n"), *_metric_columns(tp, fp, fn, tn))


def _auc_from_score_counts(per_score: DataFrame, by: list[str], neg_below: Column) -> DataFrame:
    """AUC from per-score counts (pos, neg) and the negatives strictly below."""
    twice_pairs = F.col("pos").cast("decimal(38,0)") * (2 * neg_below + F.col("neg")).cast("decimal(38,0)")
    agg = per_score.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
        F.sum(twice_pairs).alias("_twice"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_twice").cast("double") / (F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return agg.select(*by, "n_pos", "n_neg", auc.alias("roc_auc"))


def _quantiles(scores: DataFrame, by: list[str], labels: tuple[Column, ...], steps: int) -> DataFrame:
    """Per group: ``steps`` quantiles of ``p`` among the rows of each label, from sketches of
    bounded size, as sorted runs of ``RUN`` thresholds and the first of each run."""
    points = [i / steps for i in range(steps)]
    cuts = [F.coalesce(F.percentile_approx(F.when(label, F.col("p")), points, 10_000), F.array().cast("array<double>")) for label in labels]
    cuts = scores.groupBy(*by).agg(F.array_sort(F.array_distinct(F.concat(*cuts))).alias("cuts"))
    runs = F.transform(F.sequence(F.lit(0), F.ceil(F.size("cuts") / RUN).cast("int")), lambda i: F.slice("cuts", i * RUN + 1, RUN))
    return cuts.select(*by, runs.alias("runs")).withColumn("firsts", F.transform(F.filter("runs", lambda r: F.size(r) > 0), lambda r: r[0]))


def _binned(scores: DataFrame, by: list[str], cuts: DataFrame) -> DataFrame:
    """Adds ``bin``, the number of thresholds below ``p``: found by run, then within the run."""
    run = F.size(F.filter("firsts", lambda t: t < F.col("p")))
    within = F.size(F.filter(F.get("runs", F.greatest(run - 1, F.lit(0))), lambda t: t < F.col("p")))
    joined = scores.join(F.broadcast(cuts), by)
    return joined.withColumn("bin", F.greatest(run - 1, F.lit(0)) * RUN + within).drop("runs", "firsts")


def _label_counts() -> list[Column]:
    return [F.count_if(F.col("churn") == 1).alias("pos"), F.count_if(F.col("churn") != 1).alias("neg")]


def roc_auc(scores: DataFrame, by: list[str], prob_col: str = "probability") -> DataFrame:
    """Exact ROC area per group: share of (churned, retained) pairs ordered
    correctly by probability, ties counting one half; null with one label.

    Scores are first collapsed to distinct values with label counts (map-side
    combined). The prefix counts of negatives are split in two: across bins
    between quantiles of the distinct values (a small table per group) and within
    a bin (a window per group and bin), so no task has to sort a whole group,
    however closely the scores lie together.
    """
    s = scores.where(F.col(prob_col).isNotNull()).select(*by, F.col(prob_col).cast("double").alias("p"), "churn")
    per_score = s.groupBy(*by, "p").agg(*_label_counts())
    per_score = _binned(per_score, by, _quantiles(per_score, by, (F.lit(True),), EXACT_BINS))
    per_bin = per_score.groupBy(*by, "bin").agg(F.sum("neg").alias("bin_neg"))
    earlier = Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("neg_before_bin", F.coalesce(F.sum("bin_neg").over(earlier), F.lit(0)))
    within = Window.partitionBy(*by, "bin").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("neg_before_in_bin", F.coalesce(F.sum("neg").over(within), F.lit(0)))
    joined = per_score.join(per_bin.drop("bin_neg"), [*by, "bin"])
    return _auc_from_score_counts(joined, by, F.col("neg_before_bin") + F.col("neg_before_in_bin"))


def area(scores: np.ndarray, churn: np.ndarray) -> float:
    """The ROC area of ``roc_auc`` for customers that one task holds; NaN with one label."""
    values, place = np.unique(scores, return_inverse=True)
    pos = np.bincount(place[churn == 1], minlength=len(values))
    neg = np.bincount(place[churn != 1], minlength=len(values))
    pairs = 2.0 * pos.sum() * neg.sum()
    return float((pos * (2 * (neg.cumsum() - neg) + neg)).sum() / pairs) if pairs else float("nan")


def roc_auc_binned(scores: DataFrame, by: list[str], prob_col: str = "probability", thresholds: int = APPROX_THRESHOLDS) -> DataFrame:
    """Approximate ROC area from at most ``thresholds`` score thresholds.

    One aggregate to at most one row per threshold and group, with no sort of the
    scores: pairs in different bins are ordered by the bins, pairs in the same bin
    count one half. Half of the thresholds are quantiles of the churned rows'
    scores and half of the retained rows', so a bin holds few of either, save those
    that tie, and the error stays below 0.005 however the scores are spread. Only
    groups with both labels are returned.
    """
    s = scores.where(F.col(prob_col).isNotNull()).select(*by, F.col(prob_col).cast("double").alias("p"), "churn")
    cuts = _quantiles(s, by, (F.col("churn") == 1, F.col("churn") != 1), thresholds // 2)
    per_bin = _binned(s, by, cuts).groupBy(*by, "bin").agg(*_label_counts())
    earlier = Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_neg_below", F.coalesce(F.sum("neg").over(earlier), F.lit(0)))
    out = _auc_from_score_counts(per_bin, by, F.col("_neg_below"))
    return out.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))


def model_rank(model: Column) -> Column:
    """Tie-break order of model names: the known four first, then by name."""
    known = F.array(*[F.lit(m) for m in MODEL_ORDER])
    pos = F.array_position(known, model)
    return F.when(pos > 0, pos).otherwise(F.lit(len(MODEL_ORDER) + 1))


def compare_models(scores: DataFrame, split: str = "validation", prob_col: str = "probability") -> DataFrame:
    """The five metrics per model on one split."""
    s = scores.where(F.col("split") == split)
    metrics = classification_metrics(s, ["model_name"], prob_col).drop("n")
    auc = roc_auc(s, ["model_name"], prob_col).select("model_name", "roc_auc")
    return metrics.join(auc, "model_name", "left")


def select_best_model(board: DataFrame) -> DataFrame:
    """The row with the highest F1; ties by model order, then by name."""
    return (
        board.orderBy(F.col("f1").desc_nulls_last(), model_rank(F.col("model_name")), F.col("model_name"))
        .limit(1)
        .select("model_name", "f1", "roc_auc")
    )


def holdout_report(scores: DataFrame, best: DataFrame, split: str = "test", prob_col: str = "probability") -> DataFrame:
    """The chosen model's five metrics on the held-out split, no refit."""
    s = scores.where(F.col("split") == split).join(F.broadcast(best.select("model_name")), "model_name", "left_semi")
    metrics = classification_metrics(s, ["model_name"], prob_col)
    auc = roc_auc(s, ["model_name"], prob_col).select("model_name", "roc_auc")
    return metrics.join(auc, "model_name", "left").select(
        "model_name", "n", "accuracy", "precision", "recall", "f1", "roc_auc"
    )
