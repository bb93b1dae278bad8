"""Connected components of links between documents, as joins over written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.store import written


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): the smallest node it is connected to.

    Each round a node takes the smallest label around it and then that
    label's own label, so chains shorten by more than half a round. Nodes
    without links are not listed.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        around = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(around, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("next"))
        step = written(lower.join(jump, "via", "left").select("node", "old", F.least("via", F.coalesce("next", "via")).alias("label")), "labels")
        labels = step.select("node", "label")
        if step.where("label != old").isEmpty():
            return labels
