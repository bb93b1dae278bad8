"""Near-duplicate documents by weighted MinHash, banding and exact verification.

Documents whose five-word shingles overlap by 0.8 or more, counted with
their repetitions, are linked, and linked documents form a class.

Equal texts are one node from the start, so thousands of copies cost no more
than one. Nodes that agree on a band of their signatures share a bucket, and
all members of a bucket that are not connected already are compared, exactly
and on whole texts.

A bucket never lists its pairs. Each member is first compared with the
bucket's first and last member in a fixed random order, and with those of its
part when buckets of more than three are split again by the next band. That
connects most copies. Buckets whose members are still in several classes are
then cut into blocks of texts, and every two blocks are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.llm.bag_minhash import all_overlaps, band_keys, overlaps, shingle_bags, signatures, slices
from lapsewatch.llm.links import components
from lapsewatch.llm.membership import possibly_in
from lapsewatch.llm.memory import release
from lapsewatch.llm.store import documents, written

SIMILARITY = 0.8
# A pair at the threshold misses all bands once in 5,000 times, one at 0.85 once in a million.
BANDS, ROWS = 36, 7
# Bytes of text in a block, and what a short text counts at least: a block has 256 texts at most.
BLOCK_BYTES, LEAST_BYTES = 1 << 20, 1 << 12


def bands_of(text: Column, bands: int = BANDS, rows: int = ROWS) -> Column:
    """The band hashes of each text's BagMinHash signature."""

    @F.pandas_udf("array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            texts, found = series.tolist(), []
            for a, b in slices(texts):
                found += list(band_keys(signatures(b - a, *shingle_bags(texts[a:b]), bands * rows), rows))
            yield pd.Series(found, dtype=object)
        release()

    return sign(text)


def similarity(left: Column, right: Column) -> Column:
    """Exact weighted Jaccard similarity of two text columns' shingles."""

    @F.pandas_udf("double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            a, b = a.tolist(), b.tolist()
            parts = [overlaps(a[i:j], b[i:j]) for i, j in slices([(x or "") + (y or "") for x, y in zip(a, b)])]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    # A filter on the result would otherwise compare the pairs it keeps a second time.
    return compare.asNondeterministic()(left, right)


def _ends(buckets: DataFrame, *key: str) -> DataFrame:
    """Bucket rows with the first and last member of their bucket and its size, buckets of one left out."""
    order = F.struct(F.xxhash64("node").alias("order"), "node")
    ends = buckets.groupBy(*key).agg(F.min(order)["node"].alias("first"), F.max(order)["node"].alias("last"), F.count("*").alias("n")).where("n > 1")
    return buckets.join(ends, list(key))


def buckets_of(signed: DataFrame) -> DataFrame:
    """(band, node, next, first, last, n) for the nodes that share a band, from (node, bands)."""
    at = F.posexplode("bands").alias("at", "band")
    following = F.element_at("bands", F.col("at") % F.size("bands") + 1)
    rows = signed.select("node", "bands", at).withColumn("at", F.col("at") + 1).select("node", "band", following.alias("next"))
    return written(_ends(rows, "band"), "buckets")


def end_pairs(bucketed: DataFrame) -> DataFrame:
    """(a, b, bands) for the pairs of a bucket's member and one of its ends, a before b."""
    crowded = _ends(bucketed.where("n > 3").select("node", "band", "next"), "band", "next")
    ends = F.explode(F.array("first", "last")).alias("end")
    met = bucketed.select("node", ends).unionByName(crowded.select("node", ends)).where("node != end")
    return met.groupBy(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).agg(F.count("*").alias("bands"))


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.select("a", "b").join(left, "a").join(right, "b")
    return written(joined.select("a", "b", similarity(F.col("text_a"), F.col("text_b")).alias("similarity")).where(F.col("similarity") >= threshold), "verified")


def _between_blocks(bucketed: DataFrame, labels: DataFrame, texts: DataFrame, threshold: float) -> DataFrame | None:
    """Links (a, b) between labels whose nodes share a bucket and are similar; none if all buckets are of one label.

    Buckets of up to three have no pair without an end.
    """
    labelled = bucketed.where("n > 3").select("band", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    members = written(labelled.join(mixed.select("band"), "band", "left_semi"), "mixed-buckets")
    if members.isEmpty():
        return None
    # Ordered by label, so that most blocks of a large class hold nothing else and need no comparison with each other.
    before = Window.partitionBy("band").orderBy("label", "node").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = texts.select("node", F.greatest(F.octet_length("text"), F.lit(LEAST_BYTES)).cast("long").alias("size"))
    dealt = written(members.join(sizes, "node").withColumn("block", F.floor((F.sum("size").over(before) - 1) / BLOCK_BYTES)).drop("size"), "blocks")
    blocks = dealt.groupBy("band", "block").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    others = blocks.select("band", F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    several = F.least("low", "other_low") != F.greatest("high", "other_high")
    meetings = blocks.join(others, "band").where((F.col("block") <= F.col("other")) & several).select("band", F.col("block").alias("one"), "other")
    present = meetings.withColumn("block", F.explode(F.array_distinct(F.array("one", "other"))))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block["block"] == block["one"]], block[block["block"] == block["other"]]
        near = all_overlaps(left["text"].tolist(), right["text"].tolist()) >= threshold
        a, b = left["label"].to_numpy()[:, None], right["label"].to_numpy()[None, :]
        i, j = np.nonzero(near & (a != b))
        return pd.DataFrame(_forest(a[i, 0], b[0, j]), columns=["a", "b"], dtype="int64")

    met = dealt.join(present, ["band", "block"]).join(texts, "node").select("band", "one", "other", "block", "label", "text")
    return written(met.groupBy("band", "one", "other").applyInPandas(compare, "a long, b long"), "block-links")


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Those of the links that are needed to connect what all of them connect."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while x in above:
            x = above[x]
        return x

    needed = []
    for x, y in zip(a.tolist(), b.tolist()):
        x, y = top(x), top(y)
        if x != y:
            above[y] = x
            needed.append((x, y))
    return needed


def near_duplicates(docs: DataFrame, key: str = "doc_id", threshold: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id): the class of each document is its smallest id.

    A document like no other is a class of its own. Null texts equal empty
    ones. Rows without an id are left out; rows that repeat an id with
    another text join the classes of both texts.
    """
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text"), F.octet_length("text"))
    signed = written(docs.select("doc", digest.alias("digest"), bands_of(F.col("text")).alias("bands")), "signatures")
    firsts = signed.groupBy("digest").agg(F.min("doc").alias("node"))
    copies = written(signed.select("doc", "digest").join(firsts, "digest").select("doc", "node"), "copies")
    nodes = copies.where("doc = node").select("node").distinct()
    bucketed = buckets_of(signed.select(F.col("doc").alias("node"), "bands").join(nodes, "node", "left_semi").dropDuplicates(["node"]))
    pairs = written(end_pairs(bucketed), "pairs")

    involved = written(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "candidates")
    near = docs.where(possibly_in(F.col("doc"), involved)).withColumnRenamed("doc", "node")
    texts = written(near.join(involved, "node", "left_semi").dropDuplicates(["node"]), "candidate-texts")
    # Each node's closest partner first: most others are then connected and need no comparison.
    closest = pairs.groupBy("b").agg(F.max_by("a", F.struct("bands", -F.col("a"))).alias("a"))
    links = _verified(closest, texts, threshold)
    labels = components(links)
    la, lb = (labels.select(F.col("node").alias(x), F.col("label").alias(f"label_{x}")) for x in ("a", "b"))
    apart = F.coalesce("label_a", "a") != F.coalesce("label_b", "b")
    rest = pairs.join(closest, ["a", "b"], "left_anti").join(la, "a", "left").join(lb, "b", "left").where(apart)
    all_links = links.select("a", "b").union(_verified(rest, texts, threshold).select("a", "b")).union(copies.where("doc != node").select("node", "doc"))
    labels = components(all_links)
    more = _between_blocks(bucketed, labels, texts, threshold)
    if more is not None:
        labels = components(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).union(more))
    return copies.select("doc").distinct().join(labels, F.col("doc") == F.col("node"), "left").select(F.col("doc").alias(key), F.coalesce("label", "doc").alias("class_id"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with only the first document of each near-duplicate class, columns unchanged.

    Rows without an id all stay.
    """
    extra = written(near_duplicates(docs, key).where(F.col(key) != F.col("class_id")).select(key), "near-copies")
    marked = docs.withColumn("_listed", possibly_in(F.col(key), extra))
    unsure = marked.where("_listed").join(extra, key, "left_anti")
    return marked.where("NOT _listed").unionByName(unsure).drop("_listed")


def classify_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(documents(spark, source_dir))
