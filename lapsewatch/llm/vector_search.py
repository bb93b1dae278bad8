"""Nearest neighbours by cosine through an inverted multi-index.

Vectors are scaled to length one and cut in two halves, and each half is
assigned to the nearest of its own set of centroids. The two numbers name a
cell, so a few centroids make a fine grid. A query walks the cells in order
of their summed distance, kept in a heap, until the cells it has seen hold
enough vectors, and only those are compared exactly.

Equal vectors are stored once with their smallest ids: more of them than a
query may return can never be in its result. Vectors and queries are compared
block by block as matrices, so no row per pair is ever made.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.llm.store import written
from lapsewatch.sources.tables import read_table

NEIGHBOURS = 5
CENTROIDS = 24
# Centroids are fitted on about so many vectors, chosen by a hash of the id; every vector is indexed.
TRAINING_VECTORS = 20_000
# A query looks at this share of all vectors, and at so many at least.
SEEN_SHARE, SEEN_LEAST = 0.5, 2_000
BLOCK = 512
# Vectors of one direction but different lengths differ in the last digits of their cosines alone: they tie.
TIE_DIGITS = 12


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(1)[:, None] - 2 * vectors @ centroids.T + (centroids * centroids).sum(1)


def fit_centroids(vectors: np.ndarray, k: int, rounds: int = 20, seed: int = 5) -> np.ndarray:
    """Lloyd's k-means from random distinct vectors; fewer than k if there are fewer."""
    points = np.unique(vectors, axis=0)
    centroids = np.random.default_rng(seed).permutation(points)[:k].copy()
    for _ in range(rounds):
        nearest = _distances(vectors, centroids).argmin(1)
        for c in range(len(centroids)):
            if (own := vectors[nearest == c]).size:
                centroids[c] = own.mean(0)
    return centroids


def nearest_cells(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: int) -> list[int]:
    """Cells by summed distance until they hold ``wanted`` vectors.

    ``first`` and ``second`` are a query's distances to the centroids of each
    half and ``held[i, j]`` is the number of vectors in a cell.
    """
    rows, columns = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, pushed, cells, seen = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        if n := int(held[rows[i], columns[j]]):
            cells.append(int(rows[i]) * len(second) + int(columns[j]))
            seen += n
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in pushed:
                pushed.add((a, b))
                heapq.heappush(heap, (first[rows[a]] + second[columns[b]], a, b))
    return cells


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def build_index(vectors: DataFrame, neighbours: int, centroids: int = CENTROIDS) -> tuple[DataFrame, tuple[np.ndarray, np.ndarray]]:
    """(cell, ids, vector) for each distinct vector, and the centroids of both halves."""
    # One id more than a query returns, as its own may be among them.
    smallest = F.slice(F.array_sort(F.collect_list("id")), 1, neighbours + 1)
    salted = vectors.groupBy("vector", F.pmod(F.xxhash64("id"), F.lit(64)).alias("salt"))
    distinct = written(
        salted.agg(smallest.alias("some")).groupBy("vector").agg(F.slice(F.array_sort(F.flatten(F.collect_list("some"))), 1, neighbours + 1).alias("ids")),
        "distinct-vectors",
    )
    share = min(1.0, TRAINING_VECTORS / max(1, distinct.count()))
    chosen = distinct.where(F.pmod(F.xxhash64(F.col("ids")[0], F.lit(3)), F.lit(1 << 20)) < share * (1 << 20)).select("vector").toPandas()
    if not len(chosen):
        chosen = distinct.select("vector").limit(1).toPandas()
    if not len(chosen):
        return distinct.withColumn("cell", F.lit(0)), (np.zeros((1, 1)), np.zeros((1, 1)))
    sample = _unit(_matrix(chosen["vector"]))
    middle = sample.shape[1] // 2
    books = fit_centroids(sample[:, :middle], centroids), fit_centroids(sample[:, middle:], centroids)

    @F.pandas_udf("int")
    def cell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            unit = _unit(_matrix(series))
            yield pd.Series(_distances(unit[:, :middle], books[0]).argmin(1) * len(books[1]) + _distances(unit[:, middle:], books[1]).argmin(1))

    return written(distinct.withColumn("cell", cell("vector")), "vector-cells"), books


def _blocks(rows: DataFrame, columns: list[str], key: str, name: str) -> DataFrame:
    """Rows of a cell gathered in blocks of about BLOCK, however many a cell has."""
    sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    part = F.pmod(F.xxhash64(key), F.col("blocks")).alias("block")
    return rows.join(sizes, "cell").groupBy("cell", part).agg(F.collect_list(F.struct(*columns)).alias(name)).drop("block")


def nearest_rows(likeness: np.ndarray, ids: np.ndarray, most: int) -> list[list[int]]:
    """For each row of ``likeness``, the places of its highest values, ties to the smaller id."""
    if likeness.shape[1] <= most:
        return [list(range(likeness.shape[1]))] * len(likeness)
    rounded = np.round(likeness, TIE_DIGITS)
    least = -np.partition(-rounded, most - 1, axis=1)[:, most - 1]
    found = []
    for row, limit in zip(rounded, least):
        near = np.flatnonzero(row >= limit)
        found.append(near[np.lexsort((ids[near], -row[near]))[:most]].tolist())
    return found


def search(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, seen_share: float = SEEN_SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest vectors by cosine.

    Both tables hold ``id`` and ``vector``. A query is never its own
    neighbour; ties go to the smaller id. Vectors without a direction take no
    part. Repeated ids count as one vector each time they occur.
    """
    vectors = vectors.where(usable(F.col("vector")))
    queries = queries.where(usable(F.col("vector")))
    index, books = build_index(vectors, neighbours)
    n_second = len(books[1])
    held = np.zeros((len(books[0]), n_second), np.int64)
    for r in index.groupBy("cell").agg(F.count("*").alias("n")).collect():  # at most one row per pair of centroids
        held[r["cell"] // n_second, r["cell"] % n_second] = r["n"]
    wanted = max(SEEN_LEAST, int(seen_share * held.sum()))

    @F.pandas_udf("array<int>")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            unit = _unit(_matrix(series))
            middle = unit.shape[1] // 2
            first, second = _distances(unit[:, :middle], books[0]), _distances(unit[:, middle:], books[1])
            yield pd.Series([nearest_cells(a, b, held, wanted) for a, b in zip(first, second)])

    probes = written(queries.select("id", "vector", F.explode(cells("vector")).alias("cell")), "probes")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asked, stored in zip(batch["asked"], batch["stored"]):
                query = _unit(np.array([q["vector"] for q in asked], np.float64))
                vector = _unit(np.array([v["vector"] for v in stored], np.float64))
                top = nearest_rows(query @ vector.T, np.array([v["ids"][0] for v in stored]), neighbours + 1)
                rows = [
                    # The final score is summed the same way for every pair, whatever block it stands in.
                    (q["id"], i, float((query[a] * vector[b]).sum()))
                    for a, q in enumerate(asked) for b in top[a] for i in stored[b]["ids"] if i != q["id"]
                ]
                yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    pairs = _blocks(probes, ["id", "vector"], "id", "asked").join(_blocks(index, ["ids", "vector"], "ids", "stored"), "cell")
    found = pairs.select("asked", "stored").repartition("asked", "stored").mapInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(F.round("score", TIE_DIGITS)), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, out of all embeddings."""
    vectors = read_table(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search(vectors, vectors.where(F.col("id") % 50 == 0))
