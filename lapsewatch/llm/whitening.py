"""Whitening of embeddings by shifted CholeskyQR.

The covariance alone loses half of the digits of small components. So the centred
rows are made orthogonal instead, in passes: each one adds up the Gram matrix
of the rows as solved by the triangular factors so far, and its Cholesky factor
joins them. A shift keeps the first factor positive for nearly dependent
columns. The product of the factors is the R of a QR decomposition, whose singular
vectors are the components. Rows never leave their tasks; only matrices of
dimensions by dimensions are collected.

Entries are taken as whole 256ths, so sums are exact however the table is
partitioned. The fit counts each distinct vector once: copies say nothing about
directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from lapsewatch.llm.store import written
from lapsewatch.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
PASSES = 3
# A component with less than this share of the variance is rounding error.
LEAST_SHARE = 1e-14


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with ``sums``, and their components as columns, by falling ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    shares: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distances from the mean times ``n`` squared, exact; null beyond 64 bits."""
        far = x * float(self.n) - self.sums
        if (np.square(far).sum(axis=1) < 2.0**62).all():
            return np.square(x * self.n - self.sums).sum(axis=1).tolist()
        exact = (sum((int(v) * self.n - int(s)) ** 2 for v, s in zip(row, self.sums)) for row in x)
        return [d if d < 2**63 else None for d in exact]


def finite(vector: Column) -> Column:
    """Whether a vector is there, and all of its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def whole(vector: Column) -> Column:
    """Entries as whole 256ths, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def _summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of a matrix or vector that ``of`` makes from each block of rows, added up in Spark entry by entry."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                found = of(np.stack(batch["x"]))
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    sums = vectors.select("x").mapInPandas(partial, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("at")["value"].to_numpy()


def _gram(vectors: DataFrame, mean: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The Gram matrix of the centred rows, solved by each factor in turn."""

    def of(x: np.ndarray) -> np.ndarray:
        rows = (x - mean).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows @ rows.T

    return _summed(vectors, of, "double").reshape(len(mean), len(mean))


def _factor(gram: np.ndarray, n: int, last: bool) -> np.ndarray:
    """A matrix whose Gram matrix is ``gram``: its Cholesky factor, where it has one.

    Dependent columns leave it without. Then a slight shift helps, or, in the last
    pass, the root from its eigenvectors, which need not be solved by again.
    """
    d = len(gram)
    try:
        return np.linalg.cholesky(gram).T
    except np.linalg.LinAlgError:
        if last:
            values, vectors = np.linalg.eigh(gram)
            return np.sqrt(values.clip(0))[:, None] * vectors.T
        return np.linalg.cholesky(gram + _shift(gram, n) * np.eye(d)).T


def _shift(gram: np.ndarray, n: int) -> float:
    d = len(gram)
    return 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * np.trace(gram)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening learned from ``x``, arrays of whole numbers of one length, each distinct one counted once.

    None if there are no vectors, or if they are all equal. Components without
    variance are left out, so there can be fewer than asked for.
    """
    distinct = written(vectors.select("x").distinct(), "distinct-vectors")
    n, shortest, longest = distinct.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} entries; all need the same number")
    if n < 2:
        return None
    sums = _summed(distinct, lambda x: x.sum(axis=0), "long")
    mean, factors = sums / n, []
    for turn in range(PASSES):
        gram = _gram(distinct, mean, factors)
        if turn == 0:
            gram = gram + _shift(gram, n) * np.eye(len(gram))
        factors.append(_factor(gram, n, last=turn == PASSES - 1))
    r = np.eye(len(mean))
    for factor in factors:
        r = factor @ r
    _, singular, directions = np.linalg.svd(r)
    variances = singular**2 / n
    shares = variances / variances.sum()
    k = min(components, int((shares > LEAST_SHARE).sum()))
    fitted = Whitening(n, sums, directions[:k].T, variances[:k], shares[:k], 0.0)

    def covariance(x: np.ndarray) -> np.ndarray:
        rows = fitted.whitened(x)
        return rows.T @ rows

    error = np.abs(_summed(distinct, covariance, "double").reshape(k, k) / n - np.eye(k)).max()
    return Whitening(n, sums, fitted.components, fitted.variances, fitted.shares, float(error))


def whiten(vectors: DataFrame, embedding: str, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component, the strongest first.

    Adds to the columns of ``vectors`` but ``embedding``: ``component`` (from 1),
    ``n`` (distinct vectors), ``deviation`` (squared distance from the mean, times
    ``n`` squared), ``whitened`` (the vector along the component, in its deviations),
    ``explained`` (the component's share of the variance) and ``identity_error``
    (how far the covariance of all whitened vectors is from the identity).

    Vectors that are null, empty or hold a null or non-finite entry take no part.
    Repeated rows are all returned. There are no rows if all vectors are equal.
    """
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kept = [c for c in vectors.columns if c not in (embedding, *added)]
    rows = vectors.where(finite(F.col(embedding)) & (F.size(embedding) > 0)).select(*kept, whole(F.col(embedding)).alias("x"))
    fitted = fit(rows, components)

    @F.pandas_udf(StructType([StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))]))
    def apply(x: pd.Series) -> pd.DataFrame:
        block = np.stack(x) if len(x) else np.zeros((0, len(fitted.sums)), np.int64)
        return pd.DataFrame({"deviation": pd.array(fitted.deviations(block), "Int64"), "whitened": list(fitted.whitened(block))})

    if fitted is None:
        nothing = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}
        return rows.where(F.lit(False)).select(*kept, *[F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()])
    shares = F.array(*[F.lit(float(s)) for s in fitted.shares])
    each = rows.select(*kept, apply("x").alias("w")).select(*kept, "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
    return each.select(
        *kept, (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest components of all usable embeddings."""
    return whiten(read_table(spark, source_dir, "embeddings").select("vec_id", "embedding"), "embedding")
