"""Whitened vectors against a plain decomposition in memory."""

import numpy as np
import pytest

from lapsewatch.llm import whitening


def _check(rows, vectors: dict[int, list], k: int = 4):
    whole = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v in vectors.items()}
    x = np.array(sorted({tuple(v) for v in whole.values()}))
    n, sums = len(x), x.sum(axis=0)
    _, singular, directions = np.linalg.svd(x - sums / n, full_matrices=False)
    values, directions = singular**2 / n, directions.T
    signs = {}
    assert sorted((r["vec_id"], r["component"]) for r in rows) == [(i, c + 1) for i in sorted(vectors) for c in range(k)]
    for r in rows:
        at, v = r["component"] - 1, whole[r["vec_id"]]
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums))
        expected = (v - sums / n) @ directions[:, at] / np.sqrt(values[at])
        if abs(expected) > 1e-6:
            assert signs.setdefault(at, np.sign(expected * r["whitened"])) == np.sign(expected * r["whitened"])
        assert abs(r["whitened"]) == pytest.approx(abs(expected), rel=1e-8, abs=1e-8)
        assert r["explained"] == pytest.approx(values[at] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_all_embeddings(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    _check(whitening.whiten_embeddings(spark, small_dir).collect(), {r["vec_id"]: r["embedding"] for r in table.collect()})


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, v array<double>, n string")


def test_odd_vectors_take_no_part_and_copies_count_once(spark):
    rng = np.random.default_rng(2)
    good = {i: rng.normal(size=6).tolist() for i in range(40)}
    good |= {100 + i: good[0] for i in range(30)}
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, v, "a clashing name") for i, v in good.items()] + [(-i, v, None) for i, v in enumerate(odd, 1)]
    found = whitening.whiten(_table(spark, rows).repartition(7), "v")
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    _check(found.collect(), good)


def test_nearly_and_fully_dependent_entries(spark):
    rng = np.random.default_rng(3)
    free = rng.integers(-20_000, 20_000, (300, 3))
    # One entry repeats another but for single steps, one never changes, and one is the sum of two.
    columns = [*free.T, free[:, 0] + rng.integers(0, 2, 300), np.full(300, 7), free[:, 1] + free[:, 2]]
    vectors = dict(enumerate((np.stack(columns, axis=1) / 256).tolist()))
    rows = [(i, v, None) for i, v in vectors.items()]
    _check(whitening.whiten(_table(spark, rows), "v", components=6).collect(), vectors, k=4)


def test_nothing_to_whiten(spark):
    same = _table(spark, [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None), (3, None, None)])
    for rows in (same, same.limit(0)):
        found = whitening.whiten(rows, "v")
        assert found.count() == 0 and dict(found.dtypes)["deviation"] == "bigint"
    with pytest.raises(ValueError, match="same number"):
        whitening.whiten(_table(spark, [(1, [1.0], None), (2, [1.0, 2.0], None)]), "v")


def test_distances_beyond_64_bits_are_null():
    far = whitening.Whitening(2**31, np.array([0]), np.ones((1, 1)), np.ones(1), np.ones(1), 0.0)
    assert far.deviations(np.array([[1], [2**20]])) == [2**62, None]
