"""Sharding, mixing, near-duplicates, vector search and the pipeline on small built tables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import bag_minhash, mixing, near_dedup, shards, vector_search
from lapsewatch.llm.store import new_folder
from tests.llm.rows import SCHEMA, odd_texts, prose, table


def test_shards_are_even_and_gapless(spark, small_dir):
    rows = shards.shard_documents(spark, small_dir).collect()
    sizes, places = Counter(), {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        places.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_rebalancing_moves_only_the_surplus(spark):
    sizes = spark.range(256).select(F.col("id").cast("int").alias("vslot"), (F.col("id") % 7 + 1).alias("bytes"), F.lit(1).alias("n"))
    path = new_folder(spark, "test-map")
    shards.save_slot_map(shards.edit_slot_map(sizes, 4), path)
    shards.save_slot_map(shards.edit_slot_map(sizes, 5, shards.load_slot_map(spark, path)), path)
    before, after = ({r["vslot"]: r["shard"] for r in shards.load_slot_map(spark, path, v).collect()} for v in (1, None))
    assert set(before) == set(after) and set(after.values()) == set(range(5))
    load, moved = Counter(), 0
    for r in sizes.collect():
        load[after[r["vslot"]]] += r["bytes"]
        moved += r["bytes"] * (before[r["vslot"]] != after[r["vslot"]])
    assert moved < 0.25 * sum(load.values())  # a fifth has to move
    assert max(load.values()) - min(load.values()) <= 7


def test_mixing_meets_its_weights(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.when(F.col("id") % 4 > 0, "big").alias("source"), F.lit("kept").alias("copy")
    )
    rates = mixing.source_rates(docs, {"big": 1.0, "": 1.0})
    mixed = mixing.replicate(docs, rates)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts[None] == pytest.approx(10_000, rel=0.05)
    per_doc = Counter(r["count"] for r in mixed.where("source IS NULL").groupBy("doc_id").count().collect())
    assert per_doc[2] / 5_000 == pytest.approx(2 * np.exp(-2), abs=0.03)  # Poisson with mean 2
    assert mixing.replicate(docs.limit(0), rates).count() == 0
    assert sorted(map(tuple, mixed.limit(50).collect()))  # rows stay whole


def test_signatures_estimate_weighted_similarity():
    left = ["a b c d e f g h i j k l " * 3 + "x y z", prose(3)]
    right = ["a b c d e f g h i j k l " * 2 + "x y z w", prose(3) + " more words at the end"]
    exact = bag_minhash.overlaps(left, right)
    signed = [bag_minhash.signatures(2, *bag_minhash.shingle_bags(t), 4096) for t in (left, right)]
    assert (signed[0] == signed[1]).mean(axis=1) == pytest.approx(exact, abs=0.03)


def test_near_duplicate_classes(spark):
    base = prose(1, 200)
    edited = [" ".join(w if i != 20 * k + 3 else "edit" for i, w in enumerate(base.split())) for k in range(6)]
    texts = [base, *edited, base, *[prose(i, 200) for i in range(50, 60)], None, "", " ".join(base.split()[:100] + prose(9, 100).split())]
    docs = table(spark, texts)
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert [classes[i] for i in range(8)] == [0] * 8
    assert classes[18] == classes[19] == 18
    assert all(classes[i] == i for i in [*range(8, 18), 20])
    assert sorted(r["doc_id"] for r in near_dedup.keep_one_of_each(docs).collect()) == [0, *range(8, 19), 20]
    odd = near_dedup.near_duplicates(table(spark, odd_texts())).collect()
    assert len(odd) == len(odd_texts())
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_all_overlaps_equal_those_of_pairs():
    left, right = [prose(1), "a " * 50, None, prose(2)], [prose(1) + " more", "a " * 40, "", prose(3), "a b"]
    found = bag_minhash.all_overlaps(left, right, 16)
    for i, a in enumerate(left):
        assert np.allclose(found[i], bag_minhash.overlaps([a] * len(right), right))


def test_near_duplicates_within_a_family_of_one_template(spark):
    # Made-up texts: two of the family overlap by 0.78, but numbers 2k and 2k + 1 have 15 more words in common and overlap by 0.82.
    template = prose(7, 400)
    texts = [f"{template} {' '.join(f'pair{i // 2}x{j}' for j in range(15))} {' '.join(f'own{i}x{j}' for j in range(42))}" for i in range(1200)]
    assert min(bag_minhash.overlaps(texts[::2], texts[1::2])) > 0.81
    assert max(bag_minhash.overlaps(texts[:-2], texts[2:])) < 0.8
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert [k for k in range(0, 1200, 2) if classes[k] != classes[k + 1]] == []
    assert len(set(classes.values())) > 1


def test_vectors_of_one_direction_tie(spark):
    rng = np.random.default_rng(4)
    line = rng.normal(size=8)
    rows = [(100 + i, (line * (1 + i / 7)).tolist()) for i in range(60)] + [(i, rng.normal(size=8).tolist()) for i in range(1, 50)]
    frame = spark.createDataFrame(rows + [(0, line.tolist())], "id long, vector array<double>").repartition(3)
    found = vector_search.search(frame, frame.where("id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [100, 101, 102, 103, 104]


def test_vector_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16)]
    rows += [(4000 + i, vectors[0].tolist()) for i in range(40)]  # equal vectors tie by id
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    found = {}
    for r in vector_search.search(frame, frame.where("id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert [v for v, _ in found[0]] == [4000, 4001, 4002, 4003, 4004] and 3000 not in found
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for q in range(50, 3000, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits.append(len(set(np.argsort(-score)[:5].tolist()) & {v for v, _ in found[q]}) / 5)
    assert np.mean(hits) >= 0.9
    assert vector_search.search(frame.limit(0), frame.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    texts = [prose(i, 80) for i in range(40)]
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate([*texts, texts[0], "12 34", None])], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r["doc_id"] for r in docs.collect()) == list(range(40))
    assert corpus_pipeline.run(spark, str(tmp_path)).where("NOT round_trip").count() == 0
