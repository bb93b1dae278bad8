"""Language, tokens, fingerprints, lines and scores of documents, against plain versions."""

import base64
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lapsewatch.llm import imatch, language, line_dedup, piece_codec, pieces, token_counts
from lapsewatch.llm.cuckoo import CuckooFilter, build
from lapsewatch.llm.store import new_folder
from lapsewatch.llm.terms import frequent_terms
from tests.llm.rows import odd_texts, prose, table


def real_texts(spark, small_dir):
    return [r[0] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]


def test_languages_of_held_out_documents(spark, small_dir):
    found = language.identify_documents(spark, small_dir)
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out").join(truth, "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count() > 0


def test_language_of_odd_texts(spark):
    docs = table(spark, odd_texts() + ["12 34 !?"])
    profiles = language.learn_profiles(docs)
    rows = docs.select("text", language.identify(F.col("text"), profiles).alias("f")).select("text", "f.*").collect()
    for text, lang, score in rows:
        letters = bool(text) and any(c.isalpha() for c in text)
        assert lang == ("en" if letters else "und") and 0 <= score <= 1
    assert language.learn_profiles(docs.limit(0)).count() == 0
    assert language.keep_natural_language(docs.withColumn("score", F.lit("kept"))).columns == [*docs.columns, "score"]


def test_a_table_without_labels_is_kept_whole(spark):
    docs = table(spark, odd_texts()).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(map(str, language.keep_natural_language(docs).collect())) == sorted(map(str, docs.collect()))


def test_only_natural_language_of_the_table_is_kept(spark, data_root):
    rng = random.Random(3)
    # Made-up noise, and sentences in Finnish and Polish, which no document is labelled with.
    strange = [
        "".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(600)),
        base64.b64encode(rng.randbytes(600)).decode(),
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
    ]
    clean = ["All human beings are born free and equal in dignity and rights. They are endowed with reason.", "the end", "la plage"]
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate([*clean, *strange])], docs.schema)
    kept = language.keep_natural_language(docs.unionByName(added))
    assert sorted(r["doc_id"] for r in kept.where("doc_id < 0").collect()) == [-3, -2, -1]
    assert kept.where("doc_id >= 0").count() == docs.count()


def test_token_counts_and_ids_equal_the_library(spark, small_dir):
    path = pieces.default_model()
    library = SentencePieceProcessor(model_file=path)
    texts = real_texts(spark, small_dir) + odd_texts() + ["a  b", " a", "a\n b", "<s> x</s>", "▁a b▁", " " * 700, "abab" * 300, "the" * 400 + "漢" * 300]
    expected = [library.encode(t or "") for t in texts]
    model = pieces.PieceModel.read(path)
    assert token_counts.PieceCounter(model).count(texts) == [len(e) for e in expected]
    with open(path, "rb") as file:
        codec = piece_codec.PieceCodec(file.read())
    assert [i.tolist() for i in codec.encode(texts)] == expected
    assert [codec.decode(e) for e in expected] == library.decode(expected)
    coded = piece_codec.encode_documents(table(spark, odd_texts())).orderBy("doc_id").collect()
    assert all(r["round_trip"] for r in coded) and coded[0]["token_ids"] == []


def test_every_text_is_compared_with_the_sentencepiece_library(monkeypatch):
    merges = piece_codec.merges_of
    monkeypatch.setattr(piece_codec, "merges_of", lambda model: [pair for pair in merges(model) if "".join(pair) != "▁the"])
    with open(pieces.default_model(), "rb") as file:
        codec = piece_codec.PieceCodec(file.read())
    assert len(codec.encode(["some words", None, "\nmore  words\n"])) == 3
    with pytest.raises(ValueError, match="unlike its model"):
        codec.encode(["some words"] * 30 + ["over the hill"])


def test_frequent_terms_are_counted_exactly(spark):
    # A term may crowd in a few partitions and be rare in the others.
    texts = [f"All word{i % 7} w{i % 50} own{i} {'early' if i < 90 else ''}" for i in range(600)] + [None, "", "all all"]
    held = Counter(t for x in texts for t in set((x or "").lower().split()))
    for parts in (1, 9, 200):
        docs = table(spark, texts).repartitionByRange(parts, "doc_id")
        for share in (0.001, 0.02, 0.1451, 0.9):
            found = {r["term"]: r["n_docs"] for r in frequent_terms(docs, share).collect()}
            assert found == {t: n for t, n in held.items() if n > share * len(texts)}


def test_fingerprints(spark):
    base = prose(5, 400)
    near = base.replace(base.split()[7], "changed", 1)
    docs = table(spark, [base, base, near, *map(prose, range(10, 40)), None, ""])
    of = imatch.Fingerprinter([r[0] for r in imatch.lexicon(docs, 0.0, 0.5).collect()])
    assert of(base) == of(base) and of(None) == of("") != of(" ")
    assert 1 > imatch.likeness(of(base), of(near)) > 0.5 > imatch.likeness(of(base), of(prose(6, 400)))


def test_edited_text_takes_the_next_document(spark):
    texts = ["first words here", "ab", None, "a much longer text than the others"]
    docs = table(spark, texts)
    rows = imatch.fingerprint_edits(docs, imatch.lexicon(docs)).collect()
    assert len(rows) == 4
    for r in rows:
        own, after = texts[r["doc_id"]] or "", texts[r["doc_id"] - 1] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and r["n_chars"] == len(own)
    assert imatch.fingerprint_edits(docs.limit(0), imatch.lexicon(docs)).count() == 0


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(1).integers(0, 2**63, (3000, 2)).astype(np.uint64)
    made = build(keys[:2000])
    assert made.contains(keys[:2000]).all() and made.contains(keys[2000:]).mean() < 0.01
    made.remove(keys[:1000])
    again = CuckooFilter.from_bytes(made.to_bytes())
    assert again.contains(keys[1000:2000]).all() and again.contains(keys[:1000]).mean() < 0.01


LICENSE = "  This text is Shared by several documents.\t"


def test_line_index_is_reversible(spark):
    index = line_dedup.LineIndex(spark, new_folder(spark, "test-index"))

    def losing():
        return sorted(r["doc"] for r in index.drops().collect())

    docs = table(spark, [f"{prose(i)}\n{LICENSE if i % 2 else LICENSE.lower()}" for i in range(5)])
    index.add(docs.where("doc_id < 2"))
    assert losing() == []
    index.add(docs.where("doc_id >= 2"))
    assert losing() == [0, 1, 2, 3]
    index.remove(docs.where("doc_id = 4"))
    assert losing() == [0, 1, 2]
    index.remove(docs.where("doc_id < 2"))
    assert losing() == []
    index = line_dedup.LineIndex(spark, index.folder)  # as another job finds it
    index.add(docs.where("doc_id = 4"))
    assert losing() == [2, 3]


def test_documents_added_twice_count_once(spark):
    index = line_dedup.LineIndex(spark, new_folder(spark, "test-index"))
    docs = table(spark, [f"{prose(i)}\n{LICENSE}" for i in range(2)])
    index.add(docs)
    index.add(docs)
    assert index.drops().isEmpty() and {r["n"] for r in index._read("counts").groupBy("key").agg(F.sum("delta").alias("n")).collect()} == {1, 2}
    index.remove(docs)
    assert index.live_lines().isEmpty() and index._read("counts").groupBy("key").agg(F.sum("delta").alias("n")).where("n != 0").isEmpty()


def test_an_addition_that_dies_leaves_nothing_behind(spark, monkeypatch):
    docs = table(spark, [f"{prose(i)}\n{LICENSE}" for i in range(6)])
    index = line_dedup.LineIndex(spark, new_folder(spark, "test-index"))
    index.add(docs.where("doc_id < 4"))

    def dies(*args, **paths):
        raise RuntimeError("made-up failure just before the end")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(index, "_commit", dies)
        index.add(docs.where("doc_id >= 4"))
    index = line_dedup.LineIndex(spark, index.folder)
    index.remove(docs.where("doc_id = 0"))
    assert sorted(r["doc"] for r in index.drops().collect()) == [1, 2]


def test_lines_go_to_filters_too_large_to_be_sent(spark, monkeypatch):
    docs = table(spark, [f"{prose(i % 3)}\n{LICENSE}\n{prose(i, 9)}" for i in range(12)]).repartition(4)
    expected = {r["doc_id"]: r["text"] for r in line_dedup.drop_shared_lines(docs).collect()}
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", 0)
    monkeypatch.setattr(line_dedup, "GROUP_ROWS", 1)
    assert {r["doc_id"]: r["text"] for r in line_dedup.drop_shared_lines(docs).collect()} == expected


def test_shared_lines_of_odd_documents(spark):
    docs = table(spark, [*odd_texts(), *[f"short\n{LICENSE}\nend"] * 4]).withColumn("n_lines", F.lit("clash"))
    rows = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert len(rows) == 13 and rows[0]["text"] is None
    assert all(r["n_lines"] == len((t or "").split("\n")) for r, t in ((rows[d["doc_id"]], d["text"]) for d in docs.collect()))
    assert [rows[i]["text"] for i in (9, 12)] == ["short\nend", f"short\n{LICENSE}\nend"]
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0
