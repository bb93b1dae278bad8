"""Quality rules against a plain count over each text, and policies against the rules they name."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import quality_ledger
from tests.llm.rows import odd_texts, prose, table


def _plain(text: str) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)), "n_repeat_words": len(covered),
    }


TEXTS = odd_texts() + [
    "a " * 9, "a " * 8, prose(3, 12) + " " + prose(3, 12), (prose(4, 30) + "\n") * 3 + prose(5, 40), "w\x1fx y\x85z 　 |#| <b>", "one\r\none\r\n \r\none",
]


def test_measurements_equal_a_plain_count(spark):
    docs = table(spark, TEXTS).withColumn("n_words", F.lit("a name of the ledger"))
    found = {r["doc_id"]: r for r in quality_ledger.ledger(docs.repartition(3)).collect()}
    for i, text in enumerate(TEXTS):
        expected = _plain(text or "")
        assert {k: found[i][k] for k in expected} == expected, text


def test_all_real_documents(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = quality_ledger.judge_documents(spark, small_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        expected = _plain(texts[r["doc_id"]] or "")
        assert {k: r[k] for k in expected} == expected
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_good_documents_stay_and_poor_ones_go(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = quality_ledger.judge_documents(spark, f"{data_root}/sf0.01").where("not base_failed").join(labels, "doc_id")
    share = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.98 and share[0] < 0.2


def test_policies_and_ablations(spark):
    names = list(quality_ledger.RULES)
    patterns = [[], ["symbols"], ["symbols", "capitals"], ["few_words"], ["few_words"], ["capitals", "few_words"]]
    rows = [(i, sum(1 << names.index(r) for r in p)) for i, p in enumerate(patterns)]
    entries = spark.createDataFrame(rows, "doc_id long, failures long")
    for policy, rules in quality_ledger.POLICIES.items():
        kept = {r["doc_id"] for r in quality_ledger.apply_policy(entries, policy).where("kept").collect()}
        assert kept == {i for i, p in enumerate(patterns) if not set(p) & set(rules)}
        for r in quality_ledger.ablations(entries, policy).collect():
            left = [set(p) & set(rules) for p in patterns]
            assert r["n_failed"] == sum(r["rule"] in p for p in left)
            assert r["n_only"] == sum(p == {r["rule"]} for p in left)
            assert r["n_kept_without"] == sum(not p - {r["rule"]} for p in left)


def test_empty_table(spark):
    assert quality_ledger.ledger(table(spark, []).limit(0)).count() == 0
    with pytest.raises(KeyError):
        quality_ledger.apply_policy(quality_ledger.ledger(table(spark, ["x"])), "unknown")
