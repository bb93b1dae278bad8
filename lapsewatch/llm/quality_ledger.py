"""Quality rules kept as bits, so that a policy can change without reading a text again.

``ledger`` measures every document once and stores the measurements with one
bit for each rule that it fails. A policy is a set of rules under a version
name: applying it is a bitwise AND over the ledger. ``ablations`` tells what each
rule of a policy does to the corpus: the ledger is first reduced to one row for
each pattern of failures, whose number the rules bound and not the documents.

Words are runs of anything but blanks (space and the characters 9 to 13).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lapsewatch.llm.store import documents, written

BLANKS = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Texts are measured together until they have this many characters.
SLICE_CHARS = 1 << 22

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capital_words"]

# A rule's bit is its place in this list: append new rules, and leave the others where they are.
RULES = {
    "few_words": lambda: F.col("n_words") < 20,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    "capitals": lambda: 2 * F.col("n_capital_words") > F.col("n_words"),
}
# The rules that reject a document, by version of the policy.
POLICIES = {
    "length-and-repetition": ["few_words", "repeated_words"],
    "prose-1": ["few_words", "repeated_words", "symbols", "word_length", "repeated_lines", "capitals"],
}
CURRENT_POLICY = "prose-1"


def mask(rules: list[str]) -> int:
    """The bits of the given rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each distinct pair of numbers."""
    return pd.factorize(left * (int(right.max(initial=0)) + 1) + right)[0]


def repeated_words(words: np.ndarray, doc: np.ndarray, n_docs: int, window: int = WINDOW) -> np.ndarray:
    """Words of each document that lie in a window found twice or more in it.

    Words come as numbers, document after document. Numbers of windows of one
    word are joined to those of two, four and so on (``window`` is a power of
    two), so equal windows are found exactly, without hashes that could collide.
    """
    at, span = words, 1
    while span < window and len(at) > span:
        at = _pairs(at[:-span], at[span:])
        span *= 2
    if span < window or len(at) == 0:
        return np.zeros(n_docs, np.int64)
    inside = doc[: len(at)] == doc[window - 1 :]
    found = _pairs(at, doc[: len(at)])
    again = inside & (np.bincount(found, inside)[found] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(at)] += again
    edges[window : window + len(at)] -= again
    return np.bincount(doc[np.cumsum(edges[:-1]) > 0], minlength=n_docs)


def _lines(text: str) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines), len(lines) - len(set(lines))


def measure(texts: list[str]) -> pd.DataFrame:
    """The measurements of each text, in order."""
    words = [WORD.findall(text) for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    flat = [w for found in words for w in found]
    doc = np.repeat(np.arange(len(texts)), counts)
    numbers = pd.factorize(np.array(flat, object))[0] if flat else np.zeros(0, np.int64)
    lines = [_lines(text) for text in texts]
    return pd.DataFrame({
        "n_words": counts,
        "word_chars": np.bincount(doc, [len(w) for w in flat], len(texts)).astype(np.int64),
        "n_symbols": [sum(map(text.count, SYMBOLS)) for text in texts],
        "n_lines": [n for n, _ in lines],
        "n_dup_lines": [again for _, again in lines],
        "n_repeat_words": repeated_words(numbers, doc, len(texts)),
        "n_capital_words": np.bincount(doc, [w.isupper() for w in flat], len(texts)).astype(np.int64),
    })


def _slices(texts: pd.Series) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts.fillna(""):
        if part and size + len(text) > SLICE_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    yield part


@F.pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def _measured(texts: pd.Series) -> pd.DataFrame:
    return pd.concat([measure(part) for part in _slices(texts)], ignore_index=True) if len(texts) else measure([])


def ledger(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, the measurements and ``failures``, the bits of all rules it fails.

    A null text has no words, like an empty one. Repeated rows are kept, and no
    other column of ``docs`` is read.
    """
    measured = docs.select("doc_id", _measured("text").alias("m")).select("doc_id", "m.*")
    bits = [F.when(rule(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def fails(rules: list[str]) -> Column:
    """Whether a row of the ledger fails any of the rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules))) != 0


def apply_policy(entries: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The ledger with ``kept``: whether a document passes all rules of the policy."""
    return entries.withColumn("kept", ~fails(POLICIES[policy]))


def ablations(entries: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: documents that fail it, that only it rejects, and that stay without it."""
    rules = POLICIES[policy]
    whole = mask(rules)
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(whole)).alias("failures")).agg(F.count("*").alias("n"))
    named = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).cast("long").alias("bit")) for rule in rules]))
    each = patterns.select("*", named.alias("r")).select("failures", "n", "r.*")
    others = F.col("failures").bitwiseAND(F.lit(whole) - F.col("bit"))
    failed = F.col("failures").bitwiseAND(F.col("bit")) != 0

    def documents_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return each.groupBy("rule").agg(
        documents_where(failed).alias("n_failed"), documents_where(failed & (others == 0)).alias("n_only"), documents_where(others == 0).alias("n_kept_without")
    )


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements of all documents and the current policy's verdict, from a ledger written once."""
    entries = written(ledger(documents(spark, source_dir)), "quality-ledger")
    judged = apply_policy(entries).withColumn("base_failed", fails(POLICIES["length-and-repetition"]))
    return judged.select("doc_id", *MEASURES, "failures", "base_failed", "kept")
