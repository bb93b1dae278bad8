"""I-Match fingerprints over randomised lexicon subsets.

The lexicon is every term whose inverse document frequency lies in a band:
words found everywhere say nothing about a text, and very rare ones are often
errors that a copy does not share. A text is reduced to its distinct lexicon
terms in sorted order. One hash over them would change with any edit, so the
lexicon is thinned at random into 48 subsets, from half of its terms to one
in thousands, and each subset's terms are hashed by themselves. Two texts are
as alike as the share of subsets they agree on.

A band that starts at a fixed share of all documents holds no more terms than
the mean number of terms in a document over that share, however large the
corpus, so the lexicon can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.store import documents
from lapsewatch.llm.terms import frequent_terms, terms_of

# The band as shares of all documents that hold a term: idf from ln(1 / 0.25) to ln(1 / 0.001).
MIN_SHARE, MAX_SHARE = 0.001, 0.25
SUBSETS = 48
_EMPTY = "0" * 8


def lexicon(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> DataFrame:
    """Terms held by more than ``min_share`` and at most ``max_share`` of all rows."""
    n = docs.count()
    return frequent_terms(docs, min_share).where(F.col("n_docs") <= n * max_share).select("term")


def _codes(terms: list[str]) -> np.ndarray:
    return np.frombuffer(b"".join(blake2b(t.encode("utf-8", "surrogatepass"), digest_size=8).digest() for t in terms), np.uint64)


def _subsets(codes: np.ndarray) -> np.ndarray:
    """For each term, the subsets that keep it, one bit each. Every fourth subset halves the share kept."""
    bits = np.zeros(len(codes), np.uint64)
    for k in range(SUBSETS):
        x = codes + np.uint64(0x9E3779B97F4A7C15 * (k + 1) & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        kept = (x ^ (x >> np.uint64(31))).astype(np.float64) < 2.0 ** (63 - k / 4)
        bits |= kept.astype(np.uint64) << np.uint64(k)
    return bits


class Fingerprinter:
    """Fingerprints of texts under a lexicon."""

    def __init__(self, terms: list[str]) -> None:
        terms = sorted(terms)
        self.place = {t: i for i, t in enumerate(terms)}
        self.codes = _codes(terms)
        self.bits = _subsets(self.codes)

    def __call__(self, text: str | None) -> str:
        """Eight hex digits for each subset, zeros where the text has none of its terms.

        A text without lexicon terms is reduced to all its terms instead, and
        one without any to itself.
        """
        terms = terms_of(text)
        at = np.array(sorted(i for i in map(self.place.get, terms) if i is not None), np.int64)
        if len(at):
            codes, bits = self.codes[at], self.bits[at]
        else:
            codes = _codes(sorted(terms) or [text or ""])
            bits = _subsets(codes) | np.uint64(1)
        found = []
        for k in range(SUBSETS):
            own = codes[(bits >> np.uint64(k)) & np.uint64(1) == 1]
            found.append(blake2b(own.tobytes(), digest_size=4).hexdigest() if len(own) else _EMPTY)
        return "".join(found)


def likeness(a: str, b: str) -> float:
    """Share of subsets with equal hashes, among those that hold terms of either text."""
    if a == b:
        return 1.0
    pairs = [(a[i : i + 8], b[i : i + 8]) for i in range(0, len(a), 8)]
    told = [x == y for x, y in pairs if x != _EMPTY or y != _EMPTY]
    return sum(told) / len(told)


def in_order(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` dealt to partitions by descending ``key`` and sorted there.

    Each range of keys is followed by the first row of the next range, marked
    ``_ahead``, and the last range by the first row of all, so that every row
    can be read together with its successor inside one task.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    part = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b > F.col(key))) if bounds else F.lit(0)
    firsts = sorted(docs.select(F.col(key), part.alias("part")).where(F.col(key).isNotNull()).groupBy("part").agg(F.max(key).alias("first")).collect())
    # The first row of a range also closes the range before it; the very first one closes the last.
    closes = [F.lit(x) for i, r in enumerate(firsts) for x in (r["first"], firsts[i - 1]["part"])]
    ahead = F.try_element_at(F.create_map(*closes), F.col(key)) if closes else F.lit(None).cast("int")
    places = F.filter(F.array(F.struct(part.alias("part"), F.lit(False).alias("ahead")), F.struct(ahead.alias("part"), F.lit(True).alias("ahead"))), lambda p: p["part"].isNotNull())
    dealt = docs.withColumn("_place", F.explode(places)).withColumns({"_part": F.col("_place.part"), "_ahead": F.col("_place.ahead")}).drop("_place")
    return dealt.repartitionById(ranges, F.col("_part")).sortWithinPartitions("_part", "_ahead", F.desc(key), "text")


def fingerprint_edits(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited text, and how alike they are.

    The edited text has its last half replaced by the start of the next
    document by descending doc_id. Rows that share a doc_id follow each other
    by text. A null text is empty; a single row is its own successor.
    """
    known = docs.sparkSession.sparkContext.broadcast([r["term"] for r in terms.collect()])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of, held = Fingerprinter(known.value), None
        for batch in batches:
            rows = []
            for doc, text, ahead in zip(batch["doc_id"], batch["text"], batch["_ahead"]):
                text = text or ""
                mark = of(text)
                if held is not None:
                    last_doc, last, last_mark = held
                    half = len(last) // 2
                    edited = last[: len(last) - half] + text[:half]
                    other = of(edited)
                    rows.append((last_doc, len(last), sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), last_mark, other, likeness(last_mark, other), likeness(last_mark, mark)))
                held = None if ahead else (doc, text, mark)
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order(docs.select("doc_id", "text")).select("doc_id", "text", "_ahead").mapInPandas(compare, schema)


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """I-Match fingerprints of all documents, tried on a half-rewritten copy of each."""
    docs = documents(spark, source_dir)
    return fingerprint_edits(docs, lexicon(docs))
