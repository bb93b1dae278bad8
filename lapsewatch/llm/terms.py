"""Document frequencies of terms, counted over a whole corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task hands its counts on when it holds this many terms, so its memory does not grow with the vocabulary.
_HELD_TERMS = 500_000


def terms_of(text: str | None) -> set[str]:
    """A text's distinct terms: lower-case words between white space."""
    return set(text.lower().split()) if text else set()


def frequent_terms(docs: DataFrame, min_share: float, text: str = "text") -> DataFrame:
    """(term, n_docs) for the terms that more than ``min_share`` of all rows hold.

    Most of a vocabulary is rare words, which are never shuffled. A first pass
    reports the terms that a run of rows holds more often than half the share.
    What a run leaves out is bounded by its length, so every term that can
    reach the share over all rows is known, and those are few: at most twice
    the mean number of terms of a text over ``min_share``. A second pass counts
    them exactly.
    """
    texts, n = docs.select(F.col(text).alias("text")), docs.count()

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        rows = 0

        def often() -> Iterator[pd.DataFrame]:
            found = {t: c for t, c in held.items() if c > rows * min_share / 2}
            if found:
                yield pd.DataFrame({"term": list(found), "n": list(found.values()), "rows": rows})

        for batch in batches:
            for t in batch["text"]:
                held.update(terms_of(t))
                rows += 1
                if len(held) > _HELD_TERMS:
                    yield from often()
                    held.clear()
                    rows = 0
        yield from often()

    reported = texts.mapInPandas(report, "term string, n long, rows long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"))
    most = F.col("n") + (n - F.col("rows")) * (min_share / 2)
    # Half a document of tolerance for rounding; the exact counts decide.
    candidates = frozenset(r["term"] for r in reported.where(most > n * min_share - 0.5).select("term").collect())
    known = docs.sparkSession.sparkContext.broadcast(candidates)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for t in batch["text"]:
                held.update(terms_of(t) & known.value)
        if held:
            yield pd.DataFrame({"term": list(held), "n": list(held.values())})

    counted = texts.mapInPandas(count, "term string, n long")
    return counted.groupBy("term").agg(F.sum("n").alias("n_docs")).where(F.col("n_docs") > n * min_share)
