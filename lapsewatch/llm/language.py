"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams in order. A text
is profiled the same way and given to the language whose profile is nearest
by out-of-place distance: the sum, over the text's n-grams, of how far each
one's place is from its place in the language, with a fixed penalty for
n-grams the language does not list.

Profiles are learned from every labelled document. N-grams run from one to
three letters and never cross words; a word's edges count as letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.llm.memory import release
from lapsewatch.llm.store import documents, written

PROFILE_SIZE = 300
UNDETERMINED = "und"
# Texts that score less are in none of the languages. Labelled documents score 0.36 and more, random letters up to 0.27.
MIN_SCORE = 0.28
# Below this many characters chance decides too much: clean words and noise then score alike, and only the unlikeliest texts go.
SHORT, MIN_SHORT_SCORE = 40, 0.1

_EDGE = 32
_LETTER = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
_TEXTS_AT_ONCE = 64


def gram_counts(*texts: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the texts' n-grams in order, and how often each occurs in all of them."""
    joined = f" {' '.join(t for t in texts if t)} ".lower()
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points[~_LETTER[points]] = _EDGE
    letters = points[np.append(True, (points[1:] != _EDGE) | (points[:-1] != _EDGE))]
    if len(letters) == 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    two = (letters[:-1] << 21) | letters[1:]
    three = ((two[:-1] << 21) | letters[2:])[letters[1:-1] != _EDGE]
    codes = np.concatenate([letters[letters != _EDGE], two, three])
    codes.sort()
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[first], np.diff(np.append(first, len(codes)))


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent of ordered codes, most frequent first, ties by code."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """(lang, place, gram): each language's ``size`` most frequent n-grams.

    Counts cover all rows with a language. Each task adds up its own
    documents first, so only distinct n-grams are shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for at in range(0, len(texts), _TEXTS_AT_ONCE):
                    codes, n = gram_counts(*texts.iloc[at : at + _TEXTS_AT_ONCE])
                    if len(codes):
                        yield pd.DataFrame({"lang": lang, "gram": codes, "n": n})

    counts = (
        labelled.where(F.col("lang").isNotNull()).select("lang", "text")
        .mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    # Filtering the row number itself lets each task keep only its own first ones before any are shuffled.
    return counts.withColumn("place", place).where(F.col("place") <= size).select("lang", (F.col("place") - 1).alias("place"), "gram")


def identify(text: Column, profiles: DataFrame, size: int = PROFILE_SIZE) -> Column:
    """struct(lang_pred, score) of a text column.

    ``profiles`` has ``size`` rows a language and is sent to every task. The
    score is 1 when all of the text's n-grams stand where the language has
    them and 0 when it lists none. A null text or one without letters is
    ``und`` with score 0; equal distances go to the first language by name.
    """
    rows = profiles.toPandas()
    langs = sorted(rows["lang"].unique())
    known = np.unique(rows["gram"].to_numpy(np.int64))
    places = np.full((len(known) + 1, max(1, len(langs))), -1, np.int64)  # the last row: n-grams no language lists
    for i, lang in enumerate(langs):
        own = rows[rows["lang"] == lang]
        places[np.searchsorted(known, own["gram"].to_numpy(np.int64)), i] = own["place"].to_numpy(np.int64)

    def nearest(text: str | None) -> tuple[str, float]:
        top = ranked(*gram_counts(text), size)
        if not len(top) or not langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(known, top)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != top)] = len(known)
        listed = places[at]
        apart = np.where(listed < 0, size, np.abs(listed - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return langs[best], 1.0 - float(apart[best]) / (size * len(top))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([nearest(t) for t in texts], columns=["lang_pred", "score"])
        release()

    return predict(text)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a key's text leaves this remainder; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language from profiles of three quarters of them."""
    docs = documents(spark, source_dir).withColumn("held_out", in_fold("doc_id", 4, 2))
    found = identify(F.col("text"), learn_profiles(docs.where(~F.col("held_out"))))
    return docs.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score")


def keep_natural_language(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Documents in one of the labelled languages, columns unchanged.

    Drops those without letters and those whose letters resemble none of the
    languages the table itself is labelled with. Texts of under ``SHORT``
    characters stay from ``MIN_SHORT_SCORE`` on. A table without any label gives
    nothing to compare with and stays as it is.
    """
    profiles = written(learn_profiles(docs), "language-profiles")
    if profiles.isEmpty():
        return docs
    found = identify(F.col("text"), profiles)
    least = F.when(F.length("text") < SHORT, min(min_score, MIN_SHORT_SCORE)).otherwise(min_score)
    kept = docs.withColumn("_found", found).where((F.col("_found.lang_pred") != UNDETERMINED) & (F.col("_found.score") >= least))
    return kept.drop("_found")
