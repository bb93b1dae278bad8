"""The corpus pipeline: raw documents to token ids, one written table per stage.

Each stage reads what its predecessor kept. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.language import keep_natural_language
from lapsewatch.llm.line_dedup import drop_shared_lines
from lapsewatch.llm.mixing import replicate, source_rates
from lapsewatch.llm.near_dedup import keep_one_of_each
from lapsewatch.llm.piece_codec import encode_documents
from lapsewatch.llm.store import documents, written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the table is labelled with."""
    return keep_natural_language(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that three or more documents share, except in the last of them."""
    left = drop_shared_lines(docs).withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))
    return left.select(*docs.columns)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources meet their target shares, in random order."""
    return replicate(docs, source_rates(docs)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids."""
    return encode_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("line dedup", dedup_lines),
    ("near-duplicate removal", dedup_documents),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
