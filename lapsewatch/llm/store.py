"""Tables that operators write between stages.

Reading back a written table cuts the lineage: a lost executor costs the
tasks that were running, not the stages before. Tables go to the folder all
executors share (see :func:`lapsewatch.session.shared_dir`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.session import shared_dir
from lapsewatch.sources.tables import read_table


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder and read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")
