"""Where jobs keep the tables, models and stream progress they write.

Everything a job writes goes below one shared folder, the one named by
``spark.checkpoint.dir``, which every executor can reach. Inside it each data
folder has a place of its own that depends on its address alone: new files in
the data never move a stream's progress, a saved model or the run records.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables.

    A local session (a laptop or a test) that leaves ``spark.checkpoint.dir``
    unset gets a temporary folder, registered for the rest of the session. On
    a cluster that would scatter tables over the executors' own disks, so
    there an unset folder is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not root:
        if not context.master.split("[")[0] == "local":
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lapsewatch-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def workspace(spark: SparkSession, source_dir: str) -> str:
    """Folder for everything derived from the tables in ``source_dir``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    address = files.makeQualified(path).toString()
    return f"{shared_dir(spark)}/lapsewatch/{hashlib.sha1(address.encode()).hexdigest()[:12]}"


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Stable location of a derived table (replaced when its job reruns)."""
    return f"{workspace(spark, source_dir)}/{name}"


def scratch_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """A location of this run alone, for tables that a job reads several times."""
    return f"{workspace(spark, source_dir)}/runs/{name}-{uuid.uuid4().hex[:12]}"
