"""Run one job from the command line.

    python -m lapsewatch customers.customer_features /data/retail
    python -m lapsewatch training.train_churn_model /data/retail
    python -m lapsewatch streaming.features.streaming_customer_features /data/retail --write /out/features

The job is ``<module>.<function>`` under ``lapsewatch.plans``, or
``streaming.<module>.<function>`` for stream jobs. The result is shown, or
written as Parquet with ``--write``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lapsewatch", description="Run one lapsewatch job over a data folder.")
    parser.add_argument("job", help="<module>.<function>, e.g. customers.customer_features")
    parser.add_argument("data", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--write", help="write the result as Parquet to this path instead of printing")
    args = parser.parse_args(argv)

    module_name, _, function = args.job.rpartition(".")
    package = "lapsewatch" if module_name.startswith("streaming.") else "lapsewatch.plans"
    job = getattr(importlib.import_module(f"{package}.{module_name}"), function)

    spark = SparkSession.builder.appName(f"lapsewatch {args.job}").getOrCreate()
    result = job(spark, args.data)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
