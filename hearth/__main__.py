"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files hearth.zip -m hearth plans.quantile_jobs.price_quartile_bands \\
        /data/register /data/results/price_quartile_bands

The job is named by its module path under ``hearth`` and function name; it is
called with the session and the tables folder, and its DataFrame is written to
the output folder (overwriting it).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hearth", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under hearth, e.g. plans.model_jobs.compare_classifiers_cv")
    parser.add_argument("tables_dir", help="folder holding price_paid.parquet and the other tables")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    if not module_name.startswith("plans."):
        parser.error("jobs live under hearth.plans")
    job = getattr(importlib.import_module(f"hearth.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"hearth {function_name}").getOrCreate()
    job(spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
