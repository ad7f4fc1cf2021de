"""Run one job from the command line.

    python -m eligo eligo.plans.decisions:eligibility_decisions /data/folder --out /data/gold/decisions
    spark-submit --py-files eligo.zip -m eligo ...   (cluster: the session comes from spark-submit)

The job is ``module:function`` taking ``(spark, folder)``; its result is
written as Parquet to ``--out`` or its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eligo", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module:function taking (spark, folder)")
    parser.add_argument("folder", help="data folder with the landed tables")
    parser.add_argument("--out", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--local", metavar="CORES", help="run a local session with this many cores")
    args = parser.parse_args(argv)

    if args.local:
        from eligo.session import local_session

        spark = local_session(cores=args.local)
    else:
        spark = SparkSession.builder.appName("eligo").getOrCreate()
    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), function_name)
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
