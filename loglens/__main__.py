"""Run one job over a folder of tables and store its result as Parquet.

    python -m loglens plans.visitors.web_top_users /data/tables /data/out --param k=20

    spark-submit --py-files loglens.zip loglens/__main__.py \\
        plans.access_log.log_status_counts s3://bucket/tables s3://bucket/reports/status

The job is named by its module path under `loglens` and its function name; it
must take (spark, data_dir, **params). Parameter values are read as integers
when they look like integers and as text otherwise. The output folder must not
exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def resolve(job: str):
    """'plans.access_log.log_status_counts' -> the function."""
    module_path, _, name = job.rpartition(".")
    if not module_path:
        raise ValueError(f"job must be module.function, not {job!r}")
    module = importlib.import_module(f"loglens.{module_path}")
    return getattr(module, name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function under loglens, e.g. plans.access_log.log_top_hosts")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("out", help="new folder for the result (Parquet)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, repeatable")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"loglens {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("error").parquet(args.out)


if __name__ == "__main__":
    main()
