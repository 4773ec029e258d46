"""Run one batch job and write its result as Parquet.

    python -m blotter analytics.district_alerts /data/feed /data/out/alerts days=7
    python -m blotter analytics.window_category_counts /data/feed /data/out/counts

The job is named ``<module>.<function>`` from :mod:`blotter.plans`; keyword
parameters of the job (``days``, ``threshold``) can follow as ``name=value``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

_PARAMETERS = {"days": int, "threshold": float}


def resolve(job: str):
    module_name, _, function_name = job.partition(".")
    module = importlib.import_module(f"blotter.plans.{module_name}")
    return getattr(module, function_name)


def run(spark: SparkSession, job: str, data_dir: str, output: str, params: list[str]) -> int:
    kwargs = {}
    for item in params:
        name, _, value = item.partition("=")
        if name not in _PARAMETERS:
            raise SystemExit(f"unknown parameter {name!r}; known: {sorted(_PARAMETERS)}")
        kwargs[name] = _PARAMETERS[name](value)
    result = resolve(job)(spark, data_dir, **kwargs)
    result.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output).count()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, e.g. analytics.district_alerts")
    parser.add_argument("data_dir", help="folder holding the feed's tables as Parquet")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("params", nargs="*", help="job parameters as name=value")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"blotter {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    rows = run(spark, args.job, args.data_dir, args.output, args.params)
    print(f"{args.job}: {rows} rows written to {args.output}")


if __name__ == "__main__":
    main()
