"""Run one job from the command line.

    spark-submit --py-files txrisk.zip txrisk/__main__.py JOB DATA_DIR [--output PATH] [--show N]
    python -m txrisk JOB DATA_DIR [--output PATH] [--show N]

JOB is the name of a job function in ``txrisk.plans`` (for example
``evaluation_report`` or ``feature_stream``). The result is written as
Parquet to ``--output`` (overwritten) or ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ("evaluation_jobs", "monitoring_jobs", "transaction_jobs", "message_jobs", "model_jobs",
                "scoring_jobs", "stream_jobs", "trend_jobs", "registry_jobs")


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"txrisk.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="txrisk", description="Run one txrisk job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result as Parquet here (overwritten)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"txrisk-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
