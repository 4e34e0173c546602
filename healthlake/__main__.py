"""Run one job from the command line.

    python -m healthlake JOB SOURCE_DIR [--format csv] [--show N] [--out PATH]

JOB is a job name such as ``build_model`` or ``smoking_by_general_health``;
SOURCE_DIR holds the yearly extracts and the codebook, as Parquet or CSV.  The result is shown,
or written as Parquet to PATH.  Spark settings come from the usual
spark-submit / spark-defaults configuration.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from healthlake.plans import (
    analyses, audit, breaks, checks, combinations, copied, explore, factors, fieldwork, growth, imputation, labels, margins,
    pairs, respondents, risk, safe_counts, states, views, weights, workflow,
)
from healthlake.sources.extracts import FORMAT_SETTING
from healthlake.streaming import jobs as streaming

JOB_MODULES = (
    workflow, checks, explore, pairs, analyses, views, states, fieldwork, factors, labels, respondents, audit, growth, risk, streaming,
    weights, margins, safe_counts, combinations, breaks, imputation, copied,
)


def find_job(name: str):
    """The job function called ``name`` in one of the job modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and job.__module__ == module.__name__:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="healthlake", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--format", choices=("parquet", "csv"), help="format of the extracts (default: the session's setting, else parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this path instead")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"healthlake {args.job}").getOrCreate()
    if args.format:
        spark.conf.set(FORMAT_SETTING, args.format)
    result = job(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
