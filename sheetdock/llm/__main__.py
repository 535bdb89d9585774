"""Run a training data job on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sheetdock.llm import jobs
from sheetdock.plans.registry import get_job_options, get_job_summary
from sheetdock.scratch import scratch_scope
from sheetdock.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m sheetdock.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for job in jobs.ALL_JOBS:
        summary = get_job_summary(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder of the input tables, each as <name>.parquet"
        )
        subparser.add_argument("out", help="new folder for the result")
        for option in get_job_options(job):
            subparser.add_argument(
                f"--{option}", help=f"folder of the {option}; default: a new one"
            )
        subparser.set_defaults(run=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    job_options = {
        option: getattr(args, option) for option in get_job_options(args.run)
    }
    with scratch_scope(spark):
        args.run(spark, args.data_dir, **job_options).write.parquet(args.out)


if __name__ == "__main__":
    main()
