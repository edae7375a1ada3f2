"""Command-line interface for the training-data jobs: `python -m blotter.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from blotter.catalog import get_module_jobs, get_job_description
from blotter.cli import parse_parameters
from blotter.llm import jobs
from blotter.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on the tables in a data directory and write the result as Parquet."""
    available_jobs = get_module_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog="blotter.llm",
        epilog="\n".join(
            f"{name:<20}{get_job_description(job)}"
            for name, job in available_jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=available_jobs, metavar="NAME", help="one of the jobs below"
    )
    parser.add_argument(
        "--data", required=True, metavar="URI", help="folder of the input tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="URI", help="new folder for the result"
    )
    parser.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    args = parser.parse_args(argv)

    job = available_jobs[args.name]
    spark = SparkSession.getActiveSession() or build_session()
    job(spark, args.data, **parse_parameters(job, args.set)).write.parquet(args.output)


if __name__ == "__main__":
    main()
