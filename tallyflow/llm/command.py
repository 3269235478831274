"""Command-line runner for corpus jobs."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyflow.session import get_spark_session
from tallyflow.sources.files import Folder
from tallyflow.sources.scratch import scratch_scope

Job = Callable[[SparkSession, str], DataFrame]


def run_job(jobs: Mapping[str, Job], argv: Sequence[str] | None = None) -> None:
    """Run the job named in the arguments (or the only job) and write its result as Parquet."""
    parser = argparse.ArgumentParser()
    parser.set_defaults(name=next(iter(jobs)))
    if len(jobs) > 1:
        parser.add_argument("name", choices=jobs, metavar="NAME", help=", ".join(jobs))
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="the folder of tables"
    )
    parser.add_argument("--output", required=True, metavar="PATH", help="a new folder")
    args = parser.parse_args(argv)

    spark = get_spark_session()
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    with scratch_scope(spark):
        jobs[args.name](spark, args.data).write.parquet(args.output)
