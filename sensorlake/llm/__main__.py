"""Apply one corpus operator to a whole table of a data folder, and write its report as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sensorlake.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the `sensorlake.llm.jobs` job selected by the command-line arguments."""
    parser = ArgumentParser(prog="python -m sensorlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if "data_dir" in inspect.signature(job).parameters and job is not jobs.table:
            subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
            subparser.add_argument("data_dir", help="the folder of datasets")
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"corpus {args.job.__name__}").getOrCreate()
    args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
