"""Command-line interface: `python -m drivetrace.llm JOB --data FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from drivetrace.llm import jobs
from drivetrace.session import build_session
from drivetrace.sources.sinks import write_table

JOBS = (
    jobs.quality_scores,
    jobs.quality_verdicts,
    jobs.secret_spans,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.pages_without_boilerplate,
    jobs.repeated_passages,
    jobs.source_mix,
    jobs.shard_layout,
    jobs.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to OUTPUT/JOB."""
    parser = argparse.ArgumentParser(
        prog="drivetrace.llm",
        description="Jobs that prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", default=".", help="folder that holds NAME.parquet for each table"
        )
        subparser.add_argument("--output", required=True, help="folder for the result")
        subparser.add_argument(
            "--master",
            help="Spark master; by default the one that Spark is configured with",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(build_session(args.master), args.data)
    write_table(result_df, args.output, args.job.__name__)


if __name__ == "__main__":
    main()
