"""Run one corpus job over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from meterhouse.llm.queries import JOBS
from meterhouse.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser("python -m meterhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        job_parser.add_argument(
            "--source",
            required=True,
            help="folder with the tables documents and benchmark",
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(create_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
