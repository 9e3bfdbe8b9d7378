"""Run a corpus job over stored tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from windrow.llm import jobs
from windrow.session import get_session

JOBS = (
    jobs.line_quality,
    jobs.exact_dedup,
    jobs.simhash_dedup,
    jobs.license_scan,
    jobs.secret_scan,
    jobs.toxicity_scores,
    jobs.bpe_round_trip,
    jobs.sequence_packing,
    jobs.warc_archive,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m windrow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        job_parser.add_argument(
            "--result", required=True, help="a new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(get_session(), args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
