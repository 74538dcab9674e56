"""Run one corpus job over a data folder and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from addonkeys.llm import jobs
from addonkeys.session import build_session

_JOBS = (
    jobs.url_verdicts,
    jobs.document_languages,
    jobs.quality_scores,
    jobs.secret_findings,
    jobs.simhash_duplicates,
    jobs.repeated_passages,
    jobs.embedding_duplicates,
    jobs.embedding_neighbours,
    jobs.source_mix,
    jobs.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="addonkeys.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0].replace("``", "")
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the Parquet tables"
        )
        subparser.add_argument("--out", required=True, help="new folder to write to")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
