"""CLI for the corpus jobs: ``python -m panelcast.llm <job> --data <folder> --output <table>``."""

import argparse
from collections.abc import Sequence

from panelcast.llm import queries
from panelcast.session import get_session
from panelcast.sources.tables import write_table

JOBS = [
    queries.personal_data,
    queries.secret_scan,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.line_dedup,
    queries.near_duplicate_groups,
    queries.document_sketches,
    queries.benchmark_leaks,
    queries.formatted_conversations,
    queries.source_mix,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="panelcast.llm", description="Prepare a text corpus on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder that holds the tables of the corpus",
        )
        subparser.add_argument(
            "--output", required=True, help="where to write the result as Parquet"
        )
        subparser.add_argument(
            "--master", help="such as local[8]; leave out under spark-submit"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    write_table(args.job(get_session(args.master), args.data), args.output)


if __name__ == "__main__":
    main()
