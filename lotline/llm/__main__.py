"""Run a corpus job over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lotline.llm import queries
from lotline.session import build_session
from lotline.sources.scratch import releasing_scratch

_JOBS = (
    queries.document_languages,
    queries.simhash_groups,
    queries.personal_data,
    queries.mixing_rates,
    queries.packed_pieces,
    queries.stored_tokens,
    queries.url_verdicts,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="lotline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="a folder of <table>.parquet")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
        if job is queries.stored_tokens:
            subparser.add_argument("folder", help="a new folder for the token store")
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    with releasing_scratch():
        job(
            SparkSession.getActiveSession() or build_session(), **options
        ).write.parquet(output)


if __name__ == "__main__":
    main()
