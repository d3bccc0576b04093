"""Run one corpus job and save its result as Parquet."""

import argparse

from civiclean.llm import queries
from civiclean.session import build_session

JOBS = (
    queries.document_languages,
    queries.url_verdicts,
    queries.pages_without_boilerplate,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.document_likelihoods,
    queries.word_pair_duplicates,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser("civiclean.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument("source", help="the folder with the corpus tables")
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
