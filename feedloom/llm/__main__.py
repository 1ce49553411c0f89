"""Run one of the corpus queries and write its result: ``python -m feedloom.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from feedloom.llm import queries
from feedloom.session import start_session

JOBS = (
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.near_duplicate_classes,
    queries.byte_pair_ids,
    queries.byte_pair_digests,
    queries.chat_examples,
    queries.document_fingerprints,
    queries.personal_data_spans,
    queries.language_predictions,
    queries.word_piece_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedloom.llm")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder that holds the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = start_session(f"feedloom-{options.job.__name__}", options.master)
    options.job(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
