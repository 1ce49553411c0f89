"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.json_text import to_json_message
from feedloom.ml import training
from feedloom.queries.catalog import QUERIES
from feedloom.session import start_session
from feedloom.streaming import (
    archive,
    averages,
    firehose,
    learning,
    market,
    serving,
    social,
    transport,
)
from feedloom.streaming.run import print_lines


def query(
    spark: SparkSession,
    name: Literal[*QUERIES],
    data_dir: str,
    output: str | None = None,
) -> None:
    """Run a predefined query on a directory of recorded tables and show the result or write it as Parquet."""
    result = QUERIES[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


COMMANDS = (
    transport.relay_frames,
    transport.tail_topic,
    transport.split_by_product,
    transport.consume_topics,
    transport.convert_epochs,
    transport.key_code_events,
    archive.capture_to_parquet,
    archive.capture_to_jsonl,
    archive.capture_to_database,
    archive.replay_parquet,
    archive.replay_jsonl,
    archive.replay_database,
    archive.preview_archive,
    averages.publish_moving_average,
    averages.flush_moving_average,
    averages.publish_watermarked_average,
    market.publish_rsi,
    market.publish_signals,
    market.publish_anomalies,
    market.emit_count_windows,
    market.keep_latest_quotes,
    market.keep_candles,
    market.keep_price_history,
    market.build_candle_history,
    training.train_from_topic,
    training.train_from_table,
    training.score_table,
    learning.serve_predictions,
    learning.retrain_on_batches,
    learning.learn_perceptron,
    social.ingest_timelines,
    social.store_timelines,
    social.extract_accounts,
    social.extract_posts,
    social.upsert_posts,
    social.upsert_accounts,
    social.feed_search_index,
    social.warehouse_posts,
    social.warehouse_accounts,
    social.keep_recent_posts,
    social.keep_top_posts,
    firehose.collect_new_posts,
    firehose.saved_cursor,
    firehose.keep_live_records,
    serving.market_board,
    serving.find_post,
    serving.find_accounts,
    serving.answer_lookups,
    serving.export_table,
    serving.compact_table,
    query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job to completion and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = options["job"]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    spark = start_session(f"feedloom-{job.__name__}", options["master"])
    try:
        _handle_result(job(spark, **_build_call_kwargs(job, options)))
    except (FileNotFoundError, ConnectionError) as error:
        print(f"feedloom: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedloom")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in COMMANDS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.partition("\n")[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    """Return the parameters exposed as CLI options. Keyword-only parameters are reserved for Python callers."""
    return [
        p
        for p in inspect.signature(target).parameters.values()
        if p.name != "spark" and p.kind != p.KEYWORD_ONLY
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add an option for each parameter, expanding dataclass parameters into one option per field."""
    for parameter in _get_cli_parameters(target):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        required = parameter.default is parameter.empty
        show_default = not required and isinstance(
            parameter.default, str | int | float | timedelta
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=f"default: {parameter.default}" if show_default else None,
            **_get_argument_kwargs(parameter.annotation),
        )


def _get_argument_kwargs(kind: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(kind, UnionType):
        (kind,) = set(get_args(kind)) - {NoneType}
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if kind is timedelta:
        return {
            "type": lambda text: timedelta(seconds=float(text)),
            "metavar": "SECONDS",
        }
    if kind is datetime:
        return {"type": _instant, "metavar": "ISO_TIME"}
    if get_origin(kind) is Sequence:
        return {"nargs": "+"}
    if get_origin(kind) is Literal:
        return {"choices": get_args(kind)}
    if get_origin(kind) is Mapping:
        return {"type": _pair, "nargs": "+", "metavar": "NAME=VALUE"}
    return {"type": kind}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_call_kwargs(
    target: Callable, options: Mapping[str, object]
) -> dict[str, object]:
    kwargs = {}
    for parameter in _get_cli_parameters(target):
        name, kind = parameter.name, parameter.annotation
        if dataclasses.is_dataclass(kind):
            kwargs[name] = kind(**_build_call_kwargs(kind, options))
        elif name in options:
            kwargs[name] = (
                dict(options[name]) if get_origin(kind) is Mapping else options[name]
            )
    return kwargs


def _handle_result(result: object) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        print_lines(result.select(to_json_message("*")))
    elif dataclasses.is_dataclass(result):
        for name, value in vars(result).items():
            print(f"{name}:")
            _handle_result(value)
    elif result is not None:
        print(result)
