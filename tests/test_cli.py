"""Tests that the CLI dispatches to jobs with the correct arguments."""

import json
from datetime import timedelta

import pytest

from feedloom import cli
from feedloom.sources.topics import open_topic
from tests.building import timestamp_at, make_frame, messages, make_ticker, values


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda *_: spark)
    return lambda command: cli.main(command.split())


@pytest.mark.parametrize("job", cli.COMMANDS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_to_declared_types():
    parsed = cli.build_parser().parse_args(
        "keep-candles --source a --table b --checkpoint c --bar 0.5 --source-options x=1=2".split()
    )
    assert (parsed.bar, parsed.source_options) == (
        timedelta(milliseconds=500),
        [("x", "1=2")],
    )


def test_streaming_job_uses_cli_options(spark, run, tmp_path):
    frames = [
        make_frame(make_ticker(price="1"), second=0),
        make_frame(make_ticker(price="3"), second=9),
    ]
    open_topic(spark, f"{tmp_path}/ticker").append(messages(spark, frames))
    options = (
        f"--output {tmp_path}/out --checkpoint {tmp_path}/job --size 10 --slide 10"
    )
    assert run(f"publish-moving-average --source {tmp_path}/ticker {options}") == 0
    assert run(f"flush-moving-average {options}") == 0
    ((topic, payload),) = values(
        open_topic(spark, f"{tmp_path}/out").scan(), "topic", "payload"
    )
    assert (topic, json.loads(payload)["ma10s"]) == ("A-ma10s", 2)


def test_query_prints_or_writes_results(spark, run, data_dir, tmp_path, capsys):
    assert run(f"query --name top_posts --data-dir {data_dir}") == 0
    assert "favourites_count" in capsys.readouterr().out
    assert (
        run(f"query --name top_posts --data-dir {data_dir} --output {tmp_path}/top")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10


def test_missing_input_fails_with_one_line_error(run, tmp_path, capsys):
    assert run(f"preview-archive --archive {tmp_path}/nothing") == 1
    assert (
        capsys.readouterr().err == f"feedloom: archive not found: {tmp_path}/nothing\n"
    )


def test_market_board_reads_stored_tables(spark, run, tmp_path, capsys):
    frames = [
        make_frame(make_ticker("OLD")),
        make_frame(make_ticker(price="1"), second=400),
        make_frame(make_ticker(price="3"), second=520),
    ]
    open_topic(spark, f"{tmp_path}/ticker").append(messages(spark, frames))
    for job, table_name in [("keep-latest-quotes", "q"), ("keep-candles", "c")]:
        assert (
            run(
                f"{job} --source {tmp_path}/ticker --table {tmp_path}/{table_name} --checkpoint {tmp_path}/{job}"
            )
            == 0
        )
    table_options = f"--quote-table {tmp_path}/q --candle-table {tmp_path}/c"
    assert (
        run(f"market-board {table_options} --as-of {timestamp_at(530).isoformat()}")
        == 0
    )
    rows_by_product = {
        row["product_id"]: row
        for row in map(json.loads, capsys.readouterr().out.splitlines())
    }
    assert rows_by_product["OLD"]["candles"] == []
    assert (
        rows_by_product["A"]["price"],
        [bar["close"] for bar in rows_by_product["A"]["candles"]],
    ) == ("3", [1, None, 3])
    assert run(f"compact-table --kind quotes --table {tmp_path}/q") == 0
    assert (
        run(
            f"export-table --kind quotes --table {tmp_path}/q --output {tmp_path}/plain"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/plain").count() == 2
