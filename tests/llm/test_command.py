"""Test that the CLI writes a job's output."""

from feedloom.llm import __main__ as command
from feedloom.llm.queries import read_corpus_table


def test_writes_one_example_per_assistant_turn(spark, monkeypatch, small_dir, tmp_path):
    monkeypatch.setattr(command, "start_session", lambda *_: spark)
    command.main(
        ["chat-examples", "--data-dir", small_dir, "--output", f"{tmp_path}/examples"]
    )
    replies_df = read_corpus_table(spark, small_dir, "conversations").where(
        "role = 'assistant'"
    )
    assert spark.read.parquet(f"{tmp_path}/examples").count() == replies_df.count() > 0
