"""Readers for the recorded tables in a data directory, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from feedloom import schemas
from feedloom.plans.sizing import repartition_if_needed

TABLE_SCHEMAS = {
    "ticks": schemas.TICK_SCHEMA,
    "ticker_frames": schemas.RAW_MESSAGE_SCHEMA,
    "ticker_archive": schemas.to_ddl({"id": "bigint", **schemas.ARCHIVE_FIELDS}),
    "archive_lines": "line_no bigint, line_text string",
    "timeline_statuses": schemas.STATUS_SCHEMA,
    "post_log": schemas.POST_LOG_SCHEMA,
    "lookup_requests": schemas.LOOKUP_REQUEST_SCHEMA,
    "firehose_messages": schemas.FIREHOSE_MESSAGE_SCHEMA,
    "code_events": schemas.RAW_MESSAGE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
    sequence_col, *other_cols = df.columns
    return repartition_if_needed(df, sequence_col) if "payload" in other_cols else df
