"""Queries over the recorded change feed."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import firehose
from feedloom.queries.workspace import Workspace
from feedloom.sources.tables import read_table, table_path
from feedloom.streaming import firehose as jobs


def resolve_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each create operation with the matching record from its commit."""
    return firehose.resolve_records(
        read_table(spark, data_dir, "firehose_messages")
    ).selectExpr(
        "seq",
        "op_pos",
        "repo",
        "path",
        "cid",
        "record.type AS record_type",
        "record.text",
        "record.json AS record_json",
    )


def classify_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct create and delete operations for posts, reposts, likes and follows."""
    operations = firehose.classify_ops(read_table(spark, data_dir, "firehose_messages"))
    return operations.drop("record", "repo").distinct()


def group_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each commit's created and deleted records by type."""
    return firehose.group_ops(read_table(spark, data_dir, "firehose_messages"))


def firehose_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's resume cursor and the number of commits that would be replayed."""
    return firehose.get_resume_point(read_table(spark, data_dir, "firehose_messages"))


def approx_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors creating and deleting each record type."""
    return firehose.count_active_authors(
        read_table(spark, data_dir, "firehose_messages")
    )


def firehose_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and languages of every post created in the recorded feed."""
    workspace = Workspace(spark)
    feed_path = table_path(data_dir, "firehose_messages")
    jobs.collect_new_posts(
        spark, feed_path, workspace / "posts", workspace.run()
    ).awaitTermination()
    return workspace.rows("posts", jobs.NEW_POST_SCHEMA)


def firehose_live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that still exist at the end of the feed."""
    workspace = Workspace(spark)
    feed_path = table_path(data_dir, "firehose_messages")
    jobs.keep_live_records(
        spark, feed_path, workspace / "records", workspace.run()
    ).awaitTermination()
    return jobs.read_live_records(spark, workspace / "records")
