"""Shared readers that prepare the recorded tables as query inputs."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import posts, ticks
from feedloom.sources.tables import read_table


def read_priced_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ticks that have a product and a price, for queries that do not need the trade timestamp."""
    return ticks.filter_priced_ticks(read_table(spark, data_dir, "ticks")).drop("ts")


def read_timestamped_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ticks that have a product, a price and a timestamp."""
    return ticks.filter_timestamped_ticks(read_table(spark, data_dir, "ticks"))


def read_post_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all deliveries of validated posts, converting epoch columns to timestamps."""
    return posts.convert_epochs_to_timestamps(read_table(spark, data_dir, "post_log"))
