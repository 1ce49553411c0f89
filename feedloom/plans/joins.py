"""Joins that handle key skew on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.columns import unique_column_name
from feedloom.plans import sizing


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute them across partitions.

    The salt is a hash of ``spread_by``. Lookup rows are replicated only for the salts that occur
    with their key in ``df``, which avoids unnecessary copies of rare keys.
    """
    salt_col = unique_column_name("_salt", df, lookup_df)
    salted_df = df.withColumn(
        salt_col,
        F.pmod(F.xxhash64(*spread_by), F.lit(sizing.get_shuffle_partitions(df))),
    )
    salted_lookup_df = (
        salted_df.select(*keys, salt_col).distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, salt_col], how).drop(salt_col)


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = ("seq",),
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, otherwise a salted join.

    ``lookup_df`` must have one narrow row per key. The size check counts it, so it should be materialized.
    """
    if sizing.fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, spread_by, how)
