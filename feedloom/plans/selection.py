"""Latest-row and top-N selection per key, with map-side pruning before the shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.plans import sizing


def get_latest_rows(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the latest row for each key according to ``order``, preserving any null values in it.

    Spark applies the rank limit map-side, so even a hot key shuffles only one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .where("_age = 1")
        .drop("_age")
    )


def get_top_rows(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    position: str = "seq",
) -> DataFrame:
    """Return the top ``count`` rows per key by ``order``, with a 1-based rank in column ``name``.

    ``order`` must end with the unique ``position`` column, so only exact duplicates share a rank.

    Spark applies small rank limits map-side. If the limit is too large for that, or the remaining
    rows would still overload one task, a salted ranking stage prunes them first.
    """

    def select_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.dense_rank().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn(name, rank).where(F.col(name) <= count)

    map_side_limit = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    num_partitions = sizing.get_shuffle_partitions(df)
    if count > map_side_limit or sizing.has_many_partitions(df):
        num_salts = (
            num_partitions if count > map_side_limit else math.isqrt(num_partitions)
        )
        df = select_top_n(df, *keys, F.pmod(F.xxhash64(position), F.lit(num_salts)))
    return select_top_n(df, *keys)
