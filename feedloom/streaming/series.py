"""State management for running batch price series operators on a stream.

Spark's keyed state functions pass all of a product's new ticks, unsorted, to one Python task, which
limits a hot key to one core and one task's memory. Instead, each micro-batch checkpoints a small
table of the latest ticks per product. The next micro-batch prepends them to its input and applies
the regular batch operator. Every batch is therefore processed in parallel inside the JVM, and
streaming results always match batch results.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.operators.ticks import get_latest_ticks, number_ticks
from feedloom.sources.locations import EntryStore
from feedloom.streaming.run import Batch, Run, cached

_MIN_POSITION = -(2**63)
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


class Handover:
    """A table in a job's checkpoint that carries state between micro-batches.

    Each batch writes its own version, so a replayed batch starts from the same state.
    """

    def __init__(self, spark: SparkSession, run: Run, name: str):
        self._versions = EntryStore(spark, f"{run.checkpoint}/{name}")

    def newest(self, before: Batch | None = None) -> str | None:
        """Return the name of the latest version, optionally limited to those before a given batch."""
        names = self._versions.folder.names()
        return max(
            (n for n in names if before is None or n < before.name), default=None
        )

    def read(self, version: str, schema: str | StructType) -> DataFrame:
        return (self._versions.folder / version).read(schema)

    def take(self, batch: Batch, schema: str | StructType) -> DataFrame | None:
        """Load the state saved by the previous batch, or return None for the first batch."""
        if batch.number == 0:
            return None
        version = self.newest(before=batch)
        if version is None:
            raise FileNotFoundError(f"state not found: {self._versions.folder.path}")
        return self.read(version, schema)

    def leave(self, version: str, df: DataFrame) -> None:
        """Save the state as ``version``, which must be a batch name or start with one."""
        self._versions.publish(version, df.write.parquet)
        self._versions.keep_only(set(self._versions.folder.names()[-3:]))


class SeriesHistory:
    """Stores the latest ``depth`` ticks per product for a job that processes batches in log order.

    If ``numbered`` is true, ticks get a ``tick_no`` that continues across batches.
    """

    def __init__(
        self, spark: SparkSession, run: Run, depth: int, numbered: bool = False
    ):
        self._tails = Handover(spark, run, "history")
        self._depth, self._numbered = depth, numbered

    @contextmanager
    def before(self, new_ticks: DataFrame, batch: Batch) -> Iterator[DataFrame]:
        """Yield the batch's ticks with the history prepended, then save the updated history.

        An operator that needs ``depth`` preceding ticks therefore emits rows only for the new ticks.
        """
        if self._numbered:
            new_ticks = new_ticks.withColumn("step", F.lit(1).cast("bigint"))
        history = self._tails.take(batch, new_ticks.schema)
        with ExitStack() as stack:
            series = stack.enter_context(
                cached(new_ticks if history is None else new_ticks.union(history))
            )
            if self._numbered:
                series = stack.enter_context(
                    cached(number_ticks(series, step=F.col("step")))
                )
            yield series
            self._tails.leave(
                batch.name,
                _get_latest_ticks(series, self._depth, self._numbered).select(
                    new_ticks.columns
                ),
            )

    def shortened(self, series: DataFrame, depth: int) -> DataFrame:
        """Trim a series from :meth:`before` to ``depth`` ticks of history, for operators with a shorter lookback."""
        if depth >= self._depth:
            return series
        min_seq = _MIN_POSITION + self._depth - depth
        return series.where(F.col("seq").isNull() | (F.col("seq") >= min_seq))


def _get_latest_ticks(series: DataFrame, depth: int, numbered: bool) -> DataFrame:
    # Each stream has its own session, so set this here to let tasks keep only their latest ticks before the shuffle.
    conf = series.sparkSession.conf
    conf.set(
        _WINDOW_GROUP_LIMIT_CONF, max(depth, int(conf.get(_WINDOW_GROUP_LIMIT_CONF)))
    )
    # Positions can repeat across Kafka partitions. Deduplicate, or rows beyond ``depth`` would be emitted again.
    latest_ticks = get_latest_ticks(series, depth).dropDuplicates(["product_id", "seq"])
    if numbered:
        # The step of the oldest retained tick also counts all earlier ticks.
        previous_tick_no = F.lag("tick_no", 1, 0).over(
            Window.partitionBy("product_id").orderBy("seq")
        )
        latest_ticks = latest_ticks.withColumn(
            "step", F.col("tick_no") - previous_tick_no
        )
    # Rebase seq so the history sorts before later arrivals, even those from a log with lower positions.
    return latest_ticks.withColumn("seq", F.lit(_MIN_POSITION + depth) - F.col("age"))
