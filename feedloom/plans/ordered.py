"""Skew-resistant window functions that distribute long series across tasks.

``Window.partitionBy(key)`` sorts each key in a single task, and market data has few, heavily skewed keys.
These functions split a series into blocks, evaluate the window within each block, and propagate only a
small summary of each block to later blocks. The results match those of a regular window.
With many shuffle partitions, blocks are also grouped so that no single task processes all the summaries.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedloom.plans import ranges, sizing
from feedloom.sources.locations import materialize

_BLOCKS_PER_GROUP = 4096


class BlockLayout(NamedTuple):
    """Block index expression (``number``), block count (``length``) and required task count (``tasks``)."""

    number: Column
    length: int = 1
    tasks: int | None = None

    @property
    def cells(self) -> int:
        """Number of tasks across which the keys of one block are distributed."""
        return max((self.tasks or 1) // self.length, 1)


def plan_blocks(rows: DataFrame, position: str, weight: int = 1) -> BlockLayout:
    """Return a layout that splits rows into blocks with similar row counts.

    Each row counts as ``weight`` narrow rows, so wide rows get smaller blocks and more tasks.
    """
    return _plan_quantile_blocks(rows, position, weight) or BlockLayout(F.lit(0))


def _plan_quantile_blocks(
    rows: DataFrame, position: str, weight: int = 1
) -> BlockLayout | None:
    """Plan block boundaries at quantiles of ``position``, or return None if one block is enough.

    Counting is skipped when the estimated size in bytes does not exceed the target rows per block.
    """
    rows_per_block = max(sizing.size(rows, "blockRows") // weight, 1)
    if sizing.estimate_size_bytes(rows.select(position)) <= rows_per_block:
        return None
    if (
        partitioning := ranges.compute_block_index(rows, position, rows_per_block)
    ) is None:
        return None
    block_index, num_blocks = partitioning
    return BlockLayout(
        block_index,
        num_blocks,
        sizing.tasks_for(rows, num_blocks * rows_per_block * weight),
    )


def with_history(
    rows: DataFrame,
    lookback: int,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    key: str = "product_id",
    position: str = "seq",
    keep_warmup: bool = False,
) -> DataFrame:
    """Add columns computed from each row and up to ``lookback`` preceding rows with the same key.

    ``compute`` adds the columns using the supplied window and must preserve all rows and columns. The
    first ``lookback`` rows of each key lack a full history and are dropped unless ``keep_warmup`` is set.
    Positions must be unique within a key.

    For most rows, the lookback fits within their own block. The first rows of each block are instead
    computed in a coarser pass over only the first and last ``lookback`` rows of each block.
    """
    base_layout = _plan_quantile_blocks(rows, position)
    layouts, tasks = ([base_layout], base_layout.tasks) if base_layout else ([], None)
    if layouts and sizing.has_many_partitions(rows):
        num_groups = math.ceil(base_layout.length / _BLOCKS_PER_GROUP)
        layouts.append(
            BlockLayout(
                F.expr(f"_cell div {base_layout.cells * _BLOCKS_PER_GROUP}"),
                num_groups,
                tasks,
            )
        )
    has_history = F.col("_place") > lookback
    # _due flags rows that no pass has computed yet. Other rows only provide lookback history.
    rows = rows.withColumn("_due", F.lit(True))
    results = []
    for layout in layouts:
        window = Window.partitionBy(key, "_cell").orderBy(position)
        rows = _repartition_by_block(rows, key, layout)
        rows = rows.withColumn("_place", F.row_number().over(window))
        results.append(compute(rows, window).where(has_history))
        rows = (
            rows.withColumn("_at_end", F.lead(position, lookback).over(window).isNull())
            .where(~has_history | F.col("_at_end"))
            .withColumn("_due", F.col("_due") & ~has_history)
            .drop("_at_end")
        )
    window = Window.partitionBy(key).orderBy(position)
    rows = sizing.repartition_by_keys(rows, tasks, key)
    remaining = compute(rows.withColumn("_place", F.row_number().over(window)), window)
    results.append(remaining if keep_warmup else remaining.where(has_history))
    return (
        reduce(DataFrame.unionByName, results)
        .where("_due")
        .drop("_due", "_cell", "_place")
    )


def _repartition_by_block(rows: DataFrame, key: str, layout: BlockLayout) -> DataFrame:
    """Add ``_cell``, an id combining the block index and the key's hash bucket.

    If the layout sets a task count, cells are assigned to partitions round-robin to spread out hot keys.
    """
    cell_id = layout.number * layout.cells + F.pmod(
        F.xxhash64(key), F.lit(layout.cells)
    )
    rows = rows.withColumn("_cell", cell_id.cast("int"))
    return rows.repartitionById(layout.tasks, "_cell") if layout.tasks else rows


def with_lags(rows: DataFrame, window: WindowSpec, name: str, count: int) -> DataFrame:
    """Add lags 1 to ``count`` of column ``name``, named as in :func:`get_lag_column_names`."""
    lags = {
        f"_{name}{offset}": F.lag(name, offset).over(window)
        for offset in range(1, count + 1)
    }
    return rows.withColumns(lags)


def get_lag_column_names(name: str, count: int) -> list[str]:
    """Return the column names added by :func:`with_lags`, oldest first, followed by ``name``."""
    return [*(f"_{name}{offset}" for offset in range(count, 0, -1)), name]


def number_rows(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    order: Sequence[Column | str],
    layout: BlockLayout | Column,
    step: Column | None = None,
    total: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Number the rows of each non-null key by ``order``, starting at 1.

    The block index in ``layout`` must be non-decreasing in that order. Each row increments the number
    by ``step`` (default 1). ``total`` names an extra column for each key's final number and requires
    ``keys``. If ``limit`` is set, only rows up to that number are returned and later blocks are pruned early.
    """
    step = F.lit(1) if step is None else step
    layout = layout if isinstance(layout, BlockLayout) else BlockLayout(layout)
    rows = rows.withColumn("_block", layout.number)
    summaries = _summarize_blocks(rows, keys, F.sum, step).fillna({"_earlier": 0})
    if total:
        totals = summaries.groupBy(*keys).agg(
            F.max(F.col("_earlier") + F.col("_own")).alias(total)
        )
        summaries = summaries.join(totals, list(keys))
    if limit is not None:
        summaries = materialize(summaries.where(F.col("_earlier") < limit))
        if sizing.fits_broadcast(summaries):
            rows = rows.join(F.broadcast(summaries), [*keys, "_block"], "left_semi")
    rows, running_window = _join_summaries(rows, summaries, keys, order, layout.tasks)
    rows = rows.withColumn(name, F.col("_earlier") + F.sum(step).over(running_window))
    if limit is not None:
        rows = rows.where(F.col(name) <= limit)
    return rows.drop("_block", "_own", "_earlier")


def number_sorted(
    rows: DataFrame, name: str, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Number rows by a total order with no natural block boundaries, such as a string sort.

    Range partitions are used as blocks. Spark resamples their bounds on every evaluation, so the
    rows are materialized together with their partition id.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    return number_rows(
        materialize(partitioned), name, keys, order, F.col("_range")
    ).drop("_range")


def with_running_max(
    rows: DataFrame, name: str, value: Column, position: str = "seq"
) -> DataFrame:
    """Add the global running maximum of ``value``, including the current row."""
    layout = plan_blocks(rows, position)
    rows = rows.withColumn("_block", layout.number)
    rows, running_window = _join_summaries(
        rows, _summarize_blocks(rows, [], F.max, value), [], [position], layout.tasks
    )
    running_max = F.greatest("_earlier", F.max(value).over(running_window))
    return rows.withColumn(name, running_max).drop("_block", "_own", "_earlier")


def _summarize_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Aggregate ``value`` per key over each block (``_own``) and all its preceding blocks (``_earlier``)."""

    def aggregate_preceding(partition_cols: Sequence[str], order: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_func(F.col("_own")).over(window)

    blocks = rows.groupBy(*keys, "_block").agg(agg_func(value).alias("_own"))
    if not sizing.has_many_partitions(rows):
        return blocks.withColumn("_earlier", aggregate_preceding(keys, "_block"))
    # Seed each group with an extra row (null _block) holding the aggregate of all preceding groups.
    blocks = blocks.withColumn("_group", F.expr(f"_block div {_BLOCKS_PER_GROUP}"))
    groups = blocks.groupBy(*keys, "_group").agg(agg_func(F.col("_own")).alias("_own"))
    return (
        blocks.unionByName(
            groups.withColumn("_own", aggregate_preceding(keys, "_group")),
            allowMissingColumns=True,
        )
        .withColumn("_earlier", aggregate_preceding([*keys, "_group"], "_block"))
        .where("_block IS NOT NULL")
        .drop("_group")
    )


def _join_summaries(
    rows: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    tasks: int | None,
) -> tuple[DataFrame, WindowSpec]:
    """Return rows joined to their block summaries, and a running window that reuses the join's shuffle."""
    join_keys = [*keys, "_block"]
    window = (
        Window.partitionBy(*join_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sizing.repartition_by_keys(rows, tasks, *join_keys).join(
            summaries.hint("shuffle_hash"), join_keys
        ),
        window,
    )
