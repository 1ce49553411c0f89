"""Split an integer column into ranges with similar row counts, regardless of its distribution."""

import math
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedloom.functions.columns import let

_MAX_QUANTILES = 1024
# Enough quantile samples to keep block sizes within a few percent of the target.
_SAMPLES_PER_BLOCK = 4096
# Each level doubles the number of branches, and the JVM does not compile oversized methods.
_MAX_BRANCH_DEPTH = 5


def compute_range_starts(df: DataFrame, column: str, count: int) -> list[int]:
    """Return the ascending lower bounds of up to ``count`` ranges, starting at the column's minimum."""
    return _starts_from_quantiles(
        *df.agg(F.min(column), _quantiles(column, count)).first()
    )


def _quantiles(column: str, count: int) -> Column:
    probabilities = _build_array_literal((i / count for i in range(count)), "double")
    return F.percentile_approx(column, probabilities, max(20 * count, 1000))


def _starts_from_quantiles(
    min_value: int | None, quantiles: Sequence[int]
) -> list[int]:
    return (
        []
        if min_value is None
        else sorted(
            {min_value, *(bound for bound in quantiles[1:] if bound > min_value)}
        )
    )


def find_range_index(value: Column, starts: Sequence[int]) -> Column:
    """Binary search for the index of the last range start at or below ``value``, or 0 if there is none.

    The first steps are unrolled into CASE WHEN branches, which Spark compiles. The rest run in an interpreted lambda.
    """
    if len(starts) < 2:
        return F.lit(0)

    def unroll(low: int, steps: Sequence[int]) -> Column:
        if not steps:
            return F.lit(low)
        mid, left = low + steps[0], unroll(low, steps[1:])
        return (
            F.when(value >= starts[mid], unroll(mid, steps[1:])).otherwise(left)
            if mid < len(starts)
            else left
        )

    def advance(low: Column, step: Column) -> Column:
        return F.when(
            F.get(_build_array_literal(starts), low + step) <= value, low + step
        ).otherwise(low)

    steps = [1 << bit for bit in reversed(range((len(starts) - 1).bit_length()))]
    index = unroll(0, steps[:_MAX_BRANCH_DEPTH])
    remaining_steps = steps[_MAX_BRANCH_DEPTH:]
    return (
        F.aggregate(_build_array_literal(remaining_steps, "int"), index, advance)
        if remaining_steps
        else index
    )


def compute_block_index(
    df: DataFrame, column: str, rows_per_block: int
) -> tuple[Column, int] | None:
    """Return a block index expression and the block count, or None if the rows fit in one block.

    The index is non-decreasing in ``column`` and changes about every ``rows_per_block`` rows. Boundaries
    are quantiles; if more than ``_MAX_QUANTILES`` blocks are needed, each range is subdivided evenly.
    """
    count, minimum, maximum, quantiles = _compute_column_stats(
        df, column, max(rows_per_block // _SAMPLES_PER_BLOCK, 1)
    )
    num_blocks = math.ceil((count or 0) / rows_per_block)
    if num_blocks < 2:
        return None
    blocks_per_range = math.ceil(num_blocks / _MAX_QUANTILES)
    starts = _starts_from_quantiles(
        minimum, (quantiles or [])[:: max(_MAX_QUANTILES // num_blocks, 1)]
    )
    block_widths = [
        max((stop - start) // blocks_per_range, 1)
        for start, stop in pairwise([*starts, maximum])
    ]

    def subdivide_range(index: Column) -> Column:
        width = _build_array_literal(block_widths)[index]
        offset = F.call_function("div", F.col(column), width) - F.call_function(
            "div", _build_array_literal(starts)[index], width
        )
        return index.cast("bigint") * blocks_per_range + F.least(
            offset, F.lit(blocks_per_range - 1)
        )

    index = find_range_index(F.col(column), starts)
    return (let(index, subdivide_range) if blocks_per_range > 1 else index), len(
        starts
    ) * blocks_per_range


def _compute_column_stats(df: DataFrame, column: str, stride: int) -> Row:
    """Return the column's exact count, min and max, plus quantiles sampled from about one value in ``stride``.

    Quantile sketches are slow to build and are merged in a single task, so they receive only a
    hash-based sample. Unsampled values are counted together as one group.
    """
    sampled_value = F.when(
        F.pmod(F.xxhash64(column), F.lit(stride)) == 0, F.col(column)
    )
    group_stats = df.groupBy(sampled_value.alias("mark")).agg(
        F.count(column).alias("rows"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    )
    return group_stats.agg(
        F.sum("rows"), F.min("low"), F.max("high"), _quantiles("mark", _MAX_QUANTILES)
    ).first()


def _build_array_literal(values: Iterable[float], kind: str = "bigint") -> Column:
    """Build an array that Spark constant-folds into one literal, avoiding a JVM call per element."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")
