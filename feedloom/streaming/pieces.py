"""Split a backlog of files into bounded chunks that preserve log order.

Spark's file source limits batch size by selecting a subset of the files. Files written in parallel
are unordered, so one batch may contain later positions than the next. Here the source is only used
to discover new files and read their positions. Chunk boundaries are computed from those positions
and checkpointed, and each chunk is then read from the files that overlap its range.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans import ranges, sizing
from feedloom.sources.locations import EntryStore, Location

# Segment shared by all files written by external tools, which are treated as a single log.
LANDED_SEGMENT = 0
_NO_POSITION = -(2**63)
# Chunk boundaries are approximate, so target this fraction of the row limit.
_TARGET_FILL_RATIO = 0.85


class OutOfOrderError(ValueError):
    """Raised when rows arrive at or before a position that was already processed."""


class FileExtent(NamedTuple):
    """The position range and row count of one segment within a file."""

    segment: int
    low: int
    high: int
    rows: int
    file: str


class Chunk(NamedTuple):
    """Positions ``low`` to ``high``, inclusive, across segments with ascending, non-overlapping ranges."""

    first_segment: int
    last_segment: int
    low: int
    high: int


class Plan(NamedTuple):
    """The chunks of one backlog. Numbering continues from the previous plan."""

    first_number: int
    last_landed: int | None
    extents: Sequence[FileExtent]
    pieces: Sequence[Chunk]

    @classmethod
    def parse(cls, text: str) -> Plan:
        first_number, last_landed, extents, chunks = json.loads(text)
        return cls(
            first_number,
            last_landed,
            [FileExtent(*extent) for extent in extents],
            [Chunk(*chunk) for chunk in chunks],
        )

    def read(
        self, chunk: Chunk, source: Location, schema: str, position_col: str
    ) -> DataFrame:
        """Read a chunk, repartitioning by position if it has too few files to use all cores."""
        files = {
            extent.file
            for extent in self.extents
            if chunk.first_segment <= extent.segment <= chunk.last_segment
            and extent.low <= chunk.high
            and extent.high >= chunk.low
        }
        if not files:
            return source.spark.createDataFrame([], schema)
        df = source.read(schema, files=sorted(files))
        in_range = F.col(position_col).between(chunk.low, chunk.high)
        df = df.where(
            in_range | F.col(position_col).isNull()
            if chunk.low == _NO_POSITION
            else in_range
        )
        if "segment" in df.columns:
            df = df.where(
                F.coalesce("segment", F.lit(LANDED_SEGMENT)).between(
                    chunk.first_segment, chunk.last_segment
                )
            )
        if num_partitions := sizing.get_target_parallelism(df):
            fraction = (F.col(position_col).cast("double") - chunk.low) / float(
                chunk.high - chunk.low + 1
            )
            return df.repartitionById(
                num_partitions,
                F.least(
                    F.floor(fraction * num_partitions), F.lit(num_partitions - 1)
                ).cast("int"),
            )
        return df


def select_file_positions(stream: DataFrame, position_col: str) -> DataFrame:
    """Select the ``file``, ``segment`` and ``position`` of each row in a file stream."""
    return stream.select(
        F.col("_metadata.file_path").alias("file"),
        F.coalesce("segment", F.lit(LANDED_SEGMENT)).alias("segment"),
        F.coalesce(position_col, F.lit(_NO_POSITION)).alias("position"),
    )


def _find_ascending_runs(extents: Sequence[FileExtent]) -> list[tuple[Chunk, int]]:
    """Return runs of segments that can be ordered by position alone, with their row counts."""
    runs: list[tuple[Chunk, int]] = []
    for segment, segment_extents in groupby(extents, attrgetter("segment")):
        _, lows, highs, counts, _ = zip(*segment_extents)
        if runs and runs[-1][0].high < min(lows):
            previous_run, row_count = runs.pop()
            runs.append(
                (
                    previous_run._replace(last_segment=segment, high=max(highs)),
                    row_count + sum(counts),
                )
            )
        else:
            runs.append((Chunk(segment, segment, min(lows), max(highs)), sum(counts)))
    return runs


def _plan_chunks(positions_df: DataFrame, previous_plan: Plan, max_rows: int) -> Plan:
    file_stats = positions_df.groupBy("segment", "file").agg(
        F.min("position").alias("low"),
        F.max("position").alias("high"),
        F.count("*").alias("rows"),
    )
    extents = sorted(
        FileExtent(*row) for row in file_stats.select(*FileExtent._fields).collect()
    )
    landed = [extent for extent in extents if extent.segment == LANDED_SEGMENT]
    if (
        landed
        and previous_plan.last_landed is not None
        and landed[0].low <= previous_plan.last_landed
    ):
        raise OutOfOrderError(
            f"{landed[0].file} holds position {landed[0].low}, but the log was read up to {previous_plan.last_landed}"
        )
    chunks = []
    for run, row_count in _find_ascending_runs(extents):
        starts = [run.low]
        if row_count > max_rows:
            run_df = positions_df.where(
                F.col("segment").between(run.first_segment, run.last_segment)
            )
            starts = ranges.compute_range_starts(
                run_df,
                "position",
                math.ceil(row_count / (_TARGET_FILL_RATIO * max_rows)),
            )
        chunks += [
            run._replace(low=low, high=stop - 1)
            for low, stop in pairwise([*starts, run.high + 1])
        ]
    last_landed = max(
        (extent.high for extent in landed), default=previous_plan.last_landed
    )
    # Empty files still produce a batch, so a job's outputs exist once it has run.
    return Plan(
        previous_plan.first_number + len(previous_plan.pieces),
        last_landed,
        extents,
        chunks or [Chunk(LANDED_SEGMENT, LANDED_SEGMENT, 0, 0)],
    )


class ChunkProgress:
    """Tracks a job's chunk plans and completed chunks in its checkpoint."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._plans = EntryStore(spark, f"{checkpoint}/plans")
        self._finished = EntryStore(spark, f"{checkpoint}/finished")

    def plan(self, backlog_id: int, positions_df: DataFrame, max_rows: int) -> Plan:
        """Get or create a backlog's plan. The plan is checkpointed, so it is stable across restarts."""
        name = f"{backlog_id:010d}"
        previous_name = max(
            (entry for entry in self._plans.folder.names() if entry < name),
            default=None,
        )

        def build_plan_json() -> str:
            previous_plan = Plan(backlog_id, None, [], [])
            if previous_name:
                previous_plan = Plan.parse(
                    (self._plans.folder / previous_name).read_text()
                )
            return json.dumps(_plan_chunks(positions_df, previous_plan, max_rows))

        plan = Plan.parse(self._plans.remember(name, build_plan_json))
        self._plans.keep_only({name, previous_name})
        return plan

    def unfinished(self, plan: Plan) -> Iterator[tuple[int, Chunk]]:
        """Yield pending chunks with their numbers. Advancing the iterator commits the previous chunk.

        The final chunk needs no commit marker, because Spark then commits the whole backlog.
        """
        last_committed = max(map(int, self._finished.folder.names()), default=-1)
        for number, chunk in enumerate(plan.pieces, plan.first_number):
            if number <= last_committed:
                continue
            yield number, chunk
            if chunk is not plan.pieces[-1]:
                self._finished.remember(str(number), chunk.__repr__)
                self._finished.keep_only({str(number)})
