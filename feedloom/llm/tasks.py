"""Helpers for running vectorised code in Spark tasks, slicing text batches to limit worker memory."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import feedloom
from feedloom.functions.columns import unique_column_name
from feedloom.llm.ragged import lengths_to_offsets
from feedloom.sources.locations import scratch

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_STRIPE_SIZE = 1 << 14
_TASKS_PER_SUM = 1024

Columns = Sequence[pa.Array | np.ndarray | Sequence]

_contexts_with_library = weakref.WeakSet()
_library_lock = threading.Lock()


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and lower the Arrow batch size unless it is already configured.

    Spark's default batches hold tens of megabytes of text, and every task allocates several new buffers for them.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so it need not be installed there."""
    package_dir = Path(feedloom.__file__).parent
    with _library_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = scratch(spark, "code") / "feedloom-library.zip"
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri)
        _contexts_with_library.add(spark.sparkContext)


def text_or_empty(name: str) -> Column:
    """Return a column as valid UTF-8 text, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def iter_slices(
    values: pa.Array, most_bytes: int = SLICE_BYTES, most_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices within the byte and row limits. An oversized value gets its own slice, unsplit."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + most_rows)
        yield slice(start, stop)
        start = stop


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield batch[row_slice]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_fields(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to slices of a text or binary column.

    Only the input column is serialised to Python, so column pruning still applies to the others.
    """
    _prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused across operators and would otherwise retain each operator's peak memory.
        pa.default_memory_pool().release_unused()
        for values in batches:
            for row_slice in iter_slices(values, slice_bytes):
                yield _to_record_batch(
                    func(values[row_slice]), arrow_schema
                ).to_struct_array()

    # Marked non-deterministic only to stop a downstream filter from evaluating the UDF twice.
    fields_udf = F.arrow_udf(compute_fields, schema).asNondeterministic()
    struct_col = unique_column_name("_fields", df)
    new_columns = {field: F.col(struct_col)[field] for field in schema.names}
    return (
        df.withColumn(struct_col, fields_udf(input_col))
        .withColumns(new_columns)
        .drop(struct_col)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches, producing any number of rows matching ``schema_ddl``."""
    _prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def sum_over_texts(
    df: DataFrame,
    text: Column,
    accumulate: Callable[[np.ndarray, pa.Array], None],
    shape: int | tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate all texts into a fixed-shape array, which ``accumulate(array, texts)`` adds to in place.

    Each task computes a partial array. These are split into stripes and summed in two stages, so no task
    merges more than about a thousand stripes per offset, and only the total is collected to the driver.
    """

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape, dtype)
        for batch in slice_batches(batches):
            accumulate(total, batch["text"])
        for start in range(0, total.size, _STRIPE_SIZE):
            stripe = total.ravel()[start : start + _STRIPE_SIZE]
            if stripe.any():
                yield [start], [stripe.tobytes()]

    def sum_stripes(stripes: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(stripe.as_buffer(), dtype) for stripe in stripes["stripe"]
        )
        return pa.table({"start": stripes["start"][:1], "stripe": [total.tobytes()]})

    schema_ddl = "start bigint, stripe binary"
    stripes_df = map_partitions(
        df.select(text.alias("text")), aggregate_partition, schema_ddl
    )
    stripes_df = stripes_df.withColumn(
        "team", F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
    )
    for keys in (["start", "team"], ["start"]):
        stripes_df = stripes_df.groupBy(*keys).applyInArrow(sum_stripes, schema_ddl)
    result = np.zeros(shape, dtype)
    for start, stripe in stripes_df.collect():
        result.ravel()[start : start + _STRIPE_SIZE] = np.frombuffer(stripe, dtype)
    return result
