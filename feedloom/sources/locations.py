"""Path utilities and atomic directory writes for any Hadoop file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_PARALLEL_RENAMES = 8
# Directories created by ``materialize`` in the current ``IterationStore`` step or ``temporary_tables`` block.
_created_locations: ContextVar[list[Location]] = ContextVar("made")


class Location:
    """A file or directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def require(self, description: str) -> Location:
        """Return this location, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found: {self.path}")
        return self

    def names(self) -> list[str]:
        """List this directory's entries in sorted order, skipping hidden ones as Spark does."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        return self._files.getContentSummary(self._handle).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(
        self,
        schema: str | StructType,
        file_format: str = "parquet",
        files: Sequence[str] = (),
    ) -> DataFrame:
        """Read all published files at or under this location, or only the given file URIs."""
        layout_options = self._layout()
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files
        ] or self.path
        df = (
            self.spark.read.schema(schema)
            .options(**layout_options)
            .format(file_format)
            .load(paths)
        )
        return (
            df.select(_get_field_names(schema)) if "basePath" in layout_options else df
        )

    def follow(self, schema: str, options: Mapping[str, str]) -> DataFrame:
        """Stream the Parquet files at or under this location as they are published."""
        path, layout_options = self.path, self._layout()
        if self._files.isFile(self._handle):
            # The file stream source rejects a single file path but accepts a glob that matches it.
            path = f"{self._handle.getParent().toString()}/{{{self._handle.getName()}}}"
        df = (
            self.spark.readStream.schema(schema)
            .options(**layout_options, **options)
            .parquet(path)
        )
        return (
            df.select(_get_field_names(schema)) if "basePath" in layout_options else df
        )

    def _layout(self) -> dict[str, str]:
        """Return reader options that treat ``column=value`` subdirectories as partitions and others as batches."""
        entries = (
            self._files.listStatusIterator(self._handle) if self.exists() else None
        )
        while entries and entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if "=" in name and entry.isDirectory():
                return {"basePath": self.path}
            if not name.startswith(("_", ".")):
                break
        return {"recursiveFileLookup": "true"}

    def publish(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Atomically create the entry ``name`` if it does not exist, and return whether it was created.

        ``write_fn`` writes to a hidden staging path, which is then renamed. Readers never see a
        partial write, and retrying a failed micro-batch is idempotent.
        """
        if (self / name).exists():
            return False
        with self.staging() as staged:
            write_fn(staged.path)
            return self.adopt(staged, name)

    def publish_by(
        self, writer: DataFrameWriter, column: str, name: str, prefix: str = ""
    ) -> None:
        """Publish the entry ``name`` in one subdirectory per value of ``column``, skipping existing entries."""
        with self.staging() as staged:
            writer.partitionBy(column).parquet(staged.path)

            def commit_partition(partition: str) -> bool:
                return (self / (prefix + partition.removeprefix(f"{column}="))).adopt(
                    staged / partition, name
                )

            with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
                list(pool.map(commit_partition, staged.names()))

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a new hidden staging path in this directory, and delete anything left there on exit."""
        staged = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staged
        finally:
            self._files.delete(staged._handle, True)

    def adopt(self, staged: Location, name: str) -> bool:
        """Rename ``staged`` to ``name`` in this directory. Return False if the target already exists."""
        target = self / name
        if target.exists():
            return False
        self._files.mkdirs(self._handle)
        if not self._files.rename(staged._handle, target._handle):
            raise OSError(f"could not publish {staged.path} as {target.path}")
        return True


def _get_field_names(schema: str | StructType) -> list[str]:
    return (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names


class EntryStore:
    """A directory of write-once entries that can be deleted once superseded.

    Only entries published by this instance are deleted. Entries from earlier runs or other
    writers are never removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)
        self._published: set[str] = set()

    def publish(self, name: str, write_fn: Callable[[str], None]) -> bool:
        if created := self.folder.publish(name, write_fn):
            self._published.add(name)
        return created

    def remember(self, name: str, default_factory: Callable[[], str]) -> str:
        """Return the text stored under ``name``, initializing it with ``default_factory()`` if missing."""
        self.publish(
            name,
            lambda path: Location(self.folder.spark, path).write_text(
                default_factory()
            ),
        )
        return (self.folder / name).read_text()

    def keep_only(self, names: set[str]) -> None:
        for name in self._published - names:
            self.folder._files.delete((self.folder / name)._handle, True)
        self._published &= names


def scratch(spark: SparkSession, purpose: str) -> Location:
    """A new folder below ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = Location(spark, f"{_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}")
    folder._files.mkdirs(folder._handle)
    folder._files.deleteOnExit(folder._handle)
    return folder


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    folder = scratch(df.sparkSession, "rows")
    _created_locations.get([]).append(folder)
    path = f"{folder.path}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created inside the block."""
    created: list[Location] = []
    token = _created_locations.set(created)
    try:
        yield
    finally:
        _created_locations.reset(token)
        for folder in created:
            folder._files.delete(folder._handle, True)


class IterationStore:
    """Materializes each step of an iterative computation, keeping only the latest result."""

    def __init__(self) -> None:
        self._current: list[Location] = []

    def advance(self, compute_fn: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Materialize ``compute_fn(*args)``, then delete its intermediate tables and the previous result."""
        created: list[Location] = []
        token = _created_locations.set(created)
        try:
            result = materialize(compute_fn(*args))
        finally:
            _created_locations.reset(token)
        for folder in (*self._current, *created[:-1]):
            folder._files.delete(folder._handle, True)
        self._current = created[-1:]
        _created_locations.get([]).extend(self._current)
        return result
