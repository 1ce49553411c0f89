"""Scratch workspace for a query's topics, tables and checkpoints."""

import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from feedloom.schemas import MESSAGE_FIELDS, to_ddl
from feedloom.sources.locations import Location, scratch
from feedloom.sources.topics import StartingOffsets
from feedloom.streaming.run import Run


class Workspace:
    """A temporary directory on shared storage, deleted when the application exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = scratch(spark, "query").path

    def __truediv__(self, name: str) -> str:
        return f"{self._root}/{name}"

    def run(
        self,
        name: str = "job",
        start: StartingOffsets = "earliest",
        batch_rows: int | None = None,
    ) -> Run:
        """Return the config for a streaming job that processes the available data and then stops."""
        return Run(
            checkpoint=self / f"{name}-checkpoint", start=start, batch_rows=batch_rows
        )

    def messages(self, topic: str) -> DataFrame:
        return self.rows(topic, to_ddl(MESSAGE_FIELDS))

    def rows(self, folder: str, schema: str, file_format: str = "parquet") -> DataFrame:
        return Location(self._spark, self / folder).read(schema, file_format)

    def database(self) -> tuple[str, str]:
        """Return a JDBC URL and a unique table name.

        Uses ``spark.feedloom.databaseUrl`` if set. Otherwise falls back to a new embedded Derby
        database, which only works in local mode.
        """
        url = self._spark.conf.get("spark.feedloom.databaseUrl", None)
        if url is None:
            root_uri = urlsplit(self._root)
            if root_uri.scheme not in ("", "file"):
                raise RuntimeError(
                    "set spark.feedloom.databaseUrl to a database executors can reach"
                )
            system_properties = self._spark._jvm.System.getProperties()
            system_properties.putIfAbsent(
                "derby.stream.error.file", f"{root_uri.path}/database.log"
            )
            url = f"jdbc:derby:{root_uri.path}/database;create=true"
        return url, f"tickers_{uuid.uuid4().hex[:12]}"
