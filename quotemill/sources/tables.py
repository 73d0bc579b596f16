"""Versioned Parquet tables with atomic overwrites and appends.

Every write goes to a new version directory and is committed by creating a marker file. Readers
therefore never see a partial write, a failed job leaves the previous data intact, and a table can
be overwritten from its own rows. Concurrent writers are not supported. Nothing is deleted:
``superseded`` lists the directories that a retention policy may remove.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.sources.files import Folder, limit_scan_partition_size
from quotemill.sources.landing import COMPRESSION

logger = logging.getLogger(__name__)

_WHOLE = "_FINISHED_WHOLE"
_ADDED = "_FINISHED_ADDED"
_VERSION_GLOB = "v[0-9]*"


class VersionedTable:
    """A table made of its last overwrite plus later appends. ``schema`` is inferred if omitted."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Read the current rows. An unwritten table with a declared schema is empty."""
        return self._scan(self._live_versions(), self.schema)

    def read_apart(self) -> tuple[DataFrame, DataFrame]:
        """Read the oldest live version and the later appends as separate DataFrames."""
        versions = self._live_versions()
        return self._scan(versions[:1], self.schema), self._scan(
            versions[1:], self.schema
        )

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and read back the written rows."""
        return self._commit(df, _WHOLE, partition_by)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting existing data and read back the appended rows."""
        return self._commit(df, _ADDED)

    def next_version(self) -> int:
        """Return the next version number. Numbers of uncommitted writes are not reused."""
        return 1 + max(
            (int(name[1:]) for (name,) in self._folder.find(_VERSION_GLOB)), default=0
        )

    def superseded(self) -> list[str]:
        """List the directories older than the last overwrite, which new readers never open."""
        oldest_live = min(self._live_versions(), default="")
        versions = [version for (version,) in self._folder.find(_VERSION_GLOB)]
        return [
            f"{self.path}/{version}" for version in versions if version < oldest_live
        ]

    def _live_versions(self) -> list[str]:
        """List committed versions from the last overwrite onward, without opening older ones."""
        versions = []
        for (version,) in reversed(self._folder.find(_VERSION_GLOB)):
            for _, marker in self._folder.find(f"{version}/_FINISHED_*"):
                versions.insert(0, version)
                if marker == _WHOLE:
                    return versions
        return versions

    def _commit(
        self, df: DataFrame, marker: str, partition_by: str | None = None
    ) -> DataFrame:
        df = schemas.conform(df, self.schema) if self.schema else df
        version = f"v{self.next_version():09d}"
        df.write.parquet(
            f"{self.path}/{version}", partitionBy=partition_by, compression=COMPRESSION
        )
        if partition_by and not self._folder.find(f"{version}/{partition_by}=*"):
            # An empty partitioned write leaves no file to infer the schema from, so write one.
            schemas.empty(self.spark, df.schema).write.parquet(
                f"{self.path}/{version}", "append"
            )
        self._folder.mark(f"{version}/{marker}")
        logger.info("committed %s/%s", self.path, version)
        return self._scan([version], df.schema)

    def _scan(self, versions: list[str], schema: StructType | None) -> DataFrame:
        if versions:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(*(f"{self.path}/{version}" for version in versions))
        if schema is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return schemas.empty(self.spark, schema)


class Warehouse:
    """The derived tables under ``root``, with one directory per layer and table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        limit_scan_partition_size(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, layer: str, name: str) -> str:
        """Return a table's directory."""
        return f"{self.root}/{layer}/{name}"

    def table(
        self, layer: str, name: str, schema: StructType | None = None
    ) -> VersionedTable:
        """Return a handle to the named table, which need not exist yet."""
        return VersionedTable(self.spark, self.path(layer, name), schema)

    def progress_path(self, job: str) -> str:
        """Return a job's checkpoint directory."""
        return self.path("progress", job)
