"""The append-only landing zone: ``raw/<dataset>/provider=<provider>/pull_id=<pull_id>/``.

A pull is one ingestion run. Pulls are immutable, so every downstream table can be traced to, and
rebuilt from, the original source data. Provider and pull ID are stored only in the partition
path, which enables partition pruning and rules out conflicts with the file contents.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import Protocol
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.schemas import PULL_KEY
from quotemill.sources.files import (
    Folder,
    limit_scan_partition_size,
    file_stream,
    configure_listing_parallelism,
)
from quotemill.sources.transfers import list_files

logger = logging.getLogger(__name__)

COMPRESSION = "zstd"
PULLS_IN_A_FILTER = 1_000
# Characters that Spark escapes in partition directory names.
_ESCAPED = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


class PullExistsError(RuntimeError):
    """Raised when a write would modify an existing pull."""


@dataclass(frozen=True)
class Dataset:
    """A landing zone table. ``trace`` defines optional columns that link a row to its fetch."""

    name: str
    schema: StructType
    trace: StructType = field(default_factory=StructType)

    @property
    def traced_schema(self) -> StructType:
        """The schema with the trace columns appended."""
        return schemas.combine(self.schema, self.trace)

    @property
    def view_name(self) -> str:
        """The dataset's SQL view name."""
        return re.sub(r"\W", "_", self.name)


_FETCH_TRACE = schemas.fields(request_id=schemas.LONG, phase=schemas.STRING)

PRICES = Dataset("prices", schemas.PRICES, _FETCH_TRACE)
ACTIONS = Dataset("corporate_actions", schemas.ACTIONS, _FETCH_TRACE)
INGEST_LOG = Dataset("ingest_log", schemas.INGEST_LOG, _FETCH_TRACE)
CONSTITUENTS = Dataset("reference/constituents", schemas.CONSTITUENTS)
CHANGES = Dataset("reference/changes", schemas.CHANGES)
MEMBERSHIP = Dataset("reference/membership", schemas.MEMBERSHIP)
IGNORED_ADDS = Dataset("quarantine/ignored_adds", schemas.IGNORED_ADDS)
PAGE_REJECTS = Dataset("quarantine/pages", schemas.PAGE_REJECTS)
REQUEST_REJECTS = Dataset("quarantine/requests", schemas.REQUEST_REJECTS)
DATASETS = (
    PRICES,
    ACTIONS,
    CONSTITUENTS,
    CHANGES,
    MEMBERSHIP,
    IGNORED_ADDS,
    PAGE_REJECTS,
    REQUEST_REJECTS,
    INGEST_LOG,
)


def page_archive(page_name: str) -> Dataset:
    """Return the dataset that archives the source pages named ``page_name``."""
    return Dataset(
        f"reference/{quote(page_name, safe='')}_page", schemas.ARCHIVED_PAGES
    )


@dataclass(frozen=True)
class Pull:
    """An ingestion run against one provider, identified by its start time."""

    provider: str
    clock: datetime

    def __post_init__(self) -> None:
        if self.clock.tzinfo is None:
            raise ValueError("the clock of a pull needs a time zone")
        if not re.fullmatch(r"[\w.-]+", self.provider):
            raise ValueError(f"provider name {self.provider!r} cannot be a folder name")

    @property
    def id(self) -> str:
        """The UTC start time, formatted so that IDs sort chronologically."""
        return f"{self.clock.astimezone(UTC):%Y%m%dT%H%M%SZ}"

    @property
    def day(self) -> date:
        """The UTC date on which the pull started."""
        return self.clock.astimezone(UTC).date()

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the lineage columns, preserving an existing ``pulled_at`` column."""
        lineage = {
            "snapshot_date": self.day,
            "provider": self.provider,
            "pull_id": self.id,
        }
        if "pulled_at" not in df.columns:
            lineage["pulled_at"] = self.clock
        return df.withColumns({name: F.lit(value) for name, value in lineage.items()})


class RawSource(Protocol):
    """Interface for batch and streaming reads of the raw datasets."""

    def read(self, dataset: Dataset) -> DataFrame:
        """Read all rows of a dataset."""

    def read_latest(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's latest pull across all providers."""

    def stream(self, dataset: Dataset) -> DataFrame:
        """Read the dataset as a file stream."""


class LandingZone:
    """The landing zone under ``root``. Concurrent writes to the same pull are not supported.

    ``batch_bytes`` limits how many bytes a stream reads per micro-batch.
    """

    def __init__(
        self, spark: SparkSession, root: str, batch_bytes: int = 2**40
    ) -> None:
        limit_scan_partition_size(spark)
        configure_listing_parallelism(spark)
        self.spark = spark
        self.raw = f"{str(root).rstrip('/')}/raw"
        self.batch_bytes = batch_bytes

    def path(self, dataset: Dataset, pull: Pull | None = None) -> str:
        """Return the directory of a dataset, or of one of its pulls."""
        base_path = f"{self.raw}/{dataset.name}"
        return (
            f"{base_path}/provider={pull.provider}/pull_id={pull.id}"
            if pull
            else base_path
        )

    def pulls(self, dataset: Dataset) -> list[tuple[str, str]]:
        """List ``(provider, pull_id)`` for every partition directory, including empty pulls."""
        partitions = Folder(self.spark, self.path(dataset)).find("provider=*/pull_id=*")
        return [
            (_parse_partition_value(provider), _parse_partition_value(pull))
            for provider, pull in partitions
        ]

    def page_archives(self) -> list[Dataset]:
        """List the source page archives in the landing zone."""
        matches = Folder(self.spark, self.raw).find("reference/*_page")
        return [
            Dataset("/".join(segments), schemas.ARCHIVED_PAGES) for segments in matches
        ]

    def listing(self) -> DataFrame:
        """List all files, including empty and hidden ones, with paths relative to ``raw/``."""
        return list_files(self.spark, self.raw)

    def read(self, dataset: Dataset, *, traced: bool = False) -> DataFrame:
        """Read all pulls of a dataset, or return an empty DataFrame if none exist.

        With ``traced``, append the trace columns, which are null for pulls written without them.
        """
        schema = dataset.traced_schema if traced else dataset.schema
        return self._scan(dataset, schema, self.path(dataset))

    def read_pull(self, dataset: Dataset, pull: Pull) -> DataFrame:
        """Read one pull with its trace columns, without listing any other pull's files."""
        return self._scan(dataset, dataset.traced_schema, self.path(dataset, pull))

    def read_pulls(self, dataset: Dataset, pulls: DataFrame) -> DataFrame:
        """Read the pulls listed by provider and ID in ``pulls``, with their trace columns.

        A short list uses a partition filter to skip other files. A long one uses a semi join.
        """
        df = self.read(dataset, traced=True)
        pull_key = F.concat_ws("/", *PULL_KEY)
        key_rows = pulls.select(pull_key).take(PULLS_IN_A_FILTER + 1)
        if len(key_rows) > PULLS_IN_A_FILTER:
            return df.join(pulls, PULL_KEY, "left_semi")
        return df.filter(pull_key.isin([key for (key,) in key_rows]))

    def read_latest(self, dataset: Dataset) -> DataFrame:
        """Read the latest non-empty pull across providers, without listing older pulls' files."""
        partitions = Folder(self.spark, self.path(dataset)).find("provider=*/pull_id=*")
        reader = self.spark.read.schema(dataset.schema).option(
            "basePath", self.path(dataset)
        )
        for pull_dir in sorted(
            {name for _, name in partitions}, key=_parse_partition_value, reverse=True
        ):
            df = reader.parquet(f"{self.path(dataset)}/provider=*/{pull_dir}")
            if not df.isEmpty():
                return df.select(dataset.schema.names)
        return schemas.empty(self.spark, dataset.schema)

    def stream(self, dataset: Dataset, *, traced: bool = False) -> DataFrame:
        """Read a dataset as a stream that processes each file once."""
        Folder(self.spark, self.path(dataset)).create()
        # A file stream requires the partition columns to come last.
        schema = (
            schemas.combine(dataset.trace, dataset.schema) if traced else dataset.schema
        )
        reader = file_stream(self.spark, schema)
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(
            self.path(dataset)
        )

    def register_views(self, *datasets: Dataset) -> None:
        """Register temporary views over the current files of ``datasets`` (default: all)."""
        for dataset in datasets or DATASETS:
            self.read(dataset).createOrReplaceTempView(dataset.view_name)

    def holds(self, dataset: Dataset, pull: Pull) -> bool:
        """Return whether the dataset has a partition directory for ``pull``."""
        return Folder(self.spark, self.path(dataset, pull)).exists()

    def require_new(self, pull: Pull, *datasets: Dataset) -> None:
        """Raise ``PullExistsError`` if ``pull`` already exists in any of the datasets."""
        for dataset in datasets:
            if self.holds(dataset, pull):
                raise _pull_exists_error(dataset, pull.provider, pull.id)

    def land_pull(self, dataset: Dataset, df: DataFrame, pull: Pull) -> DataFrame:
        """Write ``df`` as a new pull and read it back. Empty input still creates a pull."""
        self.require_new(pull, dataset)
        output_df = _conform_to_dataset(dataset, pull.stamp(df)).drop(*PULL_KEY)
        output_df.write.parquet(self.path(dataset, pull), compression=COMPRESSION)
        logger.info("landed %s", self.path(dataset, pull))
        return self.read_pull(dataset, pull)

    def land(self, dataset: Dataset, df: DataFrame) -> None:
        """Write rows that already have a provider and pull ID. All of those pulls must be new."""
        if (folder := Folder(self.spark, self.path(dataset))).exists():
            for pull in df.select(PULL_KEY).distinct().toLocalIterator():
                if folder.holds("/".join(map(_partition_dir_name, PULL_KEY, pull))):
                    raise _pull_exists_error(dataset, *pull)
        self.top_up(dataset, df)

    def top_up(self, dataset: Dataset, df: DataFrame) -> None:
        """Append rows to new or existing pulls. Only mirroring should extend an existing pull.

        Rebalancing spreads a large initial load over many tasks and writes one file per small pull.
        """
        output_df = _conform_to_dataset(dataset, df).hint("rebalance", *PULL_KEY)
        # Disable the _SUCCESS marker: it would be the only landing zone file to be overwritten.
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(
            self.path(dataset),
            mode="append",
            partitionBy=PULL_KEY,
            compression=COMPRESSION,
        )

    def _scan(self, dataset: Dataset, schema: StructType, path: str) -> DataFrame:
        if not Folder(self.spark, path).exists():
            return schemas.empty(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(dataset))
        return reader.parquet(path).select(schema.names)


def _conform_to_dataset(dataset: Dataset, df: DataFrame) -> DataFrame:
    trace_schema = StructType(
        [column for column in dataset.trace if column.name in df.columns]
    )
    return schemas.conform(df, schemas.combine(dataset.schema, trace_schema))


def _partition_dir_name(column: str, value: str) -> str:
    return f"{column}=" + re.sub(_ESCAPED, lambda match: f"%{ord(match[0]):02X}", value)


def _parse_partition_value(name: str) -> str:
    return unquote(name.partition("=")[2])


def _pull_exists_error(
    dataset: Dataset, provider: str, pull_id: str
) -> PullExistsError:
    return PullExistsError(f"{dataset.name} already holds pull {pull_id} of {provider}")
