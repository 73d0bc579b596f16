"""Read exported tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.operators.versions import latest_pull
from quotemill.sources import landing
from quotemill.sources.files import limit_scan_partition_size, file_stream
from quotemill.sources.landing import Dataset

TABLES = {
    "raw_prices": schemas.PRICES,
    "raw_actions": schemas.ACTIONS,
    "pull_log": schemas.INGEST_LOG,
    "index_constituents": schemas.CONSTITUENTS,
    "index_changes": schemas.CHANGES,
    "index_pages": schemas.PAGES,
    "provider_quotes": schemas.QUOTES,
    "wide_downloads": schemas.WIDE_DOWNLOADS,
    "run_requests": schemas.RUN_REQUESTS,
    "local_files": schemas.FILE_LISTING,
    "volume_files": schemas.FILE_LISTING,
    "trading_calendar": schemas.CALENDAR,
    "markets": schemas.MARKETS,
    "market_constituents": schemas.MARKET_CONSTITUENTS,
    "market_changes": schemas.MARKET_CHANGES,
    "market_quotes": schemas.QUOTES,
}

EXPORTED_DATASETS = {
    landing.PRICES: "raw_prices",
    landing.ACTIONS: "raw_actions",
    landing.CONSTITUENTS: "index_constituents",
    landing.CHANGES: "index_changes",
    landing.INGEST_LOG: "pull_log",
}


class ExportFolder:
    """A reader for exported tables, usable as a read-only substitute for a landing zone."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        limit_scan_partition_size(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read one of ``TABLES`` with its declared schema."""
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the export of a landing zone dataset."""
        return self.table(EXPORTED_DATASETS[dataset])

    def read_latest(self, dataset: Dataset) -> DataFrame:
        """Read the latest pull from a dataset's export."""
        return latest_pull(self.read(dataset))

    def stream(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's export as a file stream."""
        # A file stream accepts a single file only if the path is a glob pattern.
        pattern = f"{self.folder}/{{{EXPORTED_DATASETS[dataset]}.parquet}}"
        return file_stream(self.spark, dataset.schema).parquet(pattern)
