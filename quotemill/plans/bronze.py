"""Bronze layer: unmodified landing zone rows, plus their load timestamp and source file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.sources.files import Folder, file_stream
from quotemill.sources.landing import Dataset, RawSource
from quotemill.sources.tables import Warehouse
from quotemill.streaming.sinks import append_to_files

_LOAD_COLUMNS = schemas.fields(loaded_at=schemas.TIMESTAMP, source_file=schemas.STRING)


class BronzeTable:
    """An append-only copy of a landing zone dataset."""

    def __init__(self, warehouse: Warehouse, name: str, dataset: Dataset) -> None:
        self.spark = warehouse.spark
        self.dataset = dataset
        self.schema = schemas.combine(dataset.schema, _LOAD_COLUMNS)
        self.path = warehouse.path("bronze", name)
        self._progress = warehouse.progress_path(f"bronze_{name}")

    def load(self, source: RawSource, clock: datetime) -> None:
        """Append rows from files that have not been loaded yet.

        Runs a streaming query that stops once all available files are processed. Spark tracks the
        files read and written, so each is ingested exactly once even if a load fails midway.
        """
        incoming = source.stream(self.dataset).withColumns(
            {"loaded_at": F.lit(clock), "source_file": F.col("_metadata.file_path")}
        )
        append_to_files(incoming, self.path, self._progress).awaitTermination()

    def read(self) -> DataFrame:
        """Read the rows from all committed loads."""
        if not Folder(self.spark, self.path).exists():
            return schemas.empty(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read committed loads as a stream for incremental downstream processing."""
        return file_stream(self.spark, self.schema).parquet(self.path)
