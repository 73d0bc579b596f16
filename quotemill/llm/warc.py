"""A Spark data source for WARC web archives.

The reader packs small files into partitions, splits large files at record boundaries, and parses
each record's headers first. Filters on header columns are pushed down, so the blocks of
non-matching records are skipped without decoding. Paths can be local or any URI supported by
``pyarrow.fs``, such as ``hdfs://`` or ``s3://``.
"""

from __future__ import annotations

import io
import operator
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quotemill.llm.frames import Batches
from quotemill.llm.warc_records import (
    CorruptArchiveError,
    format_record,
    gzip_member,
    parse_http_payload,
    read_record_range,
)
from quotemill.sources.transfers import resolve_file_system

PARTITION_BYTES = 128 << 20
# Twice the file size recommended by the WARC standard.
SPLIT_THRESHOLD_BYTES = 2 << 30
FILE_BYTES = 128 << 20
BATCH_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 1024
COMPRESSION_LEVEL = 3

# Maps column names to WARC header names.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
PUSHDOWN_COLUMNS = {*HEADER_COLUMNS, "content_length", "date", "file"}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "date": pa.timestamp("us", "UTC"),
        "file": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "payload": pa.binary(),
    }
)
COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
    source.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    partition_bytes: int = PARTITION_BYTES,
    split_above: int = SPLIT_THRESHOLD_BYTES,
) -> DataFrame:
    """Read a file, or all ``.warc`` and ``.warc.gz`` files under a directory, one row per record.

    ``headers`` holds all WARC headers by lower-case name; columns for missing headers are null.
    ``payload`` is the decoded body if the record holds an HTTP message, otherwise its whole block.
    If ``payloads`` is false, no block is decoded, and ``payload`` and ``http_status`` are null. A
    directory without archives yields no rows. A corrupt file fails the job with an error naming it.

    ``where`` can be any predicate. Comparisons on ``PUSHDOWN_COLUMNS`` are pushed to the reader.
    Files larger than ``split_above`` bytes are read in ranges of ``partition_bytes``. If a split
    falls inside a payload that is itself an archive, the job fails; increase ``split_above`` for
    such files.
    """
    _register_data_source(spark)
    parallelism = spark.sparkContext.defaultParallelism
    options = {
        "payloads": payloads,
        "partition_bytes": partition_bytes,
        "min_partitions": parallelism,
    }
    records = spark.read.load(path, "warc", split_above=split_above, **options).where(
        where
    )
    # Spark reuses one reader per load, so a filter pushed down by one query would leak into the
    # next query on this DataFrame. A non-deterministic filter blocks pushdown of later filters.
    return records.where(F.spark_partition_id() >= 0)


def write_warc(
    records: DataFrame,
    path: str,
    file_bytes: int = FILE_BYTES,
    level: int = COMPRESSION_LEVEL,
) -> None:
    """Append ``.warc.gz`` files to a directory from ``headers`` (map) and ``block`` (binary).

    A null block is written as empty. Files are committed only after the whole job succeeds, so task
    retries do not duplicate records.
    """
    _register_data_source(records.sparkSession)
    writer = records.select("headers", "block").write.format("warc").mode("append")
    writer.options(file_bytes=file_bytes, level=level).save(path)


class WarcDataSource(source.DataSource):
    """The ``warc`` data source; see ``read_warc`` and ``write_warc`` for its options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write with mode 'append'"
            )
        return WarcWriter(self.options)


class FileRange(NamedTuple):
    """A file split covering the records that begin in the ``size`` bytes from ``start``."""

    path: str
    start: int
    size: int


class WarcReader(source.DataSourceReader):
    """Reads the requested columns of records that match the pushed-down filters."""

    def __init__(self, options: dict[str, str], columns: list[str]) -> None:
        self.system, self.root = resolve_file_system(options["path"])
        self.columns = pa.schema(RECORD_SCHEMA.field(name) for name in columns)
        payloads_enabled = options.get("payloads", "true").lower() == "true"
        self.payloads = payloads_enabled and bool(
            {"payload", "http_status"} & set(columns)
        )
        self.partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))
        self.split_above = int(options.get("split_above", SPLIT_THRESHOLD_BYTES))
        self.min_partitions = int(options.get("min_partitions", 1))
        self.filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        """Push down filters that can be evaluated from headers, and return the rest to Spark."""
        self.filters = [predicate for predicate in filters if _can_push_down(predicate)]
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def partitions(self) -> list[source.InputPartition]:
        """Bin-pack the matching files or their splits into partitions, largest first."""
        splits = sorted(self._ranges(), key=lambda split: (-split.size, split))
        target_bytes = min(
            self.partition_bytes,
            sum(split.size for split in splits) / self.min_partitions,
        )
        groups, group_bytes = [[]], 0
        for split in splits:
            if groups[-1] and group_bytes + split.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.size
        return [source.InputPartition(group) for group in groups]

    def read(self, partition: source.InputPartition) -> Batches:
        """Yield the partition's records in batches of bounded size."""
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += ROW_OVERHEAD_BYTES + len(row.get("payload", b""))
            if batch_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.columns)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.columns)

    def _files(self) -> list[fs.FileInfo]:
        if (root := self.system.get_file_info(self.root)).is_file:
            return [root]
        entries = self.system.get_file_info(fs.FileSelector(self.root, recursive=True))
        return [
            f for f in entries if f.is_file and f.path.endswith((".warc", ".warc.gz"))
        ]

    def _ranges(self) -> Iterator[FileRange]:
        path_filters = [
            predicate
            for predicate in self.filters
            if _get_filter_attribute(predicate) == ("file",)
        ]
        for file in self._files():
            if file.size and all(
                _evaluate_filter(predicate, {"file": file.path})
                for predicate in path_filters
            ):
                split_bytes = (
                    self.partition_bytes if file.size > self.split_above else file.size
                )
                for start in range(0, file.size, split_bytes):
                    yield FileRange(
                        file.path, start, min(split_bytes, file.size - start)
                    )

    def _rows(self, split: FileRange) -> Iterator[dict]:
        path = split.path
        start = split.start
        end = split.start + split.size
        with io.BufferedReader(self.system.open_input_file(path), 1 << 18) as file:
            try:
                records = read_record_range(file, start, end)
                for headers in records:
                    row = _headers_to_row(path, headers)
                    if not all(
                        _evaluate_filter(predicate, row) for predicate in self.filters
                    ):
                        continue
                    if self.payloads and (row["content_type"] or "").startswith(
                        "application/http"
                    ):
                        row["http_status"], row["payload"] = parse_http_payload(
                            records.block()
                        )
                    elif self.payloads:
                        row["payload"] = records.block()
                    yield row
            except CorruptArchiveError as error:
                raise CorruptArchiveError(
                    f"{path}, bytes {start} to {end}: {error}"
                ) from error


@dataclass
class WrittenFiles(source.WriterCommitMessage):
    """Commit message with the final paths of the files written by a successful task attempt."""

    paths: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Stages ``.open`` files per task attempt; commit renames those of successful attempts."""

    def __init__(self, options: dict[str, str]) -> None:
        self.system, self.root = resolve_file_system(options["path"])
        self.file_bytes = int(options.get("file_bytes", FILE_BYTES))
        self.level = int(options.get("level", COMPRESSION_LEVEL))
        self.system.create_dir(self.root)

    def write(self, iterator: Batches) -> WrittenFiles:
        """Write a partition, rolling over to a new file whenever one reaches ``file_bytes``."""
        members, paths = self._members(iterator), []
        for first_member in members:
            paths.append(f"{self.root}/{uuid.uuid4().hex}.warc.gz")
            with self.system.open_output_stream(
                f"{paths[-1]}.open", None, 1 << 20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return WrittenFiles(paths)

    def commit(self, messages: list[WrittenFiles]) -> None:
        """Rename the staged files to their final paths."""
        for path in chain.from_iterable(message.paths for message in messages):
            self.system.move(f"{path}.open", path)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Delete the files staged by the completed tasks of a failed job."""
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            self.system.delete_file(f"{path}.open")

    def _members(self, batches: Batches) -> Iterator[bytes]:
        for batch in batches:
            for headers, block in zip(
                batch["headers"].to_pandas(), batch["block"].to_pylist()
            ):
                yield gzip_member(
                    format_record(headers or [], block or b""), self.level
                )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _headers_to_row(path: str, headers: dict[str, str]) -> dict:
    row = {column: headers.get(name) for column, name in HEADER_COLUMNS.items()}
    try:
        date = datetime.fromisoformat(headers.get("warc-date", ""))
        row["date"] = date if date.tzinfo else date.replace(tzinfo=UTC)
    except ValueError:
        row["date"] = None
    length = int(headers["content-length"])
    fields = list(headers.items())
    return row | {"content_length": length, "file": path, "headers": fields}


def _can_push_down(predicate: source.Filter) -> bool:
    if isinstance(predicate, source.Not):
        return _can_push_down(predicate.child)
    is_supported = type(predicate) in (
        *COMPARISONS,
        source.EqualNullSafe,
        source.IsNull,
        source.IsNotNull,
    )
    return (
        is_supported
        and len(predicate.attribute) == 1
        and predicate.attribute[0] in PUSHDOWN_COLUMNS
    )


def _get_filter_attribute(predicate: source.Filter) -> tuple[str, ...]:
    return (
        _get_filter_attribute(predicate.child)
        if isinstance(predicate, source.Not)
        else tuple(predicate.attribute)
    )


def _evaluate_filter(predicate: source.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL's three-valued logic."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(predicate, source.IsNull)
    if isinstance(predicate, source.EqualNullSafe):
        return value == predicate.value
    return (
        None if value is None else COMPARISONS[type(predicate)](value, predicate.value)
    )
