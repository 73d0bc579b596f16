"""List, verify and copy files on the executors.

Spark's own listing skips empty files and names that start with ``.`` or ``_``, and collects the
results on the driver. These functions include every file. A root is a local path or any URI that
``pyarrow.fs`` supports, such as ``hdfs://`` or ``s3://``.
"""

from __future__ import annotations

import hashlib
import os
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill import schemas
from quotemill.session import materialize, register_pickle_by_value, task_count

register_pickle_by_value(__name__)

MAX_ENTRIES_PER_TASK = 10_000
COPY_BUFFER_BYTES = 8 << 20

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and a path within it."""
    if re.match(r"\w[\w+.-]*:/", str(path)):
        return fs.FileSystem.from_uri(quote(str(path), safe=":/@"))
    return fs.LocalFileSystem(), os.path.abspath(path)


def list_files(
    spark: SparkSession, root: str, max_entries: int = MAX_ENTRIES_PER_TASK
) -> DataFrame:
    """List the relative path, size and mtime of every file under ``root``, which need not exist.

    A task traverses a directory tree until it has seen ``max_entries`` entries. It returns any
    unvisited directories with a null size, and the next pass repartitions them across all tasks.
    """
    file_system, base_path = resolve_file_system(root)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start_dir in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            dirs, files, entry_count = [start_dir], [], 0
            while dirs and entry_count < max_entries:
                selector = fs.FileSelector(
                    f"{base_path}/{dirs.pop()}".rstrip("/"), allow_not_found=True
                )
                for entry in file_system.get_file_info(selector):
                    entry_count, path = (
                        entry_count + 1,
                        entry.path[len(base_path) + 1 :],
                    )
                    if entry.is_file:
                        files.append((path, entry.size, entry.mtime))
                    elif entry.type == fs.FileType.Directory:
                        dirs.append(path)
            if rows := files + [(path, None, None) for path in dirs]:
                yield pa.record_batch(list(zip(*rows)), schema=_LISTING_SCHEMA)

    pending = spark.range(0, 1, 1, 1).select(F.lit("").alias("file_path"))
    listings = []
    while not listings or not pending.isEmpty():
        partitioned = (
            pending.repartition(task_count(spark), "file_path") if listings else pending
        )
        listings.append(
            materialize(
                partitioned.mapInArrow(walk, from_arrow_schema(_LISTING_SCHEMA))
            )
        )
        pending = listings[-1].where(F.col("size_bytes").isNull())
    return schemas.union_all(listings).where(F.col("size_bytes").isNotNull())


def copy_files(files: DataFrame, source: str, target: str) -> DataFrame:
    """Eagerly copy each ``file_path`` from source to target, adding the byte count as ``sent``.

    Each copy is written to a temporary file and renamed on completion, replacing any existing file.
    """
    file_system, base_path = resolve_file_system(target)

    def copy_file(src: pa.NativeFile, path: str) -> int:
        parent = f"{base_path}/{path}".rpartition("/")[0]
        file_system.create_dir(parent)
        with file_system.open_output_stream(
            tmp_path := f"{parent}/.{uuid.uuid4().hex}.part"
        ) as dst:
            shutil.copyfileobj(src, dst, COPY_BUFFER_BYTES)
        file_system.move(tmp_path, f"{base_path}/{path}")
        return src.tell()

    return materialize(
        _map_files(files, source, pa.field("sent", pa.int64()), copy_file)
    )


def with_row_counts(files: DataFrame, root: str) -> DataFrame:
    """Add the row count from each Parquet footer as ``rows``, or null if the footer is invalid."""

    def read_row_count(file: pa.NativeFile, path: str) -> int | None:
        try:
            return parquet.read_metadata(file).num_rows
        except pa.ArrowInvalid:
            return None

    return _map_files(files, root, pa.field("rows", pa.int64()), read_row_count)


def with_checksums(files: DataFrame, root: str) -> DataFrame:
    """Add a ``sha256`` column with the checksum of each file."""

    def compute_checksum(file: pa.NativeFile, path: str) -> str:
        return hashlib.file_digest(file, "sha256").hexdigest()

    return _map_files(files, root, pa.field("sha256", pa.string()), compute_checksum)


def _map_files(
    files: DataFrame, root: str, output_field: pa.Field, func: Callable
) -> DataFrame:
    file_system, base_path = resolve_file_system(root)

    def process_file(path: str) -> object:
        with file_system.open_input_file(f"{base_path}/{path}") as file:
            return func(file, path)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(map(process_file, batch["file_path"].to_pylist()))
            yield batch.append_column(
                output_field, pa.array(results, output_field.type)
            )

    schema = schemas.combine(files.schema, from_arrow_schema(pa.schema([output_field])))
    return files.repartition(task_count(files.sparkSession), "file_path").mapInArrow(
        process_batches, schema
    )
