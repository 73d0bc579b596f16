"""Directory listings, marker files and file streams on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default, Spark ignores files more than a week older than the latest one it has seen.
MAX_FILE_AGE = "365000d"
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MAX_SCAN_BYTES = 32 << 20
FILES_PER_SCAN = 32


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Cap the session's input partition size at ``MAX_SCAN_BYTES``, preserving a lower setting.

    Versions are deduplicated by a sort within each input partition, where bars expand to about 15
    times their Parquet size. The open cost is scaled to keep Spark's default small-file packing.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    if sql_conf.filesMaxPartitionBytes() > MAX_SCAN_BYTES:
        open_cost_bytes = min(
            sql_conf.filesOpenCostInBytes(), MAX_SCAN_BYTES // FILES_PER_SCAN
        )
        spark.conf.set("spark.sql.files.maxPartitionBytes", MAX_SCAN_BYTES)
        spark.conf.set("spark.sql.files.openCostInBytes", open_cost_bytes)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit partition discovery to one task per core instead of one per directory.

    Listing a small directory costs far less than starting a task, and a stream lists all of its
    directories several times per load.
    """
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set(
        LISTING_PARALLELISM_SETTING,
        min(int(spark.conf.get(LISTING_PARALLELISM_SETTING)), cores),
    )


def file_stream(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Return a stream reader that picks up every file, regardless of its modification time."""
    return spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)


class Folder:
    """A directory on a Hadoop file system. Supports listing and creation, but not deletion."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._system.exists(self._hadoop_path(self.path))

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under the directory."""
        return self._system.exists(self._hadoop_path(f"{self.path}/{relative_path}"))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._hadoop_path(self.path))

    def find(self, pattern: str) -> list[tuple[str, ...]]:
        """Return the sorted matches of a glob pattern as tuples of relative path segments."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._hadoop_path(f"{self.path}/{pattern}"))
        if not matches:
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J calls per match.
        jvm_paths = getattr(
            self.spark._jvm, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(matches)
        joined = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(jvm_paths)
        paths = joined[1:-1].split(f",{self._system.getUri().getScheme()}:/")
        return sorted(tuple(path.split("/")[-depth:]) for path in paths)

    def mark(self, relative_path: str) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        return self._system.createNewFile(
            self._hadoop_path(f"{self.path}/{relative_path}")
        )
