"""Landing zone maintenance: importing, uploading, mirroring and compacting pulls."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.paths import target_path
from quotemill.operators.coverage import date_range_aggregates, pull_inventory
from quotemill.operators.skew import repeat_rows
from quotemill.operators.sync import sync_plan
from quotemill.operators.versions import latest_versions
from quotemill.schemas import BAR_KEY, PULL_KEY, union_all
from quotemill.session import materialize, run_concurrently
from quotemill.sources.landing import (
    COMPRESSION,
    DATASETS,
    INGEST_LOG,
    Dataset,
    LandingZone,
    RawSource,
)
from quotemill.sources.transfers import (
    copy_files,
    list_files,
    with_checksums,
    with_row_counts,
)

_PULL_FILE = r"\A(?:(.*)/)?provider=([^/]*)/pull_id=([^/]*)/[^/]*\z"


class MirrorDivergedError(RuntimeError):
    """Raised when a mirrored pull contains rows that are not in the source."""


def import_pulls(
    source: RawSource, zone: LandingZone, datasets: Iterable[Dataset]
) -> None:
    """Import full datasets into the landing zone, preserving each row's provider and pull ID."""
    run_concurrently(
        zone.spark, *(partial(zone.land, d, source.read(d)) for d in datasets)
    )


def inventory(zone: LandingZone, datasets: Iterable[Dataset] = DATASETS) -> DataFrame:
    """Return the row count and fetch times of every landed pull, by dataset."""
    return union_all(
        pull_inventory(zone.read(dataset)).select(
            F.lit(dataset.name).alias("dataset"), "*"
        )
        for dataset in datasets
    )


def upload_plan(zone: LandingZone, volume_root: str) -> DataFrame:
    """Build the ``sync_plan`` for copying the landing zone's files to ``volume_root``."""
    target_listing = LandingZone(zone.spark, volume_root).listing()
    remote_files = target_listing.withColumn(
        "file_path", target_path(volume_root, "file_path")
    )
    return sync_plan(zone.listing(), remote_files, volume_root)


def upload(zone: LandingZone, volume_root: str, *, dry_run: bool = False) -> DataFrame:
    """Execute the ``upload_plan`` and return it with the bytes ``sent`` for each file.

    Relative paths are preserved, and target files whose size differs are overwritten. Nothing else
    in the target is modified. The ingest log is copied last so that it also marks a pull as
    complete in the target. A dry run only returns the plan, with ``sent`` set to null.
    """
    plan = materialize(upload_plan(zone, volume_root))
    target = LandingZone(zone.spark, volume_root)
    if dry_run:
        return plan.withColumn("sent", F.lit(None).cast("long"))
    is_log = F.col("file_path").startswith(f"{INGEST_LOG.name}/")
    return union_all(
        copy_files(plan.filter(cond), zone.raw, target.raw)
        for cond in (~is_log, is_log)
    )


def verify_upload(zone: LandingZone, volume_root: str) -> DataFrame:
    """Count each pull's ``files`` and check that uploaded paths and checksums are ``identical``."""
    source_files, target_files = (
        with_checksums(side.listing(), side.raw).select(
            "file_path", F.col("sha256").alias(name)
        )
        for side, name in (
            (zone, "ours"),
            (LandingZone(zone.spark, volume_root), "theirs"),
        )
    )
    identical = F.bool_and(F.equal_null("ours", "theirs")).alias("identical")
    pulls = filter_pull_files(
        source_files.join(target_files, "file_path", "full")
    ).groupBy("dataset", *PULL_KEY)
    return pulls.agg(F.count("ours").alias("files"), identical).filter("files > 0")


def filter_pull_files(files: DataFrame) -> DataFrame:
    """Keep files in pull partitions, adding ``dataset``, ``provider`` and ``pull_id`` columns."""
    # Spark URL-encodes partition directory names, but treats a plus sign as a literal.
    path = F.replace("file_path", F.lit("+"), F.lit("%2B"))
    path_columns = {
        name: F.url_decode(F.regexp_extract(path, _PULL_FILE, group))
        for group, name in enumerate(["dataset", *PULL_KEY], start=1)
    }
    return files.filter(path.rlike(_PULL_FILE)).withColumns(path_columns)


def _pull_files(zone: LandingZone, dataset: Dataset, struct_name: str) -> DataFrame:
    """List a dataset's files, with ``size_bytes``, ``is_data`` and ``rows`` in ``struct_name``."""
    files = filter_pull_files(list_files(zone.spark, zone.path(dataset)))
    files = files.withColumn("is_data", ~F.col("file_path").rlike(r"/[._][^/]*\z"))
    data_files = with_row_counts(files.filter("is_data"), zone.path(dataset))
    stats = F.struct("size_bytes", "is_data", "rows").alias(struct_name)
    return union_all([data_files, files.filter("NOT is_data")]).select(
        *PULL_KEY, "file_path", stats
    )


def mirror(
    source: LandingZone, target: LandingZone, dataset: Dataset, *, dry_run: bool = False
) -> DataFrame:
    """Incrementally copy a dataset to ``target`` and return a report row per source pull.

    Pulls are ``copied`` file by file, including empty pulls, and truncated files are copied again.
    If the target stores a pull in different files, such as those from a streaming write, row counts
    are compared instead and only the missing rows are appended. If any of those files is
    unreadable, the pull is marked ``damaged`` and left for manual review. Complete pulls are
    ``skipped`` and nothing is deleted, so it is safe to rerun after any failure. A dry run only
    returns the report.
    """
    source_files = _pull_files(source, dataset, "ours")
    target_files = _pull_files(target, dataset, "theirs")
    files = materialize(
        source_files.join(target_files, [*PULL_KEY, "file_path"], "full")
    )
    needs_copy = F.expr(
        "ours IS NOT NULL AND NOT ours.size_bytes <=> theirs.size_bytes"
    )
    action = F.expr(
        """CASE WHEN rewritten AND unreadable THEN 'damaged'
        WHEN if(rewritten, rows_before != source_rows, unsent) THEN 'copied' ELSE 'skipped' END"""
    )
    pulls = files.groupBy(*PULL_KEY).agg(
        F.zeroifnull(F.sum("ours.rows")).alias("source_rows"),
        F.zeroifnull(F.sum("theirs.rows")).alias("rows_before"),
        F.expr("count(ours) > 0 AS in_source"),
        F.expr("count_if(ours IS NULL AND theirs.is_data) > 0 AS rewritten"),
        F.expr("count_if(theirs.is_data AND theirs.rows IS NULL) > 0 AS unreadable"),
        F.bool_or(needs_copy).alias("unsent"),
    )
    plan = materialize(pulls.filter("in_source").withColumn("action", action))
    report = plan.select(*PULL_KEY, "source_rows", "rows_before", "action")
    pending = plan.filter(F.col("action") == "copied")
    if dry_run or pending.isEmpty():
        return report.withColumn("rows_after", F.col("rows_before"))

    if not (partial_pulls := pending.filter("rewritten")).isEmpty():
        pull_dfs = (
            zone.read_pulls(dataset, partial_pulls) for zone in (source, target)
        )
        target.top_up(dataset, _missing_rows(*pull_dfs))
    to_copy = files.filter(needs_copy).join(
        pending.filter("NOT rewritten"), PULL_KEY, "left_semi"
    )
    copy_files(to_copy.select("file_path"), source.path(dataset), target.path(dataset))
    target_counts = _pull_files(target, dataset, "now").groupBy(*PULL_KEY)
    target_counts = target_counts.agg(
        F.zeroifnull(F.sum("now.rows")).alias("rows_after")
    )
    return report.join(target_counts, PULL_KEY)


def mirror_zone(
    source: LandingZone, target: LandingZone, *, dry_run: bool = False
) -> DataFrame:
    """Mirror every dataset, copying the ingest log last so it still marks pulls as complete."""
    return union_all(
        mirror(source, target, dataset, dry_run=dry_run).select(
            F.lit(dataset.name).alias("dataset"), "*"
        )
        for dataset in (*source.page_archives(), *DATASETS)
    )


def _missing_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the source rows missing from ``target_df``, preserving duplicates."""
    signed_dfs = [
        source_df.withColumn("copies", F.lit(1)),
        target_df.withColumn("copies", F.lit(-1)),
    ]
    count_diffs = materialize(
        union_all(signed_dfs)
        .groupBy(source_df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") != 0)
    )
    if diverged := count_diffs.filter(F.col("copies") < 0).select(PULL_KEY).first():
        raise MirrorDivergedError(
            f"pull {diverged.pull_id} of {diverged.provider} has rows that the source does not"
        )
    return repeat_rows(count_diffs).drop("copy_no")


def compact_pulls(
    zone: LandingZone, dataset: Dataset, output_path: str, key: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Write the latest version of each key, with its lineage, to a new ``output_path``.

    Files are sized by bytes and range-partitioned by key, so readers can skip most of them. Landed
    pulls are not modified. Returns row and pull counts per ticker before and after compaction.
    """
    landed = zone.read(dataset)
    latest = (
        latest_versions(landed, key).repartitionByRange(*key).sortWithinPartitions(*key)
    )
    latest.write.parquet(output_path, compression=COMPRESSION)
    compacted = zone.spark.read.schema(dataset.schema).parquet(output_path)

    def build_counts(suffix: str) -> list[Column]:
        pull_count = F.count_distinct("pull_id").alias(f"pulls_{suffix}")
        return [F.count("*").alias(f"rows_{suffix}"), pull_count]

    counts_before = landed.groupBy("ticker").agg(*build_counts("before"))
    return counts_before.join(
        compacted.groupBy("ticker").agg(
            *build_counts("after"), *date_range_aggregates()
        ),
        "ticker",
    )
