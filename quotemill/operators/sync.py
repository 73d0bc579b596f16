"""Plan an upload from two file listings. Compares file sizes, not content or timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.paths import parent_folder, target_path


def sync_plan(
    local_files: DataFrame, remote_files: DataFrame, remote_root: str
) -> DataFrame:
    """Return local files whose copy under ``remote_root`` is ``absent`` or differs in ``size``.

    Local paths are relative to the landing zone; remote paths are absolute.
    """
    remote = remote_files.select(
        F.col("file_path").alias("remote_path"),
        F.col("size_bytes").alias("remote_size"),
    )
    return (
        local_files.withColumn("target_path", target_path(remote_root, "file_path"))
        .join(remote, F.col("target_path") == F.col("remote_path"), "left")
        .filter(~F.equal_null("size_bytes", "remote_size"))
        .select(
            "file_path",
            "target_path",
            parent_folder("target_path").alias("target_dir"),
            "size_bytes",
            F.when(F.col("remote_path").isNull(), "absent")
            .otherwise("size")
            .alias("reason"),
        )
    )


def sync_summary(
    plan: DataFrame, local_files: DataFrame, preview_limit: int = 10
) -> DataFrame:
    """Summarize a ``sync_plan`` in one row, previewing its first targets in directory order."""
    sorted_targets = plan.select(F.split("target_path", "/").alias("segments")).orderBy(
        "segments"
    )
    sorted_segments = F.sort_array(F.collect_list("segments"))
    preview_paths = sorted_targets.limit(preview_limit).select(
        F.transform(sorted_segments, lambda s: F.array_join(s, "/"))
    )
    return plan.agg(
        F.count("*").alias("to_upload"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("pending_bytes"),
        F.count_distinct("target_dir").alias("directories"),
    ).select(
        "to_upload",
        (local_files.select(F.count("*")).scalar() - F.col("to_upload")).alias(
            "skipped"
        ),
        "pending_bytes",
        "directories",
        preview_paths.scalar().alias("preview"),
    )
