from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from quotemill.operators.sync import sync_summary
from quotemill.operators.versions import current_prices
from quotemill.plans.maintenance import (
    MirrorDivergedError,
    compact_pulls,
    filter_pull_files,
    mirror,
    upload,
    upload_plan,
    verify_upload,
)
from quotemill.sources.exports import ExportFolder
from quotemill.sources.landing import PRICES, LandingZone, Pull
from quotemill.sources.transfers import list_files
from tests.support import (
    NAN,
    assert_same_table,
    make_bar,
    bars,
    snapshot_file_stats,
    moment,
    collect_sorted_rows,
    collect_sorted_values,
)

DAY = "2024-01-02"
COMPLETE_BAR = make_bar("A", DAY, "p1")
DUPLICATE_BAR = make_bar("A", DAY, "p2", NAN, volume=None)
ABSENT = make_bar("A", DAY, "p3")


@pytest.fixture
def target(spark, zone, tmp_path) -> LandingZone:
    """Create a mirror of ``zone`` with one complete, one partial and one target-only pull."""
    zone.land(
        PRICES,
        bars(
            spark, COMPLETE_BAR, *[DUPLICATE_BAR] * 3, make_bar("B", DAY, "p2"), ABSENT
        ),
    )
    target_zone = LandingZone(spark, tmp_path / "mirror")
    target_zone.land(
        PRICES, bars(spark, COMPLETE_BAR, DUPLICATE_BAR, make_bar("A", DAY, "own"))
    )
    return target_zone


@pytest.mark.parametrize("limit", [1_000, 0], ids=["few pulls", "many pulls"])
def test_mirror_copies_missing_rows_and_is_idempotent(zone, target, monkeypatch, limit):
    monkeypatch.setattr("quotemill.sources.landing.PULLS_IN_A_FILTER", limit)
    source_stats = snapshot_file_stats(zone.raw)
    target_stats_before = snapshot_file_stats(target.raw)
    assert collect_sorted_rows(mirror(zone, target, PRICES).drop("provider")) == [
        ("p1", 1, 1, "skipped", 1),
        ("p2", 4, 1, "copied", 4),
        ("p3", 1, 0, "copied", 1),
    ]
    assert_same_table(target.read(PRICES).filter("pull_id != 'own'"), zone.read(PRICES))
    target_stats_after = snapshot_file_stats(target.raw)
    assert target_stats_after.items() > target_stats_before.items()
    assert (
        collect_sorted_rows(mirror(zone, target, PRICES), "action")
        == [("skipped",)] * 3
    )
    assert (snapshot_file_stats(zone.raw), snapshot_file_stats(target.raw)) == (
        source_stats,
        target_stats_after,
    )


def test_mirror_dry_run_writes_nothing(zone, target):
    stats_before = snapshot_file_stats(target.raw)
    report = collect_sorted_rows(
        mirror(zone, target, PRICES, dry_run=True), "pull_id", "action", "rows_after"
    )
    assert report == [("p1", "skipped", 1), ("p2", "copied", 1), ("p3", "copied", 0)]
    assert snapshot_file_stats(target.raw) == stats_before


def test_mirror_rejects_diverged_target_without_writing(spark, zone, target):
    target.top_up(PRICES, bars(spark, make_bar("STRAY", DAY, "p2")))
    stats_before = snapshot_file_stats(target.raw)
    with pytest.raises(MirrorDivergedError, match="p2"):
        mirror(zone, target, PRICES)
    assert snapshot_file_stats(target.raw) == stats_before


def truncate_pull_file(zone: LandingZone, pull_id: str) -> None:
    file = next(Path(zone.raw).rglob(f"pull_id={pull_id}/*.parquet"))
    file.write_bytes(file.read_bytes()[:100])


def test_mirror_repairs_truncated_file_and_copies_empty_pull(spark, zone, tmp_path):
    target_zone = LandingZone(spark, tmp_path / "copy")
    empty_pull = Pull("idle", moment("2024-01-01"))
    zone.land(PRICES, bars(spark, COMPLETE_BAR, DUPLICATE_BAR))
    shutil.copytree(zone.raw, target_zone.raw)
    truncate_pull_file(target_zone, "p2")
    zone.land_pull(PRICES, bars(spark), empty_pull)
    for dry_run in (True, False):
        assert collect_sorted_rows(
            mirror(zone, target_zone, PRICES, dry_run=dry_run)
        ) == [
            ("feed", "p1", 1, 1, "skipped", 1),
            ("feed", "p2", 1, 0, "copied", int(not dry_run)),
            ("idle", empty_pull.id, 0, 0, "copied", 0),
        ]
    assert target_zone.pulls(PRICES) == zone.pulls(PRICES)
    assert upload_plan(zone, str(tmp_path / "copy")).isEmpty()


def test_mirror_reports_truncated_target_only_file_and_continues(zone, target):
    truncate_pull_file(target, "p2")
    report = collect_sorted_rows(
        mirror(zone, target, PRICES), "pull_id", "action", "rows_after"
    )
    assert report == [("p1", "skipped", 1), ("p2", "damaged", 0), ("p3", "copied", 1)]


@pytest.mark.parametrize("per_walk", [1, 100])
def test_list_files_returns_all_files_regardless_of_batch_size(
    spark, tmp_path, per_walk
):
    file_sizes = {".note": 1, "_done": 0, "a b/é+%20.gz": 3, "a b/_deep/er/x": 0}
    for name, size in file_sizes.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    files_df = list_files(spark, f"file:{tmp_path}", per_walk)
    assert dict(collect_sorted_rows(files_df, "file_path", "size_bytes")) == file_sizes
    assert list_files(spark, str(tmp_path / "absent")).isEmpty()


def test_upload_transfers_all_planned_files(spark, tmp_path):
    local, remote = (
        LandingZone(spark, tmp_path / name) for name in ("my zone (é)", "volume")
    )
    local.land(PRICES, bars(spark, COMPLETE_BAR, DUPLICATE_BAR))
    shutil.copytree(local.raw, remote.raw)
    local.land(PRICES, bars(spark, ABSENT))
    truncate_pull_file(remote, "p2")
    Path(remote.raw, "own.txt").touch()
    volume_path = str(tmp_path / "volume")
    local_stats = snapshot_file_stats(local.raw)
    remote_stats = snapshot_file_stats(remote.raw)

    # Each data file has a hidden checksum file beside it.
    plan_df = upload(local, volume_path, dry_run=True)
    expected = [("p2", "size"), ("p3", "absent"), ("p3", "absent")]
    assert (
        collect_sorted_rows(filter_pull_files(plan_df), "pull_id", "reason") == expected
    )
    summary_df = sync_summary(plan_df, local.listing())
    assert collect_sorted_rows(summary_df, "to_upload", "skipped", "directories") == [
        (3, 3, 2)
    ]
    assert collect_sorted_values(verify_upload(local, volume_path), "identical") == [
        False,
        False,
        True,
    ]
    assert snapshot_file_stats(remote.raw) == remote_stats

    assert upload(local, volume_path).filter("sent = size_bytes").count() == 3
    assert collect_sorted_rows(
        sync_summary(upload_plan(local, volume_path), local.listing())
    ) == [(0, 6, 0, 0, ())]
    assert (
        collect_sorted_values(verify_upload(local, volume_path), "identical")
        == [True] * 3
    )
    assert snapshot_file_stats(local.raw) == local_stats
    assert len(remote_stats.items() - snapshot_file_stats(remote.raw).items()) == 1


def test_compaction_writes_single_file_and_preserves_current_prices(
    spark, zone, tmp_path, awkward_data
):
    zone.land(PRICES, ExportFolder(spark, awkward_data).read(PRICES))
    stats_before = snapshot_file_stats(zone.raw)
    output_path = str(tmp_path / "compact")
    compact_pulls(zone, PRICES, output_path)
    compacted_df = spark.read.parquet(output_path)
    assert len(compacted_df.inputFiles()) == 1
    assert compacted_df.count() == current_prices(compacted_df).count()
    assert_same_table(current_prices(compacted_df), current_prices(zone.read(PRICES)))
    assert snapshot_file_stats(zone.raw) == stats_before
    with pytest.raises(AnalysisException, match="already exists"):
        compact_pulls(zone, PRICES, output_path)
