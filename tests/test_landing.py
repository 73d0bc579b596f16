from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotemill import schemas
from quotemill.operators.coverage import latest_price_dates
from quotemill.operators.versions import latest_pull
from quotemill.plans.maintenance import import_pulls
from quotemill.sources.exports import EXPORTED_DATASETS, ExportFolder
from quotemill.sources.landing import (
    INGEST_LOG,
    MEMBERSHIP,
    PRICES,
    Pull,
    PullExistsError,
)
from tests.support import (
    assert_same_table,
    make_bar,
    bars,
    snapshot_file_stats,
    moment,
    collect_sorted_rows,
    table,
)

PULL = Pull("feed", moment("2026-09-15 10:18"))


def test_pull_id_is_utc_start_timestamp():
    assert PULL.id == "20260915T101800Z"
    tokyo_pull = Pull("feed", datetime.fromisoformat("2026-09-16T01:00+09:00"))
    assert (tokyo_pull.id, str(tokyo_pull.day)) == ("20260915T160000Z", "2026-09-15")


def test_pull_rejects_naive_datetime_and_invalid_provider_name():
    with pytest.raises(ValueError, match="time zone"):
        Pull("feed", datetime(2026, 9, 15))
    with pytest.raises(ValueError, match="folder name"):
        Pull("../feed", PULL.clock)


def test_provider_and_pull_id_are_stored_only_in_partition_path(spark, zone):
    landed_df = zone.land_pull(
        PRICES, bars(spark, make_bar("AAA", "2024-01-02")).drop("pulled_at"), PULL
    )
    (path,) = Path(zone.raw).glob(
        "prices/provider=feed/pull_id=20260915T101800Z/*.parquet"
    )
    parquet_file = pq.ParquetFile(path)
    assert parquet_file.schema.names == [*schemas.BAR.names, "pulled_at"]
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert collect_sorted_rows(landed_df, *schemas.LINEAGE.names) == [
        ("2026-09-15 10:18:00", "feed", PULL.id)
    ]


def test_all_datasets_round_trip(spark, zone, awkward_data):
    source = ExportFolder(spark, awkward_data)
    import_pulls(source, zone, EXPORTED_DATASETS)
    for dataset in EXPORTED_DATASETS:
        assert_same_table(zone.read(dataset), source.read(dataset))


def test_partition_values_are_preserved_as_strings(spark, zone):
    zone.land(
        PRICES, bars(spark, make_bar("AAA", "2024-01-02", "007", provider="a/b=1"))
    )
    assert collect_sorted_rows(zone.read(PRICES), "provider", "pull_id") == [
        ("a/b=1", "007")
    ]
    assert zone.pulls(PRICES) == [("a/b=1", "007")]


def test_landed_pulls_are_immutable(spark, zone):
    existing_bar = make_bar("AAA", "2024-01-02", PULL.id)
    new_bar = make_bar("AAA", "2024-01-03", "p2")
    zone.land(PRICES, bars(spark, existing_bar))
    stats_before = snapshot_file_stats(zone.raw)
    with pytest.raises(PullExistsError):
        zone.land(PRICES, bars(spark, new_bar, existing_bar))
    with pytest.raises(PullExistsError):
        zone.land_pull(PRICES, bars(spark, new_bar), PULL)
    assert snapshot_file_stats(zone.raw) == stats_before
    zone.land(PRICES, bars(spark, existing_bar | {"provider": "other"}))
    assert snapshot_file_stats(zone.raw).items() > stats_before.items()


def test_missing_dataset_reads_as_empty_with_schema(zone):
    assert zone.read(PRICES).schema == schemas.PRICES
    assert (
        collect_sorted_rows(latest_pull(zone.read(PRICES)))
        == collect_sorted_rows(zone.read_latest(PRICES))
        == []
    )
    assert latest_price_dates(zone.read(PRICES)).columns == ["ticker", "last_date"]
    assert (zone.pulls(PRICES), collect_sorted_rows(zone.listing())) == ([], [])


def test_empty_ingest_log_still_records_pull(spark, zone):
    assert (
        collect_sorted_rows(
            zone.land_pull(INGEST_LOG, schemas.empty(spark, schemas.OUTCOME), PULL)
        )
        == []
    )
    assert zone.pulls(INGEST_LOG) == [("feed", PULL.id)]


def test_preserves_unbounded_intervals_and_all_null_column(spark, zone):
    intervals = [
        {"ticker": "A", "end_date": "2010-01-01"},
        {"ticker": "B", "start_date": "2020-01-01"},
    ]
    zone.land_pull(MEMBERSHIP, table(spark, schemas.MEMBERSHIP, intervals), PULL)
    assert zone.read(MEMBERSHIP).schema == schemas.MEMBERSHIP
    assert collect_sorted_rows(
        zone.read(MEMBERSHIP), "ticker", "start_date", "end_date", "note"
    ) == [
        ("A", None, "2010-01-01", None),
        ("B", "2020-01-01", None, None),
    ]


def test_latest_pull_latest_price_dates_and_sql_views(spark, zone):
    first_pull_bars = [
        make_bar("AAA", "2024-01-02"),
        make_bar("AAA", "2024-01-03"),
        make_bar("BBB", "2024-01-02"),
    ]
    zone.land(
        PRICES, bars(spark, *first_pull_bars, make_bar("AAA", "2024-01-04", "p2"))
    )
    assert collect_sorted_rows(latest_pull(zone.read(PRICES)), "ticker", "pull_id") == [
        ("AAA", "p2")
    ]
    watermarks = collect_sorted_rows(latest_price_dates(zone.read(PRICES)))
    assert watermarks == [("AAA", "2024-01-04"), ("BBB", "2024-01-02")]
    zone.register_views()
    count_sql = "SELECT count(*) AS n, (SELECT count(*) FROM reference_changes) AS m FROM prices"
    assert collect_sorted_rows(spark.sql(count_sql)) == [(4, 0)]


def test_read_latest_spans_providers_and_skips_empty_pull(spark, zone):
    latest_bars = [
        make_bar("AAA", "2024-01-03", "2024", provider=name) for name in ("one", "two")
    ]
    zone.land(PRICES, bars(spark, make_bar("AAA", "2024-01-02", "2023"), *latest_bars))
    zone.land_pull(PRICES, bars(spark), PULL)
    assert_same_table(zone.read_latest(PRICES), bars(spark, *latest_bars))
