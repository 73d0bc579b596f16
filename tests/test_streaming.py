from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from quotemill import schemas
from quotemill.plans.bronze import BronzeTable
from quotemill.sources.exports import ExportFolder
from quotemill.sources.files import Folder
from quotemill.sources.landing import INGEST_LOG, PRICES, LandingZone
from quotemill.streaming import jobs
from tests.support import (
    NAN,
    assert_same_table,
    make_bar,
    bars,
    dated_back,
    moment,
    collect_sorted_rows,
    table,
)

NEWER_BARS = [
    make_bar("A", "2024-01-05", "p2", 12.0),
    make_bar("B", "2024-01-05", "p2", NAN),
] * 2
LATE_ARRIVING_BARS = [
    make_bar("A", "2024-01-05", "p1", 11.0),
    make_bar("A", "2004-01-05", "p1", 1.0),
]


@contextmanager
def dying_after_the_table_is_written(monkeypatch) -> Iterator[None]:
    """Inject a worst-case failure between the table write and the micro-batch checkpoint commit."""
    original_mark: Callable = Folder.mark

    def mark_then_fail(folder: Folder, name: str) -> None:
        original_mark(folder, name)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(Folder, "mark", mark_then_fail)
        yield


def test_files_are_forwarded_exactly_once_across_restarts(spark, zone, tmp_path):
    target = LandingZone(spark, tmp_path / "downstream")
    for batch in ([], NEWER_BARS, LATE_ARRIVING_BARS, []):
        zone.land(PRICES, bars(spark, *batch).selectExpr("*", "7 AS request_id"))
        jobs.forward_new_pulls(
            zone, target, PRICES, str(tmp_path / "progress")
        ).awaitTermination()
    assert_same_table(
        target.read(PRICES), bars(spark, *NEWER_BARS, *LATE_ARRIVING_BARS)
    )
    assert_same_table(target.read(PRICES, traced=True), zone.read(PRICES, traced=True))
    assert target.pulls(PRICES) == zone.pulls(PRICES)


def test_bronze_loads_files_exactly_once_and_records_lineage(spark, zone, warehouse):
    assert collect_sorted_rows(BronzeTable(warehouse, "prices", PRICES).read()) == []
    for batch_no, batch in enumerate(([], NEWER_BARS, LATE_ARRIVING_BARS, []), start=1):
        zone.land(PRICES, bars(spark, *batch))
        BronzeTable(warehouse, "prices", PRICES).load(
            zone, moment(f"2024-03-0{batch_no}")
        )
    bronze_df = BronzeTable(warehouse, "prices", PRICES).read()
    assert_same_table(
        bronze_df.select(schemas.PRICES.names),
        bars(spark, *NEWER_BARS, *LATE_ARRIVING_BARS),
    )
    for pull_id, loaded_at, source_file in collect_sorted_rows(
        bronze_df, "pull_id", "loaded_at", "source_file"
    ):
        assert (
            loaded_at
            == {"p2": "2024-03-02 00:00:00", "p1": "2024-03-03 00:00:00"}[pull_id]
        )
        assert f"{zone.raw}/prices/provider=feed/pull_id={pull_id}/" in source_file


def test_bronze_loads_backdated_file_added_to_export(spark, warehouse, tmp_path):
    bronze = BronzeTable(warehouse, "prices", PRICES)
    for batch, file_age in ((NEWER_BARS, 0), (LATE_ARRIVING_BARS, 30)):
        with dated_back(tmp_path, file_age):
            bars(spark, *batch).write.parquet(
                str(tmp_path / "raw_prices.parquet"), "append"
            )
        bronze.load(ExportFolder(spark, tmp_path), moment("2024-03-01"))
    assert_same_table(
        bronze.read().select(schemas.PRICES.names),
        bars(spark, *NEWER_BARS, *LATE_ARRIVING_BARS),
    )


def test_high_water_marks_are_monotonic_and_replay_is_idempotent(
    spark, zone, warehouse, monkeypatch
):
    zone.land(PRICES, bars(spark, *NEWER_BARS))
    with dying_after_the_table_is_written(monkeypatch):
        jobs.track_high_water_marks(zone, warehouse).awaitTermination()
    zone.land(PRICES, bars(spark, *LATE_ARRIVING_BARS))
    jobs.track_high_water_marks(zone, warehouse).awaitTermination()
    high_water_marks = collect_sorted_rows(jobs.high_water_marks(warehouse).read())
    assert high_water_marks == [
        ("A", "2024-01-05", "p2", 4),
        ("B", "2024-01-05", "p2", 2),
    ]


def test_ingest_health_stream_aggregates_late_rows_by_event_date(
    spark, zone, warehouse
):
    entries = [("p2", "2024-01-02 23:59", "ok"), ("p3", "2024-01-03", "empty")]
    entries.append(("p1", "2024-01-02", "error"))
    query = jobs.watch_ingest_health(zone, warehouse, every="100 milliseconds")
    try:
        for pull_id, pulled_at, status in entries:
            row = {"dataset": "prices", "status": status, "rows": 5, "provider": "feed"}
            row |= {"pull_id": pull_id, "pulled_at": pulled_at}
            zone.land(INGEST_LOG, table(spark, schemas.INGEST_LOG, [row]))
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(jobs.ingest_health(warehouse).read()) == [
        ("feed", "2024-01-02", 2, 1, 1, 0, 5, 0.5),
        ("feed", "2024-01-03", 1, 0, 0, 1, 0, 0.0),
    ]
