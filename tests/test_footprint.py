"""Test shuffle, sort and file listing costs, which only become noticeable on large tables."""

from __future__ import annotations

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.adjustments import (
    find_adj_close_mismatches,
    adjustment_factors,
)
from quotemill.operators.calendar import align_calendar
from quotemill.session import task_count
from quotemill.sources.exports import ExportFolder
from quotemill.sources.files import Folder
from quotemill.sources.landing import PRICES, LandingZone, PullExistsError
from quotemill.sources.tables import VersionedTable
from tests.plan_checks import get_physical_plan
from tests.support import make_bar, bars, collect_sorted_rows, table

DAYS = ["2023-05-05", "2024-01-02", "2024-01-03"]
OLD = [make_bar(ticker, bar_date) for ticker in ("A", "B", None) for bar_date in DAYS]
NEW = [make_bar("A", bar_date, "p2", 11.0) for bar_date in DAYS[1:]]
ACTIONS_SCHEMA = "ticker string, date date, action_type string, value double"


def collect_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Execute the query and return the input columns of each shuffle in its final plan."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_ids = set(
        re.findall(r" Exchange \((\d+)\)", plan.partition("== Initial Plan ==")[0])
    )
    inputs = (
        re.search(rf"\({exchange_id}\) Exchange\nInput (.*)", plan)[1]
        for exchange_id in exchange_ids
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrame passed to each ``VersionedTable`` commit."""
    committed_dfs = []
    original_commit = VersionedTable._commit

    def record_commit(versioned_table, df, *args):
        committed_dfs.append(df)
        return original_commit(versioned_table, df, *args)

    monkeypatch.setattr(VersionedTable, "_commit", record_commit)
    return committed_dfs


def test_adjustments_require_single_sort(spark):
    prices_df = bars(
        spark, make_bar("A", DAYS[0], close=8.0), make_bar("A", DAYS[2], close=100.0)
    )
    actions = [("A", ex_date, "dividend", 4.0) for ex_date in DAYS] + [
        ("A", DAYS[2], "split", 2.0)
    ]
    mismatches_df = find_adj_close_mismatches(
        prices_df, table(spark, ACTIONS_SCHEMA, actions)
    )
    assert get_physical_plan(mismatches_df).count("Sort [") == 1
    assert collect_sorted_rows(mismatches_df, "date", "derived_adj_close", "gap") == [
        (DAYS[0], 2.0, 3.0)
    ]


def test_partition_discovery_tasks_are_capped_at_default_parallelism(spark, tmp_path):
    sc = spark.sparkContext
    zone = LandingZone(spark.newSession(), tmp_path)
    for i in range(40 + sc.defaultParallelism):
        (tmp_path / f"raw/prices/provider=feed/pull_id=p{i}").mkdir(parents=True)
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        zone.read(PRICES)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism


def test_adjustment_factor_partitions_are_not_coalesced(spark):
    factors_df = adjustment_factors(bars(spark, *OLD), table(spark, ACTIONS_SCHEMA, []))
    assert factors_df.rdd.getNumPartitions() == task_count(spark)


def test_landing_multiple_pulls_opens_file_system_once(spark, zone, monkeypatch):
    zone.land(PRICES, bars(spark, *OLD))
    monkeypatch.setattr(
        "quotemill.sources.landing.Folder", folder_spy := Mock(wraps=Folder)
    )
    zone.land(PRICES, bars(spark, *(make_bar("A", DAYS[0], f"q{i}") for i in range(5))))
    assert folder_spy.call_count == 1
    with pytest.raises(PullExistsError, match="q3"):
        zone.land(PRICES, bars(spark, *NEW, make_bar("B", DAYS[0], "q3")))


def make_session_with_large_file(spark: SparkSession, folder: Path) -> SparkSession:
    """Create a 120 MB file in ``folder`` and return a session that splits files by size only."""
    folder.mkdir(parents=True)
    # A sparse dummy file of zeros is enough: Spark plans the scan but never reads the file.
    with (folder / "part.parquet").open("wb") as file:
        file.truncate(120 << 20)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


def test_export_price_scan_limits_partition_size(spark, tmp_path):
    session = make_session_with_large_file(spark, tmp_path / "raw_prices.parquet")
    assert ExportFolder(session, tmp_path).read(PRICES).rdd.getNumPartitions() == 4


def test_landing_zone_price_scan_limits_partition_size(spark, tmp_path):
    session = make_session_with_large_file(
        spark, tmp_path / "raw/prices/provider=feed/pull_id=p1"
    )
    assert LandingZone(session, tmp_path).read(PRICES).rdd.getNumPartitions() == 4
