from __future__ import annotations

from pathlib import Path

import pytest

from quotemill import schemas
from tests.support import with_failing_column, collect_sorted_values


def test_table_can_be_overwritten_from_its_own_rows(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    previous_df = table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_values(warehouse.table("silver", "numbers").read(), "id") == [
        10,
        11,
        12,
    ]
    assert collect_sorted_values(previous_df, "id") == [0, 1, 2]
    assert [Path(version_dir).name for version_dir in table.superseded()] == [
        "v000000001"
    ]


def test_failed_write_preserves_previous_version(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken on purpose"):
        table.replace(with_failing_column(spark.range(5), "id"))
    assert collect_sorted_values(table.read(), "id") == [0, 1]


def test_files_without_commit_marker_are_ignored(spark, warehouse):
    table = warehouse.table("silver", "numbers")
    spark.range(5).write.parquet(f"{table.path}/v000000001")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert collect_sorted_values(table.replace(spark.range(1)), "id") == [0]


def test_declared_schema_applies_before_and_after_first_write(spark, warehouse):
    table = warehouse.table("silver", "numbers", schemas.fields(id=schemas.STRING))
    assert collect_sorted_values(table.read(), "id") == []
    table.replace(spark.range(1).selectExpr("'extra' AS other", "id"))
    assert (table.read().columns, collect_sorted_values(table.read(), "id")) == (
        ["id"],
        ["0"],
    )
