"""Storage queries: land, compact and upload pulls, and build the medallion layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import sync
from quotemill.plans import maintenance
from quotemill.plans.workflow import Workflow
from quotemill.queries import prices, research
from quotemill.queries.inputs import CLOCK, Inputs
from quotemill.sources.exports import EXPORTED_DATASETS
from quotemill.sources.landing import PRICES

VOLUME_ROOT = "/Volumes/workspace/default/raw"


def land_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all raw datasets, register SQL views, and return an inventory of the stored pulls."""
    inputs = Inputs(spark, data_dir)
    maintenance.import_pulls(inputs, inputs.zone, EXPORTED_DATASETS)
    inputs.zone.register_views(*EXPORTED_DATASETS)
    return maintenance.inventory(inputs.zone, EXPORTED_DATASETS)


LAND_PULLS_SQL = " UNION ALL ".join(f"""
    SELECT '{dataset.name}' AS dataset, provider, pull_id, count(*) AS row_count,
        min(pulled_at) AS first_pulled_at, max(pulled_at) AS last_pulled_at
    FROM {table} GROUP BY provider, pull_id
    """ for dataset, table in EXPORTED_DATASETS.items())


def compact_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the price pulls, write a deduplicated copy, and report counts before and after."""
    inputs = Inputs(spark, data_dir)
    maintenance.import_pulls(inputs, inputs.zone, [PRICES])
    target_path = inputs.warehouse.path("compact", "prices")
    return maintenance.compact_pulls(inputs.zone, PRICES, target_path)


COMPACT_PULLS_SQL = f"""
FROM (
    SELECT ticker, count(*) AS rows_before, count(DISTINCT pull_id) AS pulls_before
    FROM raw_prices GROUP BY ticker)
JOIN (
    SELECT ticker, count(*) AS rows_after, count(DISTINCT pull_id) AS pulls_after,
        min(date) AS first_date, max(date) AS last_date
    FROM ({prices.SILVER_PRICES_SQL}) GROUP BY ticker) USING (ticker)
"""


def sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed files that are missing from the remote volume or differ in size."""
    inputs = Inputs(spark, data_dir)
    return sync.sync_plan(
        inputs.table("local_files"), inputs.table("volume_files"), VOLUME_ROOT
    )


SYNC_PLAN_SQL = f"""
SELECT l.file_path, '{VOLUME_ROOT}/raw/' || l.file_path AS target_path,
    array_to_string(string_split(target_path, '/')[:-2], '/') AS target_dir, l.size_bytes,
    if(v.file_path IS NULL, 'absent', 'size') AS reason
FROM local_files l LEFT JOIN volume_files v ON v.file_path = '{VOLUME_ROOT}/raw/' || l.file_path
WHERE v.size_bytes IS DISTINCT FROM l.size_bytes
"""


def sync_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a pending upload's file, byte and directory counts and its first ten target paths."""
    local_files = Inputs(spark, data_dir).table("local_files")
    return sync.sync_summary(sync_plan(spark, data_dir), local_files)


SYNC_DRY_RUN_SQL = f"""
SELECT count(*) AS to_upload, (SELECT count(*) FROM local_files) - count(*) AS skipped,
    coalesce(sum(size_bytes), 0)::BIGINT AS pending_bytes,
    count(DISTINCT target_dir) AS directories,
    coalesce(list(target_path ORDER BY string_split(target_path, '/'))[:10], []) AS preview
FROM ({SYNC_PLAN_SQL})
"""


def layered_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze and silver in one run, resume with gold in a second, and report table stats."""
    inputs = Inputs(spark, data_dir)
    workflow_args = (inputs, inputs.sessions, inputs.warehouse, f"{CLOCK:%Y%m%d}")
    Workflow(*workflow_args).run(CLOCK, through="silver")
    resumed_workflow = Workflow(*workflow_args)
    resumed_workflow.run(CLOCK)
    return resumed_workflow.report()


LAYERED_WORKFLOW_SQL = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{table_name}' AS table_name, count(*) AS row_count,
        count(DISTINCT ticker) AS tickers, min(date) AS first_date, max(date) AS last_date,
        {run_no} AS built_in_run
    FROM ({source_sql})
    """
    for layer, table_name, run_no, source_sql in [
        ("bronze", "prices", 1, "FROM raw_prices"),
        ("bronze", "actions", 1, "FROM raw_actions"),
        ("silver", "prices", 1, prices.SILVER_PRICES_SQL),
        ("silver", "actions", 1, prices.SILVER_ACTIONS_SQL),
        ("silver", "aligned", 1, prices.ALIGN_CALENDAR_SQL),
        ("silver", "factors", 1, prices.ADJUSTMENT_FACTORS_SQL),
        ("gold", "features", 2, research.GOLD_FEATURES_SQL),
        ("gold", "deciles", 2, research.SIGNAL_DECILES_SQL),
    ]
)
