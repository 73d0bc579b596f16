"""Test the CLI commands in typical workflow order against a single landing zone."""

from __future__ import annotations

import shlex

import pytest

from quotemill.cli import Commands, main, parse_arguments
from quotemill.schemas import RUN_REQUESTS
from quotemill.sources.providers import ProviderRegistry, TableProvider
from tests.sample_pages import MEMBER_HEADER_HTML, render_html_table
from tests.support import make_bar, bars, collect_sorted_rows, table


def own_providers(spark) -> ProviderRegistry:
    return ProviderRegistry(
        TableProvider("bulk", bars(spark, make_bar("AAA", "2024-01-02")))
    )


def test_end_to_end_workflow(spark, tmp_path, sample_data):
    def run_command(command: str, clock: str = "2023-03-31T22:30Z"):
        options = parse_arguments([*shlex.split(command), "--clock", clock])
        return getattr(Commands(spark, options), options.method)()

    zone_args = f"--zone {tmp_path}/zone"
    warehouse_args = f"--warehouse {tmp_path}/warehouse"
    source_args = f"--quotes {sample_data}/provider_quotes.parquet --provider feed_a"
    build_args = f"{warehouse_args} --calendar {sample_data}/trading_calendar.parquet"

    page_args = f"--pages {sample_data}/index_pages.parquet"
    log_df = run_command(
        f"ingest-all {zone_args} {source_args} {page_args} --end 2023-03-20",
        "2023-03-19T22:30Z",
    )
    ingested_count = log_df.filter("dataset = 'prices' AND status = 'ok'").first().rows
    assert collect_sorted_rows(
        run_command(f"sql {zone_args} 'SELECT count(*) AS bars FROM prices'")
    ) == [(ingested_count,)]
    assert (
        run_command(f"build {zone_args} {build_args}").filter("row_count > 0").count()
        == 8
    )
    assert (
        run_command(f"refresh {zone_args} {warehouse_args} {source_args}")
        .first()
        .inserted
        > 0
    )
    assert (
        run_command(
            f"repair {zone_args} {warehouse_args} {source_args}", "2023-03-31T23:00Z"
        )
        .first()
        .tickers
        == 0
    )

    assert collect_sorted_rows(run_command(f"research {build_args}"), "signal") == [
        ("momentum",),
        ("reversal",),
    ]
    assert run_command(f"backtest {build_args} --benchmark NA").count() == 12
    assert (
        run_command(f"holdout {build_args} --signal reversal").first().outcome
        == "not_flagged"
    )
    assert (
        run_command(f"holdout {build_args} --signal reversal --unlock").first().outcome
        == "evaluated"
    )

    assert [
        run_command(f"follow health {zone_args} {warehouse_args}").first()[0]
        for _ in range(2)
    ] == [1, 1]
    assert (
        run_command(f"query universe.survivorship_gap --data {sample_data}").count()
        == 3
    )

    rows_before, rows_after = run_command(
        f"compact {zone_args} --target {tmp_path}/compact"
    ).first()
    assert rows_before > rows_after > ingested_count
    assert run_command(f"compact-silver {warehouse_args}").first().bars == rows_after
    assert (
        run_command(f"upload {zone_args} --target {tmp_path}/mirror --dry-run")
        .first()
        .skipped
        == 0
    )
    mirror_report = collect_sorted_rows(
        run_command(f"mirror {zone_args} --target {tmp_path}/mirror")
    )
    assert {("prices", "copied", 3), ("reference/changes_page", "copied", 1)} < set(
        mirror_report
    )
    assert (
        run_command(f"upload {zone_args} --target {tmp_path}/mirror").first().to_upload
        == 0
    )


def test_loads_custom_providers_by_import_path(spark, tmp_path, capsys):
    provider_args = [
        "--providers",
        f"{__name__}:own_providers",
        "--tickers",
        " aaa,zzz,",
    ]
    main(["ingest-prices", "--zone", str(tmp_path), *provider_args])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|prices|ok|1|1|" in output and "|prices|error|1|0|" in output


def test_ingests_universe_from_page_files_then_member_prices(spark, tmp_path, capsys):
    (tmp_path / "constituents.html").write_text(
        render_html_table(MEMBER_HEADER_HTML, ["AAA"], ["ZZZ"])
    )
    zone_args = ["--zone", str(tmp_path / "zone")]
    main(["ingest-universe", *zone_args, "--page-files", str(tmp_path), "--strict"])
    assert "|reference/membership|ok|1|2|" in capsys.readouterr().out.replace(" ", "")
    main(["ingest-prices", *zone_args, "--providers", f"{__name__}:own_providers"])
    assert "|prices|ok|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_processes_queued_ingest_requests(spark, tmp_path, capsys):
    request = {"request_id": 1, "requested_at": "2024-01-03", "tickers": "aaa, zzz"}
    table(spark, RUN_REQUESTS, [request]).write.parquet(str(tmp_path / "queue"))
    path_args = ["--zone", str(tmp_path / "zone"), "--queue", str(tmp_path / "queue")]
    main(["ingest-requests", *path_args, "--providers", f"{__name__}:own_providers"])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|ok|1|1|" in output and "|error|1|0|" in output


def test_missing_source_error_names_required_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="--quotes"):
        main(["ingest-prices", "--zone", str(tmp_path), "--tickers", "AAA"])
