from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from quotemill.functions import dates, numbers, paths, text
from tests.support import INF, NAN, collect_sorted_rows, table

CASES = {
    "normalize_ticker": (
        text.normalize_ticker,
        "string",
        {
            "ABC.B[1]": "ABC.B",
            "\t\N{NO-BREAK SPACE}abc\N{EM SPACE}": "ABC",
            "[a]x[note 2] ": "X",
            "[open\nX]": "[OPEN\nX]",
            "straße": "STRASSE",
            "NA": "NA",
            " [1] ": None,
            "": None,
            None: None,
        },
    ),
    "ticker_list": (
        text.ticker_list,
        "string",
        {" a,b[1],\xa0a,": ("A", "B[1]", "A", ""), " ": ("",), "": None, None: None},
    ),
    "dashed_symbol": (text.dashed_symbol, "string", {"A.B.C": "A-B-C", "A-B": "A-B"}),
    "snake_header": (
        text.snake_header,
        "string",
        {
            "GICS Sub-Industry": "gics_sub_industry",
            " Date  added†": "date_added",
            "--": "",
        },
    ),
    "iso_date": (
        dates.iso_date,
        "string",
        {"2024-02-29": "2024-02-29"}
        | dict.fromkeys(
            ["2023-02-29", "2023-1-5", "2023-01-05 ", "2023", "0000-01-01", "", None]
        ),
    ),
    "lenient_date": (
        dates.lenient_date,
        "string",
        {
            "2021-03-05": "2021-03-05",
            "March 5, 2021": "2021-03-05",
            "mar 5, 2021": "2021-03-05",
            "MARCH 05, 2021": "2021-03-05",
            "February 30, 2021": None,
            "March 2021": None,
            "Marc 5, 2021": None,
            "May 6, 2011[4]": None,
            None: None,
        },
    ),
    "pull_id": (
        dates.pull_id,
        "timestamp",
        {
            "2026-09-15 10:18:00": "20260915T101800Z",
            "2022-09-25 02:30:59.999999": "20220925T023059Z",
            "1969-12-31 23:59:59.5": "19691231T235959Z",
        },
    ),
    "round_volume": (
        numbers.round_volume,
        "double",
        {0.5: 0, 1.5: 2, 2.5: 2, -1.5: -2, -(2.0**63): -(2**63)}
        | dict.fromkeys([2.0**63, NAN, INF, None]),
    ),
    "nan_to_null": (numbers.nan_to_null, "double", {NAN: None, INF: INF, 0.0: 0.0}),
    "finite_or_null": (
        numbers.finite_or_null,
        "double",
        {NAN: None, -INF: None, -1.0: -1.0},
    ),
    "target_path": (
        partial(paths.target_path, "/v/"),
        "string",
        {"a/b c": "/v/raw/a/b c"},
    ),
    "parent_folder": (
        paths.parent_folder,
        "string",
        {"/v/raw/a": "/v/raw", "/v/a\nb": "/v"},
    ),
}


@pytest.mark.parametrize(("function", "kind", "expected"), CASES.values(), ids=CASES)
def test_column_function_returns_expected_values(spark, function, kind, expected):
    input_df = table(spark, f"no int, value {kind}", enumerate(expected))
    result_df = input_df.select("no", function(F.col("value")).alias("result"))
    assert collect_sorted_rows(result_df) == list(enumerate(expected.values()))


def test_session_date_uses_exchange_time_zone(spark):
    time_zones = ["America/New_York", "Asia/Tokyo", "Nowhere/Land"]
    timestamps = ["2024-01-02 03:00", "2024-01-01 15:00", "2024-01-01 23:30"]
    quotes_df = table(spark, "zone string, at timestamp", zip(time_zones, timestamps))
    result_df = quotes_df.select("zone", dates.session_date("at", "zone").alias("day"))
    assert collect_sorted_rows(result_df) == list(
        zip(time_zones, ["2024-01-01", "2024-01-02", "2024-01-01"])
    )


def test_session_date_applies_valid_utc_offsets_and_ignores_invalid_ones(spark):
    next_day_zones = [
        "Asia/Tokyo",
        "+09:00",
        "+0900",
        "+9",
        "+9:30",
        "UTC+9",
        "GMT+09:00",
        "+18:00",
    ]
    same_day_zones = [
        "-09:00",
        "+08:59",
        "+18:01",
        "+24",
        "+09:60",
        "+9:0",
        "09:00",
        "+09:00\n",
        None,
    ]
    rows = [
        (time_zone, "2024-01-01 15:00") for time_zone in next_day_zones + same_day_zones
    ]
    quotes_df = table(spark, "zone string, at timestamp", rows)
    actual = dict(
        collect_sorted_rows(
            quotes_df.select("zone", dates.session_date("at", "zone").alias("day"))
        )
    )
    assert actual == dict.fromkeys(next_day_zones, "2024-01-02") | dict.fromkeys(
        same_day_zones, "2024-01-01"
    )
