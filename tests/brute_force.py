"""Brute-force reference implementations for verifying Spark jobs that SQL cannot express."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import date, datetime

MEMBER_HEADERS = (
    "symbol security gics_sector gics_sub_industry headquarters_location date_added cik founded"
).split()
CHANGE_HEADERS = (
    "date added_ticker added_security removed_ticker removed_security".split()
)


def replay_membership_events(
    events: Iterable[tuple[date, str]], is_listed: bool
) -> tuple[list[tuple], list[tuple]]:
    """Return a ticker's membership intervals (start, end, kind) and ignored adds (date, start)."""
    intervals, ignored_adds, start_date = [], [], None
    for day, event_type in sorted(
        events, key=lambda event: (event[0], event[1] == "add")
    ):
        match event_type, start_date:
            case "add", None:
                start_date = day
            case "add", _:
                ignored_adds.append((day, start_date))
            case _:
                intervals.append(
                    (start_date, day, "closed" if start_date else "before_log")
                )
                start_date = None
    if start_date:
        intervals.append((start_date, None, "open" if is_listed else "renamed"))
    elif is_listed:
        intervals.append((None, None, "readded" if intervals else "unlogged"))
    return intervals, ignored_adds


def _find_elements(tag_pattern: str, markup: str) -> list[tuple[str, str, str]]:
    return re.findall(rf"(?is)<({tag_pattern})\b([^>]*)>(.*?)</\1>", markup)


def _extract_text(markup: str) -> str:
    normalized = re.sub(r"(?i)<br/?>", " ", markup)
    return " ".join(html.unescape(re.sub(r'<("[^"]*"|[^>])*>', "", normalized)).split())


def parse_tables(page: str | None) -> Iterator[tuple[list[list[str]], list[list[str]]]]:
    """Yield the header and body rows of each HTML table. Assumes all tags are closed."""
    markup = re.sub(r"(?is)<!--.*?-->|<script.*?</script>", "", page or "")
    for _, _, table_html in _find_elements("table", markup):
        rows = [
            _find_elements("t[dh]", row)
            for _, _, row in _find_elements("tr", table_html)
        ]
        grid = {}
        for y, cells in enumerate(rows):
            for _, attributes, content in cells:
                spans = {"row": "1", "col": "1"}
                spans |= dict(re.findall(r"(\w+)span=\D?(\d+)", attributes))
                x = min(set(range(len(grid) + 1)) - {x for row, x in grid if row == y})
                for dy in range(int(spans["row"])):
                    grid |= {
                        (y + dy, x + dx): _extract_text(content)
                        for dx in range(int(spans["col"]))
                    }
        text_rows = [
            [grid[pos] for pos in sorted(grid) if pos[0] == y] for y in range(len(rows))
        ]
        has_data = [any(tag.lower() == "td" for tag, _, _ in cells) for cells in rows]
        header_depth = [*has_data, True].index(True)
        yield text_rows[:header_depth], text_rows[header_depth:]


def _ticker(text: str | None) -> str | None:
    return "".join(re.split(r"\[[^\]]*\]", text or "")).strip().upper() or None


def _parse_date(text: str | None) -> date | None:
    for date_format in ("%Y-%m-%d", "%B %d, %Y", "%b %d, %Y"):
        with suppress(ValueError):
            return datetime.strptime(text or "", date_format).date()
    return None


def _normalize_headers(header_rows: list[list[str]]) -> list[str]:
    columns = (" ".join(dict.fromkeys(column)).lower() for column in zip(*header_rows))
    return ["_".join(re.findall("[a-z0-9]+", column)) for column in columns]


def parse_index_page(page: dict) -> tuple[list[tuple], list[tuple]]:
    """Return the parsed and rejected rows for one ``index_pages`` record."""
    is_change_log = page["page_name"] == "changes"
    header_depth, required = (
        (2, CHANGE_HEADERS) if is_change_log else (1, MEMBER_HEADERS)
    )
    key_headers = (
        {"added_ticker", "removed_ticker"} if is_change_log else {"symbol", "security"}
    )
    page_id = page["page_id"]
    page_name = page["page_name"]
    tables = [
        t
        for t in parse_tables(page["html"])
        if len(t[0]) == header_depth and key_headers <= set(_normalize_headers(t[0]))
    ]
    if not tables:
        return [], [
            (page_id, 0, page_name, "no_table" if page["html"] else "empty_page", None)
        ]
    columns = [
        "date" if is_change_log and "date" in name else name
        for name in _normalize_headers(tables[0][0])
    ]
    if missing := sorted(set(required) - set(columns)):
        return [], [(page_id, 0, page_name, "missing_columns", ",".join(missing))]

    rows, rejects = [], []
    parsers = dict.fromkeys(["symbol", "added_ticker", "removed_ticker"], _ticker) | {
        "date": _parse_date
    }
    for row_no, values in enumerate(tables[0][1], start=1):
        cells = {
            name: text or None for name, text in reversed(list(zip(columns, values)))
        }
        if is_change_log and not _parse_date(cells.get("date")):
            rejects.append((page_id, row_no, page_name, "bad_date", cells.get("date")))
            continue
        cells |= {name: parse(cells.get(name)) for name, parse in parsers.items()}
        rows.append(
            (
                page_id,
                row_no,
                *map(cells.get, [*required, "reason"] if is_change_log else required),
            )
        )
    return rows, rejects
