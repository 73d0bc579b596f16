"""String normalization for tickers, symbols and header names."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear on long runs of interior whitespace.
_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"
_FOOTNOTE_PATTERN = r"\[[^\]\n]*\]"


def strip(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace, including the tabs and NBSPs that ``trim`` leaves."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def upper(text: Column) -> Column:
    """Convert to uppercase. ASCII bypasses Spark's Unicode tables, which take seconds to load."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(
        is_ascii, F.translate(text, ascii_lowercase, ascii_uppercase)
    ).otherwise(F.upper(text))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_ticker(text: Column | str) -> Column:
    """Normalize a table cell to a ticker: ``' abc.b[1]'`` to ``'ABC.B'``, and blank to null."""
    return empty_to_null(upper(strip(F.regexp_replace(text, _FOOTNOTE_PATTERN, ""))))


def ticker_list(text: Column | str) -> Column:
    """Split comma-separated input into uppercase tickers, keeping blanks and duplicates."""
    return F.transform(
        F.split(empty_to_null(text), ","), lambda ticker: upper(strip(ticker))
    )


def dashed_symbol(ticker: Column | str) -> Column:
    """Convert ``ABC.B`` to ``ABC-B`` for sources that separate the share class with a dash."""
    return F.translate(ticker, ".", "-")


def snake_header(text: Column | str) -> Column:
    """A header as a column name: ``'GICS Sub-Industry'`` is ``'gics_sub_industry'``."""
    lowercase = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.btrim(F.regexp_replace(lowercase, "[^a-z0-9]+", "_"), F.lit("_"))
