"""Column expressions for paths in file listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def target_path(root: str, relative_path: Column | str) -> Column:
    """Return the destination path of a landing zone file in the mirror at ``root``."""
    return F.concat(F.lit(f"{root.rstrip('/')}/raw/"), relative_path)


def parent_folder(path: Column | str) -> Column:
    """Return the path up to, but excluding, its last slash."""
    return F.regexp_replace(path, r"/[^/]*\z", "")
