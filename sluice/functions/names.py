"""Name quoting: flattened column names hold '.', '[]' and '->', so every reference is quoted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote one column name so Spark reads it literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference by literal name, safe for names holding dots or brackets."""
    return F.col(quote(name))
