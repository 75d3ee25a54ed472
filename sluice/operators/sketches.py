"""Approximate summaries that stay cheap at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import col


def quantiles(df: DataFrame, column: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row ``(q, value)`` per quantile, from one mergeable sketch (rank error ~ N/accuracy)."""
    arr = F.percentile_approx(col(column), F.array(*[F.lit(float(q)) for q in qs]), accuracy)
    return df.agg(arr.alias("v")).select(
        F.posexplode("v").alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "value")


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their exact row counts.

    Rows are counted per key before the shuffle, so a heavy key sends one row per task. NULL keys
    count towards the total but are never reported.
    """
    counts = df.groupBy(col(key)).agg(F.count(F.lit(1)).alias("rows"))
    total = df.count()
    return counts.where(col(key).isNotNull() & (F.col("rows") >= F.lit(min_share * total)))
