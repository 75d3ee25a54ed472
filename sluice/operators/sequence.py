"""Ordered scans within a group (e.g. a topic partition ordered by offset) without putting a
whole group into one task.

Rows are cut into chunks of consecutive order values; each chunk is scanned by its own
window, and the one value a chunk needs from everything before it (the previous row, or the
running maximum) comes from a small per-chunk summary scanned per group. Only the summary,
one row per chunk, is ever ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.names import col
from sluice.sources.tables import stage

DEFAULT_CHUNK = 1 << 20


def _chunk(order: str, chunk: int):
    return F.floor(col(order) / F.lit(chunk)).cast("bigint")


def with_previous(
    df: DataFrame, group: Sequence[str], order: str, columns: Sequence[str], chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Add ``prev_<c>`` for each of ``columns`` and ``prev_<order>``: the values of the row
    with the next lower ``order`` in the same group (NULL for the first row)."""
    group = list(group)
    cols = list(columns)
    base = df.withColumn("__chunk", _chunk(order, chunk))
    w = Window.partitionBy(*[col(g) for g in group], "__chunk").orderBy(col(order))
    lagged = base.select("*", *[F.lag(col(c)).over(w).alias(f"__lag_{c}") for c in cols + [order]])
    last = base.groupBy(*[col(g) for g in group], "__chunk").agg(
        F.max_by(F.struct(*[col(c).alias(c) for c in cols + [order]]), col(order)).alias("__last")
    )
    wc = Window.partitionBy(*[col(g) for g in group]).orderBy("__chunk")
    carry = last.select(*[col(g) for g in group], "__chunk", F.lag("__last").over(wc).alias("__carry"))
    joined = lagged.join(carry, group + ["__chunk"], "left")
    first_in_chunk = F.col(f"__lag_{order}").isNull()
    out = joined.select(
        *[col(c) for c in df.columns],
        *[
            F.when(first_in_chunk, F.col("__carry").getField(c)).otherwise(F.col(f"__lag_{c}")).alias(f"prev_{c}")
            for c in cols + [order]
        ],
    )
    return out


def with_running_max_before(
    df: DataFrame, group: Sequence[str], order: str, value: str, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Add ``max_before``: the greatest ``value`` among rows of the group with a lower
    ``order`` (NULL for the first row)."""
    group = list(group)
    base = df.withColumn("__chunk", _chunk(order, chunk))
    w = (
        Window.partitionBy(*[col(g) for g in group], "__chunk")
        .orderBy(col(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inner = base.select("*", F.max(col(value)).over(w).alias("__inner"))
    per_chunk = base.groupBy(*[col(g) for g in group], "__chunk").agg(F.max(col(value)).alias("__m"))
    wc = Window.partitionBy(*[col(g) for g in group]).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*[col(g) for g in group], "__chunk", F.max("__m").over(wc).alias("__carry"))
    joined = inner.join(carry, group + ["__chunk"], "left")
    best = F.greatest(F.col("__inner"), F.col("__carry"))
    return joined.select(*[col(c) for c in df.columns], best.alias("max_before"))


def with_position(df: DataFrame, group: Sequence[str], order: Sequence[str], staging: str) -> DataFrame:
    """Add ``position``: 0, 1, 2 and so on for the rows of a group in the given order.

    Rows are sorted by range over all tasks and stored, so a group may be larger than a task; only
    one row for each group and task is summed up in order. Group columns are never NULL.
    """
    keys = [col(c) for c in (*group, *order)]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__at", F.monotonically_increasing_id())
    # The high bits of these ids number the task, the low ones its rows.
    placed = stage(df.sparkSession, placed, staging).withColumn("__task", F.shiftright("__at", 33))
    runs = placed.groupBy(*map(col, group), "__task").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*map(col, group)).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*map(col, group), "__task", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    position = F.col("__before") + F.col("__at") - F.col("__first")
    return placed.join(runs, [*group, "__task"]).select(*map(col, df.columns), position.alias("position"))
