"""Labelled rows for the small models: a fixed hold-out and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 30


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept for testing: the crc32 of its id as text is a multiple of 5."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows if there are at most ``most``, else about that many, chosen by a hash of ``key``.

    The same keys are chosen on every run. Meant for fitting small models only.
    """
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit(11)), F.lit(_SLOTS)) < int(_SLOTS * most / n))


def bounded_samples(rows: DataFrame, key: str, group: str, most: int) -> tuple[list, DataFrame]:
    """The values of ``group``, and :func:`bounded_sample` of the rows of each, in two passes over all rows."""
    sizes = sorted(map(tuple, rows.groupBy(group).count().collect()))
    limits = [(name, _SLOTS if n <= most else int(_SLOTS * most / n)) for name, n in sizes]
    # One row a group.
    limit = rows.sparkSession.createDataFrame(limits, f"group_ {rows.schema[group].dataType.simpleString()}, limit_ int")
    chosen = rows.join(F.broadcast(limit), F.col(group) == F.col("group_"))
    chosen = chosen.where(F.pmod(F.xxhash64(key, F.lit(11)), F.lit(_SLOTS)) < F.col("limit_")).drop("group_", "limit_")
    return [name for name, _ in sizes], chosen
