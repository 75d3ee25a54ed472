"""Change-feed operators: incremental filters, change-column removal and keyed dedup."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import col, quote
from sluice.schemas import ADDRESS_FIELDS, CHANGE_COLUMNS, UPSERT_CHANGE_TYPES


def changes_since(feed: DataFrame, cursor: dt.datetime | None) -> DataFrame:
    """Rows committed at or after ``cursor``; everything when there is no cursor.

    The comparison is a plain column predicate, so Parquet row groups (or commit partitions)
    before the cursor are skipped at the scan.
    """
    if cursor is None:
        return feed
    return feed.where(F.col("_commit_timestamp") >= F.lit(cursor))


def upsertable(feed: DataFrame, key: str = "_CustomerID") -> DataFrame:
    """Rows that carry a key's new state: inserts and update post-images with a non-NULL key."""
    return feed.where(F.col("_change_type").isin(*UPSERT_CHANGE_TYPES) & col(key).isNotNull())


def drop_change_columns(df: DataFrame) -> DataFrame:
    """Remove the three change-feed columns; absent ones are ignored, so this is idempotent."""
    return df.drop(*[c for c in CHANGE_COLUMNS if c in df.columns])


def dedup(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one whole row per key list; which row survives is unspecified.

    NULL keys form one group. Spark combines rows map-side before the shuffle, so a hot key
    costs one row per input partition on the wire.
    """
    return df.dropDuplicates(list(keys))


def record_order(prefix: str = "") -> list[Column]:
    """Tie-break order among rows of one commit: the business values ascending, NULLs first.

    Strings compare by UTF-8 bytes, which is code-point order. Works on the nested raw layout
    (``FullAddress.<field>``) or, with ``prefix='FullAddress_'``, on the flat one.
    """
    def addr(f: str) -> Column:
        return col(f"FullAddress_{f}") if prefix else F.col("FullAddress").getField(f)

    cols = [col("CompanyName"), col("ContactName"), col("ContactTitle"), col("Phone")]
    cols += [addr(f) for f in ("Address", "City", "Country", "PostalCode", "Region")]
    return cols


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (each ascending, NULLs first).

    Written as a ``min`` over a struct of the order values followed by the row, so partial
    aggregation keeps one candidate per key per partition before the shuffle: a key holding a
    third of all rows never lands whole in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.min(
        F.struct(
            *[o.alias(f"o{i}") for i, o in enumerate(order)],
            F.struct(*[col(c) for c in payload]).alias("row"),
        )
    ).alias("best")
    out = df.groupBy(*[col(k) for k in keys]).agg(best)
    return out.select(*[col(k) for k in keys], *[F.col("best.row").getField(c).alias(c) for c in payload]).select(
        [quote(c) for c in df.columns]
    )


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str] = ("_CustomerID",),
    *,
    include_change_type: bool = False,
    tie_break: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep the most recent row per key: highest ``_commit_version``, then :func:`record_order`.

    ``tie_break`` columns come between the version and the business values. With
    ``include_change_type`` the change type is the last tie-break. A NULL address struct
    sorts before an address whose fields are all NULL.
    """
    order = [-F.col("_commit_version")] + list(tie_break or []) + record_order()
    if include_change_type:
        order.append(F.col("_change_type"))
    order.append(F.col("FullAddress").isNotNull())
    return first_by(df, keys, order)


def address_fields(prefix: str = "FullAddress") -> list[str]:
    return [f"{prefix}.{f}" for f in ADDRESS_FIELDS]
