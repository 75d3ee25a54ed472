"""Type-1 upsert expressed as a join: update matched rows, insert new ones, keep the rest."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.names import col, quote

_S = "__src__"


def source_value(name: str) -> Column:
    """Refer to a source column inside an ``insert`` mapping of :func:`merge_rows`."""
    return F.col(quote(_S + name))


def check_unique_keys(source: DataFrame, key: str) -> None:
    """Raise if two source rows share a non-NULL key (they would both match one target row).

    Runs one aggregation job; NULL keys never match, so they are not checked.
    """
    dup = (
        source.where(col(key).isNotNull())
        .groupBy(col(key))
        .count()
        .where(F.col("count") > 1)
        .limit(1)
        .collect()
    )
    if dup:
        raise ValueError(f"source has {dup[0]['count']} rows for key {dup[0][0]!r}; dedup it first")


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    key: str | Sequence[str],
    update: Sequence[str],
    insert: Mapping[str, Column | str],
    *,
    new: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``target`` after upserting ``source`` where all ``key`` columns are equal.

    * matched: the ``update`` columns take the source values, NULLs included; others stay;
    * source only (a NULL key never matches): a new row, each target column from ``insert``,
      which maps a column to a source column name or to a :func:`source_value`/literal column;
      target columns not in ``insert`` are NULL;
    * target only: unchanged. Nothing is deleted.

    Written as target LEFT JOIN source (updated and kept rows) plus source ANTI JOIN the
    target's keys (inserted rows). When the source is small, adaptive execution broadcasts
    it and the target rows are never shuffled; only the target's key columns are, for the
    anti join. Where the source rows without a match are known, ``new`` gives them and there is
    no anti join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    s = source.select(*[col(c).alias(_S + c) for c in source.columns], F.lit(True).alias("__s__"))
    equal = functools.reduce(lambda a, b: a & b, [col(k) == source_value(k) for k in keys])
    joined = target.join(s, equal, "left")
    matched = F.col("__s__").isNotNull()
    kept = []
    for f in target.schema.fields:
        c = f.name
        value = F.when(matched, source_value(c)).otherwise(col(c)) if c in update else col(c)
        kept.append(value.cast(f.dataType).alias(c))
    if new is None:
        new = s.join(target.select([col(k).alias(_S + k) for k in keys]).dropna(), [_S + k for k in keys], "left_anti")
    else:
        new = new.select(*[col(c).alias(_S + c) for c in source.columns])
    added = []
    for f in target.schema.fields:
        ins = insert.get(f.name)
        if isinstance(ins, str):
            ins = source_value(ins)
        added.append((ins if ins is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return joined.select(kept).unionByName(new.select(added))


def merge_on(
    target: DataFrame,
    source: DataFrame,
    condition: str,
    update: Mapping[str, str],
    insert: Mapping[str, str],
    *,
    row: Column | None = None,
) -> DataFrame:
    """Rows of ``target`` after merging ``source`` under any SQL condition over ``tgt`` and ``src``.

    ``update`` and ``insert`` map target columns to SQL over the same two names (``insert`` over
    ``src`` only). A target row with a match takes the ``update`` values; one without stays; a
    source row that matches nothing is inserted, with NULL in columns that ``insert`` leaves out.
    Two source rows for one target row are an error, raised while the merge runs.

    ``row`` identifies a target row; by default its file and its place in it, so ``target`` is
    read from files. Put an equality into the condition where there is one: Spark deals the rows
    by it, while a condition without any compares every pair.
    """
    row = F.struct("_metadata.file_path", "_metadata.row_index") if row is None else row
    placed = target.select("*", row.alias("__row__"))
    met = placed.alias("tgt").join(source.alias("src"), F.expr(condition))
    values = F.struct(*[F.expr(value).cast(target.schema[c].dataType).alias(c) for c, value in update.items()])
    found = met.select(F.col("tgt.__row__").alias("__row__"), values.alias("__new__"))
    found = found.groupBy("__row__").agg(F.count(F.lit(1)).alias("n"), F.first("__new__").alias("__new__"))
    several = F.raise_error(F.concat(F.col("n").cast("string"), F.lit(" source rows match one target row")))
    found = found.select("__row__", F.when(F.col("n") > 1, several).otherwise(F.col("__new__")).alias("__new__"), F.lit(True).alias("__met__"))
    taken = lambda c: F.when(F.col("__met__"), F.col("__new__")[c]).otherwise(col(c)) if c in update else col(c)
    kept = placed.join(found, "__row__", "left").select([taken(c).alias(c) for c in target.columns])
    new = source.alias("src").join(target.alias("tgt"), F.expr(condition), "left_anti")
    added = [F.expr(insert.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in target.schema.fields]
    return kept.unionByName(new.select(added))
