"""Tables upserted by key: changes are appended first and folded into the table later.

A run appends its changed rows as one layer beside the table, so what it writes grows with the
changes and not with the table. Reads take the newest change of each key. Folding merges all
layers into the table in one go, rewriting only the partitions that hold changed keys.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.names import col
from sluice.operators.merge import merge_rows
from sluice.sources.tables import (
    TableSpec,
    append,
    create,
    finish_pending_publishes,
    overwrite_partitions,
    read,
    rewrite_partitions,
    stage,
)

LAYER = "_layer"
FOLDS = T.StructType([T.StructField("folded_layer", T.LongType())])


def _merged(target: DataFrame, source: DataFrame, keys: Sequence[str], update: Sequence[str], new: DataFrame | None = None) -> DataFrame:
    return merge_rows(target, source, keys, update, {c: c for c in target.columns}, new=new)


def upsert_partitions(
    spark: SparkSession, spec: TableSpec, source: DataFrame, keys: Sequence[str], update: Sequence[str], staging: str
) -> list:
    """Upsert a stored source with one row per key; return the partitions that were rewritten.

    One look at the table's keys finds the partitions of every source row and is stored: it tells
    which partitions to rewrite and which rows are new. Only the list of partitions reaches the driver.
    """
    part = spec.partition_by[0]
    finish_pending_publishes(spark, spec)
    held = read(spark, spec).select(*keys, part).join(source.select(*keys), list(keys), "left_semi")
    held = held.groupBy(*keys).agg(F.collect_set(part).alias("__parts__"))
    located = stage(spark, source.join(held, list(keys), "left"), f"{staging}-located")
    touched = located.select(F.explode(F.coalesce("__parts__", F.array(part)))).distinct()
    values = sorted(r[0] for r in touched.collect())
    matched, new = (located.where(f"__parts__ IS {w}").drop("__parts__") for w in ("NOT NULL", "NULL"))
    rewrite_partitions(spark, spec, values, lambda current: _merged(current, matched, keys, update, new), staging, check_pending=False)
    return values


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned by one column, its key columns, and the columns that an upsert changes
    on rows that exist; new rows take all columns of the source."""

    spec: TableSpec
    keys: tuple[str, ...]
    update: tuple[str, ...]

    @property
    def _layers(self) -> TableSpec:
        fields = [*self.spec.schema.fields, T.StructField(LAYER, T.LongType())]
        return TableSpec(self.spec.name + "_changes", T.StructType(fields), self.spec.location + "/_changes", (LAYER,))

    @property
    def _folds(self) -> TableSpec:
        return TableSpec(self.spec.name + "_folds", FOLDS, self.spec.location + "/_folds")

    def create(self, spark: SparkSession) -> KeyedTable:
        for spec in (self.spec, self._layers, self._folds):
            create(spark, spec)
        return self

    def _folded(self, spark: SparkSession) -> int:
        return read(spark, self._folds).agg(F.max("folded_layer")).first()[0] or 0

    def _last_layer(self, spark: SparkSession) -> int:
        layers = read(spark, self._layers).select(LAYER).union(read(spark, self._folds))
        return layers.agg(F.max(LAYER)).first()[0] or 0

    def append_changes(self, spark: SparkSession, source: DataFrame) -> int:
        """Append a source with one row per key as one layer and return its number of rows.

        A NULL key is an error. Appending the same changes again, after a run that was cut short,
        makes no difference.
        """
        layer = self._last_layer(spark) + 1
        seen = Observation()
        unset = functools.reduce(Column.__or__, [col(k).isNull() for k in self.keys])
        number = F.when(unset, F.raise_error(F.lit(f"a row for {self.spec.name} has no key"))).otherwise(F.lit(layer))
        stamped = source.withColumn(LAYER, number.cast("bigint"))
        overwrite_partitions(stamped.observe(seen, F.count(F.lit(1)).alias("rows")), self._layers)
        return seen.get["rows"]

    def changes(self, spark: SparkSession) -> DataFrame:
        """One row for each key changed since the last fold: its newest values, and for all columns
        that an upsert leaves alone those of its first change."""
        rows = read(spark, self._layers).where(F.col(LAYER) > self._folded(spark))
        fixed = [c for c in self.spec.schema.fieldNames() if c not in self.update and c not in self.keys]
        newest = F.max_by(F.struct(*map(col, self.update)), LAYER).alias("newest")
        first = F.min_by(F.struct(*map(col, fixed)), LAYER).alias("first")
        return rows.groupBy(*map(col, self.keys)).agg(newest, first).select(*map(col, self.keys), "newest.*", "first.*")

    def read(self, spark: SparkSession) -> DataFrame:
        """The table with all changes, folded or not."""
        return _merged(read(spark, self.spec), self.changes(spark), self.keys, self.update)

    def fold(self, spark: SparkSession, staging: str) -> list:
        """Merge all layers into the table and return the partitions that were rewritten.

        A fold that was cut short is simply done again.
        """
        last = self._last_layer(spark)
        source = stage(spark, self.changes(spark), f"{staging}-changes")
        values = upsert_partitions(spark, self.spec, source, self.keys, self.update, staging)
        append(spark.createDataFrame([(last,)], FOLDS), self._folds)
        return values
