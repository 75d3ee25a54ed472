"""Profiles streamed into a flat table that gains a text column for each attribute it has not met before.

The attributes met so far are kept in a table beside the flat one, in the order they came, so columns
keep their names when others are added. Each batch first adds its new attributes there and then writes
its rows as a partition of its own. A batch done again finds its attributes known and replaces its
partition, so nothing changes. Rows from before an attribute came hold NULL in its column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas
from sluice.functions.names import col
from sluice.functions.time import utc_date
from sluice.operators.nested import flatten
from sluice.session import work_dir
from sluice.sources.tables import TableSpec, append, create, overwrite_partitions, read, read_source

KEY, MAP, TIME, BATCH = "profile_id", "attributes", "updated_at", "_batch"
KNOWN = schemas._struct(("place", schemas.L), ("attribute", schemas.S), ("added_on", schemas.S))
# Profiles in a landed file, about.
FILE_ROWS = 2_000_000


def _day() -> Column:
    return utc_date(F.col(TIME)).cast("string")


@dataclass(frozen=True)
class AttributeTable:
    """The flat table and its list of attributes, both under ``location``."""

    location: str

    @property
    def _known(self) -> TableSpec:
        return TableSpec("profile_attributes", KNOWN, f"{self.location}/attributes")

    def create(self, spark: SparkSession) -> AttributeTable:
        create(spark, self._known)
        create(spark, self._rows(self._empty(spark, [])))
        return self

    def attributes(self, spark: SparkSession) -> list:
        """The attributes met so far with the day each came, in column order; one per column."""
        return sorted(read(spark, self._known).collect())

    def _flat(self, rows: DataFrame, attributes: list) -> DataFrame:
        return flatten(rows.select(KEY, MAP), only=MAP, levels=1, map_keys_by_column={MAP: [a["attribute"] for a in attributes]})

    def _rows(self, flat: DataFrame) -> TableSpec:
        return TableSpec("flat_profiles", T.StructType([*flat.schema.fields, T.StructField(BATCH, T.LongType())]), f"{self.location}/rows", (BATCH,))

    def _empty(self, spark: SparkSession, attributes: list) -> DataFrame:
        return self._flat(spark.createDataFrame([], schemas.PROFILES), attributes)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch of profiles, and columns for its new attributes; only their names reach the driver."""
        spark = batch.sparkSession
        known = self.attributes(spark)
        found = batch.select(F.explode(F.map_keys(MAP)).alias("attribute"), _day().alias("added_on"))
        found = found.where(~F.col("attribute").isin([a["attribute"] for a in known])) if known else found
        came: dict[str, str] = {}
        for attribute, day in sorted(found.agg(F.collect_set(F.struct("attribute", "added_on"))).first()[0]):
            came.setdefault(attribute, day)
        if came:
            new = spark.createDataFrame([(len(known) + i, *a) for i, a in enumerate(came.items())], KNOWN)
            append(new.coalesce(1), self._known)
            known = self.attributes(spark)
        flat = self._flat(batch, known)
        overwrite_partitions(flat.withColumn(BATCH, F.lit(batch_id).cast("bigint")), self._rows(flat))

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per profile with all columns."""
        return read(spark, self._rows(self._empty(spark, self.attributes(spark)))).drop(BATCH)

    def report(self, spark: SparkSession) -> DataFrame:
        """Each attribute with the day its column came and the number of profiles that have a value in it."""
        known = self.attributes(spark)
        rows = self.read(spark)
        cells = [
            F.struct(F.lit(a["attribute"]).alias("attribute"), F.lit(a["added_on"]).alias("added_on"), F.count(col(c)).alias("filled"))
            for a, c in zip(known, rows.columns[1:], strict=True)
        ]
        cells = F.array(*cells) if cells else F.array().cast("array<struct<attribute: string, added_on: string, filled: bigint>>")
        return rows.agg(cells.alias("columns")).select(F.inline("columns"))


def land_by_day(profiles: DataFrame, folder: str, staging: str) -> int:
    """Land the profiles day after day, as a source that delivers daily does; return the files of a day.

    They are sorted into days once, so each day's landing reads that day only.
    """
    spark = profiles.sparkSession
    by_day = TableSpec("profiles_by_day", T.StructType([*schemas.PROFILES.fields, T.StructField("day", schemas.S)]), staging, ("day",))
    create(spark, by_day)
    append(profiles.withColumn("day", _day()), by_day, cluster=True)
    sorted_out = read(spark, by_day)
    days = sorted_out.groupBy("day").count().orderBy("day").collect()
    files = 1 + max((d["count"] for d in days), default=0) // FILE_ROWS
    create(spark, TableSpec("landed_profiles", schemas.PROFILES, folder))
    for day in days:
        sorted_out.where(F.col("day") == day["day"]).drop("day").repartition(files).write.mode("append").parquet(folder)
    return files


def follow_profiles(spark: SparkSession, folder: str, table: AttributeTable, checkpoint: str, *, files: int = 1) -> None:
    """Add all profiles landed since the last call, ``files`` files to a batch, oldest first."""
    stream = spark.readStream.schema(schemas.PROFILES).option("maxFilesPerTrigger", files).parquet(folder)
    query = stream.writeStream.foreachBatch(table.write_batch).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def profile_stream_new_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the profiles day by day and report when each attribute's column came and how full it is."""
    work = work_dir(spark, "profile_stream_new_attributes")
    files = land_by_day(read_source(spark, source_dir, "customer_profiles"), f"{work}/landed", f"{work}/by_day")
    table = AttributeTable(f"{work}/flat").create(spark)
    follow_profiles(spark, f"{work}/landed", table, f"{work}/checkpoint", files=files)
    return table.report(spark)


# DuckDB SQL stating the expected result over the input tables, used by the tests.
ATTRIBUTE_COLUMNS_SQL = """
SELECT attribute, strftime(min(timezone('UTC', updated_at)), '%Y-%m-%d') AS added_on, count(value) AS filled
FROM (SELECT unnest(map_keys(attributes)) AS attribute, unnest(map_values(attributes)) AS value, updated_at FROM customer_profiles)
GROUP BY 1
"""
