"""The raw table as an append-only change feed, and the declared customer tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.names import quote
from sluice.plans import customer_load as load
from sluice.sources import control as ctl
from sluice.sources.tables import append, append_commit, create, create_raw, raw_spec, read, read_source
from sluice.session import work_dir


def raw_append(spark: SparkSession, source_dir: str, split_version: int = 1080) -> DataFrame:
    """Append two batches of raw records (feed commits before ``split_version``, then the
    rest) to an empty raw table, one commit each, and read the table back."""
    work = work_dir(spark, "raw_append")
    raw = create_raw(spark, raw_spec(f"{work}/raw_customer_table"))
    feed = read_source(spark, source_dir, "raw_customer_feed")
    batch_a = feed.where(F.col("_commit_version") < split_version).select(*schemas.RAW_COLUMNS)
    batch_b = feed.where(~(F.col("_commit_version") < split_version)).select(*schemas.RAW_COLUMNS)
    append_commit(spark, batch_a, raw)
    append_commit(spark, batch_b, raw)
    return read(spark, raw)


def declared_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare the raw, processed and control tables in the catalog, load them from the
    inputs through their declarations, and report rows and partitions of each."""
    work = work_dir(spark, "declared_tables")
    tag = uuid.uuid4().hex[:8]
    raw = create_raw(spark, raw_spec(f"{work}/raw_customer_table", name=f"raw_customer_table_{tag}"))
    processed = create(spark, load.processed_spec(f"{work}/processed_customer", name=f"processed_customer_table_{tag}"))
    control = create(spark, ctl.control_spec(f"{work}/etl_control", name=f"etl_control_table_{tag}"))
    append_commit(spark, read_source(spark, source_dir, "raw_customer_feed").select(*schemas.RAW_COLUMNS), raw)
    append(read_source(spark, source_dir, "processed_customer"), processed, cluster=True)
    append(read_source(spark, source_dir, "etl_control"), control)
    reports = []
    for spec in (raw, processed, control):
        spark.sql(spec.ddl())
        if spec.partition_by:
            spark.sql(f"ALTER TABLE {quote(spec.name)} RECOVER PARTITIONS")
        part = spec.partition_by[0] if spec.partition_by else None
        t = spark.table(spec.name)
        reports.append(
            t.agg(
                F.count(F.lit(1)).alias("rows"),
                (F.count_distinct(quote(part)) if part else F.lit(0)).cast("bigint").alias("partitions"),
            ).select(
                F.lit(spec.name.rsplit("_", 1)[0]).alias("table_name"),
                F.lit(len(spec.schema.fields)).alias("columns"),
                F.lit(part).cast("string").alias("partitioned_by"),
                "rows",
                "partitions",
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


