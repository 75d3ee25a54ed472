"""Erase customers that were deleted at the source from every table that holds them.

The change feed tells who was deleted. Their rows leave the raw and the processed table, of which
only the partitions that hold them are rewritten, and a tombstone (the key without a value) is
published for each, so that every subscriber of the topic drops them too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas
from sluice.plans.customer_load import KEY, RUN_TS, processed_spec
from sluice.session import work_dir
from sluice.sources import messages as msg
from sluice.sources.tables import TableSpec, append, create, erase_keys, read, read_source, stage

DAY = "_commit_date"


def raw_history_spec(location: str) -> TableSpec:
    """The raw table's changes, partitioned by the day of their commit."""
    schema = T.StructType([*schemas.CHANGE_FEED.fields, T.StructField(DAY, T.StringType())])
    return TableSpec("raw_customer_history", schema, location, (DAY,))


def deleted_customers(feed: DataFrame) -> DataFrame:
    """Customers whose last commit deletes them and brings no new state, with their ``raw_rows``."""
    last = lambda *types: F.max(F.when(F.col("_change_type").isin(*types), F.col("_commit_version")))
    per_key = feed.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.max("_commit_version").alias("last"),
        last("delete").alias("deleted"),
        last(*schemas.UPSERT_CHANGE_TYPES).alias("written"),
    )
    gone = (F.col("deleted") == F.col("last")) & (F.coalesce("written", F.lit(-1)) < F.col("last"))
    return per_key.where(gone).select(KEY, "raw_rows")


def holdings(deleted: DataFrame, processed: DataFrame, topic: DataFrame) -> DataFrame:
    """Add how many rows and messages each deleted customer has, and the topic partition of the last one."""
    rows = processed.groupBy(KEY).agg(F.count(F.lit(1)).alias("processed_rows"))
    sent = topic.groupBy(F.col("key").alias("__key")).agg(
        F.count(F.lit(1)).alias("messages"), F.max_by("partition", "timestamp").alias("partition"))
    found = deleted.join(rows, KEY, "left").join(sent, F.col(KEY).cast("binary") == F.col("__key"), "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return found.select(KEY, "raw_rows", zero("processed_rows"), zero("messages"), "partition")


def erase(
    spark: SparkSession, raw: TableSpec, processed: TableSpec, topic: DataFrame, folder: str, work: str, run_ts: dt.datetime = RUN_TS
) -> DataFrame:
    """Erase all deleted customers and report what each held; tombstones go to ``folder``.

    Raises if a table still holds one of them afterwards. A run that was cut short before the end
    of the raw table's rewrite is simply done again; the report is stored first.
    """
    found = stage(spark, holdings(deleted_customers(read(spark, raw)), read(spark, processed), topic), f"{work}/erased")
    tombstones = found.where("messages > 0").select(
        F.col(KEY).cast("binary").alias("key"), F.lit(None).alias("value"), F.lit("customers.raw").alias("topic"), "partition",
        F.lit(run_ts).alias("timestamp"), F.lit(0).alias("timestampType"))
    msg.publish_numbered(tombstones, folder, ["key"], f"{work}/tombstones", sent=topic)
    # The raw table tells who was deleted, so it is cleaned last.
    for spec in (processed, raw):
        erase_keys(spark, spec, found.select(KEY), f"{work}/without/{spec.name}")
        if not read(spark, spec).join(found, KEY, "left_semi").isEmpty():
            raise RuntimeError(f"{spec.name} still holds deleted customers")
    return found.drop("partition")


def erase_deleted_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase the customers deleted at the source, and report what the tables and the topic held of each."""
    work = work_dir(spark, "erase_deleted_customers")
    raw, processed = (create(spark, spec) for spec in (raw_history_spec(f"{work}/raw"), processed_spec(f"{work}/processed")))
    feed = read_source(spark, source_dir, "raw_customer_feed")
    append(feed.withColumn(DAY, F.date_format("_commit_timestamp", "yyyy-MM-dd")), raw, cluster=True)
    append(read_source(spark, source_dir, "processed_customer"), processed, cluster=True)
    return erase(spark, raw, processed, read_source(spark, source_dir, "topic_messages"), f"{work}/topic", work)


# DuckDB SQL stating the expected result over the input tables, used by the tests.
ERASED_CUSTOMERS_SQL = """
WITH last AS (
  SELECT _CustomerID, max(_commit_version) AS v, count(*) AS raw_rows
  FROM raw_customer_feed WHERE _CustomerID IS NOT NULL GROUP BY 1
), gone AS (
  SELECT l._CustomerID, any_value(l.raw_rows) AS raw_rows
  FROM last l JOIN raw_customer_feed f ON f._CustomerID = l._CustomerID AND f._commit_version = l.v
  GROUP BY 1
  HAVING bool_or(_change_type = 'delete') AND NOT bool_or(_change_type IN ('insert', 'update_postimage'))
)
SELECT _CustomerID, raw_rows,
       (SELECT count(*) FROM processed_customer p WHERE p._CustomerID = g._CustomerID) AS processed_rows,
       (SELECT count(*) FROM topic_messages m WHERE m.key = encode(g._CustomerID)) AS messages
FROM gone g
"""
