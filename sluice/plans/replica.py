"""A copy of the customers in another system, kept up to date through a topic.

The publisher sends one message for each customer and commit: the record as JSON, or a tombstone (no
value) where the commit only deletes. It goes on after the last commit that the topic holds, so a run
done again sends nothing twice. The subscriber keeps, for each customer, the message with the highest
offset and the number of messages; neither depends on how the messages are split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.json import record_to_json
from sluice.functions.names import col
from sluice.operators.changes import first_by, record_order
from sluice.plans import sql_parts as _q
from sluice.session import work_dir
from sluice.sources import messages as msg
from sluice.sources.tables import (
    TableSpec,
    create,
    exists,
    finish_pending_publishes,
    read,
    read_source,
    rewrite_partitions,
    stage,
)

KEY = "_CustomerID"
TOPIC = "customers.changes"
BUCKETS = 16
COPY = schemas._struct(
    (KEY, schemas.S), ("value", schemas.S), ("messages", schemas.L), ("last_offset", schemas.L),
    ("batch_id", schemas.L), ("bucket", schemas.T.IntegerType()),
)


def copy_table(location: str) -> TableSpec:
    """The subscriber's table. A deleted customer's row keeps its counts but no value."""
    return TableSpec("customer_copy", COPY, location, ("bucket",))


def commit_messages(feed: DataFrame, partitions: int) -> DataFrame:
    """One message for each customer and commit; all messages of a customer share a partition."""
    deleted = F.col("_change_type") == "delete"
    changes = feed.where(col(KEY).isNotNull() & (deleted | F.col("_change_type").isin(*schemas.UPSERT_CHANGE_TYPES)))
    order = [deleted, *record_order(), F.col("FullAddress").isNotNull()]
    return first_by(changes, [KEY, "_commit_version"], order).select(
        F.col(KEY).cast("binary").alias("key"),
        F.when(~deleted, record_to_json()).cast("binary").alias("value"),
        F.lit(TOPIC).alias("topic"),
        F.pmod(F.xxhash64(KEY), F.lit(partitions)).cast("int").alias("partition"),
        F.col("_commit_timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "_commit_version",
    )


def publish_commits(spark: SparkSession, feed: DataFrame, folder: str, staging: str, *, partitions: int = 12) -> None:
    """Publish all commits of ``feed`` later than those the topic holds, in commit order."""
    if exists(spark, folder):
        sent = msg.read_folder(spark, folder).agg(F.max("timestamp")).first()[0]
        if sent is not None:
            feed = feed.where(F.col("_commit_timestamp") > F.lit(sent))
    msg.publish_numbered(commit_messages(feed, partitions), folder, ["_commit_version", "key"], staging)


def apply_messages(spark: SparkSession, batch: DataFrame, batch_id: int, table: TableSpec, work: str) -> None:
    """Bring the copy up to date with a batch of messages. A batch applied before changes nothing."""
    finish_pending_publishes(spark, table)
    news = batch.groupBy(F.col("key").cast("string").alias(KEY)).agg(
        F.max_by(F.struct(F.col("value").cast("string").alias("value")), "offset").alias("new"),
        F.count(F.lit(1)).alias("new_messages"),
        F.max("offset").alias("new_offset"),
    ).withColumn("new_bucket", F.pmod(F.xxhash64(KEY), F.lit(BUCKETS)).cast("int"))
    news = stage(spark, news, f"{work}/news/{batch_id}")
    buckets = sorted(r[0] for r in news.select("new_bucket").distinct().collect())
    if not buckets:
        return

    def build(current: DataFrame) -> DataFrame:
        known = F.col("new_offset").isNull() | F.coalesce(F.col("batch_id") >= batch_id, F.lit(False))
        newer = ~known & (F.col("new_offset") > F.coalesce("last_offset", F.lit(-1)))
        return current.join(news, KEY, "full_outer").select(
            KEY,
            F.when(newer, F.col("new.value")).otherwise(F.col("value")).alias("value"),
            F.when(known, F.col("messages")).otherwise(F.coalesce("messages", F.lit(0)) + F.col("new_messages")).alias("messages"),
            F.when(newer, F.col("new_offset")).otherwise(F.col("last_offset")).alias("last_offset"),
            F.when(known, F.col("batch_id")).otherwise(F.lit(batch_id)).alias("batch_id"),
            F.coalesce("bucket", "new_bucket").alias("bucket"),
        )

    rewrite_partitions(spark, table, buckets, build, f"{work}/copy/{batch_id}", check_pending=False)


def follow_topic(spark: SparkSession, folder: str, table: TableSpec, work: str, *, max_files_per_trigger: int = 4) -> None:
    """Apply all messages that were published since the last call."""
    stream = msg.subscribe_folder(spark, folder, max_files_per_trigger=max_files_per_trigger)
    query = stream.writeStream.foreachBatch(lambda batch, batch_id: apply_messages(spark, batch, batch_id, table, work))
    query.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def current_customers(spark: SparkSession, table: TableSpec) -> DataFrame:
    """The customers that are not deleted, with the number of messages each has had."""
    rows = read(spark, table).where("value IS NOT NULL").select(KEY, F.from_json("value", schemas.RAW).alias("r"), "messages")
    return rows.select(KEY, *[F.col("r")[c].alias(c) for c in schemas.RAW_COLUMNS if c != KEY], "messages")


def customer_replica_by_topic(spark: SparkSession, source_dir: str, pause: int = 1080) -> DataFrame:
    """Publish the changes before commit ``pause`` and then the rest, and follow the topic after each run."""
    work = work_dir(spark, "customer_replica_by_topic")
    feed = read_source(spark, source_dir, "raw_customer_feed")
    table = create(spark, copy_table(f"{work}/customer_copy"))
    for run, part in enumerate((feed.where(F.col("_commit_version") < pause), feed)):
        publish_commits(spark, part, f"{work}/topic", f"{work}/staging/{run}")
        follow_topic(spark, f"{work}/topic", table, work)
    return current_customers(spark, table)


# DuckDB SQL stating the expected result over the input tables, used by the tests.
CUSTOMER_REPLICA_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _CustomerID, _commit_version
    ORDER BY _change_type = 'delete', {_q.RECORD_ORDER}, FullAddress IS NOT NULL) AS n
  FROM raw_customer_feed
  WHERE _CustomerID IS NOT NULL AND (_change_type = 'delete' OR _change_type IN {_q.UPSERT_TYPES})
), sent AS (
  SELECT *, count(*) OVER (PARTITION BY _CustomerID) AS messages,
         row_number() OVER (PARTITION BY _CustomerID ORDER BY _commit_version DESC) AS back
  FROM ranked WHERE n = 1
)
SELECT _CustomerID, CompanyName, ContactName, ContactTitle, FullAddress, Phone, messages
FROM sent WHERE back = 1 AND _change_type <> 'delete'
"""
