"""Streaming jobs over the customer topic.

Every job is a ``foreachBatch`` sink with a checkpoint. Writes are idempotent per batch: a
batch that is replayed after a crash (``foreachBatch`` is at-least-once) rewrites exactly what
its first attempt wrote - its own raw commit, its own quarantine partition, or keyed
upserts that converge to the same rows - so a restart neither loses nor repeats messages.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice import schemas
from sluice.functions.names import col
from sluice.operators.lineage import with_lineage, with_run_date
from sluice.plans import customer_load as load
from sluice.sources import messages as msg
from sluice.sources.xml import parallelism
from sluice.sources.tables import (
    TableSpec,
    append_commit,
    conform,
    create,
    overwrite_partitions,
    read,
    rewrite_partitions,
    version_for_batch,
)

KEY = "_CustomerID"

MESSAGE_QUARANTINE = schemas._struct(
    ("topic", schemas.S),
    ("partition", T.IntegerType()),
    ("offset", schemas.L),
    ("_corrupt_record", schemas.S),
    ("batch_id", schemas.L),
)

LATEST = T.StructType(
    [T.StructField(KEY, schemas.S, True)]
    + [f for f in schemas.RAW.fields if f.name != KEY]
    + [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", schemas.L, True),
        T.StructField("bucket", T.IntegerType(), True),
    ]
)

HOURLY = schemas._struct(
    ("window_start", T.TimestampType()),
    ("window_end", T.TimestampType()),
    ("messages", schemas.L),
    ("invalid", schemas.L),
    ("batch_id", schemas.L),
    ("latest_event", T.TimestampType()),
    ("slot", T.IntegerType()),
)
# How far the watermark stays behind the latest event time.
WATERMARK_HOURS = 72


def message_quarantine_spec(location: str) -> TableSpec:
    return TableSpec("topic_quarantine", MESSAGE_QUARANTINE, location, ("batch_id",))


def latest_spec(location: str) -> TableSpec:
    return TableSpec("customer_latest", LATEST, location, ("bucket",))


@dataclass(frozen=True)
class HourlyCounts:
    """Counts of hours that are still open (the state), and of hours that the watermark has passed.

    Each batch writes the open hours into one of two slots in turn, so the state stays as small as
    the watermark is wide and the slot of the batch before is still there for a replay.
    """

    open: TableSpec
    closed: TableSpec


def create_hourly(spark: SparkSession, location: str) -> HourlyCounts:
    """Create the two tables of the hourly counts under ``location``."""
    closed = T.StructType([f for f in HOURLY.fields if f.name not in ("latest_event", "slot")])
    return HourlyCounts(
        create(spark, TableSpec("hourly_open_counts", HOURLY, f"{location}/open", ("slot",))),
        create(spark, TableSpec("hourly_closed_counts", closed, f"{location}/closed", ("batch_id",))),
    )


def _spread(spark: SparkSession, batch: DataFrame) -> DataFrame:
    # A micro-batch read from a few files is a few tasks; decoding is CPU work per message.
    n = parallelism(spark, batch)
    return batch.repartition(n) if n else batch


def _quarantine(decoded: DataFrame, spec: TableSpec, batch_id: int) -> None:
    bad = decoded.where(F.col("format") == "invalid").select(
        "topic", "partition", "offset", "_corrupt_record", F.lit(batch_id).cast("bigint").alias("batch_id")
    )
    overwrite_partitions(bad, spec)


def topic_to_raw(
    spark: SparkSession,
    stream: DataFrame,
    xsd_name: str,
    raw: TableSpec,
    quarantine: TableSpec,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Decode a message stream; append each batch's valid records to the raw table as one
    commit and its invalid payloads (with topic, partition and offset) to the quarantine."""
    writer = checkpoint

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = msg.decode(_spread(spark, batch), xsd_name, keep=("topic", "partition", "offset", "value")).persist()
        try:
            valid = decoded.where(F.col("format") != "invalid").select(*schemas.RAW_COLUMNS)
            version = version_for_batch(spark, raw, writer, batch_id)
            append_commit(spark, valid, raw, version=version, batch_id=batch_id, writer=writer)
            _quarantine(decoded, quarantine, batch_id)
        finally:
            decoded.unpersist()

    w = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ---------------------------------------------------------------------------------------------
# Keyed latest record per customer.

_ORDER = ("timestamp", "partition", "offset")


def batch_winners(decoded: DataFrame, buckets: int) -> DataFrame:
    """Per customer in one batch, the valid message with the greatest (timestamp, partition,
    offset); reduced map-side before the shuffle."""
    valid = decoded.where(F.col("format") != "invalid")
    payload = F.struct(*[col(c) for c in schemas.RAW_COLUMNS if c != KEY], *[F.col(c) for c in _ORDER])
    best = valid.groupBy(KEY).agg(F.max_by(payload, F.struct(*[F.col(c) for c in _ORDER])).alias("m"))
    return best.select(
        KEY,
        *[F.col("m").getField(c).alias(c) for c in schemas.RAW_COLUMNS if c != KEY],
        *[F.col("m").getField(c).alias(c) for c in _ORDER],
        F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int").alias("bucket"),
    )


def newer_winners(spark: SparkSession, spec: TableSpec, winners: DataFrame, staging: str) -> tuple[DataFrame, list]:
    """Batch winners newer than what the keyed table holds, staged; and the touched buckets."""
    buckets = [r[0] for r in winners.select("bucket").distinct().collect()]
    current = read(spark, spec).where(F.col("bucket").isin(buckets))
    order = F.struct(*[F.col(c) for c in _ORDER])
    old = current.select(KEY, order.alias("old"))
    changed = winners.join(old, KEY, "left").where(F.col("old").isNull() | (order > F.col("old"))).drop("old")
    conform(changed, spec).write.mode("overwrite").parquet(f"{staging}/changed")
    return spark.read.schema(spec.schema).parquet(f"{staging}/changed"), buckets


def store_latest(spark: SparkSession, spec: TableSpec, changed: DataFrame, buckets: list, staging: str) -> None:
    """Replace the changed keys' rows in their buckets of the keyed table."""

    def build(cur: DataFrame) -> DataFrame:
        return cur.join(changed.select(KEY), KEY, "left_anti").unionByName(conform(changed, spec))

    if buckets:
        rewrite_partitions(spark, spec, buckets, build, f"{staging}/table")


def latest_per_customer(
    spark: SparkSession,
    stream: DataFrame,
    xsd_name: str,
    table: TableSpec,
    quarantine: TableSpec,
    checkpoint: str,
    work: str,
    *,
    buckets: int = 16,
    on_changed=None,
) -> StreamingQuery:
    """Keep the most recent valid record of each customer in a keyed table.

    ``on_changed(changed, batch_id)`` is called with the keys whose latest record changed,
    before the keyed table is updated, so a replayed batch delivers them again.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = msg.decode(
            _spread(spark, batch), xsd_name, keep=("topic", "partition", "offset", "timestamp", "value")
        ).persist()
        try:
            _quarantine(decoded, quarantine, batch_id)
            winners = batch_winners(decoded, buckets)
            staging = f"{work}/staging/{batch_id}"
            changed, touched = newer_winners(spark, table, winners, staging)
            # Downstream first: a batch replayed after this point recomputes the same changes.
            if on_changed is not None:
                on_changed(changed, batch_id)
            store_latest(spark, table, changed, touched, staging)
        finally:
            decoded.unpersist()

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def processed_upserter(spark: SparkSession, processed: TableSpec, run_ts: dt.datetime, work: str):
    """A callback for :func:`latest_per_customer` that upserts changed keys into the
    processed table (business columns updated, new keys inserted with run date and lineage)."""

    def upsert(changed: DataFrame, batch_id: int) -> None:
        flat = load.to_flat(changed.select(*schemas.RAW_COLUMNS))
        flat = with_lineage(
            flat,
            run_ts=run_ts,
            original_source="kafka",
            source_table="raw_customer_table",
            pipeline_name="batch_raw_to_processed",
            pii_flag=False,
            classification="Public",
            columns=load.LINEAGE_STORED,
        )
        flat = with_run_date(flat, run_ts).select([col(c) for c in schemas.PROCESSED.fieldNames()])
        if flat.isEmpty():
            return
        # Batch winners hold one row per customer by construction.
        load.write_upsert(spark, processed, flat, f"{work}/processed_staging/{batch_id}", check_unique=False)

    return upsert


# ---------------------------------------------------------------------------------------------
# Hourly message counts.


def hourly_counts(
    spark: SparkSession,
    stream: DataFrame,
    xsd_name: str,
    table: HourlyCounts,
    checkpoint: str,
) -> StreamingQuery:
    """Count messages and invalid payloads per event-time hour, however late they arrive.

    Hours stay open until the watermark, 72 hours behind the latest event time, has passed them;
    then their counts are appended to the closed ones. Messages that come later still are appended
    as counts of their own, which :func:`hourly_totals` adds up. A replayed batch starts from the
    state of the batch before and overwrites what its first attempt wrote.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = msg.decode(_spread(spark, batch), xsd_name, keep=("timestamp", "value"))
        counts = decoded.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("format") == "invalid").alias("invalid"),
            F.max("timestamp").alias("latest_event"),
        ).select("w.start", "w.end", "messages", "invalid", "latest_event")
        before = read(spark, table.open).where((F.col("slot") == (batch_id + 1) % 2) & (F.col("batch_id") < batch_id))
        held = before.select("window_start", "window_end", "messages", "invalid", "latest_event")
        merged = held.union(counts).groupBy("window_start", "window_end").agg(
            F.sum("messages").alias("messages"), F.sum("invalid").alias("invalid"), F.max("latest_event").alias("latest_event")
        ).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            latest = merged.agg(F.max("latest_event")).first()[0]
            if latest is None:
                return
            is_open = F.col("window_end") > F.lit(latest) - F.expr(f"INTERVAL {WATERMARK_HOURS} HOURS")
            overwrite_partitions(merged.where(~is_open).drop("latest_event"), table.closed)
            overwrite_partitions(merged.where(is_open).withColumn("slot", F.lit(batch_id % 2)), table.open)
        finally:
            merged.unpersist()

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_totals(spark: SparkSession, table: HourlyCounts) -> DataFrame:
    """Messages and invalid payloads of each hour, open or closed, up to the last finished batch."""
    held = read(spark, table.open)
    last = held.agg(F.max("batch_id")).first()[0]
    columns = ["window_start", "window_end", "messages", "invalid"]
    rows = held.where(F.col("batch_id") == last).select(columns).union(
        read(spark, table.closed).where(F.col("batch_id") <= last).select(columns))
    return rows.groupBy("window_start", "window_end").agg(
        F.sum("messages").alias("messages"), F.sum("invalid").alias("invalid")
    )
