"""Reports over the customer topic: payload decoding, format mix, schema drift, late
messages, producer retries and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.json import parse_whole_json
from sluice.operators.sequence import with_previous, with_running_max_before
from sluice.sources import messages as msg
from sluice.sources import xml
from sluice.sources.tables import read_source

SCHEMA_NAME = "customer_v1"


def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "topic_messages")


def _xsd(spark: SparkSession, source_dir: str) -> str:
    return xml.ship_xsd(spark, xml.record_schema_xsd(read_source(spark, source_dir, "record_schemas"), SCHEMA_NAME))


def decoded(spark: SparkSession, source_dir: str, keep=("topic", "partition", "offset", "timestamp", "key", "value")) -> DataFrame:
    """Every message decoded. Decoding is CPU work per message, so an input read by fewer
    tasks than there are cores is first dealt out over all of them."""
    messages = _messages(spark, source_dir)
    spread = xml.parallelism(spark, messages)
    if spread:
        messages = messages.repartition(spread)
    return msg.decode(messages, _xsd(spark, source_dir), keep=keep)


def message_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each message decoded: format (json, xml, invalid), raw columns and corrupt text."""
    d = decoded(spark, source_dir, keep=("partition", "offset", "value"))
    return d.select("partition", "offset", "format", *schemas.RAW_COLUMNS, xml.CORRUPT)


def payload_format_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and payload bytes per topic partition and payload format."""
    d = decoded(spark, source_dir, keep=("partition", "value"))
    return d.groupBy("partition", "format").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("value_bytes"),
    )


def schema_drift_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Field names in JSON object payloads that the raw record schema does not declare."""
    m = _messages(spark, source_dir).select("timestamp", msg.payload_text(F.col("value")).alias("t"))
    m = m.where(F.coalesce(F.schema_of_variant(parse_whole_json(F.col("t"))).startswith("OBJECT"), F.lit(False)))
    top = F.array_except(F.json_object_keys("t"), F.array(*[F.lit(c) for c in schemas.RAW_COLUMNS]))
    nested = F.transform(
        F.array_except(
            F.coalesce(F.json_object_keys(F.get_json_object("t", "$.FullAddress")), F.array().cast("array<string>")),
            F.array(*[F.lit(c) for c in schemas.ADDRESS_FIELDS]),
        ),
        lambda k: F.concat(F.lit("FullAddress."), k),
    )
    names = F.array_distinct(F.concat(F.coalesce(top, F.array().cast("array<string>")), nested))
    return (
        m.select("timestamp", F.explode(names).alias("field_name"))
        .groupBy("field_name")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"))
    )


def late_message_report(spark: SparkSession, source_dir: str, threshold_seconds: int = 60) -> DataFrame:
    """Messages more than a minute behind the latest timestamp already written before them
    in their topic partition."""
    m = _messages(spark, source_dir).select("topic", "partition", "offset", "timestamp")
    scanned = with_running_max_before(m, ["topic", "partition"], "offset", "timestamp")
    lateness_us = F.unix_micros("max_before") - F.unix_micros("timestamp")
    return scanned.where(lateness_us > threshold_seconds * 1_000_000).select(
        "partition",
        "offset",
        "timestamp",
        F.floor(lateness_us / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
    )


def producer_retry_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages repeating the key and value of the message just before them in the partition."""
    m = _messages(spark, source_dir).select("topic", "partition", "offset", "timestamp", "key", "value")
    p = with_previous(m, ["topic", "partition"], "offset", ["key", "value", "timestamp"])
    is_retry = p["prev_offset"].isNotNull() & p["key"].eqNullSafe(p["prev_key"]) & p["value"].eqNullSafe(p["prev_value"])
    gap_ms = F.floor((F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / F.lit(1000)).cast("bigint")
    return p.where(is_retry).select(
        "partition", "offset", F.col("prev_offset").alias("original_offset"), gap_ms.alias("gap_ms")
    )


def compact(messages: DataFrame) -> DataFrame:
    """Last message per (partition, key); keys whose last message is a tombstone disappear.

    A groupBy with a ``max_by`` keeps one candidate per key per input partition before the
    shuffle, so a hot key costs little.
    """
    keyed = messages.where(F.col("key").isNotNull())
    last = keyed.groupBy("partition", "key").agg(
        F.max_by(F.struct("offset", "timestamp", "value"), F.col("offset")).alias("m")
    )
    return last.where(F.col("m.value").isNotNull()).select(
        "partition",
        F.col("key").cast("string").alias("key"),
        F.col("m.offset").alias("offset"),
        F.col("m.timestamp").alias("timestamp"),
        F.col("m.value").cast("string").alias("value"),
    )


def topic_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The topic compacted: the surviving message of every (partition, key)."""
    return compact(_messages(spark, source_dir))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating the expected result over the input tables, used by the tests.

LATE_MESSAGE_REPORT_SQL = """
SELECT "partition", "offset", "timestamp",
       CAST(floor((epoch_us(ahead) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lateness_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
      FROM topic_messages)
WHERE epoch_us(ahead) - epoch_us("timestamp") > 60000000
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
SELECT "partition", "offset", prev_offset AS original_offset,
       CAST(floor((epoch_us("timestamp") - epoch_us(prev_ts)) / 1000) AS BIGINT) AS gap_ms
FROM (SELECT *, lag("offset") OVER w AS prev_offset, lag(key) OVER w AS prev_key,
             lag(value) OVER w AS prev_value, lag("timestamp") OVER w AS prev_ts
      FROM topic_messages WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
WHERE prev_offset IS NOT NULL AND key IS NOT DISTINCT FROM prev_key AND value IS NOT DISTINCT FROM prev_value
"""

TOPIC_COMPACTION_SQL = """
SELECT "partition", decode(key) AS key, "offset", "timestamp", decode(value) AS value
FROM (SELECT *, row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) AS rn
      FROM topic_messages WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""
