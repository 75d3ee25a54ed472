"""Reports and reads over the raw table's change feed.

All of them are single-pass aggregations or filters over ``raw_customer_feed``. Counting per
key combines rows map-side before the shuffle, so the shared account that holds a tenth of
the feed costs no more than any other key on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.names import col
from sluice.functions.time import utc_date
from sluice.operators import sketches
from sluice.operators.changes import (
    changes_since,
    dedup,
    drop_change_columns,
    first_by,
    latest_by_key,
    record_order,
    upsertable,
)
from sluice.functions.json import record_to_json
from sluice.plans import sql_parts as _q
from sluice.sources import control as ctl
from sluice.sources.tables import TableSpec, append, create, read, read_source
from sluice.session import work_dir

KEY = "_CustomerID"


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "raw_customer_feed")


def _cursor(spark: SparkSession, source_dir: str, table: str = "raw_customer_table"):
    return ctl.get_cursor(read_source(spark, source_dir, "etl_control"), table)


def key_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: change rows, distinct commits, first and last commit time, deletes."""
    feed = _feed(spark, source_dir).where(col(KEY).isNotNull())
    return feed.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_commit_version").alias("commits"),
        F.min("_commit_timestamp").alias("first_commit"),
        F.max("_commit_timestamp").alias("last_commit"),
        F.count_if(F.col("_change_type") == "delete").alias("deletes"),
    )


def daily_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day and change type: rows, distinct customers and distinct commits."""
    feed = _feed(spark, source_dir)
    return feed.groupBy(utc_date(F.col("_commit_timestamp")).alias("day"), "_change_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(col(KEY)).alias("customers"),
        F.count_distinct("_commit_version").alias("commits"),
    )


def top_changed_customers(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` customers with most change rows (ties by key), with their share of all rows."""
    feed = _feed(spark, source_dir)
    total = feed.agg(F.count(F.lit(1)).alias("total"), F.lit(0).alias("__one"))
    per_key = feed.where(col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    top = per_key.orderBy(F.col("rows").desc(), F.col(KEY).asc()).limit(n)
    ranked = top.withColumn("__one", F.lit(0)).join(total, "__one").select(
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(KEY).asc())).alias("rank"),
        KEY,
        "rows",
        (F.col("rows") / F.col("total")).alias("share"),
    )
    return ranked


def approx_distinct_customers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day, a HyperLogLog estimate of distinct customers (1% relative std. error)."""
    feed = _feed(spark, source_dir)
    return feed.groupBy(utc_date(F.col("_commit_timestamp")).alias("day")).agg(
        F.approx_count_distinct(col(KEY), rsd=0.01).alias("customers")
    )


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_postal_code_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of postal codes over all feed rows (rank error <= 0.0001 N)."""
    feed = _feed(spark, source_dir)
    return sketches.quantiles(feed.select(F.col("FullAddress.PostalCode").alias("v")), "v", QUANTILES).select(
        "q", F.col("value").cast("bigint").alias("value")
    )


def approx_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers holding at least 1% of all change rows, with their row counts."""
    feed = _feed(spark, source_dir)
    hitters = sketches.heavy_hitters(feed, KEY, min_share=0.01)
    return hitters.select(KEY, F.col("rows").alias("rows_estimate"))


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole change row per customer key (NULL keys are one group); any row may survive."""
    return dedup(_feed(spark, source_dir), [KEY])


def dedup_latest_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recent change row per key with a deterministic tie-break, all change types."""
    return latest_by_key(_feed(spark, source_dir), [KEY], include_change_type=True)


def latest_state_as_of(spark: SparkSession, source_dir: str, version: int = 1500) -> DataFrame:
    """Each customer's record as it stood at commit ``version`` (deletes do not remove keys)."""
    feed = _feed(spark, source_dir).where(F.col("_commit_version") <= version)
    latest = latest_by_key(upsertable(feed, KEY), [KEY])
    return latest.select(KEY, *[c for c in schemas.RAW_COLUMNS if c != KEY], "_commit_version")


def scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history: one validity period per (customer, commit) that changed it.

    Rows of one commit are first reduced to one per key, so the window that links each period
    to the next holds at most one row per commit for any key, however hot.
    """
    feed = upsertable(_feed(spark, source_dir), KEY)
    per_commit = first_by(
        feed.select(*schemas.RAW_COLUMNS, "_commit_version", "_commit_timestamp"),
        [KEY, "_commit_version"],
        record_order() + [F.col("FullAddress").isNotNull()],
    )
    w = Window.partitionBy(KEY).orderBy("_commit_version")
    nxt = F.lead("_commit_timestamp").over(w)
    return per_commit.select(
        KEY,
        "_commit_version",
        *[c for c in schemas.RAW_COLUMNS if c != KEY],
        F.col("_commit_timestamp").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def null_key_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Increment rows whose key is NULL, empty or blank, written to a quarantine table."""
    inc = changes_since(_feed(spark, source_dir), _cursor(spark, source_dir))
    bad = inc.where(col(KEY).isNull() | F.regexp_like(col(KEY), F.lit(r"^\s*$")))
    spec = TableSpec("raw_customer_quarantine", schemas.CHANGE_FEED, f"{work_dir(spark, 'null_key_quarantine')}/quarantine")
    create(spark, spec)
    append(bad, spec)
    return read(spark, spec)


def duplicate_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """(key, commit) pairs of the increment with several rows, and how many distinct rows."""
    inc = upsertable(changes_since(_feed(spark, source_dir), _cursor(spark, source_dir)), KEY)
    business = F.struct(*[col(c) for c in schemas.RAW_COLUMNS])
    return (
        inc.groupBy(KEY, "_commit_version")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(business).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def reconcile_processed_with_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys in raw before the cursor versus keys in processed, one row per key of either."""
    cursor = _cursor(spark, source_dir)
    feed = upsertable(_feed(spark, source_dir), KEY)
    if cursor is not None:
        feed = feed.where(F.col("_commit_timestamp") < F.lit(cursor))
    raw_keys = feed.select(KEY).distinct().withColumn("in_raw", F.lit(True))
    processed = read_source(spark, source_dir, "processed_customer")
    proc_keys = processed.where(col(KEY).isNotNull()).select(KEY).distinct().withColumn("in_processed", F.lit(True))
    j = raw_keys.join(proc_keys, KEY, "full_outer")
    return j.select(
        KEY,
        F.coalesce("in_raw", F.lit(False)).alias("in_raw"),
        F.coalesce("in_processed", F.lit(False)).alias("in_processed"),
    )


def change_feed_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows committed at or after the stored cursor, all nine columns."""
    return changes_since(_feed(spark, source_dir), _cursor(spark, source_dir))


def drop_change_columns_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed row without its three change columns."""
    return drop_change_columns(_feed(spark, source_dir))


def row_to_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw record as a message: key the customer id, value the record as JSON."""
    feed = _feed(spark, source_dir)
    return feed.select(col(KEY).alias("key"), record_to_json().alias("value"))


# ---------------------------------------------------------------------------------------------
# Cursor reads and writes.


def cursor_lookup(spark: SparkSession, source_dir: str, table: str = "raw_customer_table") -> DataFrame:
    """The cursor of one source table (NULL when it has none)."""
    return ctl.cursor_lookup(read_source(spark, source_dir, "etl_control"), table)


def cursor_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cursor and number of cursor updates of every table in the control table."""
    return ctl.cursor_state(read_source(spark, source_dir, "etl_control"))


def cursor_advance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advance two cursors in a stored copy of the control table and read the state back."""
    import datetime as dt

    spec = ctl.control_spec(f"{work_dir(spark, 'cursor_advance')}/etl_control")
    ctl.copy_control(spark, read_source(spark, source_dir, "etl_control"), spec)
    ts = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    ctl.advance_cursor(spark, spec, "raw_customer_table", ts)
    ctl.advance_cursor(spark, spec, "raw_invoice_table", ts)
    return ctl.cursor_state(read(spark, spec)).select("table_name", "cursor")


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating the expected result over the input tables, used by the tests.

KEY_VERSION_HISTORY_SQL = """
SELECT _CustomerID, count(*) AS "rows", count(DISTINCT _commit_version) AS commits,
       min(_commit_timestamp) AS first_commit, max(_commit_timestamp) AS last_commit,
       count(*) FILTER (WHERE _change_type = 'delete') AS deletes
FROM raw_customer_feed WHERE _CustomerID IS NOT NULL GROUP BY _CustomerID
"""

DAILY_CHANGE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', _commit_timestamp) AS DATE) AS day, _change_type, count(*) AS "rows",
       count(DISTINCT _CustomerID) AS customers, count(DISTINCT _commit_version) AS commits
FROM raw_customer_feed GROUP BY 1, 2
"""

TOP_CHANGED_CUSTOMERS_SQL = """
WITH c AS (SELECT _CustomerID, count(*) AS n FROM raw_customer_feed WHERE _CustomerID IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, _CustomerID) AS INTEGER) AS rank, _CustomerID, n AS "rows",
       n / (SELECT count(*) FROM raw_customer_feed) AS share
FROM c ORDER BY n DESC, _CustomerID LIMIT 20
"""

DEDUP_LATEST_BY_KEY_SQL = f"""
SELECT CompanyName, ContactName, ContactTitle, FullAddress, Phone, _CustomerID, _change_type, _commit_version, _commit_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY _CustomerID ORDER BY _commit_version DESC, {_q.RECORD_ORDER},
      _change_type ASC NULLS FIRST) AS rn FROM raw_customer_feed) WHERE rn = 1
"""

LATEST_STATE_AS_OF_SQL = f"""
SELECT _CustomerID, CompanyName, ContactName, ContactTitle, FullAddress, Phone, _commit_version
FROM (SELECT *, row_number() OVER (PARTITION BY _CustomerID ORDER BY _commit_version DESC, {_q.RECORD_ORDER}) AS rn
      FROM raw_customer_feed
      WHERE _commit_version <= 1500 AND _change_type IN {_q.UPSERT_TYPES} AND _CustomerID IS NOT NULL)
WHERE rn = 1
"""

SCD2_HISTORY_SQL = f"""
WITH k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _CustomerID, _commit_version ORDER BY {_q.RECORD_ORDER}) AS rn
                 FROM raw_customer_feed WHERE _change_type IN {_q.UPSERT_TYPES} AND _CustomerID IS NOT NULL)
  WHERE rn = 1)
SELECT _CustomerID, _commit_version, CompanyName, ContactName, ContactTitle, FullAddress, Phone,
       _commit_timestamp AS valid_from,
       lead(_commit_timestamp) OVER (PARTITION BY _CustomerID ORDER BY _commit_version) AS valid_to,
       lead(_commit_timestamp) OVER (PARTITION BY _CustomerID ORDER BY _commit_version) IS NULL AS is_current
FROM k
"""

NULL_KEY_QUARANTINE_SQL = f"""
SELECT * FROM raw_customer_feed
WHERE (_commit_timestamp >= {_q.CURSOR} OR {_q.CURSOR} IS NULL)
  AND (_CustomerID IS NULL OR regexp_matches(_CustomerID, '^\\s*$'))
"""

DUPLICATE_SOURCE_KEYS_SQL = f"""
SELECT _CustomerID, _commit_version, count(*) AS "rows",
       count(DISTINCT (CompanyName, ContactName, ContactTitle, FullAddress, Phone, _CustomerID)) AS distinct_rows
FROM raw_customer_feed
WHERE (_commit_timestamp >= {_q.CURSOR} OR {_q.CURSOR} IS NULL)
  AND _change_type IN {_q.UPSERT_TYPES} AND _CustomerID IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

RECONCILE_PROCESSED_WITH_RAW_SQL = f"""
WITH r AS (SELECT DISTINCT _CustomerID FROM raw_customer_feed
           WHERE (_commit_timestamp < {_q.CURSOR} OR {_q.CURSOR} IS NULL)
             AND _change_type IN {_q.UPSERT_TYPES} AND _CustomerID IS NOT NULL),
     p AS (SELECT DISTINCT _CustomerID FROM processed_customer WHERE _CustomerID IS NOT NULL)
SELECT coalesce(r._CustomerID, p._CustomerID) AS _CustomerID, r._CustomerID IS NOT NULL AS in_raw,
       p._CustomerID IS NOT NULL AS in_processed
FROM r FULL OUTER JOIN p ON r._CustomerID = p._CustomerID
"""

CHANGE_FEED_SINCE_SQL = f"""
SELECT * FROM raw_customer_feed WHERE _commit_timestamp >= {_q.CURSOR} OR {_q.CURSOR} IS NULL
"""

DROP_CHANGE_COLUMNS_SQL = """
SELECT CompanyName, ContactName, ContactTitle, FullAddress, Phone, _CustomerID FROM raw_customer_feed
"""

CURSOR_LOOKUP_SQL = """
SELECT 'raw_customer_table' AS table_name, max(last_successful_timestamp) AS cursor
FROM etl_control WHERE table_name = 'raw_customer_table'
"""

CURSOR_STATE_SQL = """
SELECT table_name, max(last_successful_timestamp) AS cursor, count(last_successful_timestamp) AS updates
FROM etl_control GROUP BY table_name
"""

CURSOR_ADVANCE_SQL = """
SELECT table_name, max(last_successful_timestamp) AS cursor FROM (
  SELECT table_name, last_successful_timestamp FROM etl_control
  UNION ALL SELECT 'raw_customer_table', TIMESTAMPTZ '2026-04-01 00:00:00+00'
  UNION ALL SELECT 'raw_invoice_table', TIMESTAMPTZ '2026-04-01 00:00:00+00')
GROUP BY table_name
"""
