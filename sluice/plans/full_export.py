"""The processed customer table brought in line with a full export of the source system.

An export is one XML file with every live customer. Customers in it are updated or inserted, all
others are removed. As a cut-off file would remove customers that still exist, the export is
checked first: each record must be whole and the file must end with its closing tag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.names import col
from sluice.operators.changes import first_by, record_order
from sluice.operators.merge import check_unique_keys
from sluice.plans import sql_parts as _q
from sluice.plans.customer_load import KEY, RUN_TS, customer_tables, new_processed_rows, to_flat, upsert_processed
from sluice.plans.record_load import attribute, element
from sluice.sources import xml
from sluice.sources.tables import TableSpec, finish_pending_publishes, read, read_source, rewrite_or_empty, stage

ROOT = "Customers"
# Characters that XML 1.0 has no way to write.
FORBIDDEN = r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def live_customers(feed: DataFrame) -> DataFrame:
    """The record of each customer whose last commit does not only delete."""
    deleted = F.col("_change_type") == "delete"
    changes = feed.where(col(KEY).isNotNull() & (F.col("_change_type") != "update_preimage"))
    last = first_by(changes, [KEY], [-F.col("_commit_version"), deleted, *record_order()])
    return last.where(~deleted).select(*schemas.RAW_COLUMNS)


def customer_xml() -> Column:
    """Each customer as one ``Customer`` record; a NULL value has no element, and forbidden characters are dropped."""
    address = F.concat(*[element(name, F.col("FullAddress")[name]) for name in schemas.ADDRESS_FIELDS])
    record = F.concat(
        F.lit("<Customer"), attribute("CustomerID", col(KEY)), F.lit(">"),
        *[element(name, col(name)) for name in ("CompanyName", "ContactName", "ContactTitle", "Phone")],
        F.when(F.col("FullAddress").isNull(), "").otherwise(F.concat(F.lit("<FullAddress>"), address, F.lit("</FullAddress>"))),
        F.lit("</Customer>"),
    )
    return F.regexp_replace(record, FORBIDDEN, "")


def write_export(customers: DataFrame, folder: str) -> None:
    """Write the customers as a single XML file, which takes one task: rows stream through it."""
    spark = customers.sparkSession
    edge = lambda place, tag: spark.range(1).select(F.lit(place).alias("place"), F.lit(tag).alias("value"))
    records = customers.select(F.lit(1).alias("place"), customer_xml().alias("value"))
    lines = edge(0, f"<{ROOT}>").union(records).union(edge(2, f"</{ROOT}>"))
    lines.repartition(1).sortWithinPartitions("place").select("value").write.text(folder)


def read_export(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """The customers of an export, in the raw layout, read by many tasks and stored.

    Raises ``ValueError`` if the export is cut off, holds a record that cannot be read or one without
    a key, or has two records for a customer.
    """
    end = f"</{ROOT}>"
    closed = spark.read.text(folder).where(F.trim("value").endswith(end))
    if closed.isEmpty():
        raise ValueError(f"the export in {folder} is cut off: {end} is missing")
    records = xml.read_records(spark, folder).select(xml.parse_record(F.col("record")).alias("r"))
    customers = stage(spark, records.select("r.*"), f"{work}/export")
    if not customers.where(col(xml.CORRUPT).isNotNull() | col(KEY).isNull()).isEmpty():
        raise ValueError(f"the export in {folder} holds records that are broken or have no {KEY}")
    check_unique_keys(customers, KEY)
    return customers.drop(xml.CORRUPT)


def sync_with_export(spark: SparkSession, folder: str, processed: TableSpec, run_ts: dt.datetime, work: str) -> list[str]:
    """Make the keys of the processed table those of the export, and the business values too.

    Returns the Dates that were rewritten: those with a customer who changed, left or is new.
    """
    finish_pending_publishes(spark, processed)
    source = stage(spark, new_processed_rows(to_flat(read_export(spark, folder, work)), run_ts), f"{work}/source")
    target = read(spark, processed)
    new = source.join(target.select(KEY), KEY, "left_anti").select(source.columns)
    values = F.struct(*map(col, schemas.BUSINESS_COLUMNS))
    differs = target.join(source.select(KEY, values.alias("exported")), KEY, "left").where(~values.eqNullSafe(F.col("exported")))
    dates = sorted(r[0] for r in differs.select("Date").union(new.select("Date")).distinct().collect())

    def build(current: DataFrame) -> DataFrame:
        return upsert_processed(current.join(source.select(KEY), KEY, "left_semi"), source, new=new)

    if dates:
        rewrite_or_empty(spark, processed, dates, build, f"{work}/synced")
    return dates


def full_export_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the live customers as one XML file and bring the processed table in line with it."""
    work, processed, _ = customer_tables(spark, source_dir, "full_export_sync", with_control=False)
    write_export(live_customers(read_source(spark, source_dir, "raw_customer_feed")), f"{work}/landed")
    sync_with_export(spark, f"{work}/landed", processed, RUN_TS, work)
    return read(spark, processed)


# DuckDB SQL stating the expected result over the input tables, used by the tests.
_EXPORTED = f"""
SELECT {_q.FLAT_SELECT} FROM (
  SELECT *, row_number() OVER (PARTITION BY _CustomerID ORDER BY _commit_version DESC, _change_type = 'delete', {_q.RECORD_ORDER}) AS n
  FROM raw_customer_feed WHERE _CustomerID IS NOT NULL AND _change_type <> 'update_preimage'
) WHERE n = 1 AND _change_type <> 'delete'
"""

FULL_EXPORT_SYNC_SQL = f"SELECT * FROM ({_q.upserted(_EXPORTED)}) WHERE _CustomerID IN (SELECT _CustomerID FROM ({_EXPORTED}))"
