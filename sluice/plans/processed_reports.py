"""Reads and reports over the flat processed customer table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.names import col, quote
from sluice.operators.components import bipartite_components
from sluice.operators.lineage import with_lineage, with_run_date
from sluice.plans.customer_load import processed_spec
from sluice.sources.tables import append, create, read_source
from sluice.session import work_dir

UTC = dt.timezone.utc
KEY = "_CustomerID"


def _processed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "processed_customer")


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store processed_customer as a declared table partitioned by Date and read it by name.

    The table is declared in the session catalog over its folder, so readers get the declared
    names and types (``Date`` stays text) in declared order.
    """
    name = f"processed_customer_{uuid.uuid4().hex[:8]}"
    spec = processed_spec(f"{work_dir(spark, 'table_scan')}/processed_customer", name=name)
    create(spark, spec)
    append(_processed(spark, source_dir), spec, cluster=True)
    spark.sql(spec.ddl())
    spark.sql(f"ALTER TABLE {quote(name)} RECOVER PARTITIONS")
    return spark.table(name).select([quote(c) for c in schemas.PROCESSED.fieldNames()])


def partition_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """processed_customer with Date replaced by the run date of 2026-04-01 00:30 UTC."""
    return with_run_date(_processed(spark, source_dir), dt.datetime(2026, 4, 1, 0, 30, tzinfo=UTC))


def lineage_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """processed_customer with the eight lineage columns, existing ones kept or overwritten."""
    p = _processed(spark, source_dir).select("*", F.col("_metadata.file_path").alias("__file"))
    out = with_lineage(
        p,
        run_ts=dt.datetime(2026, 4, 1, tzinfo=UTC),
        original_source="kafka",
        source_table="raw_customer_table",
        pipeline_name="batch_raw_to_processed",
        pii_flag=False,
        classification="Public",
        source_file=F.col("__file"),
    )
    return out.select(
        KEY,
        "Date",
        "meta_pii_flag",
        "meta_data_classification",
        "meta_original_source",
        "meta_source_table",
        "meta_pipeline_name",
        "meta_inserted_timestamp",
        "meta_updated_timestamp",
        "meta_source_file_path",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: non-NULL and NULL rows, distinct non-NULL values and the longest value.

    Values are compared as text. One pass: the table is unpivoted to (column, value), reduced
    to distinct pairs with map-side combining, then summarised per column.
    """
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in df.columns])
    )
    pairs = df.select(cells.alias("c")).select("c.column_name", "c.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("non_null"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of processed_customer."""
    return profile_columns(_processed(spark, source_dir))


def phone_key(phone) -> "F.Column":
    """The digits of a phone number."""
    return F.regexp_replace(phone, r"[^0-9]", "")


def duplicate_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers sharing a phone number, directly or through a chain, grouped by the least id."""
    p = _processed(spark, source_dir)
    edges = p.select(col(KEY).alias("customer"), phone_key(F.col("Phone")).alias("phone")).where(
        F.col("customer").isNotNull() & F.col("phone").isNotNull() & (F.length("phone") >= 7)
    )
    comp = bipartite_components(edges, "customer", "phone")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        comp.join(sizes, "component")
        .where(F.col("group_size") >= 2)
        .select(F.col("customer").alias(KEY), F.col("component").alias("group_id"), "group_size")
    )


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating the expected result over the input tables, used by the tests.

TABLE_SCAN_SQL = "SELECT * FROM processed_customer"

PARTITION_DATE_SQL = "SELECT * REPLACE ('2026-04-01' AS Date) FROM processed_customer"

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT CAST({c} AS VARCHAR)) AS distinct_values, CAST(max(length(CAST({c} AS VARCHAR))) AS INTEGER) AS max_length "
    f"FROM processed_customer"
    for c in schemas.PROCESSED.fieldNames()
)

DUPLICATE_CUSTOMER_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT _CustomerID AS c, regexp_replace(Phone, '[^0-9]', '', 'g') AS p
  FROM processed_customer WHERE _CustomerID IS NOT NULL AND Phone IS NOT NULL),
e2 AS (SELECT * FROM e WHERE length(p) >= 7),
cc AS (SELECT DISTINCT a.c AS a, b.c AS b FROM e2 a JOIN e2 b ON a.p = b.p),
reach(a, b) AS (SELECT a, b FROM cc UNION SELECT r.a, cc.b FROM reach r JOIN cc ON r.b = cc.a),
g AS (SELECT a AS _CustomerID, min(b) AS group_id FROM reach GROUP BY a)
SELECT _CustomerID, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
QUALIFY count(*) OVER (PARTITION BY group_id) >= 2
"""
