"""A flat table of customer orders, kept current from the nested profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.session import work_dir
from sluice.sources.keyed_tables import KeyedTable
from sluice.sources.tables import TableSpec, append, create, read, read_source

KEYS = ("customer_id", "order_ref")
SECOND_LOAD = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
ORDERS = (
    T.StructType()
    .add("customer_id", "string").add("order_ref", "string").add("skus", T.ArrayType(T.StringType()))
    .add("profile_id", "long").add("updated_at", "timestamp").add("Date", "string")
)


def profile_orders(profiles: DataFrame) -> DataFrame:
    """One row for each order in a profile, with its position; NULL elements included."""
    rows = profiles.select("customer_id", "profile_id", "updated_at", F.posexplode("orders").alias("position", "order"))
    return rows.select("customer_id", "order.order_ref", "order.skus", "profile_id", "updated_at", "position")


def latest_orders(orders: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """One row per key: the latest ``updated_at``, then the higher profile, then the later position."""
    kept = F.struct("skus", "profile_id", "updated_at")
    return orders.groupBy(*keys).agg(F.max_by(kept, F.struct("updated_at", "profile_id", "position")).alias("o")).select(*keys, "o.*")


def customer_orders_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer orders upserted on customer and order reference together, in two loads.

    An existing order takes its new products and keeps the Date of its first load. Orders without
    a reference cannot be upserted; they are stored apart.
    """
    work = work_dir(spark, "customer-orders")
    table = KeyedTable(TableSpec("customer_orders", ORDERS, f"{work}/orders", ("Date",)), KEYS, ("skus", "profile_id", "updated_at"))
    table.create(spark)
    apart = TableSpec("orders_without_reference", T.StructType([f for f in ORDERS if f.name != "order_ref"]), f"{work}/apart", ("Date",))
    create(spark, apart)
    profiles = read_source(spark, source_dir, "customer_profiles")
    early = F.col("updated_at") < F.lit(SECOND_LOAD)
    for date, part in (("2026-02-15", profiles.where(early)), ("2026-04-01", profiles.where(~early))):
        orders = profile_orders(part).withColumn("Date", F.lit(date))
        append(orders.where("order_ref IS NULL").drop("order_ref", "position"), apart)
        table.append_changes(spark, latest_orders(orders.where("order_ref IS NOT NULL")).withColumn("Date", F.lit(date)))
    table.fold(spark, f"{work}/fold")
    return read(spark, table.spec)


CUSTOMER_ORDERS_UPSERT_SQL = """
WITH orders AS (
  SELECT customer_id, profile_id, updated_at, generate_subscripts(orders, 1) AS position, unnest(orders) AS o FROM customer_profiles
), ranked AS (
  SELECT customer_id, o.order_ref AS order_ref, o.skus AS skus, profile_id, updated_at,
         row_number() OVER (PARTITION BY customer_id, o.order_ref ORDER BY updated_at DESC, profile_id DESC, position DESC) AS rank,
         min(updated_at) OVER (PARTITION BY customer_id, o.order_ref) AS first_seen
  FROM orders WHERE o.order_ref IS NOT NULL
)
SELECT customer_id, order_ref, skus, profile_id, updated_at,
       CASE WHEN first_seen < TIMESTAMPTZ '2026-02-15 00:00:00+00' THEN '2026-02-15' ELSE '2026-04-01' END AS Date
FROM ranked WHERE rank = 1
"""
