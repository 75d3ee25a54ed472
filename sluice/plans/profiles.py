"""Nested customer profiles: flattening and map-key reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import nested
from sluice.operators.merge import merge_on
from sluice.plans.feed_reports import SCD2_HISTORY_SQL, scd2_history
from sluice.sources.tables import read_source


def _profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "customer_profiles")


def flatten_struct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles with the ``details`` struct replaced by its fields (one level)."""
    return nested.flatten(_profiles(spark, source_dir), only="details", levels=1)


def explode_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per phone number of each profile (profiles without phones keep a row)."""
    return nested.flatten(_profiles(spark, source_dir), only="phone_numbers", levels=1)


def explode_array_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`explode_array`, with the phone's 0-based position."""
    return nested.flatten(_profiles(spark, source_dir), only="phone_numbers", levels=1, with_index=True)


def flatten_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile id plus one column per distinct key of the ``attributes`` map."""
    p = _profiles(spark, source_dir).select("profile_id", "attributes")
    return nested.flatten(p, only="attributes", levels=1)


def flatten_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles with every struct, array and map expanded (sibling arrays multiply rows)."""
    return nested.flatten(_profiles(spark, source_dir), with_index=True)


def flatten_sorted_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`flatten_all` with the columns ordered by name."""
    return nested.flatten(_profiles(spark, source_dir), sort_columns=True)


def map_key_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct keys of the ``attributes`` map with how often each occurs and its longest value."""
    p = _profiles(spark, source_dir)
    entries = p.select(F.explode("attributes").alias("map_key", "v"))
    return entries.groupBy("map_key").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count("v").alias("non_null_values"),
        F.max(F.length("v")).alias("max_value_length"),
    )


def flatten_row_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per profile, the rows full flattening makes (phones times order-and-sku rows)."""
    p = _profiles(spark, source_dir)

    def size0(c: str):
        return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(c))

    return p.select(
        "profile_id",
        size0("phone_numbers").cast("int").alias("phones"),
        size0("orders").cast("int").alias("orders"),
        nested.flat_row_count(F.col("phone_numbers"), F.col("orders")).alias("flat_rows"),
    )


IN_FORCE = "src._CustomerID = tgt.customer_id AND src.valid_from <= tgt.updated_at AND (tgt.updated_at < src.valid_to OR src.valid_to IS NULL)"


def history_into_profiles(spark: SparkSession, source_dir: str, condition: str = IN_FORCE) -> DataFrame:
    """Each profile with the customer record in force when it was updated; versions of a customer
    without a profile are added."""
    taken = ["_commit_version", "CompanyName", "ContactName", "Phone"]
    history = scd2_history(spark, source_dir)
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    profiles = read_source(spark, source_dir, "customer_profiles").select(
        "profile_id", "customer_id", "updated_at", *[F.lit(None).cast(history.schema[c].dataType).alias(c) for c in taken], place.alias("place"))
    values = {c: f"src.{c}" for c in taken}
    return merge_on(profiles, history, condition, values, {"customer_id": "src._CustomerID", **values}, row=F.col("place")).drop("place")


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating the expected result over the input tables, used by the tests.

MAP_KEY_DISCOVERY_SQL = """
SELECT k AS map_key, count(*) AS profiles, count(v) AS non_null_values, CAST(max(length(v)) AS INTEGER) AS max_value_length
FROM (SELECT unnest(map_keys(attributes)) AS k, unnest(map_values(attributes)) AS v FROM customer_profiles)
GROUP BY 1
"""

FLATTEN_ROW_GROWTH_SQL = """
SELECT profile_id,
       CAST(coalesce(len(phone_numbers), 0) AS INTEGER) AS phones,
       CAST(coalesce(len(orders), 0) AS INTEGER) AS orders,
       greatest(1, coalesce(len(phone_numbers), 0))
       * greatest(1, coalesce(list_sum(list_transform(orders, lambda o: greatest(1, coalesce(len(o.skus), 1)))), 0)) AS flat_rows
FROM customer_profiles
"""

HISTORY_INTO_PROFILES_SQL = f"""
WITH history AS ({SCD2_HISTORY_SQL}),
met AS (SELECT tgt.profile_id, tgt.customer_id, tgt.updated_at, src._CustomerID, src._commit_version, src.CompanyName, src.ContactName, src.Phone
        FROM customer_profiles tgt LEFT JOIN history src ON {IN_FORCE})
SELECT profile_id, customer_id, updated_at, _commit_version, CompanyName, ContactName, Phone FROM met
UNION ALL
SELECT NULL, h._CustomerID, NULL, h._commit_version, h.CompanyName, h.ContactName, h.Phone FROM history h
WHERE NOT EXISTS (SELECT 1 FROM met WHERE met._CustomerID = h._CustomerID AND met._commit_version = h._commit_version)
"""
