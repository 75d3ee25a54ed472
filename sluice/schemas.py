"""Declared schemas of the tables the jobs read and write.

Every reader passes one of these, so no job pays for schema inference and no type drifts on
read (a partition column such as ``Date`` stays a string).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ADDRESS_FIELDS = ("Address", "City", "Country", "PostalCode", "Region")
ADDRESS = _struct(("Address", S), ("City", S), ("Country", S), ("PostalCode", L), ("Region", S))

# The six columns of a raw customer record, in stored order.
RAW_COLUMNS = ("CompanyName", "ContactName", "ContactTitle", "FullAddress", "Phone", "_CustomerID")
RAW = _struct(
    ("CompanyName", S),
    ("ContactName", S),
    ("ContactTitle", S),
    ("FullAddress", ADDRESS),
    ("Phone", S),
    ("_CustomerID", S),
)

CHANGE_COLUMNS = ("_change_type", "_commit_version", "_commit_timestamp")
CHANGE_FEED = T.StructType(
    RAW.fields
    + [
        T.StructField("_change_type", S, True),
        T.StructField("_commit_version", L, True),
        T.StructField("_commit_timestamp", T.TimestampType(), True),
    ]
)

# Change types that carry the new state of a key; deletes and pre-images never reach an upsert.
UPSERT_CHANGE_TYPES = ("insert", "update_postimage")

# The nine business columns of the flat processed table, in stored order.
BUSINESS_COLUMNS = (
    "CompanyName",
    "ContactName",
    "ContactTitle",
    "FullAddress_Address",
    "FullAddress_City",
    "FullAddress_Country",
    "FullAddress_PostalCode",
    "FullAddress_Region",
    "Phone",
)

PROCESSED = _struct(
    ("CompanyName", S),
    ("ContactName", S),
    ("ContactTitle", S),
    ("FullAddress_Address", S),
    ("FullAddress_City", S),
    ("FullAddress_Country", S),
    ("FullAddress_PostalCode", L),
    ("FullAddress_Region", S),
    ("Phone", S),
    ("_CustomerID", S),
    ("Date", S),
    ("meta_original_source", S),
    ("meta_source_table", S),
    ("meta_pipeline_name", S),
    ("meta_pii_flag", T.BooleanType()),
    ("meta_data_classification", S),
)

CONTROL = _struct(("table_name", S), ("last_successful_timestamp", T.TimestampType()))

MESSAGES = _struct(
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("topic", S),
    ("partition", T.IntegerType()),
    ("offset", L),
    ("timestamp", T.TimestampType()),
    ("timestampType", T.IntegerType()),
)

XML_FILES = _struct(("file_id", L), ("path", S), ("landed_at", T.TimestampType()), ("body", S))

RECORD_SCHEMAS = _struct(
    ("schema_name", S), ("row_tag", S), ("valid_from", T.TimestampType()), ("xsd", S)
)

PROFILES = _struct(
    ("profile_id", L),
    ("customer_id", S),
    ("name", S),
    (
        "details",
        _struct(("age", T.IntegerType()), ("gender", S), ("address", _struct(("city", S), ("state", S)))),
    ),
    ("phone_numbers", T.ArrayType(_struct(("type", S), ("number", S)))),
    ("orders", T.ArrayType(_struct(("order_ref", S), ("skus", T.ArrayType(S))))),
    ("attributes", T.MapType(S, S)),
    ("updated_at", T.TimestampType()),
)

# Record layout of an XML customer element as read without validation: every leaf is text.
XML_SCAN = _struct(
    ("CompanyName", S),
    ("ContactName", S),
    ("ContactTitle", S),
    ("Fax", S),
    ("FullAddress", _struct(("Address", S), ("City", S), ("Country", S), ("PostalCode", S), ("Region", S))),
    ("Phone", S),
    ("_CustomerID", S),
)

# Schemas of the named input tables.
TABLES: dict[str, T.StructType] = {
    "raw_customer_feed": CHANGE_FEED,
    "processed_customer": PROCESSED,
    "etl_control": CONTROL,
    "topic_messages": MESSAGES,
    "xml_files": XML_FILES,
    "record_schemas": RECORD_SCHEMAS,
    "customer_profiles": PROFILES,
}
