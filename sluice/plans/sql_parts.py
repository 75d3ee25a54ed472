"""Shared fragments of the DuckDB expected-result SQL that the tests compare the jobs with."""

from sluice.schemas import BUSINESS_COLUMNS

# Tie-break order among rows of one commit: business values ascending, NULLs first.
RECORD_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in (
        "CompanyName",
        "ContactName",
        "ContactTitle",
        "Phone",
        "FullAddress.Address",
        "FullAddress.City",
        "FullAddress.Country",
        "FullAddress.PostalCode",
        "FullAddress.Region",
    )
)

CURSOR = (
    "(SELECT max(last_successful_timestamp) FROM etl_control WHERE table_name = 'raw_customer_table')"
)

UPSERT_TYPES = "('insert', 'update_postimage')"

RUN_TS = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"

FLAT_SELECT = (
    "CompanyName, ContactName, ContactTitle, FullAddress.Address AS FullAddress_Address, "
    "FullAddress.City AS FullAddress_City, FullAddress.Country AS FullAddress_Country, "
    "FullAddress.PostalCode AS FullAddress_PostalCode, FullAddress.Region AS FullAddress_Region, "
    "Phone, _CustomerID"
)


def latest_flat(where: str) -> str:
    """One flat row per key among feed rows matching ``where``: latest commit, then order."""
    return (
        f"SELECT {FLAT_SELECT} FROM (SELECT *, row_number() OVER (PARTITION BY _CustomerID "
        f"ORDER BY _commit_version DESC, {RECORD_ORDER}) AS rn FROM raw_customer_feed WHERE {where}) WHERE rn = 1"
    )


INCREMENT_WHERE = (
    f"(_commit_timestamp >= {CURSOR} OR {CURSOR} IS NULL) "
    f"AND _change_type IN {UPSERT_TYPES} AND _CustomerID IS NOT NULL"
)

# Runs at each midnight see only the commits before it.
DAILY_RUNS_WHERE = f"{INCREMENT_WHERE} AND _commit_timestamp < {RUN_TS}"

LINEAGE_VALUES = {
    "meta_original_source": "'kafka'",
    "meta_source_table": "'raw_customer_table'",
    "meta_pipeline_name": "'batch_raw_to_processed'",
    "meta_pii_flag": "false",
    "meta_data_classification": "'Public'",
}


def upserted(src_sql: str, date_sql: str = "'2026-04-01'") -> str:
    """processed_customer after upserting ``src_sql`` (flat rows) on the key."""
    business = ", ".join(f"CASE WHEN s.__s THEN s.{c} ELSE t.{c} END AS {c}" for c in BUSINESS_COLUMNS)
    meta = ", ".join(f"CASE WHEN t.__t THEN t.{c} ELSE {v} END AS {c}" for c, v in LINEAGE_VALUES.items())
    return (
        f"SELECT {business}, CASE WHEN t.__t THEN t._CustomerID ELSE s._CustomerID END AS _CustomerID, "
        f"CASE WHEN t.__t THEN t.Date ELSE {date_sql} END AS Date, {meta} "
        f"FROM (SELECT *, true AS __t FROM processed_customer) t "
        f"FULL OUTER JOIN (SELECT *, true AS __s FROM ({src_sql})) s ON t._CustomerID = s._CustomerID"
    )
