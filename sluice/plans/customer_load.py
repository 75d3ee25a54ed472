"""Incremental load of the flat processed customer table from the raw change feed.

Steps of one run: look up the cursor, read the changes committed at or after it, keep inserts and update post-images with a key,
keep the latest row per key, flatten, add lineage and the run date, upsert into the processed
table rewriting only the Date partitions it touches, and append the run time as new cursor. A run
stopped between the upsert and the cursor write is redone by running it again: the upsert is
keyed, so a replay changes nothing twice and never moves a row to another Date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.functions.names import col
from sluice.operators.changes import changes_since, drop_change_columns, latest_by_key, upsertable
from sluice.operators.lineage import run_date, with_lineage, with_run_date
from sluice.operators.merge import check_unique_keys, merge_rows
from sluice.operators.nested import flatten
from sluice.plans import sql_parts as _q
from sluice.sources import control as ctl
from sluice.sources.tables import (
    TableSpec,
    append,
    create,
    read,
    read_source,
    stage,
)
from sluice.sources.keyed_tables import KeyedTable, upsert_partitions
from sluice.session import work_dir

UTC = dt.timezone.utc
KEY = "_CustomerID"
RUN_TS = dt.datetime(2026, 4, 1, 0, 0, 0, tzinfo=UTC)


@dataclass(frozen=True)
class LoadLabels:
    """Lineage values written on inserted rows."""

    original_source: str = "kafka"
    source_table: str = "raw_customer_table"
    pipeline_name: str = "batch_raw_to_processed"
    pii_flag: bool = False
    classification: str = "Public"


LINEAGE_STORED = (
    "meta_original_source",
    "meta_source_table",
    "meta_pipeline_name",
    "meta_pii_flag",
    "meta_data_classification",
)


def processed_spec(location: str, name: str = "processed_customer_table") -> TableSpec:
    return TableSpec(name, schemas.PROCESSED, location, ("Date",))


def to_flat(latest: DataFrame) -> DataFrame:
    """Flatten raw rows and name address fields ``FullAddress_<field>`` as the processed table does."""
    flat = flatten(drop_change_columns(latest))
    return flat.select([col(c).alias(c.replace(".", "_")) for c in flat.columns])


def prepare_increment(
    changes: DataFrame,
    run_ts: dt.datetime,
    labels: LoadLabels = LoadLabels(),
    tie_break: list | None = None,
) -> DataFrame:
    """Changes -> one flat source row per key with lineage and run date, in processed layout.

    ``tie_break`` orders rows of one commit before the business values do.
    """
    return new_processed_rows(to_flat(latest_by_key(upsertable(changes, KEY), [KEY], tie_break=tie_break)), run_ts, labels)


def new_processed_rows(flat: DataFrame, run_ts: dt.datetime, labels: LoadLabels = LoadLabels()) -> DataFrame:
    """Flat customers with the lineage and run date that they get if they are new to the processed table."""
    flat = with_lineage(
        flat,
        run_ts=run_ts,
        original_source=labels.original_source,
        source_table=labels.source_table,
        pipeline_name=labels.pipeline_name,
        pii_flag=labels.pii_flag,
        classification=labels.classification,
        columns=LINEAGE_STORED,
    )
    flat = with_run_date(flat, run_ts)
    return flat.select([col(c) for c in schemas.PROCESSED.fieldNames()])


def upsert_processed(target: DataFrame, source: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """The processed rows after upserting ``source``: business columns updated, new keys inserted.

    ``new`` gives the source rows that have no match, if they are known."""
    insert = {c: c for c in schemas.PROCESSED.fieldNames()}
    return merge_rows(target, source, KEY, schemas.BUSINESS_COLUMNS, insert, new=new)


def write_upsert(
    spark: SparkSession,
    spec: TableSpec,
    source: DataFrame,
    staging: str,
    *,
    check_unique: bool = True,
) -> list[str]:
    """Upsert a deduplicated source into the stored processed table; return touched Dates.

    A source with two rows for one key is refused (``check_unique=False`` skips that job for
    a source that is unique by construction).
    """
    if check_unique:
        check_unique_keys(source, KEY)
    return upsert_partitions(spark, spec, source, [KEY], schemas.BUSINESS_COLUMNS, staging)


def run_load(
    spark: SparkSession,
    feed: DataFrame,
    processed: TableSpec,
    control: TableSpec,
    run_ts: dt.datetime,
    work: str,
    *,
    source_table: str = "raw_customer_table",
    labels: LoadLabels = LoadLabels(),
    stop_before_cursor: bool = False,
    tie_break: list | None = None,
) -> dict:
    """One incremental run. Returns what it did; an empty increment skips upsert and cursor."""
    cursor = ctl.get_cursor(read(spark, control), source_table)
    changes = changes_since(feed, cursor)
    tag = run_ts.strftime("%Y%m%dT%H%M%S")
    source = stage(spark, prepare_increment(changes, run_ts, labels, tie_break), f"{work}/increment/{tag}")
    if source.isEmpty():
        return {"cursor": cursor, "skipped": True}
    # One row per key by construction (latest_by_key), so no uniqueness job is needed.
    touched = write_upsert(spark, processed, source, f"{work}/staging/{tag}", check_unique=False)
    if stop_before_cursor:
        return {"cursor": cursor, "skipped": False, "touched": touched, "cursor_written": False}
    ctl.advance_cursor(spark, control, source_table, run_ts)
    return {"cursor": cursor, "skipped": False, "touched": touched, "cursor_written": True}


# ---------------------------------------------------------------------------------------------
# Jobs over the input tables.


def customer_tables(spark: SparkSession, source_dir: str, name: str, *, with_target: bool = True, with_control: bool = True):
    """A run's work folder and its own processed and control tables, filled from the inputs."""
    work = work_dir(spark, name)
    processed = processed_spec(f"{work}/processed_customer")
    control = ctl.control_spec(f"{work}/etl_control")
    create(spark, processed)
    create(spark, control)
    if with_target:
        append(read_source(spark, source_dir, "processed_customer"), processed, cluster=True)
    if with_control:
        append(read_source(spark, source_dir, "etl_control"), control)
    return work, processed, control


def raw_to_processed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental load of processed_customer from raw_customer_feed at the stored cursor."""
    work, processed, control = customer_tables(spark, source_dir, "raw_to_processed")
    feed = read_source(spark, source_dir, "raw_customer_feed")
    run_load(spark, feed, processed, control, RUN_TS, work)
    return read(spark, processed)


def raw_to_processed_first_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load with no cursor and an empty target: the whole feed, one row per customer."""
    work, processed, control = customer_tables(
        spark, source_dir, "raw_to_processed_first_run", with_target=False, with_control=False
    )
    feed = read_source(spark, source_dir, "raw_customer_feed")
    run_load(spark, feed, processed, control, RUN_TS, work)
    return read(spark, processed)


def raw_to_processed_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """A run stopped after the table write and before the cursor write, then run again."""
    work, processed, control = customer_tables(spark, source_dir, "raw_to_processed_replay")
    feed = read_source(spark, source_dir, "raw_customer_feed")
    first = run_load(spark, feed, processed, control, RUN_TS, work, stop_before_cursor=True)
    assert not first.get("cursor_written")
    run_load(spark, feed, processed, control, RUN_TS, work)
    return read(spark, processed)


def append_increment(
    spark: SparkSession, feed: DataFrame, processed: KeyedTable, control: TableSpec, run_ts: dt.datetime, source_table: str = "raw_customer_table"
) -> int:
    """One run over the commits before ``run_ts`` that appends its changes only; returns their number.

    An empty increment leaves the table and the cursor alone.
    """
    cursor = ctl.get_cursor(read(spark, control), source_table)
    changes = changes_since(feed, cursor).where(F.col("_commit_timestamp") < F.lit(run_ts))
    rows = processed.append_changes(spark, prepare_increment(changes, run_ts))
    if rows:
        ctl.advance_cursor(spark, control, source_table, run_ts)
    return rows


def raw_to_processed_in_increments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catch up with one run per day at each midnight from 2026-02-16 to 2026-04-01.

    Every run appends its changes; they are folded into the table once, after the last run.
    """
    work, spec, control = customer_tables(spark, source_dir, "raw_to_processed_in_increments")
    processed = KeyedTable(spec, (KEY,), tuple(schemas.BUSINESS_COLUMNS)).create(spark)
    feed = read_source(spark, source_dir, "raw_customer_feed")
    day = dt.datetime(2026, 2, 16, tzinfo=UTC)
    while day <= RUN_TS:
        append_increment(spark, feed, processed, control, day)
        day += dt.timedelta(days=1)
    processed.fold(spark, f"{work}/fold")
    return read(spark, spec)


def load_from_version(
    spark: SparkSession, feed: DataFrame, processed: TableSpec, control: TableSpec, version: int, run_ts: dt.datetime, work: str
) -> list[str]:
    """Load all changes from commit ``version`` on again, whatever the cursor says; return the touched Dates.

    The cursor moves to the run time after the table is written. A second run changes nothing.
    """
    changes = feed.where(F.col("_commit_version") >= version)
    source = stage(spark, prepare_increment(changes, run_ts), f"{work}/reprocess/{version}")
    touched = write_upsert(spark, processed, source, f"{work}/reprocessed/{version}", check_unique=False)
    ctl.advance_cursor(spark, control, "raw_customer_table", run_ts)
    return touched


def raw_table_reprocess_from_version(spark: SparkSession, source_dir: str, version: int = 720) -> DataFrame:
    """Rebuild the processed table from commit 720 on, after a mistake in an earlier load, say."""
    work, processed, control = customer_tables(spark, source_dir, "raw_table_reprocess_from_version")
    load_from_version(spark, read_source(spark, source_dir, "raw_customer_feed"), processed, control, version, RUN_TS, work)
    return read(spark, processed)


# ---------------------------------------------------------------------------------------------
# Reports on what an incremental run does, computed without writing anything.


def increment_source(spark: SparkSession, source_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The deduplicated, flattened source of the incremental run at the stored cursor."""
    control = read_source(spark, source_dir, "etl_control")
    cursor = ctl.get_cursor(control, "raw_customer_table")
    feed = read_source(spark, source_dir, "raw_customer_feed")
    return prepare_increment(changes_since(feed, cursor), run_ts)


def merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the latest rows of commits >= 2136 into processed_customer, writing touched Dates."""
    work, processed, _ = customer_tables(spark, source_dir, "merge_upsert", with_control=False)
    feed = read_source(spark, source_dir, "raw_customer_feed").where(F.col("_commit_version") >= 2136)
    latest = latest_by_key(feed.where(F.col("_change_type").isin(*schemas.UPSERT_CHANGE_TYPES)), [KEY])
    src = to_flat(latest)
    src = with_lineage(
        src, run_ts=RUN_TS, original_source="kafka", source_table="raw_customer_table",
        pipeline_name="batch_raw_to_processed", pii_flag=False, classification="Public",
        columns=LINEAGE_STORED,
    )
    src = with_run_date(src, RUN_TS).select([col(c) for c in schemas.PROCESSED.fieldNames()])
    src = stage(spark, src, f"{work}/source")
    write_upsert(spark, processed, src, f"{work}/staging")
    return read(spark, processed)


def merge_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the incremental upsert treats rows: updated, inserted, untouched, and source rows.

    Updated and untouched count rows of the target, so together they are its size before the run.
    """
    control = read_source(spark, source_dir, "etl_control")
    cursor = ctl.get_cursor(control, "raw_customer_table")
    inc = upsertable(changes_since(read_source(spark, source_dir, "raw_customer_feed"), cursor), KEY)
    source = inc.groupBy(KEY).agg(F.count(F.lit(1)).alias("source_rows"))
    target = read_source(spark, source_dir, "processed_customer").groupBy(KEY).agg(F.count(F.lit(1)).alias("target_rows"))
    total = lambda rows, where: F.coalesce(F.sum(F.when(where, F.col(rows))), F.lit(0))
    has_source, has_target = F.col("source_rows").isNotNull(), F.col("target_rows").isNotNull()
    return target.join(source, KEY, "full_outer").agg(
        total("target_rows", has_source).alias("updated"),
        F.count_if(~has_target).alias("inserted"),
        total("target_rows", ~has_source).alias("untouched"),
        total("source_rows", has_source).alias("source_rows"),
    )


def touched_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates the incremental upsert rewrites, with updated and inserted rows in each."""
    src = increment_source(spark, source_dir).select(KEY)
    target = read_source(spark, source_dir, "processed_customer").select(KEY, "Date")
    j = src.join(target, KEY, "left")
    per_row = j.select(
        F.coalesce(F.col("Date"), F.lit(run_date(RUN_TS))).alias("Date"),
        F.col("Date").isNotNull().alias("matched"),
    )
    return per_row.groupBy("Date").agg(
        F.count_if(F.col("matched")).alias("updated"),
        F.count_if(~F.col("matched")).alias("inserted"),
    )


def changed_columns_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per matched key, the business columns whose value the upsert changes (old and new text)."""
    src = increment_source(spark, source_dir).alias("s")
    target = read_source(spark, source_dir, "processed_customer").alias("t")
    j = src.join(target, F.col(f"s.{KEY}") == F.col(f"t.{KEY}"), "inner")
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"t.{c}").cast("string").alias("old_value"),
                F.col(f"s.{c}").cast("string").alias("new_value"),
                (~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))).alias("changed"),
            )
            for c in schemas.BUSINESS_COLUMNS
        ]
    )
    return (
        j.select(F.col(f"s.{KEY}").alias(KEY), F.explode(cells).alias("c"))
        .where("c.changed")
        .select(KEY, "c.column_name", "c.old_value", "c.new_value")
    )


def processed_partition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and Public rows per Date of the processed table after the incremental load."""
    src = increment_source(spark, source_dir)
    target = read_source(spark, source_dir, "processed_customer")
    after = upsert_processed(target, src)
    return after.groupBy("Date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("meta_data_classification") == "Public").alias("public_rows"),
    )


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating the expected result over the input tables, used by the tests.

RAW_TO_PROCESSED_SQL = _q.upserted(_q.latest_flat(_q.INCREMENT_WHERE))

RAW_TO_PROCESSED_FIRST_RUN_SQL = (
    f"SELECT *, '2026-04-01' AS Date, 'kafka' AS meta_original_source, 'raw_customer_table' AS meta_source_table, "
    f"'batch_raw_to_processed' AS meta_pipeline_name, false AS meta_pii_flag, 'Public' AS meta_data_classification "
    f"FROM ({_q.latest_flat(f'_change_type IN {_q.UPSERT_TYPES} AND _CustomerID IS NOT NULL ')})"
)

RAW_TO_PROCESSED_IN_INCREMENTS_SQL = _q.upserted(
    f"SELECT l.*, f.first_seen FROM ({_q.latest_flat(_q.DAILY_RUNS_WHERE)}) l JOIN "
    f"(SELECT _CustomerID, min(_commit_timestamp) AS first_seen FROM raw_customer_feed WHERE {_q.DAILY_RUNS_WHERE} "
    f"GROUP BY _CustomerID) f USING (_CustomerID)",
    "strftime(CAST(timezone('UTC', s.first_seen) AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d')",
)

REPROCESS_FROM_VERSION_SQL = _q.upserted(
    _q.latest_flat(f"_commit_version >= 720 AND _change_type IN {_q.UPSERT_TYPES} AND _CustomerID IS NOT NULL")
)

MERGE_UPSERT_SQL = _q.upserted(
    _q.latest_flat(f"_commit_version >= 2136 AND _change_type IN {_q.UPSERT_TYPES}")
)

_INCREMENT_ROWS = f"SELECT * FROM raw_customer_feed WHERE {_q.INCREMENT_WHERE}"

MERGE_STATS_SQL = f"""
WITH inc AS ({_INCREMENT_ROWS})
SELECT
  (SELECT count(*) FROM processed_customer WHERE _CustomerID IN (SELECT _CustomerID FROM inc)) AS updated,
  (SELECT count(DISTINCT _CustomerID) FROM inc WHERE NOT EXISTS (SELECT 1 FROM processed_customer p WHERE p._CustomerID = inc._CustomerID)) AS inserted,
  (SELECT count(*) FROM processed_customer p WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc._CustomerID = p._CustomerID)) AS untouched,
  (SELECT count(*) FROM inc) AS source_rows
"""

TOUCHED_PARTITIONS_SQL = f"""
SELECT coalesce(t.Date, '2026-04-01') AS Date,
       count(*) FILTER (WHERE t.Date IS NOT NULL) AS updated,
       count(*) FILTER (WHERE t.Date IS NULL) AS inserted
FROM ({_q.latest_flat(_q.INCREMENT_WHERE)}) s LEFT JOIN processed_customer t ON s._CustomerID = t._CustomerID
GROUP BY 1
"""

CHANGED_COLUMNS_DIFF_SQL = " UNION ALL ".join(
    f"SELECT s._CustomerID, '{c}' AS column_name, CAST(t.{c} AS VARCHAR) AS old_value, CAST(s.{c} AS VARCHAR) AS new_value "
    f"FROM ({_q.latest_flat(_q.INCREMENT_WHERE)}) s JOIN processed_customer t ON s._CustomerID = t._CustomerID "
    f"WHERE s.{c} IS DISTINCT FROM t.{c}"
    for c in schemas.BUSINESS_COLUMNS
)

PROCESSED_PARTITION_COUNTS_SQL = (
    f"SELECT Date, count(*) AS rows, count(*) FILTER (WHERE meta_data_classification = 'Public') AS public_rows "
    f"FROM ({RAW_TO_PROCESSED_SQL}) GROUP BY Date"
)
