"""Raw changes taken out again: old history that nothing needs, and commits that were a mistake.

Both jobs store the rows they take out of the raw table in a table beside it. Withdrawn commits also
leave the processed table: a load keeps the rows it is about to change, so they can be put back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.operators.changes import changes_since, upsertable
from sluice.plans import customer_load as load
from sluice.plans import sql_parts as _q
from sluice.plans.customer_load import KEY, RUN_TS
from sluice.plans.erasure import DAY, raw_history_spec
from sluice.session import work_dir
from sluice.sources import control as ctl
from sluice.sources.tables import (
    TableSpec,
    append,
    aside_spec,
    create,
    erase_keys,
    exists,
    read,
    read_source,
    set_aside,
    stage,
)


def _raw_history(spark: SparkSession, source_dir: str, work: str) -> tuple[TableSpec, TableSpec]:
    raw = create(spark, raw_history_spec(f"{work}/raw"))
    feed = read_source(spark, source_dir, "raw_customer_feed")
    append(feed.withColumn(DAY, F.date_format("_commit_timestamp", "yyyy-MM-dd")), raw, cluster=True)
    return raw, create(spark, aside_spec(raw, f"{work}/set_aside"))


# ---------------------------------------------------------------------------------------------
# Old history.


def trim_history(spark: SparkSession, raw: TableSpec, archive: TableSpec, horizon: int, work: str) -> list:
    """Archive rows from before commit ``horizon`` that a later commit before it replaced.

    Every customer's state at any commit from the one before ``horizon`` on stays the same. Rows
    without a key belong to no customer and are archived too. Returns the days that lost rows.
    """
    old = F.col("_commit_version") < horizon
    replaced = upsertable(read(spark, raw).where(old), KEY).groupBy(KEY).agg(F.max("_commit_version").alias("__last"))
    replaced = stage(spark, replaced, f"{work}/replaced/{horizon}")
    later = F.coalesce(F.col("__last") > F.col("_commit_version"), F.lit(False))

    def leaves(rows: DataFrame) -> DataFrame:
        return rows.join(replaced, KEY, "left").select(*rows.columns, (old & (F.col(KEY).isNull() | later)).alias("leaves"))

    return set_aside(spark, raw, leaves, archive, f"before-{horizon}", f"{work}/trimmed/{horizon}")


def raw_history_retention(spark: SparkSession, source_dir: str, horizon: int = 1080) -> DataFrame:
    """The raw table after the history before a commit was trimmed to each customer's last state."""
    work = work_dir(spark, "raw_history_retention")
    raw, archive = _raw_history(spark, source_dir, work)
    trim_history(spark, raw, archive, horizon, work)
    return read(spark, raw).select(KEY, *[c for c in schemas.CHANGE_FEED.fieldNames() if c != KEY])


# ---------------------------------------------------------------------------------------------
# Bad commits.


def load_with_undo(
    spark: SparkSession, feed: DataFrame, processed: TableSpec, control: TableSpec, run_ts: dt.datetime, work: str
) -> tuple[DataFrame, dt.datetime | None]:
    """Run the incremental load; return the rows it changed as they were before, and the cursor it started from.

    A load that runs again after it was cut short keeps the rows of its first attempt.
    """
    cursor = ctl.get_cursor(read(spark, control), "raw_customer_table")
    undo = TableSpec("undo", processed.schema, f"{work}/undo/{run_ts:%Y%m%dT%H%M%S}")
    if not exists(spark, undo.location + "-complete"):
        changed = upsertable(changes_since(feed, cursor), KEY).select(KEY)
        stage(spark, read(spark, processed).join(changed, KEY, "left_semi"), undo.location)
        stage(spark, spark.range(1), undo.location + "-complete")
    load.run_load(spark, feed, processed, control, run_ts, work)
    return read(spark, undo), cursor


def withdraw_commits(
    spark: SparkSession, raw: TableSpec, processed: TableSpec, undo: DataFrame, cursor: dt.datetime | None,
    withdrawn: TableSpec, first: int, last: int, run_ts: dt.datetime, work: str,
) -> list:
    """Take commits ``first`` to ``last`` out of the raw and the processed table after a load took them in.

    Customers that such a commit changed last get the rows that the load would have given them
    without it. Returns the Dates rewritten in the processed table. The raw table is cleaned last, so a
    run cut short is simply done again; a second run finds nothing to do.
    """
    bad = F.col("_commit_version").between(first, last)
    changes = changes_since(read(spark, raw).drop(DAY), cursor)
    latest = upsertable(changes, KEY).groupBy(KEY).agg(F.max("_commit_version").alias("_commit_version"))
    name = f"{first}-{last}"
    affected = stage(spark, latest.where(bad).select(KEY), f"{work}/affected/{name}")
    good = load.prepare_increment(changes.where(~bad).join(affected, KEY, "left_semi"), run_ts)
    rows = load.upsert_processed(undo.join(affected, KEY, "left_semi"), good)
    rows = stage(spark, rows, f"{work}/restored/{name}")
    dates = erase_keys(spark, processed, affected, f"{work}/repaired/{name}", instead=rows)
    set_aside(spark, raw, lambda all_rows: all_rows.withColumn("leaves", bad), withdrawn, f"withdrawn-{name}", f"{work}/cleaned/{name}")
    return dates


def withdraw_bad_commits(spark: SparkSession, source_dir: str, first: int = 1800, last: int = 1967) -> DataFrame:
    """The processed table after a load whose commits ``first`` to ``last`` were withdrawn again."""
    work, processed, control = load.customer_tables(spark, source_dir, "withdraw_bad_commits")
    raw, withdrawn = _raw_history(spark, source_dir, work)
    undo, cursor = load_with_undo(spark, read(spark, raw).drop(DAY), processed, control, RUN_TS, work)
    withdraw_commits(spark, raw, processed, undo, cursor, withdrawn, first, last, RUN_TS, work)
    return read(spark, processed)


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating the expected result over the input tables, used by the tests.

HISTORY_RETENTION_SQL = f"""
SELECT _CustomerID, CompanyName, ContactName, ContactTitle, FullAddress, Phone, _change_type, _commit_version, _commit_timestamp
FROM raw_customer_feed f
WHERE _commit_version >= 1080 OR (_CustomerID IS NOT NULL AND _commit_version >= coalesce(
  (SELECT max(l._commit_version) FROM raw_customer_feed l
   WHERE l._CustomerID = f._CustomerID AND l._commit_version < 1080 AND l._change_type IN {_q.UPSERT_TYPES}), 0))
"""

WITHDRAWN_COMMITS_SQL = _q.upserted(_q.latest_flat(f"{_q.INCREMENT_WHERE} AND _commit_version NOT BETWEEN 1800 AND 1967"))
