"""Load cursors kept in a control table.

The control table holds ``(table_name, last_successful_timestamp)`` rows and is only ever
appended to, so an advance is one small write and a crash never loses an older cursor. A
table's cursor is its greatest non-NULL timestamp; no cursor means "read everything".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.sources.tables import TableSpec, append, create, read


def control_spec(location: str, name: str = "etl_control_table") -> TableSpec:
    return TableSpec(name, schemas.CONTROL, location)


def cursor_state(control: DataFrame) -> DataFrame:
    """Per table: its cursor and the number of non-NULL cursor rows it has."""
    return control.groupBy("table_name").agg(
        F.max("last_successful_timestamp").alias("cursor"),
        F.count("last_successful_timestamp").alias("updates"),
    )


def cursor_lookup(control: DataFrame, table_name: str) -> DataFrame:
    """One row: ``table_name`` and its cursor (NULL when it has none), matched exactly."""
    return (
        control.where(F.col("table_name") == F.lit(table_name))
        .agg(F.max("last_successful_timestamp").alias("cursor"))
        .select(F.lit(table_name).alias("table_name"), "cursor")
    )


def get_cursor(control: DataFrame, table_name: str) -> dt.datetime | None:
    """The cursor of one table as a value (one row reaches the driver)."""
    return cursor_lookup(control, table_name).first()["cursor"]


def advance_cursor(spark: SparkSession, spec: TableSpec, table_name: str, ts: dt.datetime) -> None:
    """Set one table's cursor by appending a control row; other tables are untouched.

    Creates the entry if the table had none.
    """
    row = spark.createDataFrame([(table_name, ts)], schemas.CONTROL)
    append(row, spec)


def copy_control(spark: SparkSession, control: DataFrame, spec: TableSpec) -> TableSpec:
    """Create a control table at ``spec`` holding the rows of ``control``."""
    create(spark, spec)
    append(control, spec)
    return spec


def read_control(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return read(spark, spec)
