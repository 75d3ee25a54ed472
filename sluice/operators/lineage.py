"""Lineage and classification columns, and the run-date partition column."""

from __future__ import annotations

import datetime as dt
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Classification(str, Enum):
    """Data classification labels a table may carry."""

    PUBLIC = "Public"
    RESTRICTED_USE = "Restricted Use"
    HIGHLY_CONFIDENTIAL = "Highly Confidential"


def check_classification(value: str | Classification) -> str:
    """Return the label text, raising ``ValueError`` for anything outside the enum."""
    allowed = {c.value for c in Classification}
    text = value.value if isinstance(value, Classification) else value
    if text not in allowed:
        raise ValueError(f"classification {value!r} is not one of {sorted(allowed)}")
    return text


# The eight lineage columns in the order they are appended, with their types and whether an
# existing column is overwritten (True) or kept as it is, NULLs included (False).
LINEAGE_COLUMNS: list[tuple[str, T.DataType, bool]] = [
    ("meta_pii_flag", T.BooleanType(), False),
    ("meta_data_classification", T.StringType(), False),
    ("meta_original_source", T.StringType(), False),
    ("meta_source_table", T.StringType(), False),
    ("meta_pipeline_name", T.StringType(), True),
    ("meta_inserted_timestamp", T.TimestampType(), True),
    ("meta_updated_timestamp", T.TimestampType(), True),
    ("meta_source_file_path", T.StringType(), False),
]


def with_lineage(
    df: DataFrame,
    *,
    run_ts: dt.datetime,
    original_source: str | None = None,
    source_table: str | None = None,
    pipeline_name: str | None = None,
    pii_flag: bool = False,
    classification: str | Classification = Classification.RESTRICTED_USE,
    source_file: Column | None = None,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Add the lineage columns in one projection, keeping or overwriting each as declared.

    ``source_file`` is the file path taken at the scan (``_metadata.file_path``); a path
    taken after a shuffle would be empty. ``columns`` limits which lineage columns are written.
    The classification is checked before any plan is built.
    """
    label = check_classification(classification)
    values: dict[str, Column] = {
        "meta_pii_flag": F.lit(pii_flag),
        "meta_data_classification": F.lit(label),
        "meta_original_source": F.lit(original_source),
        "meta_source_table": F.lit(source_table),
        "meta_pipeline_name": F.lit(pipeline_name),
        "meta_inserted_timestamp": F.lit(run_ts),
        "meta_updated_timestamp": F.lit(run_ts),
        "meta_source_file_path": source_file if source_file is not None else F.lit(None),
    }
    new: dict[str, Column] = {}
    for name, dtype, overwrite in LINEAGE_COLUMNS:
        if columns is not None and name not in columns:
            continue
        if name not in df.columns or overwrite:
            new[name] = values[name].cast(dtype)
    return df.withColumns(new)


def run_date(run_ts: dt.datetime) -> str:
    """The run date of a run time as ``yyyy-MM-dd`` in UTC."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc)
    return run_ts.strftime("%Y-%m-%d")


def with_run_date(df: DataFrame, run_ts: dt.datetime, column: str = "Date") -> DataFrame:
    """Add or replace the partition column with the UTC run date as text.

    An existing column keeps its position; a new one goes last.
    """
    return df.withColumn(column, F.lit(run_date(run_ts)))
