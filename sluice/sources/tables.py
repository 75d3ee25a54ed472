"""Stored tables: declared schemas, by-name appends, partition rewrites and commit stamping.

Tables are Parquet folders. A :class:`TableSpec` declares the columns, their types and the
partition columns; every write goes through :func:`conform`, which rejects undeclared columns,
so a table never drifts from its declaration. The raw table is append-only and partitioned by
``_commit_version``: each append is one commit, so an incremental read prunes whole commits.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas
from sluice.functions.names import quote

UTC = dt.timezone.utc


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one named input table (``<source_dir>/<name>.parquet``) with its declared schema."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class TableSpec:
    """A stored table: name, declared columns, partition columns and location."""

    name: str
    schema: T.StructType
    location: str
    partition_by: tuple[str, ...] = field(default=())

    def ddl(self) -> str:
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in self.schema.fields)
        parts = f" PARTITIONED BY ({', '.join(quote(c) for c in self.partition_by)})" if self.partition_by else ""
        return f"CREATE TABLE IF NOT EXISTS {quote(self.name)} ({cols}) USING parquet{parts} LOCATION '{self.location}'"


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto the declared columns by name; undeclared columns are an error.

    Declared columns missing from ``df`` are written as NULL.
    """
    declared = spec.schema.fieldNames()
    undeclared = [c for c in df.columns if c not in declared]
    if undeclared:
        raise ValueError(f"table {spec.name} does not declare columns {undeclared}")
    present = set(df.columns)
    return df.select(
        [
            (F.col(quote(f.name)) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in spec.schema.fields
        ]
    )


def create(spark: SparkSession, spec: TableSpec, *, register: bool = False) -> TableSpec:
    """Create an empty table at its location (a no-op on data already there).

    With ``register`` the table is also declared in the session catalog under its name.
    """
    empty = spark.createDataFrame([], spec.schema)
    writer = empty.write.mode("append")
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.parquet(spec.location)
    if register:
        spark.sql(spec.ddl())
    return spec


def read(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Read a stored table with its declared schema and column order."""
    df = spark.read.schema(spec.schema).parquet(spec.location)
    return df.select([quote(c) for c in spec.schema.fieldNames()])


def _clustered(df: DataFrame, spec: TableSpec, cluster: bool) -> DataFrame:
    # Group rows by partition value before a write that spans many partitions, so each task
    # writes few folders; adaptive execution splits a partition value that is too big.
    if cluster and spec.partition_by:
        return df.hint("rebalance", *spec.partition_by)
    return df


def append(df: DataFrame, spec: TableSpec, *, cluster: bool = False) -> None:
    """Append rows by name; ``cluster`` groups rows by partition value first."""
    writer = _clustered(conform(df, spec), spec, cluster).write.mode("append")
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.parquet(spec.location)


def overwrite_partitions(df: DataFrame, spec: TableSpec, *, cluster: bool = False) -> None:
    """Replace exactly the partitions present in ``df``; other partitions keep their files."""
    if not spec.partition_by:
        raise ValueError(f"table {spec.name} is not partitioned")
    (
        _clustered(conform(df, spec), spec, cluster)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*spec.partition_by)
        .parquet(spec.location)
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Whether a table folder exists (and so can be read)."""
    try:
        spark.read.format("parquet").schema("x int").load(location)
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in (e.getCondition() or ""):
            return False
        raise


# ---------------------------------------------------------------------------------------------
# Raw table: append-only, one partition per commit, with a commit log beside the data.

COMMIT_LOG = schemas._struct(
    ("commit_version", T.LongType()),
    ("commit_timestamp", T.TimestampType()),
    ("batch_id", T.LongType()),
    ("writer", T.StringType()),
)


# Provenance columns a raw table may add: the landed file and the record's position in it.
SOURCE_COLUMNS = T.StructType(
    [T.StructField("_source_path", T.StringType(), True), T.StructField("_source_position", T.IntegerType(), True)]
)


def raw_spec(location: str, name: str = "raw_customer_table", *, with_source: bool = False) -> TableSpec:
    schema = schemas.CHANGE_FEED
    if with_source:
        schema = T.StructType(list(schema.fields) + list(SOURCE_COLUMNS.fields))
    return TableSpec(name, schema, location, ("_commit_version",))


def _commit_log_spec(raw: TableSpec) -> TableSpec:
    # A folder starting with '_' is hidden from the data files of the table. The log is one
    # unpartitioned folder of small append-only files, so it stays cheap to list however
    # many commits the table has; a commit written twice (a replay) is resolved on read.
    return TableSpec(raw.name + "_commits", COMMIT_LOG, raw.location + "/_commits")


def create_raw(spark: SparkSession, raw: TableSpec) -> TableSpec:
    create(spark, raw)
    create(spark, _commit_log_spec(raw))
    return raw


def commit_log(spark: SparkSession, raw: TableSpec) -> DataFrame:
    """One row per commit: version, commit time and the stream batch that wrote it (if any).

    A version logged more than once (its batch was replayed and rewrote the commit) keeps
    its latest entry, which matches the data the replay left.
    """
    log = read(spark, _commit_log_spec(raw))
    latest = F.max_by(F.struct("commit_timestamp", "batch_id", "writer"), "commit_timestamp")
    return log.groupBy("commit_version").agg(latest.alias("e")).select(
        "commit_version", "e.commit_timestamp", "e.batch_id", "e.writer"
    )


def last_commit(spark: SparkSession, raw: TableSpec) -> tuple[int, dt.datetime | None]:
    """Highest committed version and its time; (-1, None) for an empty table."""
    row = commit_log(spark, raw).agg(
        F.max("commit_version").alias("v"), F.max("commit_timestamp").alias("t")
    ).first()
    return (-1 if row["v"] is None else int(row["v"]), row["t"])


def append_commit(
    spark: SparkSession,
    df: DataFrame,
    raw: TableSpec,
    *,
    version: int | None = None,
    commit_ts: dt.datetime | None = None,
    batch_id: int | None = None,
    writer: str | None = None,
    change_type: str = "insert",
) -> tuple[int, dt.datetime]:
    """Append one batch of raw records as one commit and return (version, commit time).

    The batch is stamped with ``_change_type``, the commit version and the commit time, and
    written into the partition of its version with a dynamic overwrite: writing the same
    version again (a replayed stream batch) replaces that commit instead of adding to it.
    The commit log entry is appended after the data.
    """
    last_v, last_t = last_commit(spark, raw)
    if version is None:
        version = last_v + 1
    # Times without a zone, as Spark returns them, are in the driver's local time.
    now = (commit_ts or dt.datetime.now(UTC)).astimezone(UTC)
    if last_t is not None:
        now = max(now, last_t.astimezone(UTC))
    business = T.StructType([f for f in raw.schema.fields if f.name not in schemas.CHANGE_COLUMNS])
    stamped = conform(df, TableSpec(raw.name, business, raw.location)).select(
        "*",
        F.lit(change_type).alias("_change_type"),
        F.lit(version).cast("bigint").alias("_commit_version"),
        F.lit(now).cast("timestamp").alias("_commit_timestamp"),
    )
    overwrite_partitions(stamped, raw)
    log = spark.createDataFrame([(version, now, batch_id, writer)], COMMIT_LOG)
    append(log, _commit_log_spec(raw))
    return version, now


def append_versions(spark: SparkSession, df: DataFrame, raw: TableSpec, commits: DataFrame) -> None:
    """Write rows that already carry their ``_commit_version`` and ``_commit_timestamp``.

    Many commits are written by one job, one partition per version (rows grouped by version
    first, so each task writes few folders). ``commits`` lists them as
    ``(commit_version, commit_timestamp)``; it is written to the commit log after the data.
    """
    overwrite_partitions(df, raw, cluster=True)
    log = commits.select(
        "commit_version",
        "commit_timestamp",
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("string").alias("writer"),
    )
    append(log, _commit_log_spec(raw))


def version_for_batch(spark: SparkSession, raw: TableSpec, writer: str, batch_id: int) -> int | None:
    """The commit an earlier attempt of a stream batch wrote, if its log row exists."""
    row = (
        commit_log(spark, raw)
        .where((F.col("writer") == writer) & (F.col("batch_id") == batch_id))
        .agg(F.max("commit_version").alias("v"))
        .first()
    )
    return None if row["v"] is None else int(row["v"])


def read_changes(
    spark: SparkSession,
    raw: TableSpec,
    *,
    since: dt.datetime | None = None,
    since_version: int | None = None,
    until_version: int | None = None,
) -> DataFrame:
    """Read the raw table's changes at or after a time (and/or version), pruning commits.

    A time cursor is first mapped to the lowest commit version at or after it using the small
    commit log, so the data scan is a partition filter on ``_commit_version``.
    """
    df = read(spark, raw)
    lo = since_version
    if since is not None:
        row = (
            commit_log(spark, raw)
            .where(F.col("commit_timestamp") >= F.lit(since))
            .agg(F.min("commit_version").alias("v"))
            .first()
        )
        if row["v"] is None:
            return df.where(F.lit(False))
        lo = int(row["v"]) if lo is None else max(lo, int(row["v"]))
        df = df.where(F.col("_commit_timestamp") >= F.lit(since))
    if lo is not None:
        df = df.where(F.col("_commit_version") >= lo)
    if until_version is not None:
        df = df.where(F.col("_commit_version") <= until_version)
    return df


# ---------------------------------------------------------------------------------------------
# Materialising intermediate results and rewriting partitions.


def stage(spark: SparkSession, df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` to ``location`` and return a read of it.

    Used to cut lineage at a point several later steps read from: the result survives lost
    executors and is computed once.
    """
    df.write.mode("overwrite").parquet(location)
    return spark.read.schema(df.schema).parquet(location)


PUBLISH_JOURNAL = schemas._struct(
    ("staging", T.StringType()),
    ("state", T.StringType()),
    ("logged_at", T.TimestampType()),
)


def _journal_spec(spec: TableSpec) -> TableSpec:
    return TableSpec(spec.name + "_publishes", PUBLISH_JOURNAL, spec.location + "/_publishes")


def _journal(spark: SparkSession, spec: TableSpec, staging: str, state: str) -> None:
    row = spark.createDataFrame([(staging, state, dt.datetime.now(UTC))], PUBLISH_JOURNAL)
    append(row, _journal_spec(spec))


def finish_pending_publishes(spark: SparkSession, spec: TableSpec) -> list[str]:
    """Republish staged rewrites whose publish never completed (e.g. the driver died while
    swapping partitions). Publishing a staged copy twice is harmless. Returns their paths."""
    journal = _journal_spec(spec)
    if not exists(spark, journal.location):
        return []
    # A replayed run stages and publishes under the same path again: its latest entry counts.
    entries = read(spark, journal).groupBy("staging").agg(
        F.max_by("state", "logged_at").alias("state"), F.max("logged_at").alias("at")
    )
    pending = [r["staging"] for r in entries.where("state = 'staged'").orderBy("at").collect()]
    for staging in pending:
        staged = TableSpec(spec.name + "_staging", spec.schema, staging)
        overwrite_partitions(read(spark, staged), spec, cluster=True)
        _journal(spark, spec, staging, "published")
    return pending


def rewrite_partitions(
    spark: SparkSession,
    spec: TableSpec,
    values: list,
    build,
    staging: str,
    *,
    check_pending: bool = True,
) -> None:
    """Rewrite the partitions ``values`` of a table partitioned by one column.

    ``build`` receives the current rows of those partitions (a pruned scan) and returns their
    new rows. The new rows are written to ``staging`` first - a durable copy, journalled
    beside the table - and then published with a dynamic partition overwrite; other
    partitions keep their files. Parquet cannot swap many partitions atomically, so a publish
    cut short is finished from the staged copy by :func:`finish_pending_publishes`, which runs
    first unless the caller has just run it (``check_pending=False``).
    """
    if len(spec.partition_by) != 1:
        raise ValueError("rewrite_partitions needs a table partitioned by one column")
    if check_pending:
        finish_pending_publishes(spark, spec)
    part = spec.partition_by[0]
    current = read(spark, spec).where(F.col(quote(part)).isin(list(values)))
    conform(build(current), spec).write.mode("overwrite").parquet(staging)
    _journal(spark, spec, staging, "staged")
    staged = TableSpec(spec.name + "_staging", spec.schema, staging)
    overwrite_partitions(read(spark, staged), spec, cluster=True)
    _journal(spark, spec, staging, "published")


def rewrite_or_empty(spark: SparkSession, spec: TableSpec, values: list, build, staging: str) -> None:
    """As :func:`rewrite_partitions`, for a ``build`` that may leave a partition without rows.

    A dynamic overwrite would skip such a partition, so it is overwritten with no rows.
    """
    part = spec.partition_by[0]
    rewrite_partitions(spark, spec, values, build, staging, check_pending=False)
    left = {r[0] for r in spark.read.schema(spec.schema).parquet(staging).select(quote(part)).distinct().collect()}
    rest = T.StructType([f for f in spec.schema.fields if f.name != part])
    for value in values:
        if value not in left:
            spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{spec.location}/{part}={value}")


def erase_keys(spark: SparkSession, spec: TableSpec, keys: DataFrame, staging: str, *, instead: DataFrame | None = None) -> list:
    """Remove every row whose key columns equal a row of ``keys``, which holds these columns only.

    ``instead`` gives rows to put in their place. Only the partitions that hold such rows are
    rewritten; their values are returned.
    """
    part = spec.partition_by[0]
    finish_pending_publishes(spark, spec)
    held = read(spark, spec).join(keys, keys.columns, "left_semi").select(quote(part))
    if instead is not None:
        held = held.union(instead.select(quote(part)))
    values = sorted(r[0] for r in held.distinct().collect())
    if not values:
        return values

    def build(current: DataFrame) -> DataFrame:
        rest = current.join(keys, keys.columns, "left_anti")
        return rest if instead is None else rest.unionByName(instead)

    rewrite_or_empty(spark, spec, values, build, staging)
    return values


SET_ASIDE = "_set_aside_by"


def aside_spec(spec: TableSpec, location: str) -> TableSpec:
    """A table for rows taken out of ``spec``, partitioned by the name of what took them out."""
    fields = [*spec.schema.fields, T.StructField(SET_ASIDE, T.StringType())]
    return TableSpec(spec.name + "_set_aside", T.StructType(fields), location, (SET_ASIDE,))


def set_aside(spark: SparkSession, spec: TableSpec, leaves, aside: TableSpec, name: str, staging: str) -> list:
    """Move rows of a partitioned table to the table ``aside``; return the partitions that lost rows.

    ``leaves`` takes rows of the table and returns them with a boolean column ``leaves``, never NULL.
    The rows are stored under ``name`` before they leave. A run cut short is simply done again:
    either it finds all rows in the table still, or the rewrite is finished and nothing is left to move.
    """
    part = spec.partition_by[0]
    finish_pending_publishes(spark, spec)
    leaving = leaves(read(spark, spec)).where("leaves").drop("leaves")
    values = sorted(r[0] for r in leaving.select(quote(part)).distinct().collect())
    if values:
        overwrite_partitions(leaving.withColumn(SET_ASIDE, F.lit(name)), aside)
        rewrite_or_empty(spark, spec, values, lambda current: leaves(current).where("NOT leaves").drop("leaves"), staging)
    return values
