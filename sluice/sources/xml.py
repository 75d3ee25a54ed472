"""XML customer records: split landed files into records, parse and validate each on its own.

A landed file is a row ``(path, body, ...)`` - from a table of landed files, or from
:func:`read_files`, which reads files whole; :func:`read_records` reads large files by many tasks. Records are found by their start tag, so a
record is each ``<Customer`` element whatever encloses it (``Root/Customers`` or nothing), and
an ill-formed record cannot swallow its neighbours. Each record is parsed with ``from_xml``
against a declared schema - no inference pass - and, when an XSD is given, validated against
it inside the same expression. A failing record keeps its text in ``_corrupt_record``.

The XSD text is written once to the shared checkpoint folder and shipped to every executor
with ``SparkContext.addFile``; the parser finds it by file name.

Limits: a start tag inside a comment or CDATA section would be taken for a record.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas
from sluice.functions.names import col
from sluice.session import checkpoint_root

CORRUPT = "_corrupt_record"

_shipped: dict[tuple[str, str], str] = {}


def ship_xsd(spark: SparkSession, xsd_text: str) -> str:
    """Make an XSD available to every task and return the name the parser knows it by."""
    digest = hashlib.sha256(xsd_text.encode("utf-8")).hexdigest()[:24]
    cache_key = (spark.sparkContext.applicationId, digest)
    if cache_key in _shipped:
        return _shipped[cache_key]
    folder = f"{checkpoint_root(spark)}/sluice/xsd/{spark.sparkContext.applicationId}/{digest}"
    spark.createDataFrame([(xsd_text,)], "value string").coalesce(1).write.mode("overwrite").text(folder)
    path = spark.read.text(folder).select(F.col("_metadata.file_path")).first()[0]
    spark.sparkContext.addFile(path)
    name = path.rsplit("/", 1)[-1]
    _shipped[cache_key] = name
    return name


def record_schema_xsd(record_schemas: DataFrame, schema_name: str) -> str:
    """The XSD text of one named record schema (one small row reaches the driver)."""
    row = record_schemas.where(F.col("schema_name") == schema_name).select("xsd").first()
    if row is None:
        raise ValueError(f"no record schema named {schema_name!r}")
    return row["xsd"]


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed XML files under ``path`` as rows ``(path, body)``, one row per file."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )


def read_records(spark: SparkSession, path: str, row_tag: str = "Customer") -> DataFrame:
    """The records of all files under ``path``, as ``(path, position, record)``, like :func:`split_records`.

    Even one large file is read by many tasks: the record's end tag serves as line separator, by which
    Spark cuts a file into blocks. Start tags are counted within each block, and sums over the
    blocks of a file turn these counts into positions. Files must not be compressed.
    """
    end = f"</{row_tag}>"
    chunks = spark.read.text(path, lineSep=end).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("at"),
        F.regexp_count("value", F.lit(f"<{row_tag}[\\s/>]")).alias("starts"),
        "value",
    )
    length = F.octet_length("value") + len(end)
    blocks = chunks.groupBy("path", "block").agg(F.sum("starts").alias("n"), F.sum(length).alias("bytes"))
    in_file = Window.partitionBy("path")
    earlier = in_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "path", "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        (F.col("block") == F.max("block").over(in_file)).alias("last"),
        F.sum("bytes").over(in_file).alias("bytes"),
    )
    # A block is no larger than a split of a file, so its rows fit a task.
    in_block = Window.partitionBy("path", "block").orderBy("at")
    placed = chunks.select(
        "*",
        F.sum("starts").over(in_block.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.lead("at").over(in_block).isNull().alias("ends_block"),
    ).join(blocks, ["path", "block"])
    # Only the last text of a file may lack its end tag; then the tags counted are longer than the file.
    cut_off = F.col("last") & F.col("ends_block") & (F.col("bytes") > F.col("size"))
    pieces = F.split(F.concat(F.lit("\n"), "value"), f"(?=<{row_tag}[\\s/>])")
    found = placed.where("starts > 0").select(
        "path", (F.col("before") + F.col("upto") - F.col("starts")).alias("first"), "starts", cut_off.alias("cut_off"), F.posexplode(pieces).alias("k", "piece"))
    whole = (F.col("k") == F.col("starts")) & ~F.col("cut_off")
    return found.where("k > 0").select(
        "path", (F.col("first") + F.col("k")).cast("int").alias("position"), F.when(whole, F.concat("piece", F.lit(end))).otherwise(F.col("piece")).alias("record"))


def split_records(
    files: DataFrame,
    body: str = "body",
    row_tag: str = "Customer",
    *,
    keep_empty_files: bool = False,
    spread: int | None = None,
) -> DataFrame:
    """One row per start tag of ``row_tag`` in each file: the file's other columns,
    ``position`` (1-based ordinal of the start tag in its file) and ``record``, the text from
    the start tag through the next end tag, byte for byte.

    With ``keep_empty_files`` a file with no record keeps one row with NULL position and record.
    With ``spread`` the records are dealt round-robin over that many tasks, so parsing and
    validation - the costly part - use every core even when one big file holds many of the
    records. Positions are fixed before records move.
    """
    start = f"(?=<{row_tag}[\\s/>])"
    end = f"</{row_tag}>"
    # A leading newline makes piece 0 always the text before the first record.
    pieces = F.split(F.concat(F.lit("\n"), col(body)), start)
    others = [col(c) for c in files.columns if c != body]
    exploded = files.select(*others, F.size(pieces).alias("__n"), F.posexplode(pieces).alias("position", "piece"))
    cut = F.instr(F.col("piece"), end)
    record = F.when(cut > 0, F.substring(F.col("piece"), F.lit(1), cut + len(end) - 1)).otherwise(F.col("piece"))
    is_record = F.col("position") > 0
    keep = is_record | (F.col("__n") == 1) if keep_empty_files else is_record
    out = exploded.where(keep).select(
        *others,
        F.when(is_record, F.col("position")).alias("position"),
        F.when(is_record, record).alias("record"),
    )
    return out.repartition(spread) if spread else out


def parallelism(spark, files: DataFrame | None = None) -> int | None:
    """How many tasks to spread per-row work over, or None when the input is already read by
    at least as many tasks as there are cores (then spreading would only add a shuffle)."""
    cores = max(1, spark.sparkContext.defaultParallelism)
    if files is not None and files.rdd.getNumPartitions() >= cores:
        return None
    return cores


def record_partitions(spark, files: DataFrame) -> int:
    """Tasks to deal XML records over before parsing: at least one per core, and at least as
    many as read the files, so the count grows with the data. Records are always dealt out
    because one landed file may hold a large share of all records."""
    return max(max(1, spark.sparkContext.defaultParallelism), files.rdd.getNumPartitions())


def parse_record(record: Column, schema: T.StructType = schemas.RAW, xsd_name: str | None = None) -> Column:
    """Parse one record's text into ``schema`` plus ``_corrupt_record``.

    Element text keeps its surrounding spaces and has entities decoded. With ``xsd_name``
    (from :func:`ship_xsd`) a record failing the XSD has NULL fields and its text in
    ``_corrupt_record``; without it only ill-formed records fail.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "ignoreSurroundingSpaces": "false",
    }
    if xsd_name:
        options["rowValidationXSDPath"] = xsd_name
    return F.from_xml(record, full, options)


def validate_records(
    records: DataFrame, xsd_name: str, record: str = "record", schema: T.StructType = schemas.RAW
) -> DataFrame:
    """Records with the fields of ``schema`` parsed and validated; ``valid`` tells which passed.

    Invalid records have NULL fields and ``_corrupt_record`` holding their text.
    """
    others = [col(c) for c in records.columns]
    parsed = records.select(*others, parse_record(col(record), schema, xsd_name).alias("__r"))
    return parsed.select(
        *others,
        *[F.col("__r").getField(c).alias(c) for c in schema.fieldNames()],
        F.when(F.col("__r").getField(CORRUPT).isNotNull(), col(record)).alias(CORRUPT),
        (col(record).isNotNull() & F.col("__r").getField(CORRUPT).isNull()).alias("valid"),
    )


def scan_records(records: DataFrame, record: str = "record", schema: T.StructType = schemas.XML_SCAN) -> DataFrame:
    """Well-formed records parsed without validation; by default every leaf stays text
    (``Fax`` included). Ill-formed records give no row."""
    others = [col(c) for c in records.columns]
    parsed = records.select(*others, parse_record(col(record), schema).alias("__r"))
    return parsed.where(F.col("__r").getField(CORRUPT).isNull()).select(
        *others, *[F.col("__r").getField(c).alias(c) for c in schema.fieldNames()]
    )


def read_xml(
    spark: SparkSession,
    path: str,
    *,
    xsd: str | None = None,
    row_tag: str = "Customer",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read XML files under ``path``: one row per ``row_tag`` record with its file ``path``
    and ``position``.

    With ``xsd`` (the XSD text) records are validated and parsed into ``schema`` (the raw customer
    layout by default), with ``valid`` and ``_corrupt_record``; without it well-formed records
    are read with ``schema`` (every leaf as text by default).
    """
    records = read_records(spark, path, row_tag)
    if xsd is not None:
        return validate_records(records, ship_xsd(spark, xsd), schema=schema or schemas.RAW)
    return scan_records(records, schema=schema or schemas.XML_SCAN)
