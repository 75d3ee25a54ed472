"""Token counts of documents in flat token files that have no index.

Such files hold little-endian unsigned ids one after the other; documents end with a known id and
may continue from one file to the next. The files are cut into blocks of equal size, whatever the
documents. Each task searches its blocks for the end mark as array operations, and a prefix scan
over one row a block hands every block the last end before it, which stitches documents together.

Executors read byte ranges themselves (through ``pyarrow.fs``), so a file may be of any size; the
files must be where all of them can read. Defined results: two end marks in a row are an empty
document of one id; ids after the last end mark are a document that is not ``complete``; bytes
after the last whole id are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import work_dir
from sluice.sources.tables import stage

BLOCK_IDS = 2 << 20


def _read(path: str, start: int, size: int) -> bytes:
    from pyarrow import fs

    url = urlparse(path)
    if url.scheme in ("", "file"):
        store, name = fs.LocalFileSystem(), unquote(url.path)
    else:
        store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:
        return file.read_at(size, start)


def separator_scan(spark: SparkSession, location: str, end: int, *, id_bytes: int = 4, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row for each document: ``document`` (from 0), ``start``, ``n_tokens``, ``complete``.

    Files are taken in the order of their names. ``n_tokens`` counts the end mark.
    """
    kind = f"<u{id_bytes}"
    files = spark.read.format("binaryFile").load(location).select("path", (F.col("length") / id_bytes).cast("bigint").alias("ids")).where("ids > 0")
    upto = F.sum("ids").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, 0))
    placed = files.select("path", "ids", (upto - F.col("ids")).alias("base"))
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("ids") - 1, F.lit(block_ids).cast("bigint")))
    blocks = placed.select("path", "base", starts.alias("begin"), "ids").select(
        "path", "begin", F.least(F.lit(block_ids).cast("bigint"), F.col("ids") - F.col("begin")).alias("size"),
        (F.col("base") + F.col("begin")).alias("at"))
    n_blocks = blocks.count()
    if not n_blocks:
        return spark.createDataFrame([], "document bigint, start bigint, n_tokens bigint, complete boolean")

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(_read(row["path"], row["begin"] * id_bytes, row["size"] * id_bytes), kind)
                found = np.flatnonzero(ids == end) + row["at"] + 1
                # The block's own last position goes along, for what follows the last end mark.
                found = np.append(found, row["at"] + row["size"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), row["at"])), pa.array(np.arange(len(found))), pa.array(found),
                     pa.array(np.arange(len(found)) < len(found) - 1)], names=["block", "number", "upto", "ended"])

    spread = blocks.repartition(min(n_blocks, 4 * spark.sparkContext.defaultParallelism), "at")
    marks = stage(spark, spread.mapInArrow(ends, "block bigint, number bigint, upto bigint, ended boolean"), work_dir(spark, "separators"))
    summary = marks.groupBy("block").agg(F.max(F.when(F.col("ended"), F.col("upto"))).alias("last"), F.sum(F.col("ended").cast("bigint")).alias("n"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        "block", F.coalesce(F.max("last").over(before), F.lit(0)).alias("open"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"))
    total = marks.agg(F.max("upto")).first()[0]
    inside = F.lag("upto").over(Window.partitionBy("block").orderBy("number"))
    lined = marks.withColumn("start", inside).join(carried, "block").withColumn("start", F.coalesce("start", "open"))
    real = F.col("ended") | ((F.col("upto") == total) & (F.col("start") < total))
    return lined.where(real).select(
        (F.col("documents") + F.col("number")).alias("document"), "start", (F.col("upto") - F.col("start")).alias("n_tokens"),
        F.col("ended").alias("complete"))
