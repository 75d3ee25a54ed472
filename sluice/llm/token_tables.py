"""Token ids stored as Parquet list columns, with an index for selective reads.

A token table has one row a document, in ascending key order over all files: ``key``, ``part``
(the file group), ``before`` (ids of the documents before it in that part), ``n_tokens`` and
``ids``. Ids are written with a dictionary (two bytes an id for a 50k vocabulary) or with delta
encoding. Row groups and pages are small enough that the page index lets a reader fetch single
documents, and counts and offsets can be read without the ids.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tokens import shared_encoder

ENCODED = "key bigint, source string, part int, before bigint, n_tokens bigint, ids array<int>"


def encode_documents(
    documents: DataFrame, definition: str, end: int, *, key: str, text: str, source: str | None = None, id_bytes: int | None = None
) -> DataFrame:
    """Encode every whole text and append the id ``end``; a null text has only that id.

    ``part`` is the task's number and ``before`` counts the ids that the task wrote earlier for
    the same ``source``, so positions follow from one total for each part and source. With
    ``id_bytes``, ids are little-endian unsigned integers of that size as bytes, not a list.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        part = TaskContext.get().partitionId()
        seen: dict[str, int] = {}
        for batch in batches:
            keys, texts, sources = batch.columns
            for first, last, ids, sizes in encoder.encode(texts, end):
                before = np.empty(len(sizes), np.int64)
                for i, (name, n) in enumerate(zip(sources.slice(first, last - first).to_pylist(), sizes.tolist(), strict=True)):
                    before[i] = seen.get(name, 0)
                    seen[name] = before[i] + n
                ends = np.concatenate([[0], np.cumsum(sizes)])
                if id_bytes:
                    raw = ids.astype(f"<u{id_bytes}").tobytes()
                    bounds = (ends * id_bytes).tolist()
                    lists = pa.array([raw[a:b] for a, b in itertools.pairwise(bounds)], pa.binary())
                else:
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(first, last - first), sources.slice(first, last - first), pa.array(np.full(len(sizes), part), pa.int32()),
                     pa.array(before), pa.array(sizes), lists],
                    names=["key", "source", "part", "before", "n_tokens", "ids"])

    name = F.coalesce(F.col(source), F.lit("")) if source else F.lit("")
    rows = documents.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"), name.alias("source"))
    return rows.mapInArrow(encoded, ENCODED.replace("array<int>", "binary") if id_bytes else ENCODED)


def write_encoded(encoded: DataFrame, location: str, *, encoding: str = "dictionary", row_group_mb: int = 32, page_kb: int = 128) -> None:
    """Write token rows as Parquet; ``encoding`` of the ids is ``dictionary`` or ``delta``."""
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding {encoding!r}")
    (
        encoded.write.option("compression", "zstd")
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
        .option("parquet.block.size", row_group_mb << 20)
        .option("parquet.page.size", page_kb << 10)
        .parquet(location)
    )


def write_token_table(documents: DataFrame, location: str, definition: str, end: int, *, key: str = "doc_id", text: str = "text", **layout) -> None:
    """Encode documents and write them in ascending order of their unique integer key."""
    ordered = documents.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    write_encoded(encode_documents(ordered, definition, end, key=key, text=text).drop("source"), location, **layout)


def read_token_table(spark: SparkSession, location: str) -> DataFrame:
    """Token rows with ``start``: the ids of all documents before, over the whole table.

    Columns that are not selected are not read.
    """
    table = spark.read.parquet(location)
    totals = table.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row for each part: the only place where parts are put in order.
    upto = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    base = totals.select("part", (upto - F.col("n")).alias("base"))
    return table.join(F.broadcast(base), "part").select("key", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: str | Column) -> Column:
    """The unsigned crc32 of a list of ids as little-endian unsigned 32-bit integers."""

    def crc(lists: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")
        ends = lists.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.int64())

    return F.arrow_udf(crc, "bigint")(ids)
