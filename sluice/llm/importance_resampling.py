"""Draw documents whose words are distributed like those of a target collection.

A text's features are its runs of one to three words, hashed into buckets. A bucket's gain is how
much more common it is in the target than in the documents; a document's weight is the sum over
its features. Adding Gumbel noise to the weights and taking the highest scores is a draw without
replacement in proportion to the weights.

The scores are stored once. The cutoff is found by bisection with exact counts: each job counts
the rows in up to 256 equal ranges and keeps the range that holds the cutoff, so three or four
small jobs settle it at any size. Ties at the cutoff are settled the same way over the document
ids. Only rows above the cutoff are sorted, by range, to number them.

Defined results: a null text has no words. Repeated rows are candidates of their own, in any order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.token_alignment import row_sums
from sluice.llm.words import LOWER_ASCII, find_words, scan_groups
from sluice.session import work_dir
from sluice.sources.tables import stage

BUCKETS = 10_000
LONGEST = 3
# Words of more bytes are hashed one by one.
_TABLED = 32

# Words are runs of ASCII letters, digits and all bytes beyond ASCII.
_BREAK = np.ones(256, bool)
_BREAK[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

# How one more byte changes a checksum.
_BYTE_STEP = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)


def _append_tables() -> np.ndarray:
    """``[n, k, byte]``: what byte ``k`` of a checksum turns into when ``n`` bytes follow.

    A checksum is linear: that of ``a + b`` is that of ``b`` and the parts of that of ``a``, moved on.
    """
    tables = np.empty((_TABLED + 2, 4, 256), np.uint32)
    for k in range(4):
        tables[0, k] = np.arange(256, dtype=np.uint32) << np.uint32(8 * k)
    for n in range(1, len(tables)):
        held = tables[n - 1]
        tables[n] = (held >> np.uint32(8)) ^ _BYTE_STEP[held & np.uint32(255)]
    return tables


_APPEND = _append_tables()


def _moved_on(checksum: np.ndarray, by: np.ndarray) -> np.ndarray:
    out = _APPEND[by, 0, checksum & 255]
    for k in range(1, 4):
        out ^= _APPEND[by, k, (checksum >> np.uint32(8 * k)) & 255]
    return out


def word_checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The crc32 of each word."""
    size = end - start
    state = np.full(len(start), 0xFFFFFFFF, np.uint32)
    left = np.flatnonzero(size <= _TABLED)
    k = 0
    while len(left):
        held = state[left]
        state[left] = (held >> np.uint32(8)) ^ _BYTE_STEP[(held ^ data[start[left] + k]) & 255]
        k += 1
        left = left[size[left] > k]
    state ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(size > _TABLED).tolist():
        state[i] = zlib.crc32(data[start[i] : end[i]])
    return state


def feature_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of rows: first row, last row + 1, words of each row, and row and bucket of each feature."""
    space = np.uint32(zlib.crc32(b" "))
    for first, last, data, offsets in scan_groups(texts):
        data = LOWER_ASCII[data]
        words = find_words(data, offsets, _BREAK)
        own = word_checksums(data, words.start, words.end)
        size = words.end - words.start
        rows, found = [words.row], [own]
        run = own
        long = np.flatnonzero(size > _TABLED)
        for more in range(1, LONGEST):
            n = max(0, len(own) - more)
            # The run so far, a space and the next word.
            by = np.minimum(size[more:], _TABLED)
            run = _moved_on(_moved_on(run[:n], np.ones(n, np.int64)) ^ space, by) ^ own[more:]
            for i in long[long >= more].tolist():
                text = b" ".join(data[words.start[j] : words.end[j]].tobytes() for j in range(i - more, i + 1))
                run[i - more] = zlib.crc32(text)
            inside = words.row[:n] == words.row[more:]
            rows.append(words.row[:n][inside])
            found.append(run[inside])
        row, bucket = np.concatenate(rows), np.concatenate(found) % BUCKETS
        yield first, last, np.bincount(words.row, minlength=last - first), row, bucket


def bucket_counts(rows: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for *_, bucket in feature_buckets(batch.column(0)):
                total += np.bincount(bucket, minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for r in rows.select(text).mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more common each bucket is in the target, rounded down."""
    all_documents, all_target = int(documents.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_documents + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
        for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, n_features, weight)`` of every document."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, n_words, row, bucket in feature_buckets(batch.column(1)):
                order = np.argsort(row, kind="stable")
                columns = n_words, np.bincount(row, minlength=last - first), row_sums(gains[bucket[order]], row[order], last - first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *(pa.array(c, pa.int64()) for c in columns)],
                    names=["key", "n_words", "n_features", "weight"])

    return documents.select(F.col(key).cast("bigint"), text).mapInArrow(weighed, "key bigint, n_words bigint, n_features bigint, weight bigint")


def _noise(key: str, seed: int) -> Column:
    """1000 times Gumbel noise, rounded down, from the hash of ``seed:key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(share)))


def cutoff(rows: DataFrame, value: str, wanted: int) -> tuple[int, int]:
    """The greatest number that at least ``wanted`` rows reach, and how many rows exceed it.

    ``value`` is a bigint column of at least ``wanted`` rows. Every job bisects the range eight times.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    bits, above = 64 if low < 0 <= high else (low ^ high).bit_length(), 0
    at = low >> bits
    while bits:
        step = min(8, bits)
        inside = rows.where(F.shiftright(value, bits) == at) if bits < 64 else rows
        bits -= step
        counts = inside.groupBy(F.shiftright(value, bits).alias("part")).count().collect()
        for part, n in sorted(counts, reverse=True):
            if above + n >= wanted:
                at = part
                break
            above += n
    return at, above


def draw(scored: DataFrame, wanted: int) -> DataFrame:
    """Add ``rank``: 1 for the highest ``score``, 2 for the next, to the ``wanted`` highest ones.

    ``scored`` is a stored table; only its rows with ``eligible`` take part, and there are at
    least ``wanted``. Ties go to the smaller ``key``.
    """
    if wanted == 0:
        return scored.withColumn("rank", F.lit(None).cast("bigint"))
    eligible = scored.where("eligible")
    score, above = cutoff(eligible, "score", wanted)
    # Bitwise "not" turns the order of all whole numbers round.
    tied = eligible.where(F.col("score") == score).select(F.bitwise_not(F.coalesce("key", F.lit(0))).alias("turned"))
    turned, _ = cutoff(tied, "turned", wanted - above)
    chosen = (F.col("score") > score) | ((F.col("score") == score) & (F.coalesce("key", F.lit(0)) <= ~turned))
    chosen = F.col("eligible") & chosen
    order = [F.desc("score"), F.asc("key")]
    # The low 33 bits of these ids count the rows of a task, the rest numbers the task.
    placed = scored.where(chosen).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = stage(scored.sparkSession, placed, work_dir(scored.sparkSession, "drawn"))
    part = F.shiftright("at", 33)
    sizes = placed.groupBy(part.alias("part")).count()
    upto = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bases = sizes.select("part", (upto - F.col("count")).alias("base"))
    rank = F.col("base") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    ranked = placed.withColumn("part", part).join(F.broadcast(bases), "part").withColumn("rank", F.when(rank <= wanted, rank))
    return ranked.drop("at", "part", "base").unionByName(scored.where(~chosen), allowMissingColumns=True)


def resample(
    documents: DataFrame,
    target: DataFrame,
    *,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, towards the texts of ``target``.

    One row a document: ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``,
    which is null for documents that are not drawn. Other columns are ignored.
    """
    spark: SparkSession = documents.sparkSession
    gains = bucket_gains(bucket_counts(documents, text), bucket_counts(target, text))
    weighed = weigh(documents, gains, key=key, text=text)
    scored = weighed.withColumn("score", F.col("weight") + _noise("key", seed)).withColumn("eligible", F.col("n_words") >= least_words)
    scored = stage(spark, scored, work_dir(spark, "resampling"))
    return draw(scored, percent * scored.where("eligible").count() // 100).drop("eligible")
