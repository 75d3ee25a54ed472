"""Alignment of the tokens that two tokenizers cut from the same text.

Tokens are intervals of bytes. All tokens of both sides are sorted by their start; the running
maximum of their ends tells where groups begin: at each start that reaches it. Within a group the
overlapping tokens are paired, and pairs that end together are links. How often each pair of ids
is linked in the whole corpus tells which tokens correspond.

Side A is a byte-level tokenizer, side B a sentence-piece model, which puts a space before the
text; A gets the same space. Both cut at the same places between words, so a distinct word is
aligned once in a process and its groups are put together for each text.

Defined results: a text that is null or empty, or that either side cannot give back byte for
byte (such as one holding U+2581, which B takes for a space), has no tokens and no groups.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tokens import load_tokenizer
from sluice.llm.units import Ragged, UnitMemory
from sluice.session import work_dir
from sluice.sources.tables import stage

# Pairs of ids whose counts every task gets, the most frequent ones (17 bytes each). Counts of
# rarer pairs are joined.
SHARED_PAIRS = 2_000_000
_B_BITS = 32
# Distinct units that a process remembers: each also holds its groups as text.
REMEMBERED = 400_000


class Overlaps(NamedTuple):
    """Tokens in order of their start, and their overlapping pairs."""

    order: np.ndarray
    begins: np.ndarray
    a: np.ndarray
    b: np.ndarray


def coalesce_intervals(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> Overlaps:
    """Group the overlapping intervals of two sides, each without gaps or overlaps of its own.

    ``order`` numbers A's intervals, then B's; ``begins`` marks where a group begins in it.
    ``a`` and ``b`` are the overlapping pairs.
    """
    start, end = np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end])
    side = np.arange(len(start)) >= len(a_start)
    order = np.lexsort([side, start])
    reach = np.maximum.accumulate(end[order])
    begins = np.ones(len(order), bool)
    begins[1:] = start[order][1:] >= reach[:-1]
    # Where intervals start, the latest ones of both sides overlap.
    last = np.ones(len(order), bool)
    last[:-1] = start[order][1:] != start[order][:-1]
    a = np.maximum.accumulate(np.where(side[order], 0, order))[last]
    b = np.maximum.accumulate(np.where(side[order], order, 0))[last] - len(a_start)
    return Overlaps(order, begins, a, b)


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable characters
    of Latin-1 for themselves, then those from U+0100 for the other bytes in turn."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(piece: str, is_byte: bool) -> bytes:
    return bytes([int(piece[3:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()


def row_sums(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Exact sums of the values of each row; ``row`` ascends."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    bounds = np.searchsorted(row, np.arange(rows + 1))
    return sums[bounds[1:]] - sums[bounds[:-1]]


class Aligner:
    """Aligns texts, remembering the groups and links of each unit of text."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece

        self._a, self._b = load_tokenizer(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
        self._a.encode_special_tokens = True
        alphabet = _byte_alphabet()
        vocabulary = {i: t for t, i in self._a.get_vocab(with_added_tokens=False).items()}
        self._a_bytes = {i: bytes(map(alphabet.__getitem__, t)) for i, t in vocabulary.items()}
        size = range(self._b.get_piece_size())
        self._b_bytes = [_piece_bytes(self._b.id_to_piece(i), self._b.is_byte(i)) for i in size]
        self._memory = UnitMemory(self._learn, self._forget, REMEMBERED)
        self._forget()

    def _forget(self) -> None:
        self._links, self._counts, self._texts = Ragged(np.int64), Ragged(np.int32), []

    def _learn(self, units: list[str]) -> None:
        a = [e.ids for e in self._a.encode_batch_fast(units, add_special_tokens=False)]
        # The line break keeps the space that this side puts first apart from the unit.
        b = [ids[2:] for ids in self._b.encode(["\n" + u for u in units], num_threads=1)]
        whole = [
            u.encode() == b"".join(map(self._a_bytes.__getitem__, x)) == b"".join(map(self._b_bytes.__getitem__, y))
            for u, x, y in zip(units, a, b, strict=True)
        ]
        a_ids, a_unit, a_end = self._side(a, whole, self._a_bytes)
        b_ids, b_unit, b_end = self._side(b, whole, self._b_bytes)
        starts = lambda ends: np.concatenate([[0], ends])[:-1]
        found = coalesce_intervals(starts(a_end), a_end, starts(b_end), b_end)

        n = len(units)
        linked = a_end[found.a] == b_end[found.b] if len(a_ids) else np.zeros(0, bool)
        at_a, at_b = found.a[linked], found.b[linked]
        n_links = np.bincount(a_unit[at_a], minlength=n)
        self._links.extend((a_ids[at_a] << _B_BITS) | b_ids[at_b], n_links)

        ids, unit = np.concatenate([a_ids, b_ids]), np.concatenate([a_unit, b_unit])
        group = np.empty(len(ids), np.int64)
        group[found.order] = np.cumsum(found.begins)
        n_groups = np.bincount(unit[found.order[found.begins]], minlength=n)
        sizes = [np.bincount(u, minlength=n) for u in (a_unit, b_unit)]
        counts = np.stack([*sizes, n_groups, ~np.array(whole, bool)], axis=1)
        self._counts.extend(counts.ravel(), np.full(n, 4))

        # Ids group by group, A's before B's, each after the sign that parts it from the last.
        order = np.argsort(group, kind="stable")
        g, u, side = group[order], unit[order], order >= len(a_ids)
        sign = np.zeros(len(order), np.int64)
        sign[1:] = np.select([u[1:] != u[:-1], g[1:] != g[:-1], side[1:] != side[:-1]], [3, 2, 1], 0)
        signs = np.array([",", "|", ";", "\n"], object)[sign[1:]].tolist()
        text = "".join(itertools.chain.from_iterable(zip(["", *signs], map(str, ids[order].tolist()))))
        texts = iter(text.split("\n"))
        self._texts.extend(next(texts) if ok else "" for ok in whole)

    @staticmethod
    def _side(found: list[list[int]], whole: list[bool], entries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id, unit and end of each token, the units that can be given back laid end to end."""
        sizes = np.array([len(x) if ok else 0 for x, ok in zip(found, whole, strict=True)], np.int64)
        ids = list(itertools.chain.from_iterable(itertools.compress(found, whole)))
        ends = np.cumsum(np.array([len(entries[i]) for i in ids], np.int64))
        return np.array(ids, np.int64), np.repeat(np.arange(len(found)), sizes), ends

    def align(self, texts: pa.Array) -> Iterator[tuple]:
        """Groups of rows: first row, last row + 1, counts of each row (A, B, groups), its groups
        as text, and the row and pair of ids of every link."""
        spaced = pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type))
        texts = pc.if_else(pc.fill_null(pc.greater(pc.binary_length(texts), 0), False), spaced, pa.scalar("", texts.type))
        for first, last, row, numbers in self._memory.groups(texts):
            n = last - first
            counts = self._counts.take(numbers)[0].reshape(-1, 4)
            usable = row_sums(counts[:, 3], row, n) == 0
            held = usable[row]
            row, numbers, counts = row[held], numbers[held], counts[held]
            sums = [row_sums(counts[:, k], row, n) for k in range(3)]
            bounds = np.searchsorted(row, np.arange(n + 1)).tolist()
            parts = list(map(self._texts.__getitem__, numbers.tolist()))
            groups = [";".join(parts[a:b]) for a, b in itertools.pairwise(bounds)]
            pairs, sizes = self._links.take(numbers)
            yield first, last, sums, groups, np.repeat(row, sizes), pairs


@functools.lru_cache(maxsize=1)
def _shared_aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate([np.zeros(0, np.int64), *keys]), np.concatenate([np.zeros(0, np.int64), *counts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def link_counts(documents: DataFrame, definition: str, model: bytes, *, text: str = "text") -> DataFrame:
    """``(pair, n, best)`` for each pair of linked ids: A's id times 2**32 plus B's, how many links
    in all texts hold it, and whether no other pair of the same B id has more."""
    shared = documents.sparkSession.sparkContext.broadcast((definition, model))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _shared_aligner(*shared.value)
        keys, counts = [], []
        for batch in batches:
            for *_, pairs in aligner.align(batch.column(0)):
                held, n = np.unique(pairs, return_counts=True)
                keys.append(held)
                counts.append(n)
                if len(keys) == 64:
                    keys, counts = ([x] for x in _summed(keys, counts))
        held, n = _summed(keys, counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(n, pa.int64())], names=["pair", "n"])

    pairs = documents.select(text).mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = stage(documents.sparkSession, pairs, work_dir(documents.sparkSession, "token-links"))
    b = F.col("pair").bitwiseAND((1 << _B_BITS) - 1)
    # One row for each entry of B's vocabulary.
    top = pairs.groupBy(b.alias("b")).agg(F.max("n").alias("top"))
    return pairs.withColumn("b", b).join(F.broadcast(top), "b").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))


ALIGNED = (
    "key bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string, rare array<bigint>"
)


def align_tokens(
    documents: DataFrame, definition: str, model: bytes, *, key: str = "doc_id", text: str = "text", shared_pairs: int = SHARED_PAIRS
) -> DataFrame:
    """Align every whole text; one row a document.

    ``groups`` holds the ids of each group as text, ``a1,a2|b1;a3|b2,b3``. ``n_best`` counts the
    links whose pair is the most frequent one of its B id, and ``count_sum`` adds up how often
    the pair of each link occurs in all texts. Repeated rows count each time. Other columns of
    ``documents`` are ignored.
    """
    spark = documents.sparkSession
    counts = stage(spark, link_counts(documents, definition, model, text=text), work_dir(spark, "token-link-counts"))
    frequent = counts.orderBy(F.desc("n"), "pair").limit(shared_pairs).toArrow()
    known = np.argsort(frequent["pair"].to_numpy())
    table = tuple(frequent[name].to_numpy()[known] for name in ("pair", "n", "best"))
    shared = spark.sparkContext.broadcast((definition, model, table))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, model, (pairs, n, best) = shared.value
        aligner = _shared_aligner(definition, model)
        for batch in batches:
            for first, last, sums, groups, row, links in aligner.align(batch.column(1)):
                rows = last - first
                at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
                rare = pairs[at] != links if len(links) else np.zeros(0, bool)
                common = at[~rare]
                rest = np.concatenate([[0], np.cumsum(np.bincount(row[rare], minlength=rows))])
                columns = [
                    *sums, np.bincount(row, minlength=rows), row_sums(best[common], row[~rare], rows), row_sums(n[common], row[~rare], rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), *(pa.array(c, pa.int64()) for c in columns), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(links[rare]))],
                    names=["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"])

    found = documents.select(F.col(key).cast("bigint"), text).mapInArrow(aligned, ALIGNED)
    if frequent.num_rows < shared_pairs:
        return found.drop("rare")
    found = stage(spark, found.withColumn("row", F.monotonically_increasing_id()), work_dir(spark, "aligned"))
    rest = found.select("row", F.explode("rare").alias("pair")).join(counts, "pair").groupBy("row").agg(
        F.count_if("best").alias("more_best"), F.sum("n").alias("more_count"))
    added = {c: F.col(c) + F.coalesce(F.col(more), F.lit(0)) for c, more in (("n_best", "more_best"), ("count_sum", "more_count"))}
    return found.join(rest, "row", "left").withColumns(added).drop("row", "rare", "more_best", "more_count")
