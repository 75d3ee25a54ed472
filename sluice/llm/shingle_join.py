"""Exact self-join of texts by the Jaccard similarity of their word shingles.

Texts become sets of shingle hashes. Two sets of size a and b with similarity t or more differ
in at most ``(1 - t) / (1 + t) * (a + b)`` elements, so if the elements are dealt into more
parts than that by their hash, at least one part is equal in both. An index list holds the sets
that agree on one part; every link lies inside some list, whatever the frequency of its words.
There are some more parts than that, so linked sets share several lists. Sets that share only a few,
as unlike texts with a common phrase do, are not compared.

Comparing all members of a list would be quadratic in a group of near copies. Instead, the
least member leads the list and is compared with each other member once. What that gives - the
elements a member lacks and those it adds - is the member's position relative to the leader,
and the overlap of two members follows from their differences alone:

    |a & b| = |leader| - |lacks a| - |lacks b| + |lacks a & lacks b| + |adds a & adds b|

So answers for a member are derived from its leader's. Members are ordered by position (their
distance from the leader) in blocks. A pair of blocks is skipped when their positions are so far
apart that no pair can link (the triangle inequality for the Jaccard distance), and a pair of
sets when their sizes are. Large groups are spread over tasks by pairs of blocks.

Equal sets are one set to the join. Only links between different sets are made, and of those
within a pair of blocks a spanning forest: enough to connect whatever is linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.words import LOWER_ASCII, U64, find_words, mix, scan_groups, span_hashes, windows
from sluice.operators.components import connected_components
from sluice.session import REMOVE_SHUFFLES, settings, work_dir
from sluice.sources.tables import stage

# Members of a block: a task compares two blocks at a time.
BLOCK = 1024
# Up to so many members of a leader are compared in one task, whatever their positions.
FEW = 256
# One more part is left out as too small, and one more as a chance meeting, for so many parts that can differ.
SMALL = 8
CHANCE = 8
# A list of ids is sent to every task only up to this size (16 MB); beyond it, rows are shuffled.
BROADCAST_IDS = 1_000_000
# A row may hold two texts and the difference of their sets, so few rows are sent to Python at a time.
# What a step shuffles may exceed the texts, and is kept only until the step's result is stored.
LEAN = REMOVE_SHUFFLES | {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


@dataclass(frozen=True)
class Similarity:
    """Words in a shingle, and the least share (in hundredths) of common shingles that links."""

    width: int = 5
    percent: int = 80

    def links(self, common, a, b):
        return 100 * common >= self.percent * (a + b - common)

    def size_class(self, n: np.ndarray) -> np.ndarray:
        """A number for each set size; sets that link are in the same or in adjacent classes."""
        return np.searchsorted(self._bounds(int(n.max(initial=1))), n, "right") - 1

    def _bounds(self, largest: int) -> np.ndarray:
        bounds = [1]
        while bounds[-1] <= largest:
            bounds.append(bounds[-1] * 100 // self.percent + 1)
        return np.array(bounds)

    def parts(self, size_class: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For pairs of sets of which the smaller is in this class: parts, and how many to leave out
        as too small and as chance meetings.

        Linked sets agree on more than twice as many parts as each of them leaves out.
        """
        bounds = self._bounds(1)
        while len(bounds) < size_class.max(initial=0) + 2:
            bounds = self._bounds(int(bounds[-1]))
        top = bounds[size_class + 1] - 1
        differ = (100 - self.percent) * (top + top * 100 // self.percent) // (100 + self.percent)
        small, chance = 1 + differ // SMALL, differ // CHANCE
        return differ + 2 * (small + chance) + 1, small, chance


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Groups of rows: first and last row, and row and hash of each distinct shingle, in order.

    Words are lower-cased (A to Z). A text with fewer words than ``width`` is one shingle.
    """
    for first, last, data, offsets in scan_groups(texts):
        data = LOWER_ASCII[data]
        words = find_words(data, offsets)
        if not len(words.row):
            yield first, last, np.zeros(0, np.int64), np.zeros(0, U64)
            continue
        hashes = span_hashes(data, words.start, words.end)
        shingles, at = windows(hashes, words.row, width)
        row = words.row[at]
        n_words = np.bincount(words.row, minlength=last - first)
        for size in range(1, width):
            short, start = windows(hashes, words.row, size)
            whole = n_words[words.row[start]] == size
            shingles = np.concatenate([shingles, short[whole] + U64(size)])
            row = np.concatenate([row, words.row[start[whole]]])
        order = np.lexsort([shingles, row])
        row, shingles = row[order], shingles[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
        yield first, last, row[new], shingles[new]


def _part_keys(row: np.ndarray, shingles: np.ndarray, n: np.ndarray, similarity: Similarity) -> tuple[np.ndarray, ...]:
    """Row, key and allowed chance meetings of each part of each set, for its own size class and the one below.

    The parts with the fewest elements are left out: those in which unlike sets would meet, as
    they are empty or hold one common phrase. Linked sets agree on enough parts to meet all the same.
    """
    rows, keys, spare = [], [], []
    own = similarity.size_class(np.maximum(n, 1))
    spread = mix(shingles) >> U64(32)
    for below in (0, 1):
        level = own - below
        usable = (level >= 0) & (n > 0)
        parts, small, chance = (np.where(usable, x, 0) for x in similarity.parts(np.maximum(level, 0)))
        base = np.cumsum(parts) - parts
        held = usable[row]
        slot = base[row[held]] + ((spread[held] * parts[row[held]].astype(U64)) >> U64(32)).astype(np.int64)
        total = int(parts.sum())
        size = np.bincount(slot, minlength=total)
        order = np.argsort(slot, kind="stable")
        sums = np.concatenate([[U64(0)], np.cumsum(mix(shingles[held] + U64(1))[order])])
        ends = np.cumsum(size)
        digest = sums[ends] - sums[ends - size]
        owner = np.repeat(np.arange(len(n)), parts)
        number = np.arange(total) - base[owner]
        # Sorting keeps each set's parts together, so its smallest ones take its first places.
        kept = np.ones(total, bool)
        kept[np.lexsort([number, size, owner])[number < small[owner]]] = False
        key = mix(mix(digest) + (number.astype(U64) << U64(16)) + level[owner].astype(U64))
        rows.append(owner[kept])
        keys.append(key[kept])
        spare.append(chance[owner[kept]])
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(spare)


def _set_sketch(text: str, width: int) -> Column:
    """For each text: set size and a 128-bit digest of the set."""

    def sketch(texts: pa.Array) -> pa.Array:
        n_all = np.zeros(len(texts), np.int64)
        digests = np.zeros((2, len(texts)), U64)
        for first, last, row, shingles in shingle_sets(texts, width):
            n = np.bincount(row, minlength=last - first)
            ends = np.cumsum(n)
            for k in range(2):
                sums = np.concatenate([[U64(0)], np.cumsum(mix(shingles + U64(k + 2)))])
                digests[k, first:last] = sums[ends] - sums[ends - n]
            n_all[first:last] = n
        low, high = (pa.array(d.view(np.int64)) for d in digests)
        return pa.StructArray.from_arrays([pa.array(n_all), low, high], names=["n", "low", "high"])

    return F.arrow_udf(sketch, "n bigint, low bigint, high bigint")(text)


def _list_keys(text: str, similarity: Similarity) -> Column:
    """The index lists that hold a text's set: key, and how many the set may leave as chance meetings."""

    def keys(texts: pa.Array) -> pa.Array:
        held, spares, sizes = [np.zeros(0, U64)], [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
        for first, last, row, shingles in shingle_sets(texts, similarity.width):
            owner, found, spare = _part_keys(row, shingles, np.bincount(row, minlength=last - first), similarity)
            order = np.argsort(owner, kind="stable")
            held.append(found[order])
            spares.append(spare[order])
            sizes[first:last] = np.bincount(owner, minlength=last - first)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        lists = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(spares).astype(np.int32)), pa.array(np.concatenate(held).view(np.int64))], names=["spare", "part"])
        return pa.ListArray.from_arrays(pa.array(offsets), lists)

    return F.arrow_udf(keys, "array<struct<spare:int,part:bigint>>")(text)


def _sets_of(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted shingle hashes of each text."""
    out = []
    for first, last, row, shingles in shingle_sets(texts, width):
        out.extend(np.split(shingles, np.cumsum(np.bincount(row, minlength=last - first))[:-1]))
    return out


def _differences(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each member's difference from its leader: positions it lacks, hashes it adds."""
    for batch in batches:
        leader, member, meets, led, own = (batch.column(i) for i in range(5))
        # A leader's text comes with each of its members, and is worked on once.
        texts = pa.concat_arrays([led, own]).dictionary_encode()
        sets, at_text = _sets_of(texts.dictionary, width), texts.indices.to_numpy()
        rows = []
        for i, j in zip(at_text[: len(batch)].tolist(), at_text[len(batch) :].tolist(), strict=True):
            a, b = sets[i], sets[j]
            at = np.minimum(np.searchsorted(a, b), len(a) - 1)
            common = a[at] == b
            lacks = np.ones(len(a), bool)
            lacks[at[common]] = False
            rows.append((len(a), len(b), np.flatnonzero(lacks).astype(np.int32), b[~common].view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [leader, member, meets, *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))))],
            names=["leader", "member", "meets", "n_leader", "n", "lacks", "adds"])


def _incidence(values: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    """Which of the sorted ``columns`` each list holds, as a 0/1 matrix."""
    out = np.zeros((len(values), len(columns)), np.float32)
    if len(columns):
        for i, own in enumerate(values):
            at = np.minimum(np.searchsorted(columns, own), len(columns) - 1)
            out[i, at[columns[at] == own]] = 1
    return out


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every list of ``a`` with every list of ``b``."""
    columns = np.intersect1d(np.concatenate(a), np.concatenate(b))
    total = np.zeros((len(a), len(b)), np.float32)
    for k in range(0, len(columns), 8192):
        total += _incidence(a, columns[k : k + 8192]) @ _incidence(b, columns[k : k + 8192]).T
    return np.rint(total).astype(np.int64)


def _forest(i: np.ndarray, j: np.ndarray, size: int) -> list[int]:
    """Which of the links ``i[k]``-``j[k]`` make a spanning forest."""
    root = list(range(size))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for k, (a, b) in enumerate(zip(i.tolist(), j.tolist(), strict=True)):
        a, b = find(a), find(b)
        if a != b:
            root[b] = a
            kept.append(k)
    return kept


def compare_members(group: pd.DataFrame, similarity: Similarity) -> pd.DataFrame:
    """Links among the members of one leader that lie in two given blocks (or in one).

    Two members that both link to the leader are connected already and are not compared.
    """
    group = group.sort_values(["block", "member"], ignore_index=True)
    block = group["block"].to_numpy()
    a = np.flatnonzero(block == block[0])
    b = np.flatnonzero(block == block[-1])
    n, lacks, adds = group["n"].to_numpy(), list(group["lacks"]), list(group["adds"])
    linked = group["linked"].to_numpy()
    # Each side's members without a link to the leader meet all of the other side.
    meetings = [(a[~linked[a]], b), (a[linked[a]], b[~linked[b]])]
    some = lambda values, at: [np.asarray(values[k]) for k in at]
    fewer = np.array([len(x) for x in lacks])
    found_i, found_j = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part, b in ((own[k : k + 256], other) for own, other in meetings if len(other) for k in range(0, len(own), 256)):
        common = (
            group["n_leader"].iloc[0] - fewer[part, None] - fewer[None, b]
            + _common(some(lacks, part), some(lacks, b)) + _common(some(adds, part), some(adds, b))
        )
        i, j = np.nonzero(similarity.links(common, n[part, None], n[None, b]) & (part[:, None] != b[None, :]))
        found_i.append(part[i])
        found_j.append(b[j])
    i, j = np.concatenate(found_i), np.concatenate(found_j)
    kept = _forest(i, j, len(group))
    member = group["member"].to_numpy()
    return pd.DataFrame({"a": member[i[kept]], "b": member[j[kept]]})


def _member_links(differences: DataFrame, similarity: Similarity) -> DataFrame:
    """Links between members of the same leader, one task a pair of blocks."""
    # A leader with one member, or with links to all, has nothing left to compare.
    several = differences.where("meets").groupBy("leader").agg(F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("apart"))
    several = several.where("members > 1 AND apart > 0").select("leader", "members")
    distance = 1 - (F.col("n_leader") - F.size("lacks")) / (F.col("n") + F.size("lacks"))
    # Positions in steps of the farthest that linked sets can lie apart: links stay within
    # neighbouring steps, so all other pairs of blocks are skipped.
    step = F.floor(distance / (1 - similarity.percent / 100 + 1e-9)).cast("int")
    step = F.when(F.col("members") <= FEW, 0).otherwise(step)
    placed = differences.where("meets").join(several, "leader").withColumn("step", step)
    sizes = placed.groupBy("leader", "step").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # Blocks of one leader's neighbouring steps, numbered step by step.
    around = sizes.groupBy("leader").agg(
        F.sum("blocks").alias("total"), F.map_from_entries(F.collect_list(F.struct("step", "blocks"))).alias("by_step"))
    mine = F.col("by_step")[F.col("step")]
    above = F.coalesce(F.col("by_step")[F.col("step") + 1], F.lit(0))
    below = F.coalesce(F.col("by_step")[F.col("step") - 1], F.lit(0))
    number = F.pmod(F.xxhash64("member"), mine).cast("int")
    pair = lambda s1, k1, s2, k2: F.struct(s1.alias("s1"), k1.cast("int").alias("k1"), s2.alias("s2"), k2.cast("int").alias("k2"))
    upto = lambda count: F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    s = F.col("step")
    pairs = F.concat(
        F.transform(upto(mine), lambda k: pair(s, F.least(k, number), s, F.greatest(k, number))),
        F.transform(upto(above), lambda k: pair(s, number, s + 1, k)),
        F.transform(upto(below), lambda k: pair(s - 1, k, s, number)),
    )
    dealt = (
        placed.join(around, "leader")
        .withColumn("block", (s.cast("bigint") * 1_000_000 + number))
        .select("leader", "member", "n_leader", "n", "lacks", "adds", "linked", "block", F.explode(pairs).alias("pair"))
    )

    def links(group: pd.DataFrame) -> pd.DataFrame:
        return compare_members(group, similarity)

    # As one value, so that rows dealt by leader for the joins above are dealt anew by pair of blocks.
    return dealt.groupBy(F.struct("leader", "pair")).applyInPandas(links, "a bigint, b bigint")


def _texts_of(source: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts with these ids; only a short list of ids is sent to every task."""
    return source.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")


def similarity_classes(documents: DataFrame, similarity: Similarity, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Class of every document: ``key``, ``n_shingles`` and ``component_id``.

    ``key`` is a unique integer. Documents are in one class if a chain of links joins them; the
    class is named by its least key. A null text, or one without words, has an empty set and is
    alone in its class. All other columns of ``documents`` are ignored.
    """
    with settings(documents.sparkSession, LEAN):
        return _classes(documents, similarity, key, text)


def _classes(documents: DataFrame, similarity: Similarity, key: str, text: str) -> DataFrame:
    spark = documents.sparkSession
    folder = work_dir(spark, "shingle-join")
    source = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    sketches = stage(spark, source.select("id", _set_sketch("text", similarity.width).alias("s")).select("id", "s.*"), f"{folder}/sketches")

    # Equal sets: the least document stands for them, so copies cost nothing from here on.
    copies = stage(spark, sketches.where("n > 0").groupBy("n", "low", "high").agg(F.min("id").alias("first")), f"{folder}/copies")
    parts = _texts_of(source, copies.select(F.col("first").alias("id"))).select("id", F.inline(_list_keys("text", similarity)))
    # The least member of each index list leads it. A member that is alone with its leader in all their
    # lists meets no other member there, so the two are compared and that is all.
    lists = Window.partitionBy("part")
    led = parts.select(
        "spare", F.col("id").alias("member"), F.min("id").over(lists).alias("leader"), (F.count("*").over(lists) > 2).alias("meets"))
    led = led.where("member != leader").groupBy("leader", "member", "spare").agg(F.max("meets").alias("meets"), F.count("*").alias("lists"))
    # Unlike texts with a phrase in common meet in few lists, linked ones in many. So each member leaves
    # the leaders that it shares the fewest lists with, as long as these are no more than it can spare.
    fewest = Window.partitionBy("member", "spare").orderBy("lists", "leader").rowsBetween(Window.unboundedPreceding, 0)
    led = led.withColumn("left", F.sum("lists").over(fewest)).where("left > spare")
    pairs = stage(spark, led.groupBy("leader", "member").agg(F.max("meets").alias("meets")), f"{folder}/pairs")

    def texts(role: str, name: str) -> DataFrame:
        return _texts_of(source, pairs.select(F.col(role).alias("id")).distinct()).select(F.col("id").alias(role), F.col("text").alias(name))

    # Texts take less room on their way than the hashes of their shingles.
    both = pairs.join(texts("member", "own"), "member").join(texts("leader", "led"), "leader").select("leader", "member", "meets", "led", "own")
    found = both.mapInArrow(
        lambda batches: _differences(batches, similarity.width),
        "leader bigint, member bigint, meets boolean, n_leader bigint, n bigint, lacks array<int>, adds array<bigint>")
    common = F.col("n_leader") - F.size("lacks")
    found = found.withColumn("linked", similarity.links(common, F.col("n_leader"), F.col("n")))
    # Only members that meet others are compared by their differences.
    kept = {name: F.when(F.col("meets"), F.col(name)) for name in ("lacks", "adds")}
    differences = stage(spark, found.withColumns(kept), f"{folder}/differences")
    direct = differences.where("linked").select(F.col("leader").alias("a"), F.col("member").alias("b"))
    links = direct.union(_member_links(differences, similarity))
    classes = connected_components(links, "a", "b")

    named = copies.join(classes.select(F.col("node").alias("first"), "component"), "first", "left")
    named = named.select("n", "low", "high", F.coalesce("component", "first").alias("component_id"))
    return (
        sketches.join(named, ["n", "low", "high"], "left")
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    )
