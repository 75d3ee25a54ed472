"""Packing of documents into fixed windows with a controlled mixture of sources.

Every source is a queue of tokens, cut into segments of about ``segment`` tokens. Windows are
filled by deficit round-robin: in each round a queue earns credit in proportion to its target
share and sends as many whole segments as its credit covers; what is left over - its deficit -
is carried into the next round. One round fills one window, and the stream of segments is cut
every ``window`` tokens, so all sequences but the last are full. Queues start with different
credits, so that equal sources take turns instead of all sending in one round.

The credit a queue has earned after ``r`` rounds is a simple product, so its deficit at any
window is known without replaying the rounds before. Each task therefore places the documents
it holds on its own, as if the deficits had been handed from window to window and from partition
to partition, and no token crosses the network.

Sources whose share fills a segment or more of each window are queues of their own. The others form
groups that do so together; a group's tokens are mixed in the same way, and the group is one queue.
So a window holds small sources in turn, and never too many of them at once, however many there are.
The driver and each task hold the name and length of every source, and nothing else that grows.

Defined results: a null text is a document of one id, the end mark. Sources that are null or
empty are one source.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.token_tables import encode_documents, write_encoded
from sluice.session import work_dir

# Queues that one round-robin serves at most.
QUEUES = 512
# Steps of the golden ratio spread the queues' first credits evenly, however many there are.
_GOLDEN = (5**0.5 - 1) / 2
# Rows of the table of queue positions that every task may get (about 50 MB).
BROADCAST_ROWS = 1_000_000
PIECES = (
    "key bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, source string"
)


@dataclass(frozen=True)
class RoundRobin:
    """Deficit round-robin over queues of known length, solved for any segment."""

    tokens: np.ndarray
    share: np.ndarray
    window: int
    segment: int

    def __post_init__(self) -> None:
        count = np.maximum(1, np.rint(self.tokens / self.segment))
        object.__setattr__(self, "segments", count.astype(np.int64))
        object.__setattr__(self, "size", self.tokens / count)
        object.__setattr__(self, "credit", (_GOLDEN * np.arange(len(count)) + 0.5) % 1)

    def bound(self, queue: np.ndarray, segment: np.ndarray) -> np.ndarray:
        """Where a segment begins in its queue."""
        at = np.floor(segment * self.size[queue]).astype(np.int64)
        return np.where(segment >= self.segments[queue], self.tokens[queue], at)

    def segment_of(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The segment that holds a position of a queue."""
        found = np.minimum((position / self.size[queue]).astype(np.int64), self.segments[queue] - 1)
        found -= self.bound(queue, found) > position
        return found + (self.bound(queue, found + 1) <= position)

    def sent(self, queue: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Segments a queue has sent after so many rounds; it starts with credit for part of one."""
        earned = np.floor(rounds * (self.share[queue] * self.window / self.size[queue]) + self.credit[queue])
        return np.minimum(earned, self.segments[queue]).astype(np.int64)

    def place(self, queue: np.ndarray, segment: np.ndarray) -> np.ndarray:
        """Where a segment begins in the stream of all segments."""
        per_round = self.share[queue] * self.window / self.size[queue]
        rounds = np.maximum(1, np.ceil((segment + 1 - self.credit[queue]) / per_round)).astype(np.int64)
        rounds += self.sent(queue, rounds) <= segment
        rounds -= (rounds > 1) & (self.sent(queue, rounds - 1) > segment)
        each, which = np.unique(rounds, return_inverse=True)
        out = self.bound(queue, segment) - self.bound(queue, self.sent(queue, rounds - 1))
        queues = np.arange(len(self.tokens))
        step = max(1, 2_000_000 // len(queues))
        for k in range(0, len(each), step):
            r = each[k : k + step, None]
            before = self.bound(queues[None, :], self.sent(queues[None, :], r - 1))
            now = self.bound(queues[None, :], self.sent(queues[None, :], r)) - before
            earlier = np.cumsum(now, axis=1) - now
            at = np.flatnonzero((which >= k) & (which < k + step))
            out[at] += before.sum(axis=1)[which[at] - k] + earlier[which[at] - k, queue[at]]
        return out

    def spread(self, queue: np.ndarray, position: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut documents at the ends of segments.

        Returns the document's number, the piece's start in it, its length and its place in the
        stream.
        """
        first, last = self.segment_of(queue, position), self.segment_of(queue, position + size - 1)
        n = last - first + 1
        doc = np.repeat(np.arange(len(queue)), n)
        segment = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        q = queue[doc]
        begin = np.maximum(self.bound(q, segment), position[doc])
        end = np.minimum(self.bound(q, segment + 1), (position + size)[doc])
        return doc, begin - position[doc], end - begin, self.place(q, segment) + begin - self.bound(q, segment)


class Mixture:
    """The stream of any number of sources, given in descending order of their target shares."""

    def __init__(self, tokens: np.ndarray, share: np.ndarray, window: int, segment: int, queues: int = QUEUES):
        segments = share * (window / segment)
        self._own = min(int((segments >= 1).sum()), queues // 2)
        rest = segments[self._own :]
        room = min(max(int(rest.sum()), 1 if self._own else 2), queues - self._own)
        if len(rest) <= room:
            self._own, rest = len(tokens), rest[:0]
        # Sources of like shares form a group, and groups have like shares.
        upto = np.cumsum(rest)
        number = ((upto - rest / 2) * (room / upto[-1])).astype(np.int64) if len(rest) else rest
        self._first = self._own + np.unique(number, return_index=True)[1]
        members = [slice(a, b) for a, b in zip(self._first, [*self._first[1:], len(tokens)])]
        self._inner = [Mixture(tokens[m], share[m] / share[m].sum(), window, segment, queues) for m in members]
        sums = lambda values: np.concatenate([values[: self._own], np.array([values[m].sum() for m in members], values.dtype)])
        self._robin = RoundRobin(sums(tokens), sums(share), window, segment)
        self._window = window

    def spread(self, source: np.ndarray, position: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """As :meth:`RoundRobin.spread`, for documents at a position of their source."""
        doc, start = np.arange(len(source)), np.zeros(len(source), np.int64)
        if (source >= self._own).any():
            alone = np.flatnonzero(source < self._own)
            found = [(alone, start[alone], size[alone], position[alone], source[alone])]
            group = np.searchsorted(self._first, source, "right") - 1
            for g in np.unique(group[source >= self._own]).tolist():
                at = np.flatnonzero(group == g)
                own, begin, length, place = self._inner[g].spread(source[at] - self._first[g], position[at], size[at])
                found.append((at[own], begin, length, place, np.full(len(own), self._own + g)))
            doc, start, size, position, source = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort([start, doc])
            doc, start, size, position, source = (x[order] for x in (doc, start, size, position, source))
        part, begin, length, place = self._robin.spread(source, position, size)
        return doc[part], start[part] + begin, length, place

    def pieces(self, source: np.ndarray, position: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut documents at the ends of segments and windows.

        Returns the same as :meth:`spread`; neighbours that stay together in one window are one piece.
        """
        doc, start, length, place = self.spread(source, position, size)
        parts = (place + length - 1) // self._window - place // self._window + 1
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        doc, start, length, place = (np.repeat(x, parts) for x in (doc, start, length, place))
        cut = np.where(number == 0, place, (place // self._window + number) * self._window)
        upto = np.minimum(place + length, (place // self._window + number + 1) * self._window)
        start, length = start + cut - place, upto - cut
        joined = np.zeros(len(doc), bool)
        joined[1:] = (doc[1:] == doc[:-1]) & (cut[1:] == upto[:-1]) & (cut[1:] % self._window != 0)
        head = np.flatnonzero(~joined)
        return doc[head], start[head], np.add.reduceat(length, head) if len(head) else length, cut[head]


def pack_documents(
    documents: DataFrame,
    definition: str,
    *,
    end: int = 0,
    window: int = 1024,
    segment: int = 128,
    shares: dict[str, float] | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Pack all documents; one row for each piece of a document.

    ``shares`` sets the target share of tokens of each source, as long as it lasts; by default
    every source has its share of all tokens, so all last to the end. Sources that ``shares``
    leaves out get what a source of average share would.
    """
    spark = documents.sparkSession
    location = f"{work_dir(spark, 'packing')}/tokens"
    write_encoded(encode_documents(documents, definition, end, key=key, text=text, source=source), location)
    encoded = spark.read.parquet(location)

    totals = encoded.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    by_source = totals.groupBy("source").agg(F.sum("n").alias("tokens"))
    listed = by_source.orderBy(F.desc("tokens"), "source").collect()
    if not listed:
        return spark.createDataFrame([], PIECES)
    names, tokens = [r["source"] for r in listed], np.array([r["tokens"] for r in listed], np.int64)
    target = tokens / tokens.sum()
    if shares:
        usual = sum(shares.values()) / len(shares)
        target = np.array([shares.get(name, usual) for name in names], float)
        if (target <= 0).any():
            raise ValueError("target shares must be positive")
        target = target / target.sum()
    order = np.argsort(-target, kind="stable")
    names, tokens, target = [names[i] for i in order], tokens[order], target[order]
    mixture = Mixture(tokens, target, window, segment)

    queues = spark.createDataFrame(list(zip(names, range(len(names)), strict=True)), "source string, queue int")
    numbered = totals.join(queues, "source")
    upto = F.sum("n").over(Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    bases = numbered.select("source", "part", "queue", (upto - F.col("n")).alias("base"))
    if totals.count() <= BROADCAST_ROWS:
        bases = F.broadcast(bases)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sources, queue, position, size, ids = batch.columns
            doc, start, length, place = mixture.pieces(*(c.to_numpy().astype(np.int64) for c in (queue, position, size)))
            values = np.ascontiguousarray(ids.values.to_numpy(), "<i4")
            begin = ids.offsets.to_numpy()[doc] + start
            crc = [zlib.crc32(values[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            own = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [keys.take(own), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), size.take(own),
                 pa.array(place // window), pa.array(place % window), sources.take(own)],
                names=["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"])

    placed = encoded.join(bases, ["source", "part"]).select(
        "key", "source", "queue", (F.col("base") + F.col("before")).alias("position"), "n_tokens", "ids")
    return placed.mapInArrow(packed, PIECES)
