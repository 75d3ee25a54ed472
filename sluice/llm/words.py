"""Vectorised word scanning of Arrow string batches.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``). Words and lines
are compared by 64-bit hashes of their bytes, computed for a whole batch at once from prefix
sums, so no Python code runs per word. Equal spans always have equal hashes; two different
spans collide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
# Bytes of text scanned at a time: bounds the memory of the temporary arrays.
SCAN_BYTES = 1 << 18

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.int64).astype(U64) | U64(1)
_powers: list[np.ndarray] = [np.ones(1, U64), np.ones(1, U64)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SCAN_BYTES + (SCAN_BYTES >> 2))
        for k, base in enumerate((_ODD, _ODD_INVERSE)):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; starts ascend and spans do not overlap."""
    out = np.empty(len(start), U64)
    done = 0
    while done < len(start):
        base = int(start[done])
        upto = max(done + 1, int(np.searchsorted(end, base + SCAN_BYTES, "right")))
        s, e = start[done:upto] - base, end[done:upto] - base
        size = int(e[-1])
        power, inverse = _power_tables(size + 1)
        sums = np.zeros(size + 1, U64)
        np.cumsum(_BYTE_CODES[data[base : base + size]] * power[:size], out=sums[1:])
        out[done:upto] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(U64))
        done = upto
    return out


def scan_groups(texts: pa.Array, size: int = SCAN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into groups of rows of about ``size`` bytes (a longer text alone).

    Yields ``(first row, last row + 1, bytes, row offsets into the bytes)``; a null is an
    empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        last = min(len(texts), max(row + 1, last))
        yield row, last, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


class Words(NamedTuple):
    """The words of a group of rows, in order."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, is_break: np.ndarray = IS_SPACE) -> Words:
    """Words of each row; ``is_break`` tells for each byte value whether it separates words."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    inside = ~is_break[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | first[1:])) + 1
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end)


def windows(hashes: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``width`` words within one row."""
    if len(hashes) < width:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    n = len(hashes) - width + 1
    total = hashes[:n].copy()
    for k in range(1, width):
        total = mix(total) + hashes[k : k + n]
    at = np.flatnonzero(row[:n] == row[width - 1 :])
    return mix(total[at]), at


def per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each row a mask marks."""
    sums = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it is a later occurrence."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    many, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    many[order[1:]] = same
    many[order[:-1]] |= same
    return many, later
