"""Text cut into units that tokenizers treat on their own, and a memory of what is known of each.

A unit is a word with the white space before it, or the marks after a word. Byte-pair tokenizers
never join tokens across these cuts, so a text's tokens are those of its units in turn, and each
distinct unit has to be worked on only once in a process. Units are known by a 64-bit hash;
lookups are vectorised, so no Python code runs per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sluice.llm.words import U64, Words, scan_groups, span_hashes

# Distinct units remembered before the memory starts afresh (about 70 MB with their tokens).
MOST_UNITS = 1_000_000


def _table(values: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(values)] = True
    return out


_GAP = _table(b" \t\n\x0b\x0c")
_SPACE = _table(b" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f")
_WORD = _table(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARK = _table(b".,;:!?%*#$&")
# Last and second-last bytes of the white space characters beyond ASCII.
_WIDE_LAST = _table(bytes([*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]))
_WIDE_BEFORE = _table(b"\xc2\x80\x81\x9a")


def find_units(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cut each row of UTF-8 text; the units of a row cover all of its bytes.

    Cuts lie before white space that follows something else, and between an ASCII letter or
    digit and a punctuation mark.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    before = data[:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (_GAP[data[1:]] & ~_SPACE[before]) | (_MARK[data[1:]] & _WORD[before])
    wide = np.flatnonzero(cut[2:-1] & _WIDE_LAST[data[1:-1]]) + 2
    cut[wide[_WIDE_BEFORE[data[wide - 2]]]] = False
    cut[offsets] = True
    start = np.flatnonzero(cut[:-1])
    return Words(np.searchsorted(offsets, start, "right") - 1, start, np.append(start[1:], len(data)))


class Numbering:
    """Numbers 64-bit keys in order of arrival: an open hash table worked on whole arrays."""

    def __init__(self, most: int):
        bits = max(4, (2 * most).bit_length())
        self._shift = U64(64 - bits)
        self._keys = np.zeros((1 << bits) + 1, U64)
        self._numbers = np.zeros((1 << bits) + 1, np.int32)
        self.count = 0

    def _next(self, at: np.ndarray) -> np.ndarray:
        return (at + 1) % (len(self._keys) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        out = np.full(len(keys), -1, np.int32)
        left, at = np.arange(len(keys)), (keys >> self._shift).astype(np.int64)
        while len(left):
            held = self._keys[at]
            same = held == keys[left]
            out[left[same]] = self._numbers[at[same]]
            on = ~same & (held != 0)
            left, at = left[on], self._next(at[on])
        return out

    def add(self, keys: np.ndarray) -> None:
        """Number distinct new keys, none of them zero."""
        left, at = np.arange(len(keys)), (keys >> self._shift).astype(np.int64)
        while len(left):
            free = self._keys[at] == 0
            self._keys[at[free]] = keys[left[free]]
            # Of several keys for one place, the last one written holds it.
            placed = self._keys[at] == keys[left]
            self._numbers[at[placed]] = self.count + left[placed]
            left, at = left[~placed], self._next(at[~placed])
        self.count += len(keys)


class Ragged:
    """Lists of numbers under consecutive positions, gathered for many positions at once."""

    def __init__(self, kind):
        self._values, self._used = np.zeros(1 << 12, kind), 0
        self._ends, self._count = np.zeros(1 << 10, np.int64), 1

    @staticmethod
    def _grown(array: np.ndarray, used: int, more: int) -> np.ndarray:
        if used + more <= len(array):
            return array
        larger = np.zeros(2 * (used + more), array.dtype)
        larger[:used] = array[:used]
        return larger

    def extend(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self._values = self._grown(self._values, self._used, len(values))
        self._values[self._used : self._used + len(values)] = values
        self._ends = self._grown(self._ends, self._count, len(sizes))
        self._ends[self._count : self._count + len(sizes)] = self._used + np.cumsum(sizes)
        self._used += len(values)
        self._count += len(sizes)

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of these lists in turn, and the size of each list."""
        begin = self._ends[at]
        sizes = self._ends[at + 1] - begin
        upto = np.cumsum(sizes)
        return self._values[np.repeat(begin - upto + sizes, sizes) + np.arange(sizes.sum())], sizes


class UnitMemory:
    """Finds the units of texts and learns new ones with ``learn(list of units)``.

    ``learn`` is called once for each new unit, in the order of their numbers; ``forget`` is
    called when the memory is full, and numbers start from 0 again.
    """

    def __init__(self, learn, forget, most: int = MOST_UNITS):
        self._learn, self._forget, self._most = learn, forget, most
        self._known = Numbering(most)

    def groups(self, texts: pa.Array):
        """Groups of rows: first row, last row + 1, and row and number of each unit in order."""
        for first, last, data, offsets in scan_groups(texts):
            units = find_units(data, offsets)
            keys = span_hashes(data, units.start, units.end) | U64(1)
            numbers = self._known.find(keys)
            if (numbers < 0).any():
                new, at = np.unique(keys[numbers < 0], return_index=True)
                if self._known.count + len(new) > self._most:
                    self._forget()
                    self._known = Numbering(max(self._most, len(units.row)))
                    new, at = np.unique(keys, return_index=True)
                else:
                    at = np.flatnonzero(numbers < 0)[at]
                raw = data.tobytes()
                self._learn([raw[a:b].decode() for a, b in zip(units.start[at].tolist(), units.end[at].tolist(), strict=True)])
                self._known.add(new)
                numbers = self._known.find(keys)
            yield first, last, units.row, numbers
