"""Counts over a text's words, lines and characters, as one struct column.

The counts describe repetition, symbols, case and length; quality models read them instead of
the text. All are whole numbers over the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.llm.words import IS_SPACE, U64, find_words, mix, per_row, repeated, scan_groups, span_hashes, windows

# Name of each count and what it counts.
COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "lines that hold a word and equal an earlier line",
    "n_repeat_words": "words in a 3-word window found twice or more in the text",
    "n_adjacent": "words equal to the word before",
    "n_upper": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_marks": "characters of !?.,;:",
}


def _marks(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOLS, _PUNCTUATION, _DIGITS = _marks("#*$%&|<>"), _marks("!?.,;:"), _marks("0123456789")
_UPPER = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def _line_counts(data: np.ndarray, offsets: np.ndarray, words_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, lines that hold a word and those of them equal to an earlier line."""
    rows = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    start = start[start < len(data)]
    end = np.concatenate([start[1:], [len(data)]])
    end = end - ((end > start) & (data[end - 1] == 10))
    held = np.searchsorted(words_at, end) > np.searchsorted(words_at, start)
    start, end = start[held], end[held]
    row = np.searchsorted(offsets, start, "right") - 1
    _, later = repeated(span_hashes(data, start, end) ^ mix(row.astype(U64)))
    return np.bincount(row, minlength=rows), np.bincount(row[later], minlength=rows)


def count_texts(texts: pa.Array) -> pa.StructArray:
    """The counts of :data:`COUNTS` for each text; all are 0 for a null or an empty text."""
    out = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
    for first, last, data, offsets in scan_groups(texts):
        rows = last - first
        words = find_words(data, offsets)
        if not len(words.row):
            continue
        hashes = span_hashes(data, words.start, words.end)
        own = mix(words.row.astype(U64) + U64(1))
        window, at = windows(hashes, words.row, 3)
        many, _ = repeated(window ^ own[at])
        covered = np.zeros(len(hashes), bool)
        for k in range(3):
            covered[at[many] + k] = True
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
        n_words = np.bincount(words.row, minlength=rows)
        lines, dup_lines = _line_counts(data, offsets, words.start)
        found = {
            "n_words": n_words,
            "word_chars": per_row(_STARTS_CHAR[data] & ~IS_SPACE[data], offsets),
            "n_symbols": per_row(_SYMBOLS[data], offsets),
            "n_lines": lines,
            "n_dup_lines": dup_lines,
            "n_repeat_words": np.bincount(words.row[covered], minlength=rows),
            "n_adjacent": np.bincount(words.row[same], minlength=rows),
            "n_upper": per_row(_UPPER[data], offsets),
            "n_digits": per_row(_DIGITS[data], offsets),
            "n_marks": per_row(_PUNCTUATION[data], offsets),
        }
        for name, values in found.items():
            out[name][first:last] = values
    return pa.StructArray.from_arrays([pa.array(out[n]) for n in COUNTS], names=list(COUNTS))


def text_counts(text: str | Column) -> Column:
    """A struct column with the counts of :data:`COUNTS` (an Arrow UDF over whole batches)."""

    def counts(texts: pa.Array) -> pa.Array:
        return count_texts(texts)

    return F.arrow_udf(counts, ", ".join(f"{n} bigint" for n in COUNTS))(text)


def ratios(counts: str) -> dict[str, Column]:
    """Length-free measures from a struct column of counts; 0 where the text has no word."""
    c = lambda name: F.col(f"{counts}.{name}").cast("double")
    share = lambda part, whole: F.coalesce(c(part) / F.nullif(c(whole), F.lit(0.0)), F.lit(0.0))
    return {
        "words": c("n_words"),
        "chars_per_word": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "repeated_neighbours": share("n_adjacent", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "words_per_line": share("n_words", "n_lines"),
        "capitals": share("n_upper", "word_chars"),
        "digits": share("n_digits", "word_chars"),
        "marks_per_word": share("n_marks", "n_words"),
    }
