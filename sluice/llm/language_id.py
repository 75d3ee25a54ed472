"""Language identification with unigram pieces, summed over all segmentations.

The pieces come from a public tokenizer vocabulary and stay fixed. Each language has its own
probability for every piece, estimated by expectation-maximisation from labelled texts. A word
is scored by the forward algorithm: the sum, over all ways to cut it into pieces, of the
product of the pieces' probabilities. No single segmentation is chosen, so a language is not
penalised for cutting a word differently. Single bytes are always pieces, so every word has a
score in every language.

Texts are lower-cased and split into runs of letters; other characters do not count. Words are
scored once per batch, for all languages together, as array operations.

Defined results: a text that is null or has no letter is ``und`` with score 0; so is every text
if nothing was learned. Equal scores go to the first language in code-point order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.training import bounded_samples
from sluice.llm.words import U64, find_words, mix, scan_groups, span_hashes

UNDETERMINED = "und"
WORD_START = 0x20
# Longer words are cut, which bounds the work for each.
LONGEST_WORD = 40
# Bytes of text whose distinct words are scored together: more of them share more words.
WORDS_BYTES = 1 << 20
# Words of a smaller chance are summed in logarithms: their products may be too small for a double.
LEAST_CHANCE = 1e-280
_STEP = U64(0x100000001B3)

# Longer characters that are no part of a word, such as dashes and emoji; they become spaces.
_SYMBOLS = r"[^\x00-\x7F\pL\pM]+"
# Bytes that are no part of a letter: ASCII without a-z.
_BREAKS = np.zeros(256, bool)
_BREAKS[:128] = True
_BREAKS[97:123] = False


class PieceTable:
    """Pieces by a hash of their bytes, for looking up many substrings at once."""

    BITS = 18

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.longest = max(map(len, pieces))
        keys = np.zeros(len(pieces), U64)
        for i, piece in enumerate(pieces):
            h = 0
            for b in piece:
                h = (h * int(_STEP) + b + 1) & 0xFFFFFFFFFFFFFFFF
            keys[i] = h
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left = np.arange(len(pieces))
        while len(left):
            slots = self._slot(keys[left], len(self.levels))
            _, first = np.unique(slots, return_index=True)
            ids = np.full(1 << self.BITS, -1, np.int64)
            held = np.zeros(1 << self.BITS, U64)
            ids[slots[first]] = left[first]
            held[slots[first]] = keys[left[first]]
            self.levels.append((ids, held))
            left = np.delete(left, first)

    def _slot(self, keys: np.ndarray, level: int) -> np.ndarray:
        return (mix(keys + U64(level)) >> U64(64 - self.BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece number of each key; ``len(pieces)`` where there is none."""
        out = np.full(len(keys), len(self.pieces))
        for level, (ids, held) in enumerate(self.levels):
            slots = self._slot(keys, level)
            hit = (held[slots] == keys) & (ids[slots] >= 0)
            out[hit] = ids[slots[hit]]
        return out


def vocabulary_pieces(model_file: str) -> list[bytes]:
    """The lower-case letter pieces of a sentencepiece vocabulary, and all single bytes.

    A leading word mark becomes a space.
    """
    import sentencepiece

    held = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = {bytes([b]) for b in range(256)}
    for i in range(held.get_piece_size()):
        if held.is_control(i) or held.is_unknown(i) or held.is_byte(i):
            continue
        text = held.id_to_piece(i).replace("▁", " ")
        if text == text.lower() and text.lstrip(" ").isalpha() and text.count(" ") <= 1:
            found.add(text.encode())
    return sorted(found)


def letter_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of rows: first and last row, bytes, and row, start and end of each word."""
    for first, last, _, _ in scan_groups(texts, WORDS_BYTES):
        # Only the group's own texts are copied.
        lowered = pc.replace_substring_regex(pc.utf8_lower(texts.slice(first, last - first)), _SYMBOLS, " ")
        _, _, data, offsets = next(scan_groups(lowered, lowered.nbytes))
        words = find_words(data, offsets, _BREAKS)
        size = words.end - words.start
        if len(size) and size.max() > LONGEST_WORD:
            parts = -(-size // LONGEST_WORD)
            number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start = np.repeat(words.start, parts) + number * LONGEST_WORD
            end = np.minimum(start + LONGEST_WORD, np.repeat(words.end, parts))
            yield first, last, data, np.repeat(words.row, parts), start, end
        else:
            yield first, last, data, words.row, words.start, words.end


def _lattice(data: np.ndarray, start: np.ndarray, size: int, table: PieceTable) -> dict[tuple[int, int], np.ndarray]:
    """Pieces of equally long words (a word mark, then ``size`` bytes), by (begin, length)."""
    letters = np.full((size + 1, len(start)), WORD_START, U64)
    for k in range(size):
        letters[k + 1] = data[start + k]
    letters += U64(1)
    found = {}
    for begin in range(size + 1):
        key = np.zeros(len(start), U64)
        for length in range(1, min(table.longest, size + 1 - begin) + 1):
            key = key * _STEP + letters[begin + length - 1]
            ids = table.find(key)
            if length == 1 or (ids < len(table.pieces)).any():
                found[begin, length] = ids
    return found


def _forward(lattice: dict, size: int, n: int, chances: np.ndarray) -> np.ndarray:
    """``alpha[i]``: for each word and language, the summed chance of its first ``i`` bytes."""
    alpha = np.zeros((size + 2, n, chances.shape[1]))
    alpha[0] = 1.0
    for (begin, length), ids in sorted(lattice.items()):
        alpha[begin + length] += alpha[begin] * chances[ids]
    return alpha


def _logs(chances: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(chances)


def _log_forward(lattice: dict, size: int, n: int, logs: np.ndarray) -> np.ndarray:
    """The logarithm of ``_forward``, for chances of any size."""
    alpha = np.full((size + 2, n, logs.shape[1]), -np.inf)
    alpha[0] = 0.0
    for (begin, length), ids in sorted(lattice.items()):
        alpha[begin + length] = np.logaddexp(alpha[begin + length], alpha[begin] + logs[ids])
    return alpha


def word_scores(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: PieceTable, chances: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language."""
    out = np.empty((len(start), chances.shape[1]))
    sizes = end - start
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        lattice = _lattice(data, start[at], int(size), table)
        total = _forward(lattice, int(size), len(at), chances)[-1]
        out[at] = _logs(total)
        low = np.flatnonzero((total < LEAST_CHANCE).any(axis=1))
        if len(low):
            lattice = {place: ids[low] for place, ids in lattice.items()}
            out[at[low]] = _log_forward(lattice, int(size), len(low), _logs(chances))[-1]
    return out


def _expected_counts(words: list[bytes], counts: np.ndarray, table: PieceTable, chances: np.ndarray) -> np.ndarray:
    """Expected uses of every piece in every language, over all segmentations of the words."""
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.array([len(w) for w in words])
    start = np.cumsum(sizes) - sizes
    total, logs = np.zeros_like(chances), _logs(chances)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        lattice = _lattice(data, start[at], int(size), table)
        alpha = _log_forward(lattice, int(size), len(at), logs)
        beta = np.full_like(alpha, -np.inf)
        beta[-1] = np.log(counts[at]) - alpha[-1]
        for (begin, length), ids in sorted(lattice.items(), reverse=True):
            beta[begin] = np.logaddexp(beta[begin], beta[begin + length] + logs[ids])
        for (begin, length), ids in lattice.items():
            uses = np.exp(alpha[begin] + logs[ids] + beta[begin + length])
            for k in range(chances.shape[1]):
                total[:, k] += np.bincount(ids, uses[:, k], minlength=len(total))
    return total


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities by language: one row a piece, and a last row of zeros."""

    languages: tuple[str, ...]
    pieces: list[bytes]
    chances: np.ndarray

    def predict(self, text: str | Column) -> Column:
        """A struct column ``(lang, score)``; the score is the language's share of the evidence."""
        languages, pieces, chances = self.languages, self.pieces, self.chances
        held: list[PieceTable] = []

        def languages_of(texts: pa.Array) -> pa.Array:
            if not held:
                held.append(PieceTable(pieces))
            return predict_texts(texts, languages, held[0], chances)

        return F.arrow_udf(languages_of, "lang string, score double")(text)


def predict_texts(texts: pa.Array, languages: tuple[str, ...], table: PieceTable, chances: np.ndarray) -> pa.StructArray:
    lang = np.full(len(texts), UNDETERMINED, object)
    score = np.zeros(len(texts))
    lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False), bool)
    for first, last, data, row, start, end in letter_words(texts) if languages else ():
        _, one, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        scores = word_scores(data, start[one], end[one], table, chances)
        evidence = np.stack([np.bincount(row, scores[which, k], last - first) for k in range(len(languages))], axis=1)
        best = evidence.argmax(axis=1)
        share = 1 / np.exp(evidence - evidence.max(axis=1, keepdims=True)).sum(axis=1)
        lang[first:last] = np.array(languages, object)[best]
        score[first:last] = share
    lang[~lettered], score[~lettered] = UNDETERMINED, 0.0
    return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], names=["lang", "score"])


def _word_counts(rows: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each word occurs in each language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.asarray(batch.column(1).to_pylist(), object)
            for first, _, data, row, start, end in letter_words(batch.column(0)):
                body = data.tobytes()
                own = names[first + row]
                tally: dict[tuple[str, bytes], int] = {}
                for name, s, e in zip(own, start.tolist(), end.tolist(), strict=True):
                    key = (name, body[s:e])
                    tally[key] = tally.get(key, 0) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in tally], pa.string()), pa.array([k[1] for k in tally], pa.binary()),
                     pa.array(list(tally.values()), pa.int64())], names=["lang", "word", "n"])

    found = rows.select(text, lang).mapInArrow(counted, "lang string, word binary, n bigint")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def fit_language_model(
    labelled: DataFrame,
    model_file: str,
    *,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    texts_per_language: int = 500,
    steps: int = 3,
) -> LanguageModel:
    """Learn piece probabilities from about ``texts_per_language`` texts of each language.

    The texts are chosen by a hash of ``key``. Only the word counts of this bounded sample
    reach the driver.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, text, lang)
    languages, sample = bounded_samples(rows, key, lang, texts_per_language)
    pieces = vocabulary_pieces(model_file)
    if not languages:
        return LanguageModel((), pieces, np.zeros((len(pieces) + 1, 0)))
    table = PieceTable(pieces)
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    chances[-1] = 0
    counted = _word_counts(sample, text, lang).toPandas()
    by_language = {name: part for name, part in counted.groupby("lang")}
    for _ in range(steps):
        uses = np.zeros_like(chances)
        for k, name in enumerate(languages):
            if name in by_language:
                part = by_language[name]
                counts = part["n"].to_numpy(float)[:, None]
                uses[:, k] = _expected_counts([bytes(w) for w in part["word"]], counts, table, chances[:, k : k + 1])[:, 0]
        pooled = uses.sum(axis=1, keepdims=True) + 0.5
        pooled[-1] = 0
        chances = uses + 20 * pooled / pooled.sum()
        chances[-1] = 0
        chances /= chances.sum(axis=0)
    return LanguageModel(tuple(languages), pieces, chances)
