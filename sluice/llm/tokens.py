"""Tokenizer files, and fast encoding of whole texts with a byte-level tokenizer.

The tokenizer folder is a parameter; it defaults to the environment variable ``TOKENIZER_DIR``.
The driver reads a tokenizer file once and sends its text (a few MB) to the tasks.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sluice.llm.units import Ragged, UnitMemory

END_OF_DOCUMENT = 2


def tokenizer_folder(folder: str | None = None) -> str:
    found = folder or os.environ.get("TOKENIZER_DIR")
    if not found:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return found


def piece_file(folder: str | None = None) -> str:
    return os.path.join(tokenizer_folder(folder), "piece_bpe_32k.model")


def byte_tokenizer_json(folder: str | None = None) -> str:
    """The byte-level tokenizer's definition, as text."""
    with open(os.path.join(tokenizer_folder(folder), "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def load_tokenizer(definition: str):
    """A byte-level tokenizer that leaves running in parallel to Spark."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class Encoder:
    """Encodes texts to 32-bit ids, remembering the ids of units of text."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._memory = UnitMemory(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self._ids = Ragged(np.uint32)

    def _learn(self, units: list[str]) -> None:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._ids.extend(np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes)

    def encode(self, texts: pa.Array, end: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Groups of rows: first row, last row + 1, their ids in turn and the number of ids of each.

        The id ``end`` follows every text; a null is an empty text.
        """
        for first, last, row, numbers in self._memory.groups(texts):
            held, sizes = self._ids.take(numbers)
            own = np.repeat(row, sizes)
            ids = np.full(len(held) + last - first, end, np.uint32)
            ids[np.arange(len(held)) + own] = held
            yield first, last, ids, np.bincount(own, minlength=last - first) + 1


@functools.lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """One encoder a process: Python workers serve many tasks, and the words stay known."""
    return Encoder(definition)
