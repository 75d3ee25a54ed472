"""Encoding, token tables, flat token files and packing, against the tokenizer itself."""

import collections
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm.mixture_packing import Mixture, pack_documents
from sluice.llm.separator_scan import separator_scan
from sluice.llm.token_tables import ids_crc32, read_token_table, write_token_table
from sluice.llm.tokens import Encoder, byte_tokenizer_json
from sluice.llm.units import UnitMemory

PARTS = ["  ", " ", "\n", "\t", "a", "it's", "B,", "é!", "1", "\u00a0", "\u3000", "\x1c", " the", "\r", "word.", "<|endoftext|>", "\u0301",
         "\u2003", "\u2028", "\u1680", "\u205f", "\x85", "À", "р", "...", "?!", " $5.00", "*#"]


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(byte_tokenizer_json())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encoded(encoder, texts):
    for _, _, ids, sizes in encoder.encode(pa.array(texts, pa.string()), 2):
        yield from (part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1]))


def test_remembered_units_give_the_same_ids(plain):
    random.seed(2)
    encoder = Encoder(byte_tokenizer_json())
    texts = [None, ""] + ["".join(random.choices(PARTS, k=random.randint(1, 9))) for _ in range(6000)]
    for text, ids in zip(texts, encoded(encoder, texts), strict=True):
        assert ids == [*plain(text), 2], repr(text)
    assert list(encoded(encoder, [])) == []


def test_a_full_memory_starts_afresh(plain, monkeypatch):
    monkeypatch.setattr(UnitMemory.__init__, "__defaults__", (50,))
    encoder = Encoder(byte_tokenizer_json())
    for k in range(30):
        texts = [f"one {k} two{k % 7} {k * k}, three.", "", "the end"]
        assert list(encoded(encoder, texts)) == [[*plain(text), 2] for text in texts]


def rows_of(n):
    random.seed(n)
    texts = [None, "", *(" ".join(random.choices(["stone", "river", "cloud,", "ten."], k=random.choice([1, 9, 300, 3000]))) for _ in range(n))]
    return [(7 * i - 20, text, random.choice(["big"] * 8 + ["small", None, ""])) for i, text in enumerate(texts)]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_table_round_trip(spark, tmp_path, plain, encoding):
    rows = rows_of(60)
    df = spark.createDataFrame(rows[::-1], "doc_id bigint, text string, part string").repartition(5)
    write_token_table(df, str(tmp_path / "t"), byte_tokenizer_json(), 2, encoding=encoding)
    start, expected = 0, []
    for key, text, _ in rows:
        ids = [*plain(text), 2]
        expected.append((key, start, len(ids), crc(ids)))
        start += len(ids)
    table = read_token_table(spark, str(tmp_path / "t"))
    assert sorted(map(tuple, table.select("key", "start", "n_tokens", ids_crc32("ids")).collect())) == expected


@pytest.mark.parametrize("shares", [None, {"big": 1.0, "small": 3.0}])
def test_packing_holds_every_token_once(spark, plain, shares):
    rows = rows_of(80)
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)
    pieces = pack_documents(df, byte_tokenizer_json(), shares=shares).collect()
    by_document, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for piece in pieces:
        by_document[piece.key].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for key, text, _ in rows:
        ids, at = [*plain(text), 0], 0
        for piece in sorted(by_document[key], key=lambda p: p.start):
            assert piece.start == at and piece.doc_tokens == len(ids) and piece.ids_crc32 == crc(ids[at : at + piece.length])
            at += piece.length
        assert at == len(ids)
    for number, held in by_sequence.items():
        at = 0
        for piece in sorted(held, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at == 1024 or number == max(by_sequence)
    assert pack_documents(df.limit(0), byte_tokenizer_json()).count() == 0


@pytest.mark.parametrize("block", [3, 1000])
def test_separators_across_blocks_and_files(spark, tmp_path, block):
    ids = [5, 6, 2, 2, 7, 512, 8, 9, 9, 9, 9, 9, 2, 1, 2, 3]
    for name, part in (("0", ids[:5]), ("1", []), ("2", ids[5:])):
        (tmp_path / name).write_bytes(np.array(part, "<u4").tobytes())
    got = sorted(map(tuple, separator_scan(spark, str(tmp_path), 2, block_ids=block).collect()))
    assert got == [(0, 0, 3, True), (1, 3, 1, True), (2, 4, 9, True), (3, 13, 2, True), (4, 15, 1, False)]


def source_shares(tokens, target, windows, queues=256):
    """Place every source as one document and return its share of each of the first windows."""
    mixture = Mixture(tokens, target, 1024, 128, queues)
    n = len(tokens)
    source, start, length, place = mixture.pieces(np.arange(n), np.zeros(n, np.int64), tokens)
    order = np.argsort(place)
    assert (np.cumsum(length[order]) - length[order] == place[order]).all() and length.sum() == tokens.sum()
    assert (np.bincount(source, length, minlength=n) == tokens).all()
    held = np.zeros((windows, n))
    early = place // 1024 < windows
    np.add.at(held, (place[early] // 1024, source[early]), length[early])
    return held / 1024


def test_every_window_keeps_the_mixture():
    tokens = np.array([5_000_000] + [3_000] * 300)
    held = source_shares(tokens, tokens / tokens.sum(), 5_700)
    # 85 % of the tokens are the large source's: two segments more or less in a window.
    assert abs(held[:, 0] - tokens[0] / tokens.sum()).max() < 0.13


@pytest.mark.parametrize("queues", [16, 64])
def test_given_shares_hold_for_every_source(queues):
    tokens = np.array([400_000] * 4 + [40_000] * 200)
    target = np.array([0.1] * 4 + [0.6 / 200] * 200)
    held = source_shares(tokens, target, 2_000, queues)
    assert abs(held.mean(axis=0) / target - 1).max() < 0.1
    assert abs(held[:, :4].sum(axis=1) - 0.4).max() < 0.3
