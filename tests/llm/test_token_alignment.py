"""Alignment of two tokenizers against whole-text encodings, on made-up texts."""

import collections
import random

import numpy as np
import pytest

from sluice.llm.token_alignment import align_tokens, coalesce_intervals
from sluice.llm.tokens import byte_tokenizer_json, piece_file

PARTS = ["  ", " ", "\n", "\t", "a", "it's", "B,", "é!", "1", " ", "　", "\x1c", " the", "\r", "word.", "<|endoftext|>", "́",
         " ", "</s>", "<s>", "();", "À", "р", "...", "?!", " $5.00", "日本", "\U0001f600", "\x00", " understanding", "'ll"]
TEXTS = [None, "", " ", "\n", "a▁b", "▁", "The cat. The cat.", "The cat. The cat."]


@pytest.fixture(scope="module")
def sides():
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_str(byte_tokenizer_json())
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=piece_file())
    # A tokenizer's own alphabet: each byte that stands alone in UTF-8, and those of two-byte characters.
    alphabet = {}
    for code in range(0x800):
        for shown, byte in zip(ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0], chr(code).encode(), strict=True):
            alphabet[shown] = byte
    for byte in range(0xE0, 0xF5):
        text = bytes([byte, 0xA0 if byte in (0xE0, 0xF0) else 0x80, 0x80, *([0x80] if byte >= 0xF0 else [])]).decode(errors="ignore")
        if text:
            alphabet[ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text)[0][0][0]] = byte

    def tokens(text):
        a = tokenizer.encode(" " + text, add_special_tokens=False)
        b = model.encode(text)
        pieces = [model.id_to_piece(i) for i in b]
        return (
            [(i, bytes(alphabet[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)],
            [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(b, pieces, strict=True)],
        )

    return tokens


def aligned(text, tokens):
    """Counts, groups and links of one text, from the definition."""
    a, b = tokens(text) if text else ([], [])
    whole = b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + (text or "")).encode()
    if not text or not whole:
        return 0, 0, "", []
    ends = [dict(zip(np.cumsum([len(t) for _, t in side]).tolist(), [i for i, _ in side], strict=True)) for side in (a, b)]
    groups, links, before = [], [], 0
    for cut in sorted(ends[0].keys() & ends[1].keys()):
        groups.append("|".join(",".join(str(i) for end, i in side.items() if before < end <= cut) for side in ends))
        links.append((ends[0][cut], ends[1][cut]))
        before = cut
    return len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("shared_pairs", [2_000_000, 7])
def test_alignment_equals_the_definition(spark, sides, shared_pairs):
    random.seed(4)
    texts = TEXTS + ["".join(random.choices(PARTS, k=random.randint(1, 12))) for _ in range(1500)] + ["a lot of words " * 3000]
    expected = [aligned(text, sides) for text in texts]
    assert sum(1 for t, e in zip(texts, expected, strict=True) if t and e[0]) > 1400
    counts = collections.Counter(link for *_, links in expected for link in links)
    top = collections.Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, n string").repartition(3)
    with open(piece_file(), "rb") as file:
        model = file.read()
    got = {r.key: r for r in align_tokens(df, byte_tokenizer_json(), model, shared_pairs=shared_pairs).collect()}
    assert len(got) == len(texts)
    for key, (n_a, n_b, groups, links) in enumerate(expected):
        r = got[key]
        assert (r.n_a, r.n_b, r.groups) == (n_a, n_b, groups), repr(texts[key])
        assert (r.n_groups, r.n_links) == (len(links), len(links))
        assert r.n_best == sum(counts[link] == top[link[1]] for link in links)
        assert r.count_sum == sum(counts[link] for link in links)
    if shared_pairs > 7:
        assert align_tokens(df.limit(0), byte_tokenizer_json(), model).count() == 0
        assert align_tokens(df.where("text is null"), byte_tokenizer_json(), model).first().groups == ""


def test_intervals_form_groups():
    a, b = np.array([0, 2, 5, 6]), np.array([0, 3, 5])
    found = coalesce_intervals(a, np.array([2, 5, 6, 9]), b, np.array([3, 5, 9]))
    assert found.order.tolist() == [0, 4, 1, 5, 2, 6, 3]
    assert found.begins.tolist() == [True, False, False, False, True, False, False]
    assert list(zip(found.a.tolist(), found.b.tolist(), strict=True)) == [(0, 0), (1, 0), (1, 1), (2, 2), (3, 2)]
