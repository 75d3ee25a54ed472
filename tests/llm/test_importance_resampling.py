"""Importance resampling against a plain version, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from sluice.llm.importance_resampling import cutoff, resample

LOWER = {c: c + 32 for c in range(65, 91)}


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(documents, target, percent, least):
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    counts = [Counter(bucket(f) for text in texts for f in features(text)[1]) for texts in ([t for _, t in documents], target)]
    s_all, t_all = (sum(c.values()) for c in counts)
    gain = lambda b: math.floor(1000 * math.log((counts[1][b] + 1) * (s_all + 10_000) / ((counts[0][b] + 1) * (t_all + 10_000))))
    rows, candidates = {}, []
    for key, text in documents:
        n_words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = [n_words, len(found), weight, score, None]
        if n_words >= least:
            candidates.append((-score, key))
    for rank, (_, key) in enumerate(sorted(candidates)[: percent * len(candidates) // 100], 1):
        rows[key][4] = rank
    return {k: tuple(v) for k, v in rows.items()}


@pytest.mark.parametrize("percent", [5, 37, 100])
def test_draw_equals_a_plain_version(spark, percent):
    random.seed(percent)
    words = ["The", "river", "STONE", "é", "a1b2", "x" * 33, "日本", "über-Haus", "no.5", "y" * 31 + "é", "z" * 90]
    texts = [None, "", " .,- ", "one", *(" ".join(random.choices(words, k=random.randint(1, 60))) for _ in range(400))]
    documents = [(7 * k - 900, text) for k, text in enumerate(texts)]
    target = ["the river", None, "", "a1b2 river stone " * 5]
    df = spark.createDataFrame([(k, t, 0) for k, t in documents], "doc_id bigint, text string, score int").repartition(4)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.key: tuple(r)[1:] for r in resample(df, items, percent=percent).collect()}
    assert got == plain(documents, target, percent, 20)
    assert resample(df.limit(0), items).count() == 0


def test_repeated_rows_and_ties(spark):
    rows = [(k % 10, "one two three " * 10) for k in range(100)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    ranks = sorted((r["rank"], r.key) for r in resample(df, df, percent=25).collect() if r["rank"])
    assert [rank for rank, _ in ranks] == list(range(1, 26))
    assert sorted(Counter(key for _, key in ranks).values()) == [5, 10, 10]


def test_cutoff_over_all_whole_numbers(spark):
    random.seed(3)
    ends = [-(1 << 63), (1 << 63) - 1, 0, -1]
    for values in ([*ends, *(random.randint(-(1 << 63), (1 << 63) - 1) for _ in range(50))], [5, 5, 5], [-7, -7, -300], [10, 1000, 1000, 70000]):
        df = spark.createDataFrame([(v,) for v in values], "v bigint").cache()
        for wanted in {1, 2, len(values) // 2, len(values)} - {0}:
            expected = sorted(values)[-wanted]
            assert cutoff(df, "v", wanted) == (expected, sum(v > expected for v in values))
