"""Text statistics, quality models and language identification. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import jobs
from sluice.llm.decision_list import learn_decision_list
from sluice.llm.language_id import PieceTable, fit_language_model, letter_words, predict_texts
from sluice.llm.rule_ensemble import fit_rule_ensemble
from sluice.llm.statistics import count_texts
from sluice.llm.tokens import piece_file

ODD_TEXTS = [None, "", " \n\t ", "a", "a\n", "\na\na\n a\n\n", "x y z x y z\nx y z", "é É\x0b\x0cß q", "| # |", "w " * 5000]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
    }


def test_counts_equal_a_plain_count():
    random.seed(1)
    texts = ODD_TEXTS + ["".join(random.choices("ab \n#", k=random.randint(1, 60))) for _ in range(300)]
    for array in (pa.array(texts), pa.array(texts, pa.large_string()), pa.array(texts).slice(3, 40)):
        for text, got in zip(array.to_pylist(), count_texts(array).to_pylist(), strict=True):
            assert {k: got[k] for k in counted(text)} == counted(text)
    assert len(count_texts(pa.array([], pa.string()))) == 0


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(float(i % 10), float(i % 7), int(i % 10 < 7 or i % 7 > 4)) for i in range(700)]
    return spark.createDataFrame(rows, "noise double, other double, good int").cache()


def test_decision_list_finds_the_rule(labelled):
    rules = learn_decision_list(labelled, ["noise", "other"], "good")
    measures = {"noise": F.col("noise"), "other": F.col("other")}
    wrong = labelled.where(rules.rule_number(measures).isNull() != (F.col("good") == 1)).count()
    assert rules.rules and wrong == 0
    assert not learn_decision_list(labelled.limit(0), ["noise"], "good").rules


def test_rule_ensemble_scores(labelled):
    measures = {"noise": F.col("noise"), "other": F.col("other")}
    model = fit_rule_ensemble(labelled, list(measures), "good", trees=8)
    right = labelled.where((model.score(measures) >= 0.5) == (F.col("good") == 1)).count()
    assert right >= 0.97 * labelled.count()
    empty = fit_rule_ensemble(labelled.limit(0), list(measures), "good")
    assert labelled.select(empty.score(measures)).first()[0] == 0.5


def test_held_out_quality_and_language(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{source}/labels.parquet")
    scored = jobs.quality_scores(spark, source).join(labels, "doc_id").where("held_out")
    right, n = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right >= 0.95
    found = jobs.document_languages(spark, source).join(spark.read.parquet(f"{source}/documents.parquet"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.97


def test_language_of_odd_texts(spark):
    rows = [(i, t, lang) for i in range(30) for t, lang in (("the cat and the dog", "en"), ("der hund und die katze", "de"))]
    rows = [(k, t, lang) for k, (_, t, lang) in enumerate(rows)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id int, text string, lang string"), piece_file())
    texts = [("THE DOG!", "en"), ("und der", "de"), (None, "und"), ("", "und"), ("12 #", "und"), ("the" * 4000, "en"),
             ("\u2014\u2022\u2550" * 20 + " the dog", "en"), ("\u4e00\ua66e\u0f40" * 20 + " the dog and the cat", "en"), ("\u2014" * 30, "und")]
    df = spark.createDataFrame(texts, "text string, lang string").withColumn("found", model.predict("text"))
    assert [r.found.lang for r in df.collect()] == [lang for _, lang in texts]
    assert fit_language_model(df.select(F.lit(1).alias("doc_id"), "text", "lang").limit(0), piece_file()).languages == ()


def test_symbols_and_rare_letters_leave_the_language_clear():
    chances = np.full((257, 2), 1e-11)
    chances[list(b" the"), 1] = 0.2
    chances[-1] = 0
    texts = pa.array(["the", "\u2014\u2022" * 20 + " the", "\ua66e" * 20 + " the"])
    found = predict_texts(texts, ("de", "en"), PieceTable([bytes([b]) for b in range(256)]), chances).to_pylist()
    assert [f["lang"] for f in found] == ["en"] * 3 and all(f["score"] > 0.99 for f in found)


def test_words_of_many_texts_are_found_without_a_copy_of_all():
    texts = pa.array(["Some words of a long text " * 400] * 2_000)
    before = pa.total_allocated_bytes()
    last = 0
    for first, upto, *_ in letter_words(texts):
        assert first == last and pa.total_allocated_bytes() - before < 5_000_000
        last = upto
    assert last == len(texts)
