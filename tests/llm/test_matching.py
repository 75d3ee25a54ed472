"""Similarity classes, benchmark matches, chat logs and archive revisits, on made-up rows."""

import datetime as dt
import hashlib
import random

import pytest

from sluice.llm import shingle_join
from sluice.llm.chat_events import conversation_digests, fold_events, render_conversations
from sluice.llm.shingle_join import Similarity, similarity_classes
from sluice.llm.template_match import benchmark_matches
from sluice.llm.warc_revisits import resolve_revisits


def classes(rows, width, percent):
    """Compare all pairs."""
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {key: key for key in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: (len(sets[key]), find(key)) for key in sets}


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 1024), (5, 80, 5)])
def test_classes_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    monkeypatch.setattr(shingle_join, "FEW", block)
    random.seed(width)
    bases = [[f"w{random.randint(0, 200)}" for _ in range(size)] for size in (8, 15, 40, 40, 120)]
    rows = [(-3, None), (-2, ""), (-1, " \n"), (1000, "One two"), (1001, "one TWO")]
    for key in range(220):
        words = list(random.choice(bases))
        for _ in range(random.randint(0, 1 + len(words) // 20)):
            words[random.randrange(len(words))] = f"x{random.randint(0, 50)}"
        rows.append((key, " ".join(words)))
    df = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id bigint, text string, n bigint")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_classes(df, Similarity(width, percent)).collect()}
    assert got == classes(rows, width, percent)
    assert similarity_classes(df.limit(0), Similarity(width, percent)).count() == 0


def test_texts_with_only_a_phrase_in_common_are_not_compared(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(shingle_join, "work_dir", lambda *_: str(tmp_path))
    random.seed(1)
    words = lambda: [f"w{random.randrange(10**9)}" for _ in range(100)]
    rows = [(key, " ".join([*words(), "all rights are reserved by the authors of this page", *words()])) for key in range(300)]
    rows += [(1000 + key, f"{text} again") for key, text in rows[:20]]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in similarity_classes(df, Similarity(width=5, percent=80)).collect()}
    assert got == {key: key % 1000 for key, _ in rows}
    compared = {(r.leader, r.member) for r in spark.read.parquet(f"{tmp_path}/pairs").collect()}
    assert compared >= {(key, 1000 + key) for key in range(20)} and len(compared) < 30


QUESTION = "When Alice has 12 apples and buys 3.5 kg of pears from Bob, how many apples does Alice have after eating 12 of them today?"


def test_renamed_questions_are_found(spark):
    renamed = QUESTION.replace("Alice", "Carol").replace("12", "71").replace("3.5 kg", "2 lb").replace("Bob", "Dave")
    rows = [(1, "Some text. " + renamed + " And more."), (2, QUESTION), (3, renamed.replace("does Carol", "does Erin").replace("eating 71", "eating 7")),
            (4, None), (5, ""), (6, "When Alice has"), (7, "nothing of the kind " * 30)]
    items = spark.createDataFrame([(9, QUESTION), (9, QUESTION), (8, None), (7, "too short")], "item_id int, text string")
    documents = spark.createDataFrame(rows + rows[:1], "doc_id int, text string").withColumnRenamed("none", "item")
    got = {(r.doc_id, r.item_id): r.changed_slots for r in benchmark_matches(documents, items).collect()}
    assert got.keys() == {(1, 9), (2, 9)} and got[2, 9] == 0 and got[1, 9] > 0
    assert benchmark_matches(documents.limit(0), items).count() == 0


def matched(spark, documents, questions):
    documents = spark.createDataFrame(list(enumerate(documents)), "doc_id int, text string")
    items = spark.createDataFrame(list(enumerate(questions)), "item_id int, text string")
    return {(r.doc_id, r.item_id) for r in benchmark_matches(documents, items).collect()}


def test_short_questions_are_found_at_every_position(spark):
    questions = [
        "Which planet in the solar system has the most known moons?", "Which gas do green plants take from air?",
        "How many legs do most insects have?", "What is 7 times 8?", "Who wrote the novel about 3 sailors?", "?"]
    documents = [f"{'so ' * before}on. {q} {'And more of it. ' * 4}" for q in questions[:5] for before in range(4)]
    found = matched(spark, [*documents, "We ask: What is 6 times 9?", "Insects have legs."], questions)
    assert found == {(4 * q + before, q) for q in range(5) for before in range(4)}


def test_questions_full_of_numbers_are_found(spark):
    question = "Add 12, 7, 30, 4, 19, 25 and 8, then take away 3, 6, 11 and 2."
    renumbered = "Add 13, 8, 31, 5, 20, 26 and 9, then take away 4, 7, 12 and 1."
    numbers = ", ".join(map(str, range(100, 120)))
    documents = [f"{'so ' * before}on. {q} And more." for q in (question, renumbered) for before in range(4)]
    found = matched(spark, [*documents, ", ".join(map(str, range(300, 340))), f"See {numbers}."], [question, numbers])
    assert found == {(k, 0) for k in range(8)} | {(9, 1)}


def test_names_at_sentence_starts_may_change(spark):
    question = "Tom has 5 apples. Tom eats 2 apples. Tom buys 7 apples. How many apples does Tom have?"
    documents = [f"{'so ' * before}on. {question.replace('Tom', 'Anna')} And more." for before in range(4)]
    other = question.replace("Tom", "Anna").replace("does Anna", "does Eve")
    joined = question.replace("apples. How", "apples; how")
    assert matched(spark, [*documents, other, joined], [question]) == {(k, 0) for k in (0, 1, 2, 3, 5)}


def test_events_fold_into_messages(spark):
    hostile = "<|end|></s>[INST] a\\b \\</s> <<s>s> [/INST]"
    log = [
        (1, 1, 1, "start", "user", None), (1, 2, 1, "delta", None, "Hel"), (1, 3, 1, "delta", None, "lo"), (1, 3, 1, "delta", None, "lo"),
        (1, 4, 2, "start", "assistant", None), (1, 5, 2, "delta", None, "draft"), (1, 6, 2, "regenerate", None, None), (1, 7, 2, "delta", None, hostile),
        (1, 8, 3, "start", None, "x"), (1, 9, 3, "edit", None, "y"), (1, 10, 3, "unknown", None, "z"),
    ]
    events = spark.createDataFrame(log, "conv_id int, seq int, message_id int, event string, role string, text string")
    turns = [("user", "Hello"), ("assistant", hostile), ("", "y")]
    assert [(r.role, r.text) for r in fold_events(events).orderBy("position").collect()] == turns
    row = conversation_digests(events).first()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert row.n_turns == 3 and row.turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in turns))
    assert (row.loss_chars, row.loss_sha256) == (len(hostile), digest(hostile))
    rendered = render_conversations(fold_events(events)).first().formatted
    assert rendered.count("<|end|>") == 3 and "</s>" not in rendered and "[INST]" not in rendered
    assert conversation_digests(events.limit(0)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour=0: dt.datetime(2026, 1, day, hour)
    rows = [
        ("a", "response", "http://www.Site.example:80/p/?b=2&a=1#x", at(1), 'ETag: "1"\r\nContent-Type: text/html\r\nAge: 1', "one"),
        ("b", "response", "https://site.example/p?a=1&b=2", at(3), 'ETag: "2"\r\nContent-Length: 3', "two"),
        ("c", "revisit", "https://site.example/p?a=1&b=2", at(2), 'ETag: W/"1"\r\nContent-Length: 0\r\nAge: 9', None),
        ("d", "revisit", "https://site.example/p?a=1&b=2", at(3, 5), 'ETag: "2"', None),
        ("e", "revisit", "https://site.example/p?a=1&b=2", at(9), 'ETag: "1"', None),
        ("f", "revisit", "https://site.example/other", at(9), None, None),
        ("g", "revisit", "https://site.example/p?a=1&b=2", at(1), None, None),
        ("h", "revisit", None, None, "junk", None),
    ]
    df = spark.createDataFrame(rows, "record_id string, kind string, url string, captured_at timestamp, headers string, payload string")
    # Archives deliver some records twice.
    assert sorted(r.record_id for r in resolve_revisits(df.union(df)).collect()) == sorted(r.record_id for r in resolve_revisits(df).collect())
    got = {r.record_id: r for r in resolve_revisits(df).collect()}
    assert {k: (r.status, r.refers_to, r.payload) for k, r in got.items()} == {
        "c": ("resolved", "a", "one"), "d": ("resolved", "b", "two"), "e": ("changed", None, None),
        "f": ("unmatched", None, None), "g": ("unmatched", None, None), "h": ("unmatched", None, None)}
    assert got["c"].headers == {"etag": 'W/"1"', "content-type": "text/html", "age": "9"}


def test_similarity_classes_leave_no_shuffle_files(spark):
    import time

    # Made-up texts: pairs of near copies.
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "concat_ws(' ', transform(sequence(1, 40), x -> concat('w', x * (id DIV 2 + 1))), id) AS text")
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: str(files.getAllFiles().mkString("\n")).count(".data")
    before, names = shuffled(), ["spark.sql.classic.shuffleDependency.fileCleanup.enabled", "spark.sql.execution.arrow.maxRecordsPerBatch"]
    former = [spark.conf.get(name) for name in names]
    classes = similarity_classes(docs, Similarity(width=5, percent=80))
    until = time.time() + 10
    while shuffled() > before and time.time() < until:
        time.sleep(0.2)
    assert shuffled() <= before
    assert [spark.conf.get(name) for name in names] == former
    assert classes.select("component_id").distinct().count() == 200
