"""Benchmark questions found in documents, also with other names, numbers and units.

Texts are reduced to templates: numbers, units after a number, and names (capitalised words
inside a sentence) become typed placeholders, everything else a lower-case word. Windows of
``WINDOW`` template words of every benchmark item are hash-joined with every fourth window of the
documents, which meets every common run of ``WINDOW + 3`` words or more. Items that may match with
a shorter run are looked up at every position, with windows as long as that run if it is under
``WINDOW`` words. Documents and items that meet are then aligned word by word. A match is a common
run of at least ``min_run`` template words whose slots are consistent: a value of the question
always has the same value in the document, as when somebody has renamed and renumbered the question.
Every window takes part in the search, however many placeholders it has; mere lists are told apart
in the run, which needs ``LEAST_WORDS`` words or values that are the same on both sides.

The first word of a sentence may be a name or not. Texts are therefore compared twice: with such
words as they are, and with a name's placeholder for every capitalised word.

Everything runs in Spark's own expressions. Defined results: texts that are null or have no word
match nothing; items of up to ``LEAST_WORDS`` words match only with their own names and numbers;
repeated rows of either table change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
STRIDE = 4
# Words or unchanged values that a match needs, so that lists of other names don't match.
LEAST_WORDS = 5
# Forms of a text that are compared: its template, the template with every capitalised word as a
# name, and its words as they are.
TEMPLATE, CAPITALS, EXACT = "template", "capitals", "exact"
# Windows or documents sent to every task, at most (16 MB); beyond it, both sides are shuffled.
BROADCAST_ROWS = 1_000_000

UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml l s min h hours minutes seconds days weeks months years "
    "meters metres kilometers kilometres miles feet inches pounds ounces grams kilograms liters litres "
    "dollars euros cents percent degrees"
).split()

_SEPARATORS = r"[^\p{L}\p{N}_]+"
_UNIT = rf"(?<=\p{{N}}) ?({'|'.join(sorted(UNITS, key=len, reverse=True))})(?![\p{{L}}\p{{N}}])"
_NAME = r"(?<=[\p{L}\p{N},] )(?=\p{Lu}\p{Ll})"
_CAPITAL = r"(?<![\p{L}\p{N}_])(?=\p{Lu}\p{Ll})"
_WHOLE_NUMBER = r"(?<![\p{L}\p{N}_])\p{N}[\p{N}_]*(?![\p{L}\p{N}_])"


def _marked(text: Column) -> Column:
    """The text with ``_`` before each name, ``__`` before each unit, and numbers as one word."""
    plain = F.regexp_replace(F.translate(text, "_", " "), r"(?<=\p{N})[.,:](?=\p{N})", "_")
    return F.regexp_replace(F.regexp_replace(plain, _UNIT, " __$1"), _NAME, "_")


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATORS), "")


def _template(text: Column) -> Column:
    """The text as a template: 0 stands for a number, 1 for a name, 2 for a unit."""
    numbers = F.regexp_replace(_marked(text), _WHOLE_NUMBER, "0")
    full = F.regexp_replace(F.regexp_replace(numbers, r"__\p{L}+", "2"), r"_[\p{L}\p{N}]+", "1")
    # Most texts have no digit or underscore, and then only names to replace.
    names = F.regexp_replace(text, _NAME + r"\p{Lu}[\p{L}\p{N}]+", "1")
    return F.when(text.rlike(r"[\p{N}_]"), full).otherwise(names)


def _compared(text: Column, template: Column) -> dict[str, Column]:
    """For each form, the words that are compared."""
    capitals = F.regexp_replace(template, _CAPITAL + r"[\p{L}\p{N}]+", "1")
    return {TEMPLATE: _split(F.lower(template)), CAPITALS: _split(F.lower(capitals)), EXACT: _split(F.lower(_marked(text)))}


def _forms(text: Column) -> Column:
    """Rows of ``form``, ``words`` (with marks) and ``compared``, which have equal lengths."""
    marked = _marked(text)
    words = {TEMPLATE: marked, CAPITALS: F.regexp_replace(marked, _CAPITAL, "_"), EXACT: F.lower(marked)}
    return F.inline(F.array(*(
        F.struct(F.lit(form).alias("form"), _split(words[form]).alias("words"), compared.alias("compared"))
        for form, compared in _compared(text, _template(text)).items())))


def _windows(words: str, form: Column, width: Column, step: Column) -> Column:
    """Position and hash of every ``step``-th window of a column of words.

    It takes a column's name: an expression would be worked out again for every window.
    """
    last = F.size(words) - width
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, step)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, width), form).alias("window")))


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_run: int = 13,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    question: str = "text",
) -> DataFrame:
    """One row for each document and benchmark item that match.

    Columns: ``key``, ``item``, ``matched_words`` (the common run), ``item_words``, ``slots``
    (placeholders in the match) and ``changed_slots`` (those with another value). Items of fewer
    than ``min_run`` template words need a run as long as they are.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")
    needed = F.least(F.lit(min_run), F.size("asked_compared"))
    items = (
        benchmark.select(F.col(item).alias("item"), F.col(question).alias("text")).where("text IS NOT NULL").distinct()
        .select("item", F.xxhash64("text").alias("version"), _forms(F.col("text")))
        .withColumnsRenamed({"words": "asked_words", "compared": "asked_compared"})
        .withColumn("needed", needed)
        .where((F.col("needed") > 0) & ((F.col("form") == EXACT) == (F.col("needed") <= LEAST_WORDS)))
        .withColumn("width", F.least("needed", F.lit(WINDOW)))
        .withColumn("step", F.when(F.col("needed") >= WINDOW + STRIDE - 1, STRIDE).otherwise(1))
        .checkpoint()
    )
    wanted = items.select(
        "item", "version", "form",
        F.inline(_windows("asked_compared", F.col("form"), F.col("width"), F.lit(1))).alias("asked_at", "window"))

    # Documents get only the kinds of windows that some item needs.
    kinds = sorted(items.select("form", "width", "step").distinct().collect())
    templates = source.select("key", "text", _template(F.col("text")).alias("marked"))
    templates = templates.select("key", *(words.alias(form) for form, words in _compared(F.col("text"), F.col("marked")).items()))
    none = F.array().cast("array<struct<at:int,window:bigint>>")
    windows = F.concat(none, *(_windows(form, F.lit(form), F.lit(width), F.lit(step)) for form, width, step in kinds))
    candidates = templates.select("key", F.inline(windows))
    # The search is stored: everything after it works on the few documents that meet. A common run
    # keeps the distance between its places in the document and in the question.
    met = (
        candidates.join(_small(wanted), "window")
        .select("key", "item", "version", "form", (F.col("at") - F.col("asked_at")).alias("distance")).distinct().checkpoint()
    )
    found = source.join(_small(met.select("key").distinct()), "key", "left_semi").select("key", _forms(F.col("text")))

    pairs = found.join(met.join(items, ["item", "version", "form"]), ["key", "form"])
    place = lambda q: (q + F.col("distance")).cast("int")
    equal = F.filter(
        F.sequence(F.lit(0), F.size("asked_compared") - 1),
        lambda q: F.get("asked_compared", q) == F.get("compared", place(q)))
    # Consecutive places have the same difference to their rank.
    hits = F.transform(equal, lambda q, rank: F.struct(
        (q - rank).alias("run"), F.get("asked_words", q).alias("asked"), F.get("words", place(q)).alias("given")))
    lined = pairs.select("key", "item", "form", "needed", F.size("asked_compared").alias("item_words"), hits.alias("hits"))
    run = lined.withColumn("run", F.explode(F.array_distinct("hits.run")))
    run = run.withColumn("hits", F.filter("hits", lambda hit: hit["run"] == F.col("run")))
    run = run.withColumn("matched_words", F.size("hits")).where("matched_words >= needed")
    is_slot = lambda hit: hit["asked"].rlike(r"^[_\p{N}]")
    known = F.size(F.filter("hits", lambda hit: ~is_slot(hit) | (hit["asked"] == hit["given"])))
    run = run.where(known >= F.least(F.lit(LEAST_WORDS), "matched_words"))
    slots = F.filter("hits", is_slot)
    run = run.withColumn("slots_", F.array_distinct(F.transform(slots, lambda s: F.struct(s["asked"], s["given"]))))
    consistent = F.size("slots_") == F.size(F.array_distinct("slots_.asked"))
    # Of equal runs, the one with first words as they are counts.
    best = F.max(F.struct("matched_words", F.col("form") != CAPITALS, "item_words", F.size("slots_").alias("slots"),
                          F.size(F.filter("slots_", lambda s: s["asked"] != s["given"])).alias("changed_slots")))
    return run.where(consistent).groupBy("key", "item").agg(best.alias("b")).select(
        F.col("key").alias(key), F.col("item").alias(item), "b.matched_words", "b.item_words", "b.slots", "b.changed_slots")
