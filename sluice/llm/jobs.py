"""The operators applied to a folder of tables: each job is ``f(spark, source_dir) -> DataFrame``.

``source_dir`` holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
and ``benchmark`` (item_id, text) as ``<table>.parquet``. Every job covers all rows and whole
texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.decision_list import DecisionList, learn_decision_list
from sluice.llm.importance_resampling import resample
from sluice.llm.language_id import fit_language_model
from sluice.llm.mixture_packing import pack_documents
from sluice.llm.rule_ensemble import fit_rule_ensemble
from sluice.llm.shingle_join import Similarity, similarity_classes
from sluice.llm.statistics import ratios, text_counts
from sluice.llm.template_match import benchmark_matches
from sluice.llm.token_alignment import align_tokens
from sluice.llm.token_tables import ids_crc32, read_token_table, write_token_table
from sluice.llm.tokens import END_OF_DOCUMENT, byte_tokenizer_json, piece_file
from sluice.llm.training import bounded_sample, held_out
from sluice.session import work_dir
from sluice.sources.tables import read_source, stage

# Labelled rows that a model is fitted on, at most (about).
TRAINING_ROWS = 20_000


def stored_counts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each text, stored: a few numbers a document."""
    counts = documents.select("doc_id", text_counts("text").alias("counts"))
    return stage(spark, counts, work_dir(spark, "text-counts"))


def _labelled_measures(spark: SparkSession, counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and label of a bounded sample of the labelled documents that are not held out."""
    usable = labels.where(~held_out("doc_id") & F.col("quality").isNotNull()).select("doc_id", "quality")
    rows = counts.join(bounded_sample(usable, "doc_id", TRAINING_ROWS), "doc_id")
    measured = rows.select("quality", *[c.alias(name) for name, c in ratios("counts").items()])
    return stage(spark, measured.coalesce(8), work_dir(spark, "labelled-measures"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality with a rule ensemble learned from the labels.

    One row per document: ``doc_id``, ``held_out`` (not used for learning), ``score`` (0 to 1)
    and ``predicted`` (1 from a score of 0.3).
    """
    counts = stored_counts(spark, read_source(spark, source_dir, "documents"))
    measures = ratios("counts")
    labelled = _labelled_measures(spark, counts, read_source(spark, source_dir, "labels"))
    model = fit_rule_ensemble(labelled, list(measures), "quality")
    scored = counts.select("doc_id", held_out("doc_id").alias("held_out"), model.score(measures).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def learned_quality_rules(spark: SparkSession, counts: DataFrame, labels: DataFrame) -> DecisionList:
    """The decision list for documents, from their stored counts and quality labels."""
    return learn_decision_list(_labelled_measures(spark, counts, labels), list(ratios("counts")), "quality")


def base_failed(counts: str) -> Column:
    """Fixed limits: under 50 words, or over half of the words in repeated 3-word windows."""
    n_words = F.col(f"{counts}.n_words")
    return (n_words < 50) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * n_words)


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply fixed limits and a learned decision list to every document.

    One row per document: the counts, ``base_failed``, ``kept``, and ``rule``, the number of the
    learned rule that rejects it (null if none does).
    """
    counts = stored_counts(spark, read_source(spark, source_dir, "documents"))
    rules = learned_quality_rules(spark, counts, read_source(spark, source_dir, "labels"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = counts.select(
        "doc_id",
        *[F.col(f"counts.{n}").alias(n) for n in names],
        base_failed("counts").alias("base_failed"),
        rules.rule_number(ratios("counts")).alias("rule"),
    )
    kept = ~F.col("base_failed") & F.col("rule").isNull()
    return judged.select("doc_id", *names, "base_failed", kept.alias("kept"), "rule")


def document_languages(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predict every document's language from its text.

    One row per document: ``doc_id``, ``held_out`` (not used for learning), ``lang_pred`` and
    ``score``. Learns from the ``lang`` column of the other documents.
    """
    documents = read_source(spark, source_dir, "documents")
    model = fit_language_model(documents.where(~held_out("doc_id")), piece_file(tokenizer_dir))
    found = documents.select("doc_id", held_out("doc_id").alias("held_out"), model.predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_similarity_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of 0.9 over 3-word shingles.

    One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the least document
    that a chain of links reaches.
    """
    return similarity_classes(read_source(spark, source_dir, "documents"), Similarity(width=3, percent=90))


def stored_token_index(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as a token table and report what the stored files hold.

    One row per document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.
    """
    location = f"{work_dir(spark, 'token-table')}/tokens"
    write_token_table(read_source(spark, source_dir, "documents"), location, byte_tokenizer_json(tokenizer_dir), END_OF_DOCUMENT)
    table = read_token_table(spark, location)
    return table.select(F.col("key").alias("doc_id"), "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens that keep the mixture of sources.

    One row per piece: its document, start, length and checksum, and its sequence and offset.
    """
    pieces = pack_documents(read_source(spark, source_dir, "documents"), byte_tokenizer_json(tokenizer_dir))
    return pieces.withColumnRenamed("key", "doc_id")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, possibly with other names, numbers or units."""
    return benchmark_matches(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))


def token_alignment_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level and the sentence-piece tokens of every document.

    One row per document: token, group and link counts, how many links join the usual pair of
    ids, and the SHA-256 of the groups as text (empty without tokens).
    """
    with open(piece_file(tokenizer_dir), "rb") as file:
        model = file.read()
    aligned = align_tokens(read_source(spark, source_dir, "documents"), byte_tokenizer_json(tokenizer_dir), model)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    counts = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return aligned.select(F.col("key").alias("doc_id"), *counts, digest.alias("groups_sha256"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw one document in twenty towards the wording of the benchmark.

    One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null for
    those not drawn).
    """
    drawn = resample(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))
    return drawn.select(F.col("key").alias("doc_id"), "n_features", "weight", "score", "rank")
