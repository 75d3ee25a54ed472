"""A corpus made ready for training: five stages over a table of documents.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with their columns;
the last returns packed pieces. ``sf_dir`` also holds the labels and the benchmark. Every stage is
written and read again before the next, so a lost executor costs part of one stage.

Documents need ``doc_id``, ``text``, ``lang`` and ``source``; further columns, whatever their names,
are kept. Stages limit the bytes of rows that the session sends to Python at a time, unless it has
a limit. Defined results: a null text is an empty one, which the first stage drops as it has no
language. Rows that share a ``doc_id`` stay or go together. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.jobs import learned_quality_rules, stored_counts
from sluice.llm.language_id import UNDETERMINED, fit_language_model
from sluice.llm.mixture_packing import pack_documents
from sluice.llm.shingle_join import BROADCAST_IDS, Similarity, similarity_classes
from sluice.llm.statistics import ratios, text_counts
from sluice.llm.template_match import benchmark_matches
from sluice.llm.tokens import byte_tokenizer_json, piece_file
from sluice.llm.training import held_out
from sluice.session import bound_batches, work_dir
from sluice.sources.tables import read_source

# Least share of the evidence that the predicted language needs.
LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those of no clear language."""
    bound_batches(spark)
    model = fit_language_model(docs.where(~held_out("doc_id")), piece_file())
    found = docs.select(F.struct("*").alias("doc"), model.predict("text").alias("found"))
    return found.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= LANGUAGE_SCORE)).select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned rules reject."""
    bound_batches(spark)
    rules = learned_quality_rules(spark, stored_counts(spark, docs), read_source(spark, sf_dir, "labels"))
    counted = docs.select(F.struct("*").alias("doc"), text_counts("text").alias("counts"))
    return counted.where(rules.rule_number(ratios("counts")).isNull()).select("doc.*")


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The other documents. A list of ids that is short enough is sent to every task, so no text is shuffled."""
    ids = ids.checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    classes = similarity_classes(docs, Similarity(width=5, percent=80))
    copies = classes.where("doc_id != component_id").select("doc_id")
    return _without(docs, copies)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    leaks = benchmark_matches(docs, read_source(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return _without(docs, leaks)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    bound_batches(spark)
    return pack_documents(docs, byte_tokenizer_json()).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_each_class),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_source(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        location = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
