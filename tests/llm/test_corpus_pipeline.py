"""Each stage of the corpus pipeline on a few documents with made-up odd rows and clashing column names."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.session import BATCH_LIMIT, settings

ODD = [(-1, None, None, None), (-2, "", "en", ""), (-3, "12 # 34", "en", "src1"), (-4, "12 # 34", None, "src1")]


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    held = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang", "source")
    odd = spark.createDataFrame(ODD, "doc_id bigint, text string, lang string, source string")
    names = ["found", "counts", "doc", "a.b", "n", "component_id", "item_id"]
    return held.union(odd).select("*", *[F.col("doc_id").alias(name) for name in names]).cache()


@pytest.fixture(scope="module")
def stages():
    return dict(corpus_pipeline.STAGES)


def kept_ids(stages, name, documents, source):
    kept = stages[name](documents.sparkSession, documents, source)
    assert kept.columns == documents.columns
    rows = [r[0] for r in kept.where("doc_id = item_id AND doc_id = `a.b`").select("doc_id").collect()]
    assert len(rows) == len(set(rows)) == kept.count()
    return set(rows)


def test_language_drops_texts_without_letters(documents, stages, data_dir):
    kept = kept_ids(stages, "language", documents, f"{data_dir}/sf0.001")
    assert not kept & {-1, -2, -3, -4} and len(kept) > 150


def test_quality_drops_what_the_rules_reject(spark, documents, stages, data_dir):
    kept = kept_ids(stages, "quality", documents, f"{data_dir}/sf0.001")
    labels = spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").where("quality IS NOT NULL").collect()
    right = [(r.doc_id in kept) == (r.quality == 1) for r in labels]
    assert sum(right) > 0.9 * len(right)


def test_one_of_each_class_stays(documents, stages, data_dir):
    kept = kept_ids(stages, "near copies", documents, f"{data_dir}/sf0.001")
    assert {-1, -2, -4} <= kept and -3 not in kept
    texts = [r.text for r in documents.where(F.col("doc_id").isin(*kept) & (F.length("text") > 0)).collect()]
    assert len(texts) == len(set(texts))


def test_benchmark_questions_go(spark, documents, stages, data_dir):
    question = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").where("length(text) > 80").first().text
    leaked = documents.withColumn("text", F.when(F.col("doc_id") == -2, F.lit(f"See here. {question}")).otherwise(F.col("text")))
    kept = kept_ids(stages, "benchmark leaks", leaked, f"{data_dir}/sf0.001")
    assert {-1, -3, -4} <= kept and -2 not in kept and len(kept) > 150


@pytest.mark.parametrize("name", ["near copies", "benchmark leaks"])
def test_texts_are_not_shuffled_to_drop_a_few(spark, documents, stages, data_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = stages[name](spark, documents, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "LeftAnti" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_packing_takes_every_document(documents, stages, data_dir):
    pieces = stages["packing"](documents.sparkSession, documents, f"{data_dir}/sf0.001")
    assert {r[0] for r in pieces.select("doc_id").distinct().collect()} == {r[0] for r in documents.select("doc_id").collect()}


def test_stages_take_empty_tables(spark, documents, stages, data_dir):
    for stage in stages.values():
        assert stage(spark, documents.limit(0), f"{data_dir}/sf0.001").count() == 0


def batch_bytes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])


@pytest.mark.parametrize("name", ["language", "quality", "packing"])
def test_long_texts_reach_python_a_few_mb_at_a_time(spark, documents, stages, data_dir, name):
    long = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("word "), 100_000).alias("text"))
    spark.conf.unset(BATCH_LIMIT)
    stages[name](spark, documents, f"{data_dir}/sf0.001")
    sizes = [r.n for r in long.mapInArrow(batch_bytes, "n bigint").collect()]
    assert sum(sizes) >= 30_000_000 and max(sizes) < 8_000_000


def test_a_limit_of_the_session_stays(spark, documents, stages, data_dir):
    with settings(spark, {BATCH_LIMIT: "1m"}):
        stages["language"](spark, documents, f"{data_dir}/sf0.001")
        assert spark.conf.get(BATCH_LIMIT) == "1m"
