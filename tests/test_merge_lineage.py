"""Upsert, dedup and lineage on rows built here (all made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators import lineage, merge
from sluice.operators.changes import drop_change_columns, latest_by_key

UTC = dt.timezone.utc
TARGET = "k string, v string, d string"
SOURCE = "k string, v string"


def upsert(spark, target_rows, source_rows):
    t = spark.createDataFrame(target_rows, TARGET)
    s = spark.createDataFrame(source_rows, SOURCE)
    out = merge.merge_rows(t, s, "k", ["v"], {"k": "k", "v": "v", "d": F.lit("new")})
    return sorted(tuple(r) for r in out.collect())


def test_update_insert_keep(spark):
    rows = upsert(spark, [("a", "1", "old"), ("b", "2", "old")], [("a", None), ("c", "3")])
    assert rows == [("a", None, "old"), ("b", "2", "old"), ("c", "3", "new")]


def test_null_keys_never_match(spark):
    rows = upsert(spark, [(None, "1", "old")], [(None, "2")])
    assert sorted(rows, key=str) == sorted([(None, "1", "old"), (None, "2", "new")], key=str)


def test_empty_source_and_empty_target(spark):
    assert upsert(spark, [("a", "1", "old")], []) == [("a", "1", "old")]
    assert upsert(spark, [], [("a", "1")]) == [("a", "1", "new")]


def test_upsert_twice_equals_once(spark):
    t = spark.createDataFrame([("a", "1", "old")], TARGET)
    s = spark.createDataFrame([("a", "2"), ("b", "3")], SOURCE)
    ins = {"k": "k", "v": "v", "d": F.lit("new")}
    once = merge.merge_rows(t, s, "k", ["v"], ins)
    twice = merge.merge_rows(once, s, "k", ["v"], ins)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_duplicate_source_keys_are_refused(spark):
    s = spark.createDataFrame([("a", "1"), ("a", "2"), (None, "x"), (None, "y")], SOURCE)
    with pytest.raises(ValueError):
        merge.check_unique_keys(s, "k")
    merge.check_unique_keys(s.where("k IS NULL"), "k")


FEED = "CompanyName string, ContactName string, ContactTitle string, FullAddress struct<Address:string,City:string,Country:string,PostalCode:bigint,Region:string>, Phone string, _CustomerID string, _change_type string, _commit_version bigint, _commit_timestamp timestamp"


def test_latest_by_key_prefers_version_then_values(spark):
    ts = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [
        ("B", None, None, None, None, "k1", "insert", 2, ts),
        ("A", None, None, None, None, "k1", "insert", 2, ts),
        (None, None, None, None, None, "k1", "insert", 2, ts),
        ("Z", None, None, None, None, "k1", "insert", 3, ts),
        ("Y", None, None, None, None, "k2", "insert", 1, ts),
        ("X", None, None, None, None, None, "insert", 1, ts),
        ("W", None, None, None, None, None, "insert", 5, ts),
    ]
    df = spark.createDataFrame(rows, FEED)
    got = {r["_CustomerID"]: r["CompanyName"] for r in latest_by_key(df, ["_CustomerID"]).collect()}
    assert got == {"k1": "Z", "k2": "Y", None: "W"}
    older = df.where("_commit_version = 2")
    got2 = {r["_CustomerID"]: r["CompanyName"] for r in latest_by_key(older, ["_CustomerID"]).collect()}
    assert got2 == {"k1": None}


def test_drop_change_columns_is_idempotent(spark):
    df = spark.createDataFrame([], FEED)
    once = drop_change_columns(df)
    assert drop_change_columns(once).columns == once.columns
    assert "_change_type" not in once.columns and len(once.columns) == 6


def test_lineage_keep_and_overwrite(spark):
    df = spark.createDataFrame([("a", None, "src", "old")], "k string, meta_original_source string, meta_source_table string, meta_pipeline_name string")
    run = dt.datetime(2026, 4, 1, tzinfo=UTC)
    out = lineage.with_lineage(df, run_ts=run, original_source="kafka", source_table="t", pipeline_name="p", classification="Public")
    r = out.first()
    assert r["meta_original_source"] is None
    assert r["meta_source_table"] == "src"
    assert r["meta_pipeline_name"] == "p"
    assert r["meta_data_classification"] == "Public" and r["meta_pii_flag"] is False
    assert out.columns[-1] == "meta_source_file_path"


def test_invalid_classification_is_refused(spark):
    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError):
        lineage.with_lineage(df, run_ts=dt.datetime(2026, 4, 1, tzinfo=UTC), classification="Secret")


def test_run_date_replaces_in_place(spark):
    df = spark.createDataFrame([("a", "2025-01-01", "x")], "k string, Date string, z string")
    out = lineage.with_run_date(df, dt.datetime(2026, 4, 1, 0, 30, tzinfo=UTC))
    assert out.columns == ["k", "Date", "z"] and out.first()["Date"] == "2026-04-01"
    added = lineage.with_run_date(df.drop("Date"), dt.datetime(2026, 3, 31, 23, 30, tzinfo=UTC))
    assert added.columns[-1] == "Date" and added.first()["Date"] == "2026-03-31"


def test_unfinished_publish_is_completed(spark, tmp_path):
    from sluice.sources import tables as tb

    spec = tb.TableSpec("t", spark.createDataFrame([], TARGET).schema, str(tmp_path / "t"), ("d",))
    tb.create(spark, spec)
    tb.append(spark.createDataFrame([("a", "1", "x"), ("b", "2", "y")], TARGET), spec)
    staging = str(tmp_path / "staging")
    spark.createDataFrame([("a", "9", "x")], TARGET).write.partitionBy("d").parquet(staging)
    tb._journal(spark, spec, staging, "staged")
    assert tb.finish_pending_publishes(spark, spec) == [staging]
    rows = sorted(tuple(r) for r in tb.read(spark, spec).collect())
    assert rows == [("a", "9", "x"), ("b", "2", "y")]
    assert tb.finish_pending_publishes(spark, spec) == []
