"""Commit times, unfinished publishes, trailing text in payloads and long chains."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.json import json_record
from sluice.operators.components import connected_components
from sluice.operators.merge import merge_rows, source_value
from sluice.sources import tables as tb


def test_commit_times_outside_utc(spark, tmp_path):
    raw = tb.create_raw(spark, tb.raw_spec(str(tmp_path / "raw")))
    row = spark.createDataFrame([("Made-up Ltd",)], "CompanyName string")
    zone = os.environ.get("TZ", "UTC")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    try:
        for _ in range(3):
            before = time.time()
            tb.append_commit(spark, row, raw)
            last = tb.commit_log(spark, raw).agg(F.max(F.unix_micros("commit_timestamp"))).first()[0] / 1e6
            assert before - 1 <= last <= time.time() + 1
    finally:
        os.environ["TZ"] = zone
        time.tzset()


def test_a_replayed_publish_cut_short_is_finished(spark, tmp_path, monkeypatch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.StringType())])
    spec = tb.create(spark, tb.TableSpec("t", schema, str(tmp_path / "t"), ("day",)))
    add = lambda i: lambda now: now.union(spark.createDataFrame([(i, "d1")], schema))
    staging = str(tmp_path / "staging")
    tb.rewrite_partitions(spark, spec, ["d1"], add(1), staging)
    publish = tb.overwrite_partitions

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    monkeypatch.setattr(tb, "overwrite_partitions", stopped)
    with pytest.raises(KeyboardInterrupt):
        tb.rewrite_partitions(spark, spec, ["d1"], add(2), staging)
    monkeypatch.setattr(tb, "overwrite_partitions", publish)
    tb.rewrite_partitions(spark, spec, ["d1"], add(3), str(tmp_path / "next"))
    assert sorted(r.id for r in tb.read(spark, spec).collect()) == [1, 2, 3]


@pytest.mark.parametrize("tail", ["", " ", " trailing", ' {"_CustomerID":"C2"}', "]", "}", ',"x":1', ",2"])
def test_text_after_a_json_record(spark, tail):
    df = spark.createDataFrame([('{"_CustomerID":"C1"}' + tail,)], "t string")
    assert df.select(json_record(F.col("t"))[0]).first()[0] == (not tail.strip())


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    found = connected_components(chain, "id", "next").collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def test_upsert_on_two_key_columns(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("a", 2, "old")], "shop string, bill int, state string")
    source = spark.createDataFrame([("a", 2, "new"), ("b", 2, "new")], "shop string, bill int, state string")
    out = merge_rows(target, source, ["shop", "bill"], ["state"], {c: source_value(c) for c in target.columns})
    assert sorted(map(tuple, out.collect())) == [("a", 1, "old"), ("a", 2, "new"), ("b", 2, "new")]
