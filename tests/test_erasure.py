"""Erasing keys from stored tables and publishing with offsets, on small made-up rows."""
from pyspark.sql import types as T

from sluice.operators.nested import flatten
from sluice.sources import tables as tb


def test_only_partitions_that_hold_the_keys_change(spark, tmp_path):
    schema = T.StructType.fromDDL("id string, n int, day string")
    spec = tb.create(spark, tb.TableSpec("t", schema, str(tmp_path / "t"), ("day",)))
    rows = [("a", 1, "d1"), ("b", 2, "d1"), ("b", 2, "d1"), ("a", 3, "d2"), (None, 4, "d3"), ("c", 5, "d3")]
    tb.append(spark.createDataFrame(rows, schema), spec)
    files = lambda: {p for p in (tmp_path / "t" / "day=d3").glob("*.parquet")}
    before = files()
    keys = spark.createDataFrame([("a",), ("none",)], "id string")
    assert tb.erase_keys(spark, spec, keys, str(tmp_path / "s1")) == ["d1", "d2"]
    left = sorted(map(tuple, tb.read(spark, spec).collect()), key=str)
    assert left == sorted([r for r in rows if r[0] != "a"], key=str)
    assert files() == before
    assert tb.erase_keys(spark, spec, keys, str(tmp_path / "s2")) == []


def test_no_keys_given_for_a_map_means_no_columns(spark):
    rows = spark.sql("SELECT 1 AS id, map('a', 1) AS m")
    assert flatten(rows, map_keys_by_column={"m": []}).columns == ["id"]
