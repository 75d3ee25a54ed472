"""Layered upserts and merges under any condition, against plain versions. All rows are made up."""

import os
import random

import pytest
from pyspark.sql import types as T

from sluice.operators.merge import merge_on
from sluice.sources.keyed_tables import KeyedTable
from sluice.sources.tables import TableSpec, read

SCHEMA = T.StructType().add("shop", "string").add("bill", "integer").add("state", "string").add("day", "string")


def files(folder):
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet") and "/_" not in at}


def test_layers_equal_a_dictionary(spark, tmp_path):
    random.seed(1)
    table = KeyedTable(TableSpec("bills", SCHEMA, str(tmp_path / "bills"), ("day",)), ("shop", "bill"), ("state",)).create(spark)
    expected = {}
    for run in range(6):
        rows = {(random.choice("abc"), random.randint(1, 9)): random.choice(["x", None, f"s{run}"]) for _ in range(run * 2)}
        source = spark.createDataFrame([(*key, state, f"d{run}") for key, state in rows.items()], SCHEMA)
        assert table.append_changes(spark, source) == len(rows)
        if run % 2:  # A run repeated after a stop changes nothing.
            table.append_changes(spark, source)
        for key, state in rows.items():
            expected[key] = (state, expected.get(key, (None, f"d{run}"))[1])
        if run == 3:
            before = files(tmp_path / "bills")
            touched = table.fold(spark, str(tmp_path / f"fold{run}"))
            assert {day for _, day in expected.values()} == set(touched) and not before
        assert {(r.shop, r.bill): (r.state, r.day) for r in table.read(spark).collect()} == expected
    before = files(tmp_path / "bills")
    touched = table.fold(spark, str(tmp_path / "last"))
    assert {(r.shop, r.bill): (r.state, r.day) for r in read(spark, table.spec).collect()} == expected
    kept = {f for f in before if f.split("day=")[1].split("/")[0] not in touched}
    assert kept <= set(files(tmp_path / "bills"))
    with pytest.raises(Exception, match="has no key"):
        table.append_changes(spark, spark.createDataFrame([(None, 1, "x", "d")], SCHEMA))


CONDITIONS = {
    "tgt.k = src.k AND src.at > tgt.at": lambda t, s: t[0] is not None and t[0] == s[0] and s[1] > t[1],
    "tgt.at >= src.at AND tgt.at < src.at + 5": lambda t, s: s[1] <= t[1] < s[1] + 5,
}


@pytest.mark.parametrize("condition", CONDITIONS)
def test_merge_under_a_condition_equals_all_pairs(spark, tmp_path, condition):
    random.seed(2)
    target = [(random.choice([*range(9), None]), random.randint(0, 60), "old") for _ in range(60)] + [(1, 7, "old")] * 2
    source = [(k, 5 * k + 20, f"new{k}") for k in range(12)]
    kind = "k int, at int, v string"
    spark.createDataFrame(target, kind).repartition(3).write.parquet(str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    got = merge_on(stored, spark.createDataFrame(source, kind), condition, {"v": "src.v"}, {"k": "src.k", "at": "src.at", "v": "upper(src.v)"})
    holds = CONDITIONS[condition]
    expected, used = [], set()
    for t in target:
        met = [s for s in source if holds(t, s)]
        used.update(met)
        expected.append((t[0], t[1], met[0][2]) if met else t)
    expected += [(k, at, v.upper()) for k, at, v in source if (k, at, v) not in used]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_two_source_rows_for_one_target_row_are_refused(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").write.parquet(str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(Exception, match="2 source rows match one target row"):
        merge_on(stored, source, "tgt.k = src.k", {"v": "src.v"}, {}).collect()
