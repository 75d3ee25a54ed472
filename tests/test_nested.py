"""Flattening structs, arrays and maps. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from sluice.operators.nested import distinct_names, flat_row_count, flatten
from sluice.plans import profiles


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_one_level_of_a_struct(spark):
    df = spark.createDataFrame(
        [("k7", (3, ("oak", 2.5))), ("k8", None)], "tag string, box struct<n:int, lid:struct<wood:string, cm:double>>"
    )
    out = flatten(df, only="box", levels=1)
    assert out.columns == ["tag", "box.n", "box.lid"]
    assert values(out.select("tag", "`box.n`")) == [("k7", 3), ("k8", None)]


def test_map_keys_are_found_or_given(spark):
    df = spark.createDataFrame([(1, {"zinc": 4, "iron": 9}), (2, {"iron": 1}), (3, {}), (4, None)], "id int, ore map<string,int>")
    found = flatten(df)
    assert found.columns == ["id", "ore->iron", "ore->zinc"]
    assert values(found) == [(1, 9, 4), (2, 1, None), (3, None, None), (4, None, None)]
    assert flatten(df, map_keys_by_column={"ore": ["zinc"]}).columns == ["id", "ore->zinc"]
    assert flatten(df.where("id > 2")).columns == ["id"]


def test_names_that_differ_in_case_survive_a_write(spark, tmp_path):
    df = spark.createDataFrame([({"lane": "n", "Lane": "N", "LANE": "x"},)], "m map<string,string>")
    flatten(df).write.parquet(str(tmp_path / "flat"))
    back = spark.read.parquet(str(tmp_path / "flat"))
    assert back.columns == ["m->LANE", "m->Lane_2", "m->lane_3"]
    assert values(back) == [("x", "N", "n")]
    assert distinct_names(["a", "A_2", "A", "a"]) == ["a", "A_2", "A_3", "a_4"]


def test_arrays_multiply_and_keep_empty_rows(spark):
    rows = [("p", ["u", "v"], [[7], [8, 9]]), ("q", [], None), ("r", None, [None])]
    df = spark.createDataFrame(rows, "id string, xs array<string>, yy array<array<int>>")
    out = flatten(df, with_index=True)
    assert out.columns == ["id", "xs_index", "xs[]", "yy_index", "yy[]_index", "yy[][]"]
    expected = [("p", i, x, j, k, y) for i, x in enumerate("uv") for j, k, y in ((0, 0, 7), (1, 0, 8), (1, 1, 9))]
    assert values(out) == sorted([*expected, ("q", None, None, None, None, None), ("r", None, None, 0, None, None)], key=repr)


def test_keys_of_maps_inside_arrays(spark):
    df = spark.createDataFrame([(1, [({"red": 1},), ({"blue": 2},), None]), (2, None)], "id int, a array<struct<m:map<string,int>>>")
    out = flatten(df)
    assert out.columns == ["id", "a[].m->blue", "a[].m->red"]
    assert values(out) == [(1, 2, None), (1, None, 1), (1, None, None), (2, None, None)]


def test_many_map_keys(spark):
    from sluice.operators.nested import _Walk

    df = spark.range(12_000).select(F.create_map(F.concat(F.lit("k"), F.col("id")), F.lit(1)).alias("m"))
    assert len(_Walk(df, False, {}).keys_in(F.array("m"))) == 12_000


def test_sorted_columns_and_unknown_column(spark):
    df = spark.createDataFrame([(1, 2, 3)], "d int, C int, d_e int")
    assert flatten(df, sort_columns=True).columns == ["C", "d_e", "d"]
    with pytest.raises(ValueError):
        flatten(df, only="nothing")


def test_row_counts_are_predicted(spark):
    rows = [(["h", None], [("o", ["a", "b"]), ("o", None), None]), (None, []), ([], None), (["w"], [("o", [])])]
    df = spark.createDataFrame(rows, "phones array<string>, orders array<struct<order_ref:string, skus:array<string>>>")
    assert df.agg(F.sum(flat_row_count(F.col("phones"), F.col("orders")))).first()[0] == flatten(df).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles_are_written_and_read_back(spark, data_dir, tmp_path, folder):
    source = spark.read.parquet(f"{data_dir}/{folder}/customer_profiles.parquet").select("profile_id", "attributes").collect()
    for name in ("flatten_map", "flatten_all", "flatten_sorted_columns"):
        getattr(profiles, name)(spark, f"{data_dir}/{folder}").write.parquet(str(tmp_path / name))
        back = spark.read.parquet(str(tmp_path / name))
        upper, lower = "`attributes->Tier`", "`attributes->tier_2`"
        got = {r[0]: (r[1], r[2]) for r in back.select("profile_id", upper, lower).collect()}
        assert got == {r[0]: ((r[1] or {}).get("Tier"), (r[1] or {}).get("tier")) for r in source}
