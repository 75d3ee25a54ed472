"""Attribute columns that come while profiles are streamed. All profiles are made up."""

import datetime as dt

import pytest

from sluice import schemas
from sluice.plans import profile_stream as ps
from sluice.sources.tables import read_source

from tests.compare import assert_same, duck


def profiles(spark, *rows):
    day = lambda d: dt.datetime(2026, 1, d, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, None, None, None, None, None, attributes, day(d)) for i, d, attributes in rows], schemas.PROFILES)


def test_new_attributes_become_columns_and_a_replay_changes_nothing(spark, tmp_path):
    table = ps.AttributeTable(str(tmp_path / "flat")).create(spark)
    assert table.report(spark).collect() == []
    batches = [
        profiles(spark, (1, 1, {"tier": "a", "a.b": ""}), (2, 1, None)),
        profiles(spark, (3, 2, {"Tier": "b", "tier": None})),
        profiles(spark, (4, 3, {"x -> y": None, "tier": "c"}), (5, 3, {})),
    ]
    expected = {("tier", "2026-01-01", 2), ("a.b", "2026-01-01", 1), ("Tier", "2026-01-02", 1), ("x -> y", "2026-01-03", 0)}
    for batch_id in (0, 1, 1, 2, 0, 2):
        table.write_batch(batches[batch_id], batch_id)
    assert {tuple(r) for r in table.report(spark).collect()} == expected
    rows = {r[0]: tuple(r)[1:] for r in table.read(spark).collect()}
    # Columns in the order they came: a.b, tier, Tier, x -> y.
    assert rows == {1: ("", "a", None, None), 2: (None,) * 4, 3: (None, None, "b", None), 4: (None, "c", None, None), 5: (None,) * 4}


def test_stream_goes_on_from_its_checkpoint(spark, tmp_path):
    place = lambda name: str(tmp_path / name)
    table = ps.AttributeTable(place("flat")).create(spark)
    for run, rows in enumerate(([(1, 2, {"b": "1"}), (2, 1, {"a": "1"})], [(3, 3, {"c": "1", "a": "2"})])):
        ps.land_by_day(profiles(spark, *rows), place("landed"), place(f"days{run}"))
        ps.follow_profiles(spark, place("landed"), table, place("checkpoint"))
    assert [tuple(r) for r in table.report(spark).collect()] == [("a", "2026-01-01", 2), ("b", "2026-01-02", 1), ("c", "2026-01-03", 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_load_matches_expected_sql(spark, data_dir, tmp_path, scale):
    table = ps.AttributeTable(str(tmp_path / "flat")).create(spark)
    table.write_batch(read_source(spark, f"{data_dir}/{scale}", "customer_profiles"), 0)
    assert_same(table.report(spark), duck(f"{data_dir}/{scale}"), ps.ATTRIBUTE_COLUMNS_SQL)
