"""Trimming old history and withdrawing commits: nothing is lost, and a second run changes nothing."""

from collections import Counter

from sluice import schemas
from sluice.plans import customer_load as load
from sluice.plans import raw_history as rh
from sluice.session import work_dir
from sluice.sources.tables import read, read_source

from tests.compare import spark_rows


def test_trimmed_rows_are_archived(spark, data_dir):
    source, work = f"{data_dir}/sf0.001", work_dir(spark, "test_trim")
    raw, archive = rh._raw_history(spark, source, work)
    columns = schemas.CHANGE_FEED.fieldNames()
    rows = lambda spec: Counter(spark_rows(read(spark, spec).select(columns)))
    before = rows(raw)
    assert rh.trim_history(spark, raw, archive, 1080, work)
    left, archived = rows(raw), rows(archive)
    assert archived and left + archived == before
    assert rh.trim_history(spark, raw, archive, 1080, f"{work}/again") == []
    assert rows(raw) == left and rows(archive) == archived


def test_withdrawing_twice_is_withdrawing_once(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    work, processed, control = load.customer_tables(spark, source, "test_withdraw")
    raw, withdrawn = rh._raw_history(spark, source, work)
    undo, cursor = rh.load_with_undo(spark, read(spark, raw).drop(rh.DAY), processed, control, load.RUN_TS, work)
    run = lambda n, first, last: rh.withdraw_commits(
        spark, raw, processed, undo, cursor, withdrawn, first, last, load.RUN_TS, f"{work}/{n}")
    loaded = Counter(spark_rows(read(spark, processed)))
    assert run(0, 5000, 6000) == [] and Counter(spark_rows(read(spark, processed))) == loaded
    assert run(1, 1800, 1967)
    repaired = Counter(spark_rows(read(spark, processed)))
    assert repaired != loaded
    assert run(2, 1800, 1967) == [] and Counter(spark_rows(read(spark, processed))) == repaired
    feed = read_source(spark, source, "raw_customer_feed")
    assert read(spark, withdrawn).count() == feed.where("_commit_version BETWEEN 1800 AND 1967").count()
    assert read(spark, raw).count() + read(spark, withdrawn).count() == feed.count()
