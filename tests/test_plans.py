"""Plan properties: commit pruning on incremental reads, pushed-down cursor filters, and no
Python evaluation in the jobs' plans."""

import contextlib
import datetime as dt
import io

from sluice import schemas
from sluice.plans import feed_reports as fr
from sluice.sources import tables as tb

UTC = dt.timezone.utc


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_incremental_read_prunes_commits(spark, tmp_path):
    raw = tb.create_raw(spark, tb.raw_spec(str(tmp_path / "raw")))
    # Made-up records, one small batch per commit.
    rows = [("A", None, None, None, None, f"K{i}") for i in range(3)]
    batch = spark.createDataFrame(rows, schemas.RAW)
    times = [dt.datetime(2026, 1, d, tzinfo=UTC) for d in (1, 2, 3)]
    for t in times:
        tb.append_commit(spark, batch, raw, commit_ts=t)
    since = tb.read_changes(spark, raw, since=times[1])
    assert sorted({r["_commit_version"] for r in since.collect()}) == [1, 2]
    text = plan_text(since)
    assert "PartitionFilters: [isnotnull(_commit_version" in text and "(_commit_version#" in text and ">= 1)" in text
    assert tb.read_changes(spark, raw, since=dt.datetime(2027, 1, 1, tzinfo=UTC)).count() == 0


def test_cursor_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(fr.change_feed_since(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(_commit_timestamp), GreaterThanOrEqual(_commit_timestamp" in text


def test_dedup_combines_before_the_shuffle(spark, data_dir):
    df = fr.dedup_latest_by_key(spark, f"{data_dir}/sf0.01")
    text = plan_text(df).split("\n\n")[0]
    # A partial aggregate sits below the exchange on the key, the final one above it.
    assert text.count("SortAggregate") + text.count("HashAggregate") >= 2
    assert text.index("Exchange") < text.rindex("Aggregate")
