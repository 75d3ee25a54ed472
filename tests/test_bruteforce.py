"""The XML and payload jobs against plain-Python versions of the same rules, per record."""

import datetime as dt

import duckdb
import pytest

from sluice import schemas
from sluice.plans import topic_reports as tr
from tests import bruteforce as bf


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, data_dir):
    return f"{data_dir.rstrip('/')}/{request.param}"


def _row(r):
    addr = r["FullAddress"]
    return tuple(
        (tuple(addr[f] for f in bf.ADDRESS_FIELDS) if addr is not None else None) if c == "FullAddress" else r[c]
        for c in schemas.RAW_COLUMNS
    )


def test_payload_decoding_matches_rules(spark, source):
    msgs = duckdb.sql(f'SELECT "partition", "offset", value FROM read_parquet(\'{source}/topic_messages.parquet\')').fetchall()
    expected = {(p, o): bf.decode_payload(v) for p, o, v in msgs}
    got = {}
    for r in tr.message_decode(spark, source).collect():
        got[(r["partition"], r["offset"])] = (r["format"], _row(r) if r["format"] != "invalid" else None)
    assert len(got) == len(expected)
    wrong = [k for k in expected if expected[k] != got[k]]
    assert not wrong, [(k, expected[k], got[k]) for k in wrong[:3]]


def _files(source):
    return duckdb.sql(
        f"SELECT file_id, path, landed_at, body FROM read_parquet('{source}/xml_files.parquet')"
    ).fetchall()


def test_row_to_json_round_trip(spark, source):
    import json

    from sluice.plans import feed_reports as fr

    feed = {}
    for r in fr.row_to_json(spark, source).collect():
        v = json.loads(r["value"])
        assert all(x is not None for x in v.values())
        assert r["key"] == v.get("_CustomerID")
        feed[r["value"]] = feed.get(r["value"], 0) + 1
    n = duckdb.sql(f"SELECT count(*) FROM read_parquet('{source}/raw_customer_feed.parquet')").fetchall()[0][0]
    assert sum(feed.values()) == n


def test_approximate_queries_within_bounds(spark, source):
    from sluice.plans import feed_reports as fr

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW f AS SELECT * FROM read_parquet('{source}/raw_customer_feed.parquet')")
    exact = dict(con.execute(
        "SELECT CAST(timezone('UTC', _commit_timestamp) AS DATE), count(DISTINCT _CustomerID) FROM f GROUP BY 1"
    ).fetchall())
    for r in fr.approx_distinct_customers_by_day(spark, source).collect():
        e = exact[r["day"]]
        assert abs(r["customers"] - e) <= 0.05 * e
    assert len(exact) == fr.approx_distinct_customers_by_day(spark, source).count()

    codes = sorted(x for (x,) in con.execute("SELECT FullAddress.PostalCode FROM f WHERE FullAddress.PostalCode IS NOT NULL").fetchall())
    n = len(codes)
    for r in fr.approx_postal_code_quantiles(spark, source).collect():
        lo = next(i for i, c in enumerate(codes) if c == r["value"])
        hi = max(i for i, c in enumerate(codes) if c == r["value"])
        assert lo - 0.01 * n <= r["q"] * n <= hi + 1 + 0.01 * n

    total = con.execute("SELECT count(*) FROM f").fetchall()[0][0]
    counts = dict(con.execute("SELECT _CustomerID, count(*) FROM f WHERE _CustomerID IS NOT NULL GROUP BY 1").fetchall())
    got = {r["_CustomerID"]: r["rows_estimate"] for r in fr.approx_top_customers(spark, source).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total and abs(v - counts[k]) <= 0.005 * total for k, v in got.items())


def test_schema_drift_matches_rules(spark, source):
    msgs = duckdb.sql(f'SELECT "timestamp", value FROM read_parquet(\'{source}/topic_messages.parquet\')').fetchall()
    want = {}
    for ts, v in msgs:
        for name in bf.drift_fields(v):
            n, first = want.get(name, (0, ts))
            want[name] = (n + 1, min(first, ts))
    got = {r["field_name"]: (r["messages"], r["first_seen"]) for r in tr.schema_drift_fields(spark, source).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    utc = dt.timezone.utc
    assert all(got[k][1].replace(tzinfo=None) == want[k][1].astimezone(utc).replace(tzinfo=None) for k in want)
