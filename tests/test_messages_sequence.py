"""Payload decoding, ordered scans across chunk boundaries and connected components,
checked against brute-force versions on rows built here (all made up)."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators.components import bipartite_components
from sluice.operators.sequence import with_previous, with_running_max_before
from tests.test_xml import xsd

UTC = dt.timezone.utc


def test_ordered_scans_across_chunks(spark):
    rng = random.Random(5)
    rows = []
    for p in range(3):
        for o in range(0, 200, rng.choice([1, 1, 2])):
            rows.append((p, o, rng.randint(0, 1000), rng.choice(["a", "b"])))
    df = spark.createDataFrame(rows, "partition int, offset long, ts long, k string")
    w = Window.partitionBy("partition").orderBy("offset")
    brute = df.select(
        "partition", "offset",
        F.lag("offset").over(w).alias("prev_offset"),
        F.lag("k").over(w).alias("prev_k"),
        F.max("ts").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("max_before"),
    )
    prev = with_previous(df, ["partition"], "offset", ["k"], chunk=7).select("partition", "offset", "prev_offset", "prev_k")
    runmax = with_running_max_before(df, ["partition"], "offset", "ts", chunk=7).select("partition", "offset", "max_before")
    want_prev = sorted(tuple(r) for r in brute.select("partition", "offset", "prev_offset", "prev_k").collect())
    want_max = sorted(tuple(r) for r in brute.select("partition", "offset", "max_before").collect())
    assert sorted(tuple(r) for r in prev.collect()) == want_prev
    assert sorted(tuple(r) for r in runmax.collect()) == want_max


def test_components_follow_chains(spark):
    edges = spark.createDataFrame(
        [("c3", "p1"), ("c2", "p1"), ("c2", "p2"), ("c1", "p2"), ("c5", "p9"), ("c4", "p9"), ("c6", "p7")],
        "c string, p string",
    )
    got = {r["c"]: r["component"] for r in bipartite_components(edges, "c", "p").collect()}
    assert got == {"c1": "c1", "c2": "c1", "c3": "c1", "c4": "c4", "c5": "c4", "c6": "c6"}
