"""The customer copy kept through a topic: replays, tombstones and offsets, on small made-up rows."""

from pyspark.sql import functions as F

from sluice.plans import replica
from sluice.sources.tables import create, read


def test_batches_in_any_order_and_replayed(spark, tmp_path):
    rows = [("a", "1", 0), ("a", None, 1), ("b", "1", 2), ("a", "2", 3), ("b", None, 4), ("c", "", 5)]
    messages = spark.createDataFrame(rows, "key string, value string, offset bigint").select(F.col("key").cast("binary"), F.col("value").cast("binary"), "offset")
    table = create(spark, replica.copy_table(str(tmp_path / "copy")))
    # The later messages come first, and each batch comes twice.
    for batch_id, part in enumerate(("offset > 2", "offset <= 2")):
        for attempt in range(2):
            replica.apply_messages(spark, messages.where(part), batch_id, table, str(tmp_path / f"work{attempt}"))
    got = sorted((r["_CustomerID"], r["value"], r["messages"]) for r in read(spark, table).collect())
    assert got == [("a", "2", 3), ("b", None, 2), ("c", "", 1)]
