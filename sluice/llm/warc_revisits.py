"""Resolution of "not modified" captures in web archives.

A crawler that gets "304 Not Modified" stores a revisit record without a body. The page it stands
for is the latest earlier full response of the same canonical URL. This module finds it (an as-of
join), checks that the validators agree, and merges the headers as an HTTP cache would.

The search for the latest earlier response works by day: the responses of each URL and day are
reduced to one before days are put in order, so a URL captured very often is spread over many
tasks.

Defined results: a revisit without an earlier response is ``unmatched``; one whose ETag or
Last-Modified differs is ``changed``; both keep their own headers and have no payload. A response
at the same instant is not earlier. Records without URL or time are never matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields that a 304 response may not change in the stored response.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """One form for all spellings of a URL: no scheme, ``www.``, default port, fragment or final
    slash, a lower-case host, and query fields in order."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    host = F.regexp_replace(host, r"^www\d*\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))


def header_map(headers: Column) -> Column:
    """A header block as a map of lower-case names; repeated fields are joined by commas."""
    lines = F.filter(F.split(F.coalesce(headers, F.lit("")), r"\r?\n"), lambda line: line.rlike(r"^[^\s:]+:"))
    field = lambda line: F.struct(
        F.lower(F.substring_index(line, ":", 1)).alias("name"), F.trim(F.regexp_replace(line, r"^[^:]*:", "")).alias("value"))
    fields = F.transform(lines, field)
    names = F.array_distinct(F.transform(fields, lambda f: f["name"]))
    values = F.transform(names, lambda n: F.array_join(F.transform(F.filter(fields, lambda f: f["name"] == n), lambda f: f["value"]), ", "))
    return F.map_from_arrays(names, values)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit with the response it stands for.

    ``records``: ``record_id`` (string), ``kind`` (``response`` or ``revisit``), ``url``,
    ``captured_at``, ``headers`` (text block) and ``payload``. Returns ``record_id``, ``url``,
    ``captured_at``, ``status`` (``resolved``, ``changed`` or ``unmatched``), ``refers_to``,
    ``headers`` (merged map) and ``payload``. A record delivered several times gives one result.
    """
    captures = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "kind", "url", "captured_at", canonical_url(F.col("url")).alias("page"), F.to_date("captured_at").alias("day"))
    response = F.when(F.col("kind") == "response", F.struct("captured_at", "record_id"))
    daily = captures.where("kind = 'response'").groupBy("page", "day").agg(F.max(F.struct("captured_at", "record_id")).alias("latest"))
    # The latest response before each day on which the page was captured.
    days = captures.select("page", "day").distinct().join(daily, ["page", "day"], "left")
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("page", "day", F.max("latest").over(before).alias("carried"))
    micros = F.unix_micros("captured_at")
    earlier = Window.partitionBy("page", "day").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    found = (
        captures.withColumn("same_day", F.max(response).over(earlier))
        .where("kind = 'revisit'")
        .join(carried, ["page", "day"], "left")
        .select("record_id", F.coalesce("same_day", "carried")["record_id"].alias("candidate"))
        .dropDuplicates(["record_id"])
    )
    stored = records.where("kind = 'response'").select(
        F.col("record_id").alias("candidate"), F.col("headers").alias("stored_headers"), F.col("payload").alias("stored_payload"))
    # The join deals these rows by the same key.
    stored = stored.dropDuplicates(["candidate"])
    revisits = records.where("kind = 'revisit'").select("record_id", "url", "captured_at", "headers").dropDuplicates(["record_id", "url", "captured_at"])
    revisits = revisits.withColumn("own", header_map(F.col("headers"))).drop("headers")
    joined = revisits.join(found, "record_id", "left").join(stored, "candidate", "left").withColumn("old", header_map(F.col("stored_headers")))
    tag = lambda headers: F.regexp_replace(F.col(headers)["etag"], "^W/", "")
    differs = F.coalesce(tag("own") != tag("old"), F.col("own")["last-modified"] != F.col("old")["last-modified"], F.lit(False))
    status = F.when(F.col("stored_headers").isNull() & F.col("candidate").isNull(), "unmatched").when(differs, "changed").otherwise("resolved")
    news = F.map_filter("own", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.array_contains(F.map_keys(news), name)), news)
    resolved = F.col("status") == "resolved"
    return joined.withColumn("status", status).select(
        "record_id", "url", "captured_at", "status",
        F.when(resolved, F.col("candidate")).alias("refers_to"),
        F.when(resolved, merged).otherwise(F.col("own")).alias("headers"),
        F.when(resolved, F.col("stored_payload")).alias("payload"),
    )
