"""Give "not modified" captures of a web crawl the content that they stand for.

A crawler that asks again for a page and hears "304 Not Modified" stores a
revisit without a body. The body is that of the latest earlier full response
for the same URL, provided that the validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields that a 304 response updates (RFC 9110, section 15.4.5).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """The URL without fragment and default port, with scheme and host in lower case and a path of at least "/"."""
    parts = [F.regexp_extract(url, r"^\s*([A-Za-z][A-Za-z0-9+.-]*://)([^/?#\s]*)([^#\s]*)", i) for i in (1, 2, 3)]
    scheme, host = F.lower(parts[0]), F.lower(parts[1])
    host = F.when(scheme == "http://", F.regexp_replace(host, ":80$", "")).when(
        scheme == "https://", F.regexp_replace(host, ":443$", "")).otherwise(host)
    path = F.when(F.startswith(parts[2], F.lit("/")), parts[2]).otherwise(F.concat(F.lit("/"), parts[2]))
    return F.when(scheme == "", F.trim(url)).otherwise(F.concat(scheme, host, path))


def _lowered(headers: str) -> Column:
    """Header map with names in lower case; the last one wins if names repeat."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>")))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(
        F.filter(entries, lambda e: e["key"] == n), -1)["value"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each revisit among records (record_id, url, time, kind, headers, body).

    kind is "response" for a full one and "revisit" for a 304; other rows
    count for nothing. Returns (record_id, url, time, state, response_id,
    headers, body) for each revisit. state is "resolved", "changed" if the
    ETag, or else Last-Modified, of both is known and differs, or "missing"
    if there is no earlier response; only the first has headers and a body.
    The response's headers take the revisit's values for UPDATED_HEADERS.

    Of responses at one time the one with the greatest record_id counts, and a
    response at the revisit's own time is not earlier. Records without url or
    time find nothing. record_ids of responses are expected to be unique; of
    repeated ones any copy is used. Further columns are left out.

    The search runs by URL and day, and a table of each URL's days links them,
    so that a URL which is asked for all the time is spread over many tasks.
    """
    r = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "kind", "time", F.col("url"), canonical_url(F.col("url")).alias("page"), _lowered("headers").alias("headers"))
    validators = F.struct("time", "record_id", F.col("headers")["etag"].alias("etag"),
                          F.col("headers")["last-modified"].alias("modified"))
    r = r.withColumn("day", F.to_date("time")).withColumn("full", F.when(F.col("kind") == "response", validators))
    in_day = Window.partitionBy("page", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    seconds = r.withColumn("time", F.unix_micros(F.col("time").cast("timestamp")))
    seconds = seconds.withColumn("earlier", F.max("full").over(in_day))
    days = r.where("full is not null and page is not null and day is not null").groupBy("page", "day").agg(F.max("full").alias("last"))
    # A day without responses still has to know the last one before it.
    every = r.where("page is not null and day is not null").select("page", "day").distinct().join(days, ["page", "day"], "left")
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    every = every.select("page", "day", F.max("last").over(before).alias("before"))
    asked = seconds.where("kind = 'revisit'").join(every, ["page", "day"], "left")
    asked = asked.withColumn("found", F.when(F.col("page").isNotNull() & F.col("day").isNotNull(), F.coalesce("earlier", "before")))

    def plain(tag: Column) -> Column:
        return F.regexp_replace(tag, "^W/", "")

    etag, modified = F.col("headers")["etag"], F.col("headers")["last-modified"]
    agree = F.coalesce(plain(etag) == plain(F.col("found.etag")), modified == F.col("found.modified"), F.lit(True))
    state = F.when(F.col("found").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    asked = asked.select("record_id", "url", F.timestamp_micros("time").alias("time"), state.alias("state"),
                         F.col("found.record_id").alias("response_id"), F.col("headers").alias("news"))
    bodies = records.where("kind = 'response'").select(F.col("record_id").alias("id"), _lowered("headers").alias("old"), "body")
    bodies = bodies.dropDuplicates(["id"])
    both = asked.join(bodies, (F.col("response_id") == F.col("id")) & (F.col("state") == "resolved"), "left")
    news = F.map_filter("news", lambda k, v: k.isin(*UPDATED_HEADERS))
    kept = F.map_filter("old", lambda k, v: ~F.array_contains(F.map_keys(news), k))
    return both.select("record_id", "url", "time", "state", "response_id",
                       F.when(F.col("state") == "resolved", F.map_concat(kept, news)).alias("headers"), "body")
