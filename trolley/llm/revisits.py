"""Resolve "not modified" captures of web pages to the full response that they stand for.

A crawler that asks again for a page it knows may get status 304 and no body.  Such a capture stands for the latest
earlier full response of the same page, if the two agree on a validator.  It gets that response's body and headers,
with those headers renewed that a 304 response may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trolley.llm.ranks import ranked
from trolley.session import cut_lineage

# Header fields that a 304 response carries to update the stored response (RFC 9110, section 15.4.5), and Last-Modified.
RENEWED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
SLICE_ROWS = 10_000


def canonical_url(url: Column) -> Column:
    """A key for all spellings of a page's address.

    Drops the scheme, ``www.``, default ports, the fragment, tracking parameters and an ending slash; the host is
    lower-cased.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"(?i)^https?://(www\.)?", "")
    bare = F.regexp_replace(bare, r"(?i)(?<=[?&])(utm_[a-z]+|ref|gclid|fbclid)=[^&]*(&|$)", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/?[?&]*$", ""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Give every 304 capture the response that it stands for.

    Takes ``capture_id`` (unique), ``url``, ``captured_at``, ``status``, ``headers`` (names in lower case) and
    ``body``.  Returns a row for each capture with ``page`` (the canonical URL), ``outcome``, ``base_id``, and the
    ``headers`` and ``body`` it has now.  Outcomes: ``full`` (status 200), ``resolved``, ``no_response`` (no earlier
    full response), ``changed`` (validators differ), ``no_validator`` (none that both have) and ``other`` (any other
    status, or none).  Captures without URL or time resolve to nothing.

    Captures are sorted by page and time as a whole and worked on in slices of that order, so a page with any number of
    captures is spread over tasks; what a slice needs from earlier ones is the last full response before it.
    """
    etag = F.regexp_replace(F.col("headers")["etag"], r"^W/", "")
    slim = captures.select("capture_id", canonical_url(F.col("url")).alias("page"), "captured_at", "status", etag.alias("etag"), F.col("headers")["last-modified"].alias("modified"))
    ordered = ranked(slim, "page", "captured_at", "capture_id", name="place").withColumn("slice", F.floor(F.col("place") / SLICE_ROWS))
    is_full = (F.col("status") == 200) & F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(is_full, F.struct("place", "page", "capture_id", "etag", "modified"))
    ordered = cut_lineage(ordered.withColumn("response", response))
    last = ordered.groupBy("slice").agg(F.max("response").alias("last"))  # one row for each slice
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("slice", F.max("last").over(before).alias("carried"))
    earlier = Window.partitionBy("slice").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.last("response", ignorenulls=True).over(earlier), "carried")
    found = ordered.join(carried, "slice").withColumn("base", base)
    outcome = (
        F.when(F.col("status") == 200, "full")
        .when(F.coalesce(F.col("status") != 304, F.lit(True)), "other")
        .when(F.coalesce((F.col("base.page") != F.col("page")) | F.col("captured_at").isNull(), F.lit(True)), "no_response")
        .when(F.coalesce(F.col("etag") == F.col("base.etag"), F.col("modified") == F.col("base.modified")), "resolved")
        .when(F.coalesce(F.col("etag") != F.col("base.etag"), F.col("modified") != F.col("base.modified")), "changed")
        .otherwise("no_validator")
    )
    found = found.select("capture_id", "page", outcome.alias("outcome"), F.col("base.capture_id").alias("base_id"))
    is_resolved = F.col("outcome") == "resolved"
    found = cut_lineage(found.withColumn("base_id", F.when(is_resolved, F.col("base_id"))))

    own = captures.select("capture_id", "headers", "body")
    stored = captures.select(F.col("capture_id").alias("base_id"), F.col("headers").alias("kept"), F.col("body").alias("kept_body"))
    renewed = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda name, _: name.isin(RENEWED))
    kept = F.map_filter("kept", lambda name, _: ~F.map_contains_key(renewed, name))
    resolved = found.where(is_resolved).join(own.drop("body"), "capture_id").join(stored, "base_id")
    columns = "capture_id", "page", "outcome", "base_id"
    return (
        found.where(~is_resolved).join(own, "capture_id").select(*columns, "headers", "body")
        .union(resolved.select(*columns, F.map_concat(kept, renewed), "kept_body"))
    )
