"""Not-modified revisits of a web archive, resolved to the responses they stand for.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Its page is the latest earlier full response of the same canonical URL, provided
that the validators agree, with those headers of the revisit that may update it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Captures of one URL are searched an hour at a time, so a URL that fills much of the
# archive is spread over as many tasks as it has hours.
SLICE_SECONDS = 3600

# Headers that describe the stored body or one connection; a revisit does not update them.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def canonical_url(url: str | Column) -> Column:
    """A URL without scheme, "www.", default port, fragment and tracking parameters, its host in
    lower case and its parameters sorted."""
    bare = F.regexp_replace(F.trim(url), r"^(?i:https?)://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1)
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda part: ~part.rlike("^(utm_.*)?$")))
    return F.concat(
        host,
        F.when(path == "", "/").otherwise(path),
        F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""),
    )


def _header(headers: Column, name: str) -> Column:
    """Value of the first header of that name, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _merged(stored: Column, newer: Column) -> Column:
    """Stored headers, with those of a revisit that may replace or join them."""
    updates = F.filter(newer, lambda h: h["name"].isNotNull() & ~F.lower(h["name"]).isin(*FIXED_HEADERS))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), updates)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Find the response that each revisit stands for.

    ``captures`` has record_id, url, captured_at, is_revisit, status, headers (a list
    of name and value) and possibly more columns.  Returns one row per revisit:
    record_id, outcome, response_id, status and headers.  Outcomes:

    * ``resolved``: all validators (ETag, weakly compared, and Last-Modified) that
      the revisit carries are those of the response, or neither carries any;
    * ``changed``: a validator differs, or only the response carries some;
    * ``missing``: no earlier full response, or no URL or time.

    Only resolved revisits have the other columns.  Captures of the same time are
    ordered by record_id.  Responses that repeat a record_id are one response; every
    revisit row, repeated or not, has a row of its own.
    """
    plain = captures.select(
        "record_id",
        canonical_url("url").alias("page"),
        "captured_at",
        F.floor(F.unix_timestamp("captured_at") / SLICE_SECONDS).alias("slice"),
        F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"),
        "status",
        F.coalesce("headers", F.array().cast(captures.schema["headers"].dataType)).alias("headers"),
    )
    known = plain.where("page IS NOT NULL AND slice IS NOT NULL")
    full = F.struct("record_id", "status", "headers")
    own = F.when(~F.col("is_revisit") & (F.col("status") == 200), full)
    before = Window.partitionBy("page", "slice").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    # The last response of each hour, and from it the last one before each hour that has captures.
    hours = known.groupBy("page", "slice").agg(F.max(F.when(own.isNotNull(), F.struct("captured_at", "record_id"))).alias("last"))
    earlier = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        hours.withColumn("carried_id", F.last("last.record_id", ignorenulls=True).over(earlier))
        .where("carried_id IS NOT NULL")
        .select(F.col("page").alias("carried_page"), F.col("slice").alias("carried_slice"), "carried_id")
    )
    responses = (
        known.where("NOT is_revisit AND status = 200")
        .select(F.col("record_id").alias("carried_id"), full.alias("carried"))
        .groupBy("carried_id")
        .agg(F.min("carried").alias("carried"))
    )
    found = (
        known.withColumn("inside", F.last(own, ignorenulls=True).over(before))
        .where("is_revisit")
        .join(carried, (F.col("page") == F.col("carried_page")) & (F.col("slice") == F.col("carried_slice")), "left")
        .withColumn("carried_id", F.when(F.col("inside").isNull(), F.col("carried_id")))
        .join(responses, "carried_id", "left")
        .select("record_id", "headers", F.coalesce("inside", "carried").alias("response"))
        .unionByName(
            plain.where("is_revisit AND (page IS NULL OR slice IS NULL)").select("record_id", "headers", F.lit(None).cast(_type(plain)).alias("response"))
        )
    )
    tags = [F.regexp_replace(_header(headers, "etag"), "^W/", "") for headers in (F.col("headers"), F.col("response.headers"))]
    dates = [_header(headers, "last-modified") for headers in (F.col("headers"), F.col("response.headers"))]
    carries = tags[0].isNotNull() | dates[0].isNotNull()
    same = F.lit(True)
    for mine, stored in (tags, dates):
        same &= mine.isNull() | mine.eqNullSafe(stored)
    agreed = F.when(carries, same).otherwise(tags[1].isNull() & dates[1].isNull())
    outcome = F.when(F.col("response").isNull(), "missing").when(agreed, "resolved").otherwise("changed")
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "outcome",
        F.when(resolved, F.col("response.record_id")).alias("response_id"),
        F.when(resolved, F.col("response.status")).alias("status"),
        F.when(resolved, _merged(F.col("response.headers"), F.col("headers"))).alias("headers"),
    )


def _type(captures: DataFrame) -> str:
    kinds = dict(captures.dtypes)
    return f"struct<record_id:{kinds['record_id']},status:{kinds['status']},headers:{kinds['headers']}>"


def resolved_pages(captures: DataFrame) -> DataFrame:
    """All revisits with the bodies of the responses they stand for (``captures`` has ``body``)."""
    bodies = captures.where("NOT is_revisit").groupBy(F.col("record_id").alias("response_id")).agg(F.min("body").alias("body"))
    return resolve_revisits(captures).join(bodies, "response_id", "left").select(
        "record_id", "outcome", "response_id", "status", "headers", "body"
    )
