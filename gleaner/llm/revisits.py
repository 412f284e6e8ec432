"""Resolve "not modified" captures of a web archive to the full responses they stand for.

A revisit record says that a page had not changed since an earlier capture. Each is joined to
the latest earlier full response of the same canonical URL. If their validators agree, the
revisit takes over the response's headers, updated with those that a "not modified"
answer may update.

Records have ``record_id``, ``kind`` (``response`` or ``revisit``), ``url``, ``captured_at``
and ``headers`` (an array of ``name, value``). Responses at the very time of a revisit aren't
earlier; of several at one time the largest record id counts. Repeated revisits are
resolved one by one. A revisit without a URL, a time or an earlier response is ``missing``;
null headers are none. Records of other kinds are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a "not modified" answer that describe its own transfer, not the stored response.
KEPT_AS_STORED = (
    "connection content-encoding content-length content-range content-type keep-alive "
    "proxy-authenticate proxy-authentication-info proxy-connection te trailer transfer-encoding upgrade"
).split()

#: Query parameters that do not select a page. Some sites number their articles with ``sid``;
#: it names a session only if its value is long and random.
_TRACKING = r"^((utm_[a-z]+|fbclid|gclid|phpsessid|jsessionid)(=|$)|sid=([0-9a-f-]{24,}|[0-9a-z]{26,})$)"


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of a page: without scheme, ``www.``, default port, fragment,
    tracking parameters and trailing slash, host in lower case, parameters sorted."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?i)(?:https?://)?(?:[^/?@]*@)?(?:www\d*\.)?([^/?]*)", 1))
    host = F.regexp_replace(host, r"(:80|:443|\.)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^(?i)(?:https?://)?[^/?]*([^?]*)", 1), "/+$", "")
    query = F.filter(
        F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(_TRACKING)
    )
    joined = F.array_join(F.array_sort(query), "&")
    return F.concat(host, path, F.when(joined != "", F.concat(F.lit("?"), joined)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    found = F.filter(headers, lambda h: F.lower(h["name"]) == name)
    return F.get(found, F.lit(0))["value"]


def _merged(stored: Column, fresh: Column) -> Column:
    """The stored headers, with those that the fresh ones may replace or add."""
    allowed = F.filter(fresh, lambda h: ~F.lower(h["name"]).isin(KEPT_AS_STORED))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), allowed)


def _earlier_responses(records: DataFrame) -> DataFrame:
    """``page, captured_at, response`` for each moment of a revisit.

    Records of a page at one moment are one row, and moments are ordered within each hour
    first, then hours among each other. So even a page that makes up much of the archive
    is ordered in small parts.
    """
    response = F.struct("record_id", "captured_at", "headers")
    is_response = F.col("kind") == "response"
    moments = records.groupBy("page", "captured_at").agg(
        F.max_by(F.when(is_response, response), F.when(is_response, F.col("record_id"))).alias("response"),
        F.max(F.col("kind") == "revisit").alias("wanted"),
    )
    moments = moments.withColumn("hour", F.date_trunc("hour", "captured_at"))
    in_hour = Window.partitionBy("page", "hour").orderBy("captured_at").rowsBetween(Window.unboundedPreceding, -1)
    moments = moments.withColumn("near", F.last("response", ignorenulls=True).over(in_hour))
    hours = moments.groupBy("page", "hour").agg(F.max_by("response", F.when(F.col("response").isNotNull(), F.col("captured_at"))).alias("latest"))
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("page", "hour", F.last("latest", ignorenulls=True).over(before).alias("far"))
    return (
        moments.where("wanted")
        .join(hours, ["page", "hour"])
        .select("page", "captured_at", F.coalesce("near", "far").alias("response"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id, url, captured_at, outcome, refers_to, headers``.

    ``outcome`` is ``resolved``, ``changed`` if the validators (entity tag, else the time of
    the last change) disagree, ``unverified`` if there are none to compare, or ``missing``.
    Only resolved revisits have merged headers; all with an earlier response refer to it.
    """
    none = F.array().cast("array<struct<name:string,value:string>>")
    known = records.select(
        "record_id", "kind", "url", "captured_at", F.coalesce("headers", none).alias("headers"), canonical_url(F.col("url")).alias("page")
    )
    usable = known.where("page is not null and captured_at is not null and kind in ('response', 'revisit')")
    found = _earlier_responses(usable)
    joined = known.where("kind = 'revisit'").join(found, ["page", "captured_at"], "left")
    old = F.col("response.headers")
    tags = [F.regexp_replace(_header(h, "etag"), "^W/", "") for h in (old, F.col("headers"))]
    dates = [_header(h, "last-modified") for h in (old, F.col("headers"))]
    agrees = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    outcome = (
        F.when(F.col("response").isNull(), "missing").when(agrees, "resolved").when(~agrees, "changed").otherwise("unverified")
    )
    return joined.select(
        "record_id",
        "url",
        "captured_at",
        outcome.alias("outcome"),
        F.col("response.record_id").alias("refers_to"),
        F.when(outcome == "resolved", _merged(old, F.col("headers"))).alias("headers"),
    )


def with_payloads(resolved: DataFrame, records: DataFrame, payload: str = "payload") -> DataFrame:
    """``resolved`` with the payload of the response that each resolved revisit refers to."""
    bodies = records.where("kind = 'response'").select(F.col("record_id").alias("body_id"), payload)
    same = (F.col("refers_to") == F.col("body_id")) & (F.col("outcome") == "resolved")
    return resolved.join(bodies, same, "left").drop("body_id")
