"""Resolve "not modified" captures of a web archive to the page they stand for.

A crawler that asks for a page again may be told 304 Not Modified. The archive
then holds a revisit record with headers but no page. Each revisit is joined
as of its time to the latest earlier full response of the same canonical URL.
Its validators (ETag, Last-Modified) must agree with that response; its
permitted headers then replace the stored ones, as RFC 9111, sections 3.2 and
4.3.4, lays down for caches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlake.session import RoundStore

#: Headers of a 304 answer that describe the connection or an absent body and never replace stored ones.
NOT_PERMITTED = (
    "connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
    "te", "trailer", "transfer-encoding", "upgrade",
    "content-length", "content-encoding", "content-type", "content-range",
)


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    The scheme, a leading ``www.``, user names, default ports and the fragment
    go; the host is in lower case, an empty path is ``/`` and the query's
    parameters are sorted. Null where there is no host.
    """
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?@]*@)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r"\.?(:(80|443)?)?$", "")
    path = F.regexp_extract(bare, r"^[^:]+://[^/?]*(/[^?]*)", 1)
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    return F.when(host != "", F.concat(
        host, F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&")))))


def lower_case_names(headers: Column) -> Column:
    """Headers by lower-case name; values of names that differ by case are joined by commas."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_entries(F.transform(names, lambda n: F.struct(n, F.array_join(F.transform(
        F.filter(entries, lambda e: F.lower(e["key"]) == n), lambda e: e["value"]), ", "))))


def merged_headers(stored: Column, new: Column) -> Column:
    """``stored`` with the permitted headers of ``new`` in place of its own."""
    dropped = F.split(F.regexp_replace(F.lower(F.coalesce(new["connection"], F.lit(""))), r"\s", ""), ",")
    permitted = F.map_filter(new, lambda name, _: ~name.isin(*NOT_PERMITTED) & ~F.array_contains(dropped, name))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(permitted, name)), permitted)


def validators_agree(stored: Column, new: Column) -> Column:
    """True or false; null where the two have no validator in common.

    Entity tags are compared without their weakness mark and decide alone
    where both sides have one.
    """
    tag = lambda headers: F.regexp_replace(F.trim(headers["etag"]), "^W/", "")
    return F.coalesce(tag(stored) == tag(new), F.trim(stored["last-modified"]) == F.trim(new["last-modified"]))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: ``(record_id, url, captured_at, outcome, response_id, headers)``.

    ``captures`` has ``record_id``, ``record_type`` (``response`` or
    ``revisit``), ``url``, ``captured_at`` (timestamp), ``status`` and
    ``headers`` (map of strings); other columns are ignored. Full responses
    have status 200, revisits 304; other records take no part.

    ``outcome`` is ``validated``, ``unverified`` (no validator in common, the
    response is taken), ``changed`` (validators differ, so the stored page is
    not the one meant) or ``missing`` (no earlier response, or no URL or
    time). ``response_id`` names the record that holds the page and
    ``headers`` are those of the page as revisited; both are null for
    ``changed`` and ``missing``. Responses of the same moment are not earlier;
    of several at one time the greatest ``record_id`` counts. Repeated records
    are resolved each.

    Captures are range-partitioned by URL and time. A much-visited page lies
    in many slices; each slice looks back within itself and then at the last
    response of the slices before it.
    """
    store = RoundStore(captures.sparkSession, "revisits")
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    revisit = (F.col("record_type") == "revisit") & (F.col("status") == 304)
    rows = captures.filter(full | revisit).select(
        "record_id", "url", "captured_at", canonical_url(F.col("url")).alias("page"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"), revisit.alias("is_revisit"),
        lower_case_names(F.col("headers")).alias("headers"))
    sliced, _ = store.write(rows.repartitionByRange("page", "at").withColumn("slice", F.spark_partition_id()),
                            "slices")
    response = F.when(~F.col("is_revisit"), F.struct("record_id", "headers"))
    order = F.when(~F.col("is_revisit"), F.struct("at", "record_id"))
    carried, _ = store.write(
        sliced.filter("page is not null and at is not null and not is_revisit").groupBy("page", "slice")
        .agg(F.max_by(response, order).alias("last"), F.max(order).alias("last_at")), "last-responses")
    slices = sliced.filter("page is not null and at is not null").select("page", "slice").distinct()
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier, _ = store.write(
        slices.join(carried, ["page", "slice"], "left")
        .select("page", "slice", F.max_by("last", "last_at").over(before).alias("carried")), "earlier")
    within = (Window.partitionBy("slice", "page").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, -1))
    found = (sliced.filter("page is not null and at is not null")
             .withColumn("own", F.max_by(response, order).over(within)).filter("is_revisit")
             .join(earlier, ["page", "slice"], "left")
             .withColumn("response", F.coalesce("own", "carried")))
    agree = validators_agree(F.col("response.headers"), F.col("headers"))
    outcome = (F.when(F.col("response").isNull(), "missing").when(agree, "validated")
               .when(~agree, "changed").otherwise("unverified"))
    resolved = found.withColumn("outcome", outcome).withColumn("taken", F.col("outcome").isin("validated", "unverified"))
    lost = sliced.filter("is_revisit and (page is null or at is null)").select(
        "record_id", "url", "captured_at", F.lit("missing").alias("outcome"),
        F.lit(None).cast(captures.schema["record_id"].dataType).alias("response_id"),
        F.lit(None).cast("map<string,string>").alias("headers"))
    return resolved.select(
        "record_id", "url", "captured_at", "outcome",
        F.when(F.col("taken"), F.col("response.record_id")).alias("response_id"),
        F.when(F.col("taken"), merged_headers(F.col("response.headers"), F.col("headers"))).alias("headers"),
    ).unionByName(lost)
