"""Resolve "not modified" records of a web crawl to the response they confirm.

A revisit says that a page had not changed and holds no body. It belongs to the latest
earlier full response of the same canonical URL, if the validators of the two agree. The
response's body is taken over, and the revisit's headers update the stored ones as HTTP
caches do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body or the connection; a "not modified" answer
# does not update them.
_FIXED = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """Host in lower case, without scheme, ``www.``, default port, fragment and final slash."""
    bare = F.regexp_replace(F.trim(url), r"#.*$|^(?i:https?)://(?i:www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/$", "")
    return F.concat(host, rest)


def _lower_keys(headers: Column) -> Column:
    """Headers by lower-case name; the last of equal names counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    return F.aggregate(
        entries, F.create_map().cast("map<string,string>"),
        lambda seen, e: F.map_concat(
            F.map_filter(seen, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def _agree(confirmed: Column, stored: Column) -> Column:
    """Whether validators match: entity tags if both have one, else dates, else nothing to compare."""
    tag = lambda v: F.regexp_replace(v["etag"], r"^W/", "")
    return F.coalesce(tag(confirmed) == tag(stored), confirmed["modified"] == stored["modified"], F.lit(True))


def resolve_revisits(records: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """One row per revisit: ``record_id, url, fetched_at, outcome, response_id, headers, body``.

    ``records`` has ``record_id, record_type ('response' or 'revisit'), url, fetched_at
    (timestamp), headers (map), body``. ``outcome`` is ``resolved``, ``no_response`` where no
    earlier response exists, or ``validators_differ``; only resolved rows get a response and
    a body, the others keep their own headers. A response fetched in the same microsecond
    is not earlier; of responses at equal times the greatest id counts. Records without a
    URL or time match nothing. Records that repeat an id are copies of one record; revisits
    without an id are kept, and match nothing. An empty table gives an empty result.

    Only ids, times and validators are sorted, in blocks of time per URL with the latest
    response carried over from earlier blocks, so a URL fetched very often is spread out.
    """
    headers = _lower_keys(F.col("headers"))
    at = F.unix_micros("fetched_at")
    slim = records.select(
        "record_id", (F.col("record_type") == "revisit").alias("revisit"), canonical_url(F.col("url")).alias("key"),
        at.alias("at"), F.floor(at / (block_seconds * 1_000_000)).alias("block"),
        F.struct(headers["etag"].alias("etag"), headers["last-modified"].alias("modified")).alias("validators"),
    ).where("key is not null and at is not null")
    response = F.when(~F.col("revisit"), F.struct("at", "record_id", "validators"))
    earlier = Window.partitionBy("key", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    blocks = slim.groupBy("key", "block").agg(F.max(response).alias("last"))
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("key", "block", F.max("last").over(before).alias("carried"))
    matched = (
        slim.withColumn("own", F.max(response).over(earlier)).where("revisit")
        .join(carried, ["key", "block"])
        .withColumn("found", F.coalesce("own", "carried"))
        .select(
            F.col("record_id").alias("revisit_id"), F.col("found.record_id").alias("found_id"),
            F.when(F.col("found").isNull(), "no_response")
            .when(_agree(F.col("validators"), F.col("found.validators")), "resolved")
            .otherwise("validators_differ").alias("outcome"))
        .where("revisit_id IS NOT NULL").dropDuplicates(["revisit_id"])
    )
    revisits = records.where("record_type = 'revisit'").select("record_id", "url", "fetched_at", headers.alias("own_headers"))
    revisits = revisits.where("record_id IS NOT NULL").dropDuplicates(["record_id"]).unionByName(
        revisits.where("record_id IS NULL"))
    # Bodies are dealt out once, for the removal of copies and for the join.
    stored = records.where("record_type = 'response'").select(
        F.col("record_id").alias("response_id"), headers.alias("stored_headers"), "body",
    ).repartition("response_id").dropDuplicates(["response_id"])
    wanted = revisits.join(matched, revisits["record_id"] == matched["revisit_id"], "left").withColumn(
        "wanted_id", F.when(F.col("outcome") == "resolved", F.col("found_id")))
    updates = F.map_filter("own_headers", lambda k, _: ~k.isin(_FIXED))
    merged = F.map_concat(
        F.map_filter("stored_headers", lambda k, _: ~F.array_contains(F.map_keys(updates), k)), updates)
    return wanted.join(stored, wanted["wanted_id"] == stored["response_id"], "left").select(
        "record_id", "url", "fetched_at", F.coalesce("outcome", F.lit("no_response")).alias("outcome"),
        "response_id", F.coalesce(merged, "own_headers").alias("headers"), "body")
