"""Broken links and outages of a site's pages, from the web access log.

A page is a URL without its query string.  A redelivered line (same ``line_id``)
counts once, late lines count in full, and the order in which lines arrive does not
matter.  Lines without a real logged time or a readable request count nowhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.plans.traffic import delivered_once
from lakeline.plans.weblog import PARSED_ACCESS_LINES_SQL, parse_access_lines
from lakeline.tables import read_table

GONE = (404, 410)

# Rows of a page are put in order within slots of this length, then slot by slot.
SLOT_S = 60


# -- transforms ------------------------------------------------------------
def page_hits(parsed: DataFrame, *columns: str) -> DataFrame:
    """``page``, ``place`` (time and line, which order a page's rows), ``status``
    and the given columns of every request for a page."""
    rows = delivered_once(parsed, "url", "status", *columns).where(F.col("url") != "[error]")
    return rows.select(F.substring_index("url", "?", 1).alias("page"), F.struct("ts", "line_id").alias("place"),
                       "status", *columns)


def links_to_missing_pages(parsed: DataFrame) -> DataFrame:
    """Links (referer without its query string) to pages whose latest answer was 404
    or 410: how often they were followed, in vain or not, and when the page last worked."""
    hits = page_hits(parsed, "referer")
    missing = hits.groupBy("page").agg(
        F.max_by("status", "place").alias("latest"),
        F.max(F.when(F.col("status") < 400, F.col("place.ts"))).alias("worked_until")).where(F.col("latest").isin(*GONE))
    links = (hits.where(~F.col("referer").isin("", "-"))
             .groupBy(F.substring_index("referer", "?", 1).alias("link_from"), "page")
             .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").isin(*GONE)).alias("failed"),
                  F.max("place.ts").alias("last_followed")))
    return links.join(missing, "page").select("link_from", "page", "requests", "failed", "last_followed", "worked_until")


def outages(parsed: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """Longest runs of server errors (500 and above) of each page.

    Failures belong together if the same row is the next one without an error.  That
    row is sought within the slot first, then in the page's later slots, of which only
    one row each is put in order: a page with most of the traffic needs no task of its own.
    """
    failed = F.col("status") >= 500
    slot = F.floor(F.unix_micros("place.ts") / (slot_s * 1_000_000))
    hits = page_hits(parsed, "ip").withColumn("slot", slot).withColumn("sound", F.when(~failed, F.col("place")))

    backwards = Window.partitionBy("page", "slot").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    failures = hits.withColumn("next", F.min("sound").over(backwards)).where(failed)

    later = Window.partitionBy("page").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    slots = (hits.groupBy("page", "slot").agg(F.min("sound").alias("first"), F.max(failed).alias("fails"))
             .withColumn("after", F.min("first").over(later)).where("fails").select("page", "slot", "after"))

    outage = ["page", "recovery"]
    by_visitor = (failures.join(slots, ["page", "slot"]).withColumn("recovery", F.coalesce("next", "after"))
                  .groupBy(*outage, "ip").agg(F.min("place").alias("first"), F.max("place.ts").alias("last"),
                                              F.count(F.lit(1)).alias("failures")))
    return by_visitor.groupBy(*outage).agg(
        F.min("first").alias("first"), F.max("last").alias("last_failed_at"), F.sum("failures").alias("failures"),
        F.count("ip").alias("visitors")).select(
        "page", F.col("first.line_id").alias("first_line"), F.col("first.ts").alias("started_at"), "last_failed_at",
        F.col("recovery.ts").alias("recovered_at"), "failures", "visitors")


# -- runs over the input tables --------------------------------------------------
def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links_to_missing_pages(parse_access_lines(read_table(spark, tables_dir, "access_lines")))


def page_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outages(parse_access_lines(read_table(spark, tables_dir, "access_lines")))


# -- reference SQL (DuckDB) --------------------------------------------------
_HITS_SQL = PARSED_ACCESS_LINES_SQL + """
, hits AS (SELECT DISTINCT ON (line_id) *, string_split(url, '?')[1] AS page FROM parsed
           WHERE matched AND ts IS NOT NULL AND url <> '[error]')
"""

BROKEN_LINKS_SQL = _HITS_SQL + """
, pages AS (SELECT page, last(status ORDER BY ts, line_id) AS latest, max(ts) FILTER (status < 400) AS worked_until
            FROM hits GROUP BY page)
SELECT string_split(referer, '?')[1] AS link_from, page, count(*) AS requests,
       count(*) FILTER (status IN (404, 410)) AS failed, max(ts) AS last_followed, any_value(worked_until) AS worked_until
FROM hits JOIN pages USING (page) WHERE latest IN (404, 410) AND referer NOT IN ('', '-') GROUP BY 1, 2"""

PAGE_OUTAGES_SQL = _HITS_SQL + """
, told AS (SELECT *, lead(ts) OVER w AS next_ts, count(*) FILTER (status < 500) OVER w AS run FROM hits
           WINDOW w AS (PARTITION BY page ORDER BY ts, line_id))
SELECT page, first(line_id ORDER BY ts, line_id) AS first_line, min(ts) AS started_at, max(ts) AS last_failed_at,
       last(next_ts ORDER BY ts, line_id) AS recovered_at, count(*) AS failures, count(DISTINCT ip) AS visitors
FROM told WHERE status >= 500 GROUP BY page, run"""
