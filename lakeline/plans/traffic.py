"""Visits and daily traffic from the web access log.

Both count a redelivered line (same ``line_id``) once and late lines in full;
lines without a real logged time count nowhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.plans.weblog import PARSED_ACCESS_LINES_SQL, parse_access_lines
from lakeline.session import run_folder
from lakeline.tables import read_table

# A visitor who is silent for this long starts a new visit.
VISIT_GAP_S = 1800

DAILY_SCHEMA = "page string, requests bigint, visitors bigint, bytes_total bigint, errors bigint, day date"


# -- transforms ------------------------------------------------------------
def delivered_once(parsed: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each line, redeliveries merged."""
    return parsed.select("line_id", "ts", *columns).dropDuplicates(["line_id"]).where(F.col("ts").isNotNull())


def sessions(parsed: DataFrame, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Visits of each (ip, agent): a row ``gap_s`` or more after the visitor's
    previous one starts a new visit.

    Time is cut into slots as long as the gap, so that rows of one visitor in one
    slot always belong together.  They are aggregated first, and only slots are put
    in order: however busy a crawler is, it has one row for each slot.
    """
    rows = delivered_once(parsed, "ip", "agent", "url", "status", "bytes").where(F.col("ip").isNotNull())
    place = F.struct("ts", "line_id")
    slot = F.floor(F.unix_micros("ts") / (gap_s * 1_000_000))
    pages = rows.groupBy("ip", "agent", slot.alias("slot"), "url").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes_total"), F.count_if(F.col("status") >= 400).alias("errors"))

    in_order = Window.partitionBy("ip", "agent").orderBy("slot")
    idle = F.unix_micros("first.ts") - F.unix_micros(F.lag("last.ts").over(in_order))
    slots = (pages.groupBy("ip", "agent", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("opens", F.coalesce(idle >= gap_s * 1_000_000, F.lit(True)))
             .select("ip", "agent", "slot", F.last(F.when(F.col("opens"), F.col("first.ts")), ignorenulls=True)
                     .over(in_order).alias("session_start")))

    visit = ["ip", "agent", "session_start"]
    by_url = pages.join(slots, ["ip", "agent", "slot"]).groupBy(*visit, "url").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"),
        F.sum("bytes_total").alias("bytes_total"), F.sum("errors").alias("errors"))
    return by_url.groupBy(*visit).agg(
        F.max("last.ts").alias("session_end"), F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("urls"),
        F.sum("bytes_total").alias("bytes_total"), F.sum("errors").alias("errors"),
        F.min_by("url", "first").alias("entry_url"), F.max_by("url", "last").alias("exit_url"))


def daily_traffic(parsed: DataFrame) -> DataFrame:
    """Requests, distinct client IPs, bytes and errors per UTC day and page (the URL
    without its query string), and per day over all pages (null page)."""
    rows = delivered_once(parsed, "ip", "url", "status", "bytes")
    visits = rows.groupBy(F.to_date("ts").alias("day"), F.substring_index("url", "?", 1).alias("page"), "ip").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes_total"),
        F.count_if(F.col("status") >= 400).alias("errors"))

    def summed(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("ip").alias("visitors"), *totals)
    totals = [F.sum(c).alias(c) for c in ("requests", "bytes_total", "errors")]
    site = summed(visits.groupBy("day", "ip").agg(*totals), "day").withColumn("page", F.lit(None).cast("string"))
    columns = ["day", "page", "requests", "visitors", "bytes_total", "errors"]
    return summed(visits, "day", "page").select(*columns).union(site.select(*columns))


# -- jobs ------------------------------------------------------------------
def publish_daily_traffic(parsed: DataFrame, output: str) -> None:
    """Write the daily table, a partition for each day; a rerun replaces the days
    it covers and leaves the others."""
    (daily_traffic(parsed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(output))


# -- runs over the input tables --------------------------------------------------
def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = sessions(parse_access_lines(read_table(spark, tables_dir, "access_lines")))
    return found.select("ip", "agent", "session_start", "session_end", "requests", "urls", "bytes_total", "errors",
                        "entry_url", "exit_url")


def site_traffic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = f"{run_folder(spark, 'site_traffic_daily')}/table"
    publish_daily_traffic(parse_access_lines(read_table(spark, tables_dir, "access_lines")), table)
    return spark.read.schema(DAILY_SCHEMA).parquet(table).select(
        "day", "page", "requests", "visitors", "bytes_total", "errors")


# -- reference SQL (DuckDB) --------------------------------------------------
_ONCE_SQL = PARSED_ACCESS_LINES_SQL + """
, once AS (SELECT DISTINCT ON (line_id) * FROM parsed WHERE matched AND ts IS NOT NULL)
"""

VISITOR_SESSIONS_SQL = _ONCE_SQL + """
, gaps AS (SELECT *, ts - lag(ts) OVER w >= INTERVAL 30 MINUTE AS opens FROM once WHERE ip IS NOT NULL
           WINDOW w AS (PARTITION BY ip, agent ORDER BY ts, line_id))
, visits AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip, agent ORDER BY ts, line_id) AS visit FROM gaps)
SELECT ip, agent, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(DISTINCT url) AS urls, CAST(sum(bytes) AS BIGINT) AS bytes_total, count(*) FILTER (status >= 400) AS errors,
       first(url ORDER BY ts, line_id) AS entry_url, last(url ORDER BY ts, line_id) AS exit_url
FROM visits GROUP BY ip, agent, visit"""

SITE_TRAFFIC_DAILY_SQL = _ONCE_SQL + """
SELECT CAST(ts AS DATE) AS day, page, count(*) AS requests, count(DISTINCT ip) AS visitors,
       CAST(sum(bytes) AS BIGINT) AS bytes_total, count(*) FILTER (status >= 400) AS errors
FROM (SELECT *, string_split(url, '?')[1] AS page FROM once)
GROUP BY GROUPING SETS ((CAST(ts AS DATE), page), (CAST(ts AS DATE)))"""
