"""Web access log feed: parse, quarantine, count and rank.

Input ``access_lines``: ``line_id, received_at, line`` (one raw line per row,
redeliveries repeat a row).  Every analytic counts matched lines, including
redelivered and late ones; lines whose logged time is not a real time count
nowhere in time windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.times import epoch_seconds
from lakeline.functions.weblog import access_log_matches, parse_access_log
from lakeline.operators.windows import approx_sliding_top_k, pane_counts, sliding_from_panes, sliding_top_k
from lakeline.session import run_folder
from lakeline.sinks.files import write_parquet
from lakeline.streaming.runner import AVAILABLE_NOW, stream_to_parquet
from lakeline.streaming.sliding import SlidingTopK
from lakeline.tables import read_table, stream_table

WINDOW_S, SLIDE_S, TOP_K = 300, 1, 10
APPROX_EPSILON = 0.01


# -- transforms (batch or stream) -------------------------------------------
def parse_access_lines(lines: DataFrame) -> DataFrame:
    """One typed row per line: ``line_id, received_at, matched, ip, client,
    user, datetime, request, status, bytes, referer, agent, ts, url``."""
    return parse_access_log(lines, "line", keep=("line_id", "received_at"))


def unmatched_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not fit the combined log format, as stored."""
    return lines.where(~access_log_matches("line")).select("line_id", "received_at", "line")


def client_ips(lines: DataFrame) -> DataFrame:
    """The client IP of every matching line (null when the line has none)."""
    return parse_access_lines(lines).where("matched").select("ip")


def status_hour_counts(parsed: DataFrame) -> DataFrame:
    """Requests and bytes per HTTP status and UTC hour of logged time."""
    hour = F.timestamp_seconds(F.floor(epoch_seconds(F.col("ts")) / 3600) * 3600)
    counts = parsed.groupBy(hour.alias("hour_start"), "status").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("bytes").alias("bytes_total"),
        F.count("ts").alias("_timed"))
    # Unmatched lines and lines without a real time form the null-hour group,
    # whose rows have no time.  Testing an aggregate keeps the filter after
    # the aggregation rather than re-running the parse in a pushed filter.
    return counts.where(F.col("_timed") > 0).drop("_timed")


def url_window_counts_of(parsed: DataFrame) -> DataFrame:
    """Requests per URL in every 300 s window sliding by 1 s (by logged
    time); unmatched lines have a null time and url and count nowhere."""
    rows = parsed.select("url", "ts")
    return sliding_from_panes(pane_counts(rows, "url", "ts", SLIDE_S), "url", WINDOW_S, SLIDE_S)


def top_per_window(parsed: DataFrame, key: str, k: int = TOP_K) -> DataFrame:
    """Top ``k`` values of ``key`` (``url`` or ``ip``) per 300 s / 1 s window;
    null keys and times count nowhere."""
    rows = parsed.select(key, "ts")
    return sliding_top_k(pane_counts(rows, key, "ts", SLIDE_S), key, WINDOW_S, SLIDE_S, k)


def approx_top_per_window(parsed: DataFrame, key: str, k: int = TOP_K,
                          epsilon: float = APPROX_EPSILON) -> DataFrame:
    """Top ``k`` per window leaving out keys below ``epsilon`` of the
    window's total: each reported count lies within ``epsilon`` times the
    window's total below the exact count."""
    return approx_sliding_top_k(parsed, key, "ts", WINDOW_S, SLIDE_S, k, epsilon)


# -- jobs ------------------------------------------------------------------
def land_access_table(lines_stream: DataFrame, output: str, checkpoint: str,
                      every: str | None = AVAILABLE_NOW, wait: bool = True, by_day: bool = False):
    """Stream the raw feed into a typed Parquet table (append, commit log).
    With ``by_day`` the table gets a ``day`` column (UTC arrival date) and
    is partitioned by it, so later queries on a date range read only those
    folders."""
    parsed = parse_access_lines(lines_stream)
    if by_day:
        parsed = parsed.withColumn("day", F.to_date("received_at"))
    return stream_to_parquet(parsed, output, checkpoint, every, partition_by=["day"] if by_day else None,
                             wait=wait)


def land_client_ips(lines_stream: DataFrame, output: str, checkpoint: str,
                    every: str | None = AVAILABLE_NOW, wait: bool = True):
    return stream_to_parquet(client_ips(lines_stream), output, checkpoint, every, wait=wait)


def quarantine_access_lines(lines: DataFrame, output: str) -> None:
    write_parquet(unmatched_lines(lines), output)


def sliding_top_stream(lines_stream: DataFrame, key: str, state_dir: str, checkpoint: str,
                       every: str | None = None, lateness_s: int = 0) -> SlidingTopK:
    """Incremental top-10 per 300 s / 1 s window of ``key`` (``url`` or
    ``ip``) by logged time; each window's ranking is emitted when it closes."""
    def prepare(lines: DataFrame) -> DataFrame:
        return parse_access_lines(lines).select(key, "ts")  # null keys and times count nowhere

    op = SlidingTopK(key, "ts", state_dir, WINDOW_S, SLIDE_S, TOP_K, lateness_s, prepare=prepare)
    op.run(lines_stream, checkpoint, every)
    return op


def sliding_counts_stream(lines_stream: DataFrame, key: str, state_dir: str, checkpoint: str,
                          every: str | None = None, lateness_s: int = 0) -> SlidingTopK:
    """Incremental counts per ``key`` and 300 s / 1 s window; the final
    state equals ``url_window_counts_of`` over the same lines."""
    def prepare(lines: DataFrame) -> DataFrame:
        return parse_access_lines(lines).select(key, "ts")

    op = SlidingTopK(key, "ts", state_dir, WINDOW_S, SLIDE_S, None, lateness_s, prepare=prepare)
    op.run(lines_stream, checkpoint, every)
    return op


# -- runs over the input tables --------------------------------------------------
def access_log_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the feed as a stream into a typed table; return the table."""
    run = run_folder(spark, "access_log_to_table")
    land_access_table(stream_table(spark, tables_dir, "access_lines"), f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table")


def access_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "access_log_quarantine")
    quarantine_access_lines(read_table(spark, tables_dir, "access_lines"), f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def access_log_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "access_log_client_ips")
    land_client_ips(stream_table(spark, tables_dir, "access_lines"), f"{run}/ips", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/ips")


def access_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_hour_counts(parse_access_lines(read_table(spark, tables_dir, "access_lines")))


def url_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_window_counts_of(parse_access_lines(read_table(spark, tables_dir, "access_lines")))


def top_urls_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "top_urls_sliding")
    op = sliding_top_stream(stream_table(spark, tables_dir, "access_lines"), "url",
                            f"{run}/state", f"{run}/checkpoint")
    return op.result(spark).select("window_end", "rank", "url", "cnt")


def top_client_ips_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "top_client_ips_sliding")
    op = sliding_top_stream(stream_table(spark, tables_dir, "access_lines"), "ip",
                            f"{run}/state", f"{run}/checkpoint")
    return op.result(spark).select("window_end", "rank", "ip", "cnt")


def top_urls_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_access_lines(read_table(spark, tables_dir, "access_lines"))
    return approx_top_per_window(parsed, "url").select("window_end", "rank", "url", "cnt")


# -- reference SQL (DuckDB) --------------------------------------------------
# Independent statements of the results above, used by the tests.  Windows
# are built by brute force: each row is copied into all 300 windows holding it.
PARSED_ACCESS_LINES_SQL = r"""
WITH g AS (
  SELECT line_id, received_at, line,
         regexp_matches(line, '\A(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"\z') AS matched,
         regexp_extract(line, '\A(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"\z',
                        ['ip','client','user','datetime','request','status','bytes','referer','agent']) AS m
  FROM access_lines
), parsed AS (
  SELECT line_id, received_at, matched,
         CASE WHEN matched THEN nullif(m.ip, '') END AS ip,
         CASE WHEN matched THEN m.client END AS client,
         CASE WHEN matched THEN m."user" END AS "user",
         CASE WHEN matched THEN m.datetime END AS datetime,
         CASE WHEN matched THEN m.request END AS request,
         CASE WHEN matched THEN TRY_CAST(m.status AS INTEGER) END AS status,
         CASE WHEN matched AND regexp_matches(m.bytes, '^[+-]?[0-9]+$') THEN TRY_CAST(m.bytes AS BIGINT) END AS bytes,
         CASE WHEN matched THEN m.referer END AS referer,
         CASE WHEN matched THEN m.agent END AS agent,
         CASE WHEN matched THEN try_strptime(m.datetime, '[%d/%b/%Y:%H:%M:%S %z]') END AS ts,
         CASE WHEN NOT matched THEN NULL
              WHEN len(string_split(rtrim(m.request, ' '), ' ')) = 3 THEN string_split(rtrim(m.request, ' '), ' ')[2]
              ELSE '[error]' END AS url
  FROM g
)
"""

ACCESS_LOG_TABLE_SQL = PARSED_ACCESS_LINES_SQL + "SELECT * FROM parsed"

ACCESS_LOG_QUARANTINE_SQL = PARSED_ACCESS_LINES_SQL + """
SELECT p.line_id, p.received_at, a.line FROM parsed p JOIN (SELECT DISTINCT line_id, line FROM access_lines) a
  USING (line_id) WHERE NOT p.matched"""

ACCESS_CLIENT_IPS_SQL = PARSED_ACCESS_LINES_SQL + "SELECT ip FROM parsed WHERE matched"

ACCESS_STATUS_COUNTS_SQL = PARSED_ACCESS_LINES_SQL + """
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, status,
       count(*) AS cnt, sum(bytes) AS bytes_total
FROM parsed WHERE matched AND ts IS NOT NULL GROUP BY ALL"""

_SLIDING_ROWS_SQL = """
, rows AS (SELECT {key} AS k, CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS s
           FROM parsed WHERE matched AND ts IS NOT NULL {extra})
, counts AS (SELECT to_timestamp(e) AS window_end, k, count(*) AS cnt
             FROM (SELECT k, unnest(range(s + 1, s + 301)) AS e FROM rows) GROUP BY ALL)
"""

URL_WINDOW_COUNTS_SQL = PARSED_ACCESS_LINES_SQL + _SLIDING_ROWS_SQL.format(key="url", extra="") + \
    "SELECT window_end, k AS url, cnt FROM counts"

TOP_URLS_SLIDING_SQL = PARSED_ACCESS_LINES_SQL + _SLIDING_ROWS_SQL.format(key="url", extra="") + """
SELECT window_end, rank, k AS url, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, k) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 10"""

TOP_CLIENT_IPS_SLIDING_SQL = PARSED_ACCESS_LINES_SQL + \
    _SLIDING_ROWS_SQL.format(key="ip", extra="AND ip IS NOT NULL") + """
SELECT window_end, rank, k AS ip, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, k) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 10"""
