"""Parsing of web server access logs in the combined log format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Combined log format, matched against the whole line.  Groups: ip (optional
# dotted quad, not range-checked), client, user, [datetime], "request",
# status, bytes, "referer", "agent".
ACCESS_LOG_PATTERN = (
    r"\A(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "
    r'"(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"\z'
)

# How the bracketed log time is written, e.g. [02/Mar/2026:00:00:28 +0000].
ACCESS_LOG_TIME_FORMAT = "'['dd/MMM/yyyy:HH:mm:ss Z']'"

ACCESS_LOG_FIELDS = ("ip", "client", "user", "datetime", "request", "status",
                     "bytes", "referer", "agent")


def access_log_matches(line: str | Column) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.coalesce(line.rlike(ACCESS_LOG_PATTERN), F.lit(False))


def request_url(request: str | Column) -> Column:
    """Second token of a request split on single spaces, after trailing spaces
    are removed, when there are exactly three tokens; else '[error]'."""
    request = F.col(request) if isinstance(request, str) else request
    parts = F.split(F.rtrim(request), " ", -1)
    return F.when(F.size(parts) == 3, F.get(parts, 1)).otherwise(F.lit("[error]"))


# Joins the nine captured groups so one regex pass yields all of them.
_GROUP_SEP = "\u0001"
_ALL_GROUPS = _GROUP_SEP.join(f"${i}" for i in range(1, 10))


def parse_access_log(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``keep`` plus ``matched, ip, client, user, datetime, request,
    status, bytes, referer, agent, ts, url`` for the raw log lines in column
    ``line``.

    A line that does not match gives ``matched = false`` and nulls elsewhere.
    ``ts`` is the logged time in UTC (null if it is not a real time), ``bytes``
    is null for '-' or any non-number.

    The match test and a single regex pass that rewrites a matching line into
    its nine groups (joined by a control character) are computed once per row
    in their own projection, which the optimizer keeps apart because its
    results are used many times; the fields are then cut from that string.  A
    field that itself holds the control character is extracted on its own.
    """
    src = F.col(line)
    staged = df.select(*keep, src.alias("_line"), access_log_matches(src).alias("_m"),
                       F.split(F.regexp_replace(src, ACCESS_LOG_PATTERN, _ALL_GROUPS), _GROUP_SEP, -1)
                       .alias("_p"))
    whole = F.size("_p") == 9

    def group(i: int) -> Column:
        return F.when(F.col("_m"), F.when(whole, F.get(F.col("_p"), i - 1))
                      .otherwise(F.regexp_extract("_line", ACCESS_LOG_PATTERN, i)))

    datetime = group(4)
    request = group(5)
    fields = staged.select(
        *keep, F.col("_m").alias("matched"),
        F.nullif(group(1), F.lit("")).alias("ip"),
        group(2).alias("client"),
        group(3).alias("user"),
        datetime.alias("datetime"),
        request.alias("request"),
        group(6).cast("int").alias("status"),
        group(7).try_cast("bigint").alias("bytes"),
        group(8).alias("referer"),
        group(9).alias("agent"),
    )
    return fields.select(
        *keep, *ACCESS_LOG_COLUMNS[:10],
        F.try_to_timestamp("datetime", F.lit(ACCESS_LOG_TIME_FORMAT)).alias("ts"),
        F.when(F.col("matched"), request_url("request")).alias("url"),
    )


ACCESS_LOG_COLUMNS = ("matched",) + ACCESS_LOG_FIELDS + ("ts", "url")
