"""Health of the landed feeds: what each file holds, and how late rows arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.jsonl import is_json_object
from lakeline.functions.text import is_blank
from lakeline.plans.friends import is_malformed_friend
from lakeline.plans.json_files import JSON_SOURCES
from lakeline.plans.people import HEADER_LINE_NO, is_malformed_person
from lakeline.plans.staff import is_rejected_staff, parse_staff
from lakeline.plans.weblog import parse_access_lines
from lakeline.session import run_folder
from lakeline.streaming.runner import batch_folder, idempotent_writer, latest_batch, newest_parts, read_batches
from lakeline.tables import read_table

LINE_SOURCES = {"staff": "staff_lines", "friends": "friend_lines", "people": "people_lines"} | JSON_SOURCES


def _judged(source: str) -> tuple[Column, Column, Column]:
    """Whether a line of the source counts, is blank, and is bad unless blank."""
    line, counts = F.col("line"), F.lit(True)
    if source == "staff":
        return counts, line == "", is_rejected_staff(line)
    if source == "friends":
        return counts, line == "", is_malformed_friend(line)
    if source == "people":
        return F.col("line_no") != HEADER_LINE_NO, F.regexp_replace(line, "\r$", "") == "", is_malformed_person(line)
    return counts, is_blank(line), ~is_json_object(line)


def audited_files(feeds: dict[str, DataFrame]) -> DataFrame:
    """Good, blank and bad lines of every landed file, and the first file of the
    same source that holds exactly the same lines.

    ``feeds`` maps a source's name to its landed lines.  Files are compared by a
    128-bit digest of their set of numbered lines, so no file's lines meet in one
    task and their text is not shuffled.
    """
    def judged(source: str, lines: DataFrame) -> DataFrame:
        counts, blank, bad = _judged(source)
        return lines.select(
            F.lit(source).alias("source"), "file_name", "file_time", counts.alias("counts"), blank.alias("blank"),
            bad.alias("bad"), F.xxhash64("line_no", "line").alias("h1"), F.xxhash64("line", "line_no").alias("h2"))

    rows = reduce(DataFrame.union, [judged(*feed) for feed in feeds.items()])
    numbered = rows.groupBy("source", "file_name", "h1", "h2").agg(
        F.min("file_time").alias("landed_at"), F.count_if("counts").alias("lines"),
        F.count_if(F.col("counts") & F.col("blank")).alias("blank"),
        F.count_if(F.col("counts") & ~F.col("blank") & F.col("bad")).alias("bad"))
    files = numbered.groupBy("source", "file_name").agg(
        F.min("landed_at").alias("landed_at"), *(F.sum(c).alias(c) for c in ("lines", "blank", "bad")),
        F.struct(F.bit_xor("h1"), F.bit_xor("h2"), F.count(F.lit(1))).alias("content"))
    firsts = files.groupBy("source", "content").agg(
        F.min(F.struct("landed_at", "file_name"))["file_name"].alias("original"))
    return files.join(firsts, ["source", "content"]).select(
        "source", "file_name", "landed_at", "lines", "blank", "bad",
        (F.col("lines") - F.col("blank") - F.col("bad")).alias("good"),
        F.nullif("original", "file_name").alias("copy_of"))


MERGED_LINES = "file_name string, file_time timestamp, line_no int, line string, source string, day date"


def merge_landed(feeds: dict[str, DataFrame], folder: str) -> DataFrame:
    """Merge landed files into few large ones per source and UTC day, under ``folder``.

    Files not merged before are added to the lines of their days, and only those days
    are written again, each to as many files as its size asks for.  Listing the new
    files in ``merged`` comes last and puts the run into effect, so readers see every
    line exactly once before, during and after it, and a broken run is done over.
    """
    lines = reduce(DataFrame.union, [df.select("file_name", "file_time", "line_no", "line", F.lit(source).alias("source"))
                                     for source, df in feeds.items()])
    spark, keys = lines.sparkSession, ["source", "file_name"]
    last = latest_batch(spark, f"{folder}/merged")
    if last >= 0:
        merged = read_batches(spark, f"{folder}/merged").where(F.col("batch_id") <= last)
        lines = lines.join(merged, keys, "left_anti")
    # Only the files' names meet here; their number does not depend on their lines.
    days = lines.select("source", F.to_date("file_time").alias("day")).distinct()
    new = lines.withColumn("day", F.to_date("file_time")).select("file_name", "file_time", "line_no", "line", "source", "day")
    if not days.isEmpty():
        whole = new if last < 0 else new.union(merged_lines(spark, folder).join(days, ["source", "day"], "left_semi").select(*new.columns))
        whole.hint("rebalance", "source", "day").write.mode("overwrite").partitionBy("source", "day") \
            .parquet(batch_folder(f"{folder}/lines", last + 1))
        idempotent_writer(f"{folder}/merged")(lines.select(*keys).distinct(), last + 1)
    return merged_lines(spark, folder)


def merged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All merged lines, as of the last finished run."""
    last = latest_batch(spark, f"{folder}/merged")
    return newest_parts(spark, f"{folder}/lines", MERGED_LINES, ["source", "day"], last)


def lateness(events: DataFrame) -> DataFrame:
    """Delay in seconds between event and arrival, per source and UTC hour of arrival.

    ``events`` has ``source, arrived, happened``; rows without an event time are left
    out.  Percentiles are approximate to a ten-thousandth of the rows; the largest
    delay is exact.
    """
    delay = (F.unix_micros("arrived") - F.unix_micros("happened")) / 1_000_000
    hour = F.timestamp_seconds(F.floor(F.unix_micros("arrived") / 3_600_000_000) * 3600)
    found = events.select("source", hour.alias("hour_start"), delay.alias("delay")).groupBy("source", "hour_start").agg(
        F.count("delay").alias("cnt"), F.percentile_approx("delay", [0.5, 0.95, 0.99], 10000).alias("p"),
        F.max("delay").alias("max_delay"))
    return found.where(F.col("cnt") > 0).select(
        "source", "hour_start", "cnt", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"),
        F.col("p")[2].alias("p99"), "max_delay")


# -- runs over the input tables --------------------------------------------------
def landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = audited_files({source: read_table(spark, tables_dir, table) for source, table in LINE_SOURCES.items()})
    return found.select("source", "file_name", "landed_at", "lines", "blank", "bad", "good", "copy_of")


def landing_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed files of all line feeds, merged by day."""
    feeds = {source: read_table(spark, tables_dir, table) for source, table in LINE_SOURCES.items()}
    return merge_landed(feeds, run_folder(spark, "landing_compaction")).select("source", "day", "file_name", "file_time", "line_no", "line")


def feed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    access = parse_access_lines(read_table(spark, tables_dir, "access_lines"))
    posts = read_table(spark, tables_dir, "posts")
    staff = parse_staff(read_table(spark, tables_dir, "staff_lines"), "file_time")
    return lateness(access.select(F.lit("access").alias("source"), F.col("received_at").alias("arrived"),
                                  F.col("ts").alias("happened"))
                    .union(posts.select(F.lit("posts"), "received_at", "created_at"))
                    .union(staff.select(F.lit("staff"), "file_time", "loaddate")))
