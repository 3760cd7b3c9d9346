"""Message log: decoded values, archived lines and JSON payloads.

Input ``messages``: ``topic, partition, offset, ts, key, value`` with binary
key and value.  ``(topic, partition, offset)`` names a record; a record
delivered twice appears twice and is processed twice, as a consumer would.
Values are decoded as UTF-8 with invalid sequences replaced by U+FFFD.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.jsonl import is_json_object, with_json_fields
from lakeline.functions.text import null_if_prefix, space_tokens
from lakeline.session import run_folder
from lakeline.sinks.files import read_delimited_output, write_parquet
from lakeline.sources.messages import decoded_values, subscribe
from lakeline.streaming.positions import joined_ranges, unseen
from lakeline.streaming.runner import AVAILABLE_NOW, batch_folder, idempotent_writer, latest_batch, run_stream, \
    stream_to_csv, stream_to_parquet
from lakeline.tables import read_table, stream_table

LINES_TOPIC, PAYLOADS_TOPIC = "lines", "payloads"
DEFAULT_TOPICS = (LINES_TOPIC, PAYLOADS_TOPIC)
ARCHIVE_PREFIX = "REALLY"
BLANKED_PREFIX = "awesome"


# -- transforms ------------------------------------------------------------
def message_texts(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """``value`` decoded to text for records of the given topics."""
    return decoded_values(subscribe(records, topics))


def archived_lines(records: DataFrame, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Line texts starting with ``prefix`` (case-sensitive), as ``word``."""
    texts = decoded_values(subscribe(records, [LINES_TOPIC]))
    return texts.where(F.col("value").startswith(prefix)).select(F.col("value").alias("word"))


def blank_prefixed_lines(records: DataFrame, prefix: str = BLANKED_PREFIX) -> DataFrame:
    """``partition, offset, word``: the line text, or null when it starts
    with ``prefix``."""
    texts = decoded_values(subscribe(records, [LINES_TOPIC]), "partition", "offset")
    return texts.select("partition", "offset", null_if_prefix("value", prefix).alias("word"))


def payload_fields(records: DataFrame) -> DataFrame:
    """``partition, offset, key1, level2key1`` of payload records; nulls for
    values that are missing, not one JSON object, or lack the keys."""
    texts = decoded_values(subscribe(records, [PAYLOADS_TOPIC]), "partition", "offset")
    return with_json_fields(texts, "value", {"key1": "$.key1", "level2key1": "$.key2.level2key1"}).drop("value")


def bad_payloads(records: DataFrame) -> DataFrame:
    """Payload records whose value is null or not exactly one JSON object."""
    texts = decoded_values(subscribe(records, [PAYLOADS_TOPIC]), "partition", "offset")
    return texts.where(F.col("value").isNull() | ~is_json_object("value"))


def word_counts(records: DataFrame) -> DataFrame:
    """Uses of each word of the line texts and the records that use it; a record
    delivered again counts once."""
    texts = decoded_values(subscribe(records, [LINES_TOPIC]), "partition", "offset")
    words = texts.dropDuplicates(["partition", "offset"]).select(F.array_sort(space_tokens("value")).alias("word"))
    # In a sorted text, a word that differs from the one before is new to its record.
    before = F.concat(F.array(F.lit(None).cast("string")), "word").alias("before")
    told = (words.select("word", before).select(F.explode(F.arrays_zip("word", "before")).alias("pair"))
            .select("pair.word", (~F.col("pair.word").eqNullSafe(F.col("pair.before"))).alias("new")))
    return told.where(F.col("word") != "").groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_if("new").alias("records"))


# -- jobs ------------------------------------------------------------------
def land_message_values(records_stream: DataFrame, topics: Iterable[str], output: str, checkpoint: str,
                        every: str | None = AVAILABLE_NOW, wait: bool = True):
    """Decoded values of the subscribed topics, appended to Parquet; the
    checkpoint keeps the consumed position, so a restart resumes there."""
    return stream_to_parquet(message_texts(records_stream, topics), output, checkpoint, every, wait=wait)


def archive_lines_stream(records_stream: DataFrame, output: str, checkpoint: str,
                         every: str | None = AVAILABLE_NOW, wait: bool = True):
    """Lines starting with REALLY, appended per micro-batch as CSV with the
    header ``word``; a retried batch replaces its own files."""
    return stream_to_csv(archived_lines(records_stream), output, checkpoint, every, wait=wait)


def archive_prefixed_text(text_stream: DataFrame, prefix: str, output: str, checkpoint: str,
                          every: str | None = AVAILABLE_NOW, wait: bool = True):
    """The archive job over any stream of text lines (``value``), such as
    landed text files or a socket: lines starting with ``prefix`` as CSV."""
    words = text_stream.where(F.col("value").startswith(prefix)).select(F.col("value").alias("word"))
    return stream_to_csv(words, output, checkpoint, every, wait=wait)


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    return read_delimited_output(spark, output, schema="word string, batch_id bigint").select("word")


# Batches after which their counts are added up, so that readers open few files.
BATCHES_PER_TOTAL = 50


def count_words_stream(records_stream: DataFrame, output: str, checkpoint: str,
                       every: str | None = AVAILABLE_NOW, wait: bool = True,
                       batches_per_total: int = BATCHES_PER_TOTAL):
    """Running word counts.  Each batch adds its own counts under ``output`` and
    the ranges of offsets seen so far, which tell a later batch what was delivered
    again, however late.  A retried batch starts from the ranges of the one before
    it and replaces its own files."""
    spark = records_stream.sparkSession
    save_counts, save_totals, save_seen = (idempotent_writer(f"{output}/{part}") for part in ("counts", "totals", "seen"))

    def add(batch: DataFrame, batch_id: int) -> None:
        lines = subscribe(batch, [LINES_TOPIC]).persist()
        seen = spark.createDataFrame([], "partition int, first long, last long")
        if batch_id:
            seen = spark.read.schema(seen.schema).parquet(batch_folder(f"{output}/seen", batch_id - 1))
        counts = word_counts(unseen(lines, seen, "partition", "offset"))
        if (batch_id + 1) % batches_per_total == 0:
            past = word_count_parts(spark, output, batch_id - 1, batches_per_total)
            save_totals(added_up(counts if past is None else past.union(counts)), batch_id)
        save_counts(counts, batch_id)
        now = lines.selectExpr("partition", "offset as first", "offset as last")
        save_seen(joined_ranges(seen.union(now), "partition"), batch_id)
        lines.unpersist()
    return run_stream(records_stream.writeStream.foreachBatch(add), checkpoint, every, wait)


def word_count_parts(spark: SparkSession, output: str, last: int, batches_per_total: int) -> DataFrame | None:
    """Counts that add up to those after batch ``last``: the newest total and the batches since."""
    total = (last + 1) // batches_per_total * batches_per_total - 1
    folders = [batch_folder(f"{output}/totals", total)] if total >= 0 else []
    folders += [batch_folder(f"{output}/counts", k) for k in range(total + 1, last + 1)]
    return spark.read.schema("word string, cnt long, records long").parquet(*folders) if folders else None


def added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.sum("cnt").alias("cnt"), F.sum("records").alias("records"))


def latest_word_counts(spark: SparkSession, output: str, batches_per_total: int = BATCHES_PER_TOTAL) -> DataFrame:
    """Current count of every word."""
    last = latest_batch(spark, f"{output}/counts")
    return added_up(word_count_parts(spark, output, last, batches_per_total))


# -- runs over the input tables --------------------------------------------------
def message_values_stream(spark: SparkSession, tables_dir: str,
                          topics: Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    run = run_folder(spark, "message_values_stream")
    land_message_values(stream_table(spark, tables_dir, "messages"), topics, f"{run}/values",
                        f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/values")


def really_lines_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "really_lines_archive")
    archive_lines_stream(stream_table(spark, tables_dir, "messages"), f"{run}/archive", f"{run}/checkpoint")
    return read_archive(spark, f"{run}/archive")


def message_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "message_word_counts")
    count_words_stream(stream_table(spark, tables_dir, "messages"), f"{run}/counts", f"{run}/checkpoint")
    return latest_word_counts(spark, f"{run}/counts")


def lines_null_if_awesome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blank_prefixed_lines(read_table(spark, tables_dir, "messages"))


def payload_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_fields(read_table(spark, tables_dir, "messages"))


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "payload_quarantine")
    write_parquet(bad_payloads(read_table(spark, tables_dir, "messages")), f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


# -- reference SQL (DuckDB) --------------------------------------------------
# DuckDB has no lenient UTF-8 decoder, so these cover records whose value is
# valid UTF-8 or null; the tests check invalid bytes separately.
LINES_NULL_IF_AWESOME_SQL = """
SELECT "partition", "offset",
       CASE WHEN starts_with(CAST(value AS VARCHAR), 'awesome') THEN NULL ELSE CAST(value AS VARCHAR) END AS word
FROM messages WHERE topic = 'lines'"""

REALLY_LINES_ARCHIVE_SQL = """
SELECT CAST(value AS VARCHAR) AS word FROM messages
WHERE topic = 'lines' AND starts_with(CAST(value AS VARCHAR), 'REALLY')"""
