"""Message logs: Kafka topics and landed copies of them.

A message log record has ``topic, partition, offset, key, value`` (binary
key and value) and a log time.  The same transforms run on a live Kafka
subscription and on a landed log table read as a stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.text import decode_utf8


def stream_kafka(spark: SparkSession, servers: str, topics: Iterable[str], **options) -> DataFrame:
    """Subscribe to topics on a Kafka cluster (needs the spark-sql-kafka
    package).  Offsets are tracked in the query's checkpoint, so a restarted
    query resumes where it stopped.  Columns follow the landed log layout."""
    df = (spark.readStream.format("kafka")
          .option("kafka.bootstrap.servers", servers)
          .option("subscribe", ",".join(topics))
          .option("startingOffsets", options.pop("startingOffsets", "earliest"))
          .options(**options).load())
    return df.withColumnRenamed("timestamp", "ts").select("topic", "partition", "offset", "ts", "key", "value")


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket with their arrival time (``value, ts``).  A
    socket cannot replay, so use it for demos only; production jobs read a
    replayable source."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .option("includeTimestamp", "true").load().withColumnRenamed("timestamp", "ts"))


def subscribe(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records of the given topics; the filter reaches the Parquet scan of a
    landed log."""
    topics = list(topics)
    return records.where(F.col("topic").isin(topics)) if topics else records.where(F.lit(False))


def decoded_values(records: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` plus ``value`` decoded as UTF-8 text (invalid byte
    sequences become U+FFFD, null stays null)."""
    return records.select(*keep, decode_utf8("value").alias("value"))
