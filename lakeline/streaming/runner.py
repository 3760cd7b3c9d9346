"""Starting, resuming and finishing streaming queries.

Every query gets its own checkpoint folder.  Restarting a query on the same
checkpoint resumes after the last committed batch: the file source skips
files it already consumed, Kafka resumes from stored offsets, and the
Parquet sink's commit log (``_spark_metadata``) ignores files of a batch
that was retried.  ``foreachBatch`` writers here are made idempotent by
writing each batch to a folder named after its batch id, replaced on retry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = "available-now"


def _triggered(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    if every is None or every == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every)


def run_stream(writer: DataStreamWriter, checkpoint: str, every: str | None = AVAILABLE_NOW,
               wait: bool = True, timeout_s: float | None = None) -> StreamingQuery:
    """Start a prepared writer with a checkpoint and trigger.

    ``every=AVAILABLE_NOW`` (the default) processes what is available in
    rate-limited batches and stops, for backfills and scheduled runs;
    a duration such as ``"30 seconds"`` runs micro-batches on that clock
    until stopped.  With ``wait`` the call blocks until the query ends (or
    ``timeout_s`` passes) and re-raises its failure.
    """
    query = _triggered(writer.option("checkpointLocation", checkpoint), every).start()
    if wait:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            query.stop()
        if query.exception() is not None:
            raise query.exception()
    return query


def with_lateness(df: DataFrame, ts: str, delay: str) -> DataFrame:
    """Declare how late event time may be; state for older windows is dropped."""
    return df.withWatermark(ts, delay)


def stream_to_parquet(df: DataFrame, path: str, checkpoint: str, every: str | None = AVAILABLE_NOW,
                      partition_by: list[str] | None = None, wait: bool = True) -> StreamingQuery:
    """Append-mode Parquet sink with a commit log: readers of ``path`` see
    only committed batches, each exactly once."""
    w = df.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return run_stream(w, checkpoint, every, wait)


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def idempotent_writer(path: str, fmt: str = "parquet", **options) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch to its own
    folder ``batch_id=<n>`` under ``path``, replacing it if the batch is
    retried, so a retry never duplicates rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).options(**options).save(batch_folder(path, batch_id))
    return write


def stream_to_csv(df: DataFrame, path: str, checkpoint: str, every: str | None = AVAILABLE_NOW,
                  wait: bool = True) -> StreamingQuery:
    """Append each micro-batch as CSV files with a header line, idempotently
    per batch (see ``idempotent_writer``)."""
    from lakeline.sinks.files import EXACT_TEXT_OPTIONS
    write = idempotent_writer(path, "csv", header="true", **EXACT_TEXT_OPTIONS)
    return run_stream(df.writeStream.foreachBatch(write), checkpoint, every, wait)


def stream_to_console(df: DataFrame, mode: str = "append", rows: int = 10, truncate: bool = True,
                      checkpoint: str | None = None, every: str | None = None,
                      wait: bool = False) -> StreamingQuery:
    """Print the head of each batch (or the whole aggregate in complete
    mode) on the driver's console, for watching a job."""
    w = df.writeStream.format("console").outputMode(mode).option("numRows", str(rows)) \
        .option("truncate", str(truncate).lower())
    if checkpoint is None:
        return _triggered(w, every or "10 seconds").start()
    return run_stream(w, checkpoint, every or "10 seconds", wait)


def per_batch_sql(df: DataFrame, view: str, sql: str, sink: Callable[[DataFrame, int], None],
                  args: dict | None = None) -> DataStreamWriter:
    """A writer that exposes each micro-batch as the temporary view ``view``,
    runs batch SQL over it (values in ``args`` bound as ``:name``
    parameters) and hands the result to ``sink(result, batch_id)``.  Inside
    a batch, SQL may use everything batch SQL allows (global sorts, ranking
    windows), since the batch is bounded."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView(view)
        result = batch.sparkSession.sql(sql, args=args) if args else batch.sparkSession.sql(sql)
        sink(result, batch_id)
    return df.writeStream.foreachBatch(each)


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read everything written by an ``idempotent_writer`` (adds ``batch_id``)."""
    return spark.read.format(fmt).options(**options).load(path)


def latest_batch(spark: SparkSession, path: str) -> int:
    """Number of the last batch that an ``idempotent_writer`` finished, -1 if none."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/batch_id=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in found or ()), default=-1)


def newest_parts(spark: SparkSession, path: str, schema: str, parts: list[str], last: int) -> DataFrame:
    """A table of which each batch wrote some ``parts`` (partition columns) anew, as
    it was after batch ``last``: of every part the newest version."""
    written = spark.read.schema(f"{schema}, batch_id int").parquet(path).where(F.col("batch_id") <= last)
    newest = written.groupBy(*parts).agg(F.max("batch_id").alias("batch_id"))
    return written.join(newest, [*parts, "batch_id"], "left_semi").drop("batch_id")
