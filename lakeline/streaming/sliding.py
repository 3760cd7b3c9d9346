"""Top-k per fine sliding window on a stream, emitted as windows close.

Spark's streaming aggregation cannot rank inside a window, and a 300 s
window sliding by 1 s would keep 300 copies of every row in state.  This
operator keeps an exact, append-only *pane table* instead:

* each micro-batch adds its counts per key and pane to
  ``panes/hour=<h>/emit=<n>`` (replaced if the batch is retried);
* the high-water mark of event time so far, minus the allowed lateness, is
  the watermark; windows that end at or before it are closed;
* the batch ranks every newly closed window, and re-ranks those closed windows
  that its own (late) rows fall in, into ``rankings/emit=<n>``;
* ``finish`` ranks the windows still open when a bounded run ends.

The current ranking of a window is its latest emission.  Every row counts,
however late, so the final rankings equal a batch computation over the same
rows.  Windows are computed with the pane/change-point method of
``lakeline.operators.windows``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.operators.windows import pane_counts, pane_runs, top_k_from_runs
from lakeline.streaming.runner import run_stream


class SlidingTopK:
    """Incremental top-``k`` keys per window ``[end - size_s, end)``, for
    every ``end`` that is a multiple of ``slide_s`` seconds.  With ``k=None``
    it emits every key's count instead of a ranking.

    Panes are stored partitioned by hour of event time, then by emission, so
    a batch lists and reads only the hours of the windows it ranks; the
    high-water mark is carried from one batch to the next in a one-row file.
    """

    def __init__(self, key: str, ts: str, state_dir: str, size_s: int = 300, slide_s: int = 1,
                 k: int | None = 10, lateness_s: int = 0,
                 chunk_s: int = 3600, prepare: Callable[[DataFrame], DataFrame] | None = None):
        if size_s % slide_s:
            raise ValueError("window size must be a multiple of the slide")
        self.key, self.ts, self.k, self.slide_s = key, ts, k, slide_s
        # Turns a micro-batch of raw rows into rows with ``key`` and ``ts``.
        self.prepare = prepare or (lambda df: df)
        self.kp = size_s // slide_s
        self.late_p = -(-lateness_s // slide_s)
        self.chunk_p = max(chunk_s // slide_s, self.kp)
        self.hour_p = max(3600 // slide_s, 1)
        root = state_dir.rstrip("/")
        self.panes, self.marks, self.rankings = f"{root}/panes", f"{root}/marks", f"{root}/rankings"

    # -- reading state -------------------------------------------------------
    @staticmethod
    def _read(spark: SparkSession, path: str) -> DataFrame | None:
        try:
            return spark.read.parquet(path)
        except AnalysisException:
            return None

    def _seen_before(self, spark: SparkSession, emit: int) -> int | None:
        """High-water mark after the previous batch (batches run in order,
        and each writes its mark before the next starts)."""
        prev = self._read(spark, f"{self.marks}/emit={emit - 2}")
        return None if prev is None else prev.first()[0]

    def _rank(self, spark: SparkSession, ends: DataFrame) -> DataFrame:
        """Rankings of the windows that end at the panes in ``ends``."""
        b = max(20 // self.slide_s, 1)
        bucket = F.floor(F.col("end_pane") / b).alias("bucket")
        needed = (ends.select(bucket).distinct()
                  .select(F.explode(F.sequence(F.col("bucket") * b - self.kp, F.col("bucket") * b + b - 1)).alias("pane"))
                  .distinct())
        hours = needed.select(F.floor(F.col("pane") / self.hour_p).alias("hour")).distinct().collect()
        try:
            # List only the hour folders the windows need.
            stored = spark.read.option("basePath", self.panes).parquet(
                f"{self.panes}/hour={{{','.join(str(h[0]) for h in hours)}}}")
        except AnalysisException:
            stored = spark.createDataFrame([], f"{self.key} string, pane bigint, n bigint")
        panes = stored.join(needed, "pane", "left_semi").groupBy(self.key, "pane").agg(F.sum("n").alias("n"))
        runs = pane_runs(panes, self.key, self.kp, self.chunk_p)
        end = F.timestamp_seconds(F.col("end_pane") * self.slide_s).alias("window_end")
        if self.k is None:
            rows = runs.select(self.key, "cnt", F.explode(F.sequence("lo", F.col("hi") - 1)).alias("end_pane"))
            return rows.join(ends, "end_pane", "left_semi") \
                .select(end, self.key, F.col("cnt").cast("bigint").alias("cnt"))
        top = top_k_from_runs(runs, self.key, self.k, b, only=ends.select(bucket).distinct())
        return top.join(ends, "end_pane", "left_semi") \
            .select(end, "rank", self.key, F.col("cnt").cast("bigint").alias("cnt"))

    def _emit(self, spark: SparkSession, emit: int, ends: DataFrame) -> None:
        self._rank(spark, ends).write.mode("overwrite").parquet(f"{self.rankings}/emit={emit}")

    # -- the foreachBatch step -------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        emit = 2 * batch_id
        rows = self.prepare(batch)
        panes = (pane_counts(rows, self.key, self.ts, self.slide_s)
                 .withColumn("hour", F.floor(F.col("pane") / self.hour_p))
                 .withColumn("emit", F.lit(emit))
                 # One file for an hour with few rows, more for a busy one.
                 .hint("rebalance", "hour")
                 .persist())
        try:
            # Dynamic overwrite replaces only this batch's folders on a retry.
            panes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("hour", "emit").parquet(self.panes)
            lo_p, hi_p = panes.agg(F.min("pane"), F.max("pane")).first()
            late = self._late_ends(panes, before := self._seen_before(spark, emit))
        finally:
            panes.unpersist()
        seen = before if lo_p is None else (hi_p if before is None else max(before, hi_p))
        if seen is not None:
            spark.createDataFrame([(seen,)], "seen bigint").write.mode("overwrite") \
                .parquet(f"{self.marks}/emit={emit}")
        if lo_p is None:
            return
        first_new = lo_p + 1 if before is None else before - self.late_p + 1
        ends = spark.range(first_new, max(first_new, seen - self.late_p + 1)).toDF("end_pane")
        if late:
            ends = ends.union(spark.createDataFrame(late, "lo bigint, hi bigint")
                              .select(F.explode(F.sequence("lo", "hi")))).distinct()
        self._emit(spark, emit, ends)

    def _late_ends(self, panes: DataFrame, before: int | None) -> list[tuple[int, int]]:
        """Ranges of already closed window ends whose windows hold late rows of
        this batch.  They follow from times alone, so their number does not grow
        with the rows."""
        if before is None:
            return []
        closed = before - self.late_p
        block = max(1200 // self.slide_s, 1)
        ends = (panes.where(F.col("pane") < closed).select("pane").distinct()
                .select(F.explode(F.sequence(F.col("pane") + 1, F.least(F.col("pane") + self.kp, F.lit(closed)))).alias("e"))
                .distinct())
        runs = ends.withColumn("island", F.col("e") - F.row_number().over(
            Window.partitionBy(F.floor(F.col("e") / block)).orderBy("e")))
        return [tuple(r) for r in runs.groupBy("island", F.floor(F.col("e") / block)).agg(F.min("e"), F.max("e"))
                .select("min(e)", "max(e)").collect()]

    def finish(self, spark: SparkSession) -> None:
        """Rank the windows that are still open (end of a bounded run)."""
        marks = self._read(spark, self.marks)
        if marks is None:
            return
        last = marks.agg(F.max("emit"), F.max("seen")).first()
        emit, seen = last[0] + 1, last[1]
        self._emit(spark, emit, spark.range(seen - self.late_p + 1, seen + self.kp + 1).toDF("end_pane"))

    def run(self, stream: DataFrame, checkpoint: str, every: str | None = None, wait: bool = True):
        """Run over a stream whose micro-batches ``prepare`` turns into rows
        with ``key`` and ``ts``.  A bounded run (``every=None``, the default)
        processes what is available and finishes by ranking the open windows.
        With a clock such as ``"10 seconds"`` the stream keeps running and
        windows are ranked as they close; ``wait=False`` returns the running
        query at once."""
        query = run_stream(stream.writeStream.foreachBatch(self.process), checkpoint, every, wait=wait)
        if every is None and wait:
            self.finish(stream.sparkSession)
        return query

    def result(self, spark: SparkSession) -> DataFrame:
        """Current ranking of every window: its latest emission."""
        r = self._read(spark, self.rankings)
        if r is None:
            rank = "" if self.k is None else "rank int, "
            return spark.createDataFrame([], f"window_end timestamp, {rank}{self.key} string, cnt bigint")
        latest = F.max("emit").over(Window.partitionBy("window_end"))
        cols = ["window_end", self.key, "cnt"] if self.k is None else ["window_end", "rank", self.key, "cnt"]
        return r.withColumn("_latest", latest).where(F.col("emit") == F.col("_latest")).select(*cols)
