"""Time-window aggregation.

Fine sliding windows (300 s sliding by 1 s) are not built with
``F.window``: it would copy every row into all 300 windows that hold it.
Instead rows are first counted per key and pane (one slide wide), and each
pane becomes two change points, ``+n`` where its first window ends and ``-n``
after its last.  A running sum over the change points of a key gives the
count of every window as constant runs, and only the runs are expanded into
one row per window end.  The work before the expansion does not depend on
how many windows overlap.

The running sum is partitioned by key and by a time chunk (an hour of panes
by default).  Each pane is copied into the one or two chunks whose window
ends it reaches, so a chunk holds everything it needs and a hot key is split
into many independent, bounded groups.

Rankings per window are taken from the runs too (``top_k_from_runs``): runs
are shuffled by short time buckets, pruned by a per-bucket rank floor, and
only the survivors are expanded and ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.functions.times import epoch_seconds
from lakeline.tables import saved


def pane_counts(df: DataFrame, key: str, ts: str, slide_s: int = 1,
                weight: Column | None = None) -> DataFrame:
    """Rows ``(key, pane, n)``: the count (or weight sum) of rows per key and
    pane, where pane ``p`` covers ``[p * slide_s, (p + 1) * slide_s)`` seconds
    since the epoch.  Groups with a null time or key are kept here and count
    nowhere in the window steps."""
    pane = F.floor(epoch_seconds(F.col(ts)) / F.lit(slide_s)).cast("bigint")
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    # Rows with a null key or time stay as (at most one per key and pane)
    # aggregated rows; the window steps skip them.  Filtering here instead
    # would be pushed down to the input and re-run the key expression.
    return df.groupBy(F.col(key), pane.alias("pane")).agg(agg.alias("n"))


def pane_runs(panes: DataFrame, key: str, panes_per_window: int,
              chunk_panes: int = 3600) -> DataFrame:
    """From ``(key, pane, n)`` rows, rows ``(key, cnt, lo, hi)``: the window
    ending at every pane ``e`` in ``[lo, hi)`` holds ``cnt`` (non-zero) for
    the key, where a window ending at ``e`` covers panes
    ``[e - panes_per_window, e)``."""
    k = int(panes_per_window)
    c = max(int(chunk_panes), k)
    p = F.col("pane")
    chunk = F.explode(F.sequence(F.floor((p + 1) / c), F.floor((p + k) / c)).cast("array<bigint>"))
    change = F.explode(F.array(
        F.struct((p + 1).alias("t"), F.col("n").alias("d")),
        F.struct((p + k + 1).alias("t"), (-F.col("n")).alias("d")),
    ))
    deltas = (panes.select(key, "n", "pane", chunk.alias("chunk"))
              .select(key, "chunk", change.alias("e"))
              .select(key, "chunk", F.col("e.t").alias("t"), F.col("e.d").alias("d")))
    w = Window.partitionBy(key, "chunk").orderBy("t")
    runs = deltas.select(
        key, "chunk", "t",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("v"),
        F.lead("t").over(w).alias("t_next"),
    )
    lo = F.greatest(F.col("t"), F.col("chunk") * c)
    hi = F.least(F.col("t_next"), (F.col("chunk") + 1) * c)
    # A null key counts nowhere (a null pane already has no chunk).  The test
    # reads the running sum, so it stays after the window step.
    cnt = F.when(F.col(key).isNull(), F.lit(0)).otherwise(F.col("v"))
    return runs.select(key, cnt.alias("cnt"), lo.alias("lo"), hi.alias("hi")) \
        .where((F.col("cnt") != 0) & (F.col("lo") < F.col("hi")))


def slide_panes(panes: DataFrame, key: str, panes_per_window: int,
                chunk_panes: int = 3600) -> DataFrame:
    """From ``(key, pane, n)`` rows, rows ``(key, end_pane, cnt)`` for every
    window ``[end_pane - panes_per_window, end_pane)`` (in panes) whose total
    is non-zero."""
    runs = pane_runs(panes, key, panes_per_window, chunk_panes)
    return runs.select(key, F.explode(F.sequence("lo", F.col("hi") - 1)).alias("end_pane"), "cnt")


def top_k_from_runs(runs: DataFrame, key: str, k: int = 10, bucket_panes: int = 20,
                    only: DataFrame | None = None) -> DataFrame:
    """Rows ``(end_pane, rank, key, cnt)``: the ``k`` keys with the highest
    count at every window end, ties broken by key ascending.

    Runs are cut at bucket edges and shuffled by bucket and key (a run is a few
    numbers, far smaller than the window rows it stands for).  Inside a
    bucket, a key whose pieces cover the whole bucket never drops below its
    smallest count there (its floor).  Take the ``k``-th best such key by
    (floor descending, key ascending), ``(L, K)``: at every end of the bucket
    ``k`` keys rank at least as high as ``(L, K)``, so a piece with a count
    below ``L``, or equal to ``L`` with a key after ``K``, cannot rank within
    ``k`` and is dropped before the rest are expanded to one row per window
    end and ranked.  A bucket holds at most ``bucket_panes`` window ends of
    every key, however much data there is.

    ``only`` (rows ``bucket``) names the buckets to rank; the default is all.
    """
    b = int(bucket_panes)
    bucket = F.explode(F.sequence(F.floor(F.col("lo") / b), F.floor((F.col("hi") - 1) / b)))
    pieces = runs.select(key, "cnt", "lo", "hi", bucket.alias("bucket")).select(
        key, "cnt", "bucket",
        F.greatest(F.col("lo"), F.col("bucket") * b).alias("lo"),
        F.least(F.col("hi"), (F.col("bucket") + 1) * b).alias("hi"))
    if only is not None:
        pieces = pieces.join(only, "bucket", "left_semi")
    # By bucket and key, so that no task gets every key of a bucket; only the
    # best floors and the pieces that can still rank meet by bucket.
    pieces = pieces.repartition("bucket", key)
    # Per bucket, the k-th highest floor among keys that span the bucket.
    spans = (pieces.groupBy("bucket", key)
             .agg(F.sum(F.col("hi") - F.col("lo")).alias("_len"), F.min("cnt").alias("_floor"))
             .where(F.col("_len") == b))
    nth = F.row_number().over(Window.partitionBy("bucket").orderBy(F.col("_floor").desc(), F.col(key).asc()))
    floors = spans.select("bucket", key, "_floor", nth.alias("_n")).where(F.col("_n") == k) \
        .select("bucket", F.col("_floor").alias("_min_cnt"), F.col(key).alias("_min_key"))
    kept = pieces.join(floors, "bucket", "left").where(
        F.col("_min_cnt").isNull() | (F.col("cnt") > F.col("_min_cnt"))
        | ((F.col("cnt") == F.col("_min_cnt")) & (F.col(key) <= F.col("_min_key"))))
    rows = kept.select(key, "cnt", "bucket", F.explode(F.sequence("lo", F.col("hi") - 1)).alias("end_pane"))
    w = Window.partitionBy("bucket", "end_pane").orderBy(F.col("cnt").desc(), F.col(key).asc())
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("end_pane", F.col("rank").cast("int").alias("rank"), key, "cnt"))


def sliding_top_k(panes: DataFrame, key: str, size_s: int = 300, slide_s: int = 1, k: int = 10,
                  chunk_s: int = 3600, bucket_s: int = 20) -> DataFrame:
    """Top ``k`` keys per sliding window from ``pane_counts`` rows:
    ``(window_end, rank, key, cnt)``."""
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    runs = pane_runs(panes, key, size_s // slide_s, max(chunk_s // slide_s, 1))
    top = top_k_from_runs(runs, key, k, max(bucket_s // slide_s, 1))
    return top.select(F.timestamp_seconds(F.col("end_pane") * slide_s).alias("window_end"), "rank",
                      key, F.col("cnt").cast("bigint").alias("cnt"))


# Keys that a summary of a block's rows tracks, and the share of the rows it sums up
# that a key missing from its list can have.
TRACKED_KEYS = 3072
SUMMARY_ERROR = 7 / 4096
BLOCKS_PER_WINDOW = 3


def heavy_keys(df: DataFrame, key: str, ts: str, size_s: int, epsilon: float,
               tracked: int = TRACKED_KEYS, error: float = SUMMARY_ERROR) -> DataFrame:
    """Keys that may have more than ``epsilon`` of all rows in some window of
    ``size_s`` seconds: rows ``(block, key)`` for each block of a third of a
    window that such a window touches.

    Each block gets one mergeable heavy-hitter summary of bounded size, built
    where the rows are.  The summaries of all blocks that a window around a
    block can reach are merged; a key counts as heavy there if its merged count
    passes ``epsilon`` times the fewest rows that such a window can hold.  Where
    the rows vary too much for the summary's error to allow that decision, the
    block has one row with a null key: every key may be heavy.
    """
    w, length = BLOCKS_PER_WINDOW, size_s // BLOCKS_PER_WINDOW
    own = df.groupBy(F.floor(epoch_seconds(F.col(ts)) / F.lit(length)).alias("own")).agg(
        F.expr(f"approx_top_k_accumulate({key}, {tracked})").alias("summary"), F.count(key).alias("n"))
    near = own.select("own", "summary", "n", F.explode(F.sequence(F.col("own") - w, F.col("own") + w)).alias("block"))
    # A window holds at least w - 1 whole blocks in a row.
    place = F.col("own") - F.col("block")
    whole = [F.sum(F.when(place.between(first, first + w - 2), F.col("n")).otherwise(0)) for first in range(1 - w, 2)]
    merged = near.groupBy("block").agg(F.expr(f"approx_top_k_combine(summary, {tracked})").alias("summary"),
                                       F.sum("n").alias("n"), (F.least(*whole) * F.lit(epsilon)).alias("limit"))
    unclear = F.col("n") * F.lit(error) > F.col("limit")
    listed = F.expr(f"filter(approx_top_k_estimate(summary, {tracked}), x -> x.item is not null and x.count > limit).item")
    return merged.select("block", F.explode(F.when(unclear, F.array(F.lit(None).cast("string"))).otherwise(listed)).alias(key))


def approx_sliding_top_k(df: DataFrame, key: str, ts: str, size_s: int = 300, slide_s: int = 1, k: int = 10,
                         epsilon: float = 0.01, chunk_s: int = 3600, bucket_s: int = 20) -> DataFrame:
    """Top ``k`` keys per sliding window, leaving out keys too light to
    matter: ``(window_end, rank, key, cnt)``.

    Summaries of bounded size name the ``heavy_keys`` first; only rows of these
    are then counted per pane and sent to the window steps.  Reported counts are
    exact; a key left out has at most ``epsilon * N`` of a window's ``N`` rows.
    So each reported count lies in ``[c - epsilon * N, c]``, every key above the
    exact ``k``-th count plus ``epsilon * N`` appears, and none below the
    ``k``-th count minus ``epsilon * N`` does.
    """
    if size_s % slide_s or size_s % BLOCKS_PER_WINDOW:
        raise ValueError(f"window size must be a multiple of the slide and of {BLOCKS_PER_WINDOW}")
    rows = saved(df.select(key, ts), "approx_rows")
    heavy = saved(heavy_keys(rows, key, ts, size_s, epsilon), "approx_heavy_keys")
    return sliding_top_k(pane_counts(rows_of_heavy_keys(rows, heavy, key, ts, size_s), key, ts, slide_s),
                         key, size_s, slide_s, k, chunk_s, bucket_s)


def rows_of_heavy_keys(rows: DataFrame, heavy: DataFrame, key: str, ts: str, size_s: int) -> DataFrame:
    """The rows of heavy keys, and all rows of blocks where every key may be heavy."""
    rows = rows.withColumn("block", F.floor(epoch_seconds(F.col(ts)) / F.lit(size_s // BLOCKS_PER_WINDOW)))
    every = heavy.where(F.col(key).isNull()).select("block", F.lit(True).alias("_every"))
    named = heavy.where(F.col(key).isNotNull()).withColumn("_named", F.lit(True))
    return (rows.join(every, "block", "left").join(named, ["block", key], "left")
            .where("_every or _named").select(key, ts))


def sliding_counts(df: DataFrame, key: str, ts: str, size_s: int = 300, slide_s: int = 1,
                   chunk_s: int = 3600) -> DataFrame:
    """Rows ``(window_end, key, cnt)``: rows per key in every window
    ``[end - size_s, end)`` with ``end`` a multiple of ``slide_s`` seconds,
    for windows holding at least one row.  ``size_s`` must be a multiple of
    ``slide_s``."""
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    panes = pane_counts(df, key, ts, slide_s)
    return sliding_from_panes(panes, key, size_s, slide_s, chunk_s)


def sliding_from_panes(panes: DataFrame, key: str, size_s: int = 300, slide_s: int = 1,
                       chunk_s: int = 3600) -> DataFrame:
    """``sliding_counts`` starting from ``pane_counts`` rows."""
    out = slide_panes(panes, key, size_s // slide_s, max(chunk_s // slide_s, 1))
    return out.select(
        F.timestamp_seconds(F.col("end_pane") * slide_s).alias("window_end"),
        F.col(key), F.col("cnt").cast("bigint").alias("cnt"))


def top_k_per_window(counts: DataFrame, key: str, k: int = 10, window_col: str = "window_end",
                     count_col: str = "cnt") -> DataFrame:
    """The ``k`` keys with the highest count in each window, ties broken by
    key ascending (binary order), with ``rank`` 1..k.

    Filtering ``row_number() <= k`` lets Spark insert a partial group limit
    before the shuffle, so each task sends at most ``k`` rows per window.
    """
    w = Window.partitionBy(window_col).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(window_col, F.col("rank").cast("int").alias("rank"), key, count_col))


def window_aggregate(df: DataFrame, keys: list[str], ts: str, size: str, slide: str | None,
                     aggs: list[Column]) -> DataFrame:
    """Aggregates per key and epoch-aligned event-time window (tumbling when
    ``slide`` is None).  For coarse windows, where a row lands in only a few
    windows, Spark's ``window`` is the right tool.  Output has
    ``window_start`` and ``window_end``."""
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = df.where(F.col(ts).isNotNull()).groupBy(*keys, win.alias("w")).agg(*aggs)
    names = [c for c in out.columns if c != "w"]
    return out.select(*keys, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), *[n for n in names if n not in keys])
