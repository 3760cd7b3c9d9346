"""Social post feed: keyword tracking, hashtag counts and trends, and counts
of the texts captured from raw post dumps.

Input ``posts``: ``post_id, created_at, received_at, user_name, lang, text,
raw``; redelivered posts repeat a row and every analytic counts them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.text import RAW_TEXT_PATTERN, has_any_token, hashtags, raw_post_text
from lakeline.operators.ranking import global_row_number, rank_within_large
from lakeline.operators.windows import approx_sliding_top_k, pane_counts, sliding_from_panes, \
    sliding_top_k, top_k_per_window
from lakeline.session import run_folder
from lakeline.streaming.runner import AVAILABLE_NOW, idempotent_writer, per_batch_sql, run_stream, \
    stream_to_parquet
from lakeline.streaming.sliding import SlidingTopK
from lakeline.tables import read_table, stream_table

# Terms tracked by default: the feed's hot hashtag.
DEFAULT_TERMS = ("#glowfest",)
WINDOW_S, SLIDE_S, TOP_K = 300, 1, 10
BATCH_S = 30
APPROX_EPSILON = 0.01


# -- transforms ------------------------------------------------------------
def track_keywords(posts: DataFrame, terms: Iterable[str] = ()) -> DataFrame:
    """Posts with a white-space-delimited token equal to a term, ignoring
    case; no terms keeps every post."""
    return posts.where(has_any_token("text", terms))


def hashtag_uses(posts: DataFrame) -> DataFrame:
    """One row per hashtag use: ``post_id, created_at, hashtag``."""
    return posts.select("post_id", "created_at", F.explode(hashtags("text")).alias("hashtag"))


def hashtag_window_counts_of(posts: DataFrame) -> DataFrame:
    uses = hashtag_uses(posts)
    return sliding_from_panes(pane_counts(uses, "hashtag", "created_at", SLIDE_S), "hashtag",
                              WINDOW_S, SLIDE_S)


def trending_of(posts: DataFrame, k: int = TOP_K) -> DataFrame:
    panes = pane_counts(hashtag_uses(posts), "hashtag", "created_at", SLIDE_S)
    return sliding_top_k(panes, "hashtag", WINDOW_S, SLIDE_S, k)


def approx_trending_of(posts: DataFrame, k: int = TOP_K, epsilon: float = APPROX_EPSILON) -> DataFrame:
    """Top ``k`` hashtags per window leaving out hashtags below ``epsilon``
    of the window's uses; each count is within ``epsilon`` times the
    window's total uses below the exact one."""
    return approx_sliding_top_k(hashtag_uses(posts), "hashtag", "created_at", WINDOW_S, SLIDE_S, k, epsilon)


def hourly_top_hashtags(posts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most used hashtags in each UTC hour of posting time, ties by
    hashtag ascending."""
    uses = hashtag_uses(posts)
    hour = F.timestamp_seconds(F.floor(F.unix_micros("created_at") / 3_600_000_000) * 3600)
    counts = uses.groupBy(hour.alias("hour_start"), "hashtag").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k_per_window(counts, "hashtag", k, "hour_start")


def text_counts(posts: DataFrame) -> DataFrame:
    """Posts per captured text, ranked by count then text."""
    counts = posts.groupBy(raw_post_text("raw").alias("text")).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = global_row_number(counts, [F.col("cnt").desc(), F.col("text").asc()])
    return ranked.select("text", "cnt", "rank")


def hashtag_totals_of(posts: DataFrame) -> DataFrame:
    """Uses and distinct posts per hashtag, ranked by uses then hashtag."""
    totals = hashtag_uses(posts).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_distinct("post_id").alias("posts"))
    ranked = global_row_number(totals, [F.col("cnt").desc(), F.col("hashtag").asc()])
    return ranked.select("hashtag", "cnt", "posts", "rank")


def hashtag_pairs_of(posts: DataFrame) -> DataFrame:
    """Hashtags used in the same post: posts that have both, and their share of
    the posts that have either.  A redelivered post counts once, as does a hashtag
    repeated in one post."""
    tagged = (posts.select("post_id", "text").dropDuplicates(["post_id"])
              .select(F.array_distinct(hashtags("text")).alias("tags")))
    uses = tagged.select("tags", F.explode("tags").alias("tag_a"))
    single = uses.groupBy("tag_a").agg(F.count(F.lit(1)).alias("posts_a"))
    both = (uses.select("tag_a", F.explode(F.filter("tags", lambda t: t > F.col("tag_a"))).alias("tag_b"))
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts_both")))
    either = F.col("posts_a") + F.col("posts_b") - F.col("posts_both")
    return (both.join(single, "tag_a").join(single.toDF("tag_b", "posts_b"), "tag_b")
            .select("tag_a", "tag_b", "posts_both", (F.col("posts_both") / either).alias("jaccard")))


# The per-micro-batch query of the keyword job: captured texts per 30-second
# arrival batch.  Bound parameters keep values out of the SQL text.
BATCH_TEXT_COUNTS_SQL = """
SELECT window(received_at, '{batch_s} seconds').start AS batch_start,
       regexp_extract(raw, :pattern, 1)        AS text,
       count(*)                                AS cnt
FROM {view}
GROUP BY 1, 2
"""


# -- jobs ------------------------------------------------------------------
def land_tracked_posts(posts_stream: DataFrame, terms: Iterable[str], output: str, checkpoint: str,
                       every: str | None = AVAILABLE_NOW, wait: bool = True):
    tracked = track_keywords(posts_stream, terms).select("post_id", "created_at", "text")
    return stream_to_parquet(tracked, output, checkpoint, every, wait=wait)


def keyword_text_counts_stream(posts_stream: DataFrame, terms: Iterable[str], partials: str,
                               checkpoint: str, every: str | None = AVAILABLE_NOW, view: str = "tracked_posts"):
    """Each micro-batch of tracked posts is a view; batch SQL counts captured
    texts per 30-second arrival window and the partial counts are written
    per batch id (replaced on retry)."""
    tracked = track_keywords(posts_stream, terms).select("received_at", "raw")
    sql = BATCH_TEXT_COUNTS_SQL.format(view=view, batch_s=BATCH_S)
    writer = per_batch_sql(tracked, view, sql, idempotent_writer(partials), args={"pattern": RAW_TEXT_PATTERN})
    return run_stream(writer, checkpoint, every)


def merge_batch_text_counts(partials: DataFrame) -> DataFrame:
    """Sum partial counts (a 30-second window may span micro-batches) and
    rank texts within each window."""
    counts = partials.groupBy("batch_start", "text").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    ranked = rank_within_large(counts, ["batch_start"], [F.col("cnt").desc(), F.col("text").asc()])
    return ranked.select("batch_start", "text", "cnt", "rank")


def trending_stream(posts_stream: DataFrame, state_dir: str, checkpoint: str,
                    every: str | None = None, lateness_s: int = 0) -> SlidingTopK:
    """Incremental top-10 hashtags per 300 s / 1 s window of posting time;
    each window's ranking is emitted when it closes."""
    def prepare(posts: DataFrame) -> DataFrame:
        return hashtag_uses(posts).select("hashtag", "created_at")

    op = SlidingTopK("hashtag", "created_at", state_dir, WINDOW_S, SLIDE_S, TOP_K, lateness_s,
                     prepare=prepare)
    op.run(posts_stream.select("post_id", "created_at", "text"), checkpoint, every)
    return op


def hashtag_counts_stream(posts_stream: DataFrame, state_dir: str, checkpoint: str,
                          every: str | None = None, lateness_s: int = 0) -> SlidingTopK:
    """Incremental hashtag counts per 300 s / 1 s window of posting time;
    the final state equals ``hashtag_window_counts_of`` over the same posts."""
    def prepare(posts: DataFrame) -> DataFrame:
        return hashtag_uses(posts).select("hashtag", "created_at")

    op = SlidingTopK("hashtag", "created_at", state_dir, WINDOW_S, SLIDE_S, None, lateness_s,
                     prepare=prepare)
    op.run(posts_stream.select("post_id", "created_at", "text"), checkpoint, every)
    return op


# -- runs over the input tables --------------------------------------------------
def posts_by_keywords(spark: SparkSession, tables_dir: str, terms: Iterable[str] = DEFAULT_TERMS) -> DataFrame:
    run = run_folder(spark, "posts_by_keywords")
    land_tracked_posts(stream_table(spark, tables_dir, "posts"), terms, f"{run}/posts", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/posts")


def hashtag_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashtag_window_counts_of(read_table(spark, tables_dir, "posts"))


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "trending_hashtags")
    op = trending_stream(stream_table(spark, tables_dir, "posts"), f"{run}/state", f"{run}/checkpoint")
    return op.result(spark).select("window_end", "rank", "hashtag", "cnt")


def trending_hashtags_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_trending_of(read_table(spark, tables_dir, "posts"))


def keyword_post_text_counts(spark: SparkSession, tables_dir: str,
                             terms: Iterable[str] = DEFAULT_TERMS) -> DataFrame:
    run = run_folder(spark, "keyword_post_text_counts")
    keyword_text_counts_stream(stream_table(spark, tables_dir, "posts"), terms, f"{run}/partials",
                               f"{run}/checkpoint")
    return merge_batch_text_counts(spark.read.parquet(f"{run}/partials"))


def post_text_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_counts(read_table(spark, tables_dir, "posts"))


def hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashtag_pairs_of(read_table(spark, tables_dir, "posts"))


def hashtag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hashtag_totals_of(read_table(spark, tables_dir, "posts"))


def hashtag_hourly_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_top_hashtags(read_table(spark, tables_dir, "posts"))


# -- reference SQL (DuckDB) --------------------------------------------------
_HASHTAG_USES_SQL = """
WITH uses AS (
  SELECT post_id, created_at, tok AS hashtag
  FROM (SELECT post_id, created_at, unnest(string_split(text, ' ')) AS tok FROM posts)
  WHERE starts_with(tok, '#')
), rows AS (SELECT hashtag AS k, CAST(floor(epoch_us(created_at) / 1000000) AS BIGINT) AS s FROM uses)
, counts AS (SELECT to_timestamp(e) AS window_end, k, count(*) AS cnt
             FROM (SELECT k, unnest(range(s + 1, s + 301)) AS e FROM rows) GROUP BY ALL)
"""

HASHTAG_WINDOW_COUNTS_SQL = _HASHTAG_USES_SQL + "SELECT window_end, k AS hashtag, cnt FROM counts"

TRENDING_HASHTAGS_SQL = _HASHTAG_USES_SQL + """
SELECT window_end, rank, k AS hashtag, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, k) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 10"""

HASHTAG_TOTALS_SQL = _HASHTAG_USES_SQL + """
SELECT hashtag, cnt, posts,
       CAST(row_number() OVER (ORDER BY cnt DESC, hashtag) AS INTEGER) AS rank
FROM (SELECT hashtag, count(*) AS cnt, count(DISTINCT post_id) AS posts FROM uses GROUP BY hashtag)"""

POST_TEXT_COUNTS_SQL = """
SELECT text, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, text) AS INTEGER) AS rank
FROM (SELECT regexp_extract(raw, 'text=(.*)source=', 1) AS text, count(*) AS cnt FROM posts GROUP BY 1)"""

POSTS_BY_KEYWORDS_SQL = r"""
SELECT post_id, created_at, text FROM posts
WHERE list_has_any(regexp_split_to_array(lower(text), '\s+'), ['#glowfest'])"""

KEYWORD_POST_TEXT_COUNTS_SQL = r"""
SELECT batch_start, text, cnt,
       CAST(row_number() OVER (PARTITION BY batch_start ORDER BY cnt DESC, text) AS INTEGER) AS rank
FROM (SELECT to_timestamp(floor(epoch_us(received_at) / 30000000) * 30) AS batch_start,
             regexp_extract(raw, 'text=(.*)source=', 1) AS text, count(*) AS cnt
      FROM posts
      WHERE list_has_any(regexp_split_to_array(lower(text), '\s+'), ['#glowfest'])
      GROUP BY ALL)"""

HASHTAG_HOURLY_TOP_SQL = _HASHTAG_USES_SQL + """
SELECT hour_start, rank, hashtag, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY cnt DESC, hashtag) AS INTEGER) AS rank
  FROM (SELECT to_timestamp(floor(epoch_us(created_at) / 3600000000) * 3600) AS hour_start, hashtag,
               count(*) AS cnt FROM uses GROUP BY ALL)) WHERE rank <= 10"""

HASHTAG_PAIRS_SQL = r"""
WITH tags AS (SELECT DISTINCT post_id, tag FROM (SELECT post_id, unnest(string_split(text, ' ')) AS tag FROM posts)
              WHERE starts_with(tag, '#')),
     single AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag)
SELECT p.*, posts_both / (a.n + b.n - posts_both) AS jaccard
FROM (SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS posts_both
      FROM tags x JOIN tags y ON x.post_id = y.post_id AND x.tag < y.tag GROUP BY ALL) p
JOIN single a ON a.tag = tag_a JOIN single b ON b.tag = tag_b"""
