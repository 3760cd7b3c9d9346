"""Each streaming job, stopped after part of its input and restarted on the
same checkpoint, ends with exactly the rows of one pass over all input."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeline.plans import messages, posts, staff, weblog
from lakeline.tables import stream_table


def _split_table(spark, src_dir, name, dest_dir, key):
    """Write the table as two part files landed one after the other."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    first = df.where(F.pmod(F.hash(key), F.lit(2)) == 0)
    second = df.where(F.pmod(F.hash(key), F.lit(2)) == 1)
    target = os.path.join(dest_dir, f"{name}.parquet")
    return df, first, second, target


JOBS = {
    "access_lines": ("line_id", lambda s, out, ck: weblog.land_access_table(s, out, ck),
                     lambda df: weblog.parse_access_lines(df)),
    "messages": ("offset", lambda s, out, ck: messages.land_message_values(s, ["lines", "payloads"], out, ck),
                 lambda df: messages.message_texts(df, ["lines", "payloads"])),
    "posts": ("post_id", lambda s, out, ck: posts.land_tracked_posts(s, ["#glowfest"], out, ck),
              lambda df: posts.track_keywords(df, ["#glowfest"]).select("post_id", "created_at", "text")),
    "staff_lines": ("line_no", lambda s, out, ck: staff.ingest_stream(s, out, ck),
                    lambda df: staff.ingest_rows(staff.parse_staff(df))),
}


@pytest.mark.parametrize("table", sorted(JOBS))
def test_job_resumes_without_loss_or_repeat(spark, data_dir, tmp_dir, table):
    key, job, batch_form = JOBS[table]
    df, first, second, target = _split_table(spark, os.path.join(data_dir, "odd"), table, tmp_dir, key)
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    first.write.parquet(target)
    job(stream_table(spark, tmp_dir, table), out, ckpt)
    second.write.mode("append").parquet(target)
    job(stream_table(spark, tmp_dir, table), out, ckpt)
    got = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    want = Counter(tuple(r) for r in batch_form(df).collect())
    assert got == want


def test_access_table_partitioned_by_day_prunes(spark, data_dir, tmp_dir):
    import contextlib
    import io
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    weblog.land_access_table(stream_table(spark, os.path.join(data_dir, "sf0.001"), "access_lines"), out, ckpt,
                             by_day=True)
    table = spark.read.parquet(out)
    assert table.count() == spark.read.parquet(os.path.join(data_dir, "sf0.001", "access_lines.parquet")).count()
    one_day = table.where(F.col("day") == F.lit("2026-03-02").cast("date"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        one_day.explain()
    assert "PartitionFilters: [isnotnull(day" in buf.getvalue()


def test_foreach_batch_jobs_resume_without_loss_or_repeat(spark, data_dir, tmp_dir):
    odd = os.path.join(data_dir, "odd")
    # Keyword text counts: partial counts per micro-batch, merged at the end.
    df, first, second, target = _split_table(spark, odd, "posts", tmp_dir, "post_id")
    partials, ckpt = os.path.join(tmp_dir, "partials"), os.path.join(tmp_dir, "ckpt1")
    first.write.parquet(target)
    posts.keyword_text_counts_stream(stream_table(spark, tmp_dir, "posts"), ["#glowfest"], partials, ckpt)
    second.write.mode("append").parquet(target)
    posts.keyword_text_counts_stream(stream_table(spark, tmp_dir, "posts"), ["#glowfest"], partials, ckpt)
    got = Counter(tuple(r) for r in posts.merge_batch_text_counts(spark.read.parquet(partials)).collect())
    tracked = posts.track_keywords(df, ["#glowfest"])
    whole = tracked.groupBy(F.window("received_at", "30 seconds").start.alias("batch_start"),
                            F.regexp_extract("raw", "text=(.*)source=", 1).alias("text")) \
        .agg(F.count(F.lit(1)).alias("cnt"))
    want = Counter(tuple(r) for r in posts.merge_batch_text_counts(whole).collect())
    assert got == want
    # Line archive: CSV per micro-batch.
    sub = os.path.join(tmp_dir, "m")
    df, first, second, target = _split_table(spark, odd, "messages", sub, "offset")
    out, ckpt = os.path.join(tmp_dir, "archive"), os.path.join(tmp_dir, "ckpt2")
    first.write.parquet(target)
    messages.archive_lines_stream(stream_table(spark, sub, "messages"), out, ckpt)
    second.write.mode("append").parquet(target)
    messages.archive_lines_stream(stream_table(spark, sub, "messages"), out, ckpt)
    assert Counter(r.word for r in messages.read_archive(spark, out).collect()) == \
        Counter(r.word for r in messages.archived_lines(df).collect())
