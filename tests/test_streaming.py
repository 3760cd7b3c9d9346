"""Streams: resume after a stop, idempotent retries, incremental rankings
and watermarks, each fed with small files written here."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from lakeline.operators.windows import sliding_counts, top_k_per_window
from lakeline.plans import staff
from lakeline.streaming.runner import idempotent_writer, read_batches, stream_to_parquet
from lakeline.streaming.sliding import SlidingTopK

EPOCH = dt.datetime(1970, 1, 1)


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_parquet_stream_resumes_without_loss_or_repeat(spark, tmp_dir):
    src, out, ckpt = (os.path.join(tmp_dir, x) for x in ("src", "out", "ckpt"))
    schema = "id bigint, v string"
    _land(spark, [(1, "a"), (2, "b")], schema, src, "f1")
    def stream():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
    stream_to_parquet(stream(), out, ckpt)
    _land(spark, [(3, "c"), (3, "c")], schema, src, "f2")
    stream_to_parquet(stream(), out, ckpt)  # restart on the same checkpoint
    stream_to_parquet(stream(), out, ckpt)  # nothing new: nothing added
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c"), (3, "c")]


def test_idempotent_writer_replaces_a_retried_batch(spark, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    write = idempotent_writer(out, "csv", header="true")
    df = spark.createDataFrame([("x",), ("y",)], "word string")
    write(df, 0)
    write(df, 0)  # retry of batch 0
    write(df.limit(1), 1)
    got = read_batches(spark, out, "csv", header="true")
    assert sorted(r.word for r in got.collect()) == ["x", "x", "y"]


def test_sliding_top_k_stream_equals_batch_with_late_rows(spark, tmp_dir):
    rnd = random.Random(5)
    batches = []
    for b in range(3):
        rows = []
        for _ in range(150):
            base = 1_000_000 + 40 * b
            late = rnd.random() < 0.2
            t = base - rnd.randrange(60) if late else base + rnd.randrange(40)
            rows.append((rnd.choice("aabbcdefg"), EPOCH + dt.timedelta(seconds=t + rnd.random())))
        batches.append(rows)
    src, state, ckpt = (os.path.join(tmp_dir, x) for x in ("src", "state", "ckpt"))
    schema = "k string, ts timestamp"
    op = SlidingTopK("k", "ts", state, size_s=30, slide_s=1, k=3, lateness_s=5)
    for i, rows in enumerate(batches):
        _land(spark, rows, schema, src, f"b{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        op.run(stream, ckpt)
    got = sorted(tuple(r) for r in op.result(spark).collect())
    every = spark.createDataFrame([r for rows in batches for r in rows], schema)
    want = sorted(tuple(r) for r in top_k_per_window(sliding_counts(every, "k", "ts", 30, 1), "k", 3)
                  .select("window_end", "rank", "k", "cnt").collect())
    assert got == want


def _staff_file(rnd, start, n):
    rows = []
    for i in range(n):
        t = start + dt.timedelta(seconds=rnd.randrange(600))
        if rnd.random() < 0.25:
            t -= dt.timedelta(minutes=rnd.randrange(5, 40))  # arrives late
        rows.append(f"Name{rnd.randrange(5)}xxxx;{20 + rnd.randrange(40)};city{rnd.randrange(3)};f;2020-01-01;"
                    f"{t:%Y-%m-%d %H:%M:%S}")
    return rows


def test_watermarked_stream_drops_rows_of_closed_windows(spark, tmp_dir):
    # Made-up lines; after the second file the watermark stands at 00:20.
    src, out, ckpt = (os.path.join(tmp_dir, x) for x in ("src", "out", "ckpt"))
    schema = "file_name string, file_time timestamp, line_no int, line string"
    loads = [["00:00:00"], ["00:30:00"], ["00:01:00", "00:18:00", "00:31:00"], ["00:32:00"]]
    for i, times in enumerate(loads):
        rows = [(f"f{i}", EPOCH, n, f"Somebody;{30 + i};town;f;2020-01-01;2026-03-02 {t}") for n, t in enumerate(times)]
        folder = os.path.join(src, f"f{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (1_000_000_000 + i, 1_000_000_000 + i))
    stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1")
              .parquet(src))
    staff.watermarked_avg_stream(stream, out, ckpt)
    got = {(r.window_start.strftime("%H:%M"), r.avg_age, r.cnt) for r in staff.latest_window_values(read_batches(spark, out)).collect()}
    assert got == {("23:56", 30.0, 1), ("23:58", 30.0, 1), ("00:00", 30.0, 1),
                   ("00:16", 32.0, 1), ("00:18", 32.0, 1),
                   ("00:26", 31.0, 1), ("00:28", 32.0, 3), ("00:30", 32.0, 3), ("00:32", 33.0, 1)}


def test_watermark_moves_with_every_landed_file_of_a_batch(spark, tmp_dir):
    # Made-up lines, some of them late for the files before theirs.
    rnd = random.Random(4)
    src = os.path.join(tmp_dir, "src")
    schema = "file_name string, file_time timestamp, line_no int, line string"
    for i in range(6):
        start = dt.datetime(2026, 3, 2) + dt.timedelta(minutes=10 * i)
        lines = _staff_file(rnd, start, 12)
        _land(spark, [(f"f{i}", start, n, line) for n, line in enumerate(lines)], schema, src, f"f{i}")
        for name in os.listdir(os.path.join(src, f"f{i}")):
            os.utime(os.path.join(src, f"f{i}", name), (1_000_000_000 + i, 1_000_000_000 + i))
    found = {}
    for files in (1, 4, 6):
        out = os.path.join(tmp_dir, f"out{files}")
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                  .option("maxFilesPerTrigger", str(files)).parquet(src))
        staff.watermarked_avg_stream(stream, out, os.path.join(tmp_dir, f"ckpt{files}"))
        found[files] = sorted(tuple(r) for r in staff.latest_window_values(read_batches(spark, out)).collect())
    rows = staff.ingest_rows(staff.parse_staff(spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(src)))
    assert sum(r[-1] for r in found[1]) < sum(r.cnt for r in staff.city_window_avg(rows).collect())
    assert found[4] == found[1] and found[6] == found[1]


def test_sliding_counts_stream_equals_batch(spark, tmp_dir):
    rnd = random.Random(11)
    src, state, ckpt = (os.path.join(tmp_dir, x) for x in ("src", "state", "ckpt"))
    schema = "k string, ts timestamp"
    op = SlidingTopK("k", "ts", state, size_s=20, slide_s=1, k=None, lateness_s=0)
    every = []
    for b in range(3):
        rows = [(rnd.choice("abc"), EPOCH + dt.timedelta(seconds=1_000_000 + rnd.randrange(90))) for _ in range(80)]
        every += rows
        _land(spark, rows, schema, src, f"b{b}")
        op.run(spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src), ckpt)
    got = sorted(tuple(r) for r in op.result(spark).collect())
    want = sorted(tuple(r) for r in sliding_counts(spark.createDataFrame(every, schema), "k", "ts", 20, 1).collect())
    assert got == want


def test_staff_ingest_over_landed_files_resumes(spark, tmp_dir):
    landing, out, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    # Made-up staff files.
    with open(os.path.join(landing, "a.csv"), "w") as f:
        f.write("Marlowe;30;oslo;f;2020-01-05;2024-01-01 12:00:30\nHarrietta;40;oslo;f;2021-03-09;2024-01-01 12:01:30\n")
    staff.ingest_csv_files(spark, landing, out, ckpt)
    with open(os.path.join(landing, "b.csv"), "w") as f:
        f.write("Tobias Long;n/a;bergen;m;2019-07-01;not a time\nBo;50;oslo;m;2019-07-01;2024-01-01 12:01:40\n"
                "Quintessa;33;oslo;f;2018-01-01;2024-01-01T12:02:00Z\n")
    staff.ingest_csv_files(spark, landing, out, ckpt)
    got = sorted((r.name, r.age, r.city, r.loaddate) for r in spark.read.parquet(out).collect())
    assert got == [("Harrietta", 40.0, "oslo", dt.datetime(2024, 1, 1, 12, 1, 30)),
                   ("Marlowe", 30.0, "oslo", dt.datetime(2024, 1, 1, 12, 0, 30)),
                   ("Quintessa", 33.0, "oslo", dt.datetime(2024, 1, 1, 12, 2, 0)),
                   ("Tobias Long", None, "bergen", None)]


def test_text_archive_over_landed_files(spark, tmp_dir):
    from lakeline.plans.messages import archive_prefixed_text, read_archive
    landing, out, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "out", "ckpt"))
    os.makedirs(landing)
    with open(os.path.join(landing, "l1.txt"), "w") as f:
        f.write('REALLY good\nreally good\nso REALLY\nREALLY, "quoted", x \n')
    archive_prefixed_text(spark.readStream.text(landing), "REALLY", out, ckpt)
    archive_prefixed_text(spark.readStream.text(landing), "REALLY", out, ckpt)
    assert sorted(r.word for r in read_archive(spark, out).collect()) == ['REALLY good', 'REALLY, "quoted", x ']


def test_console_sink_runs(spark, tmp_dir):
    from lakeline.streaming.runner import stream_to_console
    src = os.path.join(tmp_dir, "src")
    _land(spark, [(1, "a")], "id bigint, v string", src, "f")
    stream = spark.readStream.schema("id bigint, v string").option("recursiveFileLookup", "true").parquet(src)
    q = stream_to_console(stream, checkpoint=os.path.join(tmp_dir, "ckpt"), every="available-now", wait=True)
    assert q.exception() is None and q.lastProgress["numInputRows"] == 1


def test_sliding_top_k_on_a_clock_ranks_closed_windows_only(spark, tmp_dir):
    rnd = random.Random(17)
    src, state, ckpt = (os.path.join(tmp_dir, x) for x in ("src", "state", "ckpt"))
    schema = "k string, ts timestamp"
    rows = [(rnd.choice("abcd"), EPOCH + dt.timedelta(seconds=1_000_000 + rnd.randrange(60))) for _ in range(200)]
    _land(spark, rows, schema, src, "b0")
    op = SlidingTopK("k", "ts", state, size_s=10, slide_s=1, k=2, lateness_s=5)
    query = op.run(spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src), ckpt,
                   every="1 second", wait=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(tuple(r) for r in op.result(spark).collect())
    last_closed = EPOCH + dt.timedelta(seconds=max(int((t - EPOCH).total_seconds()) for _, t in rows) - 5)
    want = sorted(tuple(r) for r in top_k_per_window(sliding_counts(spark.createDataFrame(rows, schema), "k", "ts", 10, 1),
                                                    "k", 2).select("window_end", "rank", "k", "cnt").collect()
                  if r.window_end <= last_closed)
    assert got == want and len(got) > 0
