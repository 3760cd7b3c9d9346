"""Visits, daily traffic, file audits, lateness, histories and word counts, on small
rows made up for the tests and against reference SQL."""

import os
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from lakeline.plans import friends, landing, messages, posts, traffic
from lakeline.plans.weblog import parse_access_lines
from lakeline.session import temporary_settings
from lakeline.streaming.positions import BLOCK, joined_ranges, unseen
from tests.oracle import assert_same_rows, duck_frame

START = datetime(2026, 3, 2, 10)


def _at(minutes):
    return START + timedelta(minutes=minutes)


def _access(spark, hits):
    """Log lines from (line_id, minutes after ten, ip, url, status, bytes)."""
    rows = [(n, START, f"{ip} - - [{_at(m):%d/%b/%Y:%H:%M:%S} +0000] \"GET {url} HTTP/1.1\" {status} {size} \"-\" \"agent\"")
            for n, m, ip, url, status, size in hits]
    return parse_access_lines(spark.createDataFrame(rows, "line_id long, received_at timestamp, line string"))


@pytest.mark.parametrize("name, job, sql", [
    ("visits", traffic.visitor_sessions, traffic.VISITOR_SESSIONS_SQL),
    ("daily traffic", traffic.site_traffic_daily, traffic.SITE_TRAFFIC_DAILY_SQL),
    ("hashtag pairs", posts.hashtag_pairs, posts.HASHTAG_PAIRS_SQL)])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_dir, tables, name, job, sql):
    tables = os.path.join(data_dir, tables)
    assert_same_rows(job(spark, tables), duck_frame(tables, sql))


def test_a_visit_ends_after_half_an_hour_of_silence(spark):
    a, b = "10.0.0.1", "10.0.0.2"
    hits = [(1, 0, a, "/in", 200, 5), (2, 29.5, a, "/x", 404, "-"), (2, 29.5, a, "/x", 404, "-"), (3, 59, a, "/in", 200, 7),
            (4, 89, a, "/late", 500, "-"), (5, 10, b, "/y", 200, 1)]
    got = {(r.ip, r.session_start): (r.session_end, r.requests, r.urls, r.bytes_total, r.errors, r.entry_url, r.exit_url)
           for r in traffic.sessions(_access(spark, hits)).collect()}
    assert got == {(a, _at(0)): (_at(59), 3, 2, 12, 1, "/in", "/in"),
                   (a, _at(89)): (_at(89), 1, 1, None, 1, "/late", "/late"),
                   (b, _at(10)): (_at(10), 1, 1, 1, 0, "/y", "/y")}


def test_a_rerun_replaces_only_its_days(spark, tmp_dir):
    def table():
        rows = spark.read.schema(traffic.DAILY_SCHEMA).parquet(tmp_dir + "/daily").collect()
        return sorted((r.day, r.page or "", r.requests, r.visitors, r.bytes_total) for r in rows)
    first = [(1, 0, "10.0.0.1", "/p?q=1", 200, 5), (2, 1, "10.0.0.1", "/p", 200, 5), (3, 24 * 60, "10.0.0.2", "/p", 200, 1)]
    traffic.publish_daily_traffic(_access(spark, first), tmp_dir + "/daily")
    traffic.publish_daily_traffic(_access(spark, first[:2] + [(4, 2, "10.0.0.3", "/r", 200, 1)]), tmp_dir + "/daily")
    one, two = date(2026, 3, 2), date(2026, 3, 3)
    assert table() == [(one, "", 3, 2, 11), (one, "/p", 2, 1, 10), (one, "/r", 1, 1, 1), (two, "", 1, 1, 1), (two, "/p", 1, 1, 1)]


def _lines(spark, files):
    rows = [(name, _at(m), n, line) for name, m, lines in files for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, file_time timestamp, line_no int, line string")


def test_audit_counts_lines_and_finds_copies(spark):
    people = ["name|gender|age|address\r", "Ann|f|40|Hill 1\r", "\r", "Bo|m|old|Hill 2\r", "Cy|m"]
    found = landing.audited_files({
        "people": _lines(spark, [("b", 5, people), ("a", 9, people), ("header", 1, people[:1])]),
        "friends": _lines(spark, [("b", 5, ["1,Ann,40,2", "", "x,Ann,40,2", '2,"Bo, Jr",3,4'])]),
        "players": _lines(spark, [("p", 0, ['{"id": 1}', " ", '{"id": 1'])])})
    assert {(r.source, r.file_name): (r.landed_at, r.lines, r.blank, r.bad, r.good, r.copy_of) for r in found.collect()} == {
        ("people", "b"): (_at(5), 4, 1, 2, 1, None), ("people", "a"): (_at(9), 4, 1, 2, 1, "b"),
        ("people", "header"): (_at(1), 0, 0, 0, 0, None), ("friends", "b"): (_at(5), 4, 1, 1, 2, None),
        ("players", "p"): (_at(0), 3, 1, 1, 1, None)}


def test_lateness_per_hour_of_arrival(spark):
    rows = [("x", _at(1), _at(1) - timedelta(seconds=s)) for s in range(1, 101)] + [("x", _at(2), None), ("x", _at(70), _at(71))]
    got = landing.lateness(spark.createDataFrame(rows, "source string, arrived timestamp, happened timestamp")).collect()
    assert sorted((r.hour_start, r.cnt, r.p50, r.p95, r.p99, r.max_delay) for r in got) == [
        (_at(0), 100, 50, 95, 99, 100), (_at(60), 1, -60, -60, -60, -60)]


def test_history_takes_files_in_any_order_and_only_once(spark, tmp_dir):
    new, old, back = ("c", 20, ["1,Ann,41,2", "2,Bo,,1"]), ("a", 0, ["1,Ann,9,9", "1,Ann,40,2", "x,No,1,1"]), ("d", 30, ["1,Ann,40,2"])
    same = ("b", 10, ["1,Ann,40,2,more"])
    for files in ([new], [old, same], [new, back], [old, new, back]):
        found = friends.apply_to_history(_lines(spark, files), tmp_dir + "/history")
    assert sorted((r.id, r.valid_from, r.age, r.valid_to) for r in found.collect()) == [
        (1, _at(0), 40, _at(20)), (1, _at(20), 41, _at(30)), (1, _at(30), 40, None), (2, _at(20), None, None)]


def test_new_file_rewrites_only_its_buckets_and_a_broken_run_is_done_over(spark, tmp_dir):
    folder = tmp_dir + "/history"

    def written(n):
        return {r.bucket for r in spark.read.parquet(f"{folder}/history").where(f"batch_id = {n}").select("bucket").distinct().collect()}
    friends.apply_to_history(_lines(spark, [("a", 0, [f"{n},Ann,40,2" for n in range(200)])]), folder, 16)
    assert written(0) == set(range(16))
    later = _lines(spark, [("a", 0, ["1,No,1,1"]), ("b", 10, ["7,Ann,41,2", "x,,,"])])
    friends.apply_to_history(later, folder, 16)
    assert len(written(1)) == 1
    os.remove(f"{folder}/applied/batch_id=1/_SUCCESS")  # as if the run had stopped before its end
    assert friends.current_history(spark, folder).where("valid_to is not null").count() == 0
    for _ in range(2):
        found = friends.apply_to_history(later, folder, 16)
        assert found.count() == 201 and [r.id for r in found.where("valid_to is not null").collect()] == [7]
    assert not os.path.exists(f"{folder}/applied/batch_id=2")


def test_word_counts_resume_and_ignore_redelivery(spark, tmp_dir):
    def deliver(*records):
        rows = [("lines", 0, n, text if text is None else bytearray(text, "utf-8")) for n, text in records]
        spark.createDataFrame(rows, "topic string, partition int, offset long, value binary") \
            .coalesce(1).write.mode("append").parquet(tmp_dir + "/log")
        stream = spark.readStream.schema("topic string, partition int, offset long, value binary").parquet(tmp_dir + "/log")
        messages.count_words_stream(stream, tmp_dir + "/counts", tmp_dir + "/checkpoint")
        return {r.word: (r.cnt, r.records) for r in messages.latest_word_counts(spark, tmp_dir + "/counts").collect()}
    assert deliver((1, "so so  So"), (2, None), (3, "a\tb so")) == {"so": (3, 2), "So": (1, 1), "a\tb": (1, 1)}
    assert deliver((3, "a\tb so"), (4, "so")) == {"so": (4, 3), "So": (1, 1), "a\tb": (1, 1)}


def test_word_counts_keep_ranges_of_offsets_and_survive_old_and_unordered_ones(spark, tmp_dir):
    rng = random.Random(6)
    schema = "topic string, partition int, offset long, value binary"
    texts = {(p, n): f"w{n % 7} both w{n % 3}" for p in (0, 1) for n in range(60)}
    order = list(texts)
    rng.shuffle(order)
    seen = set()
    for k in range(6):  # new records in any order, and some that came before
        part = order[20 * k:20 * k + 20]
        part += rng.sample(sorted(seen), min(len(seen), 15))
        seen |= set(part)
        spark.createDataFrame([("lines", p, n, bytearray(texts[p, n], "utf-8")) for p, n in part + part[:3]], schema) \
            .coalesce(1).write.mode("append").parquet(tmp_dir + "/log")
        stream = spark.readStream.schema(schema).parquet(tmp_dir + "/log")
        messages.count_words_stream(stream, tmp_dir + "/counts", tmp_dir + "/checkpoint", batches_per_total=2)
        uses = Counter(w for key in seen for w in texts[key].split())
        found = messages.latest_word_counts(spark, tmp_dir + "/counts", batches_per_total=2)
        assert {r.word: r.cnt for r in found.collect()} == uses
        ranges = spark.read.parquet(f"{tmp_dir}/counts/seen/batch_id={k}")
        gaps = sum((p, n) in seen and (p, n - 1) not in seen for p, n in texts)
        assert ranges.count() == gaps
    assert sorted(tuple(r) for r in ranges.collect()) == [(0, 0, 59), (1, 0, 59)]


def test_positions_of_one_long_log_are_worked_on_by_many_tasks(spark):
    records = spark.range(0, 6 * BLOCK, 2).selectExpr("0 as log", "id as position")
    seen = spark.createDataFrame([(0, 10, 4 * BLOCK + 10)], "log int, first long, last long")  # over several blocks
    with temporary_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        new = unseen(records.union(records), seen, "log", "position")
        assert sorted(r.position for r in new.collect()) == [*range(0, 10, 2), *range(4 * BLOCK + 12, 6 * BLOCK, 2)]
        joined = joined_ranges(records.selectExpr("log", "position as first", "position + 1 as last"), "log")
        for found in (unseen(records, seen.limit(0), "log", "position"), joined):
            assert found.selectExpr("spark_partition_id() as task").distinct().count() > 1
        assert sorted((r.first, r.last) for r in joined.collect()) == [(n * BLOCK, (n + 1) * BLOCK - 1) for n in range(6)]
