"""Jobs over the test tables, checked against independent Python results,
round trips and the stated error bounds."""

import contextlib
import io
import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from lakeline.plans import employees, friends, json_files, messages, posts, weblog
from lakeline.sinks.files import read_delimited_output


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _strict_object(text):
    if text is None or not text.strip(" \t\r\n"):
        return None

    def no_constants(x):
        raise ValueError(x)
    try:
        v = json.loads(text, parse_constant=no_constants)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _text(v):
    return v if isinstance(v, str) else None


def _lines(path):
    return pd.read_parquet(path)


def test_json_jobs_match_python_json(spark, odd):
    players = [o for o in map(_strict_object, _lines(f"{odd}/player_lines.parquet")["line"]) if o is not None]
    want = Counter((o.get("id") if isinstance(o.get("id"), int) and not isinstance(o.get("id"), bool) else None,
                    o.get("name"), o.get("team"), False) for o in players if o.get("IsCaptain") is False)
    got = Counter(tuple(r) for r in json_files.players_not_captain_export(spark, odd).collect())
    assert got == want

    residents = [o for o in map(_strict_object, _lines(f"{odd}/resident_lines.parquet")["line"]) if o is not None]

    def place(o):
        a = o.get("address")
        a = a if isinstance(a, dict) else {}
        return _text(o.get("name")), _text(a.get("city")), _text(a.get("state"))
    got = Counter(tuple(r) for r in json_files.resident_city_state(spark, odd).collect())
    assert got == Counter(place(o) for o in residents)

    products = [o for o in map(_strict_object, _lines(f"{odd}/product_lines.parquet")["line"]) if o is not None]
    expected = 0
    for o in products:
        d = o.get("details") if isinstance(o.get("details"), dict) else {}
        tags, hashes = d.get("tags") or [], d.get("hash") or []
        expected += len(tags) * max(1, len(hashes)) if isinstance(tags, list) else 0
    assert json_files.product_tag_hash_rows(spark, odd).count() == expected


def test_json_quarantine_matches_python_json(spark, odd):
    want = set()
    for src, table in json_files.JSON_SOURCES.items():
        df = _lines(f"{odd}/{table}.parquet")
        for f, n, line in zip(df.file_name, df.line_no, df.line):
            if line.strip() and _strict_object(line) is None:
                want.add((src, f, n))
    got = {(r.source, r.file_name, r.line_no) for r in json_files.json_lines_quarantine(spark, odd).collect()}
    assert got == want


def test_message_decoding_matches_python(spark, odd):
    m = _lines(f"{odd}/messages.parquet")
    lines = m[m.topic == "lines"]
    dec = [None if v is None else bytes(v).decode("utf-8", errors="replace") for v in lines.value]
    want = Counter((p, o, None if t is not None and t.startswith("awesome") else t)
                   for p, o, t in zip(lines.partition, lines.offset, dec))
    got = Counter(tuple(r) for r in messages.lines_null_if_awesome(spark, odd).collect())
    assert got == want
    archived = Counter(r.word for r in messages.really_lines_archive(spark, odd).collect())
    assert archived == Counter(t for t in dec if t is not None and t.startswith("REALLY"))
    values = Counter(r.value for r in messages.message_values_stream(spark, odd).collect())
    assert values == Counter(None if v is None else bytes(v).decode("utf-8", errors="replace") for v in m.value)


def test_payload_jobs_match_python_json(spark, odd):
    m = _lines(f"{odd}/messages.parquet")
    p = m[m.topic == "payloads"]

    def text(v):
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float)):
            return json.dumps(v)
        return None
    want, bad = Counter(), Counter()
    for part, off, raw in zip(p.partition, p.offset, p.value):
        t = None if raw is None else bytes(raw).decode("utf-8", errors="replace")
        o = _strict_object(t)
        if o is None:
            bad[(part, off, t)] += 1
            want[(part, off, None, None)] += 1
            continue
        k2 = o.get("key2")
        want[(part, off, text(o.get("key1")), text(k2.get("level2key1")) if isinstance(k2, dict) else None)] += 1
    assert Counter(tuple(r) for r in messages.payload_json_fields(spark, odd).collect()) == want
    assert Counter(tuple(r) for r in messages.payload_quarantine(spark, odd).collect()) == bad


def _check_approx(exact_counts, approx_top, key, eps=0.01, k=10):
    counts = defaultdict(dict)
    for r in exact_counts.collect():
        counts[r.window_end][r[key]] = r.cnt
    approx = defaultdict(list)
    for r in approx_top.collect():
        approx[r.window_end].append((r["rank"], r[key], r.cnt))
    assert set(approx) <= set(counts)
    for end, per_key in counts.items():
        n = sum(per_key.values())
        tenth = sorted(per_key.values(), reverse=True)[:k][-1]
        rows = sorted(approx.get(end, []))
        assert len(rows) <= k
        assert [c for _, _, c in rows] == sorted((c for _, _, c in rows), reverse=True)
        shown = {u for _, u, _ in rows}
        for _, u, c in rows:
            assert per_key[u] - eps * n <= c <= per_key[u]
            assert per_key[u] >= tenth - eps * n
        for u, c in per_key.items():
            if c > tenth + eps * n:
                assert u in shown


def test_approx_top_k_within_stated_error(spark, small):
    parsed = weblog.parse_access_lines(spark.read.parquet(f"{small}/access_lines.parquet"))
    _check_approx(weblog.url_window_counts_of(parsed), weblog.top_urls_approx(spark, small), "url")
    p = spark.read.parquet(f"{small}/posts.parquet")
    _check_approx(posts.hashtag_window_counts_of(p), posts.trending_hashtags_approx(spark, small), "hashtag")


def test_friends_export_appends_on_each_run(spark, small, tmp_dir):
    lines = spark.read.parquet(f"{small}/friend_lines.parquet")
    csv, tsv = os.path.join(tmp_dir, "csv"), os.path.join(tmp_dir, "tsv")
    first = friends.export_by_name(lines, "Orlin", csv, tsv).count()
    friends.export_by_name(lines, "Orlin", csv, tsv)
    assert first > 0
    assert read_delimited_output(spark, csv, ",").count() == 2 * first
    assert read_delimited_output(spark, tsv, "\t").count() == 2 * first


def test_staging_to_orc_is_repeatable(spark, small, tmp_dir):
    landed = os.path.join(tmp_dir, "landed")
    spark.read.parquet(f"{small}/friend_lines.parquet").select("line").write.text(landed)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS stage_test LOCATION '{tmp_dir}/wh'")
    once = sorted(tuple(r) for r in friends.stage_to_orc(spark, landed, "stage_test").collect())
    twice = sorted(tuple(r) for r in friends.stage_to_orc(spark, landed, "stage_test").collect())
    assert once == twice and len(once) > 0
    parsed = friends.parse_friends(spark.read.parquet(f"{small}/friend_lines.parquet")).count()
    assert len(once) == parsed


def test_employee_filter_reaches_the_scan(spark, small):
    rows = employees.with_name(spark.read.parquet(f"{small}/employees.parquet"), "marisol")
    assert "PushedFilters: [IsNotNull(name), EqualTo(name,marisol)]" in _plan(rows)


def test_scans_read_only_needed_columns(spark, small):
    ips = weblog.client_ips(spark.read.parquet(f"{small}/access_lines.parquet"))
    assert "ReadSchema: struct<line:string>" in _plan(ips)


def test_no_python_code_in_query_plans(spark, small):
    frames = [weblog.url_window_counts(spark, small), posts.hashtag_totals(spark, small),
              messages.payload_json_fields(spark, small), friends.friends_name_age_sum(spark, small),
              json_files.product_tag_hash_rows(spark, small)]
    for df in frames:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_window_jobs_agree_in_batch_and_as_streams(spark, small, tmp_dir):
    from lakeline.tables import read_table, stream_table
    lines = read_table(spark, small, "access_lines")
    parsed = weblog.parse_access_lines(lines)
    op = weblog.sliding_counts_stream(stream_table(spark, small, "access_lines"), "url",
                                      os.path.join(tmp_dir, "s1"), os.path.join(tmp_dir, "c1"))
    assert Counter(tuple(r) for r in op.result(spark).collect()) == \
        Counter(tuple(r) for r in weblog.url_window_counts_of(parsed).collect())
    top = weblog.sliding_top_stream(stream_table(spark, small, "access_lines"), "ip",
                                    os.path.join(tmp_dir, "s2"), os.path.join(tmp_dir, "c2"))
    assert Counter(tuple(r) for r in top.result(spark).collect()) == \
        Counter(tuple(r) for r in weblog.top_per_window(parsed, "ip").collect())
    p = read_table(spark, small, "posts")
    op = posts.hashtag_counts_stream(stream_table(spark, small, "posts"), os.path.join(tmp_dir, "s3"),
                                     os.path.join(tmp_dir, "c3"))
    assert Counter(tuple(r) for r in op.result(spark).collect()) == \
        Counter(tuple(r) for r in posts.hashtag_window_counts_of(p).collect())
    assert Counter(tuple(r) for r in posts.trending_hashtags(spark, small).collect()) == \
        Counter(tuple(r) for r in posts.trending_of(p).collect())


def test_window_plans_have_no_single_partition_step(spark, small):
    parsed = weblog.parse_access_lines(spark.read.parquet(f"{small}/access_lines.parquet"))
    p = spark.read.parquet(f"{small}/posts.parquet")
    for df in [weblog.url_window_counts_of(parsed), weblog.top_per_window(parsed, "url"),
               weblog.status_hour_counts(parsed), posts.trending_of(p), posts.approx_trending_of(p),
               friends.name_age_sums(friends.parse_friends(spark.read.parquet(f"{small}/friend_lines.parquet")),
                                     ["Orlin"], [55])]:
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
