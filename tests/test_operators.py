"""Operators against brute-force results on small generated rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lakeline.operators.nested import flatten
from lakeline.operators.ranking import global_lead, global_row_number, rank_within_large
from lakeline.operators.relational import filter_in, partition_sum
from lakeline.operators.windows import approx_sliding_top_k, heavy_keys, pane_counts, rows_of_heavy_keys, \
    sliding_counts, sliding_from_panes, top_k_per_window

EPOCH = dt.datetime(1970, 1, 1)


def _events(seed, n=400, keys="abcde", span=40, hot="a"):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        k = hot if rnd.random() < 0.4 else rnd.choice(keys)
        t = 1_000_000 + rnd.randrange(span) + rnd.random()
        rows.append((k, EPOCH + dt.timedelta(seconds=t)))
    rows.append(("z", None))  # rows with no time count nowhere
    return rows


def _brute_sliding(rows, size, slide):
    out = Counter()
    for k, ts in rows:
        if ts is None:
            continue
        t = (ts - EPOCH).total_seconds()
        m = int(t // slide) + 1
        while m * slide - size <= t:
            out[(m * slide, k)] += 1
            m += 1
    return out


def _as_counter(df):
    return Counter({(int((r.window_end - EPOCH).total_seconds()), r.k): r.cnt for r in df.collect()})


def test_sliding_counts_match_brute_force(spark):
    rows = _events(1)
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    for size, slide, chunk in [(5, 1, 7), (5, 1, 3600), (6, 2, 10), (1, 1, 1), (30, 3, 9)]:
        got = _as_counter(sliding_counts(df, "k", "ts", size, slide, chunk))
        assert got == _brute_sliding(rows, size, slide), (size, slide, chunk)


def test_top_k_per_window_ties_by_key(spark):
    rows = [(10, "b", 3), (10, "a", 3), (10, "c", 5), (10, "d", 1), (11, "x", 1)]
    df = spark.createDataFrame([(EPOCH + dt.timedelta(seconds=s), k, c) for s, k, c in rows],
                               "window_end timestamp, k string, cnt bigint")
    got = [(r.rank, r.k, r.cnt) for r in top_k_per_window(df, "k", 3).orderBy("window_end", "rank").collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 3), (1, "x", 1)]


def test_global_row_number_and_lead(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 3, 4]), rnd.choice([None] + list(range(30))), rnd.choice("xy")) for _ in range(300)]
    df = spark.createDataFrame(rows, "age int, id bigint, name string").repartition(7)
    order = [F.col("age").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("name").asc_nulls_first()]
    def key(r):
        return (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2])
    srt = sorted(rows, key=key)
    ranked = global_row_number(df, order).collect()
    assert sorted((r["rank"], (r.age, r.id, r.name)) for r in ranked) == [(i + 1, t) for i, t in enumerate(srt)]
    led = global_lead(df, order, "id").collect()
    want = Counter((t, srt[i + 1][1] if i + 1 < len(srt) else 0) for i, t in enumerate(srt))
    assert Counter(((r.age, r.id, r.name), r.lead) for r in led) == want


def test_rank_within_large(spark):
    rows = [("g1", 5, "b"), ("g1", 5, "a"), ("g1", 9, "c"), ("g2", 1, "z"), (None, 2, "n")]
    df = spark.createDataFrame(rows, "g string, cnt int, t string")
    out = rank_within_large(df, ["g"], [F.col("cnt").desc(), F.col("t").asc()]).collect()
    assert sorted((r.g or "", r.t, r["rank"]) for r in out) == [
        ("", "n", 1), ("g1", "a", 2), ("g1", "b", 3), ("g1", "c", 1), ("g2", "z", 1)]


def test_partition_sum_with_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 4), (None, 5), ("b", None)], "name string, age int")
    got = sorted((r.name or "", r.age or 0, r["sum"]) for r in partition_sum(df, "age", ["name"]).collect())
    assert got == [("", 4, 9), ("", 5, 9), ("a", 0, 1), ("a", 1, 1), ("b", 0, None)]


def test_filter_in_empty_list_keeps_nothing(spark):
    df = spark.createDataFrame([("a", 1)], "n string, v int")
    assert filter_in(df, {"n": [], "v": [1]}).count() == 0
    assert filter_in(df, {"n": ["a"], "v": [1]}).count() == 1


def test_flatten_cross_product(spark):
    rows = [(1, ["a", "b"], ["x", "y"]), (2, ["a", "b"], []), (3, ["a"], None), (4, [], ["x"]), (5, None, ["x"])]
    df = spark.createDataFrame(rows, "id int, tags array<string>, hash array<string>")
    out = flatten(df, ["id"], ("tags", "tag"), ("hash", "h")).collect()
    assert Counter(r.id for r in out) == Counter({1: 4, 2: 2, 3: 1})
    assert all(r.h is None for r in out if r.id in (2, 3))


def test_sliding_top_k_matches_brute_force(spark):
    from lakeline.operators.windows import sliding_top_k
    rows = _events(4, n=600, keys="abcdefgh", span=50)
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    brute = _brute_sliding(rows, 9, 1)
    per_end = defaultdict(list)
    for (e, k), c in brute.items():
        per_end[e].append((-c, k))
    want = sorted((e, i + 1, k, -c) for e, lst in per_end.items() for i, (c, k) in enumerate(sorted(lst)[:3]))
    for chunk_s, bucket_s in [(3600, 60), (11, 7), (9, 1), (20, 13)]:
        got = sorted((int((r.window_end - EPOCH).total_seconds()), r["rank"], r.k, r.cnt)
                     for r in sliding_top_k(pane_counts(df, "k", "ts"), "k", 9, 1, 3, chunk_s, bucket_s).collect())
        assert got == want, (chunk_s, bucket_s)


def test_prefix_max_before(spark):
    from lakeline.operators.ranking import prefix_max_before
    rnd = random.Random(9)
    rows = [(i, rnd.choice([None, rnd.randrange(100)])) for i in range(200)]
    df = spark.createDataFrame(rows, "pos int, v int").repartition(5)
    got = {r.pos: r.m for r in prefix_max_before(df, [F.col("pos").asc()], "v", "m").collect()}
    best = None
    for pos, v in rows:
        assert got[pos] == best, pos
        if v is not None:
            best = v if best is None else max(best, v)


def test_sliding_top_k_sparse_ties_match_brute_force(spark):
    from lakeline.operators.windows import sliding_top_k
    keys = [f"k{i:02d}" for i in range(30)]
    rows = _events(6, n=250, keys=keys, span=200, hot="k07")
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    brute = _brute_sliding(rows, 40, 1)
    per_end = defaultdict(list)
    for (e, k), c in brute.items():
        per_end[e].append((-c, k))
    want = sorted((e, i + 1, k, -c) for e, lst in per_end.items() for i, (c, k) in enumerate(sorted(lst)[:4]))
    for bucket_s in (3, 5, 20):
        got = sorted((int((r.window_end - EPOCH).total_seconds()), r["rank"], r.k, r.cnt)
                     for r in sliding_top_k(pane_counts(df, "k", "ts"), "k", 40, 1, 4, 3600, bucket_s).collect())
        assert got == want, bucket_s


def test_approx_sliding_top_k_meets_its_bounds(spark):
    """Steady rows, then a gap, a burst and a few single rows; most keys are rare."""
    rnd = random.Random(8)
    seconds = [t for t in range(400) for _ in range(12)] + [700] * 3000 + [t for t in range(702, 900, 9)]
    rows = [(f"k{int(2000 * rnd.random() ** 6)}" if rnd.random() < 0.98 else None, EPOCH + dt.timedelta(seconds=t)) for t in seconds]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    per_end = defaultdict(dict)
    for (e, key), c in _brute_sliding([r for r in rows if r[0]], 30, 1).items():
        per_end[e][key] = c
    eps, k = 0.05, 10
    got = defaultdict(list)
    for r in approx_sliding_top_k(df, "k", "ts", 30, 1, k, eps, 3600, 5).collect():
        got[int((r.window_end - EPOCH).total_seconds())].append((r["rank"], r.k, r.cnt))
    for e, counts in per_end.items():
        n = sum(counts.values())
        kth = sorted(counts.values(), reverse=True)[:k][-1]
        shown = sorted(got.get(e, []))
        assert len(shown) <= k
        assert [c for _, _, c in shown] == sorted((c for _, _, c in shown), reverse=True)
        for _, u, c in shown:
            assert counts[u] - eps * n <= c <= counts[u]
            assert counts[u] >= kth - eps * n
        for u, c in counts.items():
            if c > kth + eps * n:
                assert u in {s[1] for s in shown}


def test_only_rows_of_heavy_keys_reach_the_window_steps(spark):
    rnd = random.Random(9)
    rows = [(f"k{int(2000 * rnd.random() ** 6)}", EPOCH + dt.timedelta(seconds=t)) for t in range(600) for _ in range(12)]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    heavy = heavy_keys(df, "k", "ts", 30, 0.05)
    sent = pane_counts(rows_of_heavy_keys(df, heavy, "k", "ts", 30), "k", "ts").count()
    assert sent < 0.5 * pane_counts(df, "k", "ts").count()
    # Summaries too small for the data decide nothing, so every row goes on.
    unclear = heavy_keys(df, "k", "ts", 30, 0.05, tracked=8, error=0.5)
    assert rows_of_heavy_keys(df, unclear, "k", "ts", 30).count() == len(rows)


def test_partition_sum_on_a_hot_key_aggregates_then_joins(spark):
    import contextlib
    import io
    rnd = random.Random(21)
    rows = [("hot" if i % 3 == 0 else f"n{rnd.randrange(50)}", rnd.randrange(80)) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, age int").repartition(6)
    out = partition_sum(df, "age", ["name"])
    totals = defaultdict(int)
    for n, a in rows:
        totals[n] += a
    assert all(r["sum"] == totals[r.name] for r in out.collect())
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain()
    plan = buf.getvalue()
    assert "Window" not in plan and "HashAggregate" in plan and "Join" in plan
