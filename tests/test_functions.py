"""Column functions on small rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from lakeline.functions.delimited import csv_field_count, csv_fields
from lakeline.functions.jsonl import is_json_object, object_variant, scalar_text
from lakeline.functions.text import decode_utf8, has_any_token, hashtags, null_if_prefix, raw_post_text
from lakeline.functions.times import parse_utc_time
from lakeline.functions.weblog import parse_access_log

# Made-up log lines for the test.
BASE = '192.0.2.1 - ada [01/Jan/2024:00:00:05 +0000] "GET /a HTTP/1.1" 200 512 "-" "demo/1.0"'


def _parse(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return [r.asDict() for r in parse_access_log(df, "line").collect()]


def test_access_log_variants(spark):
    lines = [
        BASE,
        BASE.replace(" 512 ", " - "),
        BASE.replace('"GET /a HTTP/1.1"', '"GET /a"'),
        BASE.replace('"GET /a HTTP/1.1"', '"GET /a HTTP/1.1 "'),
        BASE.replace("192.0.2.1", ""),
        BASE.replace("192.0.2.1", "999.1.1.1"),
        BASE.replace("192.0.2.1", "host.example.org"),
        BASE.replace("192.0.2.1", "2001:db8::1"),
        BASE.replace(' "-" "demo/1.0"', ""),
        BASE.replace("+0000", "+0530"),
        BASE.replace("01/Jan", "31/Feb"),
        BASE + "\n",
        "",
    ]
    r = _parse(spark, lines)
    assert r[0]["matched"] and r[0]["url"] == "/a" and r[0]["ip"] == "192.0.2.1"
    assert r[0]["status"] == 200 and r[0]["bytes"] == 512 and r[0]["datetime"] == "[01/Jan/2024:00:00:05 +0000]"
    assert r[0]["ts"] == dt.datetime(2024, 1, 1, 0, 0, 5)
    assert r[1]["matched"] and r[1]["bytes"] is None
    assert r[2]["matched"] and r[2]["url"] == "[error]"
    assert r[3]["matched"] and r[3]["url"] == "/a"
    assert r[4]["matched"] and r[4]["ip"] is None
    assert r[5]["matched"] and r[5]["ip"] == "999.1.1.1"
    assert not r[6]["matched"] and not r[7]["matched"] and not r[8]["matched"]
    assert r[9]["ts"] == dt.datetime(2023, 12, 31, 18, 30, 5)
    assert r[10]["matched"] and r[10]["ts"] is None
    assert not r[11]["matched"] and not r[12]["matched"]
    assert all(v is None for k, v in r[6].items() if k != "matched")


def test_strict_json_object(spark):
    # Made-up JSON texts, many deliberately malformed.
    cases = {
        '{"a":1}': True, '  {"a": [1, {"b": null}]}  ': True, "{}": True, '{"a":"\\u00e9"}': True,
        "{'a':1}": False, '{"a":1} x': False, '{"a":1}]': False, '{"a":1}{"b":2}': False,
        '{"a":1},{"b":2}': False, "[1]": False, "5": False, '"s"': False, "null": False,
        '{"a":1,': False, '{"a":NaN}': False, "": False, '{"a":01}': False, '{a:1}': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ok for r in df.select("t", is_json_object("t").alias("ok")).collect()}
    assert got == cases


def test_payload_scalar_text(spark):
    # Made-up payloads, some deliberately malformed.
    rows = ['{"key1":"a","key2":{"level2key1":"b"}}', '{"key1":61,"key2":{"level2key1":true}}',
            '{"key1":null,"key2":null}', '{"key1":{"x":1},"key2":"s"}', '{"key1":[1],"key2":{"level2key1":[2]}}',
            '{"key1":"{x"}', "{}", "not json", None]
    df = spark.createDataFrame([(x,) for x in rows], "v string")
    v = object_variant("v")
    got = [tuple(r) for r in df.select(scalar_text(v, "$.key1"), scalar_text(v, "$.key2.level2key1")).collect()]
    assert got == [("a", "b"), ("61", "true"), (None, None), (None, None), (None, None), ("{x", None),
                   (None, None), (None, None), (None, None)]


def test_decode_utf8_matches_python(spark):
    # Made-up byte strings, some deliberately invalid UTF-8.
    raw = [b"ok", b"caf\xc3\xa9", b"bad \xff\xfe x", b"\xe2\x82", b"\xf0\x9f\x98", b"\xc3", b"a\xed\xa0\x80b", None]
    df = spark.createDataFrame([(bytearray(b) if b is not None else None,) for b in raw], "b binary")
    got = [r.t for r in df.select(decode_utf8("b").alias("t")).collect()]
    want = [b.decode("utf-8", errors="replace") if b is not None else None for b in raw]
    assert got == want


def test_hashtags_and_tokens(spark):
    df = spark.createDataFrame([("go #a #a #A #a, # x#b",), ("tab\t#t #u\n#v  #w",)], "text string")
    got = [r.h for r in df.select(hashtags("text").alias("h")).collect()]
    assert got == [["#a", "#a", "#A", "#a,", "#"], ["#u\n#v", "#w"]]


def test_keyword_tokens(spark):
    df = spark.createDataFrame([("x #GlowFest y",), ("#glowfest, y",), ("a\t#glowfest",), ("none",)], "text string")
    got = [r.k for r in df.select(has_any_token("text", ["#glowfest"]).alias("k")).collect()]
    assert got == [True, False, True, False]
    assert all(r.k for r in df.select(has_any_token("text", []).alias("k")).collect())


def test_raw_text_capture(spark):
    df = spark.createDataFrame([("{text='hi', source='web'}",), ("no markers",),
                                ("text=a source=b source=c",), ("text=a\nsource=b",)], "raw string")
    got = [r.t for r in df.select(raw_post_text("raw").alias("t")).collect()]
    assert got == ["'hi', ", "", "a source=b ", ""]


def test_null_if_prefix(spark):
    df = spark.createDataFrame([("awesome film",), ("so awesome",), ("Awesome x",), ("dull",), (None,)], "t string")
    got = [r.w for r in df.select(null_if_prefix("t", "awesome").alias("w")).collect()]
    assert got == [None, "so awesome", "Awesome x", "dull", None]


def test_csv_fields_with_quotes(spark):
    # Made-up CSV lines.
    df = spark.createDataFrame([("1,ab,3,4",), ('1,"a,b",3',), ('1,"a,b",3,4,5',), ("1, x ,,4",)], "line string")
    out = df.select(csv_field_count("line").alias("n"), csv_fields("line", 4).alias("f")).collect()
    assert [r.n for r in out] == [4, 3, 5, 4]
    assert tuple(out[1].f) == ("1", "a,b", "3", None)
    assert tuple(out[3].f) == ("1", " x ", None, "4")


def test_parse_utc_time(spark):
    df = spark.createDataFrame([("2026-03-02 04:36:40",), ("2026-03-02T04:36:40",), ("2026-03-02T04:36:40Z",),
                                ("2026-02-31 00:00:00",), ("02/03/2026",), ("2026-03-02 04:36:40Z",), (None,)],
                               "t string")
    got = [r.ts for r in df.select(parse_utc_time(F.col("t")).alias("ts")).collect()]
    expected = dt.datetime(2026, 3, 2, 4, 36, 40)
    assert got == [expected, expected, expected, None, None, None, None]
