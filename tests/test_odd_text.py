"""Quoted CSV fields, odd JSON and odd numbers; all lines are made up."""

from pyspark.sql import functions as F

from lakeline.functions.delimited import csv_field_count, csv_fields
from lakeline.functions.jsonl import is_json_object, with_json_fields
from lakeline.operators.ranking import global_row_number
from lakeline.plans import staff


def test_doubled_quotes_commas_and_long_fields(spark):
    long = "x," * 50_000
    df = spark.createDataFrame([('1,"a ""b"" c",3,4',), ('1,"a ""b, c""",3,4',), (f'1,"{long}",3,4',)], "line string")
    rows = df.select(csv_field_count("line").alias("n"), csv_fields("line", 4).alias("f")).collect()
    assert [r.n for r in rows] == [4, 4, 4]
    assert [tuple(r.f) for r in rows] == [("1", 'a "b" c', "3", "4"), ("1", 'a "b, c"', "3", "4"), ("1", long, "3", "4")]


def test_one_json_object_and_nothing_after_it(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    texts = {'{"a":1}],[{"b":2}': False, '{"a":1}},{"b":2}': False, '{"a":1},{"b":2}': False, '{"a":1,"a":2}': True,
             ' {"a":[1,{"b":"]}"}]} ': True, "[1]": False, '{"a":1': False, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object("t").alias("ok"))
    assert {r.t: r.ok for r in df.collect()} == texts


def test_json_numbers_keep_their_text(spark):
    values = {'{"k": 1.50}': "1.50", '{"k":1e3}': "1e3", '{"k":-0.0}': "-0.0", '{"k":"a 1.50 \\" 2"}': 'a 1.50 " 2',
              '{"k":true}': "true", '{"k":[1]}': None, '{"j":1}': None, '{"k":null}': None}
    df = spark.createDataFrame([(t,) for t in values], "t string")
    assert {r.t: r.v for r in with_json_fields(df, "t", {"v": "$.k"}).collect()} == values


def test_staff_age_is_plain_decimal_text(spark):
    ages = {"41.5": 41.5, "7": 7.0, "1d": None, "NaN": None, "Infinity": None, "n/a": None}
    lines = [("f", n, f"Somebody;{a};town;f;2020-01-01;2026-03-02 00:00:00") for n, a in enumerate(ages)]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    assert [r.age for r in staff.parse_staff(df, "line_no").orderBy("line_no").collect()] == list(ages.values())
    assert sorted(r.line_no for r in staff.rejected_lines(df).collect()) == [2, 3, 4, 5]


def test_whole_table_positions_can_be_long(spark):
    assert dict(global_row_number(spark.range(3), [F.col("id").asc()], "n", "bigint").dtypes)["n"] == "bigint"
