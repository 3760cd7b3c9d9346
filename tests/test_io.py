"""Sources, sinks and catalog operations through real files in a fresh folder."""

import os

import pytest
from pyspark.sql import functions as F

from lakeline.sinks import catalog
from lakeline.sinks.external import write_cassandra
from lakeline.sinks.files import read_delimited_output, write_csv, write_delimited, write_json, write_parquet
from lakeline.sources.files import query_path, read_csv, read_delimited, read_json_nested
from lakeline.sources.messages import subscribe
from lakeline.sources.wide_column import wide_column_options


def _write(path, text, newline=""):
    with open(path, "w", newline=newline) as f:
        f.write(text)


def test_failfast_and_permissive_on_a_short_row(spark, tmp_dir):
    path = os.path.join(tmp_dir, "people.dsv")
    # Made-up people file.
    _write(path, "name|gender|age|address\r\nada|f|41|oslo\r\nbo|m|37")  # short last row, no final newline
    with pytest.raises(Exception):
        read_delimited(spark, path, "|", mode="FAILFAST").collect()
    rows = read_delimited(spark, path, "|", mode="PERMISSIVE").collect()
    assert [tuple(r) for r in rows] == [("ada", "f", 41, "oslo"), ("bo", "m", 37, None)]


def test_headerless_csv_and_sql_on_path(spark, tmp_dir):
    path = os.path.join(tmp_dir, "friends.csv")
    # Made-up friends file.
    _write(path, '1,Ada,55,10\n2,"Bo, Jr",30,20\n3,Ada,55,5\n')
    df = read_csv(spark, path)
    assert df.columns == ["_c0", "_c1", "_c2", "_c3"]
    assert [r._c1 for r in df.orderBy("_c0").collect()] == ["Ada", "Bo, Jr", "Ada"]
    out = os.path.join(tmp_dir, "friends.parquet")
    write_parquet(df, out)
    write_parquet(df, out)  # append mode: a second run doubles the rows
    got = query_path(spark, "parquet", out, "SELECT _c1, sum(_c3) AS s FROM {src} GROUP BY _c1")
    assert sorted(tuple(r) for r in got.collect()) == [("Ada", 30), ("Bo, Jr", 40)]


def test_bound_parameters_never_spliced(spark):
    df = spark.createDataFrame([("Ada", 55, 10), ("O'Neil", 55, 3)], "name string, age int, n int")
    sql = "SELECT name, sum(n) AS s FROM friends WHERE name IN (:a, :b) AND age = :age GROUP BY name"
    got = catalog.query_views(spark, sql, {"a": "O'Neil", "b": "Ada", "age": 55}, friends=df)
    assert sorted(tuple(r) for r in got.collect()) == [("Ada", 10), ("O'Neil", 3)]


def test_exact_text_round_trip(spark, tmp_dir):
    # Made-up values with separators, quotes, spaces and line breaks.
    values = [" lead", "trail ", 'a "q" b', "multi\nline", "tab\there", "pipe|bar", "c,omma", None]
    df = spark.createDataFrame(list(enumerate(values)), "id int, word string")
    for sep in [",", "\t", "|"]:
        out = os.path.join(tmp_dir, f"out{ord(sep)}")
        write_delimited(df, out, sep)
        back = read_delimited_output(spark, out, sep, schema="id int, word string")
        assert sorted(back.collect()) == sorted(df.collect())


def test_json_round_trip_and_nested_read(spark, tmp_dir):
    out = os.path.join(tmp_dir, "j")
    df = spark.createDataFrame([(1, "a", {"city": "x", "state": None})], "id bigint, name string, address struct<city:string,state:string>")
    write_json(df, out)
    back = read_json_nested(spark, out, schema="id bigint, name string, address struct<city:string,state:string>")
    assert back.select("id", "name", "address.city", "address.state").collect()[0] == (1, "a", "x", None)


def test_external_staging_and_orc_overwrite(spark, tmp_dir):
    landed = os.path.join(tmp_dir, "landed")
    os.makedirs(landed)
    # Made-up landed file with a quoted comma, spaces, a blank and a short line.
    _write(os.path.join(landed, "f.csv"), '1,"Bo, Jr",30,20\n2, Ada ,,5\n\n3\n')
    catalog.create_database(spark, "io_test", os.path.join(tmp_dir, "wh"))
    catalog.create_external_table(spark, "io_test.stg", "field1 string, field2 string, field3 string", landed)
    catalog.create_orc_table(spark, "io_test.tb", "field1 string, field2 string, field3 string")
    for _ in range(2):
        catalog.insert_overwrite(catalog.read_table(spark, "io_test.stg"), "io_test.tb")
    rows = sorted(tuple(r) for r in catalog.read_table(spark, "io_test.tb").collect())
    assert rows == [("1", "Bo, Jr", "30"), ("2", " Ada ", None), ("3", None, None)]
    catalog.load_into_table(spark, os.path.join(landed, "f.csv"), "io_test.tb")
    assert catalog.read_table(spark, "io_test.tb").count() == 6
    with pytest.raises(ValueError):
        catalog.read_table(spark, "io_test.tb; DROP TABLE x")


def test_store_options_are_checked(spark):
    with pytest.raises(ValueError):
        wide_column_options("", "t")
    df = spark.createDataFrame([(1, "a")], "_c0 int, _c1 string")
    with pytest.raises(ValueError, match="name the columns"):
        write_cassandra(df, "ks", "t")


def test_subscribe_filters_topics(spark):
    df = spark.createDataFrame([("lines", 1), ("payloads", 2), ("other", 3)], "topic string, offset bigint")
    assert [r.offset for r in subscribe(df, ["lines", "payloads"]).orderBy("offset").collect()] == [1, 2]
    assert subscribe(df, []).count() == 0


def test_csv_writer_appends(spark, tmp_dir):
    out = os.path.join(tmp_dir, "c")
    df = spark.createDataFrame([(1, "x")], "id int, v string")
    write_csv(df, out)
    write_csv(df, out)
    assert read_delimited_output(spark, out).where(F.col("v") == "x").count() == 2


def test_landed_lines_keep_file_names(spark, tmp_dir):
    from lakeline.sources.files import read_landed_lines
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    _write(os.path.join(landing, "a.txt"), "x\n\ny\n")
    got = [(os.path.basename(r.file_name), r.line) for r in read_landed_lines(spark, landing).collect()]
    assert sorted(got) == [("a.txt", ""), ("a.txt", "x"), ("a.txt", "y")]


def test_archive_round_trip_keeps_carriage_returns(spark, tmp_dir):
    from lakeline.plans.messages import read_archive
    from lakeline.sinks.files import EXACT_TEXT_OPTIONS
    from lakeline.streaming.runner import idempotent_writer
    # Made-up archived lines with line breaks, quotes and a replacement character.
    values = ["REALLY a\rb", "REALLY c\r\nd", 'REALLY "q" \\ e', "REALLY x,y", "REALLY é�"]
    out = os.path.join(tmp_dir, "archive")
    idempotent_writer(out, "csv", header="true", **EXACT_TEXT_OPTIONS)(
        spark.createDataFrame([(v,) for v in values], "word string"), 0)
    assert sorted(r.word for r in read_archive(spark, out).collect()) == sorted(values)
