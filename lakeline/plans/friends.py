"""Landed friends CSV: typed conversion, exports, analytics and catalog loads.

Input ``friend_lines``: ``file_name, file_time, line_no, line``, one landed
line per row, headerless ``id,name,age,num_friends``.  A double-quoted field
may hold commas; values keep their case and spaces.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from lakeline.functions.delimited import csv_field_count, csv_fields, int_or_null
from lakeline.operators.ranking import global_lead
from lakeline.operators.relational import filtered_group_sum, partition_sum
from lakeline.session import run_folder
from lakeline.sinks import catalog
from lakeline.sinks.files import read_delimited_output, write_csv, write_delimited, write_parquet
from lakeline.sources.files import query_path
from lakeline.streaming.runner import batch_folder, idempotent_writer, latest_batch, newest_parts, read_batches
from lakeline.tables import read_table

# The declared types of a friends row.
FRIENDS_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("age", IntegerType()),
    StructField("num_friends", IntegerType()),
])

# Staging table of the catalog load: the first three fields as text.
STAGING_SCHEMA = "field1 string, field2 string, field3 string"

# Names and ages bound into the name/age sum by default: the five most common
# names of the feed and the age the original job asked for.
DEFAULT_NAMES = ("Orlin", "Ostlo", "Briux", "Fen", "Lofenva")
DEFAULT_AGES = (55,)
DEFAULT_EXPORT_NAME = "Orlin"


# -- transforms ------------------------------------------------------------
def non_empty(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line") != "")


def parse_friends(lines: DataFrame, *keep: str) -> DataFrame:
    """Typed rows ``id, name, age, num_friends`` of the non-empty lines (after any
    ``keep`` columns); a missing, empty or non-integer field is null and later
    fields are ignored.  Nothing is merged: repeated lines and ids all stay."""
    f = csv_fields("line", 4).alias("f")
    rows = non_empty(lines).select(*keep, f)
    return rows.select(
        *keep,
        int_or_null(F.col("f.f1"), "bigint").alias("id"),
        F.col("f.f2").alias("name"),
        int_or_null(F.col("f.f3"), "int").alias("age"),
        int_or_null(F.col("f.f4"), "int").alias("num_friends"),
    )


def is_malformed_friend(line: Column) -> Column:
    """True for a line that is not exactly four fields with valid integer id,
    age and friend count."""
    f = csv_fields(line, 4)
    return ((csv_field_count(line) != 4)
            | int_or_null(f["f1"], "bigint").isNull()
            | int_or_null(f["f3"], "int").isNull()
            | int_or_null(f["f4"], "int").isNull())


def malformed_friends(lines: DataFrame) -> DataFrame:
    """Malformed non-empty lines: ``file_name, line_no, line``."""
    return non_empty(lines).where(is_malformed_friend(F.col("line"))).select("file_name", "line_no", "line")


def versions(rows: DataFrame) -> DataFrame:
    """Every version of each id with the time it became and ceased to be valid.

    ``rows`` has ``id, name, age, num_friends, file_time, file_name, line_no``.  Of an
    id's rows with one file time the last by file name and line counts; a version
    starts where name, age or friend count differ from the counting row before.
    """
    values = F.struct("name", "age", "num_friends")
    counting = rows.where(F.col("id").isNotNull()).groupBy("id", "file_time").agg(
        F.max_by(values, F.struct("file_name", "line_no")).alias("now"))
    in_order = Window.partitionBy("id").orderBy("file_time")
    starts = (counting.withColumn("before", F.lag("now").over(in_order))
              .where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before"))))
    return starts.select("id", "now.*", F.col("file_time").alias("valid_from"),
                         F.lead("file_time").over(in_order).alias("valid_to"))


def with_lead_and_name_total(friends: DataFrame) -> DataFrame:
    """Each row's next id in (age, id, name, num_friends) order, nulls first
    (0 on the last row), and its name's total age."""
    order = [F.col(c).asc_nulls_first() for c in ("age", "id", "name", "num_friends")]
    led = global_lead(friends, order, "id", "lead", default=0)
    out = partition_sum(led, "age", ["name"], "sum")
    return out.select("id", "name", "age", "num_friends", F.col("lead").cast("bigint").alias("lead"),
                      F.col("sum").cast("bigint").alias("sum"))


def name_age_sums(friends: DataFrame, names: Iterable[str], ages: Iterable[int]) -> DataFrame:
    """Friend counts summed per (name, age) for the given names and ages,
    bound as values; an empty list gives no rows."""
    out = filtered_group_sum(friends, ["name", "age"], "num_friends",
                             {"name": list(names), "age": list(ages)}, "sum")
    return out.select("name", "age", F.col("sum").cast("bigint").alias("sum"))


def avg_by_age(friends: DataFrame) -> DataFrame:
    """Mean friend count (nulls skipped) and rows per age; unknown ages form
    one group."""
    return friends.groupBy("age").agg(F.avg("num_friends").alias("avg_friends"),
                                      F.count(F.lit(1)).alias("cnt"))


# -- jobs ------------------------------------------------------------------
# Parts of the history, by id; only those that new files touch are written again.
HISTORY_BUCKETS = 64
_LOG = "file_time timestamp, file_name string, line_no int, id long, name string, age int, num_friends int, batch_id int, bucket int"
_HISTORY = "id long, name string, age int, num_friends int, valid_from timestamp, valid_to timestamp, bucket int"


def apply_to_history(lines: DataFrame, folder: str, buckets: int = HISTORY_BUCKETS) -> DataFrame:
    """Apply landed files to the history kept under ``folder`` and return it.

    Typed rows of files not applied before join the log in ``rows``; the ids' buckets
    that they touch are then derived from the log anew and written to ``history``.  So
    a file may arrive in any order, and applying one again changes nothing.  Listing
    the files in ``applied`` comes last and puts the run into effect: readers see the
    history before or after it, and one that was broken off is done over.
    """
    spark, log = lines.sparkSession, f"{folder}/rows"
    last = latest_batch(spark, f"{folder}/applied")
    if last >= 0:
        applied = read_batches(spark, f"{folder}/applied").where(F.col("batch_id") <= last)
        lines = lines.join(applied, "file_name", "left_anti")
    files, number = lines.select("file_name").distinct(), last + 1
    if not files.isEmpty():
        bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
        rows = parse_friends(lines, "file_time", "file_name", "line_no").where(F.col("id").isNotNull())
        rows.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket") \
            .parquet(batch_folder(log, number))
        known = spark.read.schema(_LOG).parquet(log).where(F.col("batch_id") <= number)
        touched = [r.bucket for r in known.where(F.col("batch_id") == number).select("bucket").distinct().collect()]
        versions(known.where(F.col("bucket").isin(touched))).withColumn("bucket", bucket).repartition("bucket") \
            .write.mode("overwrite").partitionBy("bucket").parquet(batch_folder(f"{folder}/history", number))
        idempotent_writer(f"{folder}/applied")(files, number)
    return current_history(spark, folder)


def current_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history as of the last finished run: the newest version of each bucket."""
    last = latest_batch(spark, f"{folder}/applied")
    return newest_parts(spark, f"{folder}/history", _HISTORY, ["bucket"], last).drop("bucket")


def export_by_name(lines: DataFrame, name: str, csv_path: str, tsv_path: str) -> DataFrame:
    """Append the rows with ``name`` as CSV and as TSV, both with headers.
    The rows are cached for the two writes."""
    rows = parse_friends(lines).where(F.col("name") == F.lit(name)).persist()
    try:
        write_csv(rows, csv_path)
        write_delimited(rows, tsv_path, "\t")
    finally:
        rows.unpersist()
    return rows


def convert_to_parquet(lines: DataFrame, path: str) -> None:
    """Append the typed rows to a Parquet folder."""
    write_parquet(parse_friends(lines).select(
        *[F.col(f.name).cast(f.dataType) for f in FRIENDS_SCHEMA.fields]), path)


def lead_and_name_total_by_path(spark: SparkSession, parquet_path: str) -> DataFrame:
    """Query the converted Parquet folder directly by path."""
    return with_lead_and_name_total(query_path(spark, "parquet", parquet_path))


def stage_to_orc(spark: SparkSession, landed_path: str, database: str,
                 staging: str = "stg_friends", target: str = "tb_friends") -> DataFrame:
    """Expose landed friends CSV as an external three-column text table,
    overwrite a managed ORC table from it, and read the ORC table back."""
    stg, tgt = f"{database}.{staging}", f"{database}.{target}"
    catalog.create_external_table(spark, stg, STAGING_SCHEMA, landed_path, ",",
                                  comment="landed friends CSV, first three fields as text")
    catalog.create_orc_table(spark, tgt, STAGING_SCHEMA)
    catalog.insert_overwrite(catalog.read_table(spark, stg), tgt)
    return catalog.read_table(spark, tgt)


def write_wide_column(lines: DataFrame, keyspace: str, table: str, **options) -> None:
    """Append the typed rows, with named columns, to a wide-column table."""
    from lakeline.sinks.external import write_cassandra
    write_cassandra(parse_friends(lines), keyspace, table, **options)


# -- runs over the input tables --------------------------------------------------
def friends_csv_export(spark: SparkSession, tables_dir: str, name: str = DEFAULT_EXPORT_NAME) -> DataFrame:
    run = run_folder(spark, "friends_csv_export")
    export_by_name(read_table(spark, tables_dir, "friend_lines"), name, f"{run}/csv", f"{run}/tsv")
    return read_delimited_output(spark, f"{run}/csv", ",", schema=FRIENDS_SCHEMA)


def friends_csv_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "friends_csv_to_parquet")
    convert_to_parquet(read_table(spark, tables_dir, "friend_lines"), f"{run}/friends")
    return spark.read.parquet(f"{run}/friends")


def friends_csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "friends_csv_quarantine")
    write_parquet(malformed_friends(read_table(spark, tables_dir, "friend_lines")), f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def friends_lead_and_name_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "friends_lead_and_name_total")
    convert_to_parquet(read_table(spark, tables_dir, "friend_lines"), f"{run}/friends")
    return lead_and_name_total_by_path(spark, f"{run}/friends")


def friends_name_age_sum(spark: SparkSession, tables_dir: str, names: Iterable[str] = DEFAULT_NAMES,
                         ages: Iterable[int] = DEFAULT_AGES) -> DataFrame:
    return name_age_sums(parse_friends(read_table(spark, tables_dir, "friend_lines")), names, ages)


def friends_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_to_history(read_table(spark, tables_dir, "friend_lines"), run_folder(spark, "friends_history"))


def friends_avg_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_by_age(parse_friends(read_table(spark, tables_dir, "friend_lines")))


# -- reference SQL (DuckDB) --------------------------------------------------
# DuckDB's CSV reader over the line table: read_csv would need files, so the
# fields are cut with a regular expression that honours double quotes.
_PARSED_FRIENDS_SQL = r"""
WITH lines AS (SELECT file_name, line_no, line FROM friend_lines WHERE line <> ''),
f AS (
  SELECT file_name, line_no, line,
         list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2
                                  THEN replace(x[2:-2], '""', '"') ELSE x END) AS fs
  FROM lines
), parsed AS (
  SELECT file_name, line_no, line, len(fs) AS nf,
         CASE WHEN regexp_matches(fs[1], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(fs[1]) AS BIGINT) END AS id,
         nullif(fs[2], '') AS name,
         CASE WHEN regexp_matches(fs[3], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(fs[3]) AS INTEGER) END AS age,
         CASE WHEN regexp_matches(fs[4], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(fs[4]) AS INTEGER) END AS num_friends
  FROM f
)
"""

FRIENDS_TABLE_SQL = _PARSED_FRIENDS_SQL + "SELECT id, name, age, num_friends FROM parsed"

FRIENDS_EXPORT_SQL = _PARSED_FRIENDS_SQL + \
    "SELECT id, name, age, num_friends FROM parsed WHERE name = 'Orlin'"

FRIENDS_QUARANTINE_SQL = _PARSED_FRIENDS_SQL + """
SELECT file_name, line_no, line FROM parsed
WHERE nf <> 4 OR id IS NULL OR age IS NULL OR num_friends IS NULL"""

FRIENDS_LEAD_AND_NAME_TOTAL_SQL = _PARSED_FRIENDS_SQL + """
SELECT id, name, age, num_friends,
       CAST(lead(id, 1, 0) OVER (ORDER BY age NULLS FIRST, id NULLS FIRST, name NULLS FIRST,
                                 num_friends NULLS FIRST) AS BIGINT) AS lead,
       CAST(sum(age) OVER (PARTITION BY name) AS BIGINT) AS sum
FROM parsed"""

FRIENDS_NAME_AGE_SUM_SQL = _PARSED_FRIENDS_SQL + """
SELECT name, age, CAST(sum(num_friends) AS BIGINT) AS sum FROM parsed
WHERE name IN ('Orlin', 'Ostlo', 'Briux', 'Fen', 'Lofenva') AND age IN (55)
GROUP BY name, age"""

FRIENDS_AVG_BY_AGE_SQL = _PARSED_FRIENDS_SQL + """
SELECT age, avg(num_friends) AS avg_friends, count(*) AS cnt FROM parsed GROUP BY age"""
