"""Landed staff files (``;``-separated, headerless) as a file stream.

Input ``staff_lines``: ``file_name, file_time, line_no, line``.  Each
non-empty line is ``name;age;city;sex;joiningdate;loaddate``; ``loaddate`` is
UTC.  A file that lands twice (under another name) counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.functions.delimited import field, number_or_null, split_fields
from lakeline.functions.times import parse_utc_time
from lakeline.operators.relational import group_mean_count
from lakeline.operators.windows import window_aggregate
from lakeline.session import run_folder
from lakeline.streaming.runner import AVAILABLE_NOW, batch_folder, idempotent_writer, run_stream, stream_to_parquet
from lakeline.tables import read_table, stream_table

# The six fields of a staff line as landed text, before typing.
RAW_STAFF_SCHEMA = "name string, age string, city string, sex string, joiningdate string, loaddate string"
SEP = ";"
MIN_NAME_LENGTH = 7
WINDOW, SLIDE, LATENESS = "5 minutes", "2 minutes", "10 minutes"
DEFAULT_MIN_AGE = 30
# What names a landed file, in order of landing.
LANDED = ["file_time", "file_name"]
# Sums of the windows that are still open, with the latest load time in each.
OPEN_WINDOWS_SCHEMA = ("city string, window_start timestamp, window_end timestamp, "
                       "ages double, aged long, cnt long, latest timestamp")


# -- transforms ------------------------------------------------------------
def parse_staff(lines: DataFrame, *keep: str) -> DataFrame:
    """Rows of the declared schema from non-empty lines; an empty, missing or
    unparsable field is null and fields past the sixth are ignored."""
    f = split_fields(F.col("line"), SEP)
    age = field(f, 1)
    parsed = lines.where(F.col("line") != "").select(
        *keep,
        field(f, 0).alias("name"),
        number_or_null(age).alias("age"),
        field(f, 2).alias("city"),
        field(f, 3).alias("sex"),
        field(f, 4).alias("joiningdate"),
        parse_utc_time(field(f, 5)).alias("loaddate"),
    )
    return parsed


def is_rejected_staff(line: Column) -> Column:
    """True for a line that is not six fields, or whose age is present but not
    a number, or whose load time is missing or unparsable."""
    f = split_fields(line, SEP)
    age, load = field(f, 1), field(f, 5)
    return ((F.size(f) != 6)
            | (age.isNotNull() & number_or_null(age).isNull())
            | parse_utc_time(load).isNull())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines that do not fit the declared schema."""
    bad = is_rejected_staff(F.col("line"))
    return lines.where((F.col("line") != "") & bad).select("file_name", "line_no", "line")


def ingest_rows(staff: DataFrame, *keep: str) -> DataFrame:
    """Names of at least seven characters; the five kept columns plus
    ``date_time``, a copy of the load time (and any ``keep`` columns first)."""
    return (staff.where(F.char_length("name") >= MIN_NAME_LENGTH)
            .select(*keep, "name", "age", "city", "sex", "loaddate", F.col("loaddate").alias("date_time")))


def city_window_avg(rows: DataFrame) -> DataFrame:
    """Mean age and rows per city in 5-minute windows every 2 minutes."""
    out = window_aggregate(rows, ["city"], "loaddate", WINDOW, SLIDE,
                           [F.avg("age").alias("avg_age"), F.count(F.lit(1)).alias("cnt")])
    return out.select("city", "window_start", "window_end", "avg_age", "cnt")


def older_than_sql(view: str) -> str:
    return f"SELECT name, age, city, sex, joiningdate, loaddate FROM {view} WHERE age > :min_age"


# -- jobs ------------------------------------------------------------------
def ingest_stream(lines_stream: DataFrame, output: str, checkpoint: str,
                  every: str | None = AVAILABLE_NOW, wait: bool = True):
    """Land the file stream as Parquet with a commit log; the checkpoint
    records consumed files, so a restart neither loses nor repeats one."""
    return stream_to_parquet(ingest_rows(parse_staff(lines_stream)), output, checkpoint, every, wait=wait)


def rejects_stream(lines_stream: DataFrame, output: str, checkpoint: str,
                   every: str | None = AVAILABLE_NOW, wait: bool = True):
    """Quarantine rejected lines to their own table as the stream runs."""
    return stream_to_parquet(rejected_lines(lines_stream), output, checkpoint, every, wait=wait)


def city_window_avg_stream(lines_stream: DataFrame, output: str, checkpoint: str,
                           every: str | None = AVAILABLE_NOW):
    """Complete mode: after every batch the whole result table, sorted by
    city, is written to ``output/batch_id=<n>``; the latest is current."""
    rows = ingest_rows(parse_staff(lines_stream)).where(F.col("loaddate").isNotNull())
    table = city_window_avg(rows).orderBy("city")
    writer = table.writeStream.outputMode("complete").foreachBatch(idempotent_writer(output))
    return run_stream(writer, checkpoint, every)


def watermarked_avg_stream(lines_stream: DataFrame, output: str, checkpoint: str,
                           every: str | None = AVAILABLE_NOW):
    """Update mode with a 10-minute watermark on ``loaddate``: rows for closed
    windows are dropped, and each landed file writes the windows it changed to
    ``output/batch_id=<n>``.

    Files of a few lines land by the hundred, so a batch may take many.  The
    watermark moves on after each landed file all the same, in order of
    ``file_time`` and ``file_name``, as if every file had come alone; a file must
    not be spread over batches.  Only open windows are kept, with the checkpoint.
    """
    spark = lines_stream.sparkSession
    kept = f"{checkpoint}/open_windows"
    save_changes, save_open = idempotent_writer(output), idempotent_writer(kept)

    def add(batch: DataFrame, batch_id: int) -> None:
        past = spark.createDataFrame([], OPEN_WINDOWS_SCHEMA)
        if batch_id:
            past = spark.read.schema(OPEN_WINDOWS_SCHEMA).parquet(batch_folder(kept, batch_id - 1))
        added = added_in_time(ingest_rows(parse_staff(batch, *LANDED), *LANDED), past).persist()
        save_changes(changed_windows(added, past), batch_id)
        save_open(still_open(added, past), batch_id)
        added.unpersist()
    return run_stream(lines_stream.writeStream.outputMode("update").foreachBatch(add), checkpoint, every)


def added_in_time(rows: DataFrame, past: DataFrame) -> DataFrame:
    """What each landed file adds to the windows that are open when it comes."""
    sums = window_aggregate(rows, [*LANDED, "city"], "loaddate", WINDOW, SLIDE, [
        F.sum("age").alias("ages"), F.count("age").alias("aged"), F.count(F.lit(1)).alias("cnt"),
        F.max("loaddate").alias("latest")])
    # One row per file, after one for all earlier batches.
    files = (sums.groupBy(*LANDED).agg(F.max("latest").alias("latest"))
             .unionByName(past.agg(F.max("latest").alias("latest")), allowMissingColumns=True))
    before = Window.orderBy(*LANDED).rowsBetween(Window.unboundedPreceding, -1)
    marks = files.select(*LANDED, watermark(F.max("latest").over(before)).alias("mark"))
    return (sums.join(marks, LANDED)
            .where(F.col("mark").isNull() | (F.col("window_end") > F.col("mark"))).drop("mark"))


def watermark(latest: Column) -> Column:
    return latest - F.expr(f"interval {LATENESS}")


def changed_windows(added: DataFrame, past: DataFrame) -> DataFrame:
    """Mean age and rows of each window after every landed file that added to it."""
    so_far = Window.partitionBy("city", "window_start").orderBy(*LANDED)
    sums = added.unionByName(past, allowMissingColumns=True).select(
        *LANDED, "city", "window_start", "window_end", *(F.sum(c).over(so_far).alias(c) for c in ("ages", "aged", "cnt")))
    return sums.where(F.col("file_name").isNotNull()).select(
        "city", "window_start", "window_end", F.try_divide("ages", "aged").alias("avg_age"), "cnt", *LANDED)


def still_open(added: DataFrame, past: DataFrame) -> DataFrame:
    """Sums of the windows that later files can add to.  The latest row's windows
    are among them, so the watermark can be told from these."""
    sums = added.drop(*LANDED).unionByName(past).groupBy("city", "window_start", "window_end").agg(
        *(F.sum(c).alias(c) for c in ("ages", "aged", "cnt")), F.max("latest").alias("latest"))
    mark = sums.agg(watermark(F.max("latest")).alias("mark"))
    return sums.crossJoin(mark).where(F.col("window_end") > F.col("mark")).drop("mark")


def latest_window_values(updates: DataFrame) -> DataFrame:
    """Final state from window updates: each window's last value."""
    w = Window.partitionBy("city", "window_start").orderBy(*(F.col(c).desc() for c in ("batch_id", *LANDED)))
    return (updates.withColumn("_n", F.row_number().over(w)).where("_n = 1")
            .select("city", "window_start", "window_end", "avg_age", "cnt"))


def older_than_stream(spark: SparkSession, lines_stream: DataFrame, min_age: float, output: str,
                      checkpoint: str, view: str, every: str | None = AVAILABLE_NOW):
    """Select rows older than ``min_age`` with SQL over a view of the stream."""
    parse_staff(lines_stream).createOrReplaceTempView(view)
    selected = spark.sql(older_than_sql(view), args={"min_age": min_age})
    return stream_to_parquet(selected, output, checkpoint, every)


def ingest_csv_files(spark: SparkSession, landing: str, output: str, checkpoint: str,
                     every: str | None = AVAILABLE_NOW, wait: bool = True):
    """The same ingest over real landed files: new ``;``-separated headerless
    files under ``landing`` are read as a stream with the declared schema
    (malformed fields become null), projected, given ``date_time``, filtered
    by name length and appended to Parquet with a commit log."""
    from lakeline.sources.files import stream_csv
    # Fields are read as declared text, then typed exactly as landed lines are.
    raw = stream_csv(spark, landing, RAW_STAFF_SCHEMA, SEP, mode="PERMISSIVE", quote="\u0000",
                     ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    staff_rows = raw.select("name", number_or_null(F.col("age")).alias("age"), "city", "sex", "joiningdate",
                            parse_utc_time(F.col("loaddate")).alias("loaddate"))
    return stream_to_parquet(ingest_rows(staff_rows), output, checkpoint, every, wait=wait)


# -- runs over the input tables --------------------------------------------------
def staff_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "staff_stream_ingest")
    ingest_stream(stream_table(spark, tables_dir, "staff_lines"), f"{run}/staff", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/staff")


def staff_stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "staff_stream_rejects")
    rejects_stream(stream_table(spark, tables_dir, "staff_lines"), f"{run}/rejects", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/rejects")


def staff_city_window_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "staff_city_window_avg")
    city_window_avg_stream(stream_table(spark, tables_dir, "staff_lines"), f"{run}/result", f"{run}/checkpoint")
    results = spark.read.parquet(f"{run}/result")
    last = results.agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id") == last).drop("batch_id").orderBy("city", "window_start")


def staff_older_than(spark: SparkSession, tables_dir: str, min_age: float = DEFAULT_MIN_AGE) -> DataFrame:
    import uuid
    run = run_folder(spark, "staff_older_than")
    view = f"staff_stream_{uuid.uuid4().hex[:12]}"
    older_than_stream(spark, stream_table(spark, tables_dir, "staff_lines"), min_age, f"{run}/older",
                      f"{run}/checkpoint", view)
    spark.catalog.dropTempView(view)
    return spark.read.parquet(f"{run}/older")


def staff_group_mean_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    staff = parse_staff(read_table(spark, tables_dir, "staff_lines"))
    return group_mean_count(staff, ["city", "sex"], "age", "city", "mean_age", "cnt")


# -- reference SQL (DuckDB) --------------------------------------------------
_PARSED_STAFF_SQL = r"""
WITH f AS (SELECT file_name, file_time, line_no, line, string_split(line, ';') AS fs
           FROM staff_lines WHERE line <> ''),
parsed AS (
  SELECT file_name, file_time, line_no, line, len(fs) AS nf, fs[2] AS age_text, fs[6] AS load_text,
         nullif(fs[1], '') AS name, CASE WHEN regexp_matches(fs[2], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(fs[2] AS FLOAT) END AS age,
         nullif(fs[3], '') AS city, nullif(fs[4], '') AS sex, nullif(fs[5], '') AS joiningdate,
         CASE WHEN regexp_matches(fs[6], '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)$')
              THEN try_strptime(replace(replace(fs[6], 'T', ' '), 'Z', '') || ' +0000', '%Y-%m-%d %H:%M:%S %z') END AS loaddate
  FROM f
), ingest AS (SELECT * FROM parsed WHERE length(name) >= 7)
"""

STAFF_INGEST_SQL = _PARSED_STAFF_SQL + \
    "SELECT name, age, city, sex, loaddate, loaddate AS date_time FROM ingest"

STAFF_REJECTS_SQL = _PARSED_STAFF_SQL + """
SELECT file_name, line_no, line FROM parsed
WHERE nf <> 6 OR (nullif(age_text, '') IS NOT NULL AND age IS NULL) OR loaddate IS NULL"""

STAFF_GROUP_MEAN_COUNT_SQL = _PARSED_STAFF_SQL + """
SELECT city, sex, avg(age) AS mean_age, count(city) AS cnt FROM parsed GROUP BY city, sex"""

STAFF_OLDER_THAN_SQL = _PARSED_STAFF_SQL + """
SELECT name, age, city, sex, joiningdate, loaddate FROM parsed WHERE age > 30"""

# Windows [start, start + 5 min) with start a multiple of 2 minutes: a row at
# time t is in the windows starting at the 2-minute marks in (t - 5 min, t].
STAFF_CITY_WINDOW_AVG_SQL = _PARSED_STAFF_SQL + """
, w AS (SELECT city, age, to_timestamp(st) AS window_start, to_timestamp(st + 300) AS window_end
        FROM (SELECT city, age, unnest(range(CAST(floor(epoch(loaddate) / 120) * 120 AS BIGINT) - 240,
                                             CAST(floor(epoch(loaddate) / 120) * 120 AS BIGINT) + 1, 120)) AS st,
                     epoch(loaddate) AS t
              FROM ingest WHERE loaddate IS NOT NULL)
        WHERE st + 300 > t)
SELECT city, window_start, window_end, avg(age) AS avg_age, count(*) AS cnt FROM w GROUP BY ALL"""
