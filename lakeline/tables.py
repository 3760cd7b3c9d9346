"""Access to the input tables a job receives.

Each input is a Parquet table named ``<name>.parquet`` inside a tables folder
(one file or a folder of part files).  Jobs receive the folder and read the
tables they need, batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeline.session import configure, run_folder


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table, with the session settings that jobs
    expect (times in UTC, adaptive execution)."""
    return configure(spark).read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work folder and return the
    written table: computed once, of known size, and there for retried tasks."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Files per micro-batch: a backfill over a large table runs as a series of
# bounded batches (each still spread over the whole cluster) instead of one.
DEFAULT_FILES_PER_TRIGGER = 1000


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read one input table as a stream of its Parquet files.

    The schema comes from the table's footer, so the stream never infers it.
    New part files that land in the table are picked up by later triggers;
    the stream's checkpoint records which files were consumed.
    """
    path = table_path(tables_dir, name)
    schema = configure(spark).read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream needs a folder; a table that is one file is read through its
    # parent folder with a name filter.
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` itself is a file, in whatever store Spark reads it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile()
