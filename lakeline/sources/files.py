"""File readers, batch and streaming.

Every reader accepts a declared schema; inference costs an extra pass over
the data and should be left to exploration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             mode: str = "PERMISSIVE", **options) -> DataFrame:
    """Headerless CSV; types inferred unless a schema is given (positional
    names ``_c0..``).  PERMISSIVE keeps malformed rows with nulls."""
    reader = spark.read.option("header", "false").option("mode", mode).options(**options)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_delimited(spark: SparkSession, path: str, sep: str, mode: str = "FAILFAST",
                   schema: StructType | str | None = None, **options) -> DataFrame:
    """Delimited text with a header line.  FAILFAST raises on the first
    malformed row of the columns that are read; PERMISSIVE pads with nulls."""
    reader = spark.read.option("header", "true").option("sep", sep).option("mode", mode).options(**options)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              **options) -> DataFrame:
    """Flat JSON Lines."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_nested(spark: SparkSession, path: str, schema: StructType | str | None = None,
                     **options) -> DataFrame:
    """JSON Lines with nested objects and arrays (struct and array columns)."""
    return read_json(spark, path, schema, **options)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def query_path(spark: SparkSession, fmt: str, path: str, sql: str = "SELECT * FROM {src}") -> DataFrame:
    """SQL directly on files, with no table: ``{src}`` in ``sql`` stands for
    ``fmt.`path```."""
    if "`" in path:
        raise ValueError("path must not contain a backquote")
    return spark.sql(sql.format(src=f"{fmt}.`{path}`"))


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed text files as lines: ``file_name, line`` (one row per line)."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def stream_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
               **options) -> DataFrame:
    """New headerless delimited files under ``path`` (a folder or glob) as a
    stream with a declared schema."""
    return spark.readStream.schema(schema).option("sep", sep).options(**options).csv(path)


def stream_text(spark: SparkSession, path: str, **options) -> DataFrame:
    """New text files under ``path`` as a stream of lines (``value``)."""
    return spark.readStream.options(**options).text(path)
