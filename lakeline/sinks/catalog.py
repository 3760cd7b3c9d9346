"""Catalog tables and views.

Tables are Spark native data source tables (``USING csv``, ``USING orc``),
which need no Hive support.  Names should be qualified with a database.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a table name: {name!r}")
    return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def query_views(spark: SparkSession, sql: str, args: dict | None = None, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name
    (replacing a view of that name) and run ``sql``; values in ``args`` are
    bound as parameters (``:name``), never spliced into the text."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(_checked(name))
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    loc = f" LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_checked(name)}{loc}")


def create_external_table(spark: SparkSession, name: str, schema: str, path: str, sep: str = ",",
                          comment: str | None = None, quote: str = '"') -> None:
    """An external delimited-text table over ``path``, if absent.  Fields
    past the schema are dropped; a double-quoted field may hold the
    separator."""
    cmt = f" COMMENT {_quote_literal(comment)}" if comment else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_checked(name)} ({schema}) USING csv "
        f"OPTIONS (sep {_quote_literal(sep)}, quote {_quote_literal(quote)}, escape {_quote_literal(quote)}, header 'false', "
        f"mode 'PERMISSIVE', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')"
        f"{cmt} LOCATION {_quote_literal(path)}"
    )


def create_orc_table(spark: SparkSession, name: str, schema: str) -> None:
    """A managed ORC table, if absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_checked(name)} ({schema}) USING orc")


def load_into_table(spark: SparkSession, path: str, name: str, sep: str = ",") -> None:
    """Append delimited files to an existing table, columns by position."""
    schema = spark.table(_checked(name)).schema
    spark.read.schema(schema).option("sep", sep).option("escape", '"').option("header", "false").csv(path) \
        .write.insertInto(name)


def insert_overwrite(df: DataFrame, name: str) -> None:
    """Replace a table's rows with ``df``'s, columns matched by position.
    Running it twice leaves the same rows."""
    df.write.insertInto(_checked(name), overwrite=True)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(_checked(name))
