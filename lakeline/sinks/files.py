"""File writers.  All append by default, so a second run adds its rows again.

Text values are written exactly: leading and trailing spaces are kept and
values holding the separator, quotes or line breaks are quoted.  An empty
string is written as ``""`` and null as nothing; Spark's reader returns null
for both, so delimited text does not keep the two apart (the jobs here turn
empty fields into null before writing).  In a one-column file a null row is
a blank line, which CSV readers skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Options that make delimited text round-trip values exactly.
EXACT_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def write_csv(df: DataFrame, path: str, mode: str = "append", header: bool = True,
              partition_by: list[str] | None = None, **options) -> None:
    """Comma-separated text with a header line."""
    write_delimited(df, path, ",", mode=mode, header=header, partition_by=partition_by, **options)


def write_delimited(df: DataFrame, path: str, sep: str, mode: str = "append", header: bool = True,
                    partition_by: list[str] | None = None, **options) -> None:
    """Delimited text (tab, pipe, ...) with a header line."""
    w = df.write.mode(mode).options(**EXACT_TEXT_OPTIONS).option("sep", sep) \
        .option("header", str(header).lower()).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_delimited_output(spark, path: str, sep: str = ",", schema=None):
    """Read back text written by ``write_delimited``."""
    r = spark.read.option("header", "true").option("sep", sep).option("multiLine", "true") \
        .option("escape", '"')
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)


def write_json(df: DataFrame, path: str, mode: str = "append", **options) -> None:
    """JSON Lines."""
    df.write.mode(mode).options(**options).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "append",
                  partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
