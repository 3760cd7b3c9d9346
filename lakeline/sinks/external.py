"""External stores: relational databases over JDBC and wide-column stores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeline.sources.wide_column import CASSANDRA_FORMAT, wide_column_options


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", **options) -> None:
    """Write rows to a database table the caller names.  ``numPartitions``
    in ``options`` caps concurrent connections; ``batchsize`` sets rows per
    insert batch."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**options) \
        .mode(mode).save()


def write_cassandra(df: DataFrame, keyspace: str, table: str, mode: str = "append",
                    fmt: str = CASSANDRA_FORMAT, **options) -> None:
    """Append rows to a wide-column table; the DataFrame's column names must
    match the table's columns."""
    if any(c.startswith("_c") and c[2:].isdigit() for c in df.columns):
        raise ValueError("name the columns before writing to a wide-column table")
    df.write.format(fmt).options(**wide_column_options(keyspace, table), **options).mode(mode).save()
