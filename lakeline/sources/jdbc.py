"""Relational databases over JDBC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, where: Column | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              **options) -> DataFrame:
    """Read a table over JDBC.  ``where`` is pushed to the database (the
    plan shows it under PushedFilters); with a partition column and bounds
    the read is split into ``num_partitions`` parallel range queries.
    Credentials go in ``options`` (user, password, driver), never in code."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    df = reader.load()
    return df.where(where) if where is not None else df
