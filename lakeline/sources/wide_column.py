"""Wide-column stores through the Spark Cassandra connector.

The connector is a separate package (``spark-cassandra-connector``) that
must be on the cluster's classpath; its host and credentials come from the
session settings ``spark.cassandra.connection.*``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def wide_column_options(keyspace: str, table: str) -> dict[str, str]:
    if not keyspace or not table:
        raise ValueError("keyspace and table are required")
    return {"keyspace": keyspace, "table": table}


def read_cassandra(spark: SparkSession, keyspace: str, table: str, fmt: str = CASSANDRA_FORMAT,
                   **options) -> DataFrame:
    """Read a table; filters on partition and clustering keys are pushed to
    the store by the connector."""
    return spark.read.format(fmt).options(**wide_column_options(keyspace, table), **options).load()
