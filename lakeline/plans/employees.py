"""Relational employee table: copy selected rows to a table the caller names.

In production the source is read over JDBC with the name filter pushed to
the database (``copy_by_name_jdbc``); any DataFrame source works the same
way, with the filter pushed to its scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.session import run_folder
from lakeline.sinks import catalog
from lakeline.sinks.external import write_jdbc
from lakeline.sources.jdbc import read_jdbc
from lakeline.tables import read_table

# The name copied by default: the most common one in the table.
DEFAULT_NAME = "marisol"


def with_name(employees: DataFrame, name: str) -> DataFrame:
    """Rows whose stored name equals ``name`` exactly (case and spaces count)."""
    return employees.where(F.col("name") == F.lit(name))


def copy_by_name_jdbc(spark: SparkSession, url: str, source: str, name: str, target_url: str,
                      target: str, **options) -> DataFrame:
    """Read ``source`` over JDBC with ``name = <value>`` pushed to the
    database and append the rows to ``target`` (a second run appends again)."""
    rows = read_jdbc(spark, url, source, where=F.col("name") == F.lit(name), **options)
    write_jdbc(rows, target_url, target, mode="append", **options)
    return rows


def copy_by_name_to_table(employees: DataFrame, name: str, target: str) -> None:
    """Append matching rows to a catalog table (created on first use)."""
    rows = with_name(employees, name)
    spark = employees.sparkSession
    if spark.catalog.tableExists(target):
        rows.write.insertInto(target)
    else:
        rows.write.mode("append").format("parquet").saveAsTable(target)


def employee_table_copy(spark: SparkSession, tables_dir: str, name: str = DEFAULT_NAME) -> DataFrame:
    run = run_folder(spark, "employee_table_copy")
    database = "copy_" + run.rsplit("/", 1)[-1][:16]
    catalog.create_database(spark, database, f"{run}/warehouse")
    target = f"{database}.employees_copy"
    copy_by_name_to_table(read_table(spark, tables_dir, "employees"), name, target)
    return spark.table(target)


EMPLOYEE_TABLE_COPY_SQL = "SELECT * FROM employees WHERE name = 'marisol'"
