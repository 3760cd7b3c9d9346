"""Cutting lineage with tables written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeline.session import configure, run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and return
    the written table: computed once, and readable after an executor is lost."""
    spark = configure(df.sparkSession)
    folder = run_folder(spark, job)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
