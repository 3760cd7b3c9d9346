"""Nested records: arrays to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.tables import saved


def explode_array(df: DataFrame, path: str, alias: str) -> DataFrame:
    """One row per element; a null or empty array drops the row."""
    return df.withColumn(alias, F.explode(F.col(path)))


def explode_array_outer(df: DataFrame, path: str, alias: str) -> DataFrame:
    """One row per element; a null or empty array gives one row with null."""
    return df.withColumn(alias, F.explode_outer(F.col(path)))


def flatten(df: DataFrame, cols: list[str], inner: tuple[str, str],
            outer: tuple[str, str]) -> DataFrame:
    """Lift ``cols`` (dotted paths take their leaf name), explode the
    ``inner`` array (rows without elements are dropped) and outer-explode the
    ``outer`` array: a per-row cross product of
    ``len(inner) * max(1, len(outer))`` rows."""
    out = df.select(*[F.col(c).alias(c.rsplit(".", 1)[-1]) for c in cols],
                    F.col(inner[0]).alias("_inner"), F.col(outer[0]).alias("_outer"))
    out = explode_array(out, "_inner", inner[1])
    out = explode_array_outer(out, "_outer", outer[1])
    return out.drop("_inner", "_outer")


def nested_values(parsed: DataFrame, value: str) -> DataFrame:
    """Every value inside the variant column ``value``, at any depth: the other
    columns with its ``path`` and ``type``.

    A member's path is its parent's path, a dot and its key, an array element's is
    the array's path and ``[]``; the outermost value is not listed.  ``type`` is
    object, array, string, number, boolean or null.  Values are unfolded one level
    at a time until none is nested, each level from the saved one above it, so a
    deeply nested row costs its own depth and no schema has to be known.
    """
    spark = parsed.sparkSession
    keys = [c for c in parsed.columns if c != value]
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    kind = (F.when(kind.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(kind)).when(kind == "VOID", "null").otherwise("number"))
    path = F.when(F.col("key").isNull(), F.concat("above", F.lit("[]"))).otherwise(F.concat_ws(".", "above", "key"))
    level = parsed.select(*keys, F.lit(None).cast("string").alias("above"), F.col(value).alias("nested"))
    found = None
    while True:
        inside = level.lateralJoin(spark.tvf.variant_explode(F.col("nested").outer()))
        inside = inside.select(*keys, path.alias("path"), kind.alias("type"), "value")
        nests = F.col("type").isin("object", "array")
        inside = saved(inside.withColumn("value", F.when(nests, F.col("value"))), "nested_values")
        found = inside.drop("value") if found is None else found.union(inside.drop("value"))
        level = inside.where(nests).select(*keys, F.col("path").alias("above"), F.col("value").alias("nested"))
        if level.isEmpty():
            return found
