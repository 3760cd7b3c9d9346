"""Projections, filters, grouped aggregates and per-group totals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_nested(df: DataFrame, *paths: str) -> DataFrame:
    """Select dotted paths such as ``address.city``; each output column takes
    the leaf name.  A missing parent gives nulls."""
    return df.select(*[F.col(p).alias(p.rsplit(".", 1)[-1]) for p in paths])


def filter_in(df: DataFrame, lists: Mapping[str, Iterable]) -> DataFrame:
    """AND of IN-lists bound as values; an empty list keeps no rows."""
    cond = F.lit(True)
    for c, values in lists.items():
        values = list(values)
        cond = cond & (F.col(c).isin(values) if values else F.lit(False))
    return df.where(cond)


def filtered_group_sum(df: DataFrame, keys: list[str], value: str,
                       filters: Mapping[str, Iterable], name: str = "sum") -> DataFrame:
    """IN-list filters, then the sum of ``value`` per key (partial sums are
    combined map-side before the shuffle)."""
    return filter_in(df, filters).groupBy(*keys).agg(F.sum(value).alias(name))


def group_mean_count(df: DataFrame, keys: list[str], value: str, counted: str,
                     mean_name: str = "mean", count_name: str = "cnt") -> DataFrame:
    """Mean of ``value`` and non-null count of ``counted`` per key."""
    return df.groupBy(*keys).agg(F.avg(value).alias(mean_name), F.count(counted).alias(count_name))


def partition_sum(df: DataFrame, col: str, keys: list[str], name: str = "sum") -> DataFrame:
    """Every row gets its group's total of ``col`` (nulls skipped, null if all
    are null); null keys form one group.

    The totals are computed with a grouped aggregate (partial sums before the
    shuffle, so a hot key costs one row per task) and joined back on the key
    with null-safe equality.  AQE broadcasts the totals when they are small
    and splits a skewed key's partition otherwise.
    """
    totals = df.groupBy(*keys).agg(F.sum(col).alias(name))
    t = totals.select(*[F.col(k).alias(f"_k_{k}") for k in keys], name)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(t[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(t, cond, "left").drop(*[f"_k_{k}" for k in keys])
