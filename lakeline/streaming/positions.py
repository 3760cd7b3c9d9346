"""Which positions of a log were seen, kept as ranges.

A log's records have consecutive positions, so what was seen is a few long ranges:
one per block of positions and one more per gap, however many records there were.
A range has a first and a last position, both included.  Blocks are worked on apart
from each other, so a log may be far longer than one task could hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 20_000


def _block(position: str) -> Column:
    return F.floor(F.col(position) / BLOCK)


def _cut(ranges: DataFrame, log: str) -> DataFrame:
    """The ranges cut at the edges of blocks, with their ``_block``."""
    blocks = F.explode(F.sequence(_block("first"), _block("last")))
    return (ranges.select(log, "first", "last", blocks.alias("_block"))
            .select(log, "_block", F.greatest("first", F.col("_block") * BLOCK).alias("first"),
                    F.least("last", (F.col("_block") + 1) * BLOCK - 1).alias("last")))


def unseen(records: DataFrame, ranges: DataFrame, log: str, position: str) -> DataFrame:
    """The records whose position is in none of the ``ranges`` (``log``, first,
    last) of their log; of records with equal positions one stays."""
    marks = _cut(ranges, log).select(log, "_block", F.col("first").alias(position), F.col("last").alias("_last"),
                                     F.lit(False).alias("_own"))
    own = records.withColumns({"_block": _block(position), "_last": F.col(position), "_own": F.lit(True)})
    # How far the ranges and records before this one reach.
    before = (Window.partitionBy(log, "_block").orderBy(position, "_own")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (own.unionByName(marks, allowMissingColumns=True).withColumn("_reach", F.max("_last").over(before))
            .where(F.col("_own") & (F.col("_reach").isNull() | (F.col("_reach") < F.col(position)))).select(*records.columns))


def joined_ranges(ranges: DataFrame, log: str) -> DataFrame:
    """The fewest ranges that hold the same positions, none across the edge of a block."""
    order = Window.partitionBy(log, "_block").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first") <= before + 1, 0).otherwise(1)
    return (_cut(ranges, log).withColumn("_apart", apart)
            .withColumn("_range", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(log, "_block", "_range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("_block", "_range"))
