"""Ranking over a whole table and within groups.

``Window.orderBy`` with no partition sends every row to one task.  The
helpers here sort with a range-partitioned shuffle instead, number rows
inside each sorted partition, and add each partition's offset from a table
with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.session import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _sorted_positions(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows in total order, with ``_part`` (sorted partition) and ``_pos``
    (position inside it), saved to the checkpoint folder.

    Saving fixes the sampled range boundaries, so every later use sees the
    same partitions even if a task is retried on another executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    mid = F.monotonically_increasing_id()
    s = df.orderBy(*order).select(
        "*",
        F.shiftright(mid, _POS_BITS).alias("_part"),
        mid.bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("_pos"),
    )
    return s.checkpoint(eager=True)


def _partition_offsets(s: DataFrame) -> DataFrame:
    """One row per sorted partition: rows before it (``_offset``)."""
    sizes = s.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_part", "_size", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", dtype: str = "int") -> DataFrame:
    """Adds ``name`` = 1.. in the total order ``order`` (a sort with no
    single-task step).  Ties take the order the sort gives them."""
    s = _sorted_positions(df, order)
    offsets = F.broadcast(_partition_offsets(s))  # one row per partition
    out = s.join(offsets, "_part").withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast(dtype))
    return out.drop("_part", "_pos", "_size", "_offset")


def global_lead(df: DataFrame, order: list[Column], value: str, name: str = "lead",
                default=0) -> DataFrame:
    """Adds the next row's ``value`` in the total order ``order``; the last
    row gets ``default``.  A null next value stays null (it is carried in a
    struct so it is not taken for the end of a partition)."""
    s = _sorted_positions(df, order)
    w = Window.partitionBy("_part").orderBy("_pos")
    local = s.withColumn("_next", F.lead(F.struct(F.col(value).alias("v"))).over(w))
    firsts = (s.groupBy("_part").agg(F.min_by(F.struct(F.col(value).alias("v")), F.col("_pos")).alias("_first")))
    # For each partition, the first row of the next partition that has rows.
    wf = Window.orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    follow = firsts.select("_part", F.first("_first", ignorenulls=True).over(wf).alias("_follow"))
    out = local.join(F.broadcast(follow), "_part", "left")  # one row per partition
    nxt = F.coalesce(F.col("_next"), F.col("_follow"))
    out = out.withColumn(name, F.when(nxt.isNull(), F.lit(default)).otherwise(nxt["v"]))
    return out.drop("_part", "_pos", "_next", "_follow")


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Adds ``name`` = 1.. inside each group in the given order."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))


def rank_within_large(df: DataFrame, group: list[str], order: list[Column],
                      name: str = "rank") -> DataFrame:
    """``rank_within`` for groups that may be too large for one task: rank
    in one distributed total order by ``group`` then ``order``, and subtract
    each group's first position (one row per group)."""
    ranked = global_row_number(df, [F.col(g).asc_nulls_first() for g in group] + order, "_g", "bigint")
    firsts = ranked.groupBy(*group).agg(F.min("_g").alias("_first")) \
        .withColumnsRenamed({g: f"_f_{g}" for g in group})
    cond = None
    for g in group:
        c = ranked[g].eqNullSafe(firsts[f"_f_{g}"])
        cond = c if cond is None else cond & c
    out = ranked.join(firsts, cond)
    out = out.withColumn(name, (F.col("_g") - F.col("_first") + 1).cast("int"))
    return out.drop("_g", "_first", *[f"_f_{g}" for g in group])


def prefix_max_before(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Adds ``name``: the largest ``value`` over all rows strictly before each
    row in the total order ``order`` (null for the first rows), computed per
    sorted partition plus a carry from the partitions before it."""
    s = _sorted_positions(df, order)
    w = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = s.withColumn("_local", F.max(value).over(w))
    part_max = s.groupBy("_part").agg(F.max(value).alias("_pmax"))
    wp = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.select("_part", F.max("_pmax").over(wp).alias("_carry"))  # one row per partition
    out = local.join(F.broadcast(carry), "_part", "left")
    return out.withColumn(name, F.greatest("_local", "_carry")).drop("_part", "_pos", "_local", "_carry")
