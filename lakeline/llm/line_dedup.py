"""Removing runs of lines that repeat an earlier run, by a suffix array over lines.

Every line with a word gets an id, so that a document is a sequence of ids.  The
suffixes (a line and all that follow it in the document) are sorted by prefix
doubling: their order by the first 2^k lines comes from pairs of ranks in the order
by the first 2^(k-1).  Suffixes that agree in their first m lines stand together, in
an interval of longest common prefix m; such an interval is a run of m lines that
occurs several times.  All its occurrences but the first go.

A run counts from ``min_words`` words on.  Each maximal repeated run is a union of
the shortest stretches of that many words that start or end inside it, so ranks are
needed for prefixes of no more than ``min_words`` lines, and two of them name each
stretch.  Lines that occur once can't be part of a repeated run and leave at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeline.tables import table_path

from .storage import stored
from .words import mix, slices, text_buffer, word_hashes

MIN_WORDS = 50

NEWLINE = 10


def _stretches(words: np.ndarray, least: int) -> np.ndarray:
    """Shortest stretches of ``least`` words: rows (first line, lines)."""
    total = np.concatenate([[0], np.cumsum(words)])
    if total[-1] < least:
        return np.zeros((0, 2), np.int64)
    n = len(words)
    first = np.arange(n)
    end = np.searchsorted(total, total[:-1] + least)
    ahead = np.stack([first, end - first], 1)[end <= n]
    begin = np.searchsorted(total, total[1:] - least, "right") - 1
    behind = np.stack([begin, first + 1 - begin], 1)[total[1:] >= least]
    return np.unique(np.concatenate([ahead, behind]), axis=0)


def _lines(least: int):
    """For each line with a word: its document, its number among those lines and
    among all, its id, and the lengths of the stretches that start there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            raw, bounds = text_buffer(batch.column(1))
            for first, last in slices(bounds):
                part = bounds[first:last + 1] - bounds[first]
                own = raw[bounds[first]:bounds[last]]
                yield from _lines_of(ids[first:last], own, part, least)
    return run


def _lines_of(ids, raw, bounds, least):
    # A line's start is a text's start or follows a newline.
    starts = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(raw == NEWLINE) + 1]))
    starts = starts[starts < len(raw)]
    if not len(starts):
        return
    words, before = word_hashes(raw, np.append(starts, len(raw)), lower=False)
    count = np.diff(before)
    place = np.arange(len(words)) - np.repeat(before[:-1], count)
    salted = np.concatenate([mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), [np.uint64(0)]])
    line_hash = mix(np.add.reduceat(salted, before[:-1]) + count.astype(np.uint64))
    doc = np.searchsorted(bounds, starts, "right") - 1
    first_line = np.searchsorted(starts, bounds[:-1])
    number = np.arange(len(starts)) - first_line[doc]
    full = count > 0
    doc, number, line_hash, count = doc[full], number[full], line_hash[full], count[full]
    edges = np.searchsorted(doc, np.arange(len(ids) + 1))
    seq = np.arange(len(doc)) - edges[doc]
    lengths = [[] for _ in range(len(doc))]
    for a, b in zip(edges, edges[1:]):
        for line, n in _stretches(count[a:b], least):
            lengths[a + line].append(int(n))
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[doc].astype(np.int64)), pa.array(seq.astype(np.int32)), pa.array(number.astype(np.int32)),
         pa.array(line_hash.view(np.int64)), pa.array(lengths, pa.list_(pa.int32()))],
        ["doc", "seq", "line", "rank", "lengths"])


def repeated_lines(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete from each document: (doc, lines), numbered from 0.

    ``texts`` has columns doc (long, unique) and text.
    """
    lines = stored(texts.select("doc", "text").mapInArrow(
        _lines(min_words), "doc long, seq int, line int, rank long, lengths array<int>"), "line_ids")
    common = lines.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    # The line ids are the ranks of the order by one line.
    suffixes = stored(lines.join(common, "rank", "left_semi").select("doc", "seq", "rank")
                      .dropDuplicates(["doc", "seq"]), "line_suffixes")
    wanted = stored(lines.where("size(lengths) > 0").select("doc", "seq", F.explode("lengths").alias("m"))
                    .join(suffixes.select("doc", "seq"), ["doc", "seq"], "left_semi").distinct(), "line_stretches")

    copies, size = None, 1
    longest = wanted.agg(F.max("m")).first()[0] or 0
    while size <= longest:
        runs = _later_copies(suffixes, wanted.where(f"m >= {size} and m < {2 * size}"), size)
        copies = runs if copies is None else copies.union(runs)
        size *= 2
        if size <= longest:
            suffixes = _doubled(suffixes, size // 2)
    if copies is None:
        return texts.sparkSession.createDataFrame([], "doc long, lines array<int>")
    gone = copies.select("doc", F.explode(F.sequence("start", "end")).alias("seq")).distinct()
    return gone.join(lines.select("doc", "seq", "line"), ["doc", "seq"]).groupBy("doc").agg(F.collect_set("line").alias("lines"))


def _doubled(suffixes: DataFrame, size: int) -> DataFrame:
    """Ranks in the order by the first ``2 * size`` lines, for those suffixes
    that share as many with another one."""
    ahead = suffixes.select("doc", (F.col("seq") - size).alias("seq"), F.col("rank").alias("then"))
    pairs = stored(suffixes.join(ahead, ["doc", "seq"]), "line_pairs")
    # Sorting by ranges and numbering the rows gives numbers in sorted order.
    order = stored(pairs.groupBy("rank", "then").agg(F.count("*").alias("n")).where("n > 1")
                   .select("rank", "then").orderBy("rank", "then")
                   .withColumn("place", F.monotonically_increasing_id()), "line_order")
    return stored(pairs.join(order, ["rank", "then"]).select("doc", "seq", F.col("place").alias("rank")), "line_suffixes")


def _later_copies(suffixes: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """All but the first occurrence of every run of m lines, size <= m < 2 * size,
    which two overlapping prefixes of ``size`` lines name."""
    last = suffixes.select("doc", F.col("seq").alias("tail"), F.col("rank").alias("then"))
    named = stored(wanted.join(suffixes, ["doc", "seq"]).withColumn("tail", F.col("seq") + F.col("m") - size)
                   .join(last, ["doc", "tail"]).select("doc", "seq", "m", "rank", "then"), "line_runs")
    first = (named.groupBy("m", "rank", "then").agg(F.min(F.struct("doc", "seq")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    # A copy that overlaps the first one in its own document loses what is new.
    start = F.when(F.col("doc") == F.col("first.doc"), F.greatest("seq", F.col("first.seq") + F.col("m"))).otherwise(F.col("seq"))
    return (named.join(first, ["m", "rank", "then"]).where(F.struct("doc", "seq") > F.col("first"))
            .select("doc", start.alias("start"), (F.col("seq") + F.col("m") - 1).alias("end")).where("start <= end"))


@F.pandas_udf(StringType())
def _without(text: pd.Series, lines: pd.Series) -> pd.Series:
    def cut(own, gone):
        if own is None or gone is None:
            return own
        gone = set(gone)
        return "\n".join(line for k, line in enumerate(own.split("\n")) if k not in gone)
    return pd.Series([cut(*row) for row in zip(text, lines)], dtype=object)


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the runs of lines that repeat an earlier run.

    A run has ``min_words`` words or more; its first occurrence, by id and line,
    stays.  Returns the columns of ``docs`` with the shortened text, and
    ``n_removed_lines``.  Lines are equal if their words are; white space does
    not count, and lines without a word neither repeat nor interrupt a run.  A
    column of the new one's name is replaced.  Null
    and empty texts stay as they are, as do rows without an id.  Rows that share
    an id count as one document and lose the same lines.  An empty table gives no rows.
    """
    docs = docs.drop("n_removed_lines")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    gone = repeated_lines(texts, min_words).toDF("__doc", "__lines")
    joined = docs.join(gone, docs[id_col].cast("long") == gone["__doc"], "left")
    columns = [_without(docs[c], gone["__lines"]).alias(c) if c == text_col else docs[c] for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size(gone["__lines"]), F.lit(0)).alias("n_removed_lines"))


def documents_without_repeated_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without line runs that repeat an earlier one."""
    return without_repeated_runs(spark.read.parquet(table_path(tables_dir, "documents")))
