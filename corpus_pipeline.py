"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet, and the folder of
input tables.  All but the last return the columns of ``documents``.

Null texts are empty texts.  Rows are told apart by their place in the table, so rows
without an id and rows that share one are judged each by its own text; of repeated
rows one stays.  Other columns are kept as they are, whatever their names, and an
empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm.line_dedup import without_repeated_runs
from lakeline.llm.near_dedup import near_duplicates
from lakeline.llm.packing import packed_documents
from lakeline.llm.quality_rules import WORD_BREAK, quality_measures
from lakeline.llm.semantic_decontamination import benchmark_matches
from lakeline.llm.storage import stored
from lakeline.tables import table_path


def _numbered(docs: DataFrame) -> DataFrame:
    """The row as one struct, its text, and a number that is the same at each reading
    of a stored table: ``doc_id`` where one row alone has it, else one below zero
    from the row's place."""
    place = F.monotonically_increasing_id() - 2**62
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), place.alias("place"), "text")
    unclear = (docs.groupBy(F.col("doc_id").cast("long").alias("other")).count()
               .where("count > 1 or other is null or other < 0").select("other"))
    number = F.when(F.col("other").isNull() & F.col("id").isNotNull(), F.col("id")).otherwise(F.col("place"))
    return rows.join(unclear, F.col("id").eqNullSafe(F.col("other")), "left").select("row", number.alias("number"), "text")


def _without(docs: DataFrame, numbers: DataFrame) -> DataFrame:
    return _numbered(docs).join(numbers, "number", "left_anti").select("row.*")


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    whole = F.struct(*docs.columns).alias("row")
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")
    return quality_measures(docs.select(whole, "text", lang)).where("kept").select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut line runs that repeat an earlier one; a document of which nothing is
    left goes.  ``n_chars`` follows the text."""
    cut = without_repeated_runs(_numbered(docs), id_col="number")
    empty = F.regexp_replace("text", WORD_BREAK, "") == ""
    left = (cut.where(~F.coalesce((F.col("n_removed_lines") > 0) & empty, F.lit(False)))
            .select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)))
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = near_duplicates(_numbered(docs), id_col="number").where("not kept")
    return _without(docs, copies.select(F.col("id").alias("number")))


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    found = benchmark_matches(_numbered(docs), spark.read.parquet(table_path(tables_dir, "benchmark")), id_col="number")
    return _without(docs, found.select(F.col("id").alias("number")).distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document piece and its place in a training sequence."""
    return packed_documents(docs, os.environ["TOKENIZER_DIR"], with_ids=True)


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", leave_out_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
