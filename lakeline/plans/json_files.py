"""Landed JSON Lines files: players, residents and products.

A line counts only when, apart from surrounding white space, it is exactly
one well-formed JSON object; anything else is quarantined (blank lines are
skipped).  Keys are case-sensitive and unnamed keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.jsonl import is_json_object, strip_json_ws
from lakeline.functions.text import is_blank
from lakeline.operators.nested import flatten, nested_values
from lakeline.operators.relational import project_nested
from lakeline.session import configure, run_folder
from lakeline.sinks.files import write_json, write_parquet
from lakeline.tables import read_table, saved

PLAYER_SCHEMA = "id bigint, name string, team string, IsCaptain boolean"
RESIDENT_SCHEMA = "name string, address struct<city: string, state: string>"
PRODUCT_SCHEMA = ("id bigint, name string, price double, "
                  "details struct<otherdetails: string, tags: array<string>, hash: array<string>>")

JSON_SOURCES = {"players": "player_lines", "residents": "resident_lines", "products": "product_lines"}


def objects(lines: DataFrame, schema: str) -> DataFrame:
    """The fields of every line that is one JSON object (keys of the wrong
    type give null for that field only)."""
    return lines.where(is_json_object("line")).select(F.from_json("line", schema).alias("o")).select("o.*")


def players_not_captain(lines: DataFrame) -> DataFrame:
    """Players whose IsCaptain is the JSON boolean false."""
    return objects(lines, PLAYER_SCHEMA).where(F.col("IsCaptain") == F.lit(False))


def resident_places(lines: DataFrame) -> DataFrame:
    return project_nested(objects(lines, RESIDENT_SCHEMA), "name", "address.city", "address.state")


def product_rows(lines: DataFrame) -> DataFrame:
    """One row per tag and hash pair of each product (tags x max(1, hashes))."""
    return flatten(objects(lines, PRODUCT_SCHEMA), ["id", "name", "price", "details.otherdetails"],
                   ("details.tags", "tag_list"), ("details.hash", "hash_list"))


def malformed_json_lines(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Non-blank lines that are not one JSON object, labelled by source."""
    parts = [df.where(~is_blank("line") & ~is_json_object("line"))
             .select(F.lit(src).alias("source"), "file_name", "line_no", "line")
             for src, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def field_profile(lines: DataFrame) -> DataFrame:
    """What the JSON objects in ``line`` hold, by ``source``: for each path and
    value type how many values there are (``cnt``) and in how many lines."""
    configure(lines.sparkSession)
    parsed = saved(lines.where(is_json_object("line")).select(
        "source", F.monotonically_increasing_id().alias("number"), F.try_parse_json(strip_json_ws(F.col("line"))).alias("object")), "json_objects")
    by_line = nested_values(parsed, "object").groupBy("source", "path", "type", "number").agg(F.count("*").alias("n"))
    return by_line.groupBy("source", "path", "type").agg(F.sum("n").alias("cnt"), F.count("*").alias("lines"))


# -- runs over the input tables --------------------------------------------------
def players_not_captain_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "players_not_captain_export")
    write_json(players_not_captain(read_table(spark, tables_dir, "player_lines")), f"{run}/players")
    return spark.read.schema(PLAYER_SCHEMA).json(f"{run}/players")


def resident_city_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resident_places(read_table(spark, tables_dir, "resident_lines"))


def product_tag_hash_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_rows(read_table(spark, tables_dir, "product_lines"))


def json_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "json_lines_quarantine")
    tables = {src: read_table(spark, tables_dir, t) for src, t in JSON_SOURCES.items()}
    write_parquet(malformed_json_lines(spark, tables), f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def json_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field paths and value types of all landed JSON, to catch schema drift."""
    parts = [read_table(spark, tables_dir, t).select(F.lit(src).alias("source"), "line") for src, t in JSON_SOURCES.items()]
    return field_profile(parts[0].union(parts[1]).union(parts[2]))
