"""A dataset manifest whose every row can be proved to belong to the dataset.

Each row is a leaf of a hash tree over its group, and the groups' roots are the
leaves of one more tree.  Runs of three nodes make a parent.  A row's witness holds
the digests beside its path to the root: whoever knows the root can check one row
without reading any other.

Nodes are appended from left to right.  A new node starts its witness with the
siblings already there; each sibling completed later extends it.  That runs in
aligned blocks of 3^7 leaves, one small group each, and the roots of the blocks
are then appended in the same way, tier after tier, until one root is left.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeline.operators.ranking import global_row_number
from lakeline.tables import table_path

from .storage import stored

RUN = 3
BLOCK_LEVELS = 7


class WitnessTree:
    """Witnesses of nodes that are appended one by one.

    ``paths`` has for each node, level by level, its siblings' digests from left to
    right, with ``*`` where the digest of its own side belongs.
    """

    def __init__(self):
        self.open: list[list[tuple[str, int, int]]] = [[]]
        self.paths: list[list[str]] = []

    def append(self, digest: str) -> None:
        self.paths.append([])
        self._place(0, digest, len(self.paths) - 1, len(self.paths))

    def _place(self, level: int, digest: str, first: int, end: int) -> None:
        """Put the root of the subtree over nodes ``first`` to ``end`` on a level."""
        if level == len(self.open):
            self.open.append([])
        run = self.open[level]
        for _, a, b in run:
            for path in self.paths[a:b]:
                path[-1] += digest
        start = "".join(d for d, _, _ in run) + "*"
        for path in self.paths[first:end]:
            path.append(start)
        run.append((digest, first, end))
        if len(run) == RUN:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        self._place(level + 1, sha256("".join(d for d, _, _ in run).encode()).hexdigest(), run[0][1], run[-1][2])

    def finish(self, levels: int) -> str:
        """Close runs that stayed short; the digest that is left on ``levels``."""
        for level in range(levels):
            if self.open[level]:
                self._close(level)
        for path in self.paths:
            del path[levels:]
        return self.open[levels][0][0]


def _levels(size: int) -> int:
    levels = 0
    while RUN ** levels < size:
        levels += 1
    return levels


def _blocks(block_levels: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree = WitnessTree()
        for digest in table.column("digest").to_pylist():
            tree.append(digest)
        root = tree.finish(min(block_levels, _levels(table.column("size")[0].as_py())))
        return (table.append_column("witness", pa.array(["/".join(path) for path in tree.paths], pa.string()))
                .append_column("root", pa.array([root] * len(table), pa.string())))
    return run


def witnessed(nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add each node's ``witness`` up to the ``root`` of its tree.

    ``nodes`` has columns tree (may be null), place (0, 1, ... in the tree), size
    (nodes of the tree) and digest; others are carried along.
    """
    length = RUN ** block_levels
    nodes = nodes.withColumn("block", F.expr(f"place div {length}"))
    schema = StructType([*nodes.schema, StructField("witness", StringType()), StructField("root", StringType())])
    own = stored(nodes.groupBy("tree", "block").applyInArrow(_blocks(block_levels), schema), "witnesses")
    if own.where(f"size > {length}").isEmpty():
        return own.drop("block")
    roots = own.where(f"place = block * {length}").selectExpr(
        "tree", "block as place", f"(size + {length - 1}) div {length} as size", "root as digest")
    above = witnessed(roots, block_levels).selectExpr("tree as tree_above", "place as block_above", "witness as more", "root as top")
    return (own.join(above, F.col("tree").eqNullSafe(F.col("tree_above")) & (F.col("block") == F.col("block_above")))
            .withColumns({"witness": _joined("witness", "more"), "root": F.col("top")})
            .drop("block", "tree_above", "block_above", "more", "top"))


def _joined(lower: str, upper: str) -> Column:
    return F.concat_ws("/", F.expr(f"nullif({lower}, '')"), F.expr(f"nullif({upper}, '')"))


def leaf(*values: Column) -> Column:
    """Digest of a row: ``-`` for each null, else its length in UTF-8 and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def folded(digest: Column, witness: str) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    levels = F.filter(F.split(witness, "/"), lambda level: level != "")
    return F.aggregate(levels, digest, lambda below, level: F.sha2(F.replace(level, F.lit("*"), below).cast("binary"), 256))


def siblings(witness: str) -> Column:
    """The digests of a witness without its structure."""
    return F.translate(witness, "*/", "")


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Witness and roots of every leaf.

    ``leaves`` has columns doc_id, source and leaf; others are carried along.
    Leaves of a source follow doc_id (null first), then their digest, so repeated
    rows and ids give one tree in any order of arrival.  Sources come in the order
    of their bytes, null first.  Adds ``witness``, ``subroot`` (the source's root)
    and ``root``.  An empty table gives no rows.
    """
    leaves = stored(leaves, "leaves")
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "leaf")]
    placed = global_row_number(leaves, order, "number", "bigint")
    first = placed.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    first = first.withColumnRenamed("source", "tree")
    nodes = (placed.join(first, F.col("source").eqNullSafe(F.col("tree"))).withColumn("place", F.col("number") - F.col("first"))
             .withColumnRenamed("leaf", "digest").drop("number", "first", "source"))
    inner = witnessed(nodes, block_levels).withColumnsRenamed({"root": "subroot", "tree": "source", "digest": "leaf"})

    subroots = stored(inner.where("place = 0").select("source", "subroot"), "subroots")
    ranked = global_row_number(subroots, [F.col("source").asc_nulls_first()], "number", "bigint")
    outer = witnessed(ranked.select(F.lit(0).alias("tree"), (F.col("number") - 1).alias("place"),
                                    F.lit(subroots.count()).cast("long").alias("size"), F.col("subroot").alias("digest"), "source"), block_levels)
    outer = outer.selectExpr("source as source_above", "witness as more", "root")
    return (inner.join(outer, F.col("source").eqNullSafe(F.col("source_above")))
            .withColumn("witness", _joined("witness", "more")).drop("place", "size", "source_above", "more"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents, and whether it notices lost line breaks in half of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    doc_id, source, lang, n_chars, text = (F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text"))
    damaged = (F.crc32(doc_id.cast("string").cast("binary")) % 2 == 0) & text.contains("\n")
    whole = leaf(doc_id, source, lang, n_chars, text)
    leaves = docs.select(doc_id, source, whole.alias("leaf"),
                         F.when(damaged, leaf(doc_id, source, lang, n_chars, F.translate(text, "\n", ""))).alias("damaged"))
    found = manifest(leaves).withColumn("folded_root", folded(F.coalesce("damaged", "leaf"), "witness"))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings("witness").cast("binary"), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
