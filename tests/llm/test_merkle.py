"""The dataset manifest against a plain recursive hash tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lakeline.llm import merkle


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root, and for each node its siblings level by level, each with its own place."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
        for k, path in enumerate(paths):
            run, own = runs[at[k] // 3], at[k] % 3
            path.append((run[:own], run[own + 1:]))
            at[k] //= 3
        nodes = [H(*run) for run in runs]
    return nodes[0], paths


def plain_leaf(*values):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_manifest(rows):
    """(doc_id, leaf, subroot, root, siblings) of rows (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], plain_leaf(*row)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        groups[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[source] = plain_tree([digest for _, digest in groups[source]])
    root, above = plain_tree([trees[s][0] for s in order])
    return sorted(((doc_id, digest, trees[s][0], root, "".join("".join(a + b) for a, b in path + above[k]))
                   for k, s in enumerate(order) for (doc_id, digest), path in zip(groups[s], trees[s][1])), key=str)


ODD = [(None, None, None, None, None), (7, "b", None, 3, "é\n"), (7, "b", None, 3, "é\n"), (7, "b", "en", 3, ""), (8, "", "en", None, "x" * 90_000)]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, levels):
    rows = [(k * 5 % 97, "hot" if k % 3 else f"s{k % 11}", "en", 9, f"text {k}\n") for k in range(90)] + ODD
    leaves = spark.createDataFrame(rows, SCHEMA).select(
        "doc_id", "source", merkle.leaf(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text"))).alias("leaf"), F.lit(1).alias("carried"))
    found = merkle.manifest(leaves, levels).withColumns({"siblings": merkle.siblings("witness"), "folded": merkle.folded(F.col("leaf"), "witness")})
    got = found.collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in got), key=str) == plain_manifest(rows)
    assert all(r.folded == r.root and r.carried == 1 for r in got)


def test_one_row_and_no_row(spark):
    one = spark.createDataFrame([(1, "a", "0" * 64)], "doc_id long, source string, leaf string")
    row = merkle.manifest(one).first()
    assert row.root == row.subroot == row.leaf and row.witness == ""
    assert merkle.manifest(one.limit(0)).count() == 0


def test_document_manifest_notices_lost_line_breaks(spark, tmp_dir):
    rows = [(k, f"s{k % 4}", None, k, f"line\n{k}" if k % 5 else f"flat {k}") for k in range(60)] + [(99, None, "en", None, None)]
    spark.createDataFrame(rows, SCHEMA).withColumn("leaf", F.lit("clashing name")).write.parquet(f"{tmp_dir}/documents.parquet")
    from zlib import crc32
    expected = {doc_id: (digest, subroot, root, H(proof)) for doc_id, digest, subroot, root, proof in plain_manifest(rows)}
    for r in merkle.document_manifest(spark, tmp_dir).collect():
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == expected[r.doc_id]
        text = next(t for k, *_, t in rows if k == r.doc_id)
        damaged = crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (text or "")
        assert r.verified == (not damaged) == (r.folded_root == r.root)
