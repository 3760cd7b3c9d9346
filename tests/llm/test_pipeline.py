"""Each stage of the corpus pipeline on rows without ids, repeated ids and clashing names."""

import os
import random

import pytest

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, number long, row string, __lines string, _text string"
STAGE = dict(STAGES)
WORDS = [a + b + c for a in ("ba", "co", "di", "fu") for b in ("la", "me", "ni", "ro", "su") for c in ("n", "r", "st", "ck", "ld")]


def prose(seed, words):
    """Made-up words with enough common English ones among them to pass as a text."""
    rng = random.Random(seed)
    out = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(words)]
    for word, step in (("the", 20), ("of", 38), ("and", 47), ("to", 66), ("a", 76), ("in", 90)):
        out[step // 2::step] = [word] * len(out[step // 2::step])
    return " ".join(out) + "."


ITEM = "which broken lantern guides seven northern otters"
ROWS = [(1, prose(1, 200)), (1, prose(2, 200)), (None, prose(3, 200)), (None, prose(3, 200)), (2, prose(4, 200)), (3, prose(4, 200)), (3, prose(4, 200)),
        (None, f"{prose(5, 150)} {ITEM} amber {prose(6, 80)}"), (4, f"{prose(7, 150)} {ITEM} copper {prose(8, 80)}"), (5, None), (5, ""), (6, prose(9, 20_000))]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """The rows as a stored table, as each stage gets them."""
    folder = str(tmp_path_factory.mktemp("docs"))
    rows = [(k, t, "en", "s", len(t or ""), 7, "r", "l", "t") for k, t in ROWS]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM, "amber"), (2, prose(70, 30), None), (3, None, None), (4, "the", None)],
                          "item_id long, text string, answer string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def stage(spark, folder, name, rows=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = STAGE[name](spark, docs.limit(0) if rows == 0 else docs, folder)
    if name != "packing":
        assert out.columns == docs.columns
        assert all(r.number == 7 and r.row == "r" and r["__lines"] == "l" for r in out.collect())
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str) if name != "packing" else out.collect()


def test_quality_rules_judge_each_row(spark, docs):
    assert stage(spark, docs, "quality rules") == sorted((r for r in ROWS if r[1]), key=str)


@pytest.mark.parametrize("name", ["line dedup", "near-duplicates"])
def test_one_of_repeated_texts_stays(spark, docs, name):
    kept = stage(spark, docs, name)
    assert set(kept) <= set(ROWS) and {(5, None), (5, "")} < set(kept)
    assert sorted(t for _, t in kept if t) == sorted({t for _, t in ROWS if t})


def test_short_item_with_its_answer_goes_also_without_an_id(spark, docs):
    assert stage(spark, docs, "benchmark decontamination") == sorted((r for r in ROWS if "amber" not in (r[1] or "")), key=str)


def test_packing_has_every_row(spark, docs):
    assert sum(r.piece == 0 for r in stage(spark, docs, "packing")) == len(ROWS)


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_empty_table(spark, docs, name):
    assert stage(spark, docs, name, 0) == []


def test_whole_pipeline(spark, docs):
    assert os.environ["TOKENIZER_DIR"]
    kept = [r.doc_id for r in run(spark, docs).where("piece = 0").collect()]
    # Two texts under id 1, one without an id, one under 2 or 3, and the item without its answer.
    assert sorted(str(k).replace("3", "2") for k in kept) == ["1", "1", "2", "4", "6", "None"]
