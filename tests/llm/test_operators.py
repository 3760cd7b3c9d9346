"""Corpus operators on small made-up texts, with odd rows, against plain code."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeline.llm import bloom_lm, near_dedup, packing, pii, pu_classifier, quality_rules, warc
from lakeline.llm.components import connected_components
from lakeline.llm.html_extraction import main_text, main_texts
from lakeline.llm.line_dedup import without_repeated_runs
from lakeline.llm.semantic_decontamination import benchmark_matches, common_subsequence

SCHEMA = "doc_id long, text string, n string"
VOCABULARY = [a + b + c for a in "bcdfg" for b in "aeiou" for c in "lmnrst"]


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


ODD = [(1000, None, "x"), (1001, "", "x"), (1002, " \n\t ", None), (1003, "one", "x"), (1003, "one", "x"), (None, "lost one", "x"),
       (1004, prose(9, 30_000), "x")]


@pytest.fixture(scope="module")
def docs(spark):
    base = [prose(k, 120) for k in range(12)]
    near = base[0].split()
    near[5] = "changed"
    rows = [(k, t, "n") for k, t in enumerate(base)] + [(20, base[0], "n"), (21, " ".join(near), "n"), (22, base[3].upper(), "n")]
    return spark.createDataFrame(rows + ODD, SCHEMA)


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_near_duplicates_match_brute_force(docs):
    rows = near_dedup.near_duplicates(docs, shingle_words=4).collect()
    assert len(rows) == docs.count()
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        size = min(4, len(words))
        sets[r.doc_id] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()
    for r in rows:
        own = sets[r.id]
        assert r.n_shingles == len(own)
        same = [k for k, s in sets.items() if k is not None and s and 100 * len(own & s) >= 80 * len(own | s)]
        assert r.component_id == (None if r.id is None else min(same, default=r.id))
        assert r.kept == (r.component_id == r.id)


def test_pages_of_shared_blocks_are_linked_only_where_alike(spark, monkeypatch):
    rng, listed = random.Random(4), []
    blocks = [prose(1000 + k, 25) for k in range(40)]
    chosen = [sorted(rng.sample(range(40), 12)) for _ in range(600)]
    chosen += [own[:11] for own in chosen[:60]]
    ids = rng.sample(range(10_000), len(chosen))
    rest = near_dedup._rest
    monkeypatch.setattr(near_dedup, "_rest", lambda *args: listed.append(rest(*args)) or listed[0])
    pages = spark.createDataFrame([(n, " ".join(blocks[k] for k in own)) for n, own in zip(ids, chosen)], "doc_id long, text string")
    got = {r.id: r.component_id for r in near_dedup.near_duplicates(pages).collect()}

    sets = []
    for own in chosen:
        words = " ".join(blocks[k] for k in own).split()
        sets.append({tuple(words[k:k + 5]) for k in range(len(words) - 4)})
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = list(range(len(sets)))
    for a, b in links:
        group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(n for n, h in zip(ids, group) if h == g) for g in set(group)}
    assert len(links) >= 60 and got == {n: least[g] for n, g in zip(ids, group)}
    assert listed[0].count() < 10 * len(chosen)


def test_copies_with_own_edits_list_few_pairs(spark, monkeypatch):
    # Made-up words; copies have some of them replaced, half of them also one as other copies have it, or lack the end.
    rng, listed, original = random.Random(5), [], prose(2000, 150).split()
    texts = [original] + [original[:k] for k in range(60, 150, 4)]
    for k in range(600):
        copy = list(original)
        for place in rng.sample(range(150), 3):
            copy[place] = f"{rng.choice(VOCABULARY)}{rng.choice(VOCABULARY)}"
        if k % 2:
            copy[k % 25 * 6] = "replaced"
        texts.append(copy)
    ids = rng.sample(range(10_000), len(texts))
    rest = near_dedup._rest
    monkeypatch.setattr(near_dedup, "_rest", lambda *args: listed.append(rest(*args)) or listed[0])
    copies = spark.createDataFrame([(n, " ".join(words)) for n, words in zip(ids, texts)], "doc_id long, text string")
    got = {r.id: r.component_id for r in near_dedup.near_duplicates(copies).collect()}

    sets = [{tuple(words[k:k + 5]) for k in range(len(words) - 4)} for words in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(n for n, h in zip(ids, group) if h == g) for g in set(group)}
    assert got == {n: least[g] for n, g in zip(ids, group)} and len(least) > 100
    assert group[texts.index(original[:60])] == group[0]
    assert listed[0].count() < 20 * len(texts)


def test_later_line_runs_go_and_short_ones_stay(spark):
    a, b, c = prose(1, 60), prose(2, 30), prose(3, 30)
    rows = [(1, f"{a}\n{b}\n{c}\nend", "n"), (2, f"start\n{b}\n\n{c}\nmore", "n"), (3, f"{b}\nother", "n"), (4, a, "n"), *ODD]
    got = {r.doc_id: r.text for r in without_repeated_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] == rows[0][1] and got[2] == "start\n\nmore" and got[3] == rows[2][1] and got[4] == ""
    assert all(got[k] == t for k, t, _ in ODD)


def test_packing_places_every_token_once(docs):
    rows = packing.packed_documents(docs, os.environ["TOKENIZER_DIR"], with_ids=True).collect()
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id] and len(r.ids) == 4 * r.length
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= packing.CAPACITY
    assert len(filled) <= 1 + 1.05 * sum(filled.values()) / packing.CAPACITY
    whole = sorted((r for r in rows if r.doc_id == 1004), key=lambda r: r.piece)
    expected = np.append(packing.token_ids(ODD[-1][1], os.environ["TOKENIZER_DIR"]), 0)
    assert (np.concatenate([np.frombuffer(r.ids, "<u4") for r in whole]) == expected).all()
    assert {r.length for r in whole[1:]} == {packing.CAPACITY}


def test_archives_round_trip_and_revisits(spark, tmp_dir):
    rows = [(k, f"http://h.example/{k}", f"<p>{prose(k % 5, 40)}") for k in range(40)] + [(90, None, None), (91, "u\r\nX: y", ""), (92, "u", "é" * 50_000)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_dir}/a")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_dir}/a").collect()}
    payloads = {k: (html or "").encode() for k, _, html in rows}
    assert len(got) == len(rows)
    for k, payload in payloads.items():
        last = max(n for n, other in payloads.items() if other == payload)
        r = got[k]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if k == last else ("revisit", last))
        assert bytes(r.payload) == (payload if k == last else b"")


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = """<html><header><h1>Site</h1></header><div class="cookie-notice"><p>We, you, and cookies, again and again</p></div>
    <div><div id=sidebar><p>Links, more links, and even more of them here</p></div><div class="post"><h1>Title</h1><p>A <b>bo</b>ld
    start, with commas, and &amp; signs.<p>Short.</p><form>Name</form></div></div><div class="comments"><p>Nice, really, thanks, all</p></div>"""
    assert main_text(page) == "Title A bold start, with commas, and & signs. Short."
    got = main_texts(spark.createDataFrame([(1, None, None), (None, "u", "<p>x")], "page_id long, url string, html string")).collect()
    assert [(r.text, r.n_chars) for r in got] == [("", 0), ("x", 1)]


def test_quality_rules_and_a_condition_on_their_verdict(spark):
    words = prose(1, 300).split()
    words[::20], words[7::40], words[9::50] = ["the"] * 15, ["of"] * 8, ["and"] * 6
    good = " ".join(words) + "."
    rows = [(1, good, "en"), (2, "*** ".join(good.split()), "en"), (3, "word " * 100, "en"), *((k, t, None) for k, t, _ in ODD)]
    found = quality_rules.quality_measures(spark.createDataFrame(rows, "doc_id long, kept string, lang string").withColumnRenamed("kept", "text"))
    assert [r.doc_id for r in found.where("kept").where("doc_id < 1000").collect()] == [1]
    measures = {r.doc_id: r for r in found.collect()}
    assert measures[3].n_repeat_words == 100 and measures[3].base_failed and measures[1000].n_words == 0


def test_classifier_learns_from_positives_and_unlabelled(spark):
    rows = [(k, prose(k, 80) if k % 4 else "### ".join(prose(k, 80).split()), "n") for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 400)], "doc_id long, quality int")
    frame = spark.createDataFrame(rows + ODD, SCHEMA)
    got = pu_classifier.quality_scores(frame, labels, "id % 2 = 0").collect()
    assert len(got) == len(rows) + len(ODD)
    held = [r for r in got if r.id is not None and r.id < 400 and r.id % 4 in (1, 3)]
    assert all(r.predicted for r in held)
    assert np.mean([not r.predicted for r in got if r.id is not None and r.id < 400 and r.id % 4 == 0]) > 0.95


def test_language_model_counts_are_exact_and_text_beats_noise(spark):
    rows = [(k, prose(k % 40, 60), "n") for k in range(200)]
    frame = spark.createDataFrame(rows + ODD, SCHEMA)
    got = {r.id: r for r in bloom_lm.log_probabilities(frame, frame.doc_id < 150).collect()}
    counts = Counter(w for k, t, _ in rows if k < 150 for w in [*t.split(), 0])
    total = sum(counts.values())
    own = [*rows[180][1].split(), 0]
    assert got[180].n_tokens == 61 and got[180].n_known == 61 and got[180].train_tokens == total
    assert got[180].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    assert got[180].score > got[180].base_score and got[1000].n_tokens == 1


def test_personal_data_patterns_and_tagger(spark):
    text = "write to a.b@c.example or +1 (076) 555-8046, card 4111 1111 1111 1111 from 10.0.0.256 and 10.0.0.25"
    assert [(pii.KINDS[k], text[a:b]) for k, a, b in pii.pattern_spans(text)] == [
        ("email", "a.b@c.example"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (076) 555-8046")]
    tagger = pii.trained_tagger(VOCABULARY)
    x, y = pii.labelled_windows(VOCABULARY, 200, seed=5)
    assert (tagger.decode(x)[0] == y).mean() > 0.93
    got = {r.id: r for r in pii.personal_data(spark.createDataFrame([(1, text, "n"), *ODD], SCHEMA), tagger).collect()}
    assert len(got[1].base) == 4 and all(s in got[1].spans for s in got[1].base) and got[1004].spans == []


def test_benchmark_passages_are_found_and_others_left_alone(spark):
    def prose(seed, words):  # many different words, as in real text
        rng = random.Random(seed)
        return " ".join(rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(words))
    items = [prose(500 + k, 40) for k in range(20)]
    rows = [(k, f"{prose(k, 100)} {items[k] if k < 10 else ''} {prose(k + 70, 55)}", "n") for k in range(60)]
    changed = items[11].split()
    changed[3::9] = ["new"] * len(changed[3::9])
    rows.append((77, f"{prose(300, 30)} {' '.join(changed)}", "n"))
    noise = [(5000 + k, " ".join(f"w{k}x{n}" for n in range(60)), "n") for k in range(300)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    got = {(r.id, r.item_id) for r in benchmark_matches(spark.createDataFrame(rows + noise + ODD[:-1], SCHEMA), benchmark).collect()}
    assert got == {(k, str(k)) for k in range(10)} | {(77, "11")}
    assert common_subsequence([1, 2, 3, 4, 5], [9, 1, 3, 9, 5, 2]) == 3


def test_benchmark_item_in_most_documents_is_found_in_all(spark):
    item = " ".join(f"quiz{k}" for k in range(30))
    rows = [(k, f"{prose(k, 60)} {item if k % 4 else ''} {prose(k + 900, 200)}", "n") for k in range(400)]
    benchmark = spark.createDataFrame([(1, item), (2, prose(5000, 30))], "item_id long, text string")
    got = {(r.id, r.item_id) for r in benchmark_matches(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert got == {(k, "1") for k in range(400) if k % 4}


def test_copies_of_long_benchmark_items_are_found(spark):
    def text(name, words):
        return " ".join(f"{name}{k}" for k in range(words))
    items = [text(f"long{n}x", 600 + 300 * n) for n in range(4)]
    rows = [(k, f"{text(f'own{k}x', 50 + k)} {items[k] if k < 4 else ''} {prose(k, 80)}", "n") for k in range(40)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, text("vast", 16_000))], "item_id long, text string")
    rows.append((50, text("vast", 16_000), "n"))
    rows.append((51, " ".join(items[0].split()[:200]), "n"))
    got = {(r.id, r.item_id) for r in benchmark_matches(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert got == {(k, str(k)) for k in range(4)} | {(50, "9")}


def test_language_model_keeps_every_count_when_the_filter_needs_many_slices(spark, monkeypatch):
    rows = [(k, prose(k, 400) + "".join(f" w{k}x{n}" for n in range(900)), "n") for k in range(200)]
    frame = spark.createDataFrame(rows + ODD, SCHEMA)

    def scores():
        return sorted((r.id or -1, r.n_tokens, r.score) for r in bloom_lm.log_probabilities(frame, frame.doc_id < 150).collect())
    whole = scores()
    monkeypatch.setattr(bloom_lm, "SLICE_BLOCKS", 1)
    assert scores() == [(k, n, pytest.approx(score)) for k, n, score in whole]


def test_language_model_knows_word_pairs_seen_once(spark):
    words = [f"rare{k}" for k in range(50)]
    rows = [(1, " ".join(words), "n"), (2, " ".join(words), "n"), (3, " ".join(words[::-1]), "n")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: r.score for r in bloom_lm.log_probabilities(frame, frame.doc_id == 1).collect()}
    assert got[1] == got[2] > got[3] + 10


def test_repeated_word_pairs_are_looked_up_once():
    class Counting(bloom_lm.LogFrequencyFilter):
        asked = 0

        def found(self, keys):
            self.asked += len(keys)
            return super().found(keys)
    keys = np.arange(1, 1001, dtype=np.uint64) << np.uint64(32)
    levels = np.arange(1, 1001) // 3 % 4  # 0: not held
    held = Counting(3)
    bits = np.zeros((3, bloom_lm.BLOCK_BITS), bool)
    for level in (1, 2, 3):
        own = keys[levels >= level]
        for place in held.places(own, level):
            bits[held.block(own), place] = True
    held.bits = np.packbits(bits, bitorder="little")
    assert (held.found_once(np.tile(keys, 5)) == np.tile(levels, 5)).all()
    assert held.asked == len(keys)
