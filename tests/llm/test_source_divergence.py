"""Source divergence against a plain count of every term."""

import random
import re
from collections import Counter, defaultdict

from lakeline.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def plain_divergence(rows, least, top):
    docs, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        docs[lang].update(set(words))
        uses[lang, source].update(words)
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}
        own = {s: shares(uses[lang, s]) for s in names}
        overall = shares(sum((uses[lang, s] for s in names), Counter()))

        def gap(p, q):
            return (p - q) ** 2 // (p + q)
        for s in names:
            pairs = [(sum(gap(own[s][t], own[o][t]) for t in kept), o) for o in names if o != s]
            marks = [(gap(own[s][t], overall[t]), t) for t in kept if uses[lang, s][t] and own[s][t] > overall[t]]
            for part, found, most in (("pair", pairs, None), ("term", marks, top)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:most]
                out |= {(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)}
    return out


def test_equals_plain_counts_whatever_the_run_length(spark):
    rng = random.Random(3)
    words = [a + b for a in "bcdfgé" for b in ("a", "E", "io", "ü", "ß", "K")]
    rows = [(k, " ".join(rng.choices(words, range(1, 37), k=40)) + ", X1y?", rng.choice(["en", "de", None]), f"s{min(k % 9, 5)}", "t") for k in range(300)]
    rows += [(None, None, None, None, None), (5, "", "en", "empty", None), (5, "", "en", "empty", None), (6, "alone", "xx", "s1", None),
             (6, "never twice", "xx", "s2", None), (7, "ba long " * 200_000, "en", "s1", None), (8, "12 34 !", "en", "sé", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = plain_divergence(rows, 10, 10)
    assert {("xx", "s1", "pair", "s2", 0, 1), ("xx", "s2", "pair", "s1", 0, 1)} < expected
    for run_entries in (400_000, 50):
        got = [tuple(r) for r in source_divergence(docs, run_entries=run_entries).collect()]
        assert len(got) == len(set(got)) and set(got) == expected


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
