"""How far the sources of a corpus differ in the words they use.

Every task counts the terms of its documents in memory.  When the counts fill their
share of memory they are put out as a run of sorted terms, cut into shards by a hash
of the term, and counting starts afresh.  Each shard then merges its runs with a heap
into corpus frequencies and drops rare terms there.

Most terms are missing in most sources.  So the divergence of two sources starts
from the value it has without any occurrence and is corrected for the terms that
one of them uses, and again for those that both use.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.tables import table_path

from .storage import stored

# Entries (term of a source) that a task holds before it puts out a run.
RUN_ENTRIES = 400_000
# Documents for each shard of terms.
SHARD_DOCUMENTS = 5_000
# A term counts in a language that has it in so many documents.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000

# Letters A-Z as a-z; all other ASCII characters end a term.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_SLICE = 1 << 20

# A run's terms in one language and shard.  Each term has as many entries as ``sizes``
# says: a place in ``sources``, with the documents and uses there.
RUN = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("terms", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())),
                 ("sources", pa.list_(pa.string())), ("source", pa.list_(pa.int64())), ("docs", pa.list_(pa.int64())),
                 ("uses", pa.list_(pa.int64()))])
RUN_COLUMNS = ("shard long, lang string, terms array<binary>, sizes array<long>, sources array<string>, source array<long>,"
               " docs array<long>, uses array<long>")


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in slices, so that a long text needs little memory."""
    text, at = text.translate(_TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + _SLICE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


class Postings:
    """Documents and uses of each term, by language and source."""

    def __init__(self):
        self.docs: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
        self.uses: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))

    def add(self, lang: str, source: str, text: bytes) -> int:
        """Count a text; how many entries it adds."""
        docs, uses = self.docs[lang][source], self.uses[lang][source]
        before, own = len(docs), {b""}  # the empty term stands for the source itself
        for part in terms(text):
            uses.update(part)
            own.update(part)
        docs.update(own)
        return len(docs) - before

    def run(self, shards: int) -> Iterator[pa.RecordBatch]:
        """All entries, a batch for each language and a row for each shard."""
        for lang, groups in self.docs.items():
            seed = crc32(lang.encode())
            ordered = sorted(set().union(*groups.values()))
            shard = np.fromiter((crc32(term, seed) % shards for term in ordered), np.int64, len(ordered))
            by_shard = np.argsort(shard, kind="stable")
            place = np.empty_like(by_shard)
            place[by_shard] = np.arange(len(ordered))
            number = dict(zip(ordered, place.tolist()))

            def column(values) -> np.ndarray:
                return np.concatenate([np.fromiter(values(source), np.int64, len(groups[source])) for source in groups])
            term = column(lambda source: map(number.__getitem__, groups[source]))
            by_term = np.argsort(term, kind="stable")
            source = np.repeat(np.arange(len(groups)), [len(docs) for docs in groups.values()])[by_term]
            docs = column(lambda source: groups[source].values())[by_term]
            uses = column(lambda source: map(self.uses[lang][source].__getitem__, groups[source]))[by_term]

            firsts = np.flatnonzero(np.diff(shard[by_shard], prepend=-1))
            entries = np.searchsorted(term[by_term], np.append(firsts, len(ordered)))
            edges, entries = pa.array(np.append(firsts, len(ordered)), pa.int32()), pa.array(entries, pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(values)) for at, values in (
                (edges, pa.array(ordered, pa.binary()).take(pa.array(by_shard))), (edges, np.bincount(term)))]
            lists.append(pa.array([list(groups)] * len(firsts), pa.list_(pa.string())))
            lists += [pa.ListArray.from_arrays(entries, pa.array(values)) for values in (source, docs, uses)]
            yield pa.RecordBatch.from_arrays([pa.array(shard[by_shard][firsts]), pa.array([lang] * len(firsts)), *lists], schema=RUN)


def _runs(shards: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings, held = Postings(), 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                held += postings.add(lang, source, text)
                if held >= most:
                    yield from postings.run(shards)
                    postings, held = Postings(), 0
        yield from postings.run(shards)
    return run


def _listed(run: int, terms: pa.Array) -> Iterator[tuple[bytes, int, int]]:
    for first in range(0, len(terms), 1000):
        yield from zip(terms.slice(first, 1000).to_pylist(), repeat(run), count(first))


def _merged(least: int):
    def merge(table: pa.Table) -> pa.Table:
        """Frequencies of one shard's terms in a language, from its sorted runs."""
        runs = [{name: table.column(name)[k].values for name in RUN.names[2:]} for k in range(len(table))]
        numbers = [np.empty(len(run["terms"]), np.int64) for run in runs]
        found: list[bytes] = []
        for term, run, at in heapq.merge(*(_listed(k, run["terms"]) for k, run in enumerate(runs))):
            if not found or found[-1] != term:
                found.append(term)
            numbers[run][at] = len(found) - 1

        names: dict[str, int] = {}
        own = [np.array([names.setdefault(name, len(names)) for name in run["sources"].to_pylist()]) for run in runs]
        term = np.concatenate([np.repeat(number, run["sizes"].to_numpy()) for number, run in zip(numbers, runs)])
        source = np.concatenate([places[run["source"].to_numpy()] for places, run in zip(own, runs)])
        docs, uses = (np.concatenate([run[name].to_numpy() for run in runs]) for name in ("docs", "uses"))

        in_docs = np.zeros(len(found), np.int64)
        np.add.at(in_docs, term, docs)
        kept = (in_docs >= least)[term] | (term == 0) & (found[0] == b"")
        entry, back = np.unique(term[kept] * len(names) + source[kept], return_inverse=True)
        total = np.zeros(len(entry), np.int64)
        np.add.at(total, back, uses[kept])
        return pa.Table.from_arrays(
            [pa.array([table.column("lang")[0].as_py()] * len(entry), pa.string()),
             pa.array(found, pa.binary()).take(pa.array(entry // len(names))),
             pa.array(list(names), pa.string()).take(pa.array(entry % len(names))), pa.array(total)], ["lang", "term", "source", "uses"])
    return merge


def term_frequencies(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, run_entries: int = RUN_ENTRIES) -> DataFrame:
    """Uses of each term by language and source: (lang, source, term, uses).

    Only terms in ``least_documents`` or more documents of their language are kept.
    Each language and source that occurs has one more row with an empty term.
    """
    own = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                      F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    shards = 1 + docs.count() // SHARD_DOCUMENTS
    runs = own.mapInArrow(_runs(shards, run_entries), RUN_COLUMNS)
    found = runs.groupBy("shard", "lang").applyInArrow(_merged(least_documents), "lang string, term binary, source string, uses long")
    return found.select("lang", "source", F.col("term").cast("string").alias("term"), "uses")


def _share(uses: str, total: str, kept: str) -> str:
    """Smoothed share of a term in units of 1 / SCALE, in exact arithmetic."""
    return f"1 + cast({uses} + 2 as decimal(20, 0)) * {SCALE} div nullif({total} + 2 * {kept}, 0)"


def _gap(p: str, q: str) -> str:
    return f"({p} - {q}) * ({p} - {q}) div ({p} + {q})"


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                      run_entries: int = RUN_ENTRIES) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark a source.

    Returns (lang, source, part, item, value, rank).  Part ``pair`` lists every other
    source of the language by its divergence; part ``term`` the ``top_terms`` terms
    that stand out most against the whole language.  Null language, source and text
    count as empty.  A source without terms still has its pairs; repeated rows count
    each time.  Only these three columns are read.  An empty table gives no rows.
    """
    found = stored(term_frequencies(docs, least_documents, run_entries), "term_frequencies")
    used = found.where("term <> ''")
    whole = used.groupBy("lang", "term").agg(F.sum("uses").alias("uses"))
    langs = whole.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("uses").alias("total"))
    sizes = (found.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
             .join(langs.select("lang", "kept"), "lang", "left").fillna(0, ["kept"])
             .withColumn("none", F.expr(_share("0", "total", "kept"))))
    sizes = stored(sizes, "source_sizes")
    shares = stored(used.join(sizes, ["lang", "source"]).withColumn("p", F.expr(_share("uses", "total", "kept")))
                    .select("lang", "source", "term", "p", "none"), "term_shares")

    pair = "least(x.source, y.source) as a", "greatest(x.source, y.source) as b"
    start = (sizes.alias("x").join(sizes.alias("y"), F.expr("x.lang = y.lang and x.source < y.source"))
             .selectExpr("x.lang", *pair, f"coalesce(x.kept * ({_gap('x.none', 'y.none')}), 0) as value"))
    one = (shares.groupBy("lang", "source", "p", "none").agg(F.count("*").alias("n")).alias("x")
           .join(sizes.alias("y"), F.expr("x.lang = y.lang and x.source <> y.source"))
           .selectExpr("x.lang", *pair, f"n * ({_gap('x.p', 'y.none')} - {_gap('x.none', 'y.none')}) as value"))
    both = (shares.alias("x").join(shares.alias("y"), F.expr("x.lang = y.lang and x.term = y.term and x.source < y.source"))
            .selectExpr("x.lang", *pair, f"{_gap('x.p', 'y.p')} - {_gap('x.p', 'y.none')} - {_gap('x.none', 'y.p')}"
                                         f" + {_gap('x.none', 'y.none')} as value"))
    pairs = stored(start.union(one).union(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), "source_pairs")
    pairs = pairs.selectExpr("lang", "a as source", "b as item", "value").union(pairs.selectExpr("lang", "b", "a", "value"))

    overall = whole.join(langs, "lang").select("lang", "term", F.expr(_share("uses", "total", "kept")).alias("q"))
    marks = (shares.join(overall, ["lang", "term"]).where("p > q")
             .selectExpr("lang", "source", "term as item", f"{_gap('p', 'q')} as value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return (pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
            .unionByName(marks.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence between the sources of all documents."""
    return source_divergence(spark.read.parquet(table_path(tables_dir, "documents")))
