"""Near-duplicate documents: MinHash bands, exact checks, connected components.

A document is the set of its distinct word shingles.  Two documents are linked
when their sets' Jaccard similarity reaches the threshold; a group is whatever
links connect.

* Every set gets many universal hash minima.  Bands of five minima each are
  shuffled as keys; with 40 bands a pair of similarity 0.8 meets in at least one
  of them in all but about one of ten million cases.
* Documents with equal sets are first folded into one representative.
* Within a band key, documents are compared with one pivot only: the one that meets
  most others over all its keys, so that copies of one original nearly always have
  the same pivot.  Documents that this leaves outside the pivot's component are then
  compared with members of other components, unless the counts of their rare and
  common shingles already exclude a link.  For this step they get finer bands of ten
  minima each, in which pages that merely share some blocks seldom meet.  Where many
  still meet, they are copies of one original, and are told apart by the shingles in
  which they differ from it.  So a key shared by a third of all documents costs one
  comparison a document, and no link is lost but those that all bands miss.
* A comparison first looks at the two signatures, then at the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.tables import table_path

from .components import connected_components
from .storage import stored
from .words import hashed_texts, mix, shingles

BANDS = 40
ROWS_PER_BAND = 5

# Finer bands: a pair of similarity 0.8 misses all of them about four times in 10^8,
# one of 0.3 meets about once in 1,100 cases.
FINE_BANDS = 150
ROWS_PER_FINE_BAND = 10


def _hash_factors(number: int, seed: int) -> np.ndarray:
    factors = np.random.default_rng(seed).integers(0, 2**32, (2, number, 1), dtype=np.uint32)
    factors[0] |= 1
    return factors


_FACTORS = _hash_factors(BANDS * ROWS_PER_BAND, 11)
_FINE_FACTORS = _hash_factors(FINE_BANDS * ROWS_PER_FINE_BAND, 12)

# Signatures are compared on eight bits a minimum.  A pair at the threshold
# agrees on fewer than this share below it with a chance under one in 10^9.
SIGNATURE_MARGIN = 0.2

# Documents that have a shingle, or a finer band key, which still counts as rare.
RARE = 10


def minima(shingle_set: np.ndarray, factors: np.ndarray = _FACTORS) -> np.ndarray:
    """Smallest value of each universal hash over a non-empty set."""
    folded = (shingle_set >> np.uint64(32)).astype(np.uint32)
    least = np.full(factors.shape[1], 2**32 - 1, np.uint32)
    step = 2**18 // len(least)
    for first in range(0, len(folded), step):
        block = folded[first:first + step]
        np.minimum(least, (factors[0] * block + factors[1]).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of minima."""
    rows = least.reshape(bands, -1).astype(np.uint64)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows.shape[1]):
        key = mix(key ^ rows[:, k])
    return key.view(np.int64)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for first, words, bounds in hashed_texts(batch.column(1)):
        for k in range(len(bounds) - 1):
            yield first + k, shingles(words[bounds[k]:bounds[k + 1]], size)


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, digest, signature, bands = [], [], [], []
            for _, own in _sets(batch, size):
                count.append(len(own))
                if len(own):
                    least = minima(own)
                    digest.append(np.array([own.sum(), mix(own ^ np.uint64(len(own))).sum()]).tobytes())
                    signature.append(least.astype(np.uint8).tobytes())
                    bands.append(band_keys(least))
                else:
                    digest.append(None)
                    signature.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), pa.array(digest, pa.binary()),
                 pa.array(signature, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "signature", "bands"])
    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([own.tobytes() for _, own in _sets(part, size)], pa.binary())],
                    ["id", "shingles"])
    return run


def _fine_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 1024):
            part = batch.slice(first, 1024)
            keys = [band_keys(minima(np.frombuffer(own.as_buffer(), np.uint64), _FINE_FACTORS), FINE_BANDS)
                    for own in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(keys, pa.list_(pa.int64()))], ["id", "keys"])


def _alike(threshold: float):
    """Keep pairs whose signatures leave a similarity of the threshold possible."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(len(batch), -1)
                    for k in (2, 3)) if len(batch) else (np.zeros((0, 1)),) * 2
            keep = (a == b).mean(axis=1) >= threshold - SIGNATURE_MARGIN if len(batch) else []
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Intersection and union size of the two sets of each pair."""
    for batch in batches:
        both, either = [], []
        for a, b in zip(batch.column(2), batch.column(3)):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            both.append(shared)
            either.append(len(a) + len(b) - shared)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(both, pa.int64()), pa.array(either, pa.int64())],
            ["a", "b", "both", "either"])


def _compared(pairs: DataFrame, single: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have the wanted similarity."""
    side = single.select("id", "signature")
    near = (pairs.join(side.toDF("a", "sa"), "a").join(side.toDF("b", "sb"), "b").select("a", "b", "sa", "sb")
            .mapInArrow(_alike(percent / 100), "a long, b long"))
    return (near.join(sets.toDF("a", "xa"), "a").join(sets.toDF("b", "xb"), "b").select("a", "b", "xa", "xb")
            .mapInArrow(_similarity, "a long, b long, both long, either long")
            .where(f"100 * both >= {percent} * either").select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of every document under links of ``percent`` similarity or more.

    Returns (id, n_shingles, component_id, kept), a row for each input row;
    ``kept`` marks the smallest id of each component.  Only the id and text
    columns are read, so other columns cannot clash.  Null, empty and wordless
    texts have no shingles and stand alone; a text with fewer words than a
    shingle is one shingle.  Rows without an id stand alone with a null
    component and are kept.  Rows that share an id count as one document.  An
    empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    profiles = stored(texts.mapInArrow(
        _profiles(shingle_words), "id long, n_shingles long, digest binary, signature binary, bands array<long>"),
        "near_profiles")

    full = profiles.where("id is not null and digest is not null")
    classes = full.groupBy("digest").agg(F.min("id").alias("first"))
    copies = full.join(classes, "digest").where("id <> first").select(F.col("id").alias("src"), F.col("first").alias("dst"))
    single = stored(full.join(classes.select(F.col("first").alias("id"), "digest"), ["id", "digest"], "left_semi")
                    .dropDuplicates(["id"]), "near_single")

    keys = single.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("having")).where("having > 1")
    met = stored(keys.join(shared, "key"), "near_met")
    meetings = met.groupBy("id").agg(F.sum("having").alias("meetings"))
    pivots = (met.join(meetings, "id").groupBy("key")
              .agg(F.max_by("id", F.struct("meetings", -F.col("id"))).alias("pivot"), F.max("meetings").alias("meetings")))
    members = stored(met.select("key", "id").join(pivots, "key"), "near_members")

    wanted = members.select("id").distinct()
    sets = stored(texts.join(wanted, "id", "left_semi").mapInArrow(_shingle_sets(shingle_words), "id long, shingles binary")
                  .dropDuplicates(["id"]), "near_sets")

    starred = members.where("id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    found = stored(connected_components(_compared(starred, single, sets, percent).toDF("src", "dst")), "near_found")
    more = _compared(_rest(members, found, sets, percent), single, sets, percent).toDF("src", "dst")

    known = found.where("node <> component").toDF("src", "dst")
    groups = connected_components(known.union(more).union(copies))
    return (profiles.join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept")))


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, own in zip(batch.column(0), batch.column(1)):
            own = np.frombuffer(own.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), key.as_py())), pa.array(own)], ["id", "shingle"])


def _rest(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs in different components so far that may still be linked, where at
    least one stands outside the component of a pivot it shares a band key with.

    Call a shingle rare if RARE documents here have it at most, and let a document
    have n shingles, c of them common.  Two documents share at most min(c1, c2)
    common ones and the r rare ones that they are found to share, so that m of
    these together allow a similarity of m / (n1 + n2 - m) at most.  Pairs whose
    common shingles could suffice alone are listed by the finer band keys, all
    others by the rare shingles that they share.  A finer key of more than RARE
    documents lists none itself: ``_unlike_centre`` does.
    """
    component = found.toDF("id", "component")
    placed = (members.join(component, "id", "left")
              .join(component.toDF("pivot", "centre"), "pivot", "left")
              .select("key", "id", F.coalesce("component", "id").alias("component"),
                      F.struct("meetings", "pivot", F.coalesce("centre", "pivot").alias("component")).alias("centre"))
              .withColumn("outside", F.expr("component <> centre.component")))
    open_keys = placed.where("outside").select("key").distinct()
    placed = stored(placed.join(open_keys, "key", "left_semi"), "near_open")
    docs = placed.groupBy("id").agg(F.first("component").alias("component"), F.max("outside").alias("outside"),
                                    F.max("centre").alias("centre"))

    shown = sets.join(docs, "id")
    own = stored(shown.select("id", "shingles").mapInArrow(_exploded, "id long, shingle long"), "near_shingles")
    rare = own.groupBy("shingle").agg(F.count("*").alias("having")).where(f"having <= {RARE}")
    rare = stored(own.join(rare, "shingle"), "near_rare")
    sizes = stored(shown.select("id", "component", "outside", (F.length("shingles") / 8).cast("long").alias("n"))
                   .join(rare.groupBy("id").agg(F.count("*").alias("rare")), "id", "left")
                   .select("id", "component", "outside", "n", (F.col("n") - F.coalesce("rare", F.lit(0))).alias("common")),
                   "near_sizes")

    def possible(shared: str) -> str:
        return f"(100 + {percent}) * (least(x.common, y.common) + {shared}) >= {percent} * (x.n + y.n)"
    once = "(not y.outside or x.id < y.id)"
    pair = F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")

    told = rare.where("having > 1").join(sizes, "id")
    by_rare = (told.where("outside").alias("x")
               .join(told.alias("y"), F.expr(f"x.shingle = y.shingle and x.component <> y.component and {once} and not ({possible('0')})"))
               .groupBy(*pair).agg(F.count("*").alias("r"), F.first(F.expr("x.n + y.n")).alias("n"),
                                   F.first(F.expr("least(x.common, y.common)")).alias("common"))
               .where(f"(100 + {percent}) * (common + r) >= {percent} * n").select("a", "b"))

    # Common shingles suffice only where they are most of a document.
    mostly_common = sizes.where(f"100 * common >= {percent} * n")
    fine = (sets.join(mostly_common.select("id"), "id", "left_semi").select("id", "shingles")
            .mapInArrow(_fine_keys, "id long, keys array<long>").select("id", F.explode("keys").alias("key")))
    sized = stored(fine.join(mostly_common, "id"), "near_fine")
    smallest = sized.groupBy("key").agg(F.min("n").alias("least"), F.count("*").alias("having")).where("having > 1")
    able = F.expr(f"100 * common >= {percent} * (greatest(least, common) + n - common)")
    sized = stored(sized.join(smallest, "key").where(able).drop("least"), "near_able")
    small = sized.where(f"having <= {RARE}")
    by_key = (small.where("outside").alias("x")
              .join(small.alias("y"), F.expr(f"x.key = y.key and x.component <> y.component and {once} and {possible('0')}"))
              .select(*pair))

    large = sized.where(f"having > {RARE}").select("key", "id", "component", "outside").join(docs.select("id", "centre"), "id")
    centres = (large.groupBy("key").agg(F.max("centre").alias("centre"), F.max("outside").alias("open")).where("open")
               .select("key", "centre.pivot", F.col("centre.component").alias("centre")))
    met = large.drop("centre").join(centres, "key").select("pivot", "id", "component", "centre").distinct()
    return by_rare.union(by_key).union(_unlike_centre(met, sets, percent)).distinct()


def _differences(percent: int):
    """The shingles that only one of a document and its centre has, whether the two
    are linked, and how many of the rarest differences to look up (see ``_unlike_centre``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                linked, near, far, differing = [], [], [], []
                for centre, own in zip(part.column(4), part.column(5)):
                    centre, own = (np.frombuffer(x.as_buffer(), np.uint64) for x in (centre, own))
                    differ = np.setxor1d(centre, own, assume_unique=True)
                    n, weight = len(differ), (100 + percent) * len(differ)
                    beyond = weight - (100 - percent) * (len(own) + len(centre))
                    linked.append(beyond <= 0)
                    near.append(n - (weight - (100 - percent) * (len(own) - len(centre))) // (2 * (100 + percent)))
                    far.append(n - (beyond - 1) // 200 if beyond > 0 else 0)
                    differing.append(differ.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:4], pa.array(linked, pa.bool_()), pa.array(near, pa.int32()), pa.array(far, pa.int32()),
                     pa.array(differing, pa.list_(pa.int64()))],
                    ["pivot", "id", "component", "centre", "linked", "near", "far", "differing"])
    return run


def _unlike_centre(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs in different components that may be linked, among documents (id,
    component) that have the same centre (pivot, with its component in ``centre``).

    Documents linked to the centre are in its component.  So one of a pair, x, is
    not: it has d(x) > s * (n(x) + n(centre)) differences from the centre, with
    s = (100 - percent) / (100 + percent).  A linked pair has at most
    s * (n(x) + n(y)) differences, hence shares at least half of
    d(x) + d(y) - s * (n(x) + n(y)) differences from the centre.  That is more than
    (d(y) - s * (n(y) - n(centre))) / 2, about half of y's, and one at least.  Two
    sets that share m elements share one of the d - m + 1 rarest of each.  These are
    ``near`` for a partner that is not linked to the centre and ``far`` for one that
    may be.  Copies with edits of their own thus seldom meet.
    """
    compared = stored(met.join(sets.toDF("pivot", "xa"), "pivot").join(sets.toDF("id", "xb"), "id")
                      .select("pivot", "id", "component", "centre", "xa", "xb")
                      .mapInArrow(_differences(percent), "pivot long, id long, component long, centre long, linked boolean, "
                                                         "near int, far int, differing array<long>"), "near_compared")
    each = compared.select("pivot", "id", "component", "linked", "near", "far", F.size("differing").alias("n"),
                           F.explode("differing").alias("shingle"))
    shared = each.groupBy("pivot", "shingle").agg(F.count("*").alias("having")).where("having > 1")
    ordered = stored(each.join(shared, ["pivot", "shingle"]).groupBy("pivot", "id", "component", "linked", "near", "far", "n")
                     .agg(F.sort_array(F.collect_list(F.struct("having", "shingle"))).alias("shared")), "near_ordered")

    def rarest(number: str) -> DataFrame:
        # Differences that no other document has come first, but find nothing.
        left = f"greatest({number} - (n - size(shared)), 0)"
        return ordered.select("pivot", "id", "component", "linked", F.explode(F.expr(f"slice(shared, 1, {left})")).alias("rare"))

    near, far = rarest("near"), rarest("far")
    meet = "x.pivot = y.pivot and x.rare.shingle = y.rare.shingle and x.component <> y.component"
    pair = F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")
    unlinked = near.where("not linked")
    return (compared.where("linked and component <> centre").select(F.least("pivot", "id").alias("a"), F.greatest("pivot", "id").alias("b"))
            .union(far.alias("x").join(near.where("linked").alias("y"), F.expr(meet)).select(*pair))
            .union(unlinked.alias("x").join(unlinked.alias("y"), F.expr(f"{meet} and x.id < y.id")).select(*pair)))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on four-word shingles."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return near_duplicates(docs, shingle_words=4).withColumnRenamed("id", "doc_id")
