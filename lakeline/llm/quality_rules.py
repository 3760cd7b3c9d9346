"""Quality rules: repetition, and distance from what a language looks like.

Two histograms of a text are compared with each language's reference by their
Jensen-Shannon distance: one of the kinds of characters, one of the most common
words.  A text goes if it is far from every language.  Short texts vary too much to be
judged so, hence each comparison has a least length.

Everything is built from Spark SQL functions, row by row: nothing is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.tables import table_path

WORD_BREAK = r"[\x20\x09-\x0D]+"

# Shares of small letters, capitals, white space, digits, sentence marks, other signs.
CHARACTER_KINDS = {
    "de": (0.806, 0.015, 0.153, 0.002, 0.023, 0.001),
    "en": (0.792, 0.016, 0.165, 0.002, 0.024, 0.001),
    "es": (0.797, 0.015, 0.161, 0.002, 0.024, 0.001),
    "fr": (0.790, 0.016, 0.165, 0.002, 0.026, 0.001),
}

# The six most common words of each language and their shares of all words.
COMMON_WORDS = {
    "de": {"der": 0.050, "die": 0.026, "und": 0.021, "in": 0.015, "den": 0.013, "von": 0.011},
    "en": {"the": 0.050, "of": 0.026, "and": 0.021, "to": 0.015, "a": 0.013, "in": 0.011},
    "es": {"de": 0.051, "la": 0.026, "que": 0.020, "el": 0.015, "en": 0.013, "y": 0.010},
    "fr": {"de": 0.051, "la": 0.027, "le": 0.020, "et": 0.016, "les": 0.013, "des": 0.011},
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.18
# Words from which a text's common words can be compared.
MIN_WORDS_COMPARED = 100


def js_distance(own: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between shares and a reference."""
    def part(p: Column, middle: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
    total = sum((part(p, (p + q) / 2) + part(F.lit(q), (p + q) / 2) for p, q in zip(own, reference)), F.lit(0.0))
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _repeated(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in three-word windows that occur twice or more."""
    triples = F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    # Most texts repeat nothing; only the others are sorted.
    df = df.withColumn("_triples", triples)
    same = F.size(F.array_distinct("_triples")) == F.size("_triples")
    df = df.withColumn("_sorted", F.when(~same, F.sort_array(F.transform("_triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    at = F.array_sort(F.transform(F.filter("_sorted", lambda e, k: (
        (F.get("_sorted", k + 1)["h"] == e["h"]) | (F.when(k > 0, F.get("_sorted", k - 1)["h"]) == e["h"]))), lambda e: e["i"]))
    # Windows that start less than three words apart share words.
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(at, start, lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")))
    return df.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("long"))


def quality_measures(docs: DataFrame, text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """``docs`` with columns for its words, repetition, distances and verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    character_distance, word_distance, base_failed and kept; columns of ``docs``
    with such names are replaced.  Null and empty texts have no words and fail.
    Where ``lang_col`` names a language without a reference, common words are not
    compared.  Rows are judged one by one, so repeated rows and null ids do not
    matter.  An empty table gives no rows.
    """
    docs = docs.drop(*MEASURES)
    names = docs.columns
    language = F.col(lang_col) if lang_col in names else F.lit(None).cast("string")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    df = docs.select(F.struct(*names).alias("_row"), text.alias("_text"), language.alias("_lang"))
    df = df.withColumn("_words", F.array_remove(F.split("_text", WORD_BREAK), ""))

    # Each step takes one kind of characters out, so that the next ones read less.
    df = df.withColumn("_left1", F.regexp_replace("_text", r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""))
    df = df.withColumn("_left2", F.regexp_replace("_left1", WORD_BREAK, ""))
    df = df.withColumn("_left3", F.regexp_replace("_left2", r"\p{Lu}+", ""))
    df = df.withColumn("_left4", F.regexp_replace("_left3", r"[0-9]+", ""))
    df = df.withColumn("_left5", F.regexp_replace("_left4", r"""[.,;:?!'"()-]+""", ""))
    lengths = [F.length(c) for c in ("_text", "_left1", "_left2", "_left3", "_left4", "_left5")]
    small, space, capital, digit, mark = (a - b for a, b in zip(lengths, lengths[1:]))

    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumn("_lines", lines)
    df = _repeated(df).select(
        "_row", "_lang", "_words", F.size("_words").cast("long").alias("n_words"),
        (lengths[0] - space).cast("long").alias("word_chars"),
        (lengths[5] - F.length(F.regexp_replace("_left5", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.array(*(k / F.greatest(lengths[0], F.lit(1)) for k in (small, capital, space, digit, mark, lengths[5]))).alias("_kinds"))

    vocabulary = sorted({w for words in COMMON_WORDS.values() for w in words})
    df = df.withColumn("_common", F.filter("_words", lambda w: w.isin(vocabulary)))
    counts = {w: (F.size("_common") - F.size(F.array_remove("_common", w))) / F.greatest("n_words", F.lit(1)) for w in vocabulary}
    df = df.withColumn("_shares", F.struct(*(c.alias(w) for w, c in counts.items())))

    def word_distance(words: dict[str, float]) -> Column:
        own = [F.col("_shares")[w] for w in words]
        return js_distance([*own, 1 - sum(own, F.lit(0.0))], [*words.values(), 1 - math.fsum(words.values())])
    kinds = [F.get("_kinds", k) for k in range(6)]
    df = df.withColumn("character_distance", F.least(*(js_distance(kinds, list(ref)) for ref in CHARACTER_KINDS.values())))
    df = df.withColumn("word_distance", F.least(*map(word_distance, COMMON_WORDS.values())))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    comparable = (F.col("n_words") >= MIN_WORDS_COMPARED) & F.coalesce(F.col("_lang").isin(list(COMMON_WORDS)), F.lit(True))
    odd = (F.col("character_distance") > MAX_CHARACTER_DISTANCE) | (comparable & (F.col("word_distance") > MAX_WORD_DISTANCE))
    df = df.withColumn("base_failed", failed).withColumn("kept", ~failed & ~odd)
    # A condition on a measure must not be moved below the steps above, where it
    # would compute them again for every word.  It stays above a row number.
    measures = F.when(F.monotonically_increasing_id() >= 0, F.struct(*MEASURES)).alias("_measures")
    return df.select("_row", measures).select("_row.*", "_measures.*")


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance",
            "word_distance", "base_failed", "kept"]


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return quality_measures(docs.select("doc_id", "text", "lang")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")
