"""Personal data in text: exact patterns, and a learnt tagger for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their
plain forms.  The tagger, a character-level BiLSTM with a CRF, is trained on labelled
windows: invented values of each kind, in plain and in unusual forms, among look-alikes
such as versions, dates and hashes.  It reads overlapping windows; the spans found in
all windows of a text are then reconciled by choosing those that don't overlap and
together score best.  Spans of the patterns always stay.

Every value of these kinds has a digit or an at sign.  So windows without either need
no reading, and no text is too long.
"""

from __future__ import annotations

import bisect
import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.tables import table_path

from .tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
TRAINING_WINDOWS, TRAINING_STEPS = 3000, 350

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile("[0-9@]")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = start < at and _DOMAIN.match(text, at + 1)
        if found:
            yield start, (end := found.end())
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (kind number, start, end) of the plain patterns, in that order."""
    if not _MARK.search(text):
        return []
    spans = [(0, a, b) for a, b in _emails(text)]
    spans += [(1, *m.span()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p) <= 255 for p in (q.lstrip("0") or "0" for q in m.group().split(".")))]
    for kind, pattern, least, most in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def codes(text: str) -> np.ndarray:
    """A small number for each character: ASCII as it is, others by kind."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, points, 128).astype(np.int64)


PADDING = 129


def _digits(rng: random.Random, n: int) -> str:
    return "".join(rng.choice("0123456789") for _ in range(n))


def _value(rng: random.Random, kind: int, word) -> str:
    """An invented value of a kind, in a plain or an unusual form."""
    if kind == 0:
        name = rng.choice([word(), f"{word()}.{word()}", f"{word()}{_digits(rng, 2)}", f"{word()}.{_digits(rng, 2)}"])
        host = rng.choice([f"{word()}.example.com", f"mail{_digits(rng, 1)}.example.org", f"{word()}.example"])
        return name + rng.choice(["@", "@", "@", " @ ", "(@)", "[@]"]) + host
    if kind == 1:
        parts = [str(rng.randrange(256)) for _ in range(4)]
        return rng.choice([".", ".", ".", " . ", "[.]"]).join(parts)
    if kind == 2:
        digits = _digits(rng, 15)
        digits = next(digits + c for c in "0123456789" if passes_luhn(digits + c))
        return rng.choice(["", "", " ", "-", ".", "/"]).join(digits[k:k + 4] for k in range(0, 16, 4))
    area, first, last = _digits(rng, 3), _digits(rng, 3), _digits(rng, 4)
    return rng.choice([f"+{rng.randrange(1, 99)} ({area}) {first}-{last}", f"+1 {area} {first} {last}",
                       f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"00{rng.randrange(20, 99)} {area} {first}{last}"])


def _other(rng: random.Random, word) -> str:
    """A look-alike that is not personal data."""
    return rng.choice([
        f"version {rng.randrange(9)}.{rng.randrange(20)}", f"{rng.randrange(9)}.{rng.randrange(9)}.{rng.randrange(99)}",
        f"{rng.randrange(1900, 2030)}-{rng.randrange(1, 12):02}-{rng.randrange(1, 28):02}", f"{rng.randrange(9999)}",
        f'key = "{rng.getrandbits(160):040x}"', f"{rng.randrange(99)},{_digits(rng, 3)}.{_digits(rng, 2)}", _digits(rng, 16),
        f"@{word()}", f"{word()} @ {rng.randrange(99)}", f"no. {_digits(rng, 7)}", f"{_digits(rng, 10)}", f"{word()}{_digits(rng, 3)}",
        f"{rng.randrange(24)}:{_digits(rng, 2)}", f"{rng.getrandbits(64):016x}", f"ISBN {_digits(rng, 13)}"])


def labelled_windows(words: list[str], count: int, seed: int = 9) -> tuple[np.ndarray, np.ndarray]:
    """Windows of codes and tags (steps, windows).  ``words`` give the context;
    all values in it are invented.  Tag 0 is other text, 2k + 1 begins kind k and
    2k + 2 continues it."""
    rng = random.Random(seed)
    x, y = np.full((WINDOW, count), PADDING), np.zeros((WINDOW, count), np.int64)

    def word() -> str:
        return re.sub("[^A-Za-z]", "", rng.choice(words)).lower() or "name"
    for n in range(count):
        text, tags = "", []
        style = rng.choice(["{}", "{}", "{}", "{}!!", "{} |", "{}***"])
        upper = rng.random() < 0.1
        while len(text) < 2 * WINDOW:
            kind = rng.choice([*[None] * 16, -1, -1, 0, 1, 2, 3])
            own = rng.choice(words) if kind is None else _other(rng, word) if kind < 0 else _value(rng, kind, word)
            own = own.upper() if upper else own
            tags += [0] * len(own) if kind is None or kind < 0 else [2 * kind + 1] + [2 * kind + 2] * (len(own) - 1)
            rest = style.format("") + rng.choice([" ", " ", " ", ". ", ", ", "\n"])
            text += own + rest
            tags += [0] * len(rest)
        start = rng.randrange(len(text) - WINDOW) if rng.random() < 0.8 else 0
        x[:, n], y[:, n] = codes(text[start:start + WINDOW]), tags[start:start + WINDOW]
    return x, y


def trained_tagger(words: list[str]) -> Tagger:
    tagger = Tagger(PADDING + 1, 2 * len(KINDS) + 1)
    tagger.train(*labelled_windows(words, TRAINING_WINDOWS), TRAINING_STEPS)
    return tagger


def _plausible(kind: int, value: str) -> bool:
    """What a tagged value needs besides its look."""
    digits = re.sub("[^0-9]", "", value)
    if kind == 0:
        return "@" in value and "." in value.partition("@")[2].strip(" ).]")
    if kind == 1:
        parts = re.findall("[0-9]+", value)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and not re.search("[A-Za-z@]", value) and bool(re.search("[ ().-]", value))


def _found(tags: np.ndarray, leads: np.ndarray, start: int) -> list[tuple[int, int, int, float]]:
    """Spans (start, end, kind, score) in one decoded window that starts at ``start``."""
    spans, t = [], 0
    while t < len(tags):
        if tags[t] % 2:
            end = t + 1
            while end < len(tags) and tags[end] == tags[t] + 1:
                end += 1
            spans.append((start + t, start + end, int(tags[t]) // 2, float(leads[t:end].sum())))
            t = end
        else:
            t += 1
    return spans


def reconciled(spans: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int]]:
    """Spans that don't overlap and have the greatest total score."""
    spans = sorted(set(spans), key=lambda s: s[1])
    ends, best, chosen = [s[1] for s in spans], [0.0], [()]
    for k, (start, _, kind, score) in enumerate(spans):
        before = bisect.bisect_right(ends, start, 0, k)
        take = best[before] + score
        best.append(max(best[-1], take))
        chosen.append((k, before) if take > best[-2] else (None, k))
    out, k = [], len(spans)
    while k:
        own, k = chosen[k]
        if own is not None:
            out.append((spans[own][2], *spans[own][:2]))
    return out[::-1]


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Spans (kind number, start, end) that the tagger finds in each text."""
    places, windows = [], []
    for k, text in enumerate(texts):
        marks = np.unique([m.start() // STRIDE for m in _MARK.finditer(text)])
        for step in np.unique(np.concatenate([marks - 1, marks, marks + 1])) if len(marks) else ():
            start = int(step) * STRIDE
            if 0 <= start < max(len(text), 1):
                places.append((k, start))
                windows.append(text[start:start + WINDOW])
    found: list[list] = [[] for _ in texts]
    for first in range(0, len(windows), 256):
        part = windows[first:first + 256]
        x = np.full((WINDOW, len(part)), PADDING)
        for n, text in enumerate(part):
            x[:len(text), n] = codes(text)
        tags, leads = tagger.decode(x)
        for n, (k, start) in enumerate(places[first:first + 256]):
            inside = len(part[n])
            if tags[:inside, n].any():
                # A span cut by the window's edge is whole in the next window.
                found[k] += [s for s in _found(tags[:inside, n], leads[:inside, n], start)
                             if (s[0] > start or start == 0) and (s[1] < start + inside or s[1] == len(texts[k]))]
    return [[s for s in reconciled(own) if _plausible(s[0], text[s[1]:s[2]])] for own, text in zip(found, texts)]



def personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text: (id, base, spans), both lists of structs
    (kind, start, end) in code points, sorted; ``base`` has the plain patterns'
    spans and ``spans`` those and the tagger's, which never overlap them.

    Null and empty texts have none.  Repeated rows and rows without an id pass
    through; other columns are not read.  An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                texts = [text or "" for text in part.column(1).to_pylist()]
                base = [sorted(pattern_spans(text)) for text in texts]
                both = []
                for own, more in zip(base, tagged_spans(tagger, texts)):
                    taken = sorted((a, b) for _, a, b in own)
                    free = [s for s in more if not any(a < s[2] and s[1] < b for a, b in taken)] if more else []
                    both.append(sorted(own + free))
                lists = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in own] for own in rows], span)
                         for rows in (base, both)]
                yield pa.RecordBatch.from_arrays([part.column(0), *lists], ["id", "base", "spans"])
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = "array<struct<kind: string, start: long, end: long>>"
    return own.mapInArrow(run, f"id long, base {kind}, spans {kind}")


# The context of the training windows: the first words of so many texts.
CONTEXT_TEXTS = 200


def context_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """Words of a small fixed sample of texts, as context for invented values."""
    rows = (docs.select(F.substring(text_col, 1, 500).alias("t")).where("t is not null")
            .select("t", F.xxhash64("t").alias("h")).orderBy("h", "t").limit(CONTEXT_TEXTS).collect())
    return [w for r in rows for w in r.t.split() if not _MARK.search(w)] or ["text"]


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents, counted by kind of plain pattern."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = personal_data(docs, trained_tagger(context_words(docs)))

    def number(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(F.col("id").alias("doc_id"), *map(number, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
