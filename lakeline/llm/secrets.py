"""Secrets in texts: plain patterns, and automata learned from example credentials.

For each credential format a prefix tree is built over labelled examples.  States
whose continuations are statistically compatible (Hoeffding's bound) are merged, so
that fixed parts stay a chain and random parts become loops.  The result gives the
probability of any string under the format.  Every credential-like string in a text
is scored by each automaton, and counts as a secret if it is about as likely as the
examples themselves.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.tables import table_path

KINDS = ("assign", "access", "hex")

_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

DIGITS, HEX = string.digits, "0123456789abcdef"
WORD = string.ascii_letters + string.digits
URL_SAFE = WORD + "_-"

# Public credential formats: fixed text and (alphabet, length) parts.
FORMATS = {
    "github": (("ghp_", "gho_", "ghs_"), (WORD, 36)),
    "gitlab": ("glpat-", (URL_SAFE, 20)),
    "google": ("AIza", (URL_SAFE, 35)),
    "npm": ("npm_", (WORD, 36)),
    "sendgrid": ("SG.", (URL_SAFE, 22), ".", (URL_SAFE, 43)),
    "slack": (("xoxb-", "xoxp-"), (DIGITS, 12), "-", (DIGITS, 12), "-", (WORD, 24)),
    "stripe": (("sk_live_", "rk_live_"), (WORD, 24)),
    "web_token": ("eyJ", (URL_SAFE, 33), ".eyJ", (URL_SAFE, 60), ".", (URL_SAFE, 43)),
}

# Examples for each format; the automata are learned from these alone.
EXAMPLES = 400
# Chance that two states of equal behaviour are taken for different.
ALPHA = 0.01
# Probability of a symbol that a state never saw.
UNSEEN = 1e-4

# Strings of credential characters, with single dots inside.
CANDIDATE = re.compile(r"[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+)*")
LEAST_LENGTH = 16


def examples_of(parts: tuple, number: int, seed: int) -> list[str]:
    """Random credentials of one format."""
    rng = random.Random(seed)

    def text(part) -> str:
        if isinstance(part, str):
            return part
        return "".join(rng.choices(part[0], k=part[1])) if isinstance(part[1], int) else rng.choice(part)
    return ["".join(map(text, parts)) for _ in range(number)]


class State:
    __slots__ = ("visits", "ends", "uses", "next")

    def __init__(self):
        self.visits, self.ends = 0, 0
        self.uses: dict[str, int] = {}
        self.next: dict[str, State] = {}


def prefix_tree(words: list[str]) -> State:
    root = State()
    for word in words:
        at = root
        for c in word:
            at.visits += 1
            at.uses[c] = at.uses.get(c, 0) + 1
            at = at.next.setdefault(c, State())
        at.visits += 1
        at.ends += 1
    return root


def compatible(a: State, b: State, alpha: float = ALPHA) -> bool:
    """Whether both states may continue alike, and so may all that follow them."""
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        bound = math.sqrt(math.log(2 / alpha) / 2) * (a.visits ** -0.5 + b.visits ** -0.5)
        if abs(a.ends / a.visits - b.ends / b.visits) > bound:
            return False
        for c in a.uses.keys() | b.uses.keys():
            if abs(a.uses.get(c, 0) / a.visits - b.uses.get(c, 0) / b.visits) > bound:
                return False
            if c in a.next and c in b.next and a.next[c] is not b.next[c]:
                stack.append((a.next[c], b.next[c]))
    return True


def fold(into: State, tree: State) -> None:
    """Add a tree's counts to a state and to what follows it."""
    stack = [(into, tree)]
    while stack:
        into, tree = stack.pop()
        into.visits += tree.visits
        into.ends += tree.ends
        for c, n in tree.uses.items():
            into.uses[c] = into.uses.get(c, 0) + n
            if c in into.next:
                stack.append((into.next[c], tree.next[c]))
            else:
                into.next[c] = tree.next[c]


@dataclass
class Automaton:
    """Log probabilities of each state's symbols and next states."""

    steps: list[dict[str, tuple[float, int]]]
    ends: list[float]
    least: float = -math.inf
    lengths: tuple[int, int] = (0, 0)

    def score(self, word: str) -> float:
        """Log probability of a word, per symbol."""
        at, total = 0, 0.0
        for c in word:
            step = self.steps[at].get(c)
            if step is None:
                total += math.log(UNSEEN)
                continue
            total += step[0]
            at = step[1]
        return (total + self.ends[at]) / (len(word) + 1)

    def accepts(self, word: str) -> bool:
        return self.lengths[0] <= len(word) <= self.lengths[1] and self.score(word) >= self.least


def learned(words: list[str]) -> Automaton:
    """Merge the prefix tree of labelled credentials into a probabilistic automaton.

    A state is compared with those kept before it, nearest first; it joins the first
    compatible one or is kept itself.  A quarter of the examples takes no part in
    this and sets the least score and the lengths that count as this format.
    """
    held, words = words[::4], [w for k, w in enumerate(words) if k % 4]
    kept = [prefix_tree(words)]

    def frontier() -> tuple[State, str] | None:
        known = set(map(id, kept))
        return next(((k, c) for k in kept for c in sorted(k.next) if id(k.next[c]) not in known), None)
    while edge := frontier():
        parent, c = edge
        state = parent.next[c]
        match = next((k for k in reversed(kept) if compatible(k, state)), None)
        if match is None:
            kept.append(state)
        else:
            parent.next[c] = match
            fold(match, state)
    number = {id(k): n for n, k in enumerate(kept)}
    steps = [{c: (math.log(n / k.visits), number[id(k.next[c])]) for c, n in k.uses.items()} for k in kept]
    model = Automaton(steps, [math.log(max(k.ends / k.visits, UNSEEN)) for k in kept])
    scores = [model.score(w) for w in held]
    model.least = min(scores) - (max(scores) - min(scores)) / 2
    model.lengths = min(map(len, held + words)), max(map(len, held + words))
    return model


def format_automata(examples: dict[str, list[str]] | None = None) -> dict[str, Automaton]:
    """One automaton for each kind of labelled credentials (default: FORMATS)."""
    examples = examples or {kind: examples_of(parts, EXAMPLES, seed=k) for k, (kind, parts) in enumerate(FORMATS.items())}
    return {kind: learned(words) for kind, words in examples.items()}


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, number of the kind, end) of the plain patterns."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def likely_spans(automata: dict[str, Automaton], text: str) -> list[tuple[int, str, int]]:
    """Spans (start, kind, end) of strings that fit a learned format."""
    found = []
    for m in CANDIDATE.finditer(text):
        if m.end() - m.start() >= LEAST_LENGTH:
            word = m[0]
            fits = [(model.score(word), kind) for kind, model in automata.items() if model.accepts(word)]
            if fits:
                found.append((m.start(), max(fits)[1], m.end()))
    return found


def secrets(docs: DataFrame, automata: dict[str, Automaton], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every text: (id, base, spans), both lists of structs (kind, start,
    end) in code points, by start; ``base`` has the plain patterns' spans, ``spans``
    those and the learned formats', which never overlap them.

    Null and empty texts have none.  Repeated rows and rows without an id pass
    through; other columns are not read.  An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                base, both = [], []
                for text in part.column(1).to_pylist():
                    own = [(a, KINDS[k], b) for a, k, b in pattern_spans(text or "")]
                    more = [s for s in likely_spans(automata, text or "") if not any(a < s[2] and s[0] < b for a, _, b in own)]
                    base.append(own)
                    both.append(sorted(own + more, key=lambda s: s[0]))
                lists = [pa.array([[{"kind": k, "start": a, "end": b} for a, k, b in own] for own in rows], span) for rows in (base, both)]
                yield pa.RecordBatch.from_arrays([part.column(0), *lists], ["id", "base", "spans"])
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = "array<struct<kind: string, start: long, end: long>>"
    return own.mapInArrow(run, f"id long, base {kind}, spans {kind}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, counted by kind of plain pattern."""
    found = secrets(spark.read.parquet(table_path(tables_dir, "documents")), format_automata())

    def number(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(F.col("id").alias("doc_id"), *map(number, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
