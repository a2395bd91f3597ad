"""Secrets in text: fixed patterns, and formats learnt from labelled credentials."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.format_automata import FormatAutomaton
from logweave.llm.sampling import hashed_sample

#: pattern, the group that holds the credential, and its least length
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: what a text with any of them has, for Spark to look for before Python does
_ANY_PATTERN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}"""
                r"|AKIA[A-Z0-9]{14}|[0-9a-f]{16}")
#: whole words that could be a credential or hold one between signs
CANDIDATE = re.compile(r"(?<![\w+/.=-])[A-Za-z0-9+/_.=-]{12,}(?![\w+/=-])")
_LEAST = 12
ORDINARY = "ordinary"
_LABELLED = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
_SPANS = "array<struct<kind: string, start: long, end: long, log_odds: double>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                 ("log_odds", pa.float64())]))


def pattern_matches(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and credential of the leftmost matches of each pattern that are long enough."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if kind == "assign" and "=" not in text and ":" not in text:
            continue
        found += [(m.start(), order, m.end(), kind, m[group]) for m in pattern.finditer(text)
                  if len(m[group]) >= least]
    return [(start, end, kind, value) for start, _, end, kind, value in sorted(found)]


def labelled_strings(documents: DataFrame, max_documents: int = 4000) -> DataFrame:
    """``kind`` and ``value`` of credentials and ordinary candidate words, as the patterns label them.

    Credentials come from all documents, so that no rare format is missing however
    large the corpus is; ordinary words from a sample of about ``max_documents``.
    """
    @F.arrow_udf("array<struct<kind: string, value: string>>")
    def credentials(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": kind, "value": value} for _, _, kind, value in pattern_matches(t.as_py() or "")]
                         for t in texts], _LABELLED)

    @F.arrow_udf("array<struct<kind: string, value: string>>")
    def ordinary(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            text = text.as_py() or ""
            matches = pattern_matches(text)
            out.append([{"kind": ORDINARY, "value": m[0]} for m in CANDIDATE.finditer(text)
                        if not any(start < m.end() and m.start() < end for start, end, _, _ in matches)])
        return pa.array(out, _LABELLED)

    texts = documents.select("doc_id", "text")
    sample = hashed_sample(texts, max_documents, "doc_id", "text")
    found = texts.where(F.col("text").rlike(_ANY_PATTERN)).select(F.explode(credentials("text")).alias("x"))
    return found.unionByName(sample.select(F.explode(ordinary("text")).alias("x"))).select("x.kind", "x.value")


def learn_formats(labelled: DataFrame, max_examples: int = 5000) -> dict[str, FormatAutomaton]:
    """One automaton for each ``kind`` of ``labelled`` strings (column ``value``).

    Uses the ``max_examples`` different values of each kind with the smallest
    hashes; their number bounds what reaches Spark's driver.  Null values
    don't count.  Kind ``ordinary`` stands for strings that are no secrets.
    """
    examples = labelled.where("kind is not null and value is not null").select("kind", "value").distinct()
    ranked = examples.withColumn("place", F.row_number().over(
        Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")))
    by_kind: dict[str, list[str]] = {}
    for row in ranked.where(F.col("place") <= max_examples).collect():
        by_kind.setdefault(row.kind, []).append(row.value)
    return {kind: FormatAutomaton(sorted(values), smoothing=1.0 if kind == ORDINARY else 0.0)
            for kind, values in by_kind.items()}


def _gaps(start: int, end: int, matches: list[tuple[int, int, str, str]]) -> Iterator[tuple[int, int]]:
    """What the matches, sorted by start, leave of a range."""
    for first, last, _, _ in matches:
        if first < end and start < last:
            if start < first:
                yield start, first
            start = last
    if start < end:
        yield start, end


class SecretScanner:
    """Finds pattern matches, and words or parts of words whose format is that of a credential."""

    def __init__(self, formats: dict[str, FormatAutomaton], min_log_odds: float):
        self.formats = {k: a for k, a in sorted(formats.items()) if k != ORDINARY}
        self.ordinary = formats.get(ORDINARY)
        self.min_log_odds = min_log_odds

    def scorer(self) -> Callable[[str], list[tuple[int, int, str, float]]]:
        """A function from a word to its credentials: start, end, likeliest kind and log odds against ordinary words.

        That is the whole word if it is likely enough, else its likeliest parts that don't overlap.
        """
        @lru_cache(200_000)
        def score(word: str) -> list[tuple[int, int, str, float]]:
            ordinary = self.ordinary.log_likelihood(word)
            odds, kind = max((a.log_likelihood(word) - ordinary, kind) for kind, a in self.formats.items())
            if odds >= self.min_log_odds:
                return [(0, len(word), kind, odds)]
            if word.isalnum():
                return []
            taken, chosen = bytearray(len(word)), []
            for odds, start, end, kind in sorted(self._parts(word), key=lambda p: (-p[0], p[1:])):
                if taken.find(1, start, end) < 0:
                    taken[start:end] = b"\1" * (end - start)
                    chosen.append((start, end, kind, odds))
            return chosen

        return score

    def _parts(self, word: str) -> Iterator[tuple[float, int, int, str]]:
        """The likeliest credential that ends before each sign or with the word, and starts after a sign or with it.

        All starts are followed at once.  Those that reach the same states have
        the same future, so only the likeliest goes on and long words take linear time.
        """
        live: dict[tuple[str, int, int, int], tuple[float, int]] = {}
        for at, symbol in enumerate(word):
            if not at or not word[at - 1].isalnum():
                live |= {(kind, 0, 0, 0): (0.0, -at) for kind in self.formats}
            moved: dict[tuple[str, int, int, int], tuple[float, int]] = {}
            for (kind, state, plain, length), (odds, start) in live.items():
                state, gain = self.formats[kind].step(state, symbol)
                if gain == -math.inf:
                    continue
                plain, loss = self.ordinary.step(plain, symbol)
                key, value = (kind, state, plain, min(length + 1, _LEAST)), (odds + gain - loss, start)
                moved[key] = max(moved.get(key, value), value)
            live = moved
            if at + 1 == len(word) or not word[at + 1].isalnum():
                ended = [(odds + self.formats[kind].end(state) - self.ordinary.end(plain), -start, at + 1, kind)
                         for (kind, state, plain, length), (odds, start) in live.items() if length == _LEAST]
                best = max(ended, default=None)
                if best and best[0] >= self.min_log_odds:
                    yield best

    def scan(self, text: str, score: Callable[[str], list[tuple[int, int, str, float]]]) -> list[dict]:
        matches = pattern_matches(text)
        found = [(start, end, kind, None) for start, end, kind, _ in matches]
        if self.ordinary and self.formats:
            for m in CANDIDATE.finditer(text):
                for first, last in _gaps(m.start(), m.end(), matches):
                    if last - first >= _LEAST:
                        found += [(first + start, first + end, f"{kind}-like", odds)
                                  for start, end, kind, odds in score(text[first:last])]
            found.sort(key=lambda x: x[0])
        return [dict(zip(("start", "end", "kind", "log_odds"), x, strict=True)) for x in found]


def find_secrets(documents: DataFrame, formats: dict[str, FormatAutomaton],
                 min_log_odds: float = 20.0) -> DataFrame:
    """Add ``secrets``: the spans of all secrets in each whole text, by start.

    Spans count code points, ends exclusive.  Kinds ``assign``, ``access`` and
    ``hex`` are matches of the fixed patterns.  Any other candidate word is
    scored by every automaton; one that is ``exp(min_log_odds)`` times likelier
    as a credential than as an ordinary word is added as ``<kind>-like``.  If
    the whole word is not, its parts between signs (``name=value``, paths, a
    full stop at the end) are scored alike.
    Without ordinary examples only the patterns count.  A null text is empty.
    Other columns stay as they are; an existing column ``secrets`` is replaced.
    """
    scanner = SecretScanner(formats, min_log_odds)

    @F.arrow_udf(_SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        score = scanner.scorer()
        return pa.array([scanner.scan(t.as_py() or "", score) for t in texts], _SPAN_TYPE)

    return documents.withColumn("secrets", scan.asNondeterministic()("text"))


def redacted(text: str | Column, secrets: str | Column, mark: str = "[SECRET]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping secrets become one mark."""
    text, secrets = (F.col(c) if isinstance(c, str) else c for c in (text, secrets))
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"].cast("int") + 1, (span["start"] - done["at"]).cast("int"))
        return F.when(span["start"] >= done["at"], F.struct(
            F.concat(done["kept"], gap, F.lit(mark)).alias("kept"), span["end"].alias("at"))).otherwise(
                F.struct(done["kept"].alias("kept"), F.greatest(done["at"], span["end"]).alias("at")))

    whole = F.aggregate(secrets, start, step, lambda done: F.concat(
        done["kept"], F.substring(text, done["at"].cast("int") + 1, 2 ** 31 - 1)))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)
