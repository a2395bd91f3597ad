"""Licence notices in text, found with a generalised suffix automaton.

The automaton accepts every run of words of every licence template.  Reading a
document through it gives the matching statistics: at each word, the longest
run that ends there and occurs in a template.  Long matches that follow each
other in the document and in the template are chained, so edited notices are
found as covered spans of the template.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.licence_templates import PHRASES, TEMPLATES

_SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_NORMAL = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))
_SCAN = ("struct<n_words: long, places: array<struct<label: string, start: long, end: long>>, "
         "spans: array<struct<label: string, start: long, end: long, coverage: double>>>")
_PLACE = [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_SCAN_TYPE = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.struct(_PLACE))),
                        ("spans", pa.list_(pa.struct([*_PLACE, ("coverage", pa.float64())])))])


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_NORMAL).split()


def scan_licences(documents: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES, min_match: int = 4,
                  min_coverage: float = 0.6) -> DataFrame:
    """Add ``licences``: the number of words, named licences and template spans of each text.

    ``places`` are all places where the words of a phrase stand together.
    ``spans`` are stretches that cover at least ``min_coverage`` of a template
    by matches of ``min_match`` words or more.  Positions count words from 0,
    ends exclusive.  Other columns stay as they are; an existing column
    ``licences`` is replaced.  Null and empty texts have no words.
    """
    scanner = LicenceScanner(templates, phrases, min_match, min_coverage)

    @F.arrow_udf(_SCAN)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.scan(words_of(t.as_py())) for t in texts], _SCAN_TYPE)

    return documents.withColumn("licences", scan.asNondeterministic()("text"))


@dataclass(frozen=True)
class Match:
    """``length`` words that end before word ``end`` of a document and word ``template_end`` of a template."""

    template: int
    end: int
    template_end: int
    length: int


class SuffixAutomaton:
    """The smallest automaton of all runs of symbols in some sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: for each state, where its runs first end in each sequence that has them
        self.ends: list[dict[int, int]] = [{}]
        for number, sequence in enumerate(sequences):
            last = 0
            for position, symbol in enumerate(sequence, 1):
                last = self._extend(last, symbol)
                self.ends[last].setdefault(number, position)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            for number, position in self.ends[state].items():
                above = self.ends[self.link[state]]
                above[number] = min(position, above.get(number, position))

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state reached by ``symbol`` from ``state``, alone with the runs that extend ``state``'s longest."""
        target = self.next[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol)
        return new

    def statistics(self, symbols: list[int]) -> Iterator[tuple[int, int]]:
        """For each symbol, the length and state of the longest known run that ends with it."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state = self.next[state][symbol]
                length += 1
            yield length, state


class LicenceScanner:
    def __init__(self, templates: Mapping[str, list[str]], phrases: Mapping[str, str],
                 min_match: int, min_coverage: float):
        notices = [(label, words_of(text)) for label, texts in templates.items() for text in texts]
        phrase_words = [(p.encode().split(), label) for p, label in phrases.items()]
        known = [w for _, ws in notices for w in ws] + [w for ws, _ in phrase_words for w in ws]
        self.number = {w: n for n, w in enumerate(dict.fromkeys(known), 1)}
        self.labels = [label for label, _ in notices]
        self.sizes = [len(ws) for _, ws in notices]
        self.automaton = SuffixAutomaton([[self.number[w] for w in ws] for _, ws in notices])
        self.phrases = [([self.number[w] for w in ws], label) for ws, label in phrase_words]
        self.min_match, self.min_coverage = min_match, min_coverage

    def scan(self, words: list[bytes]) -> dict:
        get = self.number.get
        numbers = np.fromiter((get(w, 0) for w in words), np.int32, len(words))
        places = []
        for phrase, label in self.phrases:
            n = len(numbers) - len(phrase) + 1
            if n > 0:
                at = np.flatnonzero(np.logical_and.reduce([numbers[k:k + n] == w for k, w in enumerate(phrase)]))
                places += [{"label": label, "start": p, "end": p + len(phrase)} for p in at.tolist()]
        places.sort(key=lambda x: (x["start"], x["label"]))
        return {"n_words": len(words), "places": places, "spans": list(self.spans(numbers))}

    def matches(self, numbers: np.ndarray) -> Iterator[Match]:
        """Maximal matches; only runs of words that templates use need to be read."""
        edges = np.flatnonzero(np.diff(np.r_[False, numbers > 0, False]))
        for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.min_match].tolist():
            read = [*self.automaton.statistics(numbers[start:end].tolist()), (0, 0)]
            for k, (length, state) in enumerate(read[:-1]):
                if length >= self.min_match and read[k + 1][0] <= length:
                    for template, template_end in self.automaton.ends[state].items():
                        yield Match(template, start + k + 1, template_end, length)

    def spans(self, numbers: np.ndarray) -> Iterator[dict]:
        """Chains of matches in both texts' order that cover enough of a template."""
        by_template: dict[int, list[Match]] = {}
        for match in self.matches(numbers):
            by_template.setdefault(match.template, []).append(match)
        for template, found in sorted(by_template.items()):
            size = self.sizes[template]
            chain: list[Match] = []
            for match in [*found, None]:
                follows = chain and match and match.template_end > chain[-1].template_end \
                    and match.end - chain[-1].end <= match.template_end - chain[-1].template_end + size // 2 + 2
                if chain and not follows:
                    covered, at = 0, 0
                    for m in chain:
                        covered += m.template_end - max(at, m.template_end - m.length)
                        at = m.template_end
                    if covered >= self.min_coverage * size:
                        yield {"label": self.labels[template], "start": chain[0].end - chain[0].length,
                               "end": chain[-1].end, "coverage": covered / size}
                    chain = []
                if match:
                    chain.append(match)
