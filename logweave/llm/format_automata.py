"""Probabilistic automata that learn the format of short strings from examples.

Examples of one kind form a prefix tree with counts.  States whose
continuations have statistically compatible frequencies (a Hoeffding test) are
merged, which leaves a small automaton that generalises over the examples and
gives every string a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

#: ways in which a string may continue: a letter, a digit, one of a few signs, or its end
CHOICES = 70


class FormatAutomaton:
    """A deterministic automaton with counts of how often each transition was taken.

    ``smoothing`` is the count that every unseen continuation gets.  At 0 a
    string that leaves the format of the examples is impossible.
    """

    def __init__(self, examples: Iterable[str], smoothing: float = 0.0, confidence: float = 0.05):
        self.smoothing = smoothing
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[dict[str, int]] = [{}]
        self.ended = [0]
        for example in examples:
            self._add(example)
        self._bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()
        self._costs = [self._cost_table(s) for s in range(len(self.next))]

    def _add(self, example: str) -> None:
        state = 0
        for symbol in example:
            if symbol not in self.next[state]:
                self.next[state][symbol] = len(self.next)
                self.next.append({})
                self.taken.append({})
                self.ended.append(0)
            self.taken[state][symbol] = self.taken[state].get(symbol, 0) + 1
            state = self.next[state][symbol]
        self.ended[state] += 1

    def _merge_states(self) -> None:
        """Settle states from the root outwards: each merges with a settled one or becomes settled."""
        settled, waiting = [0], [(0, s) for s in sorted(self.next[0])]
        while waiting:
            parent, symbol = waiting.pop(0)
            state = self.next[parent][symbol]
            if state in settled:
                continue
            like = min((s for s in settled if self._compatible(s, state)),
                       key=lambda s, state=state: self._difference(s, state), default=None)
            if like is None:
                settled.append(state)
                waiting += [(state, s) for s in sorted(self.next[state])]
            else:
                self.next[parent][symbol] = like
                self._fold(like, state)
                waiting += [(s, c) for s in settled for c in sorted(self.next[s])
                            if self.next[s][c] not in settled and (s, c) not in waiting]
        number = {state: n for n, state in enumerate(settled)}
        self.next = [{c: number[t] for c, t in self.next[s].items()} for s in settled]
        self.taken, self.ended = [self.taken[s] for s in settled], [self.ended[s] for s in settled]

    def _total(self, state: int) -> int:
        return self.ended[state] + sum(self.taken[state].values())

    def _difference(self, a: int, b: int) -> float:
        """How far apart the frequencies of the next symbol are; rare states are compatible with many."""
        n, m = self._total(a), self._total(b)
        return sum(abs(self.taken[a].get(c, 0) / n - self.taken[b].get(c, 0) / m)
                   for c in self.taken[a].keys() | self.taken[b].keys()) + abs(self.ended[a] / n - self.ended[b] / m)

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._total(a), self._total(b)
            if not n or not m:
                continue
            allowed = self._bound * (n ** -0.5 + m ** -0.5)
            if abs(self.ended[a] / n - self.ended[b] / m) > allowed:
                return False
            for symbol in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a].get(symbol, 0) / n - self.taken[b].get(symbol, 0) / m) > allowed:
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the subtree at ``state`` to the automaton from ``into`` on."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.ended[into] += self.ended[state]
            for symbol, count in self.taken[state].items():
                self.taken[into][symbol] = self.taken[into].get(symbol, 0) + count
                if symbol in self.next[into]:
                    pairs.append((self.next[into][symbol], self.next[state][symbol]))
                else:
                    self.next[into][symbol] = self.next[state][symbol]

    def _cost_table(self, state: int) -> dict[str, float]:
        total = self._total(state) + self.smoothing * CHOICES

        def cost(count: int) -> float:
            share = count + self.smoothing
            return math.log(share / total) if share else -math.inf

        return {c: cost(n) for c, n in self.taken[state].items()} | {
            "end": cost(self.ended[state]), "other": cost(0)}

    def step(self, state: int, symbol: str) -> tuple[int, float]:
        """The next state and the log probability of a symbol; -1 is the state where no continuation is known."""
        if state < 0:
            return -1, -math.log(CHOICES)
        costs = self._costs[state]
        if symbol in costs:
            return self.next[state][symbol], costs[symbol]
        return -1, costs["other"] - math.log(CHOICES)

    def end(self, state: int) -> float:
        """The log probability that a string ends in a state."""
        return self._costs[state]["end"] if state >= 0 else 0.0

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the probability of a string.

        Where the automaton knows no continuation, all are equally likely.
        """
        state, total = 0, 0.0
        for read, symbol in enumerate(text):
            costs = self._costs[state]
            if symbol not in costs:
                return total + costs["other"] - math.log(CHOICES) * (len(text) - read)
            total += costs[symbol]
            state = self.next[state][symbol]
        return total + self._costs[state]["end"]
