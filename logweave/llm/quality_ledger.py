"""Quality rules, evaluated once into a ledger of failure bits and measurements.

Every rule owns one bit.  Policies are named sets of rules and are applied to
the bits afterwards, so a new policy, or the question what a rule contributes
to one, doesn't read any text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = r"[\x20\x09-\x0D]+"
_WINDOW = 3
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

Rule = tuple[str, Callable[[Column], Column]]

#: each rule's name and when measurements fail it; the place in this list is the rule's bit, so append only
RULES: list[Rule] = [
    ("few_words", lambda m: m["n_words"] < 50),
    ("repeated_words", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    ("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    ("repeated_lines", lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"]),
    ("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
    ("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
]

#: rules that a document must pass, by version
POLICIES = {
    "basic": ("few_words", "repeated_words"),
    "standard": ("few_words", "repeated_words", "symbols", "word_length", "capitals"),
    "strict": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals"),
}


def add_ledger(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Add ``ledger``: the measurements of each whole text and ``failures``, a bit for each failed rule.

    Words are runs without ASCII white space.  ``word_chars`` and ``n_capitals``
    count characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines``
    the lines that have a word and ``n_dup_lines`` those of them that equal an
    earlier line.  ``n_repeat_words`` counts the words inside three-word windows
    that occur at least twice in the text.  A null text is empty.  Other columns
    stay as they are; an existing column ``ledger`` is replaced.
    """
    def judged(measures: Column) -> Column:
        failures = F.lit(0).cast("long")
        for bit, (_, fails) in enumerate(rules):
            failures = failures + F.when(fails(measures), F.lit(1 << bit)).otherwise(0)
        return F.struct(*(measures[name].alias(name) for name in _MEASURES), failures.alias("failures"))

    text = F.coalesce("text", F.lit(""))
    return documents.withColumn("ledger", _with(text, lambda t: _with(_measures(t), judged)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used and wherever a filter moves to."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _measures(text: Column) -> Column:
    words = F.array_remove(F.split(text, _SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counted(words: Column, lines: Column, repeats: Column) -> Column:
        counts = (F.size(words), F.length(F.array_join(words, "")), F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
                  F.regexp_count(text, F.lit(r"\p{Lu}")), F.size(lines),
                  F.size(lines) - F.size(F.array_distinct(lines)), _covered(repeats))
        return F.struct(*(c.cast("long").alias(name) for name, c in zip(_MEASURES, counts, strict=True)))

    return _with(words, lambda w: _with(lines, lambda n: counted(w, n, _with(_windows(w), _repeats))))


def _windows(words: Column) -> Column:
    """Hash and place of every window of words, sorted by hash."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (_WINDOW - 1), F.lit(0)))
    return F.sort_array(F.transform(starts, lambda word, i: F.struct(
        F.xxhash64(word, *(F.get(words, i + k) for k in range(1, _WINDOW))).alias("hash"), i.alias("at"))))


def _repeats(windows: Column) -> Column:
    """Places of the windows whose hash occurs more than once, ascending."""
    again = F.filter(windows, lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"]) |
                     (w["hash"] == F.get(windows, i + 1)["hash"]))
    return F.sort_array(F.transform(again, lambda w: w["at"]))


def _covered(starts: Column) -> Column:
    """How many words the windows at these ascending places cover."""
    def step(done: Column, at: Column) -> Column:
        return F.struct((done["words"] + _WINDOW - F.greatest(done["end"] - at, F.lit(0))).alias("words"),
                        (at + _WINDOW).alias("end"))

    return F.aggregate(starts, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), step,
                       lambda done: done["words"])


def rule_mask(names: tuple[str, ...], rules: list[Rule] = RULES) -> int:
    """The bits of some rules."""
    known = [name for name, _ in rules]
    return sum(1 << known.index(name) for name in set(names))


def passes(policy: tuple[str, ...], failures: str | Column = "ledger.failures") -> Column:
    """Whether no rule of the policy failed."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    return failures.bitwiseAND(F.lit(rule_mask(policy))) == 0


def ablations(ledgers: DataFrame, policy: tuple[str, ...]) -> DataFrame:
    """What each rule of a policy contributes: ``rule``, ``failed``, ``failed_alone`` and ``kept_without``.

    ``failed_alone`` documents pass every other rule of the policy;
    ``kept_without`` would be kept if the policy lacked the rule.  Documents are
    first counted by their failure bits, so the rest handles a few rows.
    """
    mask = rule_mask(policy)
    patterns = ledgers.select(F.col("ledger.failures").bitwiseAND(F.lit(mask)).alias("failures")) \
        .groupBy("failures").count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("long").alias("bit"))
                      for r in policy))
    each = patterns.select("failures", "count", F.explode(rules).alias("r")).select("failures", "count", "r.*")
    others = F.col("failures").bitwiseAND(F.bitwise_not("bit"))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return each.groupBy("rule").agg(
        total(F.col("failures").bitwiseAND(F.col("bit")) != 0).alias("failed"),
        total(F.col("failures") == F.col("bit")).alias("failed_alone"),
        total(others == 0).alias("kept_without"))
