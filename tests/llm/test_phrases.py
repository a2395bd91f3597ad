import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.llm.phrases import (SENT_BITS, FrequentHashes, PhraseCounts, _blocks, _scored, _summaries, _unpacked,
                                  best_phrases, mine_phrases)

COLUMNS = ("lang", "phrase", "a", "l", "r", "n", "score")


def phrases_by_counting(rows, threshold):
    """All scored phrases, from a count of every run of words."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = {key: a for key, a in counts.items() if len(key) > 2 and a >= threshold}
    out = set()
    for (lang, *words), a in found.items():
        def inside(longer):
            return len(longer) > len(words) and any(longer[i:i + len(words)] == words for i in range(len(longer)))
        if any(other == lang and f >= a and inside(longer) for (other, *longer), f in found.items()):
            continue
        score, k = min((1000 * a * totals[lang] // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k)
                       for k in range(1, len(words)))
        out.add((lang, " ".join(words), a, counts[lang, *words[:k]], counts[lang, *words[k:]], totals[lang], score))
    return out


def texts_of(spark, rows):
    return spark.createDataFrame([(lang, text, "other") for lang, text in rows], "lang string, text string, f string")


def test_phrases_equal_a_count_of_everything(spark):
    pick = random.Random(5)
    words = ["the", "Cat", "sat", "on", "mat", "ÉTÉ", "été", "x-y", "\x00", "a\xa0b"]
    rows = [(pick.choice(["en", "fr", "und", None]), "".join(
        pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(pick.randrange(60))))
        for _ in range(120)] + [("en", None), (None, ""), ("en", "the cat sat on the mat. " * 500)]
    for threshold, block_words in ((4, 100), (9, 1_000_000)):
        found = mine_phrases(texts_of(spark, rows), threshold, block_words=block_words)
        assert {tuple(r) for r in found.select(*COLUMNS).collect()} == phrases_by_counting(rows, threshold)


def test_phrases_of_odd_and_empty_tables(spark, odd_documents, no_documents):
    found = mine_phrases(odd_documents.withColumn("lang", F.lit(None).cast("string")))
    assert {r.phrase: r.a for r in found.collect()} == {
        "some words again": 8_000, "some words again some words": 7_999, "words again some words again": 7_999,
        "again some words again some": 7_998}
    assert mine_phrases(no_documents.withColumn("lang", F.lit("en"))).count() == 0


def test_scores_are_exact_beyond_64_bits_and_ranked_by_language(spark):
    n = 3 * 10**13 + 7
    frequent = spark.createDataFrame([
        ("en", "", n), ("en", "a", 10**12 + 1), ("en", "b", 10**12 + 3), ("en", "a b", 10**12), ("en", "b a", 10**12),
        ("en", "b b", 10**11), ("fr", "", 500), ("fr", "é", 100), ("fr", "é é", 99)], "lang string, phrase string, f long")
    top = best_phrases(_scored(frequent), 2).select("lang", "rank", "phrase", "score").collect()
    score = 1000 * 10**12 * n // ((10**12 + 1) * (10**12 + 3))
    assert sorted(map(tuple, top)) == [("en", 1, "a b", score), ("en", 2, "b a", score), ("fr", 1, "é é", 4950)]


@given(st.lists(st.lists(st.integers(0, 12), max_size=40), max_size=8), st.integers(1, 12))
def test_summaries_keep_everything_frequent(streams, threshold):
    exact = Counter(x for stream in streams for x in stream)
    summary = FrequentHashes(sum(exact.values()) // threshold + 1)
    for stream in streams:
        hashes, counts = np.unique(np.array(stream, np.uint64), return_counts=True)
        summary.add(hashes, counts)
        assert len(summary.hashes) <= summary.capacity
    assert summary.missing < threshold
    assert {x for x, n in exact.items() if n >= threshold} <= set(summary.reaching(threshold).tolist())


def test_summaries_are_sent_in_few_bytes():
    hashes = np.unique(np.random.default_rng(3).integers(0, 1 << 64, 200_000, np.uint64))
    counts = np.arange(len(hashes)) % 3 + 1
    sent = _summaries(hashes, counts, 8)
    assert sent.nbytes < 5 * len(hashes)
    rows = pa.concat_tables(map(_unpacked, sent["packed"]))
    assert (rows["hash"].to_numpy() == hashes >> np.uint64(64 - SENT_BITS)).all()
    assert (rows["count"].to_numpy() == counts).all() and sum(sent["mass"].to_pylist()) == counts.sum()


def test_a_task_sends_each_phrase_once():
    texts = pa.record_batch({"lang": ["en", "fr", "en", "en"], "text": ["a b a", "a", "b a b a", None]})
    counted = PhraseCounts()
    for block in _blocks(iter([texts]), 1):  # one text each
        for length, starts, hashes in block.phrases(2, None):
            counted.add(block, length, starts, hashes)
    rows = pa.concat_tables(map(_unpacked, counted.by_part(3)["packed"])).to_pylist()
    assert sorted((r["lang"], r["phrase"], r["f"]) for r in rows) == [
        ("en", "a", 4), ("en", "a b", 2), ("en", "b", 3), ("en", "b a", 3), ("fr", "a", 1)]
