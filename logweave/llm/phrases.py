"""Phrases whose words occur together far more often than chance, by language.

Frequent phrases are found in passes over the texts.  The first passes only
summarise hashes: every hash partition keeps a Misra-Gries summary with more
counters than its mass divided by the threshold, so no phrase that reaches the
threshold can be missing from it.  What survives is marked in a bitmap of fixed
size.  A longer phrase is only looked at where all pairs of words in it
survived.  The last pass counts the survivors exactly.

Every task adds up its own counts before it sends them on, packed as Parquet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.word_hashes import BASE, WordHashes
from logweave.session import fresh_path, shuffle_partitions

#: bits of the map of survivors; a map that fills up lets more phrases through to the exact count, but loses none
MAP_BITS = 27
#: first bits of a hash that summaries send on; phrases that share them are counted as one there, so none is lost
SENT_BITS = 40
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_NORMAL = bytes.maketrans(_BREAKS, b"." * len(_BREAKS))
_PACKED = "part int, mass long, packed binary"


def mine_phrases(documents: DataFrame, threshold: int = 100, longest: int = 5,
                 block_words: int = 1_000_000) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``threshold`` times in a language, scored.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; words are
    separated by spaces and tabs, and no phrase crosses a cut.  Everything is
    counted within one ``lang``; a null one is ``und``.  Null and empty texts have
    no words.  Returns ``lang, phrase, a, l, r, n, score``: ``a`` occurrences of
    the phrase, ``l`` and ``r`` of its two parts, ``n`` words in all and
    ``score = floor(1000 * a * n / (l * r))``, for the cut into parts that scores
    lowest (the first of equal ones).  A phrase inside a longer one that occurs
    as often is left out.

    A task holds the words of ``block_words`` at a time, and up to twice as many
    counts that it has not sent on yet.  Two phrases of a task share
    a 64-bit hash with probability 2**-64.  Writes the frequent phrases under the
    checkpoint folder, as they can be too many to keep.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parts = shuffle_partitions(spark)
    survivors = _surviving(texts, (1, 2), None, threshold, parts, block_words)
    if longest > 2:
        survivors |= _surviving(texts, tuple(range(3, longest + 1)), survivors, threshold, parts, block_words)
    path = fresh_path(spark, "phrases")
    _exact_counts(texts, survivors, longest, threshold, parts, block_words).write.parquet(path)
    return _scored(spark.read.parquet(path))


def best_phrases(phrases: DataFrame, top: int) -> DataFrame:
    """Each language's ``top`` phrases by score, then frequency, then text, with their ``rank`` from 1."""
    ranked = phrases.withColumn("rank", F.expr(
        "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)"))
    return ranked.where(F.col("rank") <= top)


class FrequentHashes:
    """A Misra-Gries summary: at most ``capacity`` hashes with lower bounds of their counts.

    A count is too low by at most ``missing``, which is less than the mass of all
    counts divided by ``capacity``.  Summaries merge by adding one's counts to the
    other, in any order.
    """

    def __init__(self, capacity: int):
        self.capacity, self.missing = capacity, 0
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.hashes, self.counts = summed(np.concatenate([self.hashes, hashes]), np.concatenate([self.counts, counts]))
        if len(self.counts) > self.capacity:
            least = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            stay = self.counts > least
            self.hashes, self.counts = self.hashes[stay], self.counts[stay] - least
            self.missing += least

    def reaching(self, threshold: int) -> np.ndarray:
        """The hashes whose count may reach the threshold; all that do are among them."""
        return self.hashes[self.counts + self.missing >= threshold]


def summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The total count of each different hash, by hash."""
    order = np.argsort(hashes, kind="stable")
    hashes, counts = hashes[order], counts[order]
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
    return hashes[starts], np.add.reduceat(counts, starts) if len(starts) else counts


@dataclass
class Block:
    """Words of some texts in a row, with the hashes of the phrases that start at each of them."""

    langs: list[str]
    ends: np.ndarray  # where each text ends
    words: list[bytes]
    hashes: np.ndarray
    room: np.ndarray  # words from here to the next cut

    def phrases(self, longest: int, survivors: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Starts and hashes of the phrases of each length, if all pairs of words in a longer one survived."""
        lang = np.repeat(WordHashes().of([x.encode() for x in self.langs]), np.diff(self.ends, prepend=0))
        rolling, open_pairs = self.hashes, None
        for length in range(1, longest + 1):
            if length > 1:
                rolling = rolling[:-1] * np.uint64(BASE) + self.hashes[length - 1:]
            fits = self.room[:len(rolling)] >= length
            if length > 2:
                pairs = open_pairs if length == 3 else pairs[:len(rolling)]
                pairs = pairs[:len(rolling)] & open_pairs[length - 2:][:len(rolling)]
                fits &= pairs
            starts = np.flatnonzero(fits)
            hashes = _mixed(rolling[starts] ^ lang[starts] * np.uint64(2 * length + 1))
            if length == 2 and longest > 2:
                open_pairs = np.zeros(len(rolling), bool)
                open_pairs[starts] = _marked(survivors, hashes)
            yield length, starts, hashes


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _marked(survivors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - MAP_BITS)
    return (survivors[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _blocks(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[Block]:
    known = WordHashes()

    def block() -> Block:
        hashes = known.of(words)
        cuts = np.flatnonzero(hashes == np.uint64(known[b"."]))
        at = np.arange(len(words))
        return Block(langs, np.array(ends, np.int64), words, hashes, cuts[np.searchsorted(cuts, at)] - at)

    langs, ends, words = [], [], []
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            langs.append(lang.as_py())
            words += (text.as_py() or "").encode().lower().translate(_NORMAL).replace(b".", b" . ").split()
            words.append(b".")
            ends.append(len(words))
            if len(words) >= block_words:
                yield block()
                langs, ends, words = [], [], []
    if words:
        yield block()


def _surviving(texts: DataFrame, lengths: tuple[int, ...], survivors: np.ndarray | None, threshold: int,
               parts: int, block_words: int) -> np.ndarray:
    """A map of the phrases of these lengths that may be frequent, from one summary per hash partition."""
    before = texts.sparkSession.sparkContext.broadcast(survivors)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for block in _blocks(batches, block_words):
            found, n = np.unique(np.concatenate([h for size, _, h in block.phrases(lengths[-1], before.value)
                                                 if size in lengths]), return_counts=True)
            hashes, counts = summed(np.concatenate([hashes, found]), np.concatenate([counts, n]))
            if len(hashes) > 2 * block_words:
                yield _summaries(hashes, counts, parts)
                hashes, counts = hashes[:0], counts[:0]
        if len(hashes):
            yield _summaries(hashes, counts, parts)

    return _merged_summaries(texts.mapInArrow(summarise, _PACKED), threshold)


def _summaries(hashes: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    sent = (hashes >> np.uint64(64 - SENT_BITS)).view(np.int64)
    return _by_part(hashes, counts, parts, pa.table({"hash": sent, "count": counts}), {"hash": "DELTA_BINARY_PACKED"})


def _by_part(hashes: np.ndarray, counts: np.ndarray, parts: int, rows: pa.Table,
             encodings: dict[str, str]) -> pa.RecordBatch:
    """The rows of these sorted hashes, packed together for each hash partition that some fall into.

    Columns without an encoding are those with few different values.
    """
    bounds = np.searchsorted(_part_of(hashes, parts), np.arange(parts + 1))
    used = np.flatnonzero(np.diff(bounds))
    packed = []
    for part in used:
        with pa.BufferOutputStream() as out:
            pq.write_table(rows.slice(bounds[part], bounds[part + 1] - bounds[part]), out, compression="zstd",
                           use_dictionary=[c for c in rows.column_names if c not in encodings],
                           column_encoding=encodings, write_statistics=False, store_schema=False)
            packed.append(out.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([
        pa.array(used, pa.int32()), pa.array(np.add.reduceat(counts, bounds[used]), pa.int64()),
        pa.array(packed, pa.binary())], ["part", "mass", "packed"])


def _unpacked(packed: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(packed.as_buffer())).read()


def _part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _merged_summaries(summaries: DataFrame, threshold: int) -> np.ndarray:
    """Merge the summaries of each hash partition and map the hashes that may reach the threshold.

    Every partition reads its masses first, which fix its capacity, and then
    merges one summary at a time.
    """
    masses = F.struct(F.lit(0).alias("step"), "mass", F.lit(None).cast("binary").alias("packed"))
    contents = F.struct(F.lit(1).alias("step"), F.lit(0).cast("long").alias("mass"), "packed")
    rows = summaries.select("part", F.explode(F.array(masses, contents)).alias("row")).select("part", "row.*")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None
        for batch in batches:
            for at, number in enumerate(batch["part"].to_pylist()):
                if number != part:
                    if summary:
                        yield _map_rows(summary.reaching(threshold))
                    part, mass, summary = number, 0, None
                mass += batch["mass"][at].as_py()
                if batch["step"][at].as_py():
                    summary = summary or FrequentHashes(mass // threshold + 1)
                    rows = _unpacked(batch["packed"][at])
                    summary.add(rows["hash"].to_numpy().view(np.uint64) << np.uint64(64 - SENT_BITS),
                                rows["count"].to_numpy())
        if summary:
            yield _map_rows(summary.reaching(threshold))

    merged = rows.repartition("part").sortWithinPartitions("part", "step").mapInArrow(merge, "first long, bits binary")
    survivors = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for row in merged.collect():  # together as long as the map: 16 MB
        survivors[row.first:row.first + len(row.bits)] |= np.frombuffer(row.bits, np.uint8)
    return survivors


def _map_rows(hashes: np.ndarray) -> pa.RecordBatch:
    """The stretch of the map that these hashes fall into."""
    slots = np.unique(hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    first = int(slots[0]) // 8 if len(slots) else 0
    bits = np.zeros(8 * ((int(slots[-1]) // 8 if len(slots) else -1) + 1 - first), np.uint8)
    bits[slots - 8 * first] = 1
    return pa.RecordBatch.from_arrays(
        [pa.array([first], pa.int64()), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["first", "bits"])


def _exact_counts(texts: DataFrame, survivors: np.ndarray, longest: int, threshold: int, parts: int,
                  block_words: int) -> DataFrame:
    """``lang, phrase, f`` of all phrases that reach the threshold, and of the empty phrase: the number of all words.

    Each task adds up its counts by hash and sends every phrase once, unless it has more than it can hold; the hash
    partitions add them up by phrase.
    """
    marked = texts.sparkSession.sparkContext.broadcast(survivors)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = PhraseCounts()
        for block in _blocks(batches, block_words):
            for length, starts, hashes in block.phrases(longest, marked.value):
                if length == 1:
                    n_words = np.bincount(np.searchsorted(block.ends, starts, "right"), minlength=len(block.langs))
                    languages = WordHashes().of([lang.encode() for lang in block.langs])
                    counted.add(block, 0, np.r_[0, block.ends[:-1]], languages, n_words)
                stay = _marked(marked.value, hashes)
                counted.add(block, length, starts[stay], hashes[stay])
            if len(counted.hashes) > block_words:
                yield counted.by_part(parts)
                counted = PhraseCounts()
        if len(counted.hashes):
            yield counted.by_part(parts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, pending = _EMPTY, []
        for batch in batches:
            for packed in batch["packed"]:
                pending.append(_unpacked(packed))
                if sum(map(len, pending)) > max(len(total), block_words):
                    total, pending = _added([total, *pending]), []
        total = _added([total, *pending])
        yield from total.filter((pc.field("f") >= threshold) | (pc.field("phrase") == "")).to_batches()

    packed = texts.mapInArrow(count, _PACKED).select("part", "packed")
    return packed.repartition("part").mapInArrow(add, "lang string, phrase string, f long")


class PhraseCounts:
    """Counts of phrases by hash, with the text of each phrase from where it was first met."""

    def __init__(self):
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.names: list[pa.Table] = []

    def add(self, block: Block, length: int, starts: np.ndarray, hashes: np.ndarray,
            counts: np.ndarray | None = None) -> None:
        """Count the phrases of one length that start at these words, each once or as often as ``counts`` says."""
        found, first, n = np.unique(hashes, return_index=True, return_counts=True)
        if counts is not None:
            n = summed(hashes, counts)[1]
        new = ~np.isin(found, self.hashes, assume_unique=True)
        at = starts[first[new]]
        texts = np.searchsorted(block.ends, at, "right")
        phrases = [b" ".join(block.words[i:i + length]) for i in at.tolist()]
        self.names.append(pa.table({
            "hash": found[new], "lang": pa.array(block.langs, pa.string()).take(pa.array(texts)),
            "phrase": pa.array(phrases, pa.binary()).cast(pa.string())}))
        self.hashes, self.counts = summed(np.concatenate([self.hashes, found]), np.concatenate([self.counts, n]))

    def by_part(self, parts: int) -> pa.RecordBatch:
        """All phrases and their counts, packed for each hash partition."""
        rows = pa.concat_tables(self.names).sort_by("hash").drop_columns("hash").append_column("f", pa.array(self.counts))
        return _by_part(self.hashes, self.counts, parts, rows, {"phrase": "PLAIN"})


_EMPTY = pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "f": pa.array([], pa.int64())})


def _added(tables: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("f", "sum")])
    return total.rename_columns({"f_sum": "f"}).select(_EMPTY.column_names)


def _scored(frequent: DataFrame) -> DataFrame:
    words = F.split("phrase", " ")
    candidates = frequent.where(F.size(words) > 1).select("lang", "phrase", F.col("f").alias("a"), words.alias("words"))

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    # a longest phrase as often as one inside it makes that one redundant
    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: part(start, n))))
    covered = candidates.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")) \
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = candidates.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") < F.col("a"))).drop("longer")

    def counts(name: str) -> DataFrame:
        return frequent.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name))

    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("l_part"), part(F.col("k") + 1, size).alias("r_part"))
    cuts = cuts.join(counts("l"), ["lang", "l_part"]).join(counts("r"), ["lang", "r_part"])
    totals = frequent.where(F.col("phrase") == "").select("lang", F.col("f").alias("n"))
    if totals.count() <= 10_000:  # languages; with more of them none is large, so they are joined by key
        totals = F.broadcast(totals)
    wide = {name: F.col(name).cast("decimal(19,0)") for name in "alrn"}
    score = F.call_function("div", wide["a"] * wide["n"] * F.lit(1000), wide["l"] * wide["r"])
    scored = cuts.join(totals, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    return best.select("lang", "phrase", *(f"cut.{c}" for c in ("a", "l", "r", "n", "score")))
