"""N-best segmentation of text into the pieces of a SentencePiece model.

All segmentations of a text are paths through a lattice of pieces.  A forward
Viterbi pass gives every position the best score of any path to it.  These
scores are exact estimates for an A* search from the end of the text
backwards, which therefore meets complete paths in order of their score.

No piece has a space after another character, or a line break, so a text's
lattice is a chain of small ones, its chunks: each run of spaces with the word
after it.  The forward pass runs once for each different chunk
of a batch; the search only enters chunks whose second-best segmentation costs
least, as no other can be part of the n best.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = "▁"
#: pieces of merged spaces have this score in place of one by frequency
UNSCORED = -1e9
#: what a character without a piece scores below the worst piece
_UNKNOWN_PENALTY = 10.0
_CHUNK = re.compile(r"(?: +|\n)[^ \n]*")
#: longer chunks, such as text without spaces, are segmented one by one
_SHORT = 32
_BLOCK_CHARS = 2_000_000
_KEY_BITS = 20
_CODE = ("struct<pieces: array<int>, score: double, alternatives: array<struct<score: double, "
         "changes: array<struct<start: int, end: int, pieces: array<int>>>>>>")
_IDS = pa.list_(pa.int32())
_ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("pieces", _IDS)])))]))


class PieceModel:
    """Pieces and scores of a model file; characters without a piece are written as bytes.

    Pieces come by frequency, so one without a score of its own takes that of the next piece with one.
    A ``ValueError`` tells of pieces that go on over a space or a line break.
    """

    def __init__(self, data: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.written = [b""] * model.get_piece_size()
        self.bytes = [0] * 256
        self.pieces: dict[str, tuple[int, float]] = {}
        following = UNSCORED
        for i in reversed(range(model.get_piece_size())):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.written[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = piece.replace(_SPACE, " ")
                if " " in text.lstrip(" ") or "\n" in text:
                    raise ValueError(f"piece {piece!r} crosses words")
                self.written[i] = text.encode()
                following = model.get_score(i) if model.get_score(i) > UNSCORED else following
                self.pieces[text] = i, following
        self.longest = max(map(len, self.pieces))
        self.unknown = min(s for _, s in self.pieces.values()) - _UNKNOWN_PENALTY
        keys = np.array([_hash_of(p) for p in self.pieces], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        #: by the upper bits of a key, whether there may be a piece
        self.possible = np.zeros(1 << _KEY_BITS, bool)
        self.possible[keys >> np.uint64(64 - _KEY_BITS)] = True
        self.key_ids, self.key_scores = (np.array(x)[order] for x in zip(*self.pieces.values(), strict=True))

    def edges(self, text: str, end: int) -> Iterator[tuple[int, int, float]]:
        """Start, id and score of every piece that ends at ``end``; id -1 is a character without a piece."""
        for start in range(max(0, end - self.longest), end):
            if found := self.pieces.get(text[start:end]):
                yield start, *found
            elif start == end - 1:
                yield start, -1, self.unknown

    def forward(self, text: str) -> list[float]:
        """The best score of any segmentation of each prefix."""
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[start] + score for start, _, score in self.edges(text, end)))
        return best

    def search(self, text: str) -> Iterator[tuple[float, list[int]]]:
        """All segmentations, best first: A* from the end with the forward scores as estimates.

        Of equally good partial paths the longest goes first, as a text such as
        one repeated letter has very many of them.
        """
        best, ties = self.forward(text), count()
        heap = [(-best[-1], len(text), next(ties), 0.0, None)]
        while heap:
            cost, end, _, behind, path = heapq.heappop(heap)
            if not end:
                yield -cost, self._ids(text, path)
                continue
            for start, piece, score in self.edges(text, end):
                heapq.heappush(heap, (round(-(best[start] + score + behind), 6), start, next(ties),
                                      score + behind, (piece, start, path)))

    def _ids(self, text: str, path: tuple | None) -> list[int]:
        ids = []
        while path:
            piece, start, path = path
            ids += [piece] if piece >= 0 else [self.bytes[b] for b in text[start].encode()]
        return ids

    def best_two(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of each chunk's best segmentation (and where they end), its score, and that of the second best."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        first, second = np.zeros(len(chunks)), np.full(len(chunks), -np.inf)
        sizes = np.zeros(len(chunks), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for length in np.unique(lengths[lengths <= _SHORT]):
            rows = np.flatnonzero(lengths == length)
            characters = np.frombuffer("".join([chunks[i] for i in rows]).encode("utf-32-le"), np.uint32)
            ids, owner, first[rows], second[rows] = self._best_of_length(characters.reshape(len(rows), length))
            parts.append((rows[owner], np.arange(len(owner)), ids))
        for i in np.flatnonzero(lengths > _SHORT):
            found = self.search(chunks[i])
            first[i], ids = next(found)
            second[i] = next(found, (-np.inf,))[0]
            parts.append((np.full(len(ids), i), np.arange(len(ids)), np.array(ids)))
        owner, _, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(owner, kind="stable")
        sizes = np.bincount(owner, minlength=len(chunks))
        return ids[order].astype(np.int32), np.cumsum(sizes), first, second

    def _best_of_length(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The forward pass over many chunks of one length at once, keeping the two best scores."""
        n, length = text.shape
        first, second = np.full((length + 1, n), -np.inf), np.full((length + 1, n), -np.inf)
        first[0] = 0.0
        back, piece = np.zeros((length + 1, n), np.int8), np.full((length + 1, n), -1, np.int32)
        for start in range(length):
            key = np.zeros(n, np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                key = _extended(key, text[:, end - 1])
                rows = np.flatnonzero(self.possible[key >> np.uint64(64 - _KEY_BITS)])
                at = np.minimum(np.searchsorted(self.keys, key[rows]), len(self.keys) - 1)
                known = self.keys[at] == key[rows]
                rows, at = rows[known], at[known]
                ids, scores = self.key_ids[at], self.key_scores[at]
                if end == start + 1 and len(rows) < n:
                    all_ids, all_scores = np.full(n, -1), np.full(n, self.unknown)
                    all_ids[rows], all_scores[rows] = ids, scores
                    rows, ids, scores = np.arange(n), all_ids, all_scores
                one, two = first[start, rows] + scores, second[start, rows] + scores
                old = first[end, rows]
                second[end, rows] = np.maximum(np.maximum(second[end, rows], two), np.minimum(old, one))
                better = one > old
                first[end, rows[better]] = one[better]
                back[end, rows[better]] = start
                piece[end, rows[better]] = ids[better]
        at, steps = np.full(n, length), []
        rows = np.arange(n)
        while len(rows):
            end = at[rows]
            start = back[end, rows].astype(np.int64)
            steps.append((rows, piece[end, rows], text[rows, start]))
            at[rows] = start
            rows = rows[start > 0]
        owner, ids, character = (np.concatenate(x[::-1]) for x in zip(*steps, strict=True))
        order = np.argsort(owner, kind="stable")
        owner, ids, character = owner[order], ids[order], character[order]
        if (ids < 0).any():
            written = [[i] if i >= 0 else [self.bytes[b] for b in chr(c).encode()]
                       for i, c in zip(ids.tolist(), character.tolist(), strict=True)]
            owner = np.repeat(owner, [len(w) for w in written])
            ids = np.array([i for w in written for i in w], np.int32)
        return ids, owner, first[length], second[length]

    def encode(self, texts: list[str], n_best: int) -> pa.StructArray:
        """Best pieces of each text, their score, and the next ``n_best - 1`` segmentations as changes to them."""
        numbers: dict[str, int] = {}
        number = numbers.setdefault
        split = [_CHUNK.findall(f" {t}") if t else [] for t in texts]
        used = np.fromiter((number(c, len(numbers)) for s in split for c in s), np.int64)
        if not len(used):
            return _codes(np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.int32), np.zeros(len(texts)),
                          [[] for _ in texts])
        chunks = list(numbers)
        ids, ends, first, second = self.best_two(chunks)
        sizes = np.diff(ends, prepend=0)
        stops = np.cumsum(sizes[used])
        pieces = ids[np.arange(stops[-1]) + np.repeat(ends[used] - stops, sizes[used])]
        bounds = np.cumsum([0, *map(len, split)])
        scores = np.r_[0.0, np.cumsum(first[used])]
        gaps = (first - second)[used]
        nearby = lru_cache(100_000)(lambda chunk: self._changes(chunk, n_best))
        alternatives = []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            near = np.argsort(gaps[low:high], kind="stable")[:n_best - 1] + low if high > low else []
            begin = stops[low] - sizes[used[low]] if high > low else 0
            places = [(int(stops[i] - sizes[used[i]] - begin), nearby(chunks[used[i]])) for i in sorted(near)]
            total = first[used[low:high]].sum()
            alternatives.append([{"score": total - loss, "changes": changes}
                                 for loss, changes in _least_changes(places, n_best - 1)])
        offsets = np.r_[0, stops][bounds]
        return _codes(offsets, pieces, np.array([first[used[a:b]].sum() for a, b in
                                                 zip(bounds[:-1], bounds[1:], strict=True)]), alternatives)

    def _changes(self, chunk: str, n_best: int) -> list[tuple[float, list[int]]]:
        """The best segmentations of a chunk, each with what it scores below the first."""
        found = [x for x, _ in zip(self.search(chunk), range(n_best), strict=False)]
        return [(found[0][0] - score, ids) for score, ids in found]

    def decode(self, ids: list[int]) -> str:
        written = self.written
        return b"".join([written[i] for i in ids])[1:].decode()


def encode_pieces(documents: DataFrame, model: bytes, n_best: int = 3) -> DataFrame:
    """Add ``code``: the ``n_best`` best segmentations of each whole text.

    ``code.pieces`` are the ids of the best and ``code.score`` is the sum of
    their scores.  Each of ``code.alternatives``, best first, has its score and
    its ``changes``: the range of ``pieces`` that it replaces, and by what.
    Segmentations of equal score come in a fixed order.  ``model`` is the
    content of a model file.  White space is kept as it is and characters
    without a piece become bytes, so decoding gives back the exact text.  Null
    and empty texts have no pieces.  An existing column ``code`` is replaced.
    """
    @F.arrow_udf(_CODE)
    def encode(texts: pa.Array) -> pa.Array:
        pieces = _model(model)
        held: list[str] = []
        out, chars = [], 0
        for text in texts:
            held.append(text.as_py() or "")
            chars += len(held[-1])
            if chars >= _BLOCK_CHARS:
                out.append(pieces.encode(held, n_best))
                held, chars = [], 0
        if held or not out:
            out.append(pieces.encode(held, n_best))
        return pa.concat_arrays(out)

    return documents.withColumn("code", encode.asNondeterministic()("text"))


def decode_pieces(pieces: str | Column, model: bytes) -> Column:
    """The text of an array of piece ids; null for null."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        known = _model(model)
        return pa.array([None if i is None else known.decode(i) for i in _lists(ids)], pa.string())

    return decode(pieces)


@lru_cache(2)
def _model(data: bytes) -> PieceModel:
    return PieceModel(data)


def _lists(ids: pa.ListArray) -> Iterator[list[int] | None]:
    values = ids.values.to_numpy(zero_copy_only=False)
    offsets = ids.offsets.to_numpy()
    for low, high, valid in zip(offsets[:-1], offsets[1:], ids.is_valid(), strict=True):
        yield values[low:high].tolist() if valid.as_py() else None


def _codes(offsets: np.ndarray, pieces: np.ndarray, scores: np.ndarray, alternatives: list) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pieces, pa.int32())),
         pa.array(scores, pa.float64()), pa.array(alternatives, _ALTERNATIVES)],
        ["pieces", "score", "alternatives"])


def _least_changes(places: list[tuple[int, list[tuple[float, list[int]]]]], n: int) -> Iterator[tuple[float, list]]:
    """The ``n`` cheapest ways to replace the best segmentation in some places."""
    start = (0,) * len(places)
    heap, seen = [(0.0, start)], {start}
    for rank in range(n + 1):
        if not heap:
            return
        loss, chosen = heapq.heappop(heap)
        if rank:
            yield loss, [{"start": at, "end": at + len(found[0][1]), "pieces": found[k][1]}
                         for k, (at, found) in zip(chosen, places, strict=True) if k]
        for i, (_, found) in enumerate(places):
            following = chosen[:i] + (chosen[i] + 1,) + chosen[i + 1:]
            if following[i] < len(found) and following not in seen:
                seen.add(following)
                heapq.heappush(heap, (loss - found[chosen[i]][0] + found[following[i]][0], following))


def _extended(key: np.ndarray, character: np.ndarray) -> np.ndarray:
    key = (key + character.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return key ^ (key >> np.uint64(29))


def _hash_of(piece: str) -> int:
    key = np.zeros(1, np.uint64)
    for character in piece:
        key = _extended(key, np.array([ord(character)], np.uint32))
    return int(key[0])
