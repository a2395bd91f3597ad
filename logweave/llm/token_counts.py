"""Token counts of whole texts, most of them without merging any bytes.

A vocabulary string that its tokenizer encodes alone as one token needs no
merges wherever the split pattern cuts it out of a text.  Which strings those
are is proven once, before any text is read.  Texts are then only cut and looked
up; what is left goes through the tokenizer's merges, each distinct piece once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: how a byte-level tokenizer cuts a text before it merges anything
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BLOCK_CHARS = 1_000_000


def byte_level_tokenizer(path: str) -> str:
    """The tokenizer file at ``path``, or ``byte_bpe_50k.json`` in it if that is a folder."""
    with open(os.path.join(path, "byte_bpe_50k.json") if os.path.isdir(path) else path, encoding="utf-8") as file:
        return file.read()


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens``: how many tokens each whole text has, with no tokens added around it.

    ``tokenizer`` is the content of a file for a byte-level tokenizer that
    neither normalises texts nor puts a space before them; others raise a
    ``ValueError``.  A special token's string inside a text is that one token.
    Null and empty texts have 0 tokens.  Other columns stay as they are; an
    existing column ``n_tokens`` is replaced.
    """
    whole = whole_tokens(tokenizer)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter, counts, block, chars = _counter(tokenizer, whole), [], [], 0
        for text in texts:
            block.append(text.as_py() or "")
            chars += len(block[-1])
            if chars >= _BLOCK_CHARS:
                counts += counter.count(block)
                block, chars = [], 0
        return pa.array(counts + counter.count(block), pa.int64())

    return documents.withColumn("n_tokens", count("text"))


def whole_tokens(tokenizer: str) -> tuple[str, ...]:
    """The vocabulary strings that, encoded alone, are one token.

    Not all are: merges run in a fixed order and can miss a string that the
    vocabulary has, and some entries are parts of characters.
    """
    model = _tokenizer(tokenizer)
    ids = sorted(model.get_vocab(with_added_tokens=False).values())
    strings = model.decode_batch([[i] for i in ids], skip_special_tokens=False)
    alone = model.encode_batch(strings, add_special_tokens=False)
    return tuple(s for i, s, code in zip(ids, strings, alone, strict=True) if code.ids == [i])


def _tokenizer(content: str) -> Tokenizer:
    settings = json.loads(content)
    split = settings["pre_tokenizer"] or {}
    plain = all(not (t["single_word"] or t["lstrip"] or t["rstrip"]) for t in settings["added_tokens"])
    if settings["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] \
            or not split["use_regex"] or not plain:
        raise ValueError("not a plain byte-level tokenizer")
    model = Tokenizer.from_str(content)
    model.no_truncation()
    model.no_padding()
    return model


class TokenCounter:
    """Token counts of pieces: 1 for whole tokens, the rest merged when first met."""

    def __init__(self, model: Tokenizer, whole: tuple[str, ...], limit: int = 500_000):
        self.model, self.whole, self.limit = model, whole, limit
        self.counts = dict.fromkeys(whole, 1)
        special = [t.content for t in model.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: set[str] = set()

    def count(self, texts: list[str]) -> list[int]:
        """How many tokens each text has; pieces that aren't whole tokens are merged together, each once."""
        cut = [self._pieces(text) for text in texts]
        new = list(set().union(*(pieces for _, pieces in cut)).difference(self.counts))
        if len(self.counts) + len(new) > self.limit:
            self.counts = dict.fromkeys(self.whole, 1)
            new = list(set().union(*(pieces for _, pieces in cut)).difference(self.counts))
        if new:
            merged = self.model.encode(new, is_pretokenized=True, add_special_tokens=False)
            self.counts.update(zip(new, np.bincount(merged.word_ids, minlength=len(new)).tolist(), strict=True))
        return [n + sum(map(self.counts.__getitem__, pieces)) for n, pieces in cut]

    def _pieces(self, text: str) -> tuple[int, list[str]]:
        """How many special tokens a text has, and the pieces between them."""
        if not self._splits_alike(text):
            return len(self.model.encode(text, add_special_tokens=False).ids), []
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1, [piece for part in parts for piece in SPLIT.findall(part)]

    def _splits_alike(self, text: str) -> bool:
        """Whether Python's tables know all characters; the tokenizer may class newer ones otherwise than ``SPLIT``."""
        if text.isascii():
            return True
        new = set(text) - self.known
        if any(unicodedata.category(c) == "Cn" for c in new):
            return False
        self.known |= new
        return True


@lru_cache(2)
def _counter(tokenizer: str, whole: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(_tokenizer(tokenizer), whole)
