"""Default key placement of keyed logs: 32-bit MurmurHash2 of the key bytes.

The default producer partitioner places a keyed record at
``(murmur2(utf8(key)) & 0x7fffffff) % n``.  Spark's ``hash`` is Murmur3, so
the hash is computed here, over a whole Arrow batch of keys at a time: each
step folds the next four bytes of all keys that are long enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.buffers import byte_spans

# MurmurHash2 parameters used by the default partitioner: seed, multiplier, shift.
SEED = 0x9747B28C
M = np.uint32(0x5BD1E995)
R = np.uint32(24)


def hash_keys(keys: pa.Array) -> pa.Array:
    """Signed 32-bit MurmurHash2 of every key; nulls stay null."""
    data, start, end = byte_spans(keys)
    size = end - start
    h = (size ^ SEED).astype(np.uint32)
    blocks = size // 4
    live = np.flatnonzero(blocks)
    step = 0
    while live.size:
        at = start[live] + 4 * step
        k = data[at[:, None] + np.arange(4)].view("<u4").ravel() * M
        h[live] = (h[live] * M) ^ ((k ^ (k >> R)) * M)
        step += 1
        live = live[blocks[live] > step]
    tail = start + 4 * blocks
    for i in range(3):
        more = np.flatnonzero(size % 4 > i)
        h[more] ^= data[tail[more] + i].astype(np.uint32) << np.uint32(8 * i)
    h = np.where(size % 4 > 0, h * M, h)
    h = (h ^ (h >> np.uint32(13))) * M
    h ^= h >> np.uint32(15)
    return pa.array(h.view(np.int32), mask=np.asarray(keys.is_null()))


def murmur2(key: Column) -> Column:
    """Signed 32-bit MurmurHash2 of the UTF-8 bytes of a string column (null stays null)."""
    return F.arrow_udf(hash_keys, "int")(key)


def default_partition(key: Column, partitions: int) -> Column:
    """Partition chosen by the default partitioner (null for a null key)."""
    return murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(partitions)
