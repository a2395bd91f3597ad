"""Primitive byte encodings of log columns (string, int32, double).

Keys and values of primitive logs are UTF-8 strings, 4-byte big-endian
two's-complement ints or 8-byte big-endian IEEE 754 doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.avro import bits_to_double, double_bits, long_be_hex


def string_to_bytes(s: Column) -> Column:
    return F.encode(s, "UTF-8")


def bytes_to_string(b: Column) -> Column:
    return F.decode(b, "UTF-8")


def int_to_bytes(i: Column) -> Column:
    return F.unhex(long_be_hex(i.cast("int"), 4))


def bytes_to_int(b: Column) -> Column:
    u = F.conv(F.hex(b), 16, 10).cast("bigint")
    return F.when(u >= 2 ** 31, u - 2 ** 32).otherwise(u).cast("int")


def double_to_bytes(x: Column) -> Column:
    return F.unhex(long_be_hex(double_bits(x), 8))


def bytes_to_double(b: Column) -> Column:
    """Double from 8 big-endian IEEE 754 bytes (two 32-bit halves joined into the bit pattern)."""
    hi = F.conv(F.hex(F.substring(b, 1, 4)), 16, 10).cast("bigint")
    lo = F.conv(F.hex(F.substring(b, 5, 4)), 16, 10).cast("bigint")
    hi_signed = F.when(hi >= 2 ** 31, hi - 2 ** 32).otherwise(hi)
    bits = F.shiftleft(hi_signed, 32).bitwiseOR(lo)
    return F.when(b.isNotNull(), bits_to_double(bits))
