"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

A value is read as a number within its format (all valid card numbers of one
length, all days of two centuries, ...), permuted by a keyed Feistel network
and written back in the form found.  Equal values get equal pseudonyms in every
document and every spelling, no two values share one, and no value stays as it was.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_DIGITS, _AREA, _NONZERO = "0123456789", "23456789", "123456789"
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
_RESULT = "struct<text: string, replaced: array<struct<kind: string, start: long, end: long>>>"
_RESULT_TYPE = pa.struct([("text", pa.string()), ("replaced", pa.list_(pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])


class KeyedPermutation:
    """A permutation of the numbers below ``size`` that leaves none in place (``size`` of 2 or more)."""

    def __init__(self, key: bytes, purpose: str, size: int):
        self.size, self.half = size, ((size - 1).bit_length() + 1) // 2
        self.salt = key + b"\0" + f"{purpose}:{size}:".encode()

    def _mix(self, number: int, step: int) -> int:
        data = self.salt + bytes([step]) + number.to_bytes(self.half // 8 + 1, "big")
        return int.from_bytes(hashlib.shake_256(data).digest(self.half // 8 + 1), "big") & ((1 << self.half) - 1)

    def _forward(self, number: int) -> int:
        while True:
            left, right = number >> self.half, number & ((1 << self.half) - 1)
            for step in range(_ROUNDS):
                left, right = right, left ^ self._mix(right, step)
            number = left << self.half | right
            if number < self.size:
                return number

    def _back(self, number: int) -> int:
        while True:
            left, right = number >> self.half, number & ((1 << self.half) - 1)
            for step in reversed(range(_ROUNDS)):
                left, right = right ^ self._mix(left, step), left
            number = left << self.half | right
            if number < self.size:
                return number

    def __call__(self, number: int) -> int:
        return self._back((self._forward(number) + 1) % self.size)

    def invert(self, number: int) -> int:
        return self._back((self._forward(number) - 1) % self.size)


Permute = Callable[[str, int, int], int]


def _letters(value: str, alphabets: list[str], purpose: str, permute: Permute) -> str:
    """Permute the characters of ``value`` together, each within its alphabet ("" keeps it)."""
    number, size = 0, 1
    for character, alphabet in zip(value, alphabets, strict=True):
        if alphabet:
            number = number * len(alphabet) + alphabet.index(character)
            size *= len(alphabet)
    if size < 2:
        return value
    number = permute(purpose + "".join(str(len(a)) for a in alphabets), size, number)
    out = []
    for character, alphabet in zip(reversed(value), reversed(alphabets), strict=True):
        if alphabet:
            number, at = divmod(number, len(alphabet))
            character = alphabet[at]
        out.append(character)
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` a valid card number."""
    doubled = (sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-sum(doubled) % 10)


def _card(value: str, permute: Permute) -> str | None:
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    new = _letters(digits[:-1], ["", *[_DIGITS] * (len(digits) - 2)], "card", permute)
    new = iter(new + luhn_digit(new))
    return "".join(next(new) if c.isdigit() else c for c in value)


def iban_digits(country: str, account: str) -> str:
    """The check digits of an account number (BBAN) in a country."""
    number = int("".join(str(int(c, 36)) for c in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _is_iban(value: str) -> bool:
    plain = value.replace(" ", "")
    return len(plain) >= 15 and iban_digits(plain[:2], plain[4:]) == plain[2:4]


def _iban(value: str, permute: Permute) -> str | None:
    plain = value.replace(" ", "")
    country, account = plain[:2], plain[4:]
    account = _letters(account, [_DIGITS if c in _DIGITS else _UPPER for c in account], f"iban {country}", permute)
    new = iter(country + iban_digits(country, account) + account)
    return "".join(c if c == " " else next(new) for c in value)


def _rewritten(value: str, digits: str) -> str:
    """``value`` with its digits replaced in turn, its signs as they are."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in value)


def _north_american(digits: str, permute: Permute) -> str:
    """The last ten digits permuted as one number, whether a country code stands before them or not."""
    area = [_AREA, _DIGITS, _DIGITS]
    number, alphabets = digits[-10:], area + area + [_DIGITS] * 4
    if number[0] not in _AREA or number[3] not in _AREA:
        alphabets = [_DIGITS] * 10
    return digits[:-10] + _letters(number, alphabets, "North American phone", permute)


def _national_phone(value: str, permute: Permute) -> str | None:
    digits = re.sub(r"\D", "", value)
    if digits[0] != "0":
        return _rewritten(value, _north_american(digits, permute))
    if not 9 <= len(digits) <= 12:
        return None
    alphabets = ["", _NONZERO, *[_DIGITS] * (len(digits) - 2)]
    return _rewritten(value, _letters(digits, alphabets, "national phone", permute))


def _phone(value: str, permute: Permute) -> str | None:
    digits = re.sub(r"\D", "", value)
    if not 8 <= len(digits) <= 15:
        return None
    if digits[0] == "1" and len(digits) == 11:
        return _rewritten(value, _north_american(digits, permute))
    return _rewritten(value, _letters(digits, ["", "", *[_DIGITS] * (len(digits) - 2)], "phone", permute))


def _email(value: str, permute: Permute) -> str | None:
    name, _, domain = value.rpartition("@")
    alphabets = [next((a for a in (_DIGITS, _LOWER, _UPPER) if c in a), "") for c in name]
    if not any(alphabets):
        return None
    return f"{_letters(name, alphabets, 'email', permute)}@{domain}"


def _address(value: str, permute: Permute) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    number = permute("address", 1 << 32, int.from_bytes(bytes(parts), "big"))
    return ".".join(map(str, number.to_bytes(4, "big")))


@cache
def _days(late: bool) -> list[date]:
    """All days after the twelfth of their month, or all others.

    The two kinds are permuted apart: written month first, only a late day can be told from one written day first.
    """
    days = (_FIRST_DAY + timedelta(i) for i in range((_LAST_DAY - _FIRST_DAY).days + 1))
    return [d for d in days if (d.day > 12) == late]


def _date(value: str, permute: Permute) -> str | None:
    a, sign, b, _, c = re.split(r"([-/.])", value)
    for (year, month, day), written in (((a, b, c), "%Y{0}%m{0}%d"), ((c, b, a), "%d{0}%m{0}%Y"),
                                        ((c, a, b), "%m{0}%d{0}%Y")):
        try:
            old = date(int(year), int(month), int(day))
        except ValueError:
            continue
        if len(year) == 4 and _FIRST_DAY <= old <= _LAST_DAY:
            days = _days(old.day > 12)
            new = days[permute("date", len(days), bisect_left(days, old))]
            return new.strftime(written.format(sign))
    return None


#: what is looked for, in order of precedence, and how it is validated and replaced
FORMATS: dict[str, tuple[re.Pattern, Callable[[str, Permute], str | None]]] = {
    "email": (re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"), _email),
    "iban": (re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"), _iban),
    "phone": (re.compile(r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
                         r"|\+[2-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,4}){2,4}(?!\d)"), _phone),
    "date": (re.compile(r"(?<![\d.-])(?:\d{4}([-/.])\d\d\1\d\d|\d\d([-/.])\d\d\2\d{4})(?![\d-])"), _date),
    "address": (re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"), _address),
    "card": (re.compile(r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}"
                        r"|\d{4}([ -])\d{6}\2\d{4,5})(?!\d)"), _card),
    # ten digits in groups as in North America, or an area code that starts with one zero; numbers in a
    # row with only spaces between them are a table's if there are more of them
    "national phone": (re.compile(
        r"(?<![\w+.,/-])(?:(?:1[ .-])?(?:\([2-9]\d\d\)[ .-]?[2-9]\d\d[ .-]?|[2-9]\d\d[./-][2-9]\d\d[.-])\d{4}"
        r"|(?<!\d )(?:1 )?[2-9]\d\d [2-9]\d\d[ -]\d{4}(?! \d)"
        r"|(?:\(0[1-9]\d{0,4}\) ?|(?<!\d )0[1-9]\d{0,4}[ /.-])(?=(?:[ .-]?\d){5})\d{2,8}(?:[ .-]\d{2,8}){0,4})"
        r"(?![\w/]|[.,-]\d)"), _national_phone),
}
_SIGNS = {"email": "@", "phone": "+", "address": "."}


def _candidates(kind: str, pattern: re.Pattern, text: str) -> Iterator[tuple[int, str]]:
    """Start and text of what a pattern finds; a word in capitals after an IBAN looks like its next group."""
    if kind != "iban":
        yield from ((m.start(), m[0]) for m in pattern.finditer(text))
        return
    at = 0
    while m := pattern.search(text, at):
        value = m[0]
        while value and not _is_iban(value):
            value = value.rpartition(" ")[0]
        if value:
            yield m.start(), value
        at = m.start() + max(1, len(value))


class Pseudonymiser:
    """Finds personal values and replaces them under one key."""

    def __init__(self, key: bytes):
        self.key = key
        self._permutation = cache(lambda purpose, size: KeyedPermutation(key, purpose, size))

    def permute(self, purpose: str, size: int, number: int) -> int:
        return self._permutation(purpose, size)(number)

    def replacements(self, text: str) -> Iterator[tuple[int, int, str, str]]:
        found: list[tuple[int, int, str, str]] = []
        taken = bytearray(len(text))
        for kind, (pattern, replace) in FORMATS.items():
            if _SIGNS.get(kind, "") not in text:
                continue
            for start, value in _candidates(kind, pattern, text):
                end = start + len(value)
                if taken.find(1, start, end) >= 0:
                    continue
                new = replace(value, self.permute)
                if new is not None:
                    found.append((start, end, kind, new))
                    taken[start:end] = b"\1" * (end - start)
        return iter(sorted(found))

    def apply(self, text: str) -> dict:
        parts, replaced, at = [], [], 0
        for start, end, kind, new in self.replacements(text):
            parts += [text[at:start], new]
            at = end
            replaced.append({"kind": kind, "start": start, "end": end})
        return {"text": "".join([*parts, text[at:]]), "replaced": replaced}


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Add ``pseudonymised``: each whole text with pseudonyms, and what was ``replaced`` where.

    Replaces e-mail addresses, IBANs, international phone numbers, national ones
    written in groups (North American, or with an area code from 0), dates of
    1900 to 2099, IPv4 addresses, and numbers of 13 to 19 digits with a valid
    check digit, also in a card's groups.  Values that don't validate stay.  ``replaced`` has kinds and ranges
    of characters in the original text, ends exclusive.  The same ``key`` gives
    the same pseudonyms in later runs.  A null text stays null.  An existing
    column ``pseudonymised`` is replaced.
    """
    secret = key.encode()

    @F.arrow_udf(_RESULT)
    def apply(texts: pa.Array) -> pa.Array:
        names = Pseudonymiser(secret)
        return pa.array([{"text": None, "replaced": []} if (text := t.as_py()) is None else names.apply(text)
                         for t in texts], _RESULT_TYPE)

    return documents.withColumn("pseudonymised", apply.asNondeterministic()("text"))
