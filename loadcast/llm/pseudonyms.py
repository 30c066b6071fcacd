"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Found are payment card numbers (with a right check digit), phone numbers, US
social security numbers, IPv4 addresses, calendar dates and e-mail addresses.
Anything that looks alike but isn't valid, such as a number with a wrong check
digit, stays. Where numbers follow each other, each is looked for by itself. Each value is replaced by a value of the same kind and format
by a keyed Feistel permutation, so equal values get equal pseudonyms in every
document and different values different ones. Cards keep a right check digit,
phone numbers their country code, e-mail addresses their domain.

Defined results: a NULL text stays NULL, a text without such values stays as it
is, and every text keeps its length. Texts are read whole.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
import string
from collections.abc import Callable
from datetime import date
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from loadcast.llm.storage import free_name, send_small_batches

_ROUNDS = 8
_NUMBERS = re.compile(
    r"""(?<![\w.+-])(?:
        (?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?!\.?\d)
      | (?P<iso>\d{4}-\d\d-\d\d)(?![\d-])
      | (?P<day>\d\d?([/.])\d\d?\4\d{4})(?![\d/])
      | (?P<ssn>\d{3}-\d\d-\d{4})(?![\d-])
      | (?P<card>\d(?:[ -]?\d){12,18})(?![\d-])
      | (?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3,4}[ .-]\d{3,4}|\+\d{8,15}
          |(?:\d{3}[ ]\d{3}|0\d\d[ ]\d{4}|0\d{3}[ ]\d{3})[ ]\d{4})(?![\d-])
    )|(?<![\w.])(?P<plus>\+\d{1,3}[ .-]?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4})(?![\d-])""",
    re.VERBOSE | re.ASCII,
)
#: A phone number that a longer row of digits begins with.
_FIRST_PHONE = re.compile(r"(?:\d{3}[.-]\d{3,4}[ .-]\d{3,4}|(?:\d{3} \d{3}|0\d\d \d{4}|0\d{3} \d{3}) \d{4})(?![\d-])", re.ASCII)
_GROUP = re.compile(r"\d+", re.ASCII)
_LOCAL = string.ascii_letters + string.digits + "._%+-"
#: Longer addresses are permuted in parts of so many signs.
_ADDRESS_SIGNS = 64
_DOMAIN = re.compile(r"@[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?(?:\.[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?)+")
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()


def permuted(value: int, left: int, right: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``left * right``."""
    a, b = divmod(value, right)
    for i in range(_ROUNDS):
        digest = hashlib.blake2b(f"{kind},{left},{right},{i},{b if i % 2 == 0 else a}".encode(), digest_size=16, key=key)
        move = int.from_bytes(digest.digest(), "big")
        if i % 2 == 0:
            a = (a + move) % left
        else:
            b = (b + move) % right
    return a * right + b


def _walked(value: int, left: int, right: int, key: bytes, kind: str, valid: Callable[[int], bool]) -> int:
    """The next valid number on ``value``'s cycle: a permutation of the valid ones."""
    value = permuted(value, left, right, key, kind)
    while not valid(value):
        value = permuted(value, left, right, key, kind)
    return value


def _digits(digits: str, key: bytes, kind: str) -> str:
    half = len(digits) // 2
    return str(permuted(int(digits), 10 ** (len(digits) - half), 10**half, key, kind)).zfill(len(digits))


def _check_digit(digits: str) -> str:
    doubled = (int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def _refilled(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in shape)


def _card(found: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", found)
    if _check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return found
    body = _digits(digits[:-1], key, "card")
    return _refilled(found, body + _check_digit(body))


def _phone(found: str, key: bytes) -> str:
    code = re.match(r"\+\d{1,3}(?=\D)|\+\d|", found)[0]
    rest = found[len(code) :]
    digits = re.sub(r"\D", "", rest)
    return code + _refilled(rest, _digits(digits, key, "phone")) if 7 <= len(digits) <= 14 else found


def _ip(found: str, key: bytes) -> str:
    parts = found.split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return found
    value = int.from_bytes(bytes(map(int, parts)), "big")
    shape = list(map(len, parts))

    def same_length(v: int) -> bool:
        return [len(str(x)) for x in v.to_bytes(4, "big")] == shape

    return ".".join(map(str, _walked(value, 1 << 16, 1 << 16, key, "ip", same_length).to_bytes(4, "big")))


def _ssn(found: str, key: bytes) -> str:
    def valid(v: int) -> bool:
        area, group, serial = v // 10**6, v // 10**4 % 100, v % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    value = int(found.replace("-", ""))
    return _refilled(found, str(_walked(value, 10**5, 10**4, key, "ssn", valid)).zfill(9)) if valid(value) else found


def _date(found: str, order: str, key: bytes) -> str:
    """``order`` gives the place of year, month and day, e.g. "dmy"."""
    parts = dict(zip(order, re.split(r"\D", found), strict=True))
    try:
        days = date(*(int(parts[c]) for c in "ymd")).toordinal() - _FIRST_DAY
    except ValueError:
        return found
    if not 0 <= days < _DAYS:
        return found

    def written(v: int) -> list[str]:
        new = date.fromordinal(_FIRST_DAY + v)
        values = {"y": new.year, "m": new.month, "d": new.day}
        return [str(values[c]).zfill(len(parts[c])) for c in order]

    def same_length(v: int) -> bool:
        return v < _DAYS and all(len(w) == len(parts[c]) for w, c in zip(written(v), order, strict=True))

    # 300 * 300 numbers hold all days; the walk passes over the others.
    return _refilled(found, "".join(written(_walked(days, 300, 300, key, f"date {order}", same_length))))


def _email(local: str, key: bytes) -> str:
    """Letters become letters and digits digits; case, dots and other signs stay."""
    return "".join(_email_part(local[i : i + _ADDRESS_SIGNS], key) for i in range(0, len(local), _ADDRESS_SIGNS))


def _email_part(local: str, key: bytes) -> str:
    sizes = [26 if c.isalpha() else 10 for c in local if c.isalnum()]
    half = len(sizes) // 2
    left, right = math.prod(sizes[:half]), math.prod(sizes[half:])
    value = 0
    for c, size in zip((c for c in local if c.isalnum()), sizes, strict=True):
        value = value * size + (ord(c.lower()) - 97 if size == 26 else int(c))
    value = permuted(value, left, right, key, "email" + re.sub("[a-z]", "a", re.sub(r"\d", "0", local.lower())))
    new = []
    for size in reversed(sizes):
        value, digit = divmod(value, size)
        new.append(chr(97 + digit) if size == 26 else str(digit))
    signs = iter(reversed(new))
    return "".join((next(signs).upper() if c.isupper() else next(signs)) if c.isalnum() else c for c in local)


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, found: str, key: bytes) -> str:
    """The replacement of one value that has the form of ``kind``, or the value itself if it isn't valid."""
    if kind == "day":
        orders = ("mdy", "dmy") if "/" in found else ("dmy",)
        return next((new for order in orders if (new := _date(found, order, key)) != found), found)
    if kind == "iso":
        return _date(found, "ymd", key)
    return {"ip": _ip, "ssn": _ssn, "card": _card, "phone": _phone, "plus": _phone, "email": _email}[kind](found, key)


def _readings(text: str, start: int, end: int) -> list[tuple[str, int]]:
    """What a row of digit groups may begin with, as kinds and ends: cards, the longest first, or a phone number."""
    ends, digits = [], 0
    for group in _GROUP.finditer(text, start, end):
        digits += len(group[0])
        if digits >= 13:
            ends.append(group.end())
    # A group that goes on behind a dot more likely begins an address.
    ends.sort(key=lambda e: (text[e : e + 1] == "." and text[e + 1 : e + 2].isdigit(), -e))
    phone = _FIRST_PHONE.match(text, start)
    return [("card", e) for e in ends] + ([("phone", phone.end())] if phone else [])


def _numbers_replaced(text: str, key: bytes) -> tuple[str, int]:
    parts, done, at, replaced = [], 0, 0, 0
    while match := _NUMBERS.search(text, at):
        start, at = match.span()
        row = match.lastgroup == "card"
        for kind, end in _readings(text, start, at) if row else [(match.lastgroup, at)]:
            new = pseudonym(kind, text[start:end], key)
            if new != text[start:end]:
                parts += [text[done:start], new]
                done = at = end
                replaced += 1
                break
        else:
            # The next value may begin with the row's second group.
            at = _GROUP.match(text, start).end() if row else at
    return "".join([*parts, text[done:]]), replaced


def _address_start(text: str, low: int, at: int) -> int:
    """Where the signs before an ``@`` begin that an address may have, at ``low`` or later."""
    width = _ADDRESS_SIGNS
    while True:
        start = max(low, at - width)
        before = text[start:at].rstrip(_LOCAL)
        if before or start == low:
            return start + len(before)
        width *= 2


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with its personal values replaced, and how many were."""
    parts, done, replaced = [], 0, 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = _address_start(text, done, at) if domain else at
        if any(c.isalnum() for c in text[start:at]):
            before, n = _numbers_replaced(text[done:start], key)
            parts += [before, pseudonym("email", text[start:at], key), domain[0]]
            done = domain.end()
            replaced += n + 1
        at = text.find("@", max(done, at + 1))
    rest, n = _numbers_replaced(text[done:], key)
    return "".join([*parts, rest]), replaced + n


def new_key() -> bytes:
    """A secret for one corpus; keep it to get the same pseudonyms again."""
    return secrets.token_bytes(32)


def with_pseudonyms(docs: DataFrame, key: bytes, text: str = "text", count: str | None = None) -> DataFrame:
    """The documents with personal values in ``text`` replaced; ``count`` names a column for their number."""

    @F.pandas_udf(StructType([StructField("text", StringType()), StructField("n", IntegerType())]))
    def replace(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if not isinstance(t, str) else pseudonymised(t, key) for t in texts]
        return pd.DataFrame(rows, columns=["text", "n"])

    send_small_batches(docs.sparkSession)
    found = free_name(docs, "_found")
    out = docs.withColumn(found, replace(F.col(f"`{text}`")))
    columns = [F.col(f"{found}.text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    return out.select(*columns, *([F.col(f"{found}.n").alias(count)] if count else []))


def document_pseudonyms(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """doc_id, text and n_replaced for every document."""
    return with_pseudonyms(docs.select("doc_id", "text"), key or new_key(), count="n_replaced")
