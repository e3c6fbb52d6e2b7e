"""Pseudonyms for personal data that keep its format.

Mail addresses, phone, card, account and social security numbers, network
addresses and dates are found by pattern and checked (checksums, number plans,
the calendar). Each valid one is replaced by another valid one of its format: a
keyed Feistel network permutes the numbers of that format, so equal values get
equal pseudonyms in all documents, different values different ones, and only
the key leads back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.storage import table

# Spark hides settings with "secret" in their name in its logs.
KEY_SETTING = "spark.scorewright.pseudonyms.secret"

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY

FOUND = re.compile(
    r"""
      (?P<mail>(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}(?!\w))
    | (?P<iban>(?<!\w)[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w))
    | (?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d))
    | (?P<date>(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\w/-]|\.\d))
    | (?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
    | (?P<phone>(?<![\w+])(?:\+?1[\x20.-]?)?(?:\(\d{3}\)\x20?|\d{3}[\x20.-])\d{3}[\x20.-]\d{4}(?![\w-]))
    | (?P<card>(?<![\w-])\d(?:[\x20-]?\d){12,18}(?![\w-]))
    | (?P<abroad>(?<![\w+])\+[2-9](?:[\x20.-]?\d){7,14}(?!\w))
    """,
    re.VERBOSE | re.ASCII,
)
# Inside a longer run of digit groups: a card may follow a hyphen there, but must be
# grouped as on cards, or tables of small numbers would be full of chance cards.
INNER_CARD = re.compile(r"(?P<card>\d(?:[\x20-]?\d){12,18}(?![\w-]))", re.ASCII)
CARD_GROUPS = re.compile(r"(?:\d{4,}[\x20-])*\d+", re.ASCII)


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of range(size): a Feistel network, walked until it lands inside."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for r in range(ROUNDS):
            drawn = hashlib.blake2b(f"{kind}:{size}:{r}:{right}".encode(), key=key).digest()
            left, right = right, left ^ (int.from_bytes(drawn, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in shape)


def luhn(digits: str) -> int:
    """The check digit that belongs after ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _letters(text: str, key: bytes, kind: str) -> str:
    """Permute the ASCII letters and digits of a text, each within its kind and case."""
    value, size = 0, 1
    for c in text.lower():
        base = 10 if c.isdigit() else 26 if c.isalpha() else 1
        value, size = value * base + (int(c) if base == 10 else ord(c) - 97 if base == 26 else 0), size * base
    value, out = permute(value, size, key, f"{kind}:{re.sub('[a-z]', 'a', re.sub('[0-9]', '0', text.lower()))}"), []
    for c in reversed(text):
        base = 10 if c.isdigit() else 26 if c.isalpha() else 1
        value, at = divmod(value, base)
        new = str(at) if base == 10 else chr(97 + at) if base == 26 else c
        out.append(new.upper() if c.isupper() else new)
    return "".join(reversed(out))


def _mail(text: str, key: bytes) -> str:
    """All but the top-level domain changes."""
    name, top = text.rsplit(".", 1)
    return f"{_letters(name, key, 'mail')}.{top}"


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    account = _letters(plain[4:], key, "iban")
    new = iter(f"{plain[:2]}{98 - number(account + plain[:2] + '00') % 97:02d}{account}")
    return "".join(c if c == " " else next(new) for c in text)


def _address(text: str, key: bytes) -> str | None:
    """IPv4 addresses but those of the machine itself; every part keeps its number of digits."""
    parts = text.split(".")
    ranges = [range(1 if i == 0 else 0, 10) if len(p) == 1 else range(10, 100) if len(p) == 2 else range(100, 256) for i, p in enumerate(parts)]
    if any(int(p) not in r for p, r in zip(parts, ranges)) or parts[0] == "127":
        return None
    value, size = 0, 1
    for p, r in zip(parts, ranges):
        value, size = value * len(r) + int(p) - r[0], size * len(r)
    while True:
        value = permute(value, size, key, "address" + "".join(str(len(p)) for p in parts))
        rest, out = value, []
        for r in reversed(ranges):
            rest, at = divmod(rest, len(r))
            out.append(str(r[at]))
        if out[-1] != "127":
            return ".".join(reversed(out))


def _date(text: str, key: bytes) -> str | None:
    """Days from 1900 to 2099; with slashes, a first number over 12 is the day."""
    numbers = [int(n) for n in re.split(r"\D", text)]
    order = (0, 1, 2) if "-" in text else (2, 1, 0) if "." in text or numbers[0] > 12 else (2, 0, 1)
    try:
        day = datetime.date(*[numbers[i] for i in order]).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    new = datetime.date.fromordinal(permute(day, DAYS, key, "date") + FIRST_DAY)
    if "/" in text:
        return f"{new:%d/%m/%Y}" if order == (2, 1, 0) else f"{new:%m/%d/%Y}"
    return f"{new:%Y-%m-%d}" if "-" in text else f"{new:%d.%m.%Y}"


def _social(text: str, key: bytes) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    area -= 1 + (area > 666)
    value = permute((area * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, "social")
    value, serial = divmod(value, 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _phone(text: str, key: bytes) -> str:
    """Ten-digit national numbers; a country code stays."""
    digits = re.sub(r"\D", "", text)
    return _refill(text, f"{digits[:-10]}{permute(int(digits[-10:]), 10**10, key, 'phone'):010d}")


def _card(text: str, key: bytes) -> str | None:
    """The first digit, which names the network, stays."""
    digits = re.sub(r"\D", "", text)
    if digits[0] not in "23456" or luhn(digits[:-1]) != int(digits[-1]):
        return None
    n = len(digits) - 2
    body = f"{digits[0]}{permute(int(digits[1:-1]), 10**n, key, 'card'):0{n}d}"
    return _refill(text, f"{body}{luhn(body)}")


def _abroad(text: str, key: bytes) -> str | None:
    """International numbers of 8 to 15 digits; the first two stay."""
    digits = re.sub(r"\D", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    n = len(digits) - 2
    return _refill(text, f"{digits[:2]}{permute(int(digits[2:]), 10**n, key, 'abroad'):0{n}d}")


KINDS = {"mail": _mail, "iban": _iban, "address": _address, "date": _date, "social": _social, "phone": _phone, "card": _card, "abroad": _abroad}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of a value that was found as ``kind``, or None if it isn't valid."""
    return KINDS[kind](text, key)


def _leading_card(run: str, inner: bool, key: bytes) -> str | None:
    """The pseudonym of the longest valid card made of the first digit groups of ``run``."""
    for stop in [len(run), *sorted((m.start() for m in re.finditer("[ -]", run)), reverse=True)]:
        part = run[:stop]
        if sum(map(str.isdigit, part)) < 13:
            return None
        if (stop == len(run) and not inner) or CARD_GROUPS.fullmatch(part):
            if new := pseudonym("card", part, key):
                return new
    return None


def pseudonymise_text(text: str | None, key: bytes) -> str | None:
    """``text`` with its valid values replaced.

    Other numbers may stand next to a card. If a run of digit groups is no card,
    its first groups are tried, and then what starts at its later groups.
    """
    if text is None or not re.search("[0-9@]", text):
        return text
    out, done, at, tried = [], 0, 0, 0
    while m := (at < tried and (FOUND.match(text, at) or INNER_CARD.match(text, at))) or FOUND.search(text, at):
        start, at = m.span()
        if m.lastgroup == "card":
            new = _leading_card(m[0], start < tried, key)
            tried = max(tried, at)
            at = start + len(new) if new else min(at, start + re.match("[0-9]+", m[0]).end() + 1)
        else:
            new = pseudonym(m.lastgroup, m[0], key)
        if new:
            out += [text[done:start], new]
            done = at
    return "".join(out) + text[done:]


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns stay.

    Texts keep their length, but for one-digit days and months, which get two
    digits. Null texts stay null and empty ones empty; values that fail their
    check stay as they are.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("string")
    def replaced(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([pseudonymise_text(t, secret) for t in part], dtype=object)

    return docs.withColumn("text", replaced(F.col("text").cast("string")))


def session_key(spark: SparkSession) -> str:
    """The secret key that the session's configuration names, else a random one that lasts as long as the session.

    Set KEY_SETTING to get the same pseudonyms again in another session.
    """
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def document_pseudonyms(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """The documents of a corpus with pseudonyms for personal data, by default under the session's key."""
    return pseudonymise(table(spark, folder, "documents"), key or session_key(spark))
