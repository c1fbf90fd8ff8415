"""Replace personal numbers, dates and addresses by keyed pseudonyms."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm import words

ROUNDS = 8

#: Dates are permuted among the days from FIRST_DAY to LAST_DAY.
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

#: What may be personal, in the order it is looked for, each in what the ones
#: before left over: e-mail addresses, dates and IPv4 addresses, then payment
#: cards among runs of digit groups, then North American phone numbers.
MARKED = re.compile(rb"""
    (?P<email>(?<![\w.+%-])[A-Za-z0-9][\w.+%-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
  | (?<![\w.-])(?:
        (?P<date>\d{4}-\d\d-\d\d)(?![\w-])
      | (?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d))
""", re.VERBOSE)
GROUPS = re.compile(rb"(?<![\w.-])\d(?:[ -]?\d){12,}(?![\w-])")
PHONE = re.compile(rb"(?P<phone>(?<![\w.-])(?:\+?1[ .-])?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]))")

#: First digits and lengths that card issuers use, and how cards are grouped.
#: A part of a longer run must have either, or most tables of numbers would
#: hold a part whose check digit fits.
ISSUED = re.compile(rb"4(?:\d{12}|\d{15}|\d{18})|(?:5[1-5]|2[2-7])\d{14}|3[47]\d{13}|3[05689]\d{12,17}|(?:5[0678]|6\d)\d{11,17}")
GROUPED = re.compile(rb"\d{13,19}|\d{4}(?:[ -]\d{4}){2,3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5}")


def permute(value: int, size: int, key: bytes, use: bytes) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network on
    two digits of base ``sqrt(size)``, repeated until the result is in range.
    ``use`` gives every format a permutation of its own."""
    base = 1
    while base * base < size:
        base <<= 1
    while True:
        left, right = divmod(value, base)
        for turn in range(ROUNDS):
            mix = hashlib.blake2b(b"%b %d %d" % (use, turn, right), key=key, digest_size=16).digest()
            left, right = right, (left + int.from_bytes(mix, "big")) % base
        value = left * base + right
        if value < size:
            return value


def _digits(text: bytes, digits: bytes) -> bytes:
    """Put new digits in the places of the old ones."""
    new = iter(digits.decode())
    return re.sub(r"\d", lambda _: next(new), text.decode()).encode()


def luhn_check(digits: str) -> int:
    """The check digit that makes a card number of these digits valid."""
    return -sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def _card(text: bytes, key: bytes) -> bytes | None:
    digits = re.sub(rb"\D", b"", text).decode()
    if luhn_check(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    new = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, b"card%d" % len(digits))).zfill(len(digits) - 1)
    return _digits(text, f"{new}{luhn_check(new)}".encode())


def _phone(text: bytes, key: bytes) -> bytes:
    number = re.sub(rb"\D", b"", text)
    return _digits(text, number[:-10] + b"%010d" % permute(int(number[-10:]), 10 ** 10, key, b"phone"))


def _date(text: bytes, key: bytes) -> bytes | None:
    try:
        day = date.fromisoformat(text.decode())
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    return (FIRST_DAY + timedelta(permute((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, b"date"))).isoformat().encode()


def _address(text: bytes, key: bytes) -> bytes | None:
    parts = [int(x) for x in text.split(b".")]
    if max(parts) > 255:
        return None
    return b".".join(b"%d" % x for x in permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, b"address").to_bytes(4, "big"))


def _email(text: bytes, key: bytes) -> bytes:
    """Permute the letters and digits before the @ as one number whose places
    keep their kind; punctuation and the domain stay."""
    local, domain = text.split(b"@")
    kinds = [(48, 10) if 48 <= c <= 57 else (97, 26) if 97 <= c <= 122 else (65, 26) if 65 <= c <= 90 else None for c in local]
    value, size = 0, 1
    for c, kind in zip(local, kinds):
        if kind:
            value, size = value * kind[1] + c - kind[0], size * kind[1]
    value = permute(value, size, key, b"email" + re.sub(rb"[a-z]", b"a", re.sub(rb"[A-Z]", b"A", re.sub(rb"\d", b"0", local))))
    out = bytearray(local)
    for i in range(len(out) - 1, -1, -1):
        if kinds[i]:
            value, place = divmod(value, kinds[i][1])
            out[i] = kinds[i][0] + place
    return bytes(out) + b"@" + domain


_CHANGE: dict[str, Callable[[bytes, bytes], bytes | None]] = {"phone": _phone, "date": _date, "address": _address, "email": _email}

#: Start and end of a value in its text, and what replaces it.
Change = tuple[int, int, bytes]


def _matches(pattern: re.Pattern[bytes], text: bytes, start: int, end: int, key: bytes) -> Iterator[Change]:
    for match in pattern.finditer(text, start, end):
        new = _CHANGE[match.lastgroup](match[0], key)
        if new is not None:
            yield match.start(), match.end(), new


def _cards(text: bytes, start: int, end: int, key: bytes) -> Iterator[Change]:
    """Cards in runs of digit groups. Other numbers may stand next to a card,
    such as its expiry or code, so every part from one group's start to
    another's end is tried; issued numbers come first, then longer ones."""
    for match in GROUPS.finditer(text, start, end):
        groups, found = [m.span() for m in re.finditer(rb"\d+", match[0])], []
        for i, (a, _) in enumerate(groups):
            digits = b""
            for c, b in groups[i:i + 19]:
                digits += match[0][c:b]
                if len(digits) > 19:
                    break
                issued, part = ISSUED.fullmatch(digits) is not None, match[0][a:b]
                if len(digits) > 12 and (issued or part == match[0] or GROUPED.fullmatch(part)) and (new := _card(part, key)):
                    found.append((not issued, -len(digits), a, b, new))
        taken = bytearray(len(match[0]))
        for _, _, a, b, new in sorted(found):
            if not any(taken[a:b]):
                taken[a:b] = b"\1" * (b - a)
                yield match.start() + a, match.start() + b, new


def pseudonymize(text: bytes, key: bytes) -> tuple[bytes, int]:
    """The text with its valid personal values permuted, and their number."""
    done: list[Change] = []
    for find in (partial(_matches, MARKED), _cards, partial(_matches, PHONE)):
        gaps = zip([0, *(b for _, b, _ in done)], [*(a for a, _, _ in done), len(text)])
        done = sorted(done + [change for a, b in gaps for change in find(text, a, b, key)])
    kept = [text[a:b] for a, b in zip([0, *(b for _, b, _ in done)], [*(a for a, _, _ in done), len(text)])]
    return b"".join(chain(*zip(kept, (new for _, _, new in done)), kept[-1:])), len(done)


def hide_personal_values(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace personal values by pseudonyms of the same format.

    Covered are card numbers with a valid check digit, phone numbers, real ISO
    dates, IPv4 addresses and the names in e-mail addresses. Each is permuted
    within its format by ``key``: equal values stay equal in all documents,
    different ones different, and the holder of the key can undo it. Numbers
    that fail validation stay as they are.

    Returns ``doc_id, text, n_replaced`` per row. A null text stays null with
    none replaced. Rows are independent, so copies and null ids are kept.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            done = [pseudonymize(part.text(i), key) for i in range(len(part.ids))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.ids, pa.int64(), from_pandas=True),
                 pa.array([None if empty else text.decode() for (text, _), empty in zip(done, part.extra["missing"])], pa.string()),
                 pa.array(np.array([n for _, n in done], np.int64))], names=["doc_id", "text", "n_replaced"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.isnull("text").alias("missing"))
            .mapInArrow(read, "doc_id long, text string, n_replaced long"))
