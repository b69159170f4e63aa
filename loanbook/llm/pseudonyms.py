"""Pseudonyms for personal data that keep its format, by keyed permutations within the format."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from bisect import bisect, insort
from collections.abc import Callable, Iterable, Iterator
from math import prod

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.rows import packed, unpacked, whole_text
from loanbook.sources.tables import read_table

_ROUNDS = 8
_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def feistel(left: int, right: int, sizes: tuple[int, int], key: bytes, tweak: str) -> tuple[int, int]:
    """A keyed permutation of pairs below ``sizes``: halves take turns in shifting each other."""
    for i in range(_ROUNDS):
        other = left if i % 2 else right
        mixed = hashlib.blake2b(f"{tweak}:{i}:{other}".encode(), key=key, digest_size=16).digest()
        shift = int.from_bytes(mixed, "big")
        if i % 2:
            right = (right + shift) % sizes[1]
        else:
            left = (left + shift) % sizes[0]
    return left, right


def permute(values: list[int], radix: list[int], key: bytes, tweak: str) -> list[int]:
    """A keyed permutation of digit strings in which each digit keeps its radix."""
    half = len(values) // 2
    sizes = prod(radix[:half]), prod(radix[half:])

    def number(digits: list[int], bases: list[int]) -> int:
        total = 0
        for digit, base in zip(digits, bases, strict=True):
            total = total * base + digit
        return total

    def digits(total: int, bases: list[int]) -> list[int]:
        out = []
        for base in reversed(bases):
            total, digit = divmod(total, base)
            out.append(digit)
        return out[::-1]

    pair = feistel(number(values[:half], radix[:half]), number(values[half:], radix[half:]), sizes, key, tweak)
    return digits(pair[0], radix[:half]) + digits(pair[1], radix[half:])


def permute_text(text: str, key: bytes, tweak: str) -> str:
    """Digits become digits and ASCII letters become letters of their case; all else stays."""
    kinds = [next((k for k in (_DIGITS, _LOWER, _UPPER) if c in k), "") for c in text]
    at = [i for i, kind in enumerate(kinds) if kind]
    new = permute([kinds[i].index(text[i]) for i in at], [len(kinds[i]) for i in at], key, tweak)
    out = list(text)
    for i, value in zip(at, new, strict=True):
        out[i] = kinds[i][value]
    return "".join(out)


def check_digit(digits: str) -> str:
    """The last digit of a payment card number (Luhn)."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or check_digit(digits[:-1]) != digits[-1]:
        return None
    new = permute_text(digits[:-1], key, "card")
    rest = iter(new + check_digit(new))
    return re.sub(r"\d", lambda _: next(rest), text)


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    country = len(digits) - 10 if len(digits) > 10 else 0
    rest = iter(digits[:country] + permute_text(digits[country:], key, "phone"))
    return re.sub(r"\d", lambda _: next(rest), text)


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    return ".".join(map(str, permute(parts, [256] * 4, key, "ip"))) if max(parts) < 256 else None


def _mail(text: str, key: bytes) -> str | None:
    name, _, host = text.rpartition("@")
    site, dot, top = host.rpartition(".")
    return f"{permute_text(name, key, 'mail')}@{permute_text(site, key, 'site')}{dot}{top}"


def _mod_97(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _bank(text: str, key: bytes) -> str | None:
    """An IBAN: country and length stay, and the check digits are made to fit."""
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _mod_97(plain[4:] + plain[:4]) != 1:
        return None
    new = permute_text(plain[4:], key, "iban")
    rest = iter(f"{plain[:2]}{98 - _mod_97(new + plain[:2] + '00'):02d}{new}")
    return re.sub(r"\S", lambda _: next(rest), text)


#: Gregorian dates repeat after 400 years of 146,097 days, which is 189 times 773.
_EPOCH, _CYCLE = dt.date(1800, 1, 1), (189, 773)


def _date(text: str, key: bytes) -> str | None:
    mark = re.sub(r"\d", "", text)[0]
    parts = text.split(mark)
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 1, 0)
    year, month, day = (int(parts[i]) for i in order)
    if month > 12 and day <= 12:
        order, month, day = (2, 0, 1), day, month
    try:
        days = (dt.date(year, month, day) - _EPOCH).days
    except ValueError:
        return None
    if not 0 <= days < _CYCLE[0] * _CYCLE[1]:
        return None
    left, right = feistel(*divmod(days, _CYCLE[1]), _CYCLE, key, "date")
    new = _EPOCH + dt.timedelta(left * _CYCLE[1] + right)
    out = parts[:]
    for i, number in zip(order, (new.year, new.month, new.day), strict=True):
        out[i] = str(number).zfill(len(parts[i]))
    return mark.join(out)


#: Each kind of personal data, those tried first on top: its form, and the permutation, which also validates it.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"(?<![\w.+-])[\w.+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", _mail),
    "iban": (
        r"\b[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{1,4}\b)++)\b",
        _bank,
    ),
    "ip": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)", _address),
    "card": (r"(?<!\d)\d(?:[\x20-]?\d){12,}+", _card),
    "ssn": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", lambda text, key: permute_text(text, key, "ssn")),
    "date": (r"(?<![\d./-])(?:\d{4}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2\d{4})(?!\d|[./-]\d)", _date),
    "phone": (
        r"(?<![\d.])(?:(?:\+\d{1,3}[\x20.-]?)?(?:\(\d{2,4}\)\x20?|\d{2,4}[\x20.-])\d{3,4}[\x20.-]\d{3,4}|\+\d{8,15})(?!\d)",
        _phone,
    ),
}
_FORMS = {kind: re.compile(form, re.A) for kind, (form, _) in KINDS.items()}
_DIGIT = re.compile("[0-9]")
_GROUP = re.compile("[A-Z0-9]+")

#: How card numbers are usually grouped, if at all.
_CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4)}


def _card_runs(text: str) -> list[tuple[int, int]]:
    """Runs of whole digit groups as long as a card number: those grouped as usual first, then longer ones.

    Other numbers may stand beside a card number, so that the groups of ``text`` needn't all
    belong to it. A run in an unusual form is none if it holds a date or a social security number.
    """
    groups = [m.span() for m in _GROUP.finditer(text)]
    runs = []
    for i, (start, _) in enumerate(groups):
        sizes: tuple[int, ...] = ()
        for first, end in groups[i : i + 19]:
            sizes += (end - first,)
            digits = sum(sizes)
            if digits > 19:
                break
            usual = len(sizes) == 1 or sizes in _CARD_GROUPS
            if digits >= 13 and (usual or not any(_FORMS[k].search(text[start:end]) for k in ("date", "ssn"))):
                runs.append((not usual, -digits, start, end))
    return [(start, end) for *_, start, end in sorted(runs)]


def _bank_runs(text: str) -> Iterator[tuple[int, int]]:
    """Runs of groups in the form of an IBAN, longest first, as words in capitals or numbers may follow it."""
    groups = [m.span() for m in _GROUP.finditer(text)]
    for i, (start, end) in enumerate(groups):
        if re.match(r"[A-Z]{2}\d{2}", text[start:end]):
            last = i + 1
            while last < min(len(groups), i + 9) and groups[last - 1][1] - groups[last - 1][0] == 4:
                last += 1
            yield from ((start, stop) for _, stop in reversed(groups[i:last]))


#: Where to look for values within a match that may hold more than one value.
_RUNS: dict[str, Callable[[str], Iterable[tuple[int, int]]]] = {"iban": _bank_runs, "card": _card_runs}


def pseudonymise(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with all valid personal data permuted, and how many values of each kind it held."""
    found: list[tuple[int, int, str]] = []
    counts: dict[str, int] = {}
    for kind, form in _FORMS.items():
        if ("@" not in text) if kind == "email" else not _DIGIT.search(text):
            continue
        for match in form.finditer(text):
            runs = _RUNS[kind](match[0]) if kind in _RUNS else [(0, len(match[0]))]
            for start, end in ((match.start() + a, match.start() + b) for a, b in runs):
                place = bisect(found, (start, end, ""))
                if (place and found[place - 1][1] > start) or (place < len(found) and found[place][0] < end):
                    continue
                new = KINDS[kind][1](text[start:end], key)
                if new is not None:
                    insort(found, (start, end, new))
                    counts[kind] = counts.get(kind, 0) + 1
    parts, at = [], 0
    for start, end, new in found:
        parts += [text[at:start], new]
        at = end
    return "".join(parts) + text[at:], counts


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` by pseudonyms of the same format.

    E-mail addresses, IBANs, IPv4 addresses, payment card numbers (Luhn), US social
    security numbers, dates from 1800 to 2199 and phone numbers are validated and then
    permuted under ``key`` within their format: digits stay digits, check digits fit, and
    dates stay dates. Equal values get equal pseudonyms in all documents, whatever marks
    separate their parts, and different values get different ones. Numbers that don't
    validate stay. A null text becomes an empty one.

    Returns the columns of ``docs``, with ``text`` changed, and ``replaced``, the number
    of values by kind, in place of a column of that name.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, replaced map<string,int>")
    def change(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            done = [pseudonymise(text, secret) for text in batch]
            yield pd.DataFrame(done, columns=["text", "replaced"], index=batch.index)

    rows = docs.select(packed(docs).alias("row"), change(whole_text()).alias("new"))
    return rows.select(*unpacked(docs, "row", text="new.text", replaced="new.replaced"))


def private_data_masked(spark: SparkSession, root: str, key: str = "set a secret key in production") -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms, and how many values of each kind went."""
    return pseudonymise_documents(read_table(spark, root, "documents"), key).select("doc_id", "text", "replaced")
