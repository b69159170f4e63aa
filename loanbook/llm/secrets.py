"""Secrets in documents: known forms, and strings whose characters are too evenly spread for words."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.rows import packed, unpacked, whole_text
from loanbook.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Strings without blanks that are long enough for a window.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Too long for a 64-bit integer.
_LONG_NUMBER = re.compile(r"[0-9]{20,}")

#: Character classes, narrowest first: those that a candidate may consist of, and the bits per
#: character from which on a window of it counts as random.
CLASSES = (
    ("digits", re.compile(r"[0-9]+"), 2.6),
    ("hex", re.compile(r"[0-9a-fA-F]+"), 3.0),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.3),
)

#: Candidates that are no secrets: UUIDs, and numbers, dates and times joined by marks, each short enough for a 64-bit integer.
ALLOWED = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[+/_=-]*[0-9]{1,19}(?:[+/_=-]+[0-9]{1,19})*[+/_=-]*",
)

#: How usual each letter (column) is after another (row) in English, French, German and Spanish words and
#: in names of program code: 5 as in random letters, and 1 more for each doubling.
_PAIRS = """
54775143732658543787843120
30107000230600600210300040
50105009904400700325300010
53129003600303800344402000
85677544833869655987753536
42114311501200510423300001
62107023301303210343310001
75409035603514631456333003
53748541420559843568241102
60002000000000000000000000
00006000100000000010001000
72339510710820611243400060
52008000600020440020200000
75688285634655744669544013
54554630732459443775823100
70005600300400530414200020
00000000000000000000800000
85539144623445632766433033
54747046641452534558501020
74318129803423631756533046
53409422502547543645130701
40007000600000400000000000
40002006500001200210000000
41404100300220332304020000
21003002200102230233001000
32214010201220101122610001
""".split()
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_USUAL = {a + b: int(_PAIRS[i][j]) - 5 for i, a in enumerate(_LETTERS) for j, b in enumerate(_LETTERS)}

_SPANS = "array<struct<kind:string,start:int,end:int>>"


def word_likeness(text: str) -> list[int]:
    """For each character but the first, how far the text up to it reads like words rather than random characters.

    Usual pairs of letters add to it. Unusual ones take from it, and so do changes between
    letters and digits and capitals after small letters. Marks and pairs of digits don't count.
    """

    def step(a: str, b: str) -> int:
        if a.isalpha() and b.isalpha():
            return -3 if a.islower() and b.isupper() else _USUAL[(a + b).lower()]
        return -3 if a.isalnum() and b.isalnum() and a.isalpha() != b.isalpha() else 0

    return list(accumulate((step(a, b) for a, b in pairwise(text)), initial=0))


def random_stretch(text: str, bits: float, window: int = 20, words: Sequence[int] | None = None) -> tuple[int, int] | None:
    """From the first to the last window of so many characters with at least ``bits`` of entropy a character.

    Given ``words``, the ``word_likeness`` of the text, a window counts only if it loses more than 1 a character.
    Counts change by one character in and one out per step, and with them the sum of
    c log c from which the entropy follows.
    """
    weigh = [0.0] + [c * math.log2(c) for c in range(1, window + 2)]
    most = (math.log2(window) - bits) * window + 1e-9
    counts: dict[str, int] = {}
    total, first, last = 0.0, -1, -1
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += weigh[n + 1] - weigh[n]
        counts[c] = n + 1
        if i >= window:
            gone = text[i - window]
            n = counts[gone]
            total += weigh[n - 1] - weigh[n]
            counts[gone] = n - 1
        if i >= window - 1 and total <= most and (words is None or words[i] - words[i - window + 1] < -window):
            first = i - window + 1 if first < 0 else first
            last = i + 1
    return None if first < 0 else (first, last)


def find_secrets(text: str, allowed: re.Pattern[str], window: int = 20) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of a text in order of start, then kind; see ``scan_secrets``."""
    known = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    known += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    known += [("hex", *m.span()) for m in HEX.finditer(text)]
    found = []
    for m in _CANDIDATE.finditer(text):
        if allowed.fullmatch(m[0]) or any(start < m.end() and m.start() < end for _, start, end in known):
            continue
        name, bits = next((name, bits) for name, kind, bits in CLASSES if kind.fullmatch(m[0]))
        start, stretch = m.start(), random_stretch(m[0], bits, window)
        if stretch and name == "base64":
            stretch = random_stretch(m[0], bits, window, word_likeness(m[0]))
        if not stretch and name == "base64" and (number := _LONG_NUMBER.search(m[0])):
            start, stretch = start + number.start(), random_stretch(number[0], CLASSES[0][2], window)
        if stretch:
            found.append(("entropy", start + stretch[0], start + stretch[1]))
    order = {"assign": 0, "access": 1, "hex": 2, "entropy": 3}
    return sorted(known + found, key=lambda s: (s[1], order[s[0]]))


def scan_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, window: int = 20) -> DataFrame:
    """Add ``secrets``, the spans of likely secrets in ``text``, to documents.

    Known forms are assignments to names such as ``password`` (value of 6 characters or
    more), access keys and long hexadecimal strings. Other strings of ``window``
    characters or more count, as kind ``entropy``, where a sliding window over them has
    much Shannon entropy for their character class and doesn't read like words, unless one
    of the ``allowed`` patterns matches the whole string or a known form overlaps it. Starts and
    ends count characters, the end exclusive. A null text is empty and has no spans.
    """
    # A nested repeat of letters backtracks without possessive groups, so each pattern is tried as an atomic one.
    ignore = re.compile("|".join(f"(?>{pattern})" for pattern in allowed) or r"(?!)")

    @F.pandas_udf(_SPANS)
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([find_secrets(text, ignore, window) for text in batch], index=batch.index, dtype=object)

    rows = docs.select(packed(docs).alias("row"), spans(whole_text()).alias("secrets"))
    return rows.select(*unpacked(docs, "row", secrets="secrets"))


def _count(kind: str) -> F.Column:
    return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many secrets of each known form it holds, a digest of their places, and all places."""
    found = scan_secrets(read_table(spark, root, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *[_count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
