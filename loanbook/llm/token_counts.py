"""Token counts that follow edits: only what an edit touches is encoded again."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.packing import byte_bpe, ranks_file
from loanbook.llm.rows import packed, unpacked, whole_text
from loanbook.sources.tables import read_table

#: Before a single space that follows and precedes other characters, a token always ends.
_SEAM = re.compile(r"(?<=[^\s]) (?=[^\s])")
_LEAF = 400

Count = Callable[[str], int]


def leaves(text: str) -> Iterator[str]:
    """Cut a text at seams into parts of some hundred characters; each holds whole pre-tokens."""
    at = 0
    while at < len(text):
        seam = _SEAM.search(text, at + _LEAF)
        end = seam.start() if seam else len(text)
        yield text[at:end]
        at = end


class SegmentTree:
    """Characters and tokens of the leaves of a text, with the sums of all subtrees.

    Node 1 is the root, nodes 2n and 2n + 1 are the children of n, and the leaves fill
    the second half. ``chars`` and ``tokens`` are plain lists, so that a tree is stored
    beside its document as two arrays.
    """

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, text: str, count: Count) -> SegmentTree:
        parts = list(leaves(text))
        return cls.over([len(p) for p in parts], [count(p) for p in parts])

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> SegmentTree:
        half = 1 << max(0, len(chars) - 1).bit_length()
        sums = []
        for values in (chars, tokens):
            nodes = [0] * half + values + [0] * (half - len(values))
            for n in range(half - 1, 0, -1):
                nodes[n] = nodes[2 * n] + nodes[2 * n + 1]
            sums.append(nodes)
        return cls(*sums)

    @property
    def half(self) -> int:
        return len(self.chars) // 2

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts; the last one for the end of the text."""
        node, start = 1, 0
        while node < self.half:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Change a leaf and the sums above it."""
        more = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more[0]
            self.tokens[leaf] += more[1]
            leaf //= 2


def edit(text: str, tree: SegmentTree, start: int, end: int, new: str, count: Count) -> tuple[str, int]:
    """Replace ``text[start:end]`` and bring the tree up to date; returns the text and the characters encoded again.

    A seam stands while the characters on both its sides do, so the touched region is
    that of the leaves which hold the edit and one more character on either side of it.
    """
    first, at = tree.leaf_at(max(0, start - 2))
    last, last_at = tree.leaf_at(min(len(text), end + 1))
    stop = last_at + tree.chars[last]
    region = text[at:start] + new + text[end:stop]
    for leaf in range(first + 1, last + 1):
        tree.put(leaf, 0, 0)
    tree.put(first, len(region), count(region))
    return text[:start] + new + text[end:], len(region)


def rebalanced(text: str, tree: SegmentTree, count: Count) -> SegmentTree:
    """The tree itself, or one with new leaves where edits have made a leaf much longer than usual."""
    chars, tokens = tree.chars[tree.half :], tree.tokens[tree.half :]
    if max(chars) <= 16 * _LEAF or len(chars) == 1:
        return tree
    out: list[tuple[int, int]] = []
    for end, size, held in zip(accumulate(chars), chars, tokens, strict=True):
        parts = leaves(text[end - size : end]) if size > 16 * _LEAF else ()
        out += [(len(p), count(p)) for p in parts] or [(size, held)]
    return SegmentTree.over(*map(list, zip(*out, strict=True)))


_TREE = "struct<chars:array<int>,tokens:array<int>>"
_EDITS = "array<struct<start:int,end:int,new:string>>"


def _counter(ranks: str) -> Count:
    encode = byte_bpe(ranks).encode_to_numpy
    return lambda text: encode(text, disallowed_special=()).size


def with_token_trees(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``token_tree``, the segment tree of each text's token counts; its root, the second entry, is the whole.

    A null or empty text has 0 tokens. A column of that name is replaced.
    """
    path = ranks or ranks_file()

    @F.pandas_udf(_TREE)
    def trees(texts: pd.Series) -> pd.DataFrame:
        count = _counter(path)
        built = (SegmentTree.of(text, count) for text in texts)
        return pd.DataFrame([(t.chars, t.tokens) for t in built], columns=["chars", "tokens"], index=texts.index)

    rows = docs.select(packed(docs).alias("row"), trees(whole_text()).alias("tree"))
    return rows.select(*unpacked(docs, "row", token_tree="tree"))


def apply_edits(docs: DataFrame, edits: str = "edits", ranks: str | None = None) -> DataFrame:
    """Apply edits to texts and bring their token trees up to date without encoding the whole texts again.

    ``docs`` has ``text``, its ``token_tree`` and an array of edits (``start``, ``end``,
    ``new``) in characters of the text as it is, in order and without overlap. The edited
    text and tree take the place of the old ones, ``encoded`` tells how many characters
    were encoded, and the edits are kept. Null edits are none.
    """
    path = ranks or ranks_file()

    @F.pandas_udf(f"struct<text:string,tree:{_TREE},encoded:long>")
    def edited(texts: pd.Series, trees: pd.DataFrame, changes: pd.Series) -> pd.DataFrame:
        count, out = _counter(path), []
        for text, chars, tokens, todo in zip(texts, trees["chars"], trees["tokens"], changes, strict=True):
            encoded = 0
            if todo is not None and len(todo):
                tree = SegmentTree(list(map(int, chars)), list(map(int, tokens)))
                for change in reversed(todo):  # from the end, so that the places of the others stay right
                    text, size = edit(text, tree, change["start"], change["end"], change["new"], count)
                    encoded += size
                tree = rebalanced(text, tree, count)
                chars, tokens = tree.chars, tree.tokens
            out.append((text, {"chars": chars, "tokens": tokens}, encoded))
        return pd.DataFrame(out, columns=["text", "tree", "encoded"], index=texts.index)

    rows = docs.select(packed(docs).alias("row"), edited(whole_text(), "token_tree", edits).alias("new"))
    return rows.select(*unpacked(docs, "row", text="new.text", token_tree="new.tree", encoded="new.encoded"))


#: E-mail addresses, network addresses and long numbers, and what stands in for them in training texts.
MASKS = ((r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+", "<email>"), (r"(?<![\w.])\d[\d.-]{6,}\d(?!\w)", "<number>"))


def masking_edits(docs: DataFrame, masks: tuple[tuple[str, str], ...] = MASKS) -> DataFrame:
    """Add ``edits``, which put a fixed word in place of each match of a pattern; earlier patterns go first."""
    forms = [(re.compile(pattern, re.A), new) for pattern, new in masks]

    def find(text: str) -> list[dict]:
        found: list[tuple[int, int, str]] = []
        for form, new in forms:
            spans = [m.span() for m in form.finditer(text)]
            found += [(s, e, new) for s, e in spans if all(e <= a or b <= s for a, b, _ in found)]
        return [{"start": s, "end": e, "new": new} for s, e, new in sorted(found)]

    @F.pandas_udf(_EDITS)
    def edits(texts: pd.Series) -> pd.Series:
        return pd.Series([find(text) for text in texts], index=texts.index, dtype=object)

    rows = docs.select(packed(docs).alias("row"), edits(whole_text()).alias("found"))
    return rows.select(*unpacked(docs, "row", edits="found"))


def token_counts_after_masking(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document before and after addresses and numbers are masked, from counts that follow the edits."""
    docs = masking_edits(with_token_trees(read_table(spark, root, "documents")).withColumnRenamed("token_tree", "before"))
    done = apply_edits(docs.withColumn("token_tree", F.col("before")))
    root_of = {tree: F.col(f"{tree}.tokens")[1].cast("long") for tree in ("before", "token_tree")}
    return done.select(
        "doc_id",
        root_of["before"].alias("n_tokens"),
        F.size("edits").cast("long").alias("n_edits"),
        root_of["token_tree"].alias("n_tokens_masked"),
        F.col("encoded").alias("n_chars_encoded_again"),
    )
