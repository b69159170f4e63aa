"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanbook.llm.rows import packed, unpacked, whole_text
from loanbook.session import checkpoint_dir
from loanbook.sources.tables import read_table

#: How byte-level BPE splits a text before merging.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@cache
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a file of ranks; no string in a text counts as a special token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def ranks_file(folder: str | None = None) -> str:
    """The rank file in the tokenizer folder, which TOKENIZER_DIR names unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(docs: DataFrame, capacity: int = 1024, end_id: int = 2, ranks: str | None = None) -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids.

    Each text, null as empty, is followed by ``end_id``. Longer documents are cut so that
    all pieces but the first are full. Returns ``doc_id``, ``piece`` (from 0), ``start``
    (ids before it), ``length`` and ``ids``, little-endian unsigned 32-bit numbers.
    """
    path = ranks or ranks_file()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(path).encode_to_numpy
        for batch in batches:
            out: list[tuple] = []
            size = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode(text.as_py(), disallowed_special=()), np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    out.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                size += len(ids)
                if size > 1 << 21:
                    yield _table(out)
                    out, size = [], 0
            if out:
                yield _table(out)

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()
        names = ["doc_id", "piece", "start", "length", "ids"]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")


def patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """All pairs and triples of lengths (ascending) that fill a sequence exactly, 0 for no third, as rows."""
    has = np.zeros(capacity + 1, bool)
    has[present] = True
    found = []
    for a in present.tolist():
        b = np.arange(a, (capacity - a) // 2 + 1)
        b = b[has[b] & has[capacity - a - b]]
        found.append(np.stack([np.full(len(b), a), b, capacity - a - b], axis=1))
        if 2 * a <= capacity and has[capacity - a]:
            found.append(np.array([[0, a, capacity - a]]))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def fit_repeats(rows: np.ndarray, histogram: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Repeat counts, none negative, whose use of lengths is nearest the histogram in least squares.

    Accelerated projected gradient steps; a pattern takes at most three documents, so the
    matrix of patterns is never laid out.
    """
    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(rows.ravel(), np.repeat(x, 3), len(histogram)) * (np.arange(len(histogram)) > 0)

    norm = np.ones(len(rows))
    for _ in range(12):  # the largest eigenvalue bounds the step
        norm = used(norm)[rows].sum(axis=1)
        top = np.linalg.norm(norm)
        norm /= top
    x = ahead = np.zeros(len(rows))
    pace = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead + (histogram - used(ahead))[rows].sum(axis=1) * 1.0 / (1.05 * top))
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = new + (pace - 1) / next_pace * (new - x), new, next_pace
    return x


def packing_plan(histogram: np.ndarray, capacity: int) -> pd.DataFrame:
    """Where the documents of each length go.

    ``histogram[n]`` is the number of pieces of length n. Patterns of two or three lengths
    that fill a sequence are repeated as a non-negative least-squares fit says, rounded
    so that their sum stays, as far as documents last. Full pieces stand alone. What
    remains is packed best-fit, longest first, equal lengths together. Each row of the
    result places ``count`` documents of a length, from the ``rank``-th on, in as many
    sequences from ``sequence`` on, at ``offset``. Its size depends on ``capacity``, not
    on the number of documents.
    """
    left = histogram.astype(np.int64).copy()
    packs: list[tuple[tuple[int, ...], int]] = []
    if left[capacity]:
        packs.append(((capacity,), int(left[capacity])))
        left[capacity] = 0
    rows = patterns(np.flatnonzero(left), capacity)
    if len(rows):
        order = np.argsort(-rows[:, 2], kind="stable")
        repeats = np.diff(np.floor(np.cumsum(fit_repeats(rows, left.astype(float))[order]) + 0.5), prepend=0)
        for row, count in zip(rows[order][repeats > 0].tolist(), repeats[repeats > 0].tolist(), strict=True):
            lengths = [n for n in row if n]
            count = min(int(count), *[int(left[n]) // lengths.count(n) for n in lengths])
            if count:
                packs.append((tuple(lengths), count))
                for n in lengths:
                    left[n] -= count
    packs += _best_fit(left, capacity)
    rank: dict[int, int] = defaultdict(int)
    plan, sequence = [], 0
    for lengths, count in packs:
        offset = 0
        for n in lengths:
            plan.append((n, rank[n], count, sequence, offset))
            rank[n] += count
            offset += n
        sequence += count
    frame = pd.DataFrame(plan, columns=["length", "rank", "count", "sequence", "offset"], dtype=np.int64)
    return frame.sort_values(["length", "rank"], ignore_index=True)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts: groups of equal sequences are filled together."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    room_left = np.zeros(capacity + 1, bool)
    for n in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[n])
        while todo:
            fits = np.flatnonzero(room_left[n:capacity])
            if len(fits):
                space = int(fits[0]) + n
                lengths, count = room[space].pop()
                room_left[space] = bool(room[space])
            else:
                space, lengths, count = capacity, (), -(-todo // (capacity // n))
            each = min(space // n, todo)
            now = min(count, todo // each)
            if now < count and lengths:
                room[space].append((lengths, count - now))
                room_left[space] = True
            room[space - each * n].append((lengths + (n,) * each, now))
            room_left[space - each * n] = True
            todo -= each * now
    return [pack for packs in room.values() for pack in packs]


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Place pieces in as few sequences of ``capacity`` as the plan needs.

    Adds ``sequence_id`` and ``offset`` to the columns of ``pieces``, which hold
    ``length``; columns of those two names are replaced. Only the counts per length reach
    the driver, and the plan that goes to the tasks is bounded by ``capacity``. Pieces of
    one length are numbered in blocks, so that a frequent length is spread over tasks.
    Pieces whose length is null or less than 1 get no place; one longer than ``capacity``
    is an error.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    row = packed(pieces)
    length = F.greatest(F.coalesce(F.col("length"), F.lit(0)), F.lit(0)).cast("long")
    stored = pieces.select(row.alias("row"), length.alias("size"), F.xxhash64(row).alias("mark")).checkpoint()
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in stored.groupBy("size").count().where(f"size <= {capacity}").collect():
        histogram[size] = count
    total = int(histogram.sum())
    if stored.where(F.col("size") > capacity).limit(1).count():
        raise ValueError(f"a piece is longer than a sequence of {capacity}")
    histogram[0] = 0
    plan = spark.sparkContext.broadcast(packing_plan(histogram, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slots = plan.value
        keys = slots["length"].to_numpy() << 40 | slots["rank"].to_numpy()
        slot = np.searchsorted(keys, size.to_numpy() << 40 | rank.to_numpy(), "right") - 1
        at = slots.iloc[np.maximum(slot, 0)].reset_index(drop=True) if len(slots) else slots.reindex(range(len(size)))
        found = pd.DataFrame({"sequence_id": at["sequence"] + rank - at["rank"], "offset": at["offset"]}, dtype="Int64")
        return found.mask(size < 1)

    salted = stored.withColumn("block", F.pmod("mark", F.lit(1 + isqrt(total))))
    earlier = W.partitionBy("size").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    before = salted.groupBy("size", "block").count().select(
        "size", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    rank = F.row_number().over(W.partitionBy("size", "block").orderBy("mark")) - 1
    return (
        salted.withColumn("rank", rank)
        .join(before, ["size", "block"])
        .withColumn("place", place("size", F.col("rank") + F.col("before")))
        .select(*unpacked(pieces, "row", sequence_id="place.sequence_id", offset="place.offset"))
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, root, "documents"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenise documents and pack them into sequences of 1,024.

    Returns the pieces of ``token_pieces`` with their ids, and ``sequence_id`` and ``offset``. The
    ids of a sequence are those of its pieces in order of ``offset``.
    """
    return pack(token_pieces(docs))
