"""Hard negatives: rows of another label that score almost as high as an anchor's positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.rows import row_count_blocks
from loanbook.session import checkpoint_dir

_STEPS = 256
_LARGEST = float(1 << 18)  # of a component: inner products of up to 1,024 of them still fit 64 bits
_SCORES = 1 << 21  # scores that a task holds at once
_KEY = "anchor_id long, score long, positive boolean, vec_id long"
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable(vectors: DataFrame) -> DataFrame:
    """Labelled rows as ``vec_id``, ``label``, ``width`` and ``steps``, the components in steps of 1/256, rounded down.

    Rows with a null id, label, vector or component or a non-finite component are left out.
    Repeated rows count once; of different rows of one id the smallest stays.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    steps = F.transform(x, lambda v: F.floor(F.greatest(F.least(v, F.lit(_LARGEST)), F.lit(-_LARGEST)) * _STEPS))
    rows = vectors.where(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), F.size(x).alias("width"), steps.alias("steps"))).alias("one")
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "one.*")


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point, which is faster, as long as that is exact."""
    top = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    if top < 1 << 53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


def _first(scores: np.ndarray, fits: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the ``n`` highest scores of each row where ``fits``, ties to the first column."""
    n = min(n, scores.shape[1])
    if not n:
        return np.zeros(0, int), np.zeros(0, int)
    masked = np.where(fits, scores, np.iinfo(np.int64).min)
    least = np.partition(masked, -n, axis=1)[:, -n, None]
    above = masked > least
    level = fits & (masked == least)
    room = n - above.sum(axis=1, keepdims=True)
    return np.nonzero(above & fits | level & (np.cumsum(level, axis=1) <= room))


def meet_in_blocks(rows: DataFrame, anchors: DataFrame, block: int, pick: Callable) -> DataFrame:
    """Score every anchor against every row of its width, in blocks, and keep what ``pick`` chooses in each block.

    ``pick`` gets the scores of some anchors, the rows of the block in order of ``vec_id``
    and the anchors, and returns places (anchor, row).
    """
    down, across = row_count_blocks(rows, block), row_count_blocks(anchors, block)

    def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return table.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own)).select("*", every)

    def meet(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "score": [], "vec_id": []}, dtype=np.int64)]
        if len(held) and len(asking):
            held = held.sort_values("vec_id", ignore_index=True)
            width, ids = int(held["width"].iloc[0]), held["vec_id"].to_numpy()
            table = np.concatenate(held["steps"].to_numpy()).reshape(len(held), width)
            step = max(1, _SCORES // len(held))
            for at in range(0, len(asking), step):
                part = asking.iloc[at : at + step].reset_index(drop=True)
                scores = _scores(np.concatenate(part["steps"].to_numpy()).reshape(len(part), width), table)
                anchor, row = pick(scores, held, part)
                own = part["vec_id"].to_numpy()[anchor]
                found.append(pd.DataFrame({"anchor_id": own, "score": scores[anchor, row], "vec_id": ids[row]}))
        return pd.concat(found, ignore_index=True)

    keys = ["down", "across", "width"]
    sides = dealt(rows, "down", down, "across", across), dealt(anchors, "across", across, "down", down)
    pairs = sides[0].groupBy(keys).cogroup(sides[1].groupBy(keys))
    return pairs.applyInPandas(meet, "anchor_id long, score long, vec_id long")


def ordered_by_anchor(pairs: DataFrame) -> DataFrame:
    """Bring the pairs of each anchor together by a shuffle that sorts them by (anchor, descending score, id) on the way.

    Of equal scores, positives come first.
    """
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = "anchor_id", F.desc("score"), F.desc("positive"), "vec_id"
    return pairs.select("anchor_id", "score", "positive", "vec_id").repartition(parts, "anchor_id").sortWithinPartitions(*order)


def _first_of_each(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The first ``n`` pairs of each anchor of a sorted stream."""
    anchor, seen = None, 0
    for batch in batches:
        keep = []
        for own in batch["anchor_id"].to_pylist():
            anchor, seen = own, seen + 1 if own == anchor else 1
            keep.append(seen <= n)
        yield batch.filter(pa.array(keep, pa.bool_()))


def windows(pairs: Iterator[tuple[int, int, bool, int]], n: int, low: int, high: int) -> Iterator[tuple]:
    """Hard negatives from one sorted stream of pairs (anchor, score, whether positive, id).

    A positive opens a window of scores below its own. Each negative that then passes goes
    to every open window it lies in; full and passed windows close. So only the open
    windows of one anchor are held, not its pairs.
    """
    anchor, open_ = None, []
    for own, score, positive, vec_id in pairs:
        if own != anchor:
            anchor, open_ = own, []
        if positive:
            open_.append([vec_id, score, 0])
            continue
        open_ = [w for w in open_ if w[2] < n and low * w[1] <= 100 * score]
        for window in open_:
            if 100 * score <= high * window[1]:
                window[2] += 1
                yield own, window[0], window[2], vec_id, window[1], score


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, block: int = 8192
) -> DataFrame:
    """Negatives whose score is ``low`` to ``high`` percent of a positive's, for each anchor and positive.

    Both tables have ``vec_id``, ``label`` and ``embedding``. Scores are inner products of the
    vectors in steps of 1/256. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores, and the first ``negatives`` rows of other labels within a
    positive's window are returned, highest first, ties to smaller ids: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Anchors meet all rows in blocks, once for the positives and once for the negatives, and
    from each block only the pairs that can count go on: up to 5 positives, then up to 10
    negatives a positive. ``usable`` says which rows take part; vectors of different lengths
    don't meet. A positive of a negative score has no negatives, as its window is empty.
    Components beyond 2**18 count as that. Anchors without positives return nothing.
    """
    if not 0 <= low <= high <= 100:
        raise ValueError("low and high must be percentages in order")
    checkpoint_dir(vectors.sparkSession)
    rows, asked = (usable(table).checkpoint() for table in (vectors, anchors))

    def near(scores: np.ndarray, held: pd.DataFrame, asking: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        same = asking["label"].to_numpy()[:, None] == held["label"].to_numpy()
        return _first(scores, same & (asking["vec_id"].to_numpy()[:, None] != held["vec_id"].to_numpy()), positives)

    def hard(scores: np.ndarray, held: pd.DataFrame, asking: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        other = asking["label"].to_numpy()[:, None] != held["label"].to_numpy()
        wanted = np.zeros(scores.shape, bool)
        bounds = np.full((len(asking), positives), -1)  # no score lies in the window of a negative one
        for i, own in enumerate(asking["positive_scores"]):
            bounds[i, : len(own)] = own
        for own in bounds.T[:, :, None]:
            fits = other & (low * own <= 100 * scores) & (100 * scores <= high * own)
            wanted[_first(scores, fits, negatives)] = True
        return np.nonzero(wanted)

    close = meet_in_blocks(rows, asked, block, near).withColumn("positive", F.lit(True))
    first = ordered_by_anchor(close).mapInArrow(lambda batches: _first_of_each(batches, positives), _KEY).checkpoint()
    scores = first.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positive_scores"))
    below = meet_in_blocks(rows, asked.join(scores, "vec_id"), block, hard).withColumn("positive", F.lit(False))

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = windows(stream, negatives, low, high)
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = [part.split()[0] for part in _FOUND.split(", ")]
        while part := [row for row, _ in zip(found, range(1 << 14), strict=False)]:
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*part, strict=True), kinds, strict=True)], names)

    return ordered_by_anchor(first.unionByName(below)).mapInArrow(mine, _FOUND)
