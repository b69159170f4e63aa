"""Nearest neighbours by inner product, found with forests of sorted hash strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanbook.llm.rows import row_count_blocks
from loanbook.session import checkpoint_dir
from loanbook.sources.tables import read_table

_FOUND = "query_id long, vec_id long, score double"


class HashForest:
    """Trees over a block of vectors: in each, the vectors sorted by a long string of hash bits.

    A bit tells on which side of a random plane a vector lies. The planes of a tree are
    orthogonal as far as the dimensions allow, which makes the bits more telling. Vectors
    that share a prefix of their strings are neighbours in the sorted array, so all
    vectors below a node of the tree are one slice of it.
    """

    def __init__(self, vectors: np.ndarray, trees: int, bits: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.bits, width = bits, vectors.shape[1]
        self.planes = [self._planes(rng, width, bits) for _ in range(trees)]
        self.orders, self.strings = [], []
        for planes in self.planes:
            strings = self._strings(vectors, planes)
            order = np.argsort(strings, kind="stable")
            self.orders.append(order)
            self.strings.append(strings[order])
        self.sorted = [vectors[order] for order in self.orders]

    @staticmethod
    def _planes(rng: np.random.Generator, width: int, bits: int) -> np.ndarray:
        sets = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(-(-bits // width))]
        return np.concatenate(sets, axis=1)[:, :bits]

    @staticmethod
    def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        weights = np.int64(1) << np.arange(planes.shape[1] - 1, -1, -1, dtype=np.int64)
        return (vectors @ planes > 0).astype(np.int64) @ weights

    def slices(self, queries: np.ndarray, least: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield (tree, start, end, queries that look there).

        Each query descends to its longest matching prefix in every tree. Then all trees
        ascend together, a bit at a time, until they offer ``least`` candidates between
        them, repeats counted, or all there are.
        """
        strings = [self._strings(queries, planes) for planes in self.planes]
        waiting = np.arange(len(queries))
        for depth in range(self.bits, -1, -1):
            shift = np.int64(self.bits - depth)
            spans = []
            for mine, own in zip(self.strings, strings, strict=True):
                low = own[waiting] >> shift << shift
                high = low + (np.int64(1) << shift)
                spans.append((np.searchsorted(mine, low), np.searchsorted(mine, high)))
            done = sum(end - start for start, end in spans) >= least if depth else np.ones(len(waiting), bool)
            for tree, (start, end) in enumerate(spans):
                for place in np.unique(start[done & (end > start)]):
                    here = done & (start == place) & (end > start)
                    yield tree, int(place), int(end[here][0]), waiting[here]
                if not depth:
                    break  # at the root, one tree has everything
            waiting = waiting[~done]
            if not len(waiting):
                return


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each query, nearest first, ties to the smaller id."""
    order = np.lexsort((vec, -score, query))
    ordered = query[order]
    first = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - first < k]


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
    k: int, trees: int, bits: int, share: float, seed: int,
) -> pd.DataFrame:
    """The ``k`` nearest of a block of vectors for each query, from the candidates of a forest over the block.

    Equal vectors are searched as one. Of each, only the ``k`` + 1 smallest ids can be among the nearest of a query.
    """
    order = np.argsort(ids)
    distinct, group = np.unique(vectors[order], axis=0, return_inverse=True)
    by_group = np.argsort(group.ravel(), kind="stable")
    first = np.searchsorted(group.ravel()[by_group], np.arange(len(distinct) + 1))
    forest = HashForest(distinct.astype(np.float32), trees, bits, seed)
    rough = queries.astype(np.float32)
    keep = k + 8  # more than needed, as the first scores are of single precision and a query may find itself
    pairs: list[np.ndarray] = []
    least = max(max(4, trees) * keep, int(share * len(distinct)))  # even if all trees offer the same, enough are left
    for tree, start, end, who in forest.slices(rough, least):
        scores = rough[who] @ forest.sorted[tree][start:end].T
        if end - start > keep:
            near = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
        else:
            near = np.broadcast_to(np.arange(end - start), scores.shape)
        pairs.append(np.repeat(who, near.shape[1]) * len(distinct) + forest.orders[tree][start + near.ravel()])
    query, vec = np.divmod(np.unique(np.concatenate(pairs)), len(distinct))
    score = np.concatenate(
        [(queries[query[i : i + 65536]] * distinct[vec[i : i + 65536]]).sum(axis=1) for i in range(0, len(query), 65536)]
    )
    best = _best(query, vec, score, keep)
    query, vec, score = query[best], vec[best], score[best]
    copies = np.minimum(first[vec + 1] - first[vec], k + 1)
    nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    found = ids[order[by_group[np.repeat(first[vec], copies) + nth]]]
    query, score = np.repeat(query, copies), np.repeat(score, copies)
    other = query_ids[query] != found
    query, found, score = query[other], found[other], score[other]
    best = _best(query, found, score, k)
    return pd.DataFrame({"query_id": query_ids[query[best]], "vec_id": found[best], "score": score[best]})


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows with an id whose vector has a direction: not null, empty or zero, and all components finite."""
    x = F.col(column).cast("array<double>")
    sound = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long"), x.alias("vector"))
    return rows.where(sound & F.exists(x, lambda v: v != 0) & F.col("vec_id").isNotNull())


def search(
    vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 24, bits: int = 32,
    share: float = 1.2, block: int = 8192, seed: int = 11,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both tables have ``vec_id`` and ``embedding``; a query is held against the vectors of its own length. Vectors lie in blocks of
    about ``block`` rows and queries in blocks of the same size; each pair of blocks is a
    task of its own, which builds a forest over its vectors, looks at ``share`` times as
    many candidates as the block has rows, repeats in several trees counted, and scores
    them exactly. Lower shares are faster and find less; random vectors, whose nearest
    neighbours are hardly nearer than others, need the default for a recall over 0.9.

    A query never finds rows of its own id. Vectors that are null, zero, or hold null or
    non-finite components take no part. Repeated rows of one id and length count once. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties going to smaller ids.
    """
    checkpoint_dir(vectors.sparkSession)
    stored, asked = (
        usable(table).withColumn("width", F.size("vector")).dropDuplicates(["vec_id", "width"]).checkpoint()
        for table in (vectors, queries)
    )
    rows, columns = row_count_blocks(stored, block), row_count_blocks(asked, block)

    def every(count: int, name: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    def own(count: int, name: str) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(name)

    left = stored.select("*", own(rows, "row")).select("*", every(columns, "column"))
    right = asked.select("*", own(columns, "column")).select("*", every(rows, "row"))

    def meet(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if found.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        sides = [(t["vec_id"].to_numpy(), np.stack(t["vector"].to_numpy())) for t in (found, asking)]
        return search_block(*sides[0], *sides[1], k, trees, bits, share, seed)

    keys = ["row", "column", "width"]
    near = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(meet, _FOUND)
    near = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))  # ids with vectors of several lengths
    nearest = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"))
