"""Reproducible selection, sampling, splits and folds.

Row order comes from an MD5 of the row's key and a seed, so results do not depend
on partitioning and any engine can reproduce them. Every ``order`` here is ascending and total.
Hashes spread evenly, so counts per leading digits tell where a sample ends, and no group
is sorted to find out (``ranking``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.expr import md5_prefix_int
from loanbook.operators.ranking import first_n_within, kth_keys, order_key, position_by_steps


def seeded_hash(*parts: Column | str, seed: int, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the parts and the seed joined by ``sep``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws(sep, *[c.cast("string") for c in cols], F.lit(str(seed))))


def hash_steps(digest: Column) -> list[Column]:
    """Coarse steps of an order that starts with a hexadecimal digest: its first three digits, 4,096 values."""
    return [F.substring(digest, 1, 3)]


def flag_fraction(df: DataFrame, group: Sequence[str], order: Sequence[Column], fraction: float) -> DataFrame:
    """Flag exactly floor(fraction * n) rows of each group, the first in ``order``, which starts with a digest; adds
    position and flagged. Nested: the set flagged for a smaller fraction is inside that for a larger one."""
    pos = position_by_steps(df, group, hash_steps(order[0]), order)
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    out = pos.join(sizes, list(group), "left")
    return out.withColumn("flagged", F.col("position") <= F.floor(F.col("__n") * F.lit(fraction))).drop("__n")


def sample_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int = 5,
                     out: str = "sample_rank") -> DataFrame:
    """Up to n rows of each group, the first in ``order``, numbered from 1."""
    return first_n_within(df, group, order, n, out=out).withColumn(out, F.col(out).cast("int"))


def among_first(df: DataFrame, steps: Sequence[Column], order: Sequence[Column], k: Callable[[Column], Column]) -> Column:
    """Whether a row is among the first k of ``df`` in ``order``; ``k`` gets the row count. Only the k-th row's order
    key reaches the driver."""
    cuts = kth_keys(df, [], steps, order, k)
    found = cuts.first()
    if found is None:
        return F.lit(False)
    cut = [F.lit(found["cut"][f.name]).cast(f.dataType) for f in cuts.schema["cut"].dataType.fields]
    return order_key(order) <= order_key(cut)


def capped_sample(df: DataFrame, order: Sequence[Column], fraction: float = 0.15, cap: int = 200_000) -> DataFrame:
    """k = min(floor(fraction * n), cap) rows first in ``order``, which starts with a digest, when 0 < k < n, else
    every row."""
    def size(n: Column) -> Column:
        k = F.least(F.floor(n * F.lit(fraction)), F.lit(cap))
        return F.when(k > 0, k).otherwise(n)

    return df.where(among_first(df, hash_steps(order[0]), order, size))


def ordered_split(df: DataFrame, steps: Sequence[Column], order: Sequence[Column], train: float = 0.8) -> DataFrame:
    """The first floor(train * n) rows in ``order`` are 'train', the rest 'test'; ``steps`` as in ``ranking``."""
    first = among_first(df, steps, order, lambda n: F.floor(n * F.lit(train)))
    return df.withColumn("split", F.when(first, "train").otherwise("test"))


def holdout_split(df: DataFrame, label: str, order: Sequence[Column], test: float = 0.2) -> DataFrame:
    """Within each label, the first m - floor(test * m) rows in ``order``, which starts with a digest, are 'train', the
    rest 'test'. Labels are classes, so the table of their cuts is small enough to broadcast."""
    cuts = kth_keys(df, [label], hash_steps(order[0]), order, lambda m: m - F.floor(m * F.lit(test)))
    out = df.join(F.broadcast(cuts), label, "left")
    return out.withColumn("split", F.when(order_key(order) <= F.col("cut"), "train").otherwise("test")).drop("cut")


def group_folds(df: DataFrame, group: str, k: int = 5, out: str = "fold") -> DataFrame:
    """fold = (first 8 hex digits of the MD5 of the group key, as an integer) mod k; NULL keys get NULL.
    Every row of a group lands in the same fold."""
    return df.withColumn(out, F.when(F.col(group).isNotNull(),
                                     F.pmod(md5_prefix_int(F.col(group)), F.lit(k)).cast("int")))
