"""Positions and ranks within groups that may be very large.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task, so a
hot group (a run, a custodial customer) would be sorted by a single core. Here
rows are range-partitioned on (group, order), which splits a large group across
many partitions; each partition ranks its slice, and each slice adds the row
count of the earlier slices of its group (a small per-(group, partition) table).
Equal keys always land in the same partition, so ties are never split. The
sliced rows are checkpointed to the shared checkpoint folder, so every row keeps
its slice even when tasks are re-run.

Where coarse steps of the order are known beforehand, such as the first digits of a hash,
counts per step replace the range slices: ``position_by_steps`` and ``kth_keys`` sort no
group and write nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.session import checkpoint_dir


def _sort_exprs(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def position_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], out: str = "position",
                    ties: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``group`` in ``order``.

    ``ties="row_number"`` numbers rows (order must be a total order for a
    reproducible result); ``ties="rank"`` gives equal keys the same rank with gaps.
    The work is spread over ``partitions`` range partitions (default: the
    session's shuffle partitions), whatever the size of the largest group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    sort = [F.col(g).asc_nulls_last() for g in group] + _sort_exprs(order)
    pid = "__slice"
    # The slice id must be the same in both branches below, and range bounds are
    # sampled; a reliable checkpoint fixes each row's slice once and cuts lineage.
    checkpoint_dir(spark)
    sliced = df.repartitionByRange(n, *sort).withColumn(pid, F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy(*group, pid).orderBy(*_sort_exprs(order))
    fn = F.row_number() if ties == "row_number" else F.rank()
    local = sliced.withColumn("__local", fn.over(local_w))
    counts = sliced.groupBy(*group, pid).agg(F.count(F.lit(1)).alias("__n"))
    before = (Window.partitionBy(*group) if group else Window).orderBy(pid) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(g).alias(f"__g_{g}") for g in group], F.col(pid).alias("__gp"),
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    cond = [F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in group] + [F.col(pid) == F.col("__gp")]
    joined = local.join(offsets, cond, "inner")
    return joined.select(*df.columns, (F.col("__offset") + F.col("__local")).cast("long").alias(out))


def _step_counts(df: DataFrame, group: Sequence[str], steps: Sequence[Column]) -> tuple[DataFrame, list[str]]:
    """Rows of each group per step, with ``__before``, the rows of its earlier steps, and ``__total``, all its rows."""
    names = [f"__step{i}" for i in range(len(steps))]
    counts = df.select(*group, *[s.alias(n) for s, n in zip(steps, names)]).groupBy(*group, *names) \
        .agg(F.count(F.lit(1)).alias("__n"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumns({"__before": F.coalesce(F.sum("__n").over(earlier), F.lit(0)),
                               "__total": F.sum("__n").over(whole)}), names


def _same(left: DataFrame, right: DataFrame, names: Sequence[str]) -> list[Column]:
    return [left[n].eqNullSafe(right[n]) for n in names]


def position_by_steps(df: DataFrame, group: Sequence[str], steps: Sequence[Column], order: Sequence[Column],
                      out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``group`` in ascending ``order``, a total order.

    ``steps`` are coarse values that never fall along ``order``. A row's position is the count of its group's
    earlier steps and its place within its own step, so only rows of one step are sorted together.
    """
    counts, names = _step_counts(df, group, steps)
    local = df.withColumns(dict(zip(names, steps)))
    local = local.withColumn("__local", F.row_number().over(Window.partitionBy(*group, *names).orderBy(*order)))
    joined = local.join(counts, _same(local, counts, [*group, *names]))
    return joined.select(*[local[c] for c in df.columns], (F.col("__before") + F.col("__local")).cast("long").alias(out))


def kth_keys(df: DataFrame, group: Sequence[str], steps: Sequence[Column], order: Sequence[Column],
             k: Callable[[Column], Column]) -> DataFrame:
    """The order key of each group's k-th row, as a struct ``cut``; ``k`` gets the group's row count.

    Rows up to the k-th are those with ``order_key(order) <= cut``, so a selection needs no positions. Counts per
    step (see ``position_by_steps``) tell the step that holds the row, and only that step is sorted. Groups
    whose k is below 1 or above their row count get no row.
    """
    counts, names = _step_counts(df, group, steps)
    left = k(F.col("__total")) - F.col("__before")
    hit = counts.withColumn("__left", left).where(F.col("__left").between(1, F.col("__n")))
    keys = df.select(*group, *[s.alias(n) for s, n in zip(steps, names)], order_key(order).alias("cut"))
    near = keys.join(hit, _same(keys, hit, [*group, *names])).select(*[keys[g] for g in group], "cut", "__left")
    place = F.row_number().over(Window.partitionBy(*group).orderBy("cut"))
    return near.withColumn("__place", place).where(F.col("__place") == F.col("__left")).select(*group, "cut")


def order_key(order: Sequence[Column]) -> Column:
    """The columns of an ascending order as one comparable value."""
    return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])


def first_n_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int,
                   out: str = "rank", salt_buckets: int = 64, salt_key: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n; for small n.

    Two-phase top-n: the group is first split by a salt (a hash of ``salt_key``,
    or of all order columns) and each piece keeps its own first n; at most
    ``salt_buckets * n`` candidates per group then meet in one window.
    """
    order = _sort_exprs(order)
    salt_src = F.hash(F.col(salt_key)) if salt_key else F.hash(*[F.col(c) for c in df.columns])
    salted = df.withColumn("__salt", F.pmod(salt_src, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    cands = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= n).drop("__r", "__salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return cands.withColumn(out, F.row_number().over(w2)).where(F.col(out) <= n)


def cumulative_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], sums: dict[str, Column],
                      partitions: int | None = None) -> DataFrame:
    """Add running totals: for each name in ``sums``, the sum of its expression over the rows of the group up
    to and including this row in ``order`` (a total order). Computed in range slices like ``position_within``,
    so no group is gathered in one task."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    pid = "__slice"
    base = df.withColumns({f"__v_{k}": v for k, v in sums.items()})
    sort = [F.col(g).asc_nulls_last() for g in group] + _sort_exprs(order)
    checkpoint_dir(spark)
    sliced = base.repartitionByRange(n, *sort).withColumn(pid, F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy(*group, pid).orderBy(*_sort_exprs(order)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumns({f"__l_{k}": F.sum(f"__v_{k}").over(local_w) for k in sums})
    totals = sliced.groupBy(*group, pid).agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in sums])
    before = (Window.partitionBy(*group) if group else Window).orderBy(pid) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, pid, *[F.coalesce(F.sum(f"__t_{k}").over(before), F.lit(0)).alias(f"__o_{k}")
                                           for k in sums])
    offsets = offsets.select(*[F.col(g).alias(f"__g_{g}") for g in group], F.col(pid).alias("__gp"),
                             *[f"__o_{k}" for k in sums])
    cond = [F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in group] + [F.col(pid) == F.col("__gp")]
    joined = local.join(offsets, cond, "inner")
    return joined.select(*df.columns, *[(F.col(f"__o_{k}") + F.col(f"__l_{k}")).alias(k) for k in sums])
