"""Customer-level measures attached to every account row.

Customer totals are computed with ``groupBy`` (partial aggregation before the
shuffle, so a custodial customer holding a tenth of all rows costs one small
partial row per task). They are dealt out once more before they are joined back,
so that both sides of the join are plain shuffles and AQE can split the hot
customer's rows. Windows over a customer would instead sort all of them in one task.

A customer group is ``(RunTimestamp, CustomerID)``, plus ``product_table`` in the
warehouse profile, whose windows stay within one product. The run is part of
every group, so stacked runs never mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.accounts import is_deposit


def attach_group_measures(df: DataFrame, group: Sequence[str], measures: dict) -> DataFrame:
    """Aggregate ``measures`` per group and join them back to every row of the group.

    Without ``rebalance``, the join would reuse the partitioning of the aggregation, and
    Spark could not split a group that holds a large part of the rows."""
    group = list(group)
    agg = df.groupBy(*group).agg(*[expr.alias(name) for name, expr in measures.items()]).hint("rebalance")
    return df.join(agg, on=group, how="left")


def customer_exposure(df: DataFrame, group: Sequence[str] = ("product_table", "RunTimestamp", "CustomerID")) -> DataFrame:
    """TotalCustomerExposure (sum of balances), TotalGroupExposure (sum of TotalAccountExposure, loans only),
    TotalBusinessGroupExposure (the group exposure on BBK rows, else 0) and group_accounts."""
    df = attach_group_measures(df, group, {
        "TotalCustomerExposure": F.sum("AccountBalance"),
        "__tge": F.sum("TotalAccountExposure"),
        "group_accounts": F.count("AccountID"),
    })
    dep = is_deposit()
    return df.withColumns({
        "TotalGroupExposure": F.when(~dep, F.col("__tge")),
        "TotalBusinessGroupExposure": F.when(~dep, F.when(F.col("AccountSource") == "BBK", F.col("__tge"))
                                             .otherwise(F.lit(0.0))),
    }).drop("__tge")


def customer_average_rates(df: DataFrame, group: Sequence[str] = ("product_table", "RunTimestamp", "CustomerID"),
                           profile: str = "sql") -> DataFrame:
    """Mean interest, base, add-on and basis rates over the customer group (NULLs skipped).
    sql loans repeat the first as AverageInterestRateWindow; frame has only the first."""
    measures = {"AverageInterestRate": F.avg("InterestRate")}
    if profile == "sql":
        measures.update({"AverageBaseRate": F.avg("BaseRate"), "AverageAddonRate": F.avg("AddonRate"),
                         "AverageBasisCost": F.avg("BasisCost")})
    return attach_group_measures(df, group, measures)


def value_ranks(counts: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Ranks of values within a group, largest first and NULL last, from one row per (group, value) with its count ``n``.

    Adds ``rank``, 1 plus the number of rows with a larger value, and ``dense_rank``, 1 plus the number of such
    values. Values are first counted in coarse steps of about 4%, at most some thousands in a group; running sums
    over these give where each step begins, and only the values of one step are sorted together. A customer of any
    size is so ranked in many tasks, and equal values cost one row however many there are.
    """
    group = list(group)
    coarse = F.signum(value) * F.floor(F.log2(F.abs(F.col(value)) + 1) * 16)
    stepped = counts.withColumn("__step", coarse)
    before = Window.partitionBy(*group).orderBy(F.desc_nulls_last("__step")).rowsBetween(Window.unboundedPreceding, -1)
    steps = stepped.groupBy(*group, "__step").agg(F.sum("n").alias("__rows"), F.count(F.lit(1)).alias("__values"))
    steps = steps.select(*[F.col(g).alias(f"__g_{g}") for g in group], F.col("__step").alias("__g_step"),
                         *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("__rows", "__values")])
    inside = Window.partitionBy(*group, "__step").orderBy(F.desc_nulls_last(value))
    larger = F.coalesce(F.sum("n").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = stepped.withColumns({"__larger": larger, "__nth": F.row_number().over(inside)})
    same = [F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in group] + [F.col("__step").eqNullSafe(F.col("__g_step"))]
    return ranked.join(steps, same).select(
        *counts.columns, (F.col("__rows_before") + F.col("__larger") + 1).cast("int").alias("rank"),
        (F.col("__values_before") + F.col("__nth")).cast("int").alias("dense_rank"))


def attach_by_value(df: DataFrame, found: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Join what was found for each (group, value) to the rows of that group and value, NULL ones included."""
    keys = [*group, value]
    found = found.withColumnsRenamed({k: f"__k_{k}" for k in keys})
    return df.join(found, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys], "left").drop(*[f"__k_{k}" for k in keys])


def exposure_rank(df: DataFrame, group: Sequence[str] = ("product_table", "RunTimestamp", "CustomerID"),
                  profile: str = "sql") -> DataFrame:
    """GroupExposureRank by TotalAccountExposure, largest first, NULLs last.

    sql ranks with gaps (1 + the number of strictly larger exposures); frame uses a dense rank.
    """
    counts = df.groupBy(*group, "TotalAccountExposure").agg(F.count(F.lit(1)).alias("n"))
    ranks = value_ranks(counts, group, "TotalAccountExposure")
    rank = F.col("rank" if profile == "sql" else "dense_rank").alias("GroupExposureRank")
    return attach_by_value(df, ranks.select(*group, "TotalAccountExposure", rank), group, "TotalAccountExposure")


def relationship_length(df: DataFrame, group: Sequence[str] = ("RunTimestamp", "CustomerID")) -> DataFrame:
    """first_origination: the customer's earliest opening date in the run, across all products;
    RelationshipLengthYears = days from it to the portfolio date / 365, rounded half-even to 2
    places, 0 when unknown."""
    return relationship_years(attach_group_measures(df, group, relationship_measures()))


def relationship_measures() -> dict:
    return {"first_origination": F.min("DateOfOrigination")}


def relationship_years(df: DataFrame) -> DataFrame:
    """RelationshipLengthYears from first_origination, see ``relationship_length``."""
    years = F.bround(F.datediff("DateOfPortfolio", "first_origination") / 365.0, 2)
    return df.withColumn("RelationshipLengthYears",
                         F.when(F.col("first_origination").isNull(), F.lit(0.0)).otherwise(years))


def cross_sell(df: DataFrame, group: Sequence[str] = ("RunTimestamp", "CustomerID")) -> DataFrame:
    """customer_accounts (distinct accounts of the customer in the run, all products), products_held and
    CrossSellFlag 'Y' when the customer holds more than one account."""
    return cross_sell_flag(attach_group_measures(df, group, cross_sell_measures()))


def cross_sell_measures() -> dict:
    return {"customer_accounts": F.count_distinct("AccountID"),
            "products_held": F.count_distinct("AccountType").cast("int")}


def cross_sell_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("CrossSellFlag", F.when(F.col("customer_accounts") > 1, "Y").otherwise("N"))


def link_offsets(offset_loans: DataFrame, deposits: DataFrame) -> DataFrame:
    """Pair offset loans with the same customer's deposits within a run.

    Each side is reduced to its smallest AccountID per (run, customer) with
    ``min_by`` (partial aggregation, so a hot customer is no bottleneck), then
    joined to the other side on the customer. Output: every offset loan and every
    deposit with linked_account and linked_balance, NULL without a match.
    """
    key = ["RunTimestamp", "CustomerID"]

    def firsts(d: DataFrame) -> DataFrame:
        return d.groupBy(*key).agg(
            F.min("AccountID").alias("linked_account"),
            F.min_by("AccountBalance", "AccountID").alias("linked_balance")).hint("rebalance")

    cols = ["RunTimestamp", "AccountID", "AccountType", "CustomerID"]
    loans_out = offset_loans.select(*cols).join(firsts(deposits), on=key, how="left")
    deps_out = deposits.select(*cols).join(firsts(offset_loans), on=key, how="left")
    out = loans_out.unionByName(deps_out)
    return out.select(*cols, "linked_account", "linked_balance")
