"""Concentration reports: loan-to-value bands, movement between arrears buckets, and capital by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanbook.functions.expr import div, trim_upper
from loanbook.operators import accounts as acc
from loanbook.operators import capital as cap
from loanbook.operators import credit as cr
from loanbook.operators.history import monthly_pairs, snapshots
from loanbook.plans import core
from loanbook.plans.capital_jobs import account_components
from loanbook.sources import tables as tb


def lvr_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How the loans, balances and exposure of each run and product spread over loan-to-value bands."""
    loans = core.loan_core(spark, root, core.PARAMS, through="credit").select(
        "RunTimestamp", "AccountType", "AccountSource", "AccountBalance", "MarketValue", "ExposureAtDefault",
        "TotalAccountExposure")
    banded = acc.lvr_band(acc.loan_to_value(loans, acc.SQL), acc.SQL)
    sums = banded.groupBy("RunTimestamp", "AccountType", "LVRBand").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("LVR").isNull()).alias("unknown_lvr_loans"),
        F.sum("AccountBalance").alias("total_balance"),
        F.sum("ExposureAtDefault").alias("total_ead"),
        F.sum("TotalAccountExposure").alias("total_exposure"))
    product = F.sum("total_balance").over(W.partitionBy("RunTimestamp", "AccountType"))
    return sums.withColumn("balance_share", div("total_balance", product))


def arrears_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """Which share of the loans and balance of each arrears bucket is in which bucket a month later.

    A loan's row for a month is that of the latest run which carries the month; loans
    without a row in both months are left out.
    """
    loans = tb.loans(spark, root, columns=["RunTimestamp", "AccountID", "DateOfPortfolio", "AccountType",
                                           "AccountBalance", "ArrearsDays", "ArrearsAmount"])
    months = cr.delinquency(snapshots(loans), acc.SQL).withColumnRenamed("ArrearsBucket", "bucket")
    moved = monthly_pairs(months, ["bucket", "AccountBalance"]).groupBy(
        "date_from", "date_to", "bucket_from", "bucket_to").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.coalesce("AccountBalance_from", F.lit(0.0))).alias("balance_from"))
    start = W.partitionBy("date_from", "bucket_from")
    return moved.withColumns({"loan_share": F.col("loans") / F.sum("loans").over(start),
                              "balance_share": div("balance_from", F.sum("balance_from").over(start))})


def capital_by_region_scenario(spark: SparkSession, root: str) -> DataFrame:
    """Capital ratios of every run and scenario as if only one region's risk-weighted assets were held.

    The whole capital of a scenario stands against each region. Accounts without a region form one of their own.
    """
    by = ("RunTimestamp", "region")
    components = account_components(spark, root).withColumn("region", trim_upper("GeographicRegion"))
    ratios = cap.capital_measures(cap.portfolio_sums(components, by), tb.read_table(spark, root, "capital_scenarios"), by)
    whole = F.sum("Total_RWA").over(W.partitionBy("RunTimestamp", "scenario"))
    return ratios.select(*by, "scenario", "Total_RWA", "Required_Capital_Amount", "CET1_Ratio", "Tier1_Ratio",
                         "Total_Capital_Ratio", "Leverage_Ratio", div("Total_RWA", whole).alias("rwa_share"))
