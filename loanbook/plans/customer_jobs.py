"""Customer-level jobs: exposure totals, average rates, exposure rank, relationship length, cross-sell,
segments and offset linkage. Every measure is attached to each account row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import customers as cu
from loanbook.operators.accounts import is_deposit
from loanbook.operators import regulatory as reg
from loanbook.operators.credit import pd_from_score
from loanbook.plans import core
from loanbook.plans import sqltext as q
from loanbook.sources import tables as tb

KEYS = ["RunTimestamp", "AccountID"]
PRODUCT_GROUP = ["product_table", "RunTimestamp", "CustomerID"]
_BASE = ["RunTimestamp", "AccountID", "AccountType", "AccountSource", "CustomerID", "AccountBalance", "CreditScore"]


def _accounts_with_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Every account row with TotalAccountExposure on loans (NULL on deposits)."""
    loans = core.loan_core(spark, root, core.PARAMS).select(*_BASE, "product_table", "TotalAccountExposure")
    deps = tb.deposits(spark, root, columns=_BASE, with_table=True) \
        .withColumn("TotalAccountExposure", F.lit(None).cast("double"))
    return loans.unionByName(deps)


def customer_exposure_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's balance total and account-exposure total within a product and run, on every account row."""
    df = cu.customer_exposure(_accounts_with_exposure(spark, root), PRODUCT_GROUP)
    return df.select(*KEYS, "AccountType", "CustomerID", "TotalCustomerExposure", "TotalGroupExposure",
                     "TotalBusinessGroupExposure", "group_accounts")


_TAE_CTE = f"WITH {q.loan_core_cte()}" + f""",
a AS (SELECT product_table, RunTimestamp, AccountID, AccountType, AccountSource, CustomerID, AccountBalance, CreditScore,
             Available + abs(AccountBalance) + AccountBalance * AdvancePct AS TAE FROM lc
      UNION ALL
      SELECT product_table, RunTimestamp, AccountID, AccountType, AccountSource, CustomerID, AccountBalance, CreditScore,
             NULL::DOUBLE AS TAE FROM {q.DEPOSITS}),
t AS (SELECT *, sum(AccountBalance) OVER w AS TotalCustomerExposure,
             CASE WHEN AccountType LIKE '%Deposit%' THEN NULL ELSE sum(TAE) OVER w END AS TotalGroupExposure,
             CASE WHEN AccountType LIKE '%Deposit%' THEN NULL WHEN AccountSource = 'BBK' THEN sum(TAE) OVER w ELSE 0.0 END
                  AS TotalBusinessGroupExposure,
             count(*) OVER w AS group_accounts
      FROM a WINDOW w AS (PARTITION BY product_table, RunTimestamp, CustomerID))
"""

CUSTOMER_EXPOSURE_TOTALS_SQL = _TAE_CTE + """
SELECT RunTimestamp, AccountID, AccountType, CustomerID, TotalCustomerExposure, TotalGroupExposure,
       TotalBusinessGroupExposure, group_accounts FROM t
"""


def customer_average_rates(spark: SparkSession, root: str) -> DataFrame:
    """Mean interest, base, add-on and basis rates of each customer within a product and run."""
    df = tb.products(spark, root, columns=["RunTimestamp", "AccountID", "CustomerID", "InterestRate"], with_table=True)
    df = tb.attach(df, tb.side(spark, root, "ftp_inputs", ["BaseRate", "AddonRate", "BasisCost"]))
    df = cu.customer_average_rates(df, PRODUCT_GROUP)
    return df.select(*KEYS, "CustomerID", "AverageInterestRate", "AverageBaseRate", "AverageAddonRate",
                     "AverageBasisCost")


CUSTOMER_AVERAGE_RATES_SQL = f"""
SELECT RunTimestamp, AccountID, CustomerID, avg(InterestRate) OVER w AS AverageInterestRate,
       avg(BaseRate) OVER w AS AverageBaseRate, avg(AddonRate) OVER w AS AverageAddonRate,
       avg(BasisCost) OVER w AS AverageBasisCost
FROM {q.PRODUCTS} a
LEFT JOIN (SELECT DISTINCT RunTimestamp, AccountID, BaseRate, AddonRate, BasisCost FROM ftp_inputs) f USING (RunTimestamp, AccountID)
WINDOW w AS (PARTITION BY product_table, RunTimestamp, CustomerID)
"""


def customer_exposure_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each loan within its customer's loans of the same product and run, by exposure, largest first."""
    df = core.loan_core(spark, root, core.PARAMS).select(*KEYS, "CustomerID", "product_table", "TotalAccountExposure")
    df = cu.attach_group_measures(df, PRODUCT_GROUP, {"group_size": F.count(F.lit(1))})
    df = cu.exposure_rank(df, PRODUCT_GROUP)
    return df.select(*KEYS, "CustomerID", "GroupExposureRank", "group_size")


CUSTOMER_EXPOSURE_RANK_SQL = f"WITH {q.loan_core_cte()}" + """,
a AS (SELECT *, Available + abs(AccountBalance) + AccountBalance * AdvancePct AS TAE FROM lc)
SELECT RunTimestamp, AccountID, CustomerID,
       CAST(rank() OVER (PARTITION BY product_table, RunTimestamp, CustomerID ORDER BY TAE DESC NULLS LAST) AS INTEGER)
           AS GroupExposureRank,
       count(*) OVER (PARTITION BY product_table, RunTimestamp, CustomerID) AS group_size
FROM a
"""


def customer_relationship_length(spark: SparkSession, root: str) -> DataFrame:
    """Years since each customer's earliest account opened, across all products of the run."""
    df = tb.products(spark, root, columns=["RunTimestamp", "AccountID", "CustomerID", "DateOfPortfolio",
                                           "DateOfOrigination"])
    df = cu.relationship_length(df)
    return df.select(*KEYS, "CustomerID", "first_origination", "RelationshipLengthYears")


CUSTOMER_RELATIONSHIP_LENGTH_SQL = f"""
WITH a AS (SELECT *, min(DateOfOrigination) OVER (PARTITION BY RunTimestamp, CustomerID) AS first_origination FROM {q.PRODUCTS})
SELECT RunTimestamp, AccountID, CustomerID, first_origination,
       CASE WHEN first_origination IS NULL THEN 0.0
            ELSE round_even(datediff('day', first_origination, DateOfPortfolio) / 365.0, 2) END AS RelationshipLengthYears
FROM a
"""


def cross_sell_flags(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose customer holds more than one account in the run, counting all products."""
    df = tb.products(spark, root, columns=["RunTimestamp", "AccountID", "CustomerID", "AccountType"])
    df = cu.cross_sell(df)
    return df.select(*KEYS, "CustomerID", "customer_accounts", "products_held", "CrossSellFlag")


CROSS_SELL_FLAGS_SQL = f"""
WITH p AS (SELECT * FROM {q.PRODUCTS}),
c AS (SELECT RunTimestamp, CustomerID, count(DISTINCT AccountID) AS customer_accounts,
             CAST(count(DISTINCT AccountType) AS INTEGER) AS products_held
      FROM p GROUP BY RunTimestamp, CustomerID)
SELECT p.RunTimestamp, p.AccountID, p.CustomerID, c.customer_accounts, c.products_held,
       CASE WHEN c.customer_accounts > 1 THEN 'Y' ELSE 'N' END AS CrossSellFlag
FROM p LEFT JOIN c ON p.RunTimestamp = c.RunTimestamp AND p.CustomerID IS NOT DISTINCT FROM c.CustomerID
"""


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customer tier, risk segment and size-based advanced asset class and sub-class of every account."""
    df = cu.customer_exposure(_accounts_with_exposure(spark, root), PRODUCT_GROUP)
    df = reg.customer_segments(df.withColumn("PD", pd_from_score()))
    loan = ~is_deposit()
    df = df.withColumns({"AssetClassAdvanced": F.when(loan, reg.size_class("TotalCustomerExposure")),
                         "ExposureSubClass": F.when(loan, reg.size_class("TotalBusinessGroupExposure"))})
    return df.select(*KEYS, "CustomerTier", "CustomerRiskSegment", "AssetClassAdvanced", "ExposureSubClass")


def _size(col: str) -> str:
    return (f"CASE WHEN {col} > 5000000 THEN 'General Corporate - Other' WHEN {col} > 1500000 "
            f"THEN 'General Corporate - SME Corporate' ELSE 'General Corporate - SME Retail' END")


CUSTOMER_SEGMENTS_SQL = _TAE_CTE + f"""
SELECT RunTimestamp, AccountID,
       CASE WHEN TotalCustomerExposure > 5000000 THEN 'Platinum' WHEN TotalCustomerExposure > 1500000 THEN 'Gold'
            WHEN TotalCustomerExposure > 500000 THEN 'Silver' ELSE 'Bronze' END AS CustomerTier,
       CASE WHEN {q.PD} > 0.25 THEN 'High' WHEN {q.PD} > 0.10 THEN 'Medium' ELSE 'Low' END AS CustomerRiskSegment,
       CASE WHEN AccountType LIKE '%Deposit%' THEN NULL ELSE {_size('TotalCustomerExposure')} END AS AssetClassAdvanced,
       CASE WHEN AccountType LIKE '%Deposit%' THEN NULL ELSE {_size('TotalBusinessGroupExposure')} END AS ExposureSubClass
FROM t
"""


def offset_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Each offset loan linked to its customer's deposit and each deposit to its customer's offset loan, per run."""
    cols = ["RunTimestamp", "AccountID", "AccountType", "CustomerID", "AccountBalance"]
    offsets = tb.products(spark, root, ["retail_loans"], columns=cols + ["OffsetFlag"]) \
        .where(F.col("OffsetFlag") == "Y").drop("OffsetFlag")
    deps = tb.deposits(spark, root, columns=cols)
    return cu.link_offsets(offsets, deps)


OFFSET_LINKAGE_SQL = f"""
WITH o AS (SELECT DISTINCT RunTimestamp, AccountID, AccountType, CustomerID, AccountBalance FROM retail_loans WHERE OffsetFlag = 'Y'),
d AS (SELECT RunTimestamp, AccountID, AccountType, CustomerID, AccountBalance FROM {q.DEPOSITS}),
fo AS (SELECT RunTimestamp, CustomerID, min(AccountID) AS linked_account, arg_min_null(AccountBalance, AccountID) AS linked_balance
       FROM o GROUP BY 1, 2),
fd AS (SELECT RunTimestamp, CustomerID, min(AccountID) AS linked_account, arg_min_null(AccountBalance, AccountID) AS linked_balance
       FROM d GROUP BY 1, 2)
SELECT o.RunTimestamp, o.AccountID, o.AccountType, o.CustomerID, fd.linked_account, fd.linked_balance
FROM o LEFT JOIN fd ON o.RunTimestamp = fd.RunTimestamp AND o.CustomerID = fd.CustomerID
UNION ALL
SELECT d.RunTimestamp, d.AccountID, d.AccountType, d.CustomerID, fo.linked_account, fo.linked_balance
FROM d LEFT JOIN fo ON d.RunTimestamp = fo.RunTimestamp AND d.CustomerID = fo.CustomerID
"""
