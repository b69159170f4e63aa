"""Account-level jobs: product checks, rates, tenor, repayments, LVR, balances, arrears, grades,
pricing, liquidity, projections, side-input attachment and storage-type profiling.

Each job takes a session and a warehouse folder and returns a DataFrame; the
``*_SQL`` constants state the same result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import accounts as acc
from loanbook.operators import credit as cr
from loanbook.operators import regulatory as reg
from loanbook.plans import core
from loanbook.plans import sqltext as q
from loanbook.sources import tables as tb

KEYS = ["RunTimestamp", "AccountID"]


def product_classification(spark: SparkSession, root: str) -> DataFrame:
    """Loan-or-deposit type, source system and account number derived from the product name, and whether the
    delivered source and number agree."""
    df = tb.products(spark, root, columns=["RunTimestamp", "AccountID", "AccountType", "AccountSource", "NumberID"])
    return acc.classify_product(df).select(*KEYS, "AccountType", "TypeOfAccount", "DerivedSource",
                                           "DerivedNumberID", "consistent")


PRODUCT_CLASSIFICATION_SQL = f"""
WITH p AS (SELECT *, CASE WHEN AccountType LIKE '%Business%' THEN 'BBK' ELSE 'RTE' END AS DerivedSource FROM {q.PRODUCTS})
SELECT RunTimestamp, AccountID, AccountType,
       CASE WHEN AccountType LIKE '%Deposit%' THEN 'Deposit' ELSE 'Loan' END AS TypeOfAccount,
       DerivedSource, CAST(AccountID AS VARCHAR) || DerivedSource AS DerivedNumberID,
       coalesce(AccountSource = DerivedSource AND NumberID = CAST(AccountID AS VARCHAR) || DerivedSource, false) AS consistent
FROM p
"""


def account_rates(spark: SparkSession, root: str) -> DataFrame:
    """Annual, daily and simple monthly rates and the rate bucket of every account (warehouse profile)."""
    df = tb.products(spark, root, columns=["RunTimestamp", "AccountID", "InterestRate"])
    df = acc.rate_bucket(acc.periodic_rates(df, acc.SQL), acc.SQL)
    return df.select(*KEYS, "AnnualRate", "DailyRate", "MonthlyRate", "RateBucket")


ACCOUNT_RATES_SQL = f"""
SELECT RunTimestamp, AccountID, InterestRate / 100.0 AS AnnualRate, (InterestRate / 100.0) / 365.0 AS DailyRate,
       (InterestRate / 100.0) / 12.0 AS MonthlyRate,
       CASE WHEN InterestRate <= 2 THEN '<=2%' WHEN InterestRate <= 4 THEN '2-4%' WHEN InterestRate <= 6 THEN '4-6%'
            WHEN InterestRate <= 8 THEN '6-8%' ELSE '>8%' END AS RateBucket
FROM {q.PRODUCTS}
"""


def loan_tenor(spark: SparkSession, root: str) -> DataFrame:
    """Day counts, remaining term in 30-day months, seasoning, tenor, vintage and relationship length of loans."""
    df = tb.loans(spark, root)
    df = acc.relationship_years(acc.vintage(acc.tenor_fields(df, acc.SQL), acc.SQL))
    return df.select(*KEYS, "DaysSinceOrigination", "DaysSinceSettlement", "DaysUntilMaturity", "DayOfMonth", "Term",
                     "SeasoningMonths", "TenorYears", "Vintage", "RelationshipLengthYears")


LOAN_TENOR_SQL = f"""
SELECT RunTimestamp, AccountID,
       CAST(datediff('day', DateOfOrigination, DateOfPortfolio) AS INTEGER) AS DaysSinceOrigination,
       CAST(datediff('day', DateOfSettlement, DateOfPortfolio) AS INTEGER) AS DaysSinceSettlement,
       CAST(datediff('day', DateOfPortfolio, DateOfMaturity) AS INTEGER) AS DaysUntilMaturity,
       CAST(day(DateOfPortfolio) AS INTEGER) AS DayOfMonth, {q.TERM} AS Term,
       datediff('day', DateOfSettlement, DateOfPortfolio) / 30.0 AS SeasoningMonths, {q.TERM} / 12.0 AS TenorYears,
       CAST(year(DateOfPortfolio) * 100 + month(DateOfPortfolio) AS INTEGER) AS Vintage,
       CAST(year(DateOfPortfolio) - year(DateOfOrigination) AS INTEGER) AS RelationshipLengthYears
FROM {q.LOANS}
"""


def loan_repayments(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled monthly repayment by amortisation type, with interest-only and bullet flags (warehouse profile)."""
    df = tb.loans(spark, root)
    df = acc.repayments(acc.periodic_rates(acc.tenor_fields(df, acc.SQL), acc.SQL), acc.SQL)
    return df.select(*KEYS, "Term", "MonthlyRepayment", "IOFlag", "BulletFlag")


LOAN_REPAYMENTS_SQL = f"""
WITH t AS (SELECT *, {q.TERM} AS n, (InterestRate / 100.0) / 12.0 AS r FROM {q.LOANS})
SELECT RunTimestamp, AccountID, n AS Term,
       CASE WHEN AmortizationType = 'P&I' THEN {q.div('AccountBalance * r * power(1 + r, n)', 'power(1 + r, n) - 1')}
            WHEN AmortizationType = 'InterestOnly' THEN AccountBalance * r ELSE 0.0 END AS MonthlyRepayment,
       CASE WHEN AmortizationType = 'InterestOnly' THEN 'Y' ELSE 'N' END AS IOFlag,
       CASE WHEN AmortizationType = 'Bullet' THEN 'Y' ELSE 'N' END AS BulletFlag
FROM t
"""


def loan_to_value(spark: SparkSession, root: str) -> DataFrame:
    """Loan-to-value ratio, mortgage-insurance flag, 5% band and LVR source label (warehouse profile)."""
    df = tb.loans(spark, root, columns=["RunTimestamp", "AccountID", "AccountType", "AccountSource",
                                        "AccountBalance", "MarketValue"])
    df = acc.lvr_band(acc.loan_to_value(df, acc.SQL), acc.SQL)
    return df.select(*KEYS, "LVR", "LVRRWA", "LMIFlag", "LVRBand", "LVRSource")


_BANDS = " ".join(f"WHEN LVR * 100 <= {hi} THEN '{label}'" for hi, label in
                  [(int(h), lab) for h, lab in acc.lvr_band_labels()])
LOAN_TO_VALUE_SQL = f"""
WITH t AS (SELECT *, {q.LVR} AS LVR FROM {q.LOANS})
SELECT RunTimestamp, AccountID, LVR, LVR * 100.0 AS LVRRWA, CASE WHEN LVR > 0.80 THEN 'Y' ELSE 'N' END AS LMIFlag,
       CASE {_BANDS} ELSE '>100%' END AS LVRBand,
       CASE WHEN AccountType = 'Retail Loan' THEN '0 - Resi LVR' WHEN AccountSource = 'FWD' THEN '1 - LVR Orig'
            WHEN AccountType = 'Business Loan' THEN '2 - BB CR' ELSE 'Missing' END AS LVRSource
FROM t
"""


def loan_balances(spark: SparkSession, root: str) -> DataFrame:
    """Principal, limit, available balance, advance, cashback, cash collateral, accrued interest and aggregated
    monthly balance of loans, from the extract row and its parameters."""
    df = core.loan_rows(spark, root, core.PARAMS)
    df = acc.tenor_fields(df, acc.SQL)
    df = acc.accrue_interest(acc.apply_percentages(acc.balances(df, acc.SQL), acc.SQL), acc.SQL)
    return df.select(*KEYS, "AccountPrincipal", "Limit", "AvailableBalance", "AdvanceAmount", "CashbackAmount",
                     "AllocatedCashCollateral", "InterestAccrued", "AggregatedMonthlyBalance")


LOAN_BALANCES_SQL = f"""
WITH {q.loan_core_cte()}
SELECT RunTimestamp, AccountID, abs(AccountBalance) AS AccountPrincipal, MarketValue AS "Limit",
       MarketValue - AccountBalance AS AvailableBalance, AccountBalance * AdvancePct AS AdvanceAmount,
       AccountBalance * CashbackPct AS CashbackAmount, C AS AllocatedCashCollateral, IA AS InterestAccrued,
       AccountBalance * day(DateOfPortfolio) AS AggregatedMonthlyBalance
FROM lc
"""


def balance_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every account's balance one month ahead (frame rules, no random noise)."""
    df = tb.products(spark, root, columns=["RunTimestamp", "AccountID", "AccountType", "AccountBalance",
                                           "InterestRate", "AmortizationType", "DateOfPortfolio", "DateOfMaturity"])
    df = tb.attach(df, tb.side(spark, root, "stress_inputs", ["StressScore", "MacroVolatilityIndex"]))
    return acc.project_balance(df).select(*KEYS, "AccountType", "BalanceNextMonth")


def affordability_assessment(spark: SparkSession, root: str) -> DataFrame:
    """Income, loan-to-income, disposable income and affordability flag of each loan holder (frame rules:
    compounding monthly rate, half-even term, repayment on principal)."""
    df = core.loan_rows(spark, root)
    params = tb.side(spark, root, "simulated_parameters", ["DebtServiceRatio"])
    df = tb.attach(df, params)
    df = acc.tenor_fields(df, acc.FRAME)
    df = acc.repayments(acc.periodic_rates(df, acc.FRAME), acc.FRAME)
    df = acc.affordability(df)
    return df.select(*KEYS, "AccountType", "CustomerID", "MonthlyRepayment", "DebtServiceRatio", "MonthlyIncome",
                     "AnnualIncome", "LoanToIncome", "EstimatedLivingExpenses", "NetDisposableIncome",
                     "AffordabilityFlag")


def attach_side_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Pricing, stress, fee and parameter values on every distinct account row, with side-row presence flags."""
    df = tb.products(spark, root, columns=["RunTimestamp", "AccountID", "AccountType"])
    wanted = {"ftp_inputs": (["BaseRate", "AddonRate", "FundingIndex"], "has_ftp"),
              "stress_inputs": (["StressScore", "MacroVolatilityIndex"], "has_stress"),
              "fees_costs": (["FeesCharged"], "has_fees"),
              "simulated_parameters": (["CollateralPct", "CashbackPct"], "has_params")}
    for name, (cols, marker) in wanted.items():
        df = tb.attach(df, tb.side(spark, root, name, cols), marker=marker)
    return df.select(*KEYS, "AccountType", "BaseRate", "AddonRate", "FundingIndex", "StressScore",
                     "MacroVolatilityIndex", "FeesCharged", "CollateralPct", "CashbackPct",
                     "has_ftp", "has_stress", "has_fees", "has_params")


ATTACH_SIDE_INPUTS_SQL = f"""
SELECT a.RunTimestamp, a.AccountID, a.AccountType, f.BaseRate, f.AddonRate, f.FundingIndex, s.StressScore,
       s.MacroVolatilityIndex, c.FeesCharged, p.CollateralPct, p.CashbackPct,
       f.AccountID IS NOT NULL AS has_ftp, s.AccountID IS NOT NULL AS has_stress,
       c.AccountID IS NOT NULL AS has_fees, p.AccountID IS NOT NULL AS has_params
FROM (SELECT DISTINCT RunTimestamp, AccountID, AccountType FROM {q.PRODUCTS}) a
LEFT JOIN (SELECT DISTINCT RunTimestamp, AccountID, BaseRate, AddonRate, FundingIndex FROM ftp_inputs) f USING (RunTimestamp, AccountID)
LEFT JOIN (SELECT DISTINCT RunTimestamp, AccountID, StressScore, MacroVolatilityIndex FROM stress_inputs) s USING (RunTimestamp, AccountID)
LEFT JOIN (SELECT DISTINCT RunTimestamp, AccountID, FeesCharged FROM fees_costs) c USING (RunTimestamp, AccountID)
LEFT JOIN (SELECT DISTINCT RunTimestamp, AccountID, CollateralPct, CashbackPct FROM simulated_parameters) p USING (RunTimestamp, AccountID)
"""


def arrears_status(spark: SparkSession, root: str) -> DataFrame:
    """Arrears bucket, past-due flags and whether an arrears amount is outstanding (warehouse profile)."""
    df = tb.loans(spark, root, columns=["RunTimestamp", "AccountID", "AccountType", "ArrearsDays", "ArrearsAmount"])
    return cr.delinquency(df, acc.SQL).select(*KEYS, "ArrearsBucket", "DPDFlag", "DPDLag", "in_arrears_amount")


ARREARS_STATUS_SQL = f"""
SELECT RunTimestamp, AccountID,
       CASE WHEN ArrearsDays = 0 THEN '0' WHEN ArrearsDays <= 29 THEN '1-29' WHEN ArrearsDays <= 59 THEN '30-59'
            WHEN ArrearsDays <= 89 THEN '60-89' ELSE '90+' END AS ArrearsBucket,
       CASE WHEN ArrearsDays > 0 THEN 'Y' ELSE 'N' END AS DPDFlag,
       CASE WHEN ArrearsDays > 0 THEN 1 ELSE 0 END AS DPDLag,
       coalesce(ArrearsAmount > 0, false) AS in_arrears_amount
FROM {q.LOANS}
"""


def risk_grades(spark: SparkSession, root: str) -> DataFrame:
    """Score-based PD, 1-20 risk grade and risk class of every account."""
    df = tb.products(spark, root, columns=["RunTimestamp", "AccountID", "CreditScore"])
    df = cr.risk_grade(cr.probability_of_default(df))
    return df.select(*KEYS, "PD", "RiskGrade", "RiskClass")


RISK_GRADES_SQL = f"""
WITH g AS (SELECT *, ceil((1000 - CreditScore) / 35.0) AS g FROM {q.PRODUCTS})
SELECT RunTimestamp, AccountID, {q.PD} AS PD, CAST({q.clip('g', 1, 20)} AS INTEGER) AS RiskGrade,
       CASE WHEN g <= 6 THEN 'Low' WHEN g <= 12 THEN 'Medium' ELSE 'High' END AS RiskClass
FROM g
"""


def transfer_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Funds-transfer-pricing rates and spreads of every account (warehouse profile)."""
    df = tb.products(spark, root, columns=["RunTimestamp", "AccountID", "AccountType", "InterestRate"])
    df = tb.attach(df, tb.side(spark, root, "ftp_inputs", ["BaseRate", "AddonRate", "BasisCost", "LiquidityRate",
                                                            "FundingIndex"]))
    df = reg.transfer_pricing(df, acc.SQL).withColumn("LiquidityPremium", F.lit(0.0))
    return df.select(*KEYS, "TransferRate", "TransferSpread", "BasisCalculation", "ExpectedReturn", "IRRCalculation",
                     "FundingCostRate", "LiquidityPremium")


TRANSFER_PRICING_SQL = f"""
SELECT a.RunTimestamp, a.AccountID, BaseRate + AddonRate AS TransferRate, (BaseRate + AddonRate) - InterestRate AS TransferSpread,
       BaseRate - InterestRate AS BasisCalculation, InterestRate - FundingIndex AS ExpectedReturn,
       InterestRate AS IRRCalculation,
       CASE WHEN AccountType LIKE '%Deposit%' THEN NULL ELSE FundingIndex + BasisCost + LiquidityRate END AS FundingCostRate,
       0.0 AS LiquidityPremium
FROM {q.PRODUCTS} a
LEFT JOIN (SELECT DISTINCT RunTimestamp, AccountID, BaseRate, AddonRate, BasisCost, LiquidityRate, FundingIndex FROM ftp_inputs) f
USING (RunTimestamp, AccountID)
"""


def liquidity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Liquidity bucket by remaining term, funding source and stable-funding flag, as staged."""
    df = tb.products(spark, root, columns=["RunTimestamp", "AccountID", "AccountType", "AccountSource",
                                           "AccountBalance", "DateOfPortfolio", "DateOfOrigination",
                                           "DateOfSettlement", "DateOfMaturity"])
    df = acc.tenor_fields(df, acc.SQL).withColumn("AccountPrincipal", F.abs("AccountBalance"))
    return reg.liquidity(df, acc.SQL).select(*KEYS, "Term", "LiquidityBucket", "FundingSource", "StableFundingFlag")


LIQUIDITY_PROFILE_SQL = f"""
WITH t AS (SELECT *, CASE WHEN AccountType LIKE '%Deposit%' THEN 0 ELSE {q.TERM} END AS Term FROM {q.PRODUCTS})
SELECT RunTimestamp, AccountID, Term,
       CASE WHEN Term <= 12 THEN 'Short' WHEN Term <= 36 THEN 'Medium' ELSE 'Long' END AS LiquidityBucket,
       CASE WHEN AccountSource = 'BBK' AND AccountType NOT LIKE '%Deposit%' AND abs(AccountBalance) > 1000000
            THEN 'Wholesale' ELSE 'Retail' END AS FundingSource,
       CASE WHEN AccountType LIKE '%Deposit%' OR Term >= 12 THEN 'Y' ELSE 'N' END AS StableFundingFlag
FROM t
"""


def column_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the eight extracts: type as read, non-NULL and distinct counts, and the compact storage type
    (32-bit where values fit, categorical strings where distinct values are few)."""
    from loanbook.operators.quality import compact_type_profile
    frames = [compact_type_profile(tb.read_table(spark, root, t), t) for t in tb.EXTRACT_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
