"""Credit, regulatory and stress jobs over loans and deposits (warehouse profile).

Every job builds on ``core.loan_core`` / ``core.deposit_core`` and joins only the
side extracts its fields need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.credit import stage_of
from loanbook.plans import core
from loanbook.plans import sqltext as q
from loanbook.sources import tables as tb

KEYS = ["RunTimestamp", "AccountID"]
CORE = f"WITH {q.loan_core_cte()}\n"


def exposure_at_default(spark: SparkSession, root: str) -> DataFrame:
    """Exposure at default, net credit exposure, off-balance amounts and total account exposure of loans."""
    df = core.loan_core(spark, root, core.PARAMS, through="credit")
    return df.select(*KEYS, "InterestNotBoughtToAccount", "ExposureAtDefault", "ExposureNetCredit", "OffBalAmount",
                     "CreditConversionFactor", "CreditExposureAmount", "TotalAccountExposure")


EXPOSURE_AT_DEFAULT_SQL = CORE + """
SELECT RunTimestamp, AccountID, AccountBalance - C AS InterestNotBoughtToAccount, EAD AS ExposureAtDefault,
       ENC AS ExposureNetCredit, Available AS OffBalAmount, 1.0 AS CreditConversionFactor,
       Available + AccountBalance * CashbackPct AS CreditExposureAmount,
       Available + abs(AccountBalance) + AccountBalance * AdvancePct AS TotalAccountExposure
FROM lc
"""


def expected_credit_loss(spark: SparkSession, root: str) -> DataFrame:
    """Probability of default, loss given default, exposure at default and expected credit loss of loans."""
    df = core.loan_core(spark, root, core.PARAMS, through="credit")
    return df.select(*KEYS, "PD", "LGD", "ExposureAtDefault", "ExpectedCreditLoss")


EXPECTED_CREDIT_LOSS_SQL = CORE + """
SELECT RunTimestamp, AccountID, PD, LGD, EAD AS ExposureAtDefault, PD * LGD * EAD AS ExpectedCreditLoss FROM lc
"""


def ecl_stage_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Impairment stage from days past due, and the loss, PD and LGD split into per-stage columns."""
    df = core.loan_core(spark, root, core.PARAMS, through="credit")
    return df.select(*KEYS, "StageOfECL", "Stage1ECL", "Stage2ECL", "Stage3ECL", "Stage1PD", "Stage2PD", "Stage3PD",
                     "Stage1LGD", "Stage2LGD", "Stage3LGD")


def _stage_cols() -> str:
    parts = []
    for m, src in (("ECL", "PD * LGD * EAD"), ("PD", "PD"), ("LGD", "LGD")):
        for k in (1, 2, 3):
            parts.append(f"CASE WHEN StageOfECL = {k} THEN {src} ELSE 0.0 END AS Stage{k}{m}")
    return ", ".join(parts)


ECL_STAGE_ALLOCATION_SQL = CORE + f"""
SELECT RunTimestamp, AccountID, StageOfECL, {_stage_cols()} FROM lc
"""


def ecl_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """What is the expected credit loss of the loan book, by run and impairment stage: loans, exposure and loss."""
    df = core.loan_core(spark, root, core.PARAMS, through="credit")
    return (df.groupBy("RunTimestamp", "StageOfECL")
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("ExposureAtDefault").alias("total_ead"),
                 F.sum("ExpectedCreditLoss").alias("total_ecl"),
                 F.count_if(F.col("ExpectedCreditLoss").isNull()).alias("null_ecl_loans")))


ECL_BY_STAGE_SQL = CORE + """
SELECT RunTimestamp, StageOfECL, count(*) AS loans, sum(EAD) AS total_ead, sum(PD * LGD * EAD) AS total_ecl,
       count(*) FILTER (WHERE PD * LGD * EAD IS NULL) AS null_ecl_loans
FROM lc GROUP BY RunTimestamp, StageOfECL
"""


def impairment_classes(spark: SparkSession, root: str) -> DataFrame:
    """Impaired flag, impaired net loss and defaulted exposure class of loans."""
    df = core.loan_core(spark, root, core.PARAMS, through="credit")
    return df.select(*KEYS, "ImpairedFlag", "ImpairedNet", "DefaultedExposureClass")


IMPAIRMENT_CLASSES_SQL = CORE + """
SELECT RunTimestamp, AccountID, CASE WHEN StageOfECL = 3 THEN 'Y' ELSE 'N' END AS ImpairedFlag,
       CASE WHEN StageOfECL = 3 THEN PD * LGD * EAD ELSE 0.0 END AS ImpairedNet,
       CASE WHEN StageOfECL <> 3 THEN NULL
            WHEN coalesce(CollateralCategory = 'Residential Property', false) THEN 'Defaulted Resi Property'
            WHEN coalesce(AccountProvision <> 0 AND AccountBalance - (AccountBalance - C) < 0, false)
                 THEN 'Other Defaulted Property > 0.2'
            ELSE 'Other Defaulted Property < 0.2' END AS DefaultedExposureClass
FROM lc
"""


def default_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stage-3 flag and twelve-month default label for training default models.

    Default12M is 1 at stage 3, or when disposable income is negative with LVR above
    0.85, or when 60+ days past due with loan-to-income above 6. Income follows the
    affordability rules (frame profile); the stage and LVR the warehouse rules.
    """
    from loanbook.operators import accounts as acc
    from loanbook.operators import credit as cr
    df = core.loan_rows(spark, root)
    df = tb.attach(df, tb.side(spark, root, "simulated_parameters", ["DebtServiceRatio"]))
    df = acc.tenor_fields(df, acc.FRAME)
    df = acc.affordability(acc.repayments(acc.periodic_rates(df, acc.FRAME), acc.FRAME))
    df = acc.loan_to_value(df.drop("LVR"), acc.SQL)
    df = df.withColumn("StageOfECL", stage_of())
    return cr.default_labels(df).select(*KEYS, "StageOfECL", "LVR", "NetDisposableIncome", "LoanToIncome",
                                        "ArrearsDays", "Stage3Flag", "Default12M")


def deposit_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Accrued interest, collateral, exposure at default, on-balance exposure, LGD and expected credit loss of
    deposits (warehouse profile)."""
    df = core.deposit_core(spark, root, {"simulated_parameters": ["CollateralPct", "AdvancePct", "CashbackPct"]})
    return df.select(*KEYS, "InterestAccrued", "AllocatedCashCollateral", "InterestNotBoughtToAccount",
                     "ExposureAtDefault", "OnBalanceExposureAmt", "TotalAccountExposure", "LGD", "ExpectedCreditLoss")


DEPOSIT_EXPOSURES_SQL = f"""
WITH d0 AS (SELECT d.*, p.CollateralPct FROM {q.DEPOSITS} d
            LEFT JOIN (SELECT DISTINCT RunTimestamp, AccountID, CollateralPct FROM simulated_parameters) p
            USING (RunTimestamp, AccountID)),
d1 AS (SELECT *, AccountBalance * (InterestRate / 100.0) * (datediff('day', DateOfOrigination, DateOfPortfolio) / 365.0) AS IA,
              AccountBalance * CollateralPct AS C, abs(AccountBalance) AS Pr FROM d0),
d2 AS (SELECT *, IA + AccountBalance - Pr * C - C AS X FROM d1),
d3 AS (SELECT *, CASE WHEN AccountBalance <= 0 THEN 0.0 ELSE {q.floor_at('X', 0.0)} END AS EAD FROM d2)
SELECT RunTimestamp, AccountID, IA AS InterestAccrued, C AS AllocatedCashCollateral, IA - C AS InterestNotBoughtToAccount,
       EAD AS ExposureAtDefault, {q.floor_at('X', 0.0)} AS OnBalanceExposureAmt, Pr AS TotalAccountExposure,
       0.16 AS LGD, {q.PD} * 0.25 * EAD AS ExpectedCreditLoss
FROM d3
"""


def regulatory_classes(spark: SparkSession, root: str) -> DataFrame:
    """Exposure group, regulatory exposure class, industry sector and portfolio segment of loans."""
    df = core.loan_core(spark, root)
    return df.select(*KEYS, "ExposureGroup", "ExposureClass", "RegulatoryAssetClass", "IndustrySector",
                     "PortfolioSegment")


_EXPOSURE_CLASS = """CASE WHEN CollateralCategory = 'Residential Property' AND coalesce(LVR <= 0.8 AND AmortizationType = 'P&I', false)
                 THEN 'Standard Residential Mortgage'
            WHEN CollateralCategory = 'Residential Property' THEN 'Non-standard Residential Mortgage'
            WHEN CollateralCategory IN ('Commercial', 'Agri', 'Dev Finance') AND coalesce(LVR <= 0.6 AND AmortizationType = 'P&I', false)
                 THEN 'Standard Commercial Property'
            WHEN CollateralCategory IN ('Commercial', 'Agri', 'Dev Finance') THEN 'Non-standard Commercial Property'
            WHEN CollateralCategory IN ('PI', 'Other') THEN 'Other Secured Exposure' ELSE 'Unsecured Exposure' END"""

REGULATORY_CLASSES_SQL = f"""
WITH {q.loan_core_cte(params=False)}
SELECT RunTimestamp, AccountID, ExposureGroup, {_EXPOSURE_CLASS} AS ExposureClass, {_EXPOSURE_CLASS} AS RegulatoryAssetClass,
       CASE CollateralCategory WHEN 'Agri' THEN 'AGRI' WHEN 'Commercial' THEN 'COMM' WHEN 'Dev Finance' THEN 'DEVF'
            WHEN 'PI' THEN 'PI' WHEN 'Other' THEN 'OTHER' WHEN 'Residential Property' THEN 'RESI' ELSE 'UNSEC' END AS IndustrySector,
       CASE ExposureGroup WHEN 'RETL' THEN 'Retail Mortgage' WHEN 'COMM' THEN 'Commercial Property'
            WHEN 'RESI' THEN 'Residential Mortgage' WHEN 'CORP' THEN 'Corporate' ELSE 'Other' END AS PortfolioSegment
FROM lc
"""


def risk_weighted_assets(spark: SparkSession, root: str) -> DataFrame:
    """Risk weight, on- and off-balance risk-weighted assets, capital charge and buffer impact of loans."""
    sides = {"simulated_parameters": ["CollateralPct", "AdvancePct", "CashbackPct"],
             "ftp_inputs": ["BaseRate", "AddonRate"]}
    df = core.loan_core(spark, root, sides)
    return df.select(*KEYS, "RiskWeight", "OnBalRWA", "OffBalRWA", "TotalRWA", "CapitalCharge", "CapitalBufferImpact",
                     "RiskWeightedAssetLVR")


RWA_CTE = CORE + """, r AS (SELECT lc.*, f.BaseRate + f.AddonRate AS TransferRate FROM lc
    LEFT JOIN (SELECT DISTINCT RunTimestamp, AccountID, BaseRate, AddonRate FROM ftp_inputs) f USING (RunTimestamp, AccountID)),
r2 AS (SELECT *, EAD * RW AS OnBalRWA, """ + q.floor_at("ENC - TransferRate", 0.0) + """ * RW AS OffBalRWA FROM r),
r3 AS (SELECT *, OnBalRWA + OffBalRWA AS TotalRWA FROM r2)
"""

RISK_WEIGHTED_ASSETS_SQL = RWA_CTE + """
SELECT RunTimestamp, AccountID, RW AS RiskWeight, OnBalRWA, OffBalRWA, TotalRWA, 0.08 * TotalRWA AS CapitalCharge,
       TotalRWA * CASE WHEN ExposureGroup = 'CORP' THEN 0.035 ELSE 0.025 END AS CapitalBufferImpact,
       abs(AccountBalance) * RW AS RiskWeightedAssetLVR
FROM r3
"""


def basel_expected_loss(spark: SparkSession, root: str) -> DataFrame:
    """Regulatory PD, collateral-based regulatory LGD and Basel expected loss of loans."""
    df = core.loan_core(spark, root, core.PARAMS)
    return df.select(*KEYS, "RegulatoryPD", "RegulatoryLGD", "BaselExpectedLoss")


_REG_LGD = """CASE WHEN CollateralCategory = 'Residential Property' AND coalesce(LVR <= 0.8 AND AmortizationType = 'P&I', false) THEN 0.20
            WHEN CollateralCategory = 'Residential Property' THEN 0.35
            WHEN CollateralCategory IN ('Commercial', 'Agri', 'Dev Finance') AND coalesce(LVR <= 0.6 AND AmortizationType = 'P&I', false) THEN 0.45
            ELSE 0.60 END"""

BASEL_EXPECTED_LOSS_SQL = CORE + f"""
SELECT RunTimestamp, AccountID, {q.clip('PD', 0.003, 0.20)} AS RegulatoryPD, {_REG_LGD} AS RegulatoryLGD,
       {q.clip('PD', 0.003, 0.20)} * {_REG_LGD} * EAD AS BaselExpectedLoss
FROM lc
"""


def utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Exposure against limit: utilisation ratio, utilisation bucket and exposure density of loans."""
    df = core.loan_core(spark, root, core.PARAMS)
    return df.select(*KEYS, "EADUtilisation", "UtilisationBucket", "ExposureDensity")


UTILISATION_SQL = CORE + f"""
SELECT RunTimestamp, AccountID, CASE WHEN MarketValue > 0 THEN EAD / MarketValue ELSE 0.0 END AS EADUtilisation,
       CASE WHEN {q.div('EAD', 'MarketValue')} <= 0.25 THEN '<=25%' WHEN {q.div('EAD', 'MarketValue')} <= 0.50 THEN '25-50%'
            WHEN {q.div('EAD', 'MarketValue')} <= 0.75 THEN '50-75%' WHEN {q.div('EAD', 'MarketValue')} <= 1.00 THEN '75-100%'
            ELSE '>100%' END AS UtilisationBucket,
       CASE WHEN EAD > 0 THEN {q.div('EAD', 'abs(AccountBalance)')} END AS ExposureDensity
FROM lc
"""


def raroc(spark: SparkSession, root: str) -> DataFrame:
    """Risk-adjusted return on capital of loans: (interest + fees - expected loss - costs) / capital charge."""
    sides = {"simulated_parameters": ["CollateralPct", "AdvancePct", "CashbackPct"],
             "ftp_inputs": ["BaseRate", "AddonRate"],
             "fees_costs": ["FeesCharged", "FundingCost", "OperationalCost"]}
    return core.loan_core(spark, root, sides).select(*KEYS, "RAROC")


RAROC_SQL = RWA_CTE + f"""
SELECT r3.RunTimestamp, r3.AccountID,
       {q.div('IA + FeesCharged - PD * LGD * EAD - FundingCost - OperationalCost', '0.08 * TotalRWA')} AS RAROC
FROM r3 LEFT JOIN (SELECT DISTINCT RunTimestamp, AccountID, FeesCharged, FundingCost, OperationalCost FROM fees_costs) c
USING (RunTimestamp, AccountID)
"""


def stress_loss(spark: SparkSession, root: str) -> DataFrame:
    """Stressed PD and LGD, severe-scenario flag, stressed loss estimate and withdrawal risk of loans."""
    sides = {"simulated_parameters": ["CollateralPct", "AdvancePct", "CashbackPct"],
             "stress_inputs": ["StressScore", "MacroVolatilityIndex", "WithdrawalHistory"]}
    df = core.loan_core(spark, root, sides)
    return df.select(*KEYS, "StressAdjustedPD", "StressAdjustedLGD", "StressScenarioFlag", "StressLossEstimate",
                     "WithdrawalRisk")


_SPD = q.clip("1.5 * PD + 0.05 * StressScore + 0.05 * MacroVolatilityIndex", 0.001, 0.999)
STRESS_LOSS_SQL = CORE + f"""
SELECT RunTimestamp, AccountID, {_SPD} AS StressAdjustedPD,
       {q.clip('LGD + 0.10 + CASE WHEN LVR > 0.8 THEN 0.05 ELSE 0.0 END', 0.10, 0.90)} AS StressAdjustedLGD,
       CASE WHEN StressScore + MacroVolatilityIndex > 1.2 THEN 'Severe' ELSE 'Base' END AS StressScenarioFlag,
       {_SPD} * {q.clip('LGD + 0.10', 0.10, 0.90)} * EAD AS StressLossEstimate,
       WithdrawalHistory * MacroVolatilityIndex AS WithdrawalRisk
FROM lc LEFT JOIN (SELECT DISTINCT RunTimestamp, AccountID, StressScore, MacroVolatilityIndex, WithdrawalHistory FROM stress_inputs) s
USING (RunTimestamp, AccountID)
"""


def market_shocks(spark: SparkSession, root: str) -> DataFrame:
    """Interest-rate, credit-spread and foreign-exchange shock impacts of loans."""
    df = core.loan_core(spark, root, core.PARAMS)
    return df.select(*KEYS, "InterestRateShockImpact", "CreditSpreadShockImpact", "FXShockImpact")


MARKET_SHOCKS_SQL = CORE + f"""
SELECT RunTimestamp, AccountID, abs(AccountBalance) * 0.02 * {q.TERM} / 12.0 AS InterestRateShockImpact,
       EAD * CASE WHEN ExposureGroup = 'CORP' THEN 0.01 ELSE 0.005 END AS CreditSpreadShockImpact,
       CASE WHEN coalesce(upper(trim(Currency)) <> 'AUD', false) THEN 0.10 * EAD ELSE 0.0 END AS FXShockImpact
FROM lc
"""


def stage_migration_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Loans moving between impairment stages from one portfolio month to the next, with the balance moved.

    A loan's snapshot at a portfolio date is its row from the latest run carrying that
    date, so restated and late rows count once.
    """
    from loanbook.operators.history import monthly_pairs, snapshots
    snap = snapshots(tb.loans(spark, root, columns=["RunTimestamp", "AccountID", "DateOfPortfolio",
                                                    "AccountBalance", "ArrearsDays"]))
    snap = snap.withColumn("stage", stage_of())
    pairs = monthly_pairs(snap, ["stage", "AccountBalance"])
    return (pairs.groupBy("date_from", "date_to", F.col("stage_from"), F.col("stage_to"))
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("AccountBalance_from").alias("balance_from"))
            .select("date_from", "date_to", F.col("stage_from").cast("int"), F.col("stage_to").cast("int"),
                    "loans", "balance_from"))


SNAPSHOT_CTE = f"""s0 AS (SELECT * FROM {q.LOANS}),
snap AS (SELECT * FROM s0 QUALIFY row_number() OVER (PARTITION BY AccountID, DateOfPortfolio ORDER BY RunTimestamp DESC) = 1),
dates AS (SELECT DateOfPortfolio AS d, lead(DateOfPortfolio) OVER (ORDER BY DateOfPortfolio) AS nd
          FROM (SELECT DISTINCT DateOfPortfolio FROM s0))
"""

STAGE_MIGRATION_MATRIX_SQL = "WITH " + SNAPSHOT_CTE + """,
st AS (SELECT *, CASE WHEN ArrearsDays >= 60 THEN 3 WHEN ArrearsDays >= 30 THEN 2 WHEN ArrearsDays >= 1 THEN 1 ELSE 0 END AS stage FROM snap)
SELECT a.DateOfPortfolio AS date_from, b.DateOfPortfolio AS date_to, a.stage AS stage_from, b.stage AS stage_to,
       count(*) AS loans, sum(a.AccountBalance) AS balance_from
FROM st a JOIN dates ON a.DateOfPortfolio = dates.d JOIN st b ON b.AccountID = a.AccountID AND b.DateOfPortfolio = dates.nd
GROUP BY 1, 2, 3, 4
"""
