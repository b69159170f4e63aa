"""Per-row derivations of the warehouse profile for loans and deposits.

``loan_core`` and ``deposit_core`` read the distinct product rows, left-join the
side extracts a job needs, and add every per-row field in dependency order.
Jobs select the columns they publish; Catalyst prunes the expressions and
scan columns nobody reads, so a job pays only for what it uses. Side inputs
that a job does not join are NULL columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.expr import div
from loanbook.functions.levels import Levels
from loanbook.operators import accounts as acc
from loanbook.operators import credit as cr
from loanbook.operators import regulatory as reg
from loanbook.sources import tables as tb

SIDE_COLUMNS = {
    "simulated_parameters": ["ArrearsFlag", "ArrearsPct", "ProvisionFlag", "ProvisionPct", "CashbackFlag",
                             "CashbackPct", "AdvancePct", "CollateralPct", "FundingCostPct", "FeesAmountPct",
                             "OperationalCostPct"],
    "fees_costs": ["FeesCharged", "FundingCost", "OperationalCost"],
    "ftp_inputs": ["InterestRateType", "BaseRate", "AddonRate", "BasisCost", "LiquidityRate", "FundingIndex"],
    "stress_inputs": ["StressScore", "MacroVolatilityIndex", "WithdrawalHistory"],
}
BUSINESS_PARAMS = ["DebtServiceRatio", "DevCostRatio", "AnnualReviewDate", "RatingDate", "InsuranceExpiryDate"]
DEPOSIT_PARAMS = ["MonthlyDepositFrequency"]


def _type_of(table: str, column: str) -> T.DataType:
    return tb.SCHEMAS[table][column].dataType


def with_sides(spark: SparkSession, root: str, df: DataFrame, sides: dict[str, list[str]] | None,
               markers: bool = False) -> DataFrame:
    """Left-join each requested side extract (distinct by key) and add NULL columns for the rest."""
    sides = sides or {}
    for name, cols in SIDE_COLUMNS.items():
        wanted = sides.get(name)
        if wanted is None:
            df = df.withColumns({c: F.lit(None).cast(_type_of(name, c)) for c in cols if c not in df.columns})
            continue
        wanted = list(dict.fromkeys(wanted))
        side = tb.side(spark, root, name, wanted)
        df = tb.attach(df, side, marker=f"has_{name}" if markers else None)
        df = df.withColumns({c: F.lit(None).cast(_type_of(name, c)) for c in cols if c not in df.columns})
    return df


def loan_rows(spark: SparkSession, root: str, sides: dict[str, list[str]] | None = None) -> DataFrame:
    """Distinct retail and business loan rows with ``product_table``, joined to the requested sides."""
    df = tb.loans(spark, root, with_table=True)
    return with_sides(spark, root, df, sides)


def deposit_rows(spark: SparkSession, root: str, sides: dict[str, list[str]] | None = None) -> DataFrame:
    df = tb.deposits(spark, root, with_table=True)
    return with_sides(spark, root, df, sides)


def all_sides(product: str) -> dict[str, list[str]]:
    """Side columns the staging models take for a product kind ('loan' or 'deposit')."""
    s = {k: list(v) for k, v in SIDE_COLUMNS.items()}
    if product == "loan":
        s["simulated_parameters"] += BUSINESS_PARAMS + DEPOSIT_PARAMS
    else:
        s["simulated_parameters"] += DEPOSIT_PARAMS
    return s


def loan_fields(df: DataFrame, through: str = "all") -> DataFrame:
    """All per-row loan fields of the warehouse profile, in dependency order.

    ``through="credit"`` stops after exposure, loss, stage, impairment, arrears and grade
    fields, for jobs that need nothing later (a shorter plan to build)."""
    S = acc.SQL
    df = acc.tenor_fields(Levels(df), S)
    df = acc.vintage(df, S)
    df = acc.relationship_years(df)
    df = acc.periodic_rates(df, S)
    df = acc.rate_bucket(df, S)
    df = acc.loan_to_value(df, S)
    df = acc.lvr_band(df, S)
    df = acc.repayments(df, S)
    df = acc.balances(df, S)
    df = df.withColumn("SourceLVR", div("AccountBalance", "Limit"))
    df = acc.apply_percentages(df, S)
    df = acc.accrue_interest(df, S)
    df = cr.exposure_at_default(df, S)
    df = cr.off_balance(df, S)
    df = cr.probability_of_default(df)
    df = cr.loss_given_default(df, S)
    df = cr.expected_credit_loss(df, S)
    df = cr.ecl_stages(df)
    df = cr.impairment(df, S)
    df = cr.delinquency(df, S)
    df = cr.risk_grade(df)
    if through == "credit":
        return df.frame()
    df = reg.exposure_group(df)
    df = reg.exposure_class(df, S)
    df = reg.asset_class(df, S)
    df = reg.risk_weight(df, S)
    df = reg.transfer_pricing(df, S)
    df = reg.risk_weighted_assets(df)
    df = reg.basel_loss(df, S)
    df = reg.utilisation(df, S)
    df = reg.liquidity(df, S)
    df = reg.profitability(df, S)
    df = reg.stress_loss(df, S)
    df = reg.market_shocks(df, S)
    df = reg.portfolio_segments(df, S)
    return df.frame()


def deposit_fields(df: DataFrame) -> DataFrame:
    """All per-row deposit fields of the warehouse profile."""
    S = acc.SQL
    df = Levels(df)
    for c, t in (("MarketValue", T.DoubleType()), ("DateOfSettlement", T.DateType()),
                 ("DateOfMaturity", T.DateType()), ("ArrearsDays", T.IntegerType()),
                 ("ArrearsAmount", T.DoubleType()), ("CollateralCategory", T.StringType()),
                 ("AmortizationType", T.StringType()), ("AccountProvision", T.DoubleType()),
                 ("LVR", T.DoubleType()), ("LMIFlag", T.StringType())):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    df = acc.tenor_fields(df, S)
    df = acc.vintage(df, S)
    df = acc.relationship_years(df)
    df = acc.periodic_rates(df, S)
    df = acc.rate_bucket(df, S)
    df = acc.balances(df, S)
    df = acc.apply_percentages(df, S)
    df = acc.accrue_interest(df, S)
    df = cr.exposure_at_default(df, S)
    df = cr.off_balance(df, S)
    df = cr.probability_of_default(df)
    df = df.withColumn("LGD", F.lit(0.16))
    df = cr.expected_credit_loss(df, S)
    df = cr.ecl_stages(df)
    df = df.withColumns({"ImpairedNet": F.when(F.col("StageOfECL") == 3, F.col("ExpectedCreditLoss"))
                         .otherwise(F.lit(0.0)), "ImpairedFlag": F.lit("N"),
                         "DefaultedExposureClass": F.lit(None).cast("string")})
    df = cr.delinquency(df, S)
    df = cr.risk_grade(df)
    df = reg.exposure_group(df)
    df = reg.transfer_pricing(df, S)
    df = reg.basel_loss(df, S)
    df = reg.utilisation(df, S)
    df = reg.liquidity(df, S)
    df = reg.stress_loss(df, S)
    df = reg.market_shocks(df, S)
    df = reg.portfolio_segments(df, S)
    df = df.withColumns({"LVRSource": F.lit("N/A"), "RegulatoryAssetClass": F.lit(None).cast("string"),
                         "AssetClassAdvanced": F.lit(None).cast("string"), "RAROC": F.lit(None).cast("double"),
                         "TypeOfAccount": F.lit("Deposit")})
    return df.frame()


def loan_core(spark: SparkSession, root: str, sides: dict[str, list[str]] | None = None,
              through: str = "all") -> DataFrame:
    return loan_fields(loan_rows(spark, root, sides), through)


def deposit_core(spark: SparkSession, root: str, sides: dict[str, list[str]] | None = None) -> DataFrame:
    return deposit_fields(deposit_rows(spark, root, sides))


PARAMS = {"simulated_parameters": ["CollateralPct", "AdvancePct", "CashbackPct"]}
