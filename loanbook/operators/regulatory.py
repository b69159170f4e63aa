"""Regulation, pricing and stress: exposure classes, risk weights, RWA, Basel loss, utilisation,
transfer pricing, liquidity, RAROC, stress loss, market shocks and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.expr import clip, div, flag, floor_at, ladder, trim_upper
from loanbook.operators.accounts import COMMERCIAL, FRAME, RESIDENTIAL, SQL, is_deposit, is_loan


def _resi():
    return F.coalesce(F.col("CollateralCategory").isin(RESIDENTIAL), F.lit(False))


def _comm():
    return F.coalesce(F.col("CollateralCategory").isin(COMMERCIAL), F.lit(False))


def exposure_group(df: DataFrame) -> DataFrame:
    """ExposureGroup of a loan, first match: RTE 'RETL'; BBK above 1,000,000 'CORP'; residential 'RESI';
    commercial 'COMM'; else 'N/A', as for deposits."""
    src, b = F.col("AccountSource"), F.col("AccountBalance")
    grp = (F.when(src == "RTE", "RETL")
           .when((src == "BBK") & (b > 1000000), "CORP")
           .when(_resi(), "RESI")
           .when(_comm(), "COMM")
           .otherwise("N/A"))
    return df.withColumn("ExposureGroup", F.when(is_deposit(), F.lit("N/A")).otherwise(grp))


def size_class(total: str):
    """General Corporate size class: > 5M Other, > 1.5M SME Corporate, else SME Retail."""
    t = F.col(total)
    return (F.when(t > 5000000, "General Corporate - Other")
            .when(t > 1500000, "General Corporate - SME Corporate")
            .otherwise("General Corporate - SME Retail"))


def exposure_class(df: DataFrame, profile: str = SQL) -> DataFrame:
    """ExposureClass and, when TotalBusinessGroupExposure is present, ExposureSubClass.

    Standard residential needs P&I and LVR <= 0.8, standard commercial P&I and LVR <= 0.6;
    otherwise 'Non-standard'. PI or Other is 'Other Secured Exposure', else unsecured.
    Deposits: sql NULL, frame 'N/A' and 'Not Applicable'.
    """
    lvr, pi = F.col("LVR"), F.col("AmortizationType") == "P&I"
    cls = (F.when(_resi() & F.coalesce((lvr <= 0.8) & pi, F.lit(False)), "Standard Residential Mortgage")
           .when(_resi(), "Non-standard Residential Mortgage")
           .when(_comm() & F.coalesce((lvr <= 0.6) & pi, F.lit(False)), "Standard Commercial Property")
           .when(_comm(), "Non-standard Commercial Property")
           .when(F.coalesce(F.col("CollateralCategory").isin("PI", "Other"), F.lit(False)), "Other Secured Exposure")
           .otherwise("Unsecured Exposure"))
    dep_cls = F.lit(None).cast("string") if profile == SQL else F.lit("N/A")
    df = df.withColumn("ExposureClass", F.when(is_deposit(), dep_cls).otherwise(cls))
    if "TotalBusinessGroupExposure" in df.columns:
        dep_sub = F.lit(None).cast("string") if profile == SQL else F.lit("Not Applicable")
        df = df.withColumn("ExposureSubClass",
                           F.when(is_deposit(), dep_sub).otherwise(size_class("TotalBusinessGroupExposure")))
    return df


def asset_class(df: DataFrame, profile: str = SQL) -> DataFrame:
    """sql: RegulatoryAssetClass = ExposureClass and AssetClassAdvanced by TotalCustomerExposure, NULL on
    deposits. frame: retail mortgage, corporate or SME classes from the exposure group."""
    if profile == SQL:
        out = {"RegulatoryAssetClass": F.col("ExposureClass")}
        if "TotalCustomerExposure" in df.columns:
            out["AssetClassAdvanced"] = F.when(is_loan(), size_class("TotalCustomerExposure"))
        return df.withColumns(out)
    grp = F.col("ExposureGroup")
    reg = (F.when((grp == "RETL") & _resi(), "Retail Mortgage")
           .when(grp == "CORP", F.when(F.col("TotalBusinessGroupExposure") > 1500000, "Corporate")
                 .otherwise("SME Corporate"))
           .when(grp == "RETL", "SME Retail")
           .when(is_deposit(), "Deposit")
           .otherwise("Other"))
    adv = (F.when(F.col("AccountType") == "Retail Loan", "Residential Mortgage")
           .when(F.col("AccountType") == "Business Loan", "Corporate").otherwise("Other"))
    return df.withColumns({"RegulatoryAssetClass": reg, "AssetClassAdvanced": adv})


def risk_weight(df: DataFrame, profile: str = SQL) -> DataFrame:
    """RiskWeight: RETL with LMI 0.50, RETL without 0.75, CORP 1.00, other loans 0.50, deposits NULL;
    RiskWeightedAssetLVR = |B| x RW. frame adds RiskWeightCategory."""
    grp, lmi = F.col("ExposureGroup"), F.col("LMIFlag") == "Y"
    rw = (F.when((grp == "RETL") & F.coalesce(lmi, F.lit(False)), 0.50)
          .when(grp == "RETL", 0.75)
          .when(grp == "CORP", 1.00)
          .otherwise(0.50))
    df = df.withColumn("RiskWeight", F.when(is_loan(), rw))
    df = df.withColumn("RiskWeightedAssetLVR", F.col("AccountPrincipal") * F.col("RiskWeight"))
    if profile == FRAME:
        w = F.col("RiskWeight")
        df = df.withColumn("RiskWeightCategory",
                           F.when(w <= 0.5, "Low").when((w <= 0.75) | w.isNull(), "Medium").otherwise("High"))
    return df


def risk_weighted_assets(df: DataFrame) -> DataFrame:
    """OnBalRWA = EAD x RW; OffBalRWA = max(ENC - TransferRate, 0) x RW (an amount minus a percent rate, kept
    as defined); TotalRWA, CapitalCharge = 8% and CapitalBufferImpact = 2.5% (3.5% for CORP) of it."""
    rw = F.col("RiskWeight")
    df = df.withColumns({
        "OnBalRWA": F.col("ExposureAtDefault") * rw,
        "OffBalRWA": floor_at(F.col("ExposureNetCredit") - F.col("TransferRate"), 0.0) * rw,
    })
    df = df.withColumn("TotalRWA", F.col("OnBalRWA") + F.col("OffBalRWA"))
    buffer = F.when(F.col("ExposureGroup") == "CORP", 0.035).otherwise(0.025)
    return df.withColumns({
        "CapitalCharge": 0.08 * F.col("TotalRWA"),
        "CapitalBufferImpact": F.col("TotalRWA") * buffer,
    })


def basel_loss(df: DataFrame, profile: str = SQL) -> DataFrame:
    """RegulatoryPD = clip(PD, 0.003, 0.20); collateral-based RegulatoryLGD; BaselExpectedLoss = RPD x RLGD x EAD.

    sql: standard residential 0.20, other residential 0.35, standard commercial 0.45, other loans
    0.60, deposits LGD. frame: residential 0.20, commercial 0.45, unsecured 0.60, else LGD.
    """
    lvr, pi = F.col("LVR"), F.col("AmortizationType") == "P&I"
    if profile == SQL:
        lgd = (F.when(_resi() & F.coalesce((lvr <= 0.8) & pi, F.lit(False)), 0.20)
               .when(_resi(), 0.35)
               .when(_comm() & F.coalesce((lvr <= 0.6) & pi, F.lit(False)), 0.45)
               .otherwise(0.60))
        lgd = F.when(is_deposit(), F.col("LGD")).otherwise(lgd)
    else:
        lgd = (F.when(_resi(), 0.20).when(_comm(), 0.45)
               .when(F.col("ExposureClass") == "Unsecured Exposure", 0.60).otherwise(F.col("LGD")))
    df = df.withColumns({"RegulatoryPD": clip("PD", 0.003, 0.20), "RegulatoryLGD": lgd})
    return df.withColumn("BaselExpectedLoss",
                         F.col("RegulatoryPD") * F.col("RegulatoryLGD") * F.col("ExposureAtDefault"))


UTILISATION_BUCKETS = [(0.25, "<=25%"), (0.50, "25-50%"), (0.75, "50-75%"), (1.00, "75-100%")]


def utilisation(df: DataFrame, profile: str = SQL) -> DataFrame:
    """EADUtilisation = EAD/Limit when Limit > 0 (else sql 0, frame NULL), a right-closed bucket of EAD/Limit
    and ExposureDensity. sql deposits bucket EAD/B and have utilisation 0."""
    ead, limit = F.col("ExposureAtDefault"), F.col("Limit")
    u = div(ead, limit)
    if profile == SQL:
        util = F.when(limit > 0, ead / limit).otherwise(F.lit(0.0))
        util = F.when(is_deposit(), F.lit(0.0)).otherwise(util)
        bucket_val = F.when(is_deposit(), div(ead, "AccountBalance")).otherwise(u)
        bucket = ladder(bucket_val, UTILISATION_BUCKETS, ">100%")
        density = F.when(ead > 0, div(ead, "AccountPrincipal"))
        return df.withColumns({"EADUtilisation": util, "UtilisationBucket": bucket, "ExposureDensity": density})
    util = F.when(limit > 0, ead / limit)
    bucket = F.when(u.isNotNull(), ladder(u, UTILISATION_BUCKETS, ">100%"))
    df = df.withColumns({"EADUtilization": util, "UtilizationBucket": bucket,
                         "ExposureDensity": div("TotalRWA", "AccountPrincipal")})
    return df.withColumn("CapitalDensity", div("CapitalCharge", "ExposureAtDefault"))


def transfer_pricing(df: DataFrame, profile: str = SQL) -> DataFrame:
    """Funds-transfer-pricing rates: TransferRate = BaseRate + AddonRate, spreads against the customer rate,
    ExpectedReturn = rate - FundingIndex and FundingCostRate (sql: NULL on deposits).
    IRRCalculation is the rate (sql) or rate/(1 + Term) reading Term 0 as 1 (frame); frame sets the
    FundingIndex from the source system."""
    rate = F.col("InterestRate")
    if profile == FRAME:
        df = df.withColumn("FundingIndex", F.when(F.col("AccountSource") == "BBK", 0.03).otherwise(0.015))
    df = df.withColumn("TransferRate", F.col("BaseRate") + F.col("AddonRate"))
    fcr = F.col("FundingIndex") + F.col("BasisCost") + F.col("LiquidityRate")
    if profile == SQL:
        fcr = F.when(is_loan(), fcr)
        irr = rate
    else:
        term = F.col("Term")
        irr = div(rate, 1.0 + F.when(term == 0, F.lit(1)).otherwise(term))
    return df.withColumns({
        "TransferSpread": F.col("TransferRate") - rate,
        "BasisCalculation": F.col("BaseRate") - rate,
        "ExpectedReturn": rate - F.col("FundingIndex"),
        "IRRCalculation": irr,
        "FundingCostRate": fcr,
    })


def liquidity(df: DataFrame, profile: str = SQL) -> DataFrame:
    """LiquidityBucket by Term (<= 12 Short, <= 36 Medium, else Long), FundingSource (Wholesale for BBK
    loans above 1M) and StableFundingFlag (sql: deposit or Term >= 12; frame: deposit and Term >= 12)."""
    term = F.col("Term")
    df = df.withColumn("LiquidityBucket", F.when(term <= 12, "Short").when(term <= 36, "Medium").otherwise("Long"))
    wholesale = (F.col("AccountSource") == "BBK") & is_loan() & (F.col("AccountPrincipal") > 1000000)
    stable = (is_deposit() | (term >= 12)) if profile == SQL else (is_deposit() & (term >= 12))
    df = df.withColumns({
        "FundingSource": F.when(F.coalesce(wholesale, F.lit(False)), "Wholesale").otherwise("Retail"),
        "StableFundingFlag": flag(stable),
    })
    if profile == SQL:
        return df.withColumn("LiquidityPremium", F.lit(0.0))
    return df.withColumns({
        "LiquidityPremium": F.bround(F.col("LiquidityRate") * term / 360.0, 4),
        "LiquidityCalculation": F.when(is_loan(), 0.01 * term).otherwise(F.lit(0.0)),
    })


def profitability(df: DataFrame, profile: str = SQL, funding_share: float | None = None,
                  opex_share: float | None = None) -> DataFrame:
    """RAROC = (interest + fees - ECL - funding cost - operating cost) / capital charge; NULL when the charge
    is 0 or NULL. frame reads NULL terms as 0 and rounds to 4 places. With shares given, the costs are
    derived from interest (and fees)."""
    if funding_share is not None:
        df = df.withColumn("FundingCost", F.col("InterestAccrued") * funding_share)
    if opex_share is not None:
        df = df.withColumn("OperationalCost", (F.col("InterestAccrued") + F.col("FeesCharged")) * opex_share)
    terms = ["InterestAccrued", "FeesCharged", "ExpectedCreditLoss", "FundingCost", "OperationalCost"]
    t = [F.col(c) if profile == SQL else F.coalesce(F.col(c), F.lit(0.0)) for c in terms]
    raroc = div(t[0] + t[1] - t[2] - t[3] - t[4], "CapitalCharge")
    if profile == FRAME:
        raroc = F.bround(raroc, 4)
    return df.withColumn("RAROC", F.when(is_loan(), raroc))


def stress_loss(df: DataFrame, profile: str = SQL) -> DataFrame:
    """Stressed PD and LGD, StressScenarioFlag (Severe when the two scores sum above 1.2),
    StressLossEstimate and WithdrawalRisk.

    sql reports clip(1.5 PD + 0.05 s + 0.05 m) and clip(LGD + 0.10 + 0.05 [LVR > 0.8]) but its loss uses
    clip(LGD + 0.10) without the LVR add-on. frame reports clip(1.35 PD) and clip(LGD + 0.08) and its loss
    is r2(PDs x LGDs x EAD). The reported and applied values differ by definition.
    """
    s, m = F.col("StressScore"), F.col("MacroVolatilityIndex")
    pds = clip(1.5 * F.col("PD") + 0.05 * s + 0.05 * m, 0.001, 0.999)
    high_lvr = F.when(F.col("LVR") > 0.8, F.lit(0.05)).otherwise(F.lit(0.0))
    lgds = clip(F.col("LGD") + 0.10 + high_lvr, 0.10, 0.90)
    sev = F.when(s + m > 1.2, "Severe").otherwise("Base")
    if profile == SQL:
        loss = pds * clip(F.col("LGD") + 0.10, 0.10, 0.90) * F.col("ExposureAtDefault")
        return df.withColumns({
            "StressAdjustedPD": pds, "StressAdjustedLGD": lgds, "StressScenarioFlag": sev,
            "StressLossEstimate": loss, "WithdrawalRisk": F.col("WithdrawalHistory") * m,
        })
    return df.withColumns({
        "StressAdjustedPD": clip(1.35 * F.col("PD"), 0.001, 0.999),
        "StressAdjustedLGD": clip(F.col("LGD") + 0.08, 0.10, 0.90),
        "StressScenarioFlag": sev,
        "StressLossEstimate": F.bround(pds * lgds * F.col("ExposureAtDefault"), 2),
    })


def withdrawal_risk_frame(df: DataFrame) -> DataFrame:
    """frame WithdrawalRisk: 1 when 0.4 stress + 0.3 macro + 0.2 history/10 - 0.1 frequency/10 > 0.5."""
    score = (0.4 * F.col("StressScore") + 0.3 * F.col("MacroVolatilityIndex")
             + 0.2 * F.col("WithdrawalHistory") / 10.0 - 0.1 * F.col("MonthlyDepositFrequency") / 10.0)
    return df.withColumn("WithdrawalRisk", F.when(score > 0.5, 1).otherwise(0))


def market_shocks(df: DataFrame, profile: str = SQL) -> DataFrame:
    """Interest-rate shock |B| x 0.02 x Term/12, credit-spread shock EAD x 1% (CORP) or 0.5%, and FX shock
    10% of EAD for non-AUD currencies. Currency case and spaces do not matter; sql reads NULL as AUD,
    frame as foreign and rounds to cents."""
    ead = F.col("ExposureAtDefault")
    ccy = trim_upper("Currency")
    foreign = (ccy != "AUD") if profile == SQL else (ccy.isNull() | (ccy != "AUD"))
    out = {
        "InterestRateShockImpact": F.col("AccountPrincipal") * 0.02 * F.col("Term") / 12.0,
        "CreditSpreadShockImpact": ead * F.when(F.col("ExposureGroup") == "CORP", 0.01).otherwise(0.005),
        "FXShockImpact": F.when(F.coalesce(foreign, F.lit(False)), 0.10 * ead).otherwise(F.lit(0.0)),
    }
    if profile == FRAME:
        out = {k: F.bround(v, 2) for k, v in out.items()}
    return df.withColumns(out)


def customer_segments(df: DataFrame, profile: str = SQL) -> DataFrame:
    """CustomerTier by customer exposure (> 5M Platinum, > 1.5M Gold, > 0.5M Silver, else Bronze) and
    CustomerRiskSegment by PD (> 0.25 High, > 0.10 Medium, else Low). sql tiers on TotalCustomerExposure,
    frame on TotalBusinessGroupExposure and also requires dpd > 60 / > 30 for the risk segments."""
    t = F.col("TotalCustomerExposure" if profile == SQL else "TotalBusinessGroupExposure")
    tier = F.when(t > 5000000, "Platinum").when(t > 1500000, "Gold").when(t > 500000, "Silver").otherwise("Bronze")
    pd = F.col("PD")
    if profile == SQL:
        seg = F.when(pd > 0.25, "High").when(pd > 0.10, "Medium").otherwise("Low")
    else:
        d = F.col("ArrearsDays")
        seg = F.when((pd > 0.25) & (d > 60), "High").when((pd > 0.10) & (d > 30), "Medium").otherwise("Low")
    return df.withColumns({"CustomerTier": tier, "CustomerRiskSegment": seg})


def portfolio_segments(df: DataFrame, profile: str = SQL) -> DataFrame:
    """PortfolioSegment by exposure group and IndustrySector by collateral. sql deposits carry their product
    name and NULL sector."""
    grp = F.col("ExposureGroup")
    seg = (F.when(grp == "RETL", "Retail Mortgage").when(grp == "COMM", "Commercial Property")
           .when(grp == "RESI", "Residential Mortgage").when(grp == "CORP", "Corporate").otherwise("Other"))
    cc = F.col("CollateralCategory")
    sector = (F.when(cc == "Agri", "AGRI").when(cc == "Commercial", "COMM").when(cc == "Dev Finance", "DEVF")
              .when(cc == "PI", "PI").when(cc == "Other", "OTHER").when(cc.isin(RESIDENTIAL), "RESI")
              .otherwise("UNSEC"))
    if profile == SQL:
        seg = F.when(is_deposit(), F.col("AccountType")).otherwise(seg)
        sector = F.when(is_deposit(), F.lit(None).cast("string")).otherwise(sector)
    return df.withColumns({"PortfolioSegment": seg, "IndustrySector": sector})
