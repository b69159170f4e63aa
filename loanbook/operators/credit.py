"""Exposure and credit loss: EAD, off-balance amounts, arrears, PD, LGD, ECL, stages, impairment, grades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.expr import cap_at, clip, div, flag, floor_at
from loanbook.operators.accounts import FRAME, RESIDENTIAL, SQL, is_deposit, is_loan


def exposure_at_default(df: DataFrame, profile: str = SQL) -> DataFrame:
    """InterestNotBoughtToAccount (INB), ExposureAtDefault (EAD), ExposureNetCredit (ENC), OnBalanceExposureAmt.

    Loans: INB = B - C; EAD = 0 when B <= 0, else max(IA + B - INB - C, 0), which reduces to
    max(IA, 0) so the principal is left out (kept as defined); ENC = max(IA + B, 0).
    sql deposits: INB = IA - C; X = IA + B - |B| C - C; EAD = 0 when B <= 0, else max(X, 0);
    the on-balance amount is max(X, 0) without the balance test; ENC = 0.
    frame deposits use the loan rule with their zero interest and collateral.
    Needs AccountPrincipal, AllocatedCashCollateral and InterestAccrued. max() keeps NULL.
    """
    b, c, ia = F.col("AccountBalance"), F.col("AllocatedCashCollateral"), F.col("InterestAccrued")
    pr = F.col("AccountPrincipal")
    loan_inb = b - c
    loan_ead = F.when(b <= 0, F.lit(0.0)).otherwise(floor_at(ia + b - (b - c) - c, 0.0))
    if profile == SQL:
        x = ia + b - pr * c - c
        dep_inb, dep_ead, dep_on = ia - c, F.when(b <= 0, F.lit(0.0)).otherwise(floor_at(x, 0.0)), floor_at(x, 0.0)
        dep_enc = F.lit(0.0)
    else:
        dep_inb, dep_ead, dep_on, dep_enc = loan_inb, loan_ead, None, F.lit(0.0)
    df = df.withColumns({
        "InterestNotBoughtToAccount": F.when(is_deposit(), dep_inb).otherwise(loan_inb),
        "ExposureAtDefault": F.when(is_deposit(), dep_ead).otherwise(loan_ead),
        "ExposureNetCredit": F.when(is_deposit(), dep_enc).otherwise(floor_at(ia + b, 0.0)),
    })
    if profile == SQL:
        return df.withColumn("OnBalanceExposureAmt",
                             F.when(is_deposit(), dep_on).otherwise(F.col("ExposureAtDefault")))
    on = floor_at(ia + b - F.col("InterestNotBoughtToAccount") - F.coalesce(F.col("AccountProvision"), F.lit(0.0)), 0.0)
    return df.withColumn("OnBalanceExposureAmount", on)


def off_balance(df: DataFrame, profile: str = SQL) -> DataFrame:
    """Off-balance amounts, the credit conversion factor and TotalAccountExposure.

    sql loans: OffBalAmount = available balance, CCF 1, CreditExposureAmount =
    CapitalOffBalanceAmount = available + cashback, TotalAccountExposure = available + |B| + advance.
    sql deposits: zeros, CreditExposureAmountCashback = |B| - advance, TotalAccountExposure = |B|.
    frame: OffBal 0, capital amount = OffBal + cashback, credit exposure = that x CCF,
    cashback exposure 0.4 x cashback, advances floored at 0.
    """
    avail, pr = F.col("AvailableBalance"), F.col("AccountPrincipal")
    adv, cash = F.col("AdvanceAmount"), F.col("CashbackAmount")
    dep = is_deposit()
    if profile == SQL:
        return df.withColumns({
            "OffBalAmount": F.when(dep, F.lit(0.0)).otherwise(avail),
            "CreditConversionFactor": F.when(dep, F.lit(0.0)).otherwise(F.lit(1.0)),
            "CreditExposureAmount": F.when(dep, F.lit(0.0)).otherwise(avail + cash),
            "CapitalOffBalanceAmount": F.when(dep, F.lit(None).cast("double")).otherwise(avail + cash),
            "CreditExposureAmountCashback": F.when(dep, pr - adv),
            "TotalAccountExposure": F.when(dep, pr).otherwise(avail + pr + adv),
        })
    df = df.withColumns({
        "OffBalAmount": F.lit(0.0),
        "CreditConversionFactor": F.when(dep, F.lit(0.0)).otherwise(F.lit(1.0)),
    })
    df = df.withColumn("CapitalOffBalanceAmount", F.col("OffBalAmount") + F.coalesce(cash, F.lit(0.0)))
    return df.withColumns({
        "CreditExposureAmount": F.col("CapitalOffBalanceAmount") * F.col("CreditConversionFactor"),
        "CreditExposureAmountCashback": 0.4 * F.coalesce(cash, F.lit(0.0)),
        "TotalAccountExposure": F.when(dep, pr).otherwise(avail + pr + floor_at(F.coalesce(adv, F.lit(0.0)), 0.0)),
    })


ARREARS_BUCKETS = [(0, "0"), (29, "1-29"), (59, "30-59"), (89, "60-89")]


def delinquency(df: DataFrame, profile: str = SQL) -> DataFrame:
    """ArrearsBucket '0', '1-29', '30-59', '60-89', '90+'; deposits '0'. DPDFlag / DPDLag for dpd > 0.

    sql sends a NULL dpd on a loan to '90+'; frame reads it as 0 and zeroes dpd when the
    arrears amount is 0.
    """
    d = F.col("ArrearsDays")
    if profile == FRAME:
        d = F.when(F.coalesce(F.col("ArrearsAmount"), F.lit(0.0)) == 0, F.lit(0)).otherwise(F.coalesce(d, F.lit(0)))
        df = df.withColumn("ArrearsDays", F.when(is_loan(), d))
        d = F.col("ArrearsDays")
    bucket = F.when(d == 0, "0")
    for hi, label in ARREARS_BUCKETS[1:]:
        bucket = bucket.when(d <= hi, label)
    bucket = bucket.otherwise("90+")
    out = {"ArrearsBucket": F.when(is_deposit(), F.lit("0")).otherwise(bucket)}
    if profile == SQL:
        out["DPDFlag"] = F.when(is_deposit(), F.lit("N")).otherwise(flag(d > 0))
        out["DPDLag"] = F.when(d > 0, F.lit(1)).otherwise(F.lit(0))
    else:
        out["DPDFlag"] = F.when(d > 0, F.lit(1)).otherwise(F.lit(0))
    out["in_arrears_amount"] = F.coalesce(F.col("ArrearsAmount") > 0, F.lit(False))
    return df.withColumns(out)


def pd_from_score(score="CreditScore"):
    """PD = 1 - clip(score/1000, 0.01, 0.99)."""
    return 1.0 - clip(F.col(score) / 1000.0, 0.01, 0.99)


def probability_of_default(df: DataFrame) -> DataFrame:
    return df.withColumn("PD", pd_from_score())


def loss_given_default(df: DataFrame, profile: str = SQL) -> DataFrame:
    """LGD = clip(0.25 + clip(0.15 (LVR - 0.6), -0.1, 0.3) - 0.05 [LMI] + 0.2 min(arrears/MV, 1), 0.1, 0.9).

    Deposits come to 0.16. frame fills LVR and the arrears ratio with 0, clips LVR to
    [0, 1.5] and floors the ratio at 0. Needs LVR and LMIFlag.
    """
    lvr = F.col("LVR")
    ratio = cap_at(div("ArrearsAmount", "MarketValue"), 1.0)
    if profile == FRAME:
        lvr = clip(F.coalesce(lvr, F.lit(0.0)), 0.0, 1.5)
        ratio = floor_at(F.coalesce(ratio, F.lit(0.0)), 0.0)
    lmi = F.when(F.col("LMIFlag") == "Y", F.lit(1.0)).otherwise(F.lit(0.0))
    lgd = clip(0.25 + clip(0.15 * (lvr - 0.6), -0.10, 0.30) - 0.05 * lmi + 0.20 * ratio, 0.10, 0.90)
    return df.withColumn("LGD", F.when(is_deposit(), F.lit(0.16)).otherwise(lgd))


def expected_credit_loss(df: DataFrame, profile: str = SQL, ifrs9: bool = True, ead_fallback: bool = False) -> DataFrame:
    """ExpectedCreditLoss = PD x LGD x EAD. sql deposits use 0.25 for LGD; frame reads a NULL EAD as 0.

    ``ifrs9=False`` books loss only on accounts past due. ``ead_fallback`` uses the first
    positive of EAD and ENC, else the principal, as exposure.
    """
    ead = F.col("ExposureAtDefault")
    if profile == FRAME:
        ead = F.coalesce(ead, F.lit(0.0))
    if ead_fallback:
        ead = (F.when(F.col("ExposureAtDefault") > 0, F.col("ExposureAtDefault"))
               .when(F.col("ExposureNetCredit") > 0, F.col("ExposureNetCredit"))
               .otherwise(F.col("AccountPrincipal")))
    lgd = F.col("LGD")
    if profile == SQL:
        lgd = F.when(is_deposit(), F.lit(0.25)).otherwise(lgd)
    ecl = F.col("PD") * lgd * ead
    if not ifrs9:
        ecl = F.when(F.coalesce(F.col("ArrearsDays"), F.lit(0)) > 0, ecl).otherwise(F.lit(0.0))
    return df.withColumn("ExpectedCreditLoss", ecl)


def stage_of(days="ArrearsDays"):
    d = F.col(days)
    return F.when(d >= 60, 3).when(d >= 30, 2).when(d >= 1, 1).otherwise(0)


def ecl_stages(df: DataFrame) -> DataFrame:
    """StageOfECL from days past due (>= 60 is 3, >= 30 is 2, >= 1 is 1, else 0; deposits 0) and the
    per-stage ECL, PD and LGD columns, 0 outside the matching stage."""
    df = df.withColumn("StageOfECL", F.when(is_deposit(), F.lit(0)).otherwise(stage_of()))
    out = {}
    for measure, src in (("ECL", "ExpectedCreditLoss"), ("PD", "PD"), ("LGD", "LGD")):
        for k in (1, 2, 3):
            out[f"Stage{k}{measure}"] = F.when(F.col("StageOfECL") == k, F.col(src)).otherwise(F.lit(0.0))
    return df.withColumns(out)


def impairment(df: DataFrame, profile: str = SQL) -> DataFrame:
    """ImpairedFlag, ImpairedNet and DefaultedExposureClass.

    sql: impaired at stage 3, ImpairedNet = stage-3 ECL. frame: impaired when dpd > 90,
    ImpairedNet = B - INB, and the last class only when both other tests fail.
    """
    b, inb = F.col("AccountBalance"), F.col("InterestNotBoughtToAccount")
    resi = F.col("CollateralCategory").isin(RESIDENTIAL)
    big = (F.col("AccountProvision") != 0) & ((b - inb) < 0)
    if profile == SQL:
        impaired = F.col("StageOfECL") == 3
        df = df.withColumns({
            "ImpairedFlag": flag(impaired),
            "ImpairedNet": F.when(impaired, F.col("ExpectedCreditLoss")).otherwise(F.lit(0.0)),
        })
        cls = (F.when(~impaired | impaired.isNull(), F.lit(None))
               .when(F.coalesce(resi, F.lit(False)), "Defaulted Resi Property")
               .when(F.coalesce(big, F.lit(False)), "Other Defaulted Property > 0.2")
               .otherwise("Other Defaulted Property < 0.2"))
        return df.withColumn("DefaultedExposureClass", F.when(is_loan(), cls))
    impaired = F.coalesce(F.col("ArrearsDays") > 90, F.lit(False))
    df = df.withColumns({"ImpairedFlag": impaired, "ImpairedNet": b - inb})
    cls = (F.when(~impaired, F.lit(None))
           .when(resi, "Defaulted Resi Property")
           .when(big, "Other Defaulted Property > 0.2")
           .when(~resi & (F.col("AccountProvision") == 0) & ((b - inb) >= 0), "Other Defaulted Property < 0.2"))
    return df.withColumn("DefaultedExposureClass", cls)


def risk_grade(df: DataFrame, rating_col: str | None = None) -> DataFrame:
    """RiskGrade = ceil((1000 - score)/35) limited to [1, 20]; RiskClass from the unlimited grade:
    <= 6 Low, <= 12 Medium, else High (NULL score High). A non-NULL rating column overrides the grade."""
    g = F.ceil((1000 - F.col("CreditScore")) / 35.0)
    grade = clip(g, 1, 20).cast("int")
    if rating_col:
        grade = F.coalesce(F.col(rating_col).cast("int"), grade)
    return df.withColumns({
        "RiskGrade": grade,
        "RiskClass": F.when(g <= 6, "Low").when(g <= 12, "Medium").otherwise("High"),
    })


def default_labels(df: DataFrame) -> DataFrame:
    """Stage3Flag = 1 at stage 3; Default12M = 1 at stage 3, or with negative disposable income and
    LVR > 0.85, or with dpd >= 60 and loan-to-income > 6. NULL tests count as false."""
    s3 = F.coalesce(F.col("StageOfECL") == 3, F.lit(False))
    alt1 = F.coalesce((F.col("NetDisposableIncome") < 0) & (F.col("LVR") > 0.85), F.lit(False))
    alt2 = F.coalesce((F.col("ArrearsDays") >= 60) & (F.col("LoanToIncome") > 6), F.lit(False))
    return df.withColumns({
        "Stage3Flag": F.when(s3, 1).otherwise(0),
        "Default12M": F.when(s3 | alt1 | alt2, 1).otherwise(0),
    })
