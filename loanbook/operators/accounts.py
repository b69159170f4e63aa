"""Account terms and balances: product, rates, tenor, LVR, repayments, balances, interest.

Every operator adds columns to an account table and works on loans, deposits or
a mix of both. ``profile="sql"`` follows the warehouse models (the default,
feeding the marts); ``profile="frame"`` follows the dataframe pipeline, whose
rules differ for several fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.expr import cap_at, clip, div, flag, floor_at, ladder, nz

SQL, FRAME = "sql", "frame"

RESIDENTIAL = ["Residential Property"]
COMMERCIAL = ["Commercial", "Agri", "Dev Finance"]


def is_deposit() -> Column:
    return F.col("AccountType").contains("Deposit")


def is_loan() -> Column:
    return ~F.col("AccountType").contains("Deposit")


def classify_product(df: DataFrame) -> DataFrame:
    """TypeOfAccount, DerivedSource and DerivedNumberID from the product name, and whether the
    delivered AccountSource and NumberID agree with them."""
    src = F.when(F.col("AccountType").contains("Business"), "BBK").otherwise("RTE")
    df = df.withColumns({
        "TypeOfAccount": F.when(F.col("AccountType").contains("Deposit"), "Deposit").otherwise("Loan"),
        "DerivedSource": src,
    })
    df = df.withColumn("DerivedNumberID", F.concat(F.col("AccountID").cast("string"), F.col("DerivedSource")))
    return df.withColumn(
        "consistent",
        F.coalesce((F.col("AccountSource") == F.col("DerivedSource"))
                   & (F.col("NumberID") == F.col("DerivedNumberID")), F.lit(False)),
    )


def periodic_rates(df: DataFrame, profile: str = SQL) -> DataFrame:
    """AnnualRate = rate/100, DailyRate = annual/365; MonthlyRate is annual/12 (sql) or the
    compounding equivalent (1 + annual)^(1/12) - 1 (frame)."""
    annual = F.col("InterestRate") / 100.0
    monthly = annual / 12.0 if profile == SQL else F.pow(1.0 + annual, 1.0 / 12.0) - 1.0
    return df.withColumns({"AnnualRate": annual, "DailyRate": annual / 365.0, "MonthlyRate": monthly})


RATE_BUCKETS = [(2, "<=2%"), (4, "2-4%"), (6, "4-6%"), (8, "6-8%")]


def rate_bucket(df: DataFrame, profile: str = SQL) -> DataFrame:
    """RateBucket, right-closed. sql sends NULL to '>8%'; frame gives NULL outside (0, 100]."""
    r = F.col("InterestRate")
    bucket = ladder(r, RATE_BUCKETS, ">8%")
    if profile == FRAME:
        bucket = F.when((r > 0) & (r <= 100), bucket)
    return df.withColumn("RateBucket", bucket)


def tenor_fields(df: DataFrame, profile: str = SQL) -> DataFrame:
    """Day counts from the portfolio date, Term in 30-day months (0 for deposits), seasoning and tenor.

    sql rounds Term halves away from zero; frame rounds half to even, fills missing
    day counts with 0 and reads a missing maturity as portfolio date plus 30 years.
    """
    asof = F.col("DateOfPortfolio")
    maturity = F.col("DateOfMaturity")
    if profile == FRAME:
        maturity = F.coalesce(maturity, F.add_months(asof, 360))
    dso = F.datediff(asof, F.col("DateOfOrigination"))
    dss = F.datediff(asof, F.col("DateOfSettlement"))
    dum = F.datediff(maturity, asof)
    if profile == FRAME:
        dso, dss = F.coalesce(dso, F.lit(0)), F.coalesce(dss, F.lit(0))
    df = df.withColumns({
        "DaysSinceOrigination": dso,
        "DaysSinceSettlement": F.when(is_loan(), dss),
        "DaysUntilMaturity": F.when(is_loan(), dum),
        "DayOfMonth": F.dayofmonth(asof),
    })
    months = F.col("DaysUntilMaturity") / 30.0
    term = F.round(months, 0) if profile == SQL else F.bround(months, 0)
    df = df.withColumn("Term", F.when(is_deposit(), F.lit(0)).otherwise(term.cast("int")))
    return df.withColumns({
        "SeasoningMonths": F.when(is_loan(), F.col("DaysSinceSettlement") / 30.0),
        "TenorYears": F.when(is_loan(), F.col("Term") / 12.0),
    })


def vintage(df: DataFrame, profile: str = SQL) -> DataFrame:
    """Vintage: yyyymm of the portfolio date (sql) or the origination year, else the portfolio year (frame)."""
    asof = F.col("DateOfPortfolio")
    if profile == SQL:
        v = F.year(asof) * 100 + F.month(asof)
    else:
        v = F.coalesce(F.year("DateOfOrigination"), F.year(asof))
    return df.withColumn("Vintage", v.cast("int"))


def relationship_years(df: DataFrame) -> DataFrame:
    """sql RelationshipLengthYears: calendar-year difference from this account's origination."""
    return df.withColumn("RelationshipLengthYears",
                         (F.year("DateOfPortfolio") - F.year("DateOfOrigination")).cast("int"))


def loan_to_value(df: DataFrame, profile: str = SQL, cap_business: bool = True) -> DataFrame:
    """LVR = balance / market value (NULL for a zero or missing value), LVRRWA = 100 LVR, LMIFlag for
    LVR > 0.80. frame caps business LVR at 0.80 (``cap_business``) and tests the flag on the
    rounded percentage."""
    lvr = div("AccountBalance", "MarketValue")
    if profile == FRAME and cap_business:
        lvr = F.when(F.col("AccountType") == "Business Loan", cap_at(lvr, 0.80)).otherwise(lvr)
    df = df.withColumn("LVR", F.when(is_loan(), lvr))
    df = df.withColumn("LVRRWA", F.col("LVR") * 100.0)
    if profile == SQL:
        lmi = F.when(is_loan(), flag(F.col("LVR") > 0.80))
    else:
        lmi = flag(F.bround(F.col("LVRRWA"), 2) > 80)
    return df.withColumn("LMIFlag", lmi)


def lvr_band_labels() -> list[tuple[float, str]]:
    """Twenty right-closed 5-point bands, '0 to <= 5%' ... '95 to <= 100%'."""
    return [(float(hi), f"{hi - 5} to <= {hi}%") for hi in range(5, 105, 5)]


def lvr_band(df: DataFrame, profile: str = SQL) -> DataFrame:
    """LVRBand from 100 LVR; values above 100 are '>100%'. sql puts values <= 0 in the first band and NULL
    in the last; frame gives NULL for both. LVRSource labels where the LVR comes from."""
    pct = F.col("LVR") * 100.0
    band = ladder(pct, lvr_band_labels(), ">100%")
    if profile == FRAME:
        band = F.when(pct > 0, band)
    source = (F.when(F.col("AccountType") == "Retail Loan", "0 - Resi LVR")
              .when(F.col("AccountSource") == "FWD", "1 - LVR Orig")
              .when(F.col("AccountType") == "Business Loan", "2 - BB CR")
              .when(is_deposit(), "N/A")
              .otherwise("Missing"))
    return df.withColumns({"LVRBand": F.when(is_loan(), band), "LVRSource": source})


def annuity(principal: Column, rate: Column, n: Column) -> Column:
    """P r (1+r)^n / ((1+r)^n - 1); NULL when the divisor is 0."""
    growth = F.pow(1.0 + rate, n)
    return div(principal * rate * growth, growth - 1.0)


def repayments(df: DataFrame, profile: str = SQL) -> DataFrame:
    """MonthlyRepayment by amortisation type (P&I annuity, interest only, else 0), IOFlag and BulletFlag.

    Needs MonthlyRate and Term. frame amortises the principal, rounds to cents and
    adds RepaymentAmount = principal / max(Term, 1).
    """
    amort = F.col("AmortizationType")
    r, n = F.col("MonthlyRate"), F.col("Term")
    base = F.col("AccountBalance") if profile == SQL else F.abs(F.col("AccountBalance"))
    pay = (F.when(amort == "P&I", annuity(base, r, n))
           .when(amort == "InterestOnly", base * r)
           .otherwise(F.lit(0.0)))
    if profile == FRAME:
        pay = F.coalesce(F.bround(pay, 2), F.lit(0.0))
    out = {
        "MonthlyRepayment": F.when(is_loan(), pay),
        "IOFlag": flag(amort == "InterestOnly"),
        "BulletFlag": flag(amort == "Bullet"),
    }
    if profile == FRAME:
        pr = F.abs(F.col("AccountBalance"))
        out["RepaymentAmount"] = F.when(is_loan(), pr / F.greatest(F.coalesce(n, F.lit(1)), F.lit(1))).otherwise(0.0)
    return df.withColumns(out)


def balances(df: DataFrame, profile: str = SQL) -> DataFrame:
    """AccountPrincipal = |balance|, Limit = market value for loans, AvailableBalance = limit - balance,
    aggregated and average monthly balance. Deposits have no limit (sql NULL, frame 0); frame floors
    the available balance at 0 and also reports it as UndrawnExposure."""
    b = F.col("AccountBalance")
    limit = F.when(is_loan(), F.col("MarketValue"))
    if profile == FRAME:
        limit = limit.otherwise(F.lit(0.0))
    df = df.withColumns({"AccountPrincipal": F.abs(b), "Limit": limit})
    avail = F.col("Limit") - b
    if profile == SQL:
        avail = F.when(is_loan(), avail)
    else:
        avail = floor_at(avail, 0.0)
    df = df.withColumn("AvailableBalance", avail)
    if profile == FRAME:
        df = df.withColumn("UndrawnExposure", F.col("AvailableBalance"))
    df = df.withColumn("AggregatedMonthlyBalance", b * F.col("DayOfMonth"))
    return df.withColumn("AverageMonthlyBalance", div("AggregatedMonthlyBalance", "DayOfMonth"))


def apply_percentages(df: DataFrame, profile: str = SQL) -> DataFrame:
    """AdvanceAmount, CashbackAmount and AllocatedCashCollateral from the parameter percentages.

    Loans pledge |balance| x CollateralPct; sql deposits balance x CollateralPct, frame deposits 0.
    NULL percentages stay NULL. frame pays cashback on variable-rate loans only, 0 otherwise.
    """
    b = F.col("AccountBalance")
    coll = F.when(is_loan(), F.abs(b) * F.col("CollateralPct"))
    coll = coll.otherwise(b * F.col("CollateralPct") if profile == SQL else F.lit(0.0))
    cashback = b * F.col("CashbackPct")
    if profile == FRAME:
        cashback = F.when(is_loan() & (F.col("InterestRateType") == "Variable"), cashback).otherwise(F.lit(0.0))
    return df.withColumns({
        "AdvanceAmount": b * F.col("AdvancePct"),
        "CashbackAmount": cashback,
        "AllocatedCashCollateral": coll,
    })


def accrue_interest(df: DataFrame, profile: str = SQL) -> DataFrame:
    """InterestAccrued = balance x rate/100 x days/365: days since settlement for loans; sql deposits use
    days since origination, frame deposits accrue 0."""
    b, rate = F.col("AccountBalance"), F.col("InterestRate") / 100.0
    loan_ia = b * rate * (F.col("DaysSinceSettlement") / 365.0)
    dep_ia = b * rate * (F.col("DaysSinceOrigination") / 365.0) if profile == SQL else F.lit(0.0)
    return df.withColumn("InterestAccrued", F.when(is_loan(), loan_ia).otherwise(dep_ia))


def affordability(df: DataFrame) -> DataFrame:
    """Frame rule: income from repayment and a debt-service ratio (0.30 when missing or 0), at most
    60,000 a month on retail loans; loan-to-income, living expenses on residential loans,
    disposable income and an affordability flag. Needs MonthlyRepayment."""
    dsr = F.col("DebtServiceRatio")
    dsr = F.when(dsr.isNull() | (dsr == 0), F.lit(0.30)).otherwise(dsr)
    income = div("MonthlyRepayment", dsr)
    income = F.when((F.col("AccountType") == "Retail Loan") & (income > 60000.0), F.lit(60000.0)).otherwise(income)
    df = df.withColumn("MonthlyIncome", F.when(is_loan(), income))
    df = df.withColumn("AnnualIncome", F.col("MonthlyIncome") * 12.0)
    df = df.withColumn("LoanToIncome", div(F.abs(F.col("AccountBalance")), F.col("AnnualIncome")))
    df = df.withColumn("EstimatedLivingExpenses",
                       F.when(F.col("CollateralCategory").isin(RESIDENTIAL), F.lit(2400.0)))
    ndi = F.col("MonthlyIncome") - F.col("MonthlyRepayment") - F.col("EstimatedLivingExpenses")
    df = df.withColumn("NetDisposableIncome", ndi)
    n = F.col("NetDisposableIncome")
    return df.withColumn("AffordabilityFlag",
                         F.when(n > 500, "Comfortable").when(n > 0, "Tight").when(n < 0, "Unaffordable")
                         .otherwise("N/A"))


def project_balance(df: DataFrame, shock_col: str | None = None) -> DataFrame:
    """BalanceNextMonth one month ahead, frame rules without random noise.

    r is the compounding monthly rate (0 when unknown), s the stress score (0.5 when
    unknown) and m the macro volatility (0.6). Loans: B - (|B| r - repayment)(1 + 0.1 s + 0.05 m);
    deposits: min(B + B (r - 0.2 s + 0.1 m), 0). An optional shock column adds shock x |B|.
    Rounded half-even to cents. The projection subtracts interest and adds the repayment,
    so amortising loans grow; that is the rule as defined.
    """
    b = F.col("AccountBalance")
    pr = F.abs(b)
    r = F.coalesce(F.pow(1.0 + F.col("InterestRate") / 100.0, 1.0 / 12.0) - 1.0, F.lit(0.0))
    s = F.coalesce(F.col("StressScore"), F.lit(0.5))
    m = F.coalesce(F.col("MacroVolatilityIndex"), F.lit(0.6))
    e = (F.coalesce(F.col(shock_col), F.lit(0.0)) * pr) if shock_col else F.lit(0.0)
    maturity = F.coalesce(F.col("DateOfMaturity"), F.add_months(F.col("DateOfPortfolio"), 360))
    n = F.bround(F.datediff(maturity, F.col("DateOfPortfolio")) / 30.0, 0)
    amort = F.col("AmortizationType")
    pay = F.when(amort == "P&I", annuity(pr, r, n)).when(amort == "InterestOnly", pr * r).otherwise(F.lit(0.0))
    pay = F.coalesce(F.bround(pay, 2), F.lit(0.0))
    loan_next = b - ((pr * r - pay) * (1.0 + 0.1 * s + 0.05 * m) + e)
    dep = b + b * (r - 0.2 * s + 0.1 * m) + e
    dep_next = F.when(dep > 0, F.lit(0.0)).otherwise(dep)
    nxt = F.when(is_deposit(), dep_next).otherwise(loan_next)
    return df.withColumn("BalanceNextMonth", F.when(b.isNotNull(), F.bround(nxt, 2)))

