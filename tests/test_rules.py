"""Hand-computed cases for the account, credit, regulatory and capital rules, including boundaries,
NULLs and zero divisors. Every row here is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanbook.operators import accounts as acc
from loanbook.operators import capital as cap
from loanbook.operators import credit as cr
from loanbook.operators import quality as qa
from loanbook.operators.customers import exposure_rank
from loanbook.plans import core

ASOF = dt.date(2026, 1, 31)


def loan_row(**kw):
    base = dict(RunTimestamp="2026-02-01_00-00-00", DateOfPortfolio=ASOF, AccountID=1, NumberID="1RTE",
                AccountSource="RTE", AccountType="Retail Loan", CustomerID=10, AccountBalance=100000.0,
                MarketValue=200000.0, InterestRate=5.0, CreditScore=800, CollateralCategory="Residential Property",
                AmortizationType="P&I", DateOfOrigination=ASOF - dt.timedelta(days=365),
                DateOfSettlement=ASOF - dt.timedelta(days=365), DateOfMaturity=ASOF + dt.timedelta(days=3600),
                ArrearsAmount=0.0, ArrearsDays=0, AccountProvision=0.0, Currency="AUD", CollateralPct=0.75,
                AdvancePct=0.0, CashbackPct=None, BaseRate=4.0, AddonRate=2.0)
    base.update(kw)
    return base


SCHEMA = ("RunTimestamp string, DateOfPortfolio date, AccountID long, NumberID string, AccountSource string, "
          "AccountType string, CustomerID long, AccountBalance double, MarketValue double, InterestRate double, "
          "CreditScore int, CollateralCategory string, AmortizationType string, DateOfOrigination date, "
          "DateOfSettlement date, DateOfMaturity date, ArrearsAmount double, ArrearsDays int, AccountProvision double, "
          "Currency string, CollateralPct double, AdvancePct double, CashbackPct double, BaseRate double, "
          "AddonRate double")


def loans_df(spark, rows):
    df = spark.createDataFrame([tuple(r[k.split()[0]] for k in SCHEMA.split(", ")) for r in rows], SCHEMA)
    for c in ["FeesCharged", "FundingCost", "OperationalCost", "StressScore", "MacroVolatilityIndex",
              "BasisCost", "LiquidityRate", "FundingIndex"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    return df.withColumns({"WithdrawalHistory": F.lit(None).cast("int"), "product_table": F.lit("retail_loans")})


def test_one_retail_loan_warehouse_profile(spark):
    r = core.loan_fields(loans_df(spark, [loan_row()])).first()
    assert r["LVR"] == pytest.approx(0.5)
    assert r["InterestAccrued"] == pytest.approx(5000.0)
    assert r["ExposureAtDefault"] == pytest.approx(5000.0)
    assert r["ExposureNetCredit"] == pytest.approx(105000.0)
    assert r["PD"] == pytest.approx(0.2)
    assert r["LGD"] == pytest.approx(0.235)
    assert r["ExpectedCreditLoss"] == pytest.approx(235.0)
    assert r["RiskWeight"] == pytest.approx(0.75)
    assert r["OnBalRWA"] == pytest.approx(3750.0)
    assert r["OffBalRWA"] == pytest.approx(78745.5)
    assert r["TotalRWA"] == pytest.approx(82495.5)
    assert r["CapitalCharge"] == pytest.approx(6599.64)
    assert r["BaselExpectedLoss"] == pytest.approx(200.0)
    assert (r["RiskGrade"], r["RiskClass"]) == (6, "Low")


def test_repayment_golden_cases(spark):
    rows = [loan_row(AccountID=i, AccountBalance=300000.0, InterestRate=6.0, AmortizationType=a,
                     DateOfMaturity=ASOF + dt.timedelta(days=360 * 30)) for i, a in
            enumerate(["P&I", "InterestOnly", "Bullet"])]
    df = acc.repayments(acc.periodic_rates(acc.tenor_fields(loans_df(spark, rows))))
    got = {r["AmortizationType"]: r["MonthlyRepayment"] for r in df.collect()}
    assert got["P&I"] == pytest.approx(1798.6516, abs=1e-4)
    assert got["InterestOnly"] == pytest.approx(1500.0)
    assert got["Bullet"] == 0.0
    frame = acc.repayments(acc.periodic_rates(acc.tenor_fields(loans_df(spark, rows), acc.FRAME), acc.FRAME),
                           acc.FRAME)
    fgot = {r["AmortizationType"]: r["MonthlyRepayment"] for r in frame.collect()}
    assert fgot["P&I"] == pytest.approx(1768.11)
    assert fgot["InterestOnly"] == pytest.approx(1460.27)


def test_term_tie_rounds_by_profile(spark):
    df = loans_df(spark, [loan_row(DateOfMaturity=ASOF + dt.timedelta(days=75))])
    assert acc.tenor_fields(df, acc.SQL).first()["Term"] == 3
    assert acc.tenor_fields(df, acc.FRAME).first()["Term"] == 2


def test_arrears_edges(spark):
    days = [0, 1, 29, 30, 59, 60, 90, 91]
    rows = [loan_row(AccountID=i, ArrearsDays=d) for i, d in enumerate(days)]
    df = cr.delinquency(cr.ecl_stages(loans_df(spark, rows).withColumns(
        {"ExpectedCreditLoss": F.lit(1.0), "PD": F.lit(0.1), "LGD": F.lit(0.2)})))
    got = {r["ArrearsDays"]: (r["StageOfECL"], r["ArrearsBucket"]) for r in df.collect()}
    assert [got[d][0] for d in days] == [0, 1, 1, 2, 2, 3, 3, 3]
    assert got[89 if 89 in got else 90][1] == "90+"
    assert got[60][1] == "60-89"


def test_lvr_edges_and_zero_divisors(spark):
    rows = [loan_row(AccountID=1, AccountBalance=0.0), loan_row(AccountID=2, AccountBalance=160000.0),
            loan_row(AccountID=3, MarketValue=None), loan_row(AccountID=4, MarketValue=0.0),
            loan_row(AccountID=5, InterestRate=0.0)]
    df = acc.lvr_band(acc.loan_to_value(loans_df(spark, rows)))
    got = {r["AccountID"]: r for r in df.collect()}
    assert got[1]["LVRBand"] == "0 to <= 5%"
    assert (got[2]["LVRBand"], got[2]["LMIFlag"]) == ("75 to <= 80%", "N")
    assert got[3]["LVRBand"] == ">100%" and got[3]["LVR"] is None
    assert got[4]["LVR"] is None
    rep = acc.repayments(acc.periodic_rates(acc.tenor_fields(loans_df(spark, rows)))).collect()
    assert {r["AccountID"]: r["MonthlyRepayment"] for r in rep}[5] is None


def test_null_keeping_clip(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (0.5,), (2.0,)], "x double")
    got = [r[0] for r in df.select(cr.clip("x", 0.0, 1.0)).collect()]
    assert got == [None, 0.0, 0.5, 1.0]


def test_rank_with_gaps_and_dense(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 10.0), (3, 5.0), (4, None)],
                               "AccountID long, TotalAccountExposure double") \
        .withColumns({"product_table": F.lit("t"), "RunTimestamp": F.lit("r"), "CustomerID": F.lit(1).cast("long")})
    gaps = {r["AccountID"]: r["GroupExposureRank"] for r in exposure_rank(df).collect()}
    assert gaps == {1: 1, 2: 1, 3: 3, 4: 4}
    dense = {r["AccountID"]: r["GroupExposureRank"] for r in exposure_rank(df, profile="frame").collect()}
    assert dense == {1: 1, 2: 1, 3: 2, 4: 3}


def test_capital_golden_case(spark):
    sums = spark.createDataFrame([("r", 455_691_800.0, 1.0e9)],
                                 "RunTimestamp string, RWA_Unstressed double, Leverage_Exposure_Proxy double")
    sc = spark.createDataFrame(
        [("Base", 6.5e9, 1.5e9, 1.0e9, 0.08, 0.025, None, None, None, 0.0, False),
         ("Mild_Stress", 6.5e9, 1.5e9, 1.0e9, 0.08, 0.025, None, None, None, 0.10, True)],
        "name string, cet1 double, at1 double, tier2 double, min_total_cap_ratio double, ccb double, ccyb double, "
        "dsib double, pillar2 double, stress_multiplier double, use_stress_addon boolean")
    got = {r["scenario"]: r for r in cap.capital_measures(sums, sc).collect()}
    base, mild = got["Base"], got["Mild_Stress"]
    assert base["Required_Capital_Amount"] == pytest.approx(47_847_639, rel=1e-7)
    assert base["CET1_Ratio"] == pytest.approx(14.2640, abs=1e-4)
    assert base["Tier1_Ratio"] == pytest.approx(17.5557, abs=1e-4)
    assert base["Total_Capital_Ratio"] == pytest.approx(19.7502, abs=1e-4)
    assert mild["Total_RWA"] == pytest.approx(501_260_980, rel=1e-7)
    assert mild["Total_RWA"] == pytest.approx(base["Total_RWA"] * 1.10, rel=1e-12)
    assert mild["CET1_Ratio"] == pytest.approx(12.9673, abs=1e-4)


def test_row_count_drift_thresholds(spark):
    counts = spark.createDataFrame([("t", f"r{i}", n) for i, n in enumerate([100, 105])] +
                                   [("u", "r0", 100), ("u", "r1", 106)] + [("v", "r0", 100), ("v", "r1", 120)] +
                                   [("w", "r0", 100), ("w", "r1", 121)],
                                   "table_name string, RunTimestamp string, rows long")
    got = {r["table_name"]: r["status"] for r in qa.row_count_drift(counts).collect()}
    assert got == {"t": "stable", "u": "alert", "v": "alert", "w": "block"}


def test_deposit_warehouse_rules(spark):
    row = loan_row(AccountType="Retail Deposit", AccountBalance=-10000.0, CreditScore=800, MarketValue=None)
    df = core.deposit_fields(loans_df(spark, [row]).drop("ArrearsDays", "MarketValue"))
    r = df.first()
    assert r["ExposureAtDefault"] == 0.0 and r["ExpectedCreditLoss"] == 0.0
    assert r["LGD"] == pytest.approx(0.16) and r["StageOfECL"] == 0
    assert r["LiquidityBucket"] == "Short" and r["Term"] == 0


def test_frame_profile_boundaries(spark):
    rows = [loan_row(AccountID=1, AccountBalance=0.0), loan_row(AccountID=2, MarketValue=None),
            loan_row(AccountID=3, ArrearsDays=90, ArrearsAmount=10.0), loan_row(AccountID=4, ArrearsDays=91,
                                                                                ArrearsAmount=10.0),
            loan_row(AccountID=5, ArrearsDays=None, ArrearsAmount=None)]
    df = loans_df(spark, rows)
    bands = {r["AccountID"]: r["LVRBand"] for r in acc.lvr_band(acc.loan_to_value(df, acc.FRAME), acc.FRAME).collect()}
    assert bands[1] is None and bands[2] is None
    sql_bands = {r["AccountID"]: r["LVRBand"] for r in acc.lvr_band(acc.loan_to_value(df)).collect()}
    assert sql_bands[1] == "0 to <= 5%" and sql_bands[2] == ">100%"
    frame = cr.impairment(cr.delinquency(df.withColumn("InterestNotBoughtToAccount", F.lit(0.0)), acc.FRAME),
                          acc.FRAME)
    got = {r["AccountID"]: (r["ImpairedFlag"], r["ArrearsBucket"]) for r in frame.collect()}
    assert got[3][0] is False and got[4][0] is True and got[5][1] == "0"
    sql = {r["AccountID"]: r["ArrearsBucket"] for r in cr.delinquency(df).collect()}
    assert sql[5] == "90+"


def test_frame_monthly_rate_compounds(spark):
    df = acc.periodic_rates(loans_df(spark, [loan_row(InterestRate=12.0)]), acc.FRAME).first()
    assert df["MonthlyRate"] == pytest.approx(1.12 ** (1 / 12) - 1)
    assert acc.periodic_rates(loans_df(spark, [loan_row(InterestRate=12.0)])).first()["MonthlyRate"] == pytest.approx(0.01)
