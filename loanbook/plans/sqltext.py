"""Building blocks for the reference SQL (DuckDB dialect) that states what a job returns.

Each job module keeps its reference SQL as a top-level constant beside the job;
tests run it in DuckDB over the same Parquet tables and compare. The helpers keep
the NULL rules identical to the Spark side: clips keep NULL, division by zero
gives NULL.
"""

from __future__ import annotations


def clip(x: str, lo, hi) -> str:
    return f"(CASE WHEN ({x}) IS NULL THEN NULL WHEN ({x}) < {lo} THEN {lo} WHEN ({x}) > {hi} THEN {hi} ELSE ({x}) END)"


def floor_at(x: str, lo) -> str:
    return f"(CASE WHEN ({x}) IS NULL THEN NULL WHEN ({x}) < {lo} THEN {lo} ELSE ({x}) END)"


def cap_at(x: str, hi) -> str:
    return f"(CASE WHEN ({x}) IS NULL THEN NULL WHEN ({x}) > {hi} THEN {hi} ELSE ({x}) END)"


def div(a: str, b: str) -> str:
    return f"(({a}) / NULLIF(({b}), 0))"


def distinct(table: str, cols: str = "*") -> str:
    return f"(SELECT DISTINCT {cols} FROM {table})"


LOANS = ("(SELECT *, 'retail_loans' AS product_table FROM (SELECT DISTINCT * FROM retail_loans) "
         "UNION ALL BY NAME SELECT *, 'business_loans' AS product_table FROM (SELECT DISTINCT * FROM business_loans))")

DEPOSITS = ("(SELECT *, 'retail_deposits' AS product_table FROM (SELECT DISTINCT * FROM retail_deposits) "
            "UNION ALL BY NAME SELECT *, 'business_deposits' AS product_table "
            "FROM (SELECT DISTINCT * FROM business_deposits))")

PRODUCTS = (f"(SELECT * FROM {LOANS} UNION ALL BY NAME SELECT * FROM {DEPOSITS})")

PD = "(1 - " + clip("CreditScore / 1000.0", 0.01, 0.99) + ")"
LVR = div("AccountBalance", "MarketValue")
TERM = "CAST(round(datediff('day', DateOfPortfolio, DateOfMaturity) / 30.0) AS INTEGER)"


def loan_core_cte(params: bool = True) -> str:
    """CTEs ``lc`` (loan rows with IA, C, LVR, EAD, ENC, PD, LGD, ECL, stage, group, RW) for reuse."""
    join = ("LEFT JOIN (SELECT DISTINCT RunTimestamp, AccountID, CollateralPct, AdvancePct, CashbackPct "
            "FROM simulated_parameters) p USING (RunTimestamp, AccountID)") if params else ""
    sel_p = ", p.CollateralPct, p.AdvancePct, p.CashbackPct" if params else ", NULL::DOUBLE AS CollateralPct, NULL::DOUBLE AS AdvancePct, NULL::DOUBLE AS CashbackPct"
    ead = ("CASE WHEN AccountBalance <= 0 THEN 0.0 ELSE "
           + floor_at("IA + AccountBalance - (AccountBalance - C) - C", 0.0) + " END")
    lgd = clip("0.25 + " + clip("0.15 * (LVR - 0.6)", -0.10, 0.30)
               + " - 0.05 * (CASE WHEN LVR > 0.80 THEN 1.0 ELSE 0.0 END) + 0.20 * "
               + cap_at(div("ArrearsAmount", "MarketValue"), 1.0), 0.10, 0.90)
    return f"""l0 AS (SELECT l.*{sel_p} FROM {LOANS} l {join}),
l1 AS (SELECT *, AccountBalance * (InterestRate / 100.0) * (datediff('day', DateOfSettlement, DateOfPortfolio) / 365.0) AS IA,
              abs(AccountBalance) * CollateralPct AS C, {LVR} AS LVR, {PD} AS PD,
              CASE WHEN ArrearsDays >= 60 THEN 3 WHEN ArrearsDays >= 30 THEN 2 WHEN ArrearsDays >= 1 THEN 1 ELSE 0 END AS StageOfECL,
              CASE WHEN AccountSource = 'RTE' THEN 'RETL' WHEN AccountSource = 'BBK' AND AccountBalance > 1000000 THEN 'CORP'
                   WHEN CollateralCategory = 'Residential Property' THEN 'RESI'
                   WHEN CollateralCategory IN ('Commercial', 'Agri', 'Dev Finance') THEN 'COMM' ELSE 'N/A' END AS ExposureGroup
       FROM l0),
lc AS (SELECT *, {ead} AS EAD, {floor_at('IA + AccountBalance', 0.0)} AS ENC, {lgd} AS LGD,
              CASE WHEN ExposureGroup = 'RETL' AND LVR > 0.80 THEN 0.50 WHEN ExposureGroup = 'RETL' THEN 0.75
                   WHEN ExposureGroup = 'CORP' THEN 1.00 ELSE 0.50 END AS RW,
              (MarketValue - AccountBalance) AS Available
       FROM l1)"""
