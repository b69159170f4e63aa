"""Capital jobs: RWA components per account, capital positions per run and scenario, RWA breakdowns and
the largest RWA groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import capital as cap
from loanbook.plans import core
from loanbook.plans import sqltext as q
from loanbook.session import output_dir
from loanbook.sources import tables as tb

KEYS = ["RunTimestamp", "AccountID"]
_COLS = ["RunTimestamp", "AccountID", "AccountType", "AccountBalance", "ExposureAtDefault", "OffBalAmount",
         "CreditConversionFactor", "RiskWeight", "RegulatoryAssetClass", "ExposureGroup", "GeographicRegion",
         "Vintage"]


def account_components(spark: SparkSession, root: str) -> DataFrame:
    """RWA components of every account row: loans with their warehouse EAD, group and weight, deposits with
    their deposit EAD, no off-balance amount and no weight."""
    loans = core.loan_core(spark, root, core.PARAMS).select(*_COLS)
    deps = core.deposit_core(spark, root, {"simulated_parameters": ["CollateralPct"]}) \
        .withColumn("RiskWeight", F.lit(None).cast("double")).select(*_COLS)
    return cap.rwa_components(loans.unionByName(deps))


def rwa_components(spark: SparkSession, root: str) -> DataFrame:
    """On- and off-balance exposure and RWA of every account, conventional method, missing inputs as zero."""
    return account_components(spark, root).select(*KEYS, "EAD_On", "EAD_Off", "RiskWeight", "RWA_On", "RWA_Off",
                                                  "RWA_Total")


_DEP_EAD = ("CASE WHEN AccountBalance <= 0 THEN 0.0 ELSE "
            + q.floor_at("AccountBalance * (InterestRate / 100.0) * (datediff('day', DateOfOrigination, DateOfPortfolio) / 365.0)"
                         " + AccountBalance - abs(AccountBalance) * (AccountBalance * CollateralPct) - AccountBalance * CollateralPct",
                         0.0) + " END")

COMPONENTS_CTE = f"WITH {q.loan_core_cte()}" + f""",
acc AS (SELECT RunTimestamp, AccountID, AccountBalance, DateOfPortfolio, GeographicRegion, CollateralCategory, AmortizationType,
               LVR, EAD, Available AS OffBal, 1.0 AS CCF, RW, ExposureGroup FROM lc
        UNION ALL
        SELECT d.RunTimestamp, d.AccountID, d.AccountBalance, d.DateOfPortfolio, d.GeographicRegion, NULL, NULL, NULL,
               {_DEP_EAD}, 0.0, 0.0, NULL, 'N/A'
        FROM {q.DEPOSITS} d
        LEFT JOIN (SELECT DISTINCT RunTimestamp, AccountID, CollateralPct FROM simulated_parameters) p USING (RunTimestamp, AccountID)),
c0 AS (SELECT *, greatest(coalesce(EAD, 0.0), 0.0) AS EAD_On,
              greatest(coalesce(OffBal, 0.0), 0.0) * least(greatest(coalesce(CCF, 0.0), 0.0), 1.0) AS EAD_Off,
              greatest(coalesce(RW, 0.5), 0.0) AS RiskWeight FROM acc),
comp AS (SELECT *, EAD_On * RiskWeight AS RWA_On, EAD_Off * RiskWeight AS RWA_Off,
                EAD_On * RiskWeight + EAD_Off * RiskWeight AS RWA_Total FROM c0)
"""

RWA_COMPONENTS_SQL = COMPONENTS_CTE + """
SELECT RunTimestamp, AccountID, EAD_On, EAD_Off, RiskWeight, RWA_On, RWA_Off, RWA_Total FROM comp
"""


def _scenario_grid(spark: SparkSession, root: str, scenarios: DataFrame) -> DataFrame:
    sums = cap.portfolio_sums(account_components(spark, root))
    return cap.capital_measures(sums, scenarios)


def capital_summary(spark: SparkSession, root: str, scenario: str = "Base") -> DataFrame:
    """One run's capital position under one named scenario, for every run."""
    sc = tb.read_table(spark, root, "capital_scenarios").where(F.col("name") == scenario)
    return _scenario_grid(spark, root, sc).drop("scenario")


_MEASURES_SQL = """
sums AS (SELECT RunTimestamp, sum(RWA_Total) AS rwa, sum(abs(coalesce(AccountBalance, 0.0))) + sum(greatest(coalesce(OffBal, 0.0), 0.0)) AS lev
         FROM comp GROUP BY RunTimestamp),
g0 AS (SELECT sums.*, s.name AS scenario, s.cet1, s.at1, s.tier2, s.min_total_cap_ratio,
              CASE WHEN coalesce(s.use_stress_addon AND s.stress_multiplier > 0, false) THEN rwa * (1 + s.stress_multiplier) ELSE rwa END AS Total_RWA,
              s.min_total_cap_ratio + coalesce(s.ccb, 0.0) + coalesce(s.ccyb, 0.0) + coalesce(s.dsib, 0.0) + coalesce(s.pillar2, 0.0) AS Total_Req_Ratio
       FROM sums, capital_scenarios s {where})
SELECT RunTimestamp, {scen} Total_RWA, min_total_cap_ratio AS Min_Capital_Ratio, Total_Req_Ratio - min_total_cap_ratio AS Buffers_Ratio,
       Total_Req_Ratio, Total_RWA * Total_Req_Ratio AS Required_Capital_Amount, cet1 AS Available_CET1, cet1 + at1 AS Available_Tier1,
       cet1 + at1 + tier2 AS Available_TotalCapital,
       CASE WHEN Total_RWA > 0 THEN cet1 / Total_RWA END AS CET1_Ratio,
       CASE WHEN Total_RWA > 0 THEN (cet1 + at1) / Total_RWA END AS Tier1_Ratio,
       CASE WHEN Total_RWA > 0 THEN (cet1 + at1 + tier2) / Total_RWA END AS Total_Capital_Ratio,
       lev AS Leverage_Exposure_Proxy, CASE WHEN lev > 0 THEN (cet1 + at1) / lev END AS Leverage_Ratio
FROM g0
"""

CAPITAL_SUMMARY_SQL = COMPONENTS_CTE + "," + _MEASURES_SQL.format(where="WHERE s.name = 'Base'", scen="")


def capital_scenarios_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every capital scenario against every run from one aggregation of the portfolio; publishes the
    per-scenario results, the RWA breakdown and the ten largest groups per dimension as Parquet tables
    under ``out`` and returns the results table."""
    out = out or output_dir(spark, "capital")
    comp = account_components(spark, root).select(
        "RunTimestamp", "AccountBalance", "OffBalAmount", "EAD_On", "EAD_Off", "RWA_On", "RWA_Off", "RWA_Total",
        *cap.BREAKDOWN_DIMENSIONS)
    # Written once and read back: the three published tables share one scan of the accounts.
    comp_path = f"{out}/_components"
    comp.write.mode("overwrite").parquet(comp_path)
    comp = spark.read.parquet(comp_path)
    scenarios = tb.read_table(spark, root, "capital_scenarios")
    results = cap.capital_measures(cap.portfolio_sums(comp), scenarios)
    breakdown = cap.rwa_breakdown(comp)
    results.write.mode("overwrite").parquet(f"{out}/scenario_results")
    breakdown.write.mode("overwrite").partitionBy("RunTimestamp").parquet(f"{out}/rwa_breakdown")
    bd = spark.read.parquet(f"{out}/rwa_breakdown")
    cap.top_groups(bd).write.mode("overwrite").parquet(f"{out}/top_rwa_groups")
    return spark.read.parquet(f"{out}/scenario_results")


CAPITAL_SCENARIOS_RUN_SQL = COMPONENTS_CTE + "," + _MEASURES_SQL.format(where="", scen="scenario,")


def _breakdown_input(spark: SparkSession, root: str) -> DataFrame:
    return account_components(spark, root)


def rwa_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Unstressed exposure and RWA of each run by asset class, exposure group, region and vintage."""
    return cap.rwa_breakdown(_breakdown_input(spark, root))


_EXPOSURE_CLASS = """CASE WHEN CollateralCategory = 'Residential Property' AND coalesce(LVR <= 0.8 AND AmortizationType = 'P&I', false)
                 THEN 'Standard Residential Mortgage'
            WHEN CollateralCategory = 'Residential Property' THEN 'Non-standard Residential Mortgage'
            WHEN CollateralCategory IN ('Commercial', 'Agri', 'Dev Finance') AND coalesce(LVR <= 0.6 AND AmortizationType = 'P&I', false)
                 THEN 'Standard Commercial Property'
            WHEN CollateralCategory IN ('Commercial', 'Agri', 'Dev Finance') THEN 'Non-standard Commercial Property'
            WHEN CollateralCategory IN ('PI', 'Other') THEN 'Other Secured Exposure' ELSE 'Unsecured Exposure' END"""

BREAKDOWN_CTE = COMPONENTS_CTE + f""",
dims AS (SELECT *, CASE WHEN RW IS NULL THEN NULL ELSE {_EXPOSURE_CLASS} END AS RegulatoryAssetClass,
                upper(trim(GeographicRegion)) AS Region,
                CAST(year(DateOfPortfolio) * 100 + month(DateOfPortfolio) AS VARCHAR) AS Vintage FROM comp),
bd AS (SELECT RunTimestamp, 'RegulatoryAssetClass' AS dimension, RegulatoryAssetClass AS group_value,
              sum(EAD_On) AS EAD_On, sum(EAD_Off) AS EAD_Off, sum(RWA_On) AS RWA_On, sum(RWA_Off) AS RWA_Off, sum(RWA_Total) AS RWA_Total
       FROM dims GROUP BY 1, 2, 3
       UNION ALL
       SELECT RunTimestamp, 'ExposureGroup', ExposureGroup, sum(EAD_On), sum(EAD_Off), sum(RWA_On), sum(RWA_Off), sum(RWA_Total)
       FROM dims GROUP BY 1, 2, 3
       UNION ALL
       SELECT RunTimestamp, 'GeographicRegion', Region, sum(EAD_On), sum(EAD_Off), sum(RWA_On), sum(RWA_Off), sum(RWA_Total)
       FROM dims GROUP BY 1, 2, 3
       UNION ALL
       SELECT RunTimestamp, 'Vintage', Vintage, sum(EAD_On), sum(EAD_Off), sum(RWA_On), sum(RWA_Off), sum(RWA_Total)
       FROM dims GROUP BY 1, 2, 3),
bd2 AS (SELECT *, RWA_Total / NULLIF(EAD_On + EAD_Off, 0) AS RWA_Density FROM bd)
"""

RWA_BREAKDOWN_SQL = BREAKDOWN_CTE + "SELECT * FROM bd2"


def top_rwa_groups(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten groups with the largest RWA per run and breakdown dimension."""
    return cap.top_groups(cap.rwa_breakdown(_breakdown_input(spark, root)), n)


TOP_RWA_GROUPS_SQL = BREAKDOWN_CTE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY RunTimestamp, dimension ORDER BY RWA_Total DESC NULLS LAST,
                                          group_value ASC NULLS LAST) AS r FROM bd2)
SELECT RunTimestamp, dimension, CAST(r AS INTEGER) AS rank_in_dimension, group_value, RWA_Total, RWA_Density
FROM ranked WHERE r <= 10
"""
