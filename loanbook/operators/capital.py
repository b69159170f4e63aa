"""Capital engine: conventional RWA components, per-run capital positions under scenarios, and RWA
breakdowns by dimension.

The portfolio is aggregated once per run; scenarios only rescale and divide the
per-run sums, so evaluating many scenarios never rescans the accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.expr import div, floor_at, trim_upper

BREAKDOWN_DIMENSIONS = ["RegulatoryAssetClass", "ExposureGroup", "GeographicRegion", "Vintage"]


def rwa_components(df: DataFrame) -> DataFrame:
    """EAD_On = max(EAD, 0); EAD_Off = max(OffBalAmount, 0) x clip(CCF, 0, 1); RiskWeight = max(RW, 0);
    RWA_On, RWA_Off and RWA_Total. NULL inputs count as 0, a missing risk weight as 0.5; no output is NULL.

    Needs ExposureAtDefault, OffBalAmount, CreditConversionFactor and RiskWeight.
    """
    ead = F.coalesce(F.col("ExposureAtDefault"), F.lit(0.0))
    off = F.coalesce(F.col("OffBalAmount"), F.lit(0.0))
    ccf = F.coalesce(F.col("CreditConversionFactor"), F.lit(0.0))
    rw = F.coalesce(F.col("RiskWeight"), F.lit(0.5))
    df = df.withColumns({
        "EAD_On": F.greatest(ead, F.lit(0.0)),
        "EAD_Off": F.greatest(off, F.lit(0.0)) * F.least(F.greatest(ccf, F.lit(0.0)), F.lit(1.0)),
        "RiskWeight": F.greatest(rw, F.lit(0.0)),
    })
    df = df.withColumns({"RWA_On": F.col("EAD_On") * F.col("RiskWeight"),
                         "RWA_Off": F.col("EAD_Off") * F.col("RiskWeight")})
    return df.withColumn("RWA_Total", F.col("RWA_On") + F.col("RWA_Off"))


def portfolio_sums(components: DataFrame, by: Sequence[str] = ("RunTimestamp",),
                   exposure_cols: Sequence[str] = ("AccountBalance",)) -> DataFrame:
    """Per-run sums the capital measures need: unstressed RWA and the leverage exposure proxy
    (sum of |exposure columns| plus sum of positive off-balance amounts, NULLs as 0)."""
    lev = sum((F.abs(F.coalesce(F.col(c), F.lit(0.0))) for c in exposure_cols), F.lit(0.0))
    return components.groupBy(*by).agg(
        F.sum("RWA_Total").alias("RWA_Unstressed"),
        F.sum(lev).alias("__lev_on"),
        F.sum(F.greatest(F.coalesce(F.col("OffBalAmount"), F.lit(0.0)), F.lit(0.0))).alias("__lev_off"),
    ).withColumn("Leverage_Exposure_Proxy", F.col("__lev_on") + F.col("__lev_off")).drop("__lev_on", "__lev_off")


def capital_measures(sums: DataFrame, scenarios: DataFrame, by: Sequence[str] = ("RunTimestamp",)) -> DataFrame:
    """The thirteen capital measures for every (run, scenario).

    Both inputs are aggregates, one row per run and one per scenario; pairing each run
    with each scenario is the purpose.
    """
    sc = scenarios.select(
        F.col("name").alias("scenario"), "cet1", "at1", "tier2", "min_total_cap_ratio", "ccb",
        F.coalesce("ccyb", F.lit(0.0)).alias("ccyb"), F.coalesce("dsib", F.lit(0.0)).alias("dsib"),
        F.coalesce("pillar2", F.lit(0.0)).alias("pillar2"), "stress_multiplier", "use_stress_addon")
    grid = sums.crossJoin(sc)
    m = F.col("stress_multiplier")
    addon = F.coalesce(F.col("use_stress_addon") & (m > 0), F.lit(False))
    rwa = F.when(addon, F.col("RWA_Unstressed") * (1.0 + m)).otherwise(F.col("RWA_Unstressed"))
    req = (F.col("min_total_cap_ratio") + F.coalesce(F.col("ccb"), F.lit(0.0)) + F.col("ccyb") + F.col("dsib")
           + F.col("pillar2"))
    grid = grid.withColumns({
        "Total_RWA": rwa,
        "Min_Capital_Ratio": F.col("min_total_cap_ratio"),
        "Total_Req_Ratio": req,
        "Available_CET1": F.col("cet1"),
        "Available_Tier1": F.col("cet1") + F.col("at1"),
        "Available_TotalCapital": F.col("cet1") + F.col("at1") + F.col("tier2"),
    })
    pos = F.col("Total_RWA") > 0
    grid = grid.withColumns({
        "Buffers_Ratio": F.col("Total_Req_Ratio") - F.col("Min_Capital_Ratio"),
        "Required_Capital_Amount": F.col("Total_RWA") * F.col("Total_Req_Ratio"),
        "CET1_Ratio": F.when(pos, F.col("Available_CET1") / F.col("Total_RWA")),
        "Tier1_Ratio": F.when(pos, F.col("Available_Tier1") / F.col("Total_RWA")),
        "Total_Capital_Ratio": F.when(pos, F.col("Available_TotalCapital") / F.col("Total_RWA")),
        "Leverage_Ratio": F.when(F.col("Leverage_Exposure_Proxy") > 0,
                                 F.col("Available_Tier1") / F.col("Leverage_Exposure_Proxy")),
    })
    return grid.select(*by, "scenario", *CAPITAL_MEASURES)


CAPITAL_MEASURES = ["Total_RWA", "Min_Capital_Ratio", "Buffers_Ratio", "Total_Req_Ratio", "Required_Capital_Amount",
                    "Available_CET1", "Available_Tier1", "Available_TotalCapital", "CET1_Ratio", "Tier1_Ratio",
                    "Total_Capital_Ratio", "Leverage_Exposure_Proxy", "Leverage_Ratio"]


def rwa_breakdown(components: DataFrame, dimensions: Sequence[str] = tuple(BREAKDOWN_DIMENSIONS),
                  by: Sequence[str] = ("RunTimestamp",)) -> DataFrame:
    """Sums of the component measures by each dimension in one scan (grouping sets), NULL groups kept,
    with RWA_Density = RWA_Total / (EAD_On + EAD_Off). Never stressed.

    Output: by..., dimension, group_value (as text), EAD_On, EAD_Off, RWA_On, RWA_Off, RWA_Total, RWA_Density.
    Regions are compared trimmed and upper-cased.
    """
    df = components
    if "GeographicRegion" in dimensions:
        df = df.withColumn("GeographicRegion", trim_upper("GeographicRegion"))
    df = df.withColumns({d: F.col(d).cast("string") for d in dimensions})
    measures = ["EAD_On", "EAD_Off", "RWA_On", "RWA_Off", "RWA_Total"]
    sets = [[*by, d] for d in dimensions]
    agg = df.groupingSets(sets, *by, *dimensions).agg(
        *[F.sum(m).alias(m) for m in measures],
        *[F.grouping(d).alias(f"__g_{d}") for d in dimensions])
    dim = None
    val = None
    for d in dimensions:
        hit = F.col(f"__g_{d}") == 0
        dim = F.when(hit, F.lit(d)) if dim is None else dim.when(hit, F.lit(d))
        val = F.when(hit, F.col(d)) if val is None else val.when(hit, F.col(d))
    out = agg.select(*by, dim.alias("dimension"), val.alias("group_value"), *measures)
    return out.withColumn("RWA_Density", div("RWA_Total", F.col("EAD_On") + F.col("EAD_Off")))


def top_groups(breakdown: DataFrame, n: int = 10, by: Sequence[str] = ("RunTimestamp",)) -> DataFrame:
    """The n groups with the largest RWA_Total per (run, dimension), ties by group value, NULL last.

    A dimension has few groups (asset classes, regions, months), so the window per
    (run, dimension) is small.
    """
    w = Window.partitionBy(*by, "dimension").orderBy(F.col("RWA_Total").desc_nulls_last(),
                                                     F.col("group_value").asc_nulls_last())
    ranked = breakdown.withColumn("rank_in_dimension", F.row_number().over(w))
    return ranked.where(F.col("rank_in_dimension") <= n).select(
        *by, "dimension", F.col("rank_in_dimension").cast("int"), "group_value", "RWA_Total", "RWA_Density")
