"""How the book moved between months and deliveries: reconciliation of expected loss, effects of restatements,
default curves by year of origination, and the largest exposures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanbook.functions.expr import div, nz
from loanbook.operators.credit import stage_of
from loanbook.operators.history import next_dates, snapshots
from loanbook.operators.ranking import first_n_within
from loanbook.plans import core
from loanbook.plans import sqltext as q
from loanbook.plans.credit_jobs import CORE, SNAPSHOT_CTE
from loanbook.session import output_dir
from loanbook.sources import tables as tb


def ecl_movement_bridge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Expected credit loss of each stage at one portfolio date carried over to the next: what left with closed
    loans, moved between stages, came with new loans and was measured anew. Published and read back.

    A loan's row for a date is that of the latest run which carries the date; an unknown loss counts as 0. All
    four stages are listed for every pair of dates. The sums per pair of stages are small, so only the
    first aggregation touches the loans.
    """
    loans = core.loan_core(spark, root, core.PARAMS, through="credit").select(
        "RunTimestamp", "AccountID", "DateOfPortfolio", F.col("StageOfECL").alias("stage"),
        nz("ExpectedCreditLoss").alias("loss"))
    months = next_dates(loans.where(F.col("DateOfPortfolio").isNotNull()))
    ends = months.select("*", F.explode(F.array("date_from", "date_to")).alias("DateOfPortfolio"))
    opening, closing = F.col("DateOfPortfolio") == F.col("date_from"), F.col("DateOfPortfolio") == F.col("date_to")
    moves = (snapshots(loans).join(ends, "DateOfPortfolio").groupBy("AccountID", "date_from", "date_to")
             .agg(F.max(F.when(opening, F.col("stage"))).alias("old"), F.max(F.when(closing, F.col("stage"))).alias("new"),
                  F.sum(F.when(opening, F.col("loss")).otherwise(0.0)).alias("before"),
                  F.sum(F.when(closing, F.col("loss")).otherwise(0.0)).alias("after"))
             .groupBy("date_from", "date_to", "old", "new").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    old, new, stage = F.col("old"), F.col("new"), F.col("stage")

    def total(rows, amount):
        return F.sum(F.when(rows, amount).otherwise(0.0))

    bridge = (moves.withColumn("stage", F.explode(F.array(*[F.lit(s) for s in range(4)])))
              .groupBy("date_from", "date_to", "stage")
              .agg(total(old == stage, F.col("before")).alias("opening_ecl"),
                   total((old == stage) & new.isNull(), F.col("before")).alias("exited_ecl"),
                   total((old == stage) & (new != stage), F.col("before")).alias("transfers_out"),
                   total((new == stage) & (old != stage), F.col("before")).alias("transfers_in"),
                   total((new == stage) & old.isNull(), F.col("after")).alias("new_ecl"),
                   total((new == stage) & old.isNotNull(), F.col("after") - F.col("before")).alias("remeasured_ecl"),
                   total(new == stage, F.col("after")).alias("closing_ecl")))
    out = out or output_dir(spark, "ecl_movement_bridge")
    bridge.write.mode("overwrite").parquet(out)
    return spark.read.schema(bridge.schema).parquet(out)


ECL_MOVEMENT_BRIDGE_SQL = CORE + """,
snap AS (SELECT AccountID, DateOfPortfolio AS d, StageOfECL AS stage, coalesce(PD * LGD * EAD, 0) AS loss FROM lc
         QUALIFY row_number() OVER (PARTITION BY AccountID, DateOfPortfolio ORDER BY RunTimestamp DESC) = 1),
dates AS (SELECT d AS date_from, lead(d) OVER (ORDER BY d) AS date_to FROM (SELECT DISTINCT d FROM snap)),
a AS (SELECT date_from, date_to, AccountID, stage, loss FROM snap JOIN dates ON d = date_from WHERE date_to IS NOT NULL),
b AS (SELECT date_from, date_to, AccountID, stage, loss FROM snap JOIN dates ON d = date_to),
m AS (SELECT date_from, date_to, a.stage AS old, b.stage AS new, a.loss AS before, b.loss AS after
      FROM a FULL JOIN b USING (date_from, date_to, AccountID))
SELECT date_from, date_to, CAST(s.stage AS INTEGER) AS stage,
       coalesce(sum(before) FILTER (WHERE old = s.stage), 0) AS opening_ecl,
       coalesce(sum(before) FILTER (WHERE old = s.stage AND new IS NULL), 0) AS exited_ecl,
       coalesce(sum(before) FILTER (WHERE old = s.stage AND new <> s.stage), 0) AS transfers_out,
       coalesce(sum(before) FILTER (WHERE new = s.stage AND old <> s.stage), 0) AS transfers_in,
       coalesce(sum(after) FILTER (WHERE new = s.stage AND old IS NULL), 0) AS new_ecl,
       coalesce(sum(after - before) FILTER (WHERE new = s.stage), 0) AS remeasured_ecl,
       coalesce(sum(after) FILTER (WHERE new = s.stage), 0) AS closing_ecl
FROM m, range(4) AS s(stage) GROUP BY date_from, date_to, s.stage
"""


def restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    """What changed where a later run delivered an account again for a portfolio date: accounts, balances before
    and after, and moves between stages, by date, run and product. Each row is held against the last
    delivery before it."""
    rows = tb.products(spark, root, columns=["RunTimestamp", "AccountID", "DateOfPortfolio", "AccountType",
                                             "AccountBalance", "ArrearsDays"]).withColumn("stage", stage_of())
    earlier = W.partitionBy("AccountID", "DateOfPortfolio").orderBy("RunTimestamp")
    before = F.lag(F.struct("AccountBalance", "stage")).over(earlier)
    again = rows.where(F.col("DateOfPortfolio").isNotNull()).withColumn("before", before).where(F.col("before").isNotNull())
    return again.groupBy("DateOfPortfolio", "RunTimestamp", "AccountType").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(~F.col("AccountBalance").eqNullSafe(F.col("before.AccountBalance"))).alias("balance_changed"),
        F.sum(nz("before.AccountBalance")).alias("balance_before"),
        F.sum(nz("AccountBalance")).alias("balance_after"),
        F.count_if(F.col("stage") > F.col("before.stage")).alias("stage_worse"),
        F.count_if(F.col("stage") < F.col("before.stage")).alias("stage_better"))


RESTATEMENT_IMPACT_SQL = f"""
WITH p AS (SELECT RunTimestamp, AccountID, DateOfPortfolio, AccountType, AccountBalance AS b,
                  CASE WHEN ArrearsDays >= 60 THEN 3 WHEN ArrearsDays >= 30 THEN 2 WHEN ArrearsDays >= 1 THEN 1 ELSE 0 END AS s
           FROM {q.PRODUCTS}),
r AS (SELECT p.*, old.b AS b0, old.s AS s0 FROM p JOIN p AS old
      ON old.AccountID = p.AccountID AND old.DateOfPortfolio = p.DateOfPortfolio AND old.RunTimestamp < p.RunTimestamp
      QUALIFY row_number() OVER (PARTITION BY p.AccountID, p.RunTimestamp ORDER BY old.RunTimestamp DESC) = 1)
SELECT DateOfPortfolio, RunTimestamp, AccountType, count(*) AS accounts,
       count(*) FILTER (WHERE b IS DISTINCT FROM b0) AS balance_changed, sum(coalesce(b0, 0)) AS balance_before,
       sum(coalesce(b, 0)) AS balance_after, count(*) FILTER (WHERE s > s0) AS stage_worse,
       count(*) FILTER (WHERE s < s0) AS stage_better
FROM r GROUP BY DateOfPortfolio, RunTimestamp, AccountType
"""


def vintage_default_curves(spark: SparkSession, root: str) -> DataFrame:
    """Which share of the loans of each origination year and product had ever reached stage 3 by each portfolio date.

    A loan's first snapshot fixes its year and product; closed and recovered loans stay in. Loans are reduced to
    two dates each (first seen, first defaulted) and counted by them before they meet the list of dates.
    """
    snap = snapshots(tb.loans(spark, root, columns=["RunTimestamp", "AccountID", "DateOfPortfolio", "AccountType",
                                                    "DateOfOrigination", "ArrearsDays"])
                     .where(F.col("DateOfPortfolio").isNotNull()))
    first = F.min_by(F.struct(F.year("DateOfOrigination").alias("vintage"), "AccountType"), F.col("DateOfPortfolio"))
    lives = snap.groupBy("AccountID").agg(
        first.alias("f"), F.min("DateOfPortfolio").alias("seen"),
        F.min(F.when(stage_of() == 3, F.col("DateOfPortfolio"))).alias("failed"))
    counted = lives.groupBy("f.vintage", "f.AccountType", "seen", "failed").agg(F.count(F.lit(1)).alias("n"))
    dates = snap.select("DateOfPortfolio").distinct()
    by_date = counted.join(dates, F.col("seen") <= F.col("DateOfPortfolio")).groupBy(
        "vintage", "AccountType", "DateOfPortfolio").agg(
        F.sum("n").alias("loans"),
        F.sum(F.when(F.col("failed") <= F.col("DateOfPortfolio"), F.col("n")).otherwise(0)).alias("defaulted"))
    return by_date.withColumn("default_rate", F.col("defaulted") / F.col("loans"))


VINTAGE_DEFAULT_CURVES_SQL = "WITH " + SNAPSHOT_CTE + """,
life AS (SELECT AccountID, year(arg_min(DateOfOrigination, DateOfPortfolio)) AS vintage,
                arg_min(AccountType, DateOfPortfolio) AS AccountType, min(DateOfPortfolio) AS seen,
                min(DateOfPortfolio) FILTER (WHERE ArrearsDays >= 60) AS failed FROM snap GROUP BY AccountID)
SELECT CAST(vintage AS INTEGER) AS vintage, AccountType, d AS DateOfPortfolio, count(*) AS loans,
       count(*) FILTER (WHERE failed <= d) AS defaulted, count(*) FILTER (WHERE failed <= d) / count(*) AS default_rate
FROM life JOIN dates ON seen <= d GROUP BY 1, 2, 3
"""


def large_exposures_report(spark: SparkSession, root: str, scenario: str = "Base", n: int = 20) -> DataFrame:
    """The ``n`` customers with the largest lending exposure in each run, over both loan products, as a share of
    the Tier 1 capital of a capital scenario. Customers whose exposures are all unknown are left out."""
    loans = core.loan_core(spark, root, core.PARAMS, through="credit")
    customers = loans.groupBy("RunTimestamp", "CustomerID").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("TotalAccountExposure").alias("exposure")).where("exposure is not null")
    top = first_n_within(customers, ["RunTimestamp"], [F.col("exposure").desc(), F.col("CustomerID")], n,
                         out="position")
    capital = tb.read_table(spark, root, "capital_scenarios").where(F.col("name") == scenario)
    tier1 = capital.agg(F.max(F.col("cet1") + F.col("at1"))).scalar()
    return top.select("RunTimestamp", F.col("position").cast("int"), "CustomerID", "loans", "exposure",
                      div("exposure", tier1).alias("tier1_share"))


LARGE_EXPOSURES_REPORT_SQL = CORE + """,
c AS (SELECT RunTimestamp, CustomerID, count(*) AS loans,
             sum(MarketValue - AccountBalance + abs(AccountBalance) + AccountBalance * AdvancePct) AS exposure
      FROM lc GROUP BY RunTimestamp, CustomerID HAVING exposure IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY RunTimestamp ORDER BY exposure DESC, CustomerID) AS position FROM c)
SELECT RunTimestamp, CAST(position AS INTEGER) AS position, CustomerID, loans, exposure,
       exposure / nullif((SELECT max(cet1 + at1) FROM capital_scenarios WHERE name = 'Base'), 0) AS tier1_share
FROM r WHERE position <= 20
"""
