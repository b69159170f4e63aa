"""Assessment jobs: how well the score-based PD ranks and predicts stage-3 loans, how reliable it is, how
persistent impairment stages are month to month, and how the one-month balance projection back-tests
against the balances delivered a month later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import accounts as acc
from loanbook.operators import metrics as mt
from loanbook.operators.credit import pd_from_score, stage_of
from loanbook.operators.history import monthly_pairs, snapshots
from loanbook.plans import sqltext as q
from loanbook.sources import tables as tb


def _scored_loans(spark: SparkSession, root: str) -> DataFrame:
    df = tb.loans(spark, root, columns=["RunTimestamp", "AccountID", "CreditScore", "ArrearsDays"])
    df = df.select("RunTimestamp", pd_from_score().alias("score"),
                   F.when(stage_of() == 3, 1).otherwise(0).alias("label"))
    return df.where(F.col("score").isNotNull())


def pd_discrimination_metrics(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC, precision-recall AUC and Brier score of the score-based PD against stage 3, per run."""
    return mt.binary_metrics(_scored_loans(spark, root), ["RunTimestamp"])


PD_DISCRIMINATION_METRICS_SQL = f"""
WITH s AS (SELECT RunTimestamp, {q.PD} AS score, CASE WHEN ArrearsDays >= 60 THEN 1 ELSE 0 END AS label
           FROM {q.LOANS} WHERE CreditScore IS NOT NULL),
c AS (SELECT RunTimestamp, score, sum(label) AS pc, sum(1 - label) AS nc FROM s GROUP BY 1, 2),
t AS (SELECT RunTimestamp, sum(pc) AS tot_p, sum(nc) AS tot_n FROM c GROUP BY 1),
cum AS (SELECT c.*, sum(nc) OVER (PARTITION BY RunTimestamp ORDER BY score ROWS UNBOUNDED PRECEDING) - nc AS below,
               sum(pc) OVER (PARTITION BY RunTimestamp ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
               sum(nc) OVER (PARTITION BY RunTimestamp ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp FROM c),
pts AS (SELECT cum.*, t.tot_p, t.tot_n, tp / (tp + fp) AS prec,
               CASE WHEN (tp - pc) + (fp - nc) > 0 THEN (tp - pc) / ((tp - pc) + (fp - nc)) ELSE 1.0 END AS prec0
        FROM cum JOIN t USING (RunTimestamp)),
agg AS (SELECT RunTimestamp, any_value(tot_p) AS tot_p, any_value(tot_n) AS tot_n, sum(pc * (below + 0.5 * nc)) AS auc,
               sum(pc / tot_p * (prec + prec0) / 2) AS pr FROM pts GROUP BY 1),
b AS (SELECT RunTimestamp, count(*) AS rows_n, avg((score - label) ^ 2) AS brier FROM s GROUP BY 1)
SELECT RunTimestamp, rows_n AS n, CAST(tot_p AS BIGINT) AS positives,
       CASE WHEN tot_p > 0 AND tot_n > 0 THEN auc / (tot_p * tot_n) END AS roc_auc,
       CASE WHEN tot_p > 0 THEN pr END AS pr_auc, brier
FROM agg JOIN b USING (RunTimestamp)
"""


def pd_reliability_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean score-based PD and observed stage-3 rate in ten equal-width bins, per run."""
    return mt.reliability_curve(_scored_loans(spark, root), ["RunTimestamp"])


PD_RELIABILITY_CURVE_SQL = f"""
WITH s AS (SELECT RunTimestamp, {q.PD} AS score, CASE WHEN ArrearsDays >= 60 THEN 1 ELSE 0 END AS label
           FROM {q.LOANS} WHERE CreditScore IS NOT NULL)
SELECT RunTimestamp, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_score,
       avg(label) AS observed_rate FROM s GROUP BY 1, 2
"""


def stage_persistence_f1(spark: SparkSession, root: str) -> DataFrame:
    """Macro F1 of the naive forecast that a loan keeps its impairment stage next month, per portfolio month."""
    snap = snapshots(tb.loans(spark, root, columns=["RunTimestamp", "AccountID", "DateOfPortfolio", "ArrearsDays"]))
    pairs = monthly_pairs(snap.withColumn("stage", stage_of()), ["stage"])
    scored = pairs.select("date_from", F.col("stage_from").alias("prediction"), F.col("stage_to").alias("actual"))
    return mt.macro_f1(scored, ["date_from"]).select("date_from", "n", "accuracy", "macro_f1", "classes_used")


def balance_projection_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The one-month balance projection of each account snapshot against the balance delivered for the next
    portfolio month: n, MAE, RMSE and R2 per month and product."""
    cols = ["RunTimestamp", "AccountID", "AccountType", "AccountBalance", "InterestRate", "AmortizationType",
            "DateOfPortfolio", "DateOfMaturity"]
    rows = tb.products(spark, root, columns=cols)
    rows = tb.attach(rows, tb.side(spark, root, "stress_inputs", ["StressScore", "MacroVolatilityIndex"]))
    snap = snapshots(acc.project_balance(rows).select("RunTimestamp", "AccountID", "AccountType", "DateOfPortfolio",
                                                      "AccountBalance", "BalanceNextMonth"))
    pairs = monthly_pairs(snap, ["AccountType", "BalanceNextMonth", "AccountBalance"])
    scored = pairs.select("date_from", F.col("AccountType_from").alias("AccountType"),
                          F.col("AccountBalance_to").alias("actual"),
                          F.col("BalanceNextMonth_from").alias("prediction")) \
        .where(F.col("actual").isNotNull() & F.col("prediction").isNotNull())
    return mt.regression_metrics(scored, ["date_from", "AccountType"]).select(
        "date_from", "AccountType", "n", "mae", "rmse", "r2")
