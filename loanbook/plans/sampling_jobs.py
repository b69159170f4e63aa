"""Reproducible selections and summaries: flagged fractions, per-type samples, the capped training sample,
stratified holdout split, customer folds, approximate balance quantiles and distinct customer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.expr import trim_upper
from loanbook.operators import sampling as smp
from loanbook.operators.credit import stage_of
from loanbook.plans import sqltext as q
from loanbook.sources import tables as tb

KEYS = ["RunTimestamp", "AccountID"]


def fraction_flagging(spark: SparkSession, root: str, fraction: float = 0.35, seed: int = 7) -> DataFrame:
    """Exactly floor(fraction * n) retail loans of each run flagged, chosen by hash order of account and seed."""
    df = tb.products(spark, root, ["retail_loans"], columns=KEYS)
    h = F.md5(F.concat(F.col("AccountID").cast("string"), F.lit(f":{seed}")))
    out = smp.flag_fraction(df.withColumn("__h", h), ["RunTimestamp"], [F.col("__h"), F.col("AccountID")], fraction)
    return out.select(*KEYS, "position", "flagged")


FRACTION_FLAGGING_SQL = """
WITH r AS (SELECT DISTINCT RunTimestamp, AccountID FROM retail_loans),
o AS (SELECT *, row_number() OVER (PARTITION BY RunTimestamp ORDER BY md5(CAST(AccountID AS VARCHAR) || ':7'), AccountID) AS position,
             count(*) OVER (PARTITION BY RunTimestamp) AS n FROM r)
SELECT RunTimestamp, AccountID, position, position <= floor(0.35 * n) AS flagged FROM o
"""


def sample_per_account_type(spark: SparkSession, root: str, n: int = 5, seed: int = 7) -> DataFrame:
    """Up to n accounts of each account type in each run, chosen by hash order, for inspection."""
    df = tb.products(spark, root, columns=["RunTimestamp", "AccountID", "AccountType", "CustomerID", "AccountBalance"])
    h = F.md5(F.concat(F.col("AccountID").cast("string"), F.lit(f":{seed}")))
    out = smp.sample_per_group(df.withColumn("__h", h), ["RunTimestamp", "AccountType"],
                               [F.col("__h"), F.col("AccountID")], n)
    return out.select("RunTimestamp", "AccountType", "sample_rank", "AccountID", "CustomerID", "AccountBalance")


SAMPLE_PER_ACCOUNT_TYPE_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY RunTimestamp, AccountType
                                        ORDER BY md5(CAST(AccountID AS VARCHAR) || ':7'), AccountID) AS r FROM {q.PRODUCTS})
SELECT RunTimestamp, AccountType, CAST(r AS INTEGER) AS sample_rank, AccountID, CustomerID, AccountBalance FROM o WHERE r <= 5
"""


def training_order(seed: int = 7):
    """The sampling order of loan rows: MD5 of '<RunTimestamp>|<AccountID>|<seed>', then run, then account."""
    return [smp.seeded_hash("RunTimestamp", "AccountID", seed=seed), F.col("RunTimestamp"), F.col("AccountID")]


def capped_sample_rows(spark: SparkSession, root: str, fraction: float = 0.15, cap: int = 200_000,
                       seed: int = 7) -> DataFrame:
    df = tb.loans(spark, root, columns=["RunTimestamp", "AccountID", "AccountType"])
    return smp.capped_sample(df, training_order(seed), fraction, cap)


def capped_training_sample(spark: SparkSession, root: str, fraction: float = 0.15, cap: int = 200_000,
                           seed: int = 7) -> DataFrame:
    """The capped training sample: a fixed fraction of loan rows, at most a cap, in hash order."""
    return capped_sample_rows(spark, root, fraction, cap, seed).select("RunTimestamp", "AccountID", "AccountType")


CAPPED_TRAINING_SAMPLE_SQL = f"""
WITH l AS (SELECT RunTimestamp, AccountID, AccountType FROM {q.LOANS}),
o AS (SELECT *, row_number() OVER (ORDER BY md5(RunTimestamp || '|' || CAST(AccountID AS VARCHAR) || '|7'), RunTimestamp, AccountID) AS p,
             count(*) OVER () AS n FROM l)
SELECT RunTimestamp, AccountID, AccountType FROM o
WHERE NOT (least(floor(0.15 * n), 200000) > 0 AND least(floor(0.15 * n), 200000) < n) OR p <= least(floor(0.15 * n), 200000)
"""


def holdout_split(spark: SparkSession, root: str, test: float = 0.2, seed: int = 7) -> DataFrame:
    """Loan rows split 80/20 within each class of the stage-3 label, in hash order."""
    df = tb.loans(spark, root, columns=["RunTimestamp", "AccountID", "ArrearsDays"])
    df = df.withColumn("label", F.when(stage_of() == 3, 1).otherwise(0))
    out = smp.holdout_split(df, "label", training_order(seed), test)
    return out.select(*KEYS, "label", "split")


HOLDOUT_SPLIT_SQL = f"""
WITH l AS (SELECT RunTimestamp, AccountID, CASE WHEN ArrearsDays >= 60 THEN 1 ELSE 0 END AS label FROM {q.LOANS}),
o AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5(RunTimestamp || '|' || CAST(AccountID AS VARCHAR) || '|7'),
                                   RunTimestamp, AccountID) AS p, count(*) OVER (PARTITION BY label) AS m FROM l)
SELECT RunTimestamp, AccountID, label, CASE WHEN p <= m - floor(0.2 * m) THEN 'train' ELSE 'test' END AS split FROM o
"""


def customer_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Cross-validation folds of loan rows such that a customer's accounts never span two folds."""
    df = tb.loans(spark, root, columns=["RunTimestamp", "AccountID", "CustomerID"])
    return smp.group_folds(df, "CustomerID", k).select(*KEYS, "CustomerID", "fold")


CUSTOMER_FOLDS_SQL = f"""
SELECT RunTimestamp, AccountID, CustomerID,
       CAST(('0x' || substr(md5(CAST(CustomerID AS VARCHAR)), 1, 8))::BIGINT % 5 AS INTEGER) AS fold FROM {q.LOANS}
"""


def balance_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th balance percentiles per run and product (rank error about n/accuracy),
    from mergeable sketches: one pass, map-side partial aggregation."""
    df = tb.products(spark, root, columns=["RunTimestamp", "AccountID", "AccountType", "AccountBalance"])
    qs = F.percentile_approx("AccountBalance", [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy("RunTimestamp", "AccountType").agg(F.count("AccountBalance").alias("n"), qs.alias("__q"))
    return out.select("RunTimestamp", "AccountType", "n", *[F.col("__q")[i].alias(c)
                                                            for i, c in enumerate(["p50", "p90", "p99"])])


def distinct_customers_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per run and region across all products (HyperLogLog++, relative
    standard deviation ``rsd``) with the exact delivered row count."""
    frames = [tb.read_table(spark, root, t).select("RunTimestamp", "CustomerID", "GeographicRegion")
              for t in tb.PRODUCT_TABLES]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    df = df.withColumn("region", trim_upper("GeographicRegion"))
    return df.groupBy("RunTimestamp", "region").agg(
        F.approx_count_distinct("CustomerID", rsd).cast("long").alias("customers_estimate"),
        F.count(F.lit(1)).alias("rows"))
