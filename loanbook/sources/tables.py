"""Declared schemas of the account extracts and readers for a folder of tables.

A *warehouse folder* holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Every product and side extract is keyed by ``(RunTimestamp, AccountID)``;
rows sharing that key are exact re-deliveries and count once.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ["RunTimestamp", "AccountID"]
# Extract files that one task takes when rows are dealt out by key. Sorted rows need some 25 times as much memory.
TASK_BYTES = 16 * 1024 * 1024

PRODUCT_TABLES = ["retail_loans", "business_loans", "retail_deposits", "business_deposits"]
LOAN_TABLES = ["retail_loans", "business_loans"]
DEPOSIT_TABLES = ["retail_deposits", "business_deposits"]
SIDE_TABLES = ["ftp_inputs", "stress_inputs", "fees_costs", "simulated_parameters"]
EXTRACT_TABLES = PRODUCT_TABLES + SIDE_TABLES

_S, _D, _L, _F, _I, _DT, _B, _TS = (
    T.StringType(), T.DoubleType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.DateType(),
    T.BooleanType(), T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_HEAD = [("RunTimestamp", _S), ("DateOfPortfolio", _DT), ("AccountID", _L), ("NumberID", _S),
         ("AccountSource", _S), ("AccountType", _S), ("CustomerID", _L)]
_TAIL = [("Age", _I), ("GeographicRegion", _S), ("Currency", _S), ("FullName", _S)]
_LOAN_TERMS = [("CollateralCategory", _S), ("AmortizationType", _S), ("DateOfOrigination", _DT),
               ("DateOfSettlement", _DT), ("DateOfMaturity", _DT), ("ArrearsAmount", _D), ("ArrearsDays", _I),
               ("AccountProvision", _D)]

# Delivered column lists, in delivered order.
SCHEMAS: dict[str, T.StructType] = {
    "retail_loans": _schema(*_HEAD, ("OffsetFlag", _S), ("LinkedDepositAccount", _S), ("LinkedDepositBalance", _D),
                            ("AccountBalance", _D), ("MarketValue", _D), ("InterestRate", _D), ("CreditScore", _I),
                            *_LOAN_TERMS, *_TAIL),
    "business_loans": _schema(*_HEAD, ("AccountBalance", _D), ("MarketValue", _D), ("InterestRate", _D),
                              ("CreditScore", _I), *_LOAN_TERMS, *_TAIL),
    "retail_deposits": _schema(*_HEAD, ("LinkedLoanAccount", _S), ("LinkedLoanBalance", _D), ("AccountBalance", _D),
                               ("InterestRate", _D), ("CreditScore", _I), ("DateOfOrigination", _DT), *_TAIL),
    "business_deposits": _schema(*_HEAD, ("AccountBalance", _D), ("InterestRate", _D), ("CreditScore", _I),
                                 ("DateOfOrigination", _DT), *_TAIL),
    "ftp_inputs": _schema(("RunTimestamp", _S), ("AccountID", _L), ("DateOfPortfolio", _DT),
                          ("InterestRateType", _S), ("BaseRate", _D), ("AddonRate", _D), ("BasisCost", _D),
                          ("LiquidityRate", _D), ("FundingIndex", _D)),
    "stress_inputs": _schema(("RunTimestamp", _S), ("AccountID", _L), ("DateOfPortfolio", _DT),
                             ("StressScore", _D), ("MacroVolatilityIndex", _D), ("WithdrawalHistory", _I),
                             ("MonthlyDepositFrequency", _I)),
    "fees_costs": _schema(("RunTimestamp", _S), ("AccountID", _L), ("DateOfPortfolio", _DT),
                          ("FeesCharged", _D), ("FundingCost", _D), ("OperationalCost", _D)),
    "simulated_parameters": _schema(("RunTimestamp", _S), ("AccountID", _L), ("ArrearsFlag", _S),
                                    ("ArrearsPct", _D), ("ProvisionFlag", _S), ("ProvisionPct", _D),
                                    ("CashbackFlag", _S), ("CashbackPct", _D), ("AdvancePct", _D),
                                    ("CollateralPct", _D), ("FundingCostPct", _D), ("FeesAmountPct", _D),
                                    ("OperationalCostPct", _D), ("DebtServiceRatio", _D), ("DevCostRatio", _D),
                                    ("AnnualReviewDate", _DT), ("RatingDate", _DT), ("InsuranceExpiryDate", _DT),
                                    ("MonthlyDepositFrequency", _I)),
    "capital_scenarios": _schema(("name", _S), ("cet1", _D), ("at1", _D), ("tier2", _D),
                                 ("min_total_cap_ratio", _D), ("ccb", _D), ("ccyb", _D), ("dsib", _D),
                                 ("pillar2", _D), ("stress_multiplier", _D), ("use_stress_addon", _B)),
    "lineage_projections": _schema(("model", _S), ("cte", _S), ("field_name", _S), ("source_cte", _S),
                                   ("source_field", _S)),
    "catalog_columns": _schema(("snapshot", _S), ("section", _S), ("node", _S), ("node_description", _S),
                               ("column_name", _S), ("description", _S)),
    "code_ledger": _schema(("run_id", _S), ("file_path", _S), ("file_hash", _S), ("file_content", _S),
                           ("status", _S), ("approved_by", _S), ("approved_at", _TS)),
    "data_attestations": _schema(("run_id", _S), ("extract_run", _S), ("manifest_hash", _S), ("status", _S),
                                 ("approved_by", _S), ("approved_at", _TS)),
    "docs_baselines": _schema(("run_id", _S), ("snapshot", _S), ("docs_hash", _S), ("status", _S),
                              ("approved_by", _S), ("approved_at", _TS)),
}

PRODUCT_NAME = {
    "retail_loans": "Retail Loan",
    "business_loans": "Business Loan",
    "retail_deposits": "Retail Deposit",
    "business_deposits": "Business Deposit",
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a warehouse folder (Parquet, pruned and pushed down by Catalyst)."""
    return spark.read.parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` by case-insensitive name and cast them.

    Declared columns missing from the input come back as NULL; extra columns pass
    through after the declared ones.
    """
    schema = SCHEMAS[name]
    by_lower = {c.lower(): c for c in df.columns}
    declared = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        expr = F.col(f"`{src}`").cast(f.dataType) if src is not None else F.lit(None).cast(f.dataType)
        declared.append(expr.alias(f.name))
    wanted = {f.name.lower() for f in schema.fields}
    extra = [F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted]
    return df.select(*declared, *extra)


def key_partitions(spark: SparkSession, root: str) -> int:
    """How many tasks the rows of the extracts need: one for every ``TASK_BYTES`` of all their files.

    The number is the same for each extract of a folder, so that joins on the key need no further shuffle.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, f"{{{','.join(EXTRACT_TABLES)}}}"))
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(pattern) or ())
    return -(-size // TASK_BYTES)


def distinct_keyed(df: DataFrame, keys=KEY, within: Sequence[str] = (), partitions: int = 0) -> DataFrame:
    """One row per key and value of ``within``. Rows sharing these are copies, so any one of them stands for all.

    Rows are dealt out by key first. Left to itself, the dedupe would sort the whole rows of
    every file split, only to find the few repeats there, and then sort them again after the shuffle.
    The last key leads the order, as accounts differ in their first eight bytes and run stamps
    hardly do; Spark compares only those bytes fast. Following equi-joins on the same keys reuse
    that partitioning and order.

    ``partitions`` counts only if it is more than the cores. Otherwise Spark chooses, by compressed sizes that tell little
    of the memory that sorting takes.
    """
    order = list(keys)[::-1]
    many = [partitions] if partitions > df.sparkSession.sparkContext.defaultParallelism else []
    return df.repartition(*many, *order).dropDuplicates([*order, *within])


def products(spark: SparkSession, root: str, tables=PRODUCT_TABLES, columns: list[str] | None = None,
             with_table: bool = False) -> DataFrame:
    """Distinct rows of several product extracts stacked by name.

    Columns a product lacks are NULL. ``with_table`` adds ``product_table``. Repeats are removed
    after stacking, within each product, so that the rows stay in the order that joins on the key need.
    ``columns`` prunes the scan to the listed columns (those the table has).
    """
    frames = []
    for t in tables:
        df = read_table(spark, root, t)
        if columns is not None:
            have = {c.lower(): c for c in df.columns}
            df = df.select(*[F.col(have[c.lower()]).alias(c) if c.lower() in have
                             else F.lit(None).cast(SCHEMAS[t][c].dataType if c in SCHEMAS[t].names
                                                   else _guess_type(c)).alias(c)
                             for c in columns])
        frames.append(df.withColumn("product_table", F.lit(t)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    out = distinct_keyed(out, within=["product_table"], partitions=key_partitions(spark, root))
    return out if with_table else out.drop("product_table")


def _guess_type(c: str) -> T.DataType:
    for s in SCHEMAS.values():
        if c in s.names:
            return s[c].dataType
    return T.StringType()


def loans(spark: SparkSession, root: str, columns: list[str] | None = None, with_table: bool = False) -> DataFrame:
    return products(spark, root, LOAN_TABLES, columns, with_table)


def deposits(spark: SparkSession, root: str, columns: list[str] | None = None, with_table: bool = False) -> DataFrame:
    return products(spark, root, DEPOSIT_TABLES, columns, with_table)


def side(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """Distinct rows of one side extract, keyed and pruned to ``columns``."""
    return distinct_keyed(read_table(spark, root, name).select(*KEY, *columns), partitions=key_partitions(spark, root))


def attach(df: DataFrame, side_df: DataFrame, marker: str | None = None) -> DataFrame:
    """Left equi-join of a keyed side table; unmatched accounts keep NULLs.

    Side extracts are as large as the accounts, so Spark and AQE pick the join
    strategy; no broadcast is forced.
    """
    if marker:
        side_df = side_df.withColumn(marker, F.lit(True))
    out = df.join(side_df, on=KEY, how="left")
    if marker:
        out = out.withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))
    return out
