"""Loading and publishing extracts: idempotent run-partitioned ingestion with a quarantine, the current-state
account snapshot merged run by run, and per-run CSV publication."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanbook.session import output_dir
from loanbook.sources import tables as tb
from loanbook.sources.extracts import write_extract

RUN_PATTERN = r"^\d{4}-\d{2}-\d{2}_\d{2}-\d{2}-\d{2}$"
RUN_FORMAT = "yyyy-MM-dd_HH-mm-ss"


def _dynamic_overwrite(spark: SparkSession):
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return prev


def rejection_reason() -> F.Column:
    """Why a row cannot be loaded: missing key, or a run stamp that is not a valid yyyy-MM-dd_HH-mm-ss time."""
    run = F.col("RunTimestamp")
    valid_time = run.rlike(RUN_PATTERN) & F.try_to_timestamp(run, F.lit(RUN_FORMAT)).isNotNull()
    return (F.when(F.col("AccountID").isNull(), "missing AccountID")
            .when(run.isNull(), "missing RunTimestamp")
            .when(~valid_time, "invalid RunTimestamp"))


def ingest_table(df: DataFrame, table: str, out: str) -> DataFrame:
    """Load one extract: conform to the declared schema, quarantine rejected rows with their reason, keep one row
    per (RunTimestamp, AccountID) and store it partitioned by run, replacing only the runs present.
    Returns the per-run load statistics (computed from the source in one aggregation)."""
    spark = df.sparkSession
    rows = tb.conform(df, table).withColumn("__reason", rejection_reason())
    accepted = rows.where(F.col("__reason").isNull()).drop("__reason")
    rejected = rows.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reject_reason")
    prev = _dynamic_overwrite(spark)
    try:
        tb.distinct_keyed(accepted).write.mode("overwrite").partitionBy("RunTimestamp") \
            .parquet(os.path.join(out, "tables", table))
        rejected.write.mode("overwrite").partitionBy("RunTimestamp").parquet(os.path.join(out, "quarantine", table))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    ok = F.col("__reason").isNull()
    stats = rows.groupBy("RunTimestamp").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~ok).alias("rows_rejected"),
        F.count_if(ok).alias("__accepted"),
        F.count_distinct(F.when(ok, F.col("AccountID"))).alias("rows_loaded"))
    return stats.select(F.lit(table).alias("source_table"), "RunTimestamp", "rows_read", "rows_rejected",
                        (F.col("__accepted") - F.col("rows_loaded")).alias("duplicates"), "rows_loaded",
                        F.col("rows_loaded").alias("accounts"))


def ingest_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the eight extracts into run-partitioned tables with a quarantine; reruns leave them unchanged.
    Returns the load statistics per table and run."""
    out = out or output_dir(spark, "ingest")
    stats = [ingest_table(tb.read_table(spark, root, t), t, out) for t in tb.EXTRACT_TABLES]
    result = stats[0]
    for s in stats[1:]:
        result = result.unionByName(s)
    path = os.path.join(out, "load_stats")
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SNAPSHOT_COLUMNS = ["AccountID", "AccountType", "CustomerID", "AccountBalance", "DateOfPortfolio", "RunTimestamp"]


def merge_snapshot(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Merge product rows into the current-state table keyed by AccountID.

    The stored row is the one with the latest DateOfPortfolio, ties by the latest run,
    so a late row never replaces a newer one; the set of runs holding each account is
    kept, so merging the same rows again changes nothing. One aggregation by account.
    """
    cand = rows.select(*SNAPSHOT_COLUMNS, F.array(F.col("RunTimestamp")).alias("runs"))
    if state is not None:
        cand = cand.unionByName(state.select(*SNAPSHOT_COLUMNS, "runs"))
    row = F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS if c != "AccountID"])
    merged = cand.groupBy("AccountID").agg(
        F.max_by(row, F.struct("DateOfPortfolio", "RunTimestamp")).alias("r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("runs")))).alias("runs"))
    out = merged.select("AccountID", *[F.col(f"r.{c}").alias(c) for c in SNAPSHOT_COLUMNS if c != "AccountID"], "runs")
    return out.withColumns({"first_run": F.element_at("runs", 1), "runs_seen": F.size("runs")})


def account_snapshot_upsert(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Merge each run's product rows, in run order, into a current-state table of the newest snapshot of every
    account. Each merge writes a new version and then records the run as applied, so a stopped job resumes from
    the last merged run and re-applying a run is a no-op."""
    state_path = state_path or output_dir(spark, "account_state")
    log_path = os.path.join(state_path, "_applied")
    products = tb.products(spark, root, columns=SNAPSHOT_COLUMNS)
    runs = [r[0] for r in products.select("RunTimestamp").distinct().orderBy("RunTimestamp").collect()]
    log = tb.read_if_written(spark, log_path, "run string, version int")
    applied = {r["run"]: r["version"] for r in log.collect()} if log is not None else {}
    version = max(applied.values(), default=0)
    state = spark.read.parquet(os.path.join(state_path, f"v{version:05d}")) if version else None
    for run in runs:
        if run in applied:
            continue
        merged = merge_snapshot(state, products.where(F.col("RunTimestamp") == run))
        version += 1
        vpath = os.path.join(state_path, f"v{version:05d}")
        merged.write.mode("overwrite").parquet(vpath)
        spark.createDataFrame([(run, version)], "run string, version int").write.mode("append").parquet(log_path)
        state = spark.read.parquet(vpath)
        applied[run] = version
    if state is None:
        return spark.createDataFrame([], "AccountID long, AccountType string, CustomerID long, AccountBalance double, "
                                         "DateOfPortfolio date, RunTimestamp string, first_run string, runs_seen int")
    return state.select(*SNAPSHOT_COLUMNS, "first_run", F.col("runs_seen").cast("int"))


def write_run_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish each run's eight extracts as headed CSV under ``<out>/<RunTimestamp>/<table>.csv`` with the
    table's delivered columns in order, repeats written once; rewriting a run replaces its files.
    Returns rows and columns written per run and table."""
    out = out or output_dir(spark, "extracts")
    writes = []
    for t in tb.EXTRACT_TABLES:
        df = tb.read_table(spark, root, t)
        cols = [f.name for f in tb.SCHEMAS[t].fields if f.name in df.columns]
        rows = df.select(*cols).distinct()
        writes += [(run, t, rows, len(cols)) for (run,) in df.select("RunTimestamp").distinct().collect()]

    def write(run: str, table: str, rows: DataFrame, columns: int) -> tuple[str, str, int, int]:
        # Rows are counted while they are written: another pass would shuffle the whole extract again.
        written = Observation()
        counted = rows.where(F.col("RunTimestamp") == run).observe(written, F.count(F.lit(1)).alias("rows"))
        write_extract(counted, os.path.join(out, run, f"{table}.csv"))
        return run, table, written.get["rows"], columns

    # One Spark job per (run, table) folder; the jobs are independent, so they are submitted concurrently.
    with ThreadPoolExecutor(max_workers=8) as pool:
        stats = list(pool.map(lambda job: write(*job), writes))
    return spark.createDataFrame(stats, "RunTimestamp string, table_name string, rows_written long, columns_written int")


def mixed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """All account rows of the four products, each with its row of every side extract as a struct, NULL if missing."""
    mixed = tb.products(spark, root)
    for table in tb.SIDE_TABLES:
        side = tb.read_table(spark, root, table).dropDuplicates(["RunTimestamp", "AccountID"])
        mixed = mixed.join(side.select("RunTimestamp", "AccountID", F.struct("*").alias(table)),
                           ["RunTimestamp", "AccountID"], "left")
    return mixed


def split_portfolio_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split a mixed account table into the eight source extracts, as headed CSV in ``<out>/<table>/run=<run>``.

    A product extract takes the rows of its account type, a side extract every row. The
    arrears and provision flags of loans follow from their amounts; deposits have none.
    Returns rows, columns and flags per run and table.
    """
    out = out or output_dir(spark, "split_extracts")
    mixed_accounts(spark, root).write.mode("overwrite").parquet(os.path.join(out, "_mixed"))
    mixed = spark.read.parquet(os.path.join(out, "_mixed"))
    loan = F.col("AccountType").isin("Retail Loan", "Business Loan")
    flags = {flag: F.when(loan, F.when(F.col(amount) > 0, "Y").otherwise("N")).alias(flag)
             for flag, amount in (("ArrearsFlag", "ArrearsAmount"), ("ProvisionFlag", "AccountProvision"))}
    stats = []
    for table in tb.EXTRACT_TABLES:
        names = tb.read_table(spark, root, table).columns
        if table in tb.PRODUCT_NAME:
            rows = mixed.where(F.col("AccountType") == tb.PRODUCT_NAME[table]).select(names)
        else:
            derived = flags if table == "simulated_parameters" else {}
            own = ("RunTimestamp", "AccountID")
            rows = mixed.select(*[derived.get(c, F.col(c if c in own else f"{table}.{c}").alias(c)) for c in names])
        write_extract(rows.withColumn("run", F.col("RunTimestamp")), os.path.join(out, table), partition="run")
        flagged = [F.count_if(F.col(flag) == "Y") if table == "simulated_parameters" else F.lit(None).cast("long")
                   for flag in flags]
        stats.append(rows.groupBy("RunTimestamp").agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows_written"),
            F.array(*map(F.lit, names)).alias("column_names"),
            flagged[0].alias("arrears_yes"), flagged[1].alias("provision_yes")))
    return reduce(DataFrame.unionByName, stats)
