"""Per-run, per-product account totals kept by a Structured Streaming query over extract deliveries.

Deliveries land as files; a row may arrive again in a later delivery. The query
deduplicates (RunTimestamp, AccountID) in the state store, aggregates per run and
product, and writes the complete result table in each micro-batch with
``foreachBatch`` (an idempotent overwrite keyed by batch), so stopping and
restarting from the checkpoint never double counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import checkpoint_dir, output_dir
from loanbook.sources import tables as tb

STREAM_COLUMNS = ["RunTimestamp", "AccountID", "AccountType", "AccountBalance", "ArrearsDays", "DateOfPortfolio"]


def delivery_stream(spark: SparkSession, paths: dict[str, str], bytes_per_batch: int = 1 << 28) -> DataFrame:
    """One stream of product rows from the delivery folders of the four products (declared schemas).

    A batch takes up to ``bytes_per_batch`` of new files of each product, one file at least: every batch opens and
    commits all state and writes the totals, so a batch per file would take longer the more files there are.
    """
    streams = []
    for table, path in paths.items():
        reader = spark.readStream.schema(tb.SCHEMAS[table]).option("maxBytesPerTrigger", bytes_per_batch)
        if os.path.isfile(path):
            # A single delivered file: stream it through a glob that matches only that file.
            path = path[:-1] + "[" + path[-1] + "]"
        s = reader.parquet(path)
        if "ArrearsDays" not in s.columns:
            s = s.withColumn("ArrearsDays", F.lit(None).cast("int"))
        streams.append(s.select(*STREAM_COLUMNS))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def run_totals(rows: DataFrame) -> DataFrame:
    """Distinct accounts, balance total, accounts in arrears and latest portfolio date per run and product,
    over rows deduplicated on (RunTimestamp, AccountID)."""
    distinct = rows.dropDuplicates(["RunTimestamp", "AccountID"])
    return distinct.groupBy("RunTimestamp", "AccountType").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("AccountBalance").alias("total_balance"),
        F.count_if(F.col("ArrearsDays") > 0).alias("arrears_accounts"),
        F.max("DateOfPortfolio").alias("max_portfolio_date"))


def start_run_totals(spark: SparkSession, paths: dict[str, str], result_path: str, checkpoint: str,
                     available_now: bool = True):
    """Start the streaming query; the complete totals table is rewritten at ``result_path`` each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (run_totals(delivery_stream(spark, paths)).writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint).foreachBatch(publish))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="30 seconds")
    return query.start()


def stream_run_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the delivery stream over the product extracts of a warehouse folder to completion and return the
    final per-run, per-product totals."""
    out = out or output_dir(spark, "stream_run_totals")
    checkpoint_dir(spark)
    paths = {t: tb.table_path(root, t) for t in tb.PRODUCT_TABLES}
    result = os.path.join(out, "totals")
    q = start_run_totals(spark, paths, result, os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(result).select("RunTimestamp", "AccountType", "accounts", "total_balance",
                                             "arrears_accounts", "max_portfolio_date")
