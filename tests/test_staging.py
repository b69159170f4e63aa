"""Staged accounts and their customer measures: columns by level of dependency, ranks by value, the master table."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanbook.functions.levels import Levels
from loanbook.operators.customers import value_ranks
from loanbook.sources import tables as tb


def test_levels_add_columns_as_a_chain_does(spark):
    df = spark.createDataFrame([(1, 2), (3, None)], "a int, b int")

    def rules(t):
        t = t.withColumn("c", F.col("a") + F.col("b")).withColumns({"d": F.col("a") * 2, "e": F.col("c") + 1})
        t = t.withColumn("a", F.col("a") + 100).withColumn("f", F.when(F.col("d") > 2, F.col("a")).otherwise(F.col("e")))
        return t.withColumns({"f": F.col("f") + F.col("a"), "g": F.col("f")})

    got = rules(Levels(df))
    assert got.columns == rules(df).columns == got.frame().columns
    assert got.frame().collect() == rules(df).collect()


def test_ranks_by_value_as_by_sorting(spark):
    values = [0.0, -0.0, None, 1e-9, 5.0, 5.0, 5.1, 1e12, -3.0, -3.1, -1e12, 4.99, 70.0, 71.0, 70.0]
    rows = [(g, v) for g in ("x", "y") for v in values * (1 if g == "x" else 3)] + [("y", float(i % 997)) for i in range(5000)]
    counts = spark.createDataFrame(rows, "g string, v double").groupBy("g", "v").agg(F.count("*").alias("n"))
    got = {(r.g, r.v): (r["rank"], r.dense_rank) for r in value_ranks(counts, ["g"], "v").collect()}
    table = pd.DataFrame(rows, columns=["g", "v"])
    by = table.groupby("g")["v"]
    low, dense = (by.rank(method=m, ascending=False, na_option="bottom") for m in ("min", "dense"))
    for g, v, rank, nth in zip(table["g"], table["v"], low, dense, strict=True):
        assert got[g, None if pd.isna(v) else v] == (rank, nth)


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    """Extracts of two runs, in which five customers hold loans and deposits."""
    root = str(tmp_path_factory.mktemp("extracts"))
    for table in tb.EXTRACT_TABLES:
        product = table in tb.PRODUCT_TABLES
        first = 100 * tb.PRODUCT_TABLES.index(table) if product else 0
        rows = [{"RunTimestamp": run, "AccountID": first + i} for run in ("run 1", "run 2") for i in range(20 if product else 400)]
        for row in rows:
            i = row["AccountID"]
            row |= {"AccountType": tb.PRODUCT_NAME[table], "CustomerID": i % 5, "AccountBalance": 1000.0 * i + 1,
                    "MarketValue": 3000.0 * i + 7, "InterestRate": 4.0} if product else {}
            row |= {"AdvancePct": 0.1} if table == "simulated_parameters" else {}
            row |= {"BaseRate": float(i % 7)} if table == "ftp_inputs" else {}
        spark.createDataFrame(rows, tb.SCHEMAS[table]).coalesce(1).write.parquet(tb.table_path(root, table))
    return root
