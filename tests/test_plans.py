"""How often jobs read, sort and compute their rows, which decides what they take on large tables."""

from __future__ import annotations

import re

from loanbook.plans import model_jobs
from loanbook.sources import tables as tb


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_removed_without_sorting_file_splits(spark, sf001):
    steps = plan(tb.products(spark, sf001))
    assert "Exchange hashpartitioning(AccountID" in steps
    assert not re.search("Aggregate|Sort", steps[steps.index("Exchange"):])


def test_repeats_count_once_in_each_product(spark, tmp_path):
    """Made-up keys: one delivered twice, one held by both products, one without an account."""
    for table, keys in {"retail_loans": [1, 1, 2, None], "business_loans": [2]}.items():
        spark.createDataFrame([("r", k) for k in keys], "RunTimestamp string, AccountID long") \
            .write.parquet(str(tmp_path / f"{table}.parquet"))
    rows = tb.loans(spark, str(tmp_path), with_table=True).collect()
    assert sorted((r["product_table"], str(r["AccountID"])) for r in rows) == [
        ("business_loans", "2"), ("retail_loans", "1"), ("retail_loans", "2"), ("retail_loans", "None")]
    assert tb.loans(spark, str(tmp_path)).columns == ["RunTimestamp", "AccountID"]


def test_segments_are_fitted_on_stored_rows(spark, sf001, tmp_path):
    segments = model_jobs.account_segmentation(spark, sf001, out=str(tmp_path))
    assert segments.inputFiles() and all(str(tmp_path) in file for file in segments.inputFiles())
