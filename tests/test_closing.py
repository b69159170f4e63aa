"""Approvals that count once, and a month-end close that holds blocked runs until their check is approved."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from loanbook.plans import approval_jobs
from loanbook.sources import tables as tb

WHEN = datetime(2026, 8, 1, 12)


def test_an_approval_is_recorded_once_and_counts(spark, sf001, tmp_path):
    first = approval_jobs.record_data_and_docs_approvals(spark, sf001, "kim", WHEN, out=str(tmp_path)).collect()
    assert {r.kind for r in first} == {"data", "docs"}
    assert {(r.status, r.approved_by, r.approved_at) for r in first} == {("APPROVED", "kim", WHEN)}
    runs = {r.kind: r.run_id for r in first}
    again = approval_jobs.record_data_and_docs_approvals(spark, sf001, "lee", WHEN, runs["data"], runs["docs"], str(tmp_path))
    assert again.count() == 0
    trail = approval_jobs.governance_audit_trail(spark, sf001, str(tmp_path)).where(F.col("approved_by") == "kim").collect()
    assert {(r.kind, r.run_id) for r in trail} == set(runs.items())
