"""Stored manifests: only runs delivered since are scanned, and the result is that of scanning everything."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanbook.operators import quality as qa
from loanbook.plans import quality_jobs
from loanbook.sources import tables as tb


def test_only_new_and_changed_runs_are_scanned(spark, sf001, tmp_path, monkeypatch):
    root, store, scanned = str(tmp_path), f"{tmp_path}/manifests", []
    whole = {t: tb.read_table(spark, sf001, t) for t in tb.EXTRACT_TABLES}
    runs = sorted(r[0] for r in whole["retail_loans"].select("RunTimestamp").distinct().collect())[:3]

    def deliver(changed):
        for t, df in whole.items():
            rows = df.where(F.col("RunTimestamp").isin(runs if changed else runs[:2]))
            if changed and t == "fees_costs":  # one row of an old run comes again
                rows = rows.union(df.where(F.col("RunTimestamp") == runs[0]).limit(1))
            rows.coalesce(1).write.mode("overwrite").parquet(tb.table_path(root, t))

    plain = qa.field_manifest

    def watched(df, table):
        scanned.extend((table, r[0]) for r in df.select("RunTimestamp").distinct().collect())
        return plain(df, table)

    for changed, want in ((False, {(t, r) for t in whole for r in runs[:2]}),
                          (True, {(t, runs[2]) for t in whole} | {("fees_costs", runs[0])}), (None, set())):
        if changed is not None:
            deliver(changed)
        scanned.clear()
        monkeypatch.setattr(qa, "field_manifest", watched)
        got = quality_jobs.stored_manifests(spark, root, store)
        monkeypatch.setattr(qa, "field_manifest", plain)
        assert set(scanned) == want
        everything = quality_jobs.field_manifest(spark, root)
        assert got.columns == everything.columns and sorted(got.collect()) == sorted(everything.collect())
