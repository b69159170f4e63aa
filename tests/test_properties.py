"""Laws the jobs must keep: order-insensitive fingerprints, nested and reproducible samples, customer-pure
folds, additive breakdowns, graph walks on a hand-written graph, idempotent storage, stream restarts and
metrics that agree with brute force. Rows built here are made up for the test."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from loanbook.operators import lineage as lg
from loanbook.operators import metrics as mt
from loanbook.operators import quality as qa
from loanbook.operators import ml
from loanbook.plans import capital_jobs, credit_jobs, sampling_jobs, storage_jobs
from loanbook.sources import tables as tb
from loanbook.sources.extracts import read_extract
from loanbook.streaming import run_totals


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_fingerprint_ignores_order_and_counts_repeats(spark):
    df = spark.createDataFrame([("r", "a", None), ("r", "b", ""), ("r", "c", "x")], "RunTimestamp string, k string, v string")
    def fp(d):
        return qa.table_fingerprint(d, "t").first()["fingerprint"]

    base = fp(df)
    assert fp(df.repartition(3).orderBy(F.desc("k"))) == base
    assert fp(df.unionByName(df.limit(1))) != base
    swapped = spark.createDataFrame([("r", "a", ""), ("r", "b", None), ("r", "c", "x")], df.schema)
    assert fp(swapped) != base
    assert qa.table_fingerprint(df.limit(0), "t", by=None).first()["fingerprint"] == ""


def test_fraction_flags_are_exact_and_nested(spark, root):
    small = sampling_jobs.fraction_flagging(spark, root, fraction=0.2).where("flagged").select("RunTimestamp", "AccountID")
    large = sampling_jobs.fraction_flagging(spark, root, fraction=0.35)
    assert small.subtract(large.where("flagged").select("RunTimestamp", "AccountID")).count() == 0
    per_run = large.groupBy("RunTimestamp").agg(F.count(F.lit(1)).alias("n"), F.count_if("flagged").alias("f")).collect()
    assert all(r["f"] == int(r["n"] * 0.35) for r in per_run)


def test_folds_keep_customers_together(spark, root):
    folds = sampling_jobs.customer_folds(spark, root)
    assert folds.groupBy("CustomerID").agg(F.countDistinct("fold").alias("k")).where("k > 1").count() == 0


def test_stage_ecl_columns_add_up(spark, root):
    df = credit_jobs.ecl_stage_allocation(spark, root).join(credit_jobs.expected_credit_loss(spark, root),
                                                            ["RunTimestamp", "AccountID"])
    bad = df.where("ExpectedCreditLoss IS NOT NULL AND StageOfECL >= 1").where(
        F.abs(F.col("Stage1ECL") + F.col("Stage2ECL") + F.col("Stage3ECL") - F.col("ExpectedCreditLoss")) > 1e-9)
    assert bad.count() == 0


def test_breakdown_adds_up_to_total_rwa(spark, root):
    bd = capital_jobs.rwa_breakdown(spark, root).groupBy("RunTimestamp", "dimension").agg(F.sum("RWA_Total").alias("s"))
    total = capital_jobs.rwa_components(spark, root).groupBy("RunTimestamp").agg(F.sum("RWA_Total").alias("t"))
    for r in bd.join(total, "RunTimestamp").collect():
        assert r["s"] == pytest.approx(r["t"], rel=1e-9)


def test_graph_walks_on_handmade_graph(spark):
    proj = spark.createDataFrame([
        ("m", "s1", "*", "RAW", "*"), ("m", "s1", "A", "RAW", "A"), ("m", "s2", "*", "s1", "*"),
        ("m", "s2", "K", None, None), ("m", "final", "Y", "s2", "A"), ("m", "final", "Y", "s2", "B"),
        ("m", "final", "Z", "final", "Y"), ("m", "c1", "P", "c2", "Q"), ("m", "c2", "Q", "c1", "P"),
        ("m", "s2", "B", "s2", "B"),
    ], "model string, cte string, field_name string, source_cte string, source_field string")
    cat = spark.createDataFrame([("d", "sources", "RAW", None, "A", "x"), ("d", "sources", "RAW", None, "B", "y")],
                                "snapshot string, section string, node string, node_description string, "
                                "column_name string, description string")
    edges = lg.lineage_edges(proj, cat)
    got = {tuple(r) for r in edges.select("cte", "field_name", "source_cte", "source_field").collect()}
    assert ("s1", "B", "RAW", "B") in got and ("s1", "A", "RAW", "A") in got
    assert ("s2", "A", "s1", "A") in got and ("s2", "B", "s1", "B") not in got
    targets = spark.createDataFrame([("m", "final", "Y"), ("m", "final", "Z")], "model string, stage string, field string")
    up = {(r["target_field"], r["source_stage"], r["source_field"]): r["distance"]
          for r in lg.upstream(edges, targets).collect()}
    assert up[("Y", "s1", "A")] == 2 and up[("Y", "RAW", "A")] == 3 and up[("Z", "final", "Y")] == 1
    order = {r["stage"]: (r["depth"], r["in_cycle"]) for r in lg.stage_order(proj).collect()}
    assert order["RAW"] == (0, False) and order["final"] == (3, False)
    assert order["c1"][1] and order["c2"][1]


def test_ingest_is_idempotent(spark, root):
    out = fresh()
    first = sorted(storage_jobs.ingest_extracts(spark, root, out).collect())
    table = spark.read.parquet(os.path.join(out, "tables", "retail_loans"))
    fp1 = qa.table_fingerprint(table.select(*sorted(table.columns)), "t", by=None).first()["fingerprint"]
    second = sorted(storage_jobs.ingest_extracts(spark, root, out).collect())
    table = spark.read.parquet(os.path.join(out, "tables", "retail_loans"))
    fp2 = qa.table_fingerprint(table.select(*sorted(table.columns)), "t", by=None).first()["fingerprint"]
    assert first == second and fp1 == fp2
    assert all(r["rows_read"] == r["rows_rejected"] + r["duplicates"] + r["rows_loaded"] for r in first)


def test_snapshot_upsert_equals_all_at_once_and_reapply_is_noop(spark, root):
    state = fresh()
    stepwise = storage_jobs.account_snapshot_upsert(spark, root, state)
    rows = sorted(stepwise.collect())
    again = sorted(storage_jobs.account_snapshot_upsert(spark, root, state).collect())
    products = tb.products(spark, root, columns=storage_jobs.SNAPSHOT_COLUMNS)
    at_once = storage_jobs.merge_snapshot(None, products).select(*stepwise.columns)
    assert rows == again == sorted(at_once.collect())


def test_csv_extracts_round_trip(spark, root):
    out = fresh()
    stats = {(r["RunTimestamp"], r["table_name"]): r["rows_written"]
             for r in storage_jobs.write_run_extracts(spark, root, out).collect()}
    run, table = sorted(stats)[0][0], "retail_loans"
    back = read_extract(spark, os.path.join(out, run, f"{table}.csv"), table)
    orig = tb.read_table(spark, root, table).where(F.col("RunTimestamp") == run).distinct()
    assert back.count() == stats[(run, table)]
    assert back.select(*orig.columns).exceptAll(orig).count() == 0 and orig.exceptAll(back.select(*orig.columns)).count() == 0


def test_stream_restart_does_not_double_count(spark, root):
    out = fresh()
    paths = {t: tb.table_path(root, t) for t in tb.PRODUCT_TABLES}
    result, ckpt = os.path.join(out, "totals"), os.path.join(out, "ckpt")
    run_totals.start_run_totals(spark, paths, result, ckpt).awaitTermination()
    first = sorted(spark.read.parquet(result).collect())
    run_totals.start_run_totals(spark, paths, result, ckpt).awaitTermination()
    assert sorted(spark.read.parquet(result).collect()) == first
    batch = run_totals.run_totals(tb.products(spark, root, columns=["RunTimestamp", "AccountID", "AccountType",
                                                                    "AccountBalance", "ArrearsDays", "DateOfPortfolio"]))
    expected = sorted(batch.select(*spark.read.parquet(result).columns).collect())
    assert len(expected) == len(first)
    for a, b in zip(first, expected):
        assert a["accounts"] == b["accounts"] and a["arrears_accounts"] == b["arrears_accounts"]
        assert a["total_balance"] == pytest.approx(b["total_balance"], rel=1e-9)


def test_small_deliveries_share_a_batch(spark, root):
    out = fresh()
    paths = {t: os.path.join(out, t) for t in tb.PRODUCT_TABLES}
    for t, path in paths.items():
        tb.read_table(spark, root, t).repartition(3).write.parquet(path)
    query = run_totals.start_run_totals(spark, paths, os.path.join(out, "totals"), os.path.join(out, "ckpt"))
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0
    counts = {r["AccountType"]: r["n"] for r in spark.read.parquet(os.path.join(out, "totals"))
              .groupBy("AccountType").agg(F.sum("accounts").alias("n")).collect()}
    assert counts == {r["AccountType"]: r["count"] for r in tb.products(spark, root).groupBy("AccountType").count().collect()}


def test_binary_metrics_match_brute_force(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(300), 2)
    labels = (rng.random(300) < scores).astype(int)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "score double, label int")
    got = mt.binary_metrics(df).first()
    pos, neg = scores[labels == 1], scores[labels == 0]
    auc = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert got["roc_auc"] == pytest.approx(auc)
    assert got["brier"] == pytest.approx(np.mean((scores - labels) ** 2))
    pts, area = [(0.0, 1.0)], 0.0
    for t in sorted(set(scores), reverse=True):
        tp, fp = ((scores >= t) & (labels == 1)).sum(), ((scores >= t) & (labels == 0)).sum()
        pts.append((tp / len(pos), tp / (tp + fp)))
    for (r0, p0), (r1, p1) in zip(pts, pts[1:]):
        area += (r1 - r0) * (p0 + p1) / 2
    assert got["pr_auc"] == pytest.approx(area)


def test_macro_f1_matches_brute_force(spark):
    pairs = [(0, 0), (0, 1), (1, 1), (2, 2), (2, 0), (3, 3), (3, 3), (1, 1)]
    df = spark.createDataFrame(pairs, "actual int, prediction int")
    got = mt.macro_f1(df).first()
    f1s = []
    for k in {a for a, _ in pairs} | {p for _, p in pairs}:
        tp = sum(a == k and p == k for a, p in pairs)
        fp = sum(a != k and p == k for a, p in pairs)
        fn = sum(a == k and p != k for a, p in pairs)
        f1s.append(2 * tp / (2 * tp + fp + fn))
    assert got["macro_f1"] == pytest.approx(sum(f1s) / len(f1s))
    assert got["accuracy"] == pytest.approx(6 / 8)


def test_isolation_forest_scores_outliers_higher(spark):
    rng = np.random.default_rng(1)
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 1, (400, 2)))]
    rows += [(1000, 12.0, 12.0), (1001, 12.0, 12.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    scores = {r["id"]: r["anomaly_score"] for r in ml.isolation_forest(df, ["a", "b"], ["id"], trees=50).collect()}
    assert scores[1000] == scores[1001]
    assert scores[1000] > np.quantile(list(scores.values()), 0.99) - 1e-12
