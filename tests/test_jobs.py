"""Jobs that write tables, models and customer joins, on hand-made rows and small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanbook.operators import accounts as acc
from loanbook.operators import capital, customers, ml
from loanbook.operators import credit as cr
from loanbook.operators import regulatory as reg
from loanbook.plans import model_jobs, quality_jobs, storage_jobs
from loanbook.sources import tables as tb
from loanbook.sources.extracts import read_extract


def test_a_hot_customer_is_split_in_the_join(spark):
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    rows = spark.range(40_000, numPartitions=8).select(
        "id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("customer"), F.md5(F.col("id").cast("string")).alias("x"))
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        joined = customers.attach_group_measures(rows, ["customer"], {"n": F.count("*")})
        assert joined.groupBy("n").count().orderBy("n").collect() == [(1, 20_000), (20_000, 20_000)]
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_more_scenarios_than_any_fixed_bound(spark):
    sums = spark.createDataFrame([("r", 100.0, 50.0)], "RunTimestamp string, RWA_Unstressed double, Leverage_Exposure_Proxy double")
    names = ["cet1", "at1", "tier2", "min_total_cap_ratio", "ccb", "ccyb", "dsib", "pillar2", "stress_multiplier"]
    scenarios = spark.range(10_050).select(
        F.col("id").cast("string").alias("name"), *[F.lit(0.1).alias(n) for n in names], F.lit(True).alias("use_stress_addon"))
    assert capital.capital_measures(sums, scenarios).count() == 10_050


def test_anomaly_scores_ignore_partitioning_and_find_the_outlier(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 50).cast("double").alias("x"), (F.col("id") % 7).cast("double").alias("y"))
    rows = rows.union(spark.createDataFrame([(9999, 5000.0, None)], "id long, x double, y double"))

    def scores(parts, samples):
        found = ml.isolation_forest(rows.repartition(parts), ["x", "y"], ["id"], trees=20, samples=samples)
        return {r.id: r.anomaly_score for r in found.collect()}

    assert scores(2, 100) == scores(7, 100)
    everything = scores(3, 5000)
    assert max(everything, key=everything.get) == 9999


def test_null_strings_take_the_most_frequent_value(spark):
    train = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 3.0), (None, None)], "s string, x double")
    model = ml.prepare_features(["x"], ["s"], encoding="ordinal", scale=False).fit(train)
    assert [list(r.features) for r in model.transform(train).select("features").collect()] == [[1, 0], [2, 0], [3, 1], [2, 0]]


def test_frame_profile_rules(spark):
    rows = [("Retail Loan", -1, "Variable", 0.0), ("Retail Loan", 0, "Fixed", 0.0), ("Retail Deposit", 5, "Variable", None)]
    df = spark.createDataFrame(rows, "AccountType string, Term int, InterestRateType string, AccountProvision double").selectExpr(
        "*", "1L AccountID", "'1RTE' NumberID", "'RTE' AccountSource", "5d InterestRate", "1d BaseRate", "1d AddonRate", "1d BasisCost", "1d LiquidityRate",
        "100d AccountBalance", "0.1d CashbackPct", "0d AdvancePct", "0d CollateralPct")
    df = acc.apply_percentages(acc.classify_product(df), acc.FRAME)
    assert [r.CashbackAmount for r in df.collect()] == [10.0, 0.0, 0.0]
    assert [r.IRRCalculation for r in reg.transfer_pricing(df, acc.FRAME).collect()] == [None, 2.5, 5 / 6]


def test_extracts_read_back_as_written(spark, sf001, tmp_path):
    stats = storage_jobs.write_run_extracts(spark, sf001, out=str(tmp_path)).collect()
    for table in tb.EXTRACT_TABLES:
        rows = tb.read_table(spark, sf001, table)
        columns = [c for c in tb.SCHEMAS[table].names if c in rows.columns]
        for run in {r.RunTimestamp for r in stats if r.table_name == table}:
            back = read_extract(spark, f"{tmp_path}/{run}/{table}.csv", table).select(columns)
            want = rows.where(F.col("RunTimestamp") == run).select(columns).distinct()
            assert back.exceptAll(want).union(want.exceptAll(back)).count() == 0


def test_approvals_count_as_baseline_and_are_added_once(spark, sf001, tmp_path):
    path = str(tmp_path / "approvals")
    args = dict(approver="someone", approved_at="2026-07-02 09:00:00", ledger_out=path)
    added = quality_jobs.record_approval(spark, sf001, **args)
    assert added.count() > 0 and {r.status for r in added.collect()} == {"APPROVED"}
    assert quality_jobs.record_approval(spark, sf001, **args).count() == 0
    assert quality_jobs.code_drift(spark, sf001).count() > 0
    assert quality_jobs.code_drift(spark, sf001, approvals=path).count() == 0


def test_governance_cycle_stores_what_it_reports(spark, sf001, tmp_path):
    out = str(tmp_path / "cycle")
    steps = {r.step: r.status for r in quality_jobs.governance_cycle(spark, sf001, "someone", "2026-07-02 09:00:00", out=out).collect()}
    stored = spark.read.parquet(f"{out}/approvals").collect() if "recorded" in (steps["data_approval"], steps["docs_approval"]) else []
    assert {f"{r.kind}_approval" for r in stored} == {s for s in ("data_approval", "docs_approval") if steps[s] == "recorded"}


def test_features_include_side_columns(spark, sf001):
    rows = model_jobs.feature_selection(spark, sf001).collect()
    assert any("MonthlyDepositFrequency" in str(r) for r in rows)


def test_defaulted_class_needs_both_tests(spark):
    df = spark.createDataFrame([(0.0, 100.0), (5.0, 100.0), (5.0, -1.0)], "AccountProvision double, AccountBalance double").selectExpr(
        "*", "'Retail Loan' AccountType", "'Loan' TypeOfAccount", "'Commercial' CollateralCategory", "95 ArrearsDays",
        "0d InterestNotBoughtToAccount", "3 StageOfECL", "1d ExpectedCreditLoss")
    got = [r.DefaultedExposureClass for r in cr.impairment(df, acc.FRAME).collect()]
    assert got == ["Other Defaulted Property < 0.2", None, "Other Defaulted Property > 0.2"]


def test_extracts_are_counted_as_they_are_written(spark, tmp_path):
    """Repeats count once, and nothing but the folders of the runs is written."""
    for table in tb.EXTRACT_TABLES:
        rows = [{"RunTimestamp": run, "AccountID": i} for run, n in (("a", 3), ("b", 5)) for i in range(n)] * 2
        spark.createDataFrame(rows, tb.SCHEMAS[table]).write.parquet(tb.table_path(str(tmp_path / "in"), table))
    stats = storage_jobs.write_run_extracts(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {(r.RunTimestamp, r.table_name): r.rows_written for r in stats} == {
        (run, table): n for run, n in (("a", 3), ("b", 5)) for table in tb.EXTRACT_TABLES}
    assert {path.name for path in (tmp_path / "out").iterdir()} == {"a", "b"}
