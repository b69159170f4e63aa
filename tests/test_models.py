"""Model training: features, class weights, early stopping, and the table that trainers share."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from loanbook.operators import ml
from loanbook.plans import model_jobs


def test_dates_become_days_since_the_portfolio_date(spark):
    day = dt.date(2026, 1, 31)
    df = spark.createDataFrame([(day, dt.date(2026, 1, 1), day), (day, None, None)],
                               "DateOfPortfolio date, RatingDate date, DateOfMaturity date")
    rows = ml.dates_as_days(df).collect()
    assert [r["RatingDate"] for r in rows] == [-30, None]
    assert rows[0]["DateOfMaturity"] == day


def test_rare_positives_weigh_as_much_as_the_rest(spark):
    df = spark.range(12).select((F.col("id") < 3).cast("int").alias("label"))
    sums = {r["label"]: r["w"] for r in ml.class_weights(df).groupBy("label").agg(F.sum("weight").alias("w")).collect()}
    assert sums == {0: 9.0, 1: 9.0}
    assert ml.class_weights(df.select((1 - F.col("label")).alias("label"))).agg(F.max("weight")).first()[0] == 1.0


@pytest.mark.parametrize("label", [0, 1])
def test_one_class_alone_is_an_error(spark, label):
    with pytest.raises(ValueError, match="single class"):
        ml.class_weights(spark.range(5).select(F.lit(label).alias("label")))


def test_boosting_stops_where_validation_rows_stop_gaining(spark):
    """The label of these made-up rows follows x, but for validation rows it is turned round: every round hurts them."""
    df = spark.range(2000).select((F.col("id") % 100).cast("double").alias("x"), (F.col("id") % 5 == 0).alias("held"))
    df = df.withColumn("label", ((F.col("x") > 50) != F.col("held")).cast("int"))
    assert ml.rounds(ml.fit_boosted_classifier(df, ["x"], [], "label", max_iter=5, validation="held")) == 1
    same = df.withColumn("label", (F.col("x") > 50).cast("int"))
    assert ml.rounds(ml.fit_boosted_classifier(same, ["x"], [], "label", max_iter=5, validation="held")) == 5


def test_predictions_line_up_by_key(spark):
    schema = "RunTimestamp string, AccountID long, prediction double"
    a = spark.createDataFrame([("r1", 1, 0.1), ("r1", 2, 0.2)], schema)
    b = spark.createDataFrame([("r1", 2, 5.0), ("r2", 1, 6.0)], schema)
    rows = model_jobs.line_up_predictions([(a, "pd"), (b, "ead")]).collect()
    assert {tuple(r) for r in rows} == {("r1", 1, 0.1, None, 1), ("r1", 2, 0.2, 5.0, 2), ("r2", 1, None, 6.0, 1)}


def test_calibration_never_reverses_scores(spark):
    df = spark.range(300).select("id", (F.col("id") / 300).alias("probability"),
                                 (F.pmod(F.hash("id"), F.lit(300)) < F.col("id")).cast("int").alias("label"))
    rows = ml.isotonic_calibration(df, F.col("id") % 3).orderBy("probability").collect()
    values = [r["calibrated"] for r in rows]
    assert len(values) == 300 and values == sorted(values) and 0 <= values[0] < values[-1] <= 1


def test_trainers_share_one_stored_table(spark, sf001, tmp_path):
    store = str(tmp_path)
    table = model_jobs.training_table(spark, sf001, store)

    def written():
        marks = [os.path.join(path, "_SUCCESS") for path, _, files in os.walk(store) if "_SUCCESS" in files]
        return {mark: os.path.getmtime(mark) for mark in marks}

    before = written()
    assert len(before) == 2
    model_jobs.training_table(spark, sf001, store)
    assert written() == before

    numbers, strings = table.features("PD")
    assert {"AnnualReviewDate", "RatingDate", "InsuranceExpiryDate", "CreditScore"} <= set(numbers)
    assert not {"PD", "LGD", "RAROC", "ArrearsDays", "AccountID", "MonthlyDepositFrequency"} & set(numbers)
    assert "AccountType" in strings and max(table.distinct[c] for c in strings) < ml.HIGH_CARDINALITY
    assert table.rows.count() == table.rows.select("RunTimestamp", "AccountID").distinct().count()


def test_the_sample_is_filtered_from_the_shared_table(spark, tmp_path, capsys):
    """Sampling neither joins nor shuffles the stored rows; those without a key or a target don't train."""
    rows = [("r1", i if i % 10 else None, i / 200 if i % 7 else None) for i in range(200)]
    schema = "RunTimestamp string, AccountID long, PD double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    sample = model_jobs.sampled_rows(model_jobs.TrainingTable(stored, {}), "PD")

    def digest(row):
        return hashlib.md5("|".join(str(v) for v in (*row[:2], model_jobs.SEED) if v is not None).encode()).hexdigest()

    first = sorted(rows, key=lambda row: (digest(row), row[1] is not None, row[1]))[:30]
    assert {tuple(r) for r in sample.collect()} == {r for r in first if None not in r}
    sample.explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Join" not in plan and "Exchange" not in plan


def test_changed_input_files_change_their_digest(spark, tmp_path):
    """Six made-up tables of one column stand for the extracts."""
    names = [*model_jobs.tb.LOAN_TABLES, *model_jobs.core.SIDE_COLUMNS]
    for name in names:
        spark.range(1).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = model_jobs.inputs_digest(spark, str(tmp_path))
    assert model_jobs.inputs_digest(spark, str(tmp_path)) == before
    spark.range(1).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{names[-1]}.parquet"))
    assert model_jobs.inputs_digest(spark, str(tmp_path)) != before


def test_the_suite_reports_metrics_and_gains_of_each_model(spark, tmp_path, monkeypatch):
    """Stand-ins write made-up metrics where the trainers would."""
    def trainer(spark, root, table, out):
        assert table == "shared"
        spark.createDataFrame([(9, 0.5, None)], "n long, mae double, r2 double").write.parquet(f"{out}/metrics")
        spark.createDataFrame([("Age", 0.7)], "feature string, gain double").write.parquet(f"{out}/top_features")

    names = ["pd_regressor", "lgd_regressor", "ead_regressor", "raroc_regressor", "ecl_stage_classifier"]
    for name in names:
        monkeypatch.setattr(model_jobs, name, trainer)
    monkeypatch.setattr(model_jobs, "training_table", lambda spark, root: "shared")
    rows = model_jobs.train_model_suite(spark, "", skip_heavy=True, out=str(tmp_path)).collect()
    expected = [("n", None, 9.0), ("mae", None, 0.5), ("gain", "Age", 0.7)]
    assert sorted(map(str, map(tuple, rows))) == sorted(str((n, *e)) for n in names for e in expected)
