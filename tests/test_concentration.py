"""Concentration reports and the extract splitter, against recounts and laws over the small tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanbook.plans import account_jobs, capital_jobs, concentration_jobs, storage_jobs
from loanbook.sources import tables as tb
from loanbook.sources.extracts import read_extract


def test_lvr_bands_hold_every_loan_once(spark, sf001):
    got = concentration_jobs.lvr_band_distribution(spark, sf001).collect()
    want = {(r.RunTimestamp, r.LVRBand): r["count"] for r in account_jobs.loan_to_value(spark, sf001).groupBy("RunTimestamp", "LVRBand").count().collect()}
    loans, shares = defaultdict(int), defaultdict(float)
    for r in got:
        loans[r.RunTimestamp, r.LVRBand] += r.loans
        shares[r.RunTimestamp, r.AccountType] += r.balance_share or 0
    assert loans == want and all(s == pytest.approx(1) for s in shares.values())


def bucket(days: int | None) -> str:
    tops = ((0, "0"), (29, "1-29"), (59, "30-59"), (89, "60-89"))
    return "90+" if days is None or days > 89 else next(label for top, label in tops if days <= top)


def test_roll_rates_match_a_recount(spark, sf001):
    latest: dict = {}
    for r in tb.loans(spark, sf001, columns=["RunTimestamp", "AccountID", "DateOfPortfolio", "ArrearsDays"]).orderBy("RunTimestamp").collect():
        latest[r.AccountID, r.DateOfPortfolio] = bucket(r.ArrearsDays)
    dates = sorted({d for _, d in latest})
    want: dict = defaultdict(int)
    for (account, date), start in latest.items():
        later = dates[dates.index(date) + 1] if date != dates[-1] else None
        if (account, later) in latest:
            want[date, later, start, latest[account, later]] += 1
    got = concentration_jobs.arrears_roll_rates(spark, sf001).collect()
    assert {(r.date_from, r.date_to, r.bucket_from, r.bucket_to): r.loans for r in got} == want
    totals: dict = defaultdict(float)
    for r in got:
        totals[r.date_from, r.bucket_from] += r.loan_share
    assert all(t == pytest.approx(1) for t in totals.values())


def test_regions_sum_to_the_whole_book(spark, sf001):
    got = concentration_jobs.capital_by_region_scenario(spark, sf001).groupBy("RunTimestamp", "scenario").agg(
        F.sum("Total_RWA").alias("rwa"), F.sum("rwa_share").alias("share")).collect()
    want = {(r.RunTimestamp, r.scenario): r.Total_RWA for r in capital_jobs.capital_scenarios_run(spark, sf001).collect()}
    assert {(r.RunTimestamp, r.scenario) for r in got} == set(want)
    assert all(r.rwa == pytest.approx(want[r.RunTimestamp, r.scenario]) and r.share == pytest.approx(1) for r in got)


def test_split_extracts_carry_declared_columns_and_flags(spark, sf001, tmp_path):
    stats = storage_jobs.split_portfolio_extracts(spark, sf001, out=str(tmp_path)).collect()
    assert {r.table_name for r in stats} == set(tb.EXTRACT_TABLES)
    assert all(r.column_names == tb.read_table(spark, sf001, r.table_name).columns for r in stats)
    run = min(r.RunTimestamp for r in stats)
    mine = next(r for r in stats if r.table_name == "simulated_parameters" and r.RunTimestamp == run)
    written = read_extract(spark, f"{tmp_path}/simulated_parameters/run={run}", "simulated_parameters")
    assert written.count() == mine.rows_written and written.where("ArrearsFlag = 'Y'").count() == mine.arrears_yes > 0
    deposits = tb.read_table(spark, sf001, "retail_deposits").select("AccountID").distinct()
    assert written.join(deposits, "AccountID").where("ArrearsFlag is not null or ProvisionFlag is not null").count() == 0
