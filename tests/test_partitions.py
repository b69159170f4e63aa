"""Large extracts are dealt out to as many tasks as their size asks for."""

from __future__ import annotations

import pytest

from loanbook.plans import capital_jobs, concentration_jobs
from loanbook.sources import tables as tb

RUN = "2026-01-01_00-00-00"


@pytest.fixture
def small_tasks(spark, tmp_path, monkeypatch):
    """A folder of small extracts, each row of which comes twice, and tasks that take few bytes of them."""
    for table in tb.EXTRACT_TABLES:
        first = 1000 * tb.EXTRACT_TABLES.index(table) if table in tb.PRODUCT_TABLES else 0
        rows = [{"RunTimestamp": RUN, "AccountID": first + i} for i in range(20)] * 2
        spark.createDataFrame(rows, tb.SCHEMAS[table]).coalesce(1).write.parquet(tb.table_path(str(tmp_path), table))
    scenario = {"name": "Base", "cet1": 1.0, "at1": 1.0, "tier2": 1.0, "min_total_cap_ratio": 0.08}
    spark.createDataFrame([scenario], tb.SCHEMAS["capital_scenarios"]).write.parquet(
        tb.table_path(str(tmp_path), "capital_scenarios"))
    size = sum(file.stat().st_size for file in tmp_path.glob("*/part-*.parquet")
               if file.parent.stem in tb.EXTRACT_TABLES)
    monkeypatch.setattr(tb, "TASK_BYTES", size // 30)
    return str(tmp_path)


def test_accounts_are_dealt_out_by_size(spark, small_tasks):
    parts = tb.key_partitions(spark, small_tasks)
    assert 30 <= parts <= 31
    assert tb.side(spark, small_tasks, "fees_costs", ["FeesCharged"]).rdd.getNumPartitions() == parts
    components = capital_jobs.rwa_components(spark, small_tasks)
    assert components.rdd.getNumPartitions() >= parts
    assert components.count() == 80


def dealt_out(df, capsys) -> bool:
    """Whether the plan deals out rows to a number of tasks of its own, which Spark doesn't reduce."""
    df.explain()
    return "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_top_groups_deal_out_accounts_by_size(spark, small_tasks, capsys):
    assert dealt_out(capital_jobs.top_rwa_groups(spark, small_tasks), capsys)


def test_regions_deal_out_accounts_by_size(spark, small_tasks, capsys):
    assert dealt_out(concentration_jobs.capital_by_region_scenario(spark, small_tasks), capsys)


def test_scenarios_deal_out_accounts_by_size(spark, small_tasks, tmp_path):
    capital_jobs.capital_scenarios_run(spark, small_tasks, out=str(tmp_path / "capital"))
    assert len(list((tmp_path / "capital" / "_components").glob("part-*.parquet"))) > 8
