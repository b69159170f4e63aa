"""Positions, cuts, samples and splits against plain sorting, with one group that holds most rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from loanbook.operators import sampling as smp
from loanbook.operators.ranking import kth_keys, order_key, position_by_steps


def _digest(row):
    return hashlib.md5(str(row).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: group 'hot' has 3,000, 'small' 7, 'one' a single row, and 5 rows have no group."""
    sizes = {"hot": 3000, "small": 7, "one": 1, None: 5}
    data = [(g, i) for g, n in sizes.items() for i in range(n)]
    data = [(g, number, _digest(number)) for number, (g, _) in enumerate(data)]
    return data, spark.createDataFrame(data, "g string, id long, digest string").repartition(5)


def _places(data):
    groups = {}
    for g, number, digest in data:
        groups.setdefault(g, []).append((digest, number))
    return {number: place for members in groups.values() for place, (_, number) in enumerate(sorted(members), 1)}


def order():
    return [F.col("digest"), F.col("id")]


def test_positions_equal_those_of_a_full_sort(rows):
    data, df = rows
    got = position_by_steps(df, ["g"], smp.hash_steps(F.col("digest")), order()).collect()
    assert {r["id"]: r["position"] for r in got} == _places(data)


@pytest.mark.parametrize("k", [1, 6, 8, 2999, 3000])
def test_the_kth_key_parts_each_group_after_k_rows(rows, k):
    data, df = rows
    cuts = kth_keys(df, ["g"], smp.hash_steps(F.col("digest")), order(), lambda n: F.lit(k))
    places = _places(data)
    assert {r["g"]: r["cut"]["k1"] for r in cuts.collect()} == {g: i for g, i, _ in data if places[i] == k}


def test_steps_may_start_with_another_column(rows):
    data, df = rows
    day = F.pmod("id", F.lit(3))
    split = smp.ordered_split(df, [day, *smp.hash_steps(F.col("digest"))], [day, *order()]).collect()
    first = sorted(data, key=lambda r: (r[1] % 3, r[2], r[1]))[: int(len(data) * 0.8)]
    assert {r["id"] for r in split if r["split"] == "train"} == {number for _, number, _ in first}


def test_samples_of_tiny_and_empty_tables_keep_every_row(rows):
    _, df = rows
    assert smp.capped_sample(df.where("g = 'small'").limit(6), order()).count() == 6
    assert smp.capped_sample(df.where("false"), order()).count() == 0
    assert smp.capped_sample(df, order(), cap=10).count() == 10


def test_keys_compare_missing_values_first(spark):
    df = spark.createDataFrame([(None, 2), ("a", 1)], "a string, b int")
    assert df.orderBy(order_key([F.col("a"), F.col("b")])).first()["b"] == 2
