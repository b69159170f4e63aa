from __future__ import annotations

import math

import numpy as np
import pytest

from loanbook.llm.hard_negatives import hard_negatives, windows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, anchors, positives=5, negatives=10, low=30, high=90):
    steps = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    labels, found = {i: label for i, _, label in rows}, []
    for a in anchors:
        others = [(-sum(x * y for x, y in zip(steps[a], steps[i], strict=True)), i) for i in steps if i != a and len(steps[i]) == len(steps[a])]
        others.sort()
        for own, p in [o for o in others if labels[o[1]] == labels[a]][:positives]:
            fits = [(s, i) for s, i in others if labels[i] != labels[a] and low * -own <= -100 * s <= high * -own]
            found += [(a, p, rank + 1, i, -own, -s) for rank, (s, i) in enumerate(fits[:negatives])]
    return sorted(found)


def test_whole_table_against_brute_force(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    got = hard_negatives(table, table.where("vec_id % 40 = 0"), block=150)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, [i for i, _, _ in rows if i % 40 == 0])


def test_ties_and_many_equal_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-2, 3, 3).astype(float).tolist(), int(i % 3 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows + rows[:50], SCHEMA)
    got = hard_negatives(table, table.where("vec_id < 30"), block=90)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, range(30))


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [2.0, 0.0], 1), (2, [1.0, 1.0], 2), (3, [0.5, 0.0], None), (4, None, 2), (5, [None, 1.0], 2)]
    rows += [(6, [float("nan"), 1.0], 2), (7, [float("inf"), 1.0], 2), (8, [1.5], 2), (9, [], 2), (None, [1.0, 0.0], 2)]
    rows += [(10, [1e300, 0.0], 2), (11, [0.0, 0.0], 2), (12, [-1.0, 0.0], 1), (13, [1.0, 1.0, 1.0], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives(table, table.where("vec_id in (0, 3, 4, 9, 13)")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 2 * 65536, 65536)]
    assert hard_negatives(table.limit(0), table).collect() == []
    with pytest.raises(ValueError):
        hard_negatives(table, table, high=120)


def test_windows_close_when_full_or_passed():
    pairs = [(1, 100, True, 7), (1, 95, False, 2), (1, 90, False, 3), (1, 90, True, 8), (1, 80, False, 4), (1, 28, False, 5), (2, 20, False, 6)]
    assert list(windows(iter(pairs), 2, 30, 90)) == [(1, 7, 1, 3, 100, 90), (1, 7, 2, 4, 100, 80), (1, 8, 1, 4, 90, 80), (1, 8, 2, 5, 90, 28)]
