from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from loanbook.llm.mixing import flight, mix_sources, source_mix, source_targets


def targets_by_hand(sizes: dict, weights, share, most=2.0) -> dict:
    """Share out by weight, cut at the ceilings, share the excess again, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        per = left / sum(weight[s] for s in order if s not in full) if len(full) < len(order) else 0
        over = {s for s in order if s not in full and per * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else per * weight[s] for s in order}
        full |= over


def test_targets(spark):
    sizes = {"b": 100, "a": 1000, "é": 5, "Z": 300, None: 40, "": 0}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table, (5, 2, 1), 1.5).collect()}
    want = targets_by_hand(sizes, (5, 2, 1), 1.5)
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-9 for s in want)


def test_flight_keeps_the_balance():
    rng = np.random.default_rng(1)
    size = rng.integers(0, 5000, 3000)
    part, rows = np.full(3000, 0.37), np.ones(3000, int)
    end = flight(part, rows, size, rng)
    assert ((end > 0) & (end < 1)).sum() <= 2
    assert abs(end.sum() - part.sum()) < 1e-3 and abs((end - part) @ size) < 1


def test_mix_of_odd_rows(documents):
    rows = [(i, "word " * (i % 40), "ab"[i % 2]) for i in range(3000)]
    rows += [(1, "x y", None), (1, "x y", None), (None, None, "c"), (5, "", "c"), (7, "long " * 50_000, "d")]
    docs = documents(rows).withColumn("SIZE", F.lit("clash"))
    got = mix_sources(docs, block=100).collect()
    assert len(got) == len(rows)
    for source in ("a", "b"):
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 40
    assert all(r.taken == r.copies * r.SIZE <= 2 * r.SIZE for r in got)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3), block=100).collect()))
    assert mix_sources(documents([])).collect() == []


def test_mix_over_whole_table(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = source_mix(spark, sf001).collect()
    assert {r.doc_id: r.size for r in got} == {d: len(re.findall(r"[^ \t-\r]+", r.text)) for d, r in docs.items()}
    sizes: dict = {}
    for r in got:
        sizes[docs[r.doc_id].source] = sizes.get(docs[r.doc_id].source, 0) + r.size
    want = targets_by_hand(sizes, (5, 2, 1), 1.5)
    assert all(abs(r.target - want[docs[r.doc_id].source]) < 1e-6 for r in got)
