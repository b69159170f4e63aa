from __future__ import annotations

import numpy as np

from loanbook.llm.neighbours import nearest_neighbours, search

SCHEMA = "vec_id long, embedding array<float>, label int"


def exact(ids, vectors, query, k):
    order = sorted((-float((vectors[query] * v).sum()), i) for i, v in zip(ids, vectors, strict=True) if i != ids[query])
    return [(i, -s) for s, i in order[:k]]


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None)]
    rows += [(5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, []), (None, [1.0, 1.0]), (9, [-1.0, 0.5]), (20, [1.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = search(table, table.where("vec_id in (0, 3, 4)"), k=20).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 9, -1.0)]
    assert search(table.limit(0), table, k=3).collect() == []


def test_vectors_of_other_lengths_leave_the_rest_alone(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [3.0, 0.0]), (3, [0.0] * 5), (4, [None] * 4), (5, [1.0] * 3), (6, [2.0] * 3)]
    rows += [(0, [1.0] * 3), (1, [1.0] * 3)]
    table = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = search(table.where("vec_id < 6"), table.where("vec_id in (2, 6)"), k=2).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(2, 1, 1, 6.0), (2, 2, 0, 3.0), (6, 1, 0, 6.0), (6, 2, 1, 6.0)]
    both = search(table, table.where("vec_id = 0"), k=9).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in both] == [(6, 6.0), (1, 3.0), (2, 3.0), (5, 3.0)]


def test_recall_with_several_blocks_and_many_equal_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 32)).astype(np.float32)
    vectors[500:1500] = vectors[500]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    found: dict = {}
    for r in search(table, table.where("vec_id % 50 = 0"), k=10, block=800).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = []
    for query, near in found.items():
        want = exact(range(3000), vectors.astype(float), query, 10)
        hits.append(len({i for i, _ in near} & {i for i, _ in want}) / 10)
        assert len(near) == 10 and near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert len(found) == 60 and np.mean(hits) >= 0.9


def test_recall_over_whole_table(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").collect()
    ids, vectors = [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)
    got = nearest_neighbours(spark, sf01).collect()
    hits = [len({r.vec_id for r in got if r.query_id == ids[q]} & {i for i, _ in exact(ids, vectors, q, 20)}) / 20 for q in range(len(ids)) if ids[q] % 20 == 0]
    assert np.mean(hits) >= 0.9
