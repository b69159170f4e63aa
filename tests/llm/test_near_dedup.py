from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from loanbook.llm.components import connected_components
from loanbook.llm.near_dedup import (
    BAND,
    BUCKETS,
    SAMPLES,
    TextBlock,
    candidate_pairs,
    links_across,
    near_duplicate_classes,
    near_duplicates,
    one_of_each,
    shingle_weights,
    signature,
    signed_texts,
    similarities,
)


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes_by_hand(texts: dict, similar=0.8) -> dict:
    """Compare every pair of texts, and join what is similar."""
    home = {d: d for d in texts}
    sets = {d: shingle_set(t) for d, t in texts.items()}

    def top(d):
        while home[d] != d:
            d = home[d]
        return d

    for a, b in combinations(texts, 2):
        both = len(sets[a] & sets[b])
        if (texts[a] or "") == (texts[b] or "") or both and both >= similar * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((top(a), top(b)))
            home[high] = low
    return {d: top(d) for d in texts}


def test_signatures_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(4)
    weights = np.where(np.arange(BUCKETS) % 3, 1.0, 0.5).astype(np.float32)
    errors = []
    for _ in range(150):
        shared = np.repeat(rng.integers(0, 2**64, 200, np.uint64), rng.integers(1, 4, 200))
        a, b = (np.concatenate([shared, rng.integers(0, 2**64, n, np.uint64)]) for n in (30, 60))
        same = np.frombuffer(signature(a, weights), "<u2") == np.frombuffer(signature(b, weights), "<u2")
        errors.append(same.mean() - similarities(*(x.astype(np.uint32) for x in (a, b)), weights)[0])
    assert abs(np.mean(errors)) < 0.02


def test_a_block_of_texts_gives_the_similarities_of_its_pairs():
    rng = np.random.default_rng(6)
    weights = rng.uniform(0.5, 1, BUCKETS).astype(np.float32)
    rows = [rng.integers(0, 60, n).astype("<u4") for n in (1, 3, 50, 200, 90)]
    block = TextBlock([r.tobytes() for r in rows], weights)
    for row in [*rows, np.array([1000], "<u4")]:
        assert np.allclose(block.similarities(row.tobytes()), [max(similarities(row, r, weights)) for r in rows], atol=1e-5)


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    table = spark.createDataFrame(links, "x long, y long").select(F.md5(F.col("x").cast("string")).alias("a"), F.md5(F.col("y").cast("string")).alias("b"))
    groups = connected_components(table).groupBy("component").count().collect()
    assert sorted(r["count"] for r in groups) == [2, 41, 60]
    assert connected_components(table.limit(0)).collect() == []


def test_odd_rows_and_near_copies(documents):
    draw = random.Random(2)

    def text(n):
        return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))

    base, long = text(300), text(40_000)
    edited = base.split()
    edited[50] = edited[200] = "changed"
    rows = [(i, text(draw.randint(1, 200))) for i in range(100, 160)]
    rows += [(1, base), (2, base), (3, " ".join(edited)), (4, base.upper()), (5, None), (6, ""), (7, "two words"), (8, "Two words")]
    rows += [(9, long), (10, long + " more"), (None, base), (11, text(300)), (12, " \n")]
    docs = documents([*rows, (2, base)]).withColumn("node", F.lit("clash"))
    got = near_duplicates(docs).collect()
    want = classes_by_hand({d: t for d, t in rows if d})
    assert len(got) == len(rows) + 1
    assert {r.doc_id: r.class_id for r in got if r.doc_id} == want
    assert [r.class_id for r in got if r.doc_id is None] == [1]
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert near_duplicates(documents([])).collect() == []


def test_crowded_bands_lose_no_link(documents):
    """Many texts share most of their words, so they meet in the same bands, but only pairs of them are near copies."""
    draw = random.Random(5)

    def words(n):
        return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]

    shared, rows = words(100), []
    for pair in range(60):
        own = words(45)
        rows += [(2 * pair, " ".join(shared + own)), (2 * pair + 1, " ".join(shared + own + words(8)))]
    docs = documents(rows)
    weights = shingle_weights(docs)
    texts = signed_texts(docs, weights).withColumn("component", F.col("node")).checkpoint()
    windows = candidate_pairs(texts, near=1).checkpoint()
    assert windows.where("band is not null").count() > 10
    starts = F.array(*[F.expr(f"substring(signature, {i + 1}, {2 * BAND})") for i in range(0, 2 * SAMPLES, 2 * BAND)])
    bands = texts.select(F.posexplode(starts).alias("band", "a")).distinct()
    want = classes_by_hand(dict(rows))
    assert len(set(want.values())) == 60
    for block in (16, 256):
        links = links_across(docs, texts, bands, weights, 0.8, block=block)
        homes = connected_components(links).join(texts.select("node", "doc_id"), "node").groupBy("component")
        groups = {tuple(r.ids) for r in homes.agg(F.sort_array(F.collect_list("doc_id")).alias("ids")).collect()}
        assert groups == {(2 * pair, 2 * pair + 1) for pair in range(60)}


def test_whole_table(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark, sf001).collect()}
    want = classes_by_hand(texts)
    assert len([d for d in texts if got[d] != want[d]]) <= 0.01 * len(texts)
