from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from loanbook.llm.resampling import drawn, resampled, resampling_ranks, scored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, length):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, length + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, length=1, percent=10, least=20, buckets=10_000):
    def count(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, length)[1])

    s, t = count(text for _, text in docs), count(target)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)}
    rows, open_ = {}, []
    for doc_id, text in docs:
        words, found = features(text, length)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = (len(found), weight, score)
        if len(words) >= least:
            open_.append((-score, doc_id))
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(sorted(open_)[: percent * len(open_) // 100])}
    return {doc_id: (*row, ranks.get(doc_id)) for doc_id, row in rows.items()}


def test_whole_table_against_brute_force(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    got = resampling_ranks(spark, sf001)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"] and set(dict(got.dtypes).values()) == {"bigint"}
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(docs, target)


def test_runs_of_words_and_odd_texts(spark, documents):
    rows = [(1, "One TWO two-three"), (2, None), (3, ""), (4, " .,\n"), (5, "Ärger ÄRGER é\x00x a_b"), (6, "x " * 30_000), (7, "one two")]
    target = ["two three one", None, "x x"]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    got = scored(documents(rows).withColumn("score", F.col("text")), table, length=3)
    want = expected(rows, target, length=3)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "n_words", "n_features", "weight"]
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in got.collect()} == {k: v[:3] for k, v in want.items()}
    assert scored(documents([]), table).collect() == []


def test_ties_go_to_the_smaller_id(spark):
    rows = [(i, 20 + i % 3, 5) for i in range(40)] + [(90, 3, 99), (None, 50, 5), (None, 50, 7), (None, None, 9)]
    got = drawn(spark.createDataFrame(rows, "doc_id long, n_words long, score long"), percent=20).collect()
    assert len(got) == len(rows)
    assert [(r.doc_id, r.score) for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == [(None, 7), *((i, 5) for i in range(7))]


def test_draw_leans_towards_the_target(spark, documents):
    # Texts made up for the test: half of them speak of the target's subject.
    rows = [(i, ("loan bank rate " if i % 2 else "tree leaf root ") * 10) for i in range(200)]
    target = spark.createDataFrame([("loan bank rate " * 20_000,)], "text string")
    got = resampled(documents(rows), target).collect()
    assert len(got) == 20 and all(r.doc_id % 2 and r.text == rows[r.doc_id][1] for r in got)
