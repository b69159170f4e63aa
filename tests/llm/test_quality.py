from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loanbook.llm.passage_quality import AttentionModel, fit_attention_model, passages, quality_scores, score_quality
from loanbook.llm.quality_rules import GramModel, apply_quality_rules, fit_gram_model, quality_verdicts

WORD = r"[^ \t-\r]+"


def counts_by_hand(text):
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def counts(r):
    return r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words


def test_counts_of_odd_rows(documents):
    texts = [None, "", " \n", "a", "a b c a b c", "A b c a b c", "é#* 漢 |\n\né#* 漢 |\n \t\nx", "a a a a", "a b", "a b c", "one two " * 40_000, "w" * 600_000 + " x"]
    docs = documents(list(enumerate(texts))).withColumn("Kept", F.lit("clash"))
    everything_good = GramModel(np.zeros(1 << 18, np.float32), 9.0)
    got = {r.doc_id: r for r in apply_quality_rules(docs, everything_good).collect()}
    for i, text in enumerate(texts):
        want = counts_by_hand(text or "")
        assert counts(got[i]) == want, i
        assert got[i].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and got[i].Kept == (not got[i].base_failed)
    assert apply_quality_rules(documents([]), everything_good).collect() == []


def test_verdicts_over_whole_table(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    got = quality_verdicts(spark, sf01).collect()
    assert len(got) == len(texts) and all(counts(r) == counts_by_hand(texts[r.doc_id]) for r in got)
    judged = [r for r in got if r.doc_id in quality and not r.base_failed and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert np.mean([r.kept == (quality[r.doc_id] == 1) for r in judged]) >= 0.95


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    data = np.frombuffer(b"some words here " * 60 + b"others " * 80, np.uint8)
    x, bounds = passages(data, np.array([0, 960, len(data)]))
    model = AttentionModel(*[np.asarray(v, float) for v in vars(AttentionModel.fresh(rng)).values()])
    label = np.array([1.0, 0.0])

    def loss():
        odds = model.forward(x, bounds)[0]
        return float(np.mean(np.log1p(np.exp(odds)) - label * odds))

    for name, slope in zip(vars(model), model.gradients(x, bounds, label), strict=True):
        value = getattr(model, name)
        at = np.unravel_index(np.argmax(np.abs(slope)), value.shape)
        value[at] += 1e-5
        up = loss()
        value[at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - slope[at]) < 1e-5
        value[at] += 1e-5


def test_scores_of_odd_rows_and_samples(documents):
    empty = pa.table({"text": pa.array([], pa.string()), "quality": pa.array([], pa.int32())})
    one = pa.table({"text": ["a"], "quality": [1]})
    assert fit_gram_model(one).probability(np.zeros(1) + 10)[0] > 0.9
    docs = documents([(1, None), (1, ""), (None, "a b"), (4, "long text " * 50_000)]).withColumn("Score", F.lit("clash"))
    for sample in (empty, one):
        got = score_quality(docs, fit_attention_model(sample, steps=5)).collect()
        assert len(got) == 4 and all(0 <= r.Score <= 1 for r in got)
    assert score_quality(documents([]), fit_attention_model(one, steps=2)).collect() == []


def test_held_out_accuracy(spark, sf01):
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    got = quality_scores(spark, sf01).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    hits = [r.predicted == quality[r.doc_id] for r in got if r.held_out and r.doc_id in quality]
    assert len(hits) > 50 and np.mean(hits) >= 0.93
