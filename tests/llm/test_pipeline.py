from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline
from loanbook.llm.packing import byte_bpe, ranks_file


def test_stages_over_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3]
    packed = corpus_pipeline.pack(spark, docs, sf001).collect()
    texts = docs.collect()
    mixed = Counter(r.doc_id for r in texts)
    assert mixed == Counter(r.doc_id for r in packed if r.piece == 0) and max(mixed.values()) <= 2
    encode = byte_bpe(ranks_file()).encode_ordinary
    parts = {(r.doc_id, r.start): np.frombuffer(r.ids, "<u4").tolist() for r in packed}
    assert all(len(parts[r.doc_id, r.start]) == r.length for r in packed)
    for r in texts:
        ids = [i for _, part in sorted((start, part) for (doc, start), part in parts.items() if doc == r.doc_id) for i in part]
        assert ids == [*encode(r.text), 2]


def test_empty_table(spark, sf001, documents):
    docs = documents([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.collect() == []


def test_run_over_odd_rows(spark, sf01, tmp_path):
    """Nulls, repeated rows, a very long text and columns named like those that stages add; the rows are made up."""
    good = spark.read.parquet(f"{sf01}/documents.parquet").where("lang = 'en' and n_chars between 500 and 5000").limit(40).collect()
    rows = [(r.doc_id, r.text, r.source, 0.25, "own") for r in good]
    rows += [rows[0], (None, rows[1][1] + " and more", None, None, None), (900_001, None, "a", 0.1, None), (900_002, "", None, 0.1, "x")]
    rows += [(900_003, "\n".join(r[1] for r in rows[:40]) * 8, "b", 0.5, "long")]
    columns = "doc_id long, text string, source string, score double, n_lines string"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{sf01}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept = {(r.doc_id, r.score, r.n_lines) for r in docs.collect()}
        assert docs.dtypes == [tuple(c.split()) if c != "doc_id long" else ("doc_id", "bigint") for c in columns.split(", ")]
        assert kept <= {(r[0], r[3], r[4]) for r in rows}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and {r.doc_id for r in packed} <= {r[0] for r in rows}
    assert max(r.offset + r.length for r in packed) <= 1024
