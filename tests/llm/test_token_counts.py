from __future__ import annotations

import random

from pyspark.sql import functions as F

from loanbook.llm.packing import byte_bpe, ranks_file
from loanbook.llm.token_counts import (
    SegmentTree,
    apply_edits,
    edit,
    masking_edits,
    rebalanced,
    token_counts_after_masking,
    with_token_trees,
)


def count(text: str) -> int:
    return len(byte_bpe(ranks_file()).encode_ordinary(text))


def test_counts_stay_exact_under_random_edits():
    draw = random.Random(5)
    words = ["Word", "it's", " ", "  ", "\n", "12", "é", "漢字", "...", "'", "s", "x" * 30, "ll ", " a b c d e f"]
    for _ in range(60):
        text = "".join(draw.choices([*words, " next"], k=draw.randint(0, 1500)))
        tree = SegmentTree.of(text, count)
        for _ in range(25):
            start = draw.randint(0, len(text))
            end = min(len(text), start + draw.choice([0, 0, 1, 5, 900]))
            new = "".join(draw.choices(words, k=draw.choice([0, 1, 3, 300])))
            wanted = text[:start] + new + text[end:]
            text, _ = edit(text, tree, start, end, new, count)
            tree = rebalanced(text, tree, count)
            assert text == wanted and tree.chars[1] == len(text) and tree.tokens[1] == count(text)


def test_an_edit_of_a_long_text_encodes_little():
    text = "some words of a long text " * 20_000
    tree = SegmentTree.of(text, count)
    assert edit(text, tree, 250_000, 250_004, "other", count)[1] < 2000


def test_odd_rows(documents):
    # The addresses are made up for the test.
    rows = [(1, None), (1, None), (2, ""), (3, "a@b.com"), (None, "word " * 30_000 + "bob@x.example.com 10.20.30.40")]
    docs = masking_edits(with_token_trees(documents(rows).withColumnRenamed("lang", "Token_Tree")))
    got = apply_edits(docs).select("text", F.col("token_tree.tokens")[1].alias("n"), "encoded").collect()
    assert [r.text[-16:] for r in got] == ["", "", "", "<email>", "<email> <number>"]
    assert all(r.n == count(r.text) for r in got) and got[4].encoded < 3000
    assert apply_edits(docs.limit(0)).collect() == []


def test_whole_table(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = token_counts_after_masking(spark, sf001).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {d: count(t) for d, t in texts.items()}
    assert any(r.n_edits for r in rows)
    assert all(r.n_edits or r.n_tokens == r.n_tokens_masked for r in rows)
