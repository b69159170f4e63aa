from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanbook.llm.packing import pack, packed_sequences, packing_plan, token_pieces


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [e.ids + [2] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def check_places(rows, capacity):
    """Every sequence is filled from 0 without gap or overlap and holds no more than it can."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_pieces_join_to_the_tokens_of_each_text(documents):
    texts = ["", None, "a", "It's 12 o'clock<|endoftext|>  \n\n x", "Été où ça 漢字 🎉  \t", "word " * 5000, "a" * 3000, " " * 2100]
    got = token_pieces(documents(list(enumerate(texts)))).collect()
    for i, want in enumerate(reference_ids([t or "" for t in texts])):
        mine = sorted((r for r in got if r.doc_id == i), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist() == want
        assert all(r.length == 1024 for r in mine[1:]) and mine[0].length <= 1024
        assert [r.start for r in mine] == [sum(x.length for x in mine[:k]) for k in range(len(mine))]


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_plan_wastes_little(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(5.5, 1, 20_000).astype(int) + 1, 1024)
    plan = packing_plan(np.bincount(lengths, minlength=1025), 1024)
    assert plan.groupby("length")["count"].sum().to_dict() == dict(zip(*np.unique(lengths, return_counts=True), strict=True))
    sequences = int((plan["sequence"] + plan["count"]).max())
    assert sequences <= 1.002 * lengths.sum() / 1024 + 1


def test_pack_odd_rows(spark):
    rows = [(5,), (5,), (5,), (None,), (0,), (16,), (11,), (1,)]
    pieces = spark.createDataFrame(rows, "length int").withColumn("row", F.lit("clash"))
    got = pack(pieces, capacity=16).collect()
    assert len(got) == len(rows)
    placed = [r for r in got if r.length]
    assert check_places(placed, 16) == 3 and all(r.sequence_id is None for r in got if not r.length)
    assert pack(pieces.limit(0), capacity=16).collect() == []
    with pytest.raises(ValueError):
        pack(pieces, capacity=12)


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    ids = dict(zip([r.doc_id for r in docs], reference_ids([r.text for r in docs]), strict=True))
    got = packed_sequences(spark, sf001).collect()
    assert sum(r.length for r in got) == sum(map(len, ids.values()))
    for r in got:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32
    check_places(got, 1024)
