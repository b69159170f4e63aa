from __future__ import annotations

import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanbook.llm import chunked_bpe
from loanbook.llm.chunked_bpe import ChunkEncoder, chunk_ends, decode_ids, encode_texts, token_digests
from loanbook.llm.packing import byte_bpe, ranks_file


def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True  # their strings are ordinary text
    return found


def test_whole_table_as_the_tokenizers_library(spark, sf001):
    own = tokenizer()
    want = {}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        ids = own.encode(r.text or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), own.decode(ids, skip_special_tokens=False)
        want[r.doc_id] = (len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts))
    got = token_digests(spark, sf001)
    assert got.dtypes[1][1] == "bigint"
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


PARTS = ["word", "ä", "длина", "中文", " ", "  ", "\n", " ", "　", " ", "\x1c", "'", "'re", "s", "12", "<|endoftext|>", "🙂", "é", "\r"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=60), st.integers(1, 30))
def test_joins_of_any_chunks_are_exact(parts, size):
    """However a text is cut, its ids are those of the whole text."""
    text = "".join(parts)
    cuts = [len(text[:i].encode()) for i in range(size, len(text), size)]

    class Cut(ChunkEncoder):
        ends = staticmethod(lambda data: np.append(cuts, len(data)).astype(int))

    plain = byte_bpe(ranks_file())
    assert Cut(plain).encode(text.encode()).tolist() == plain.encode_ordinary(text)


def test_a_shared_passage_is_encoded_once():
    rng = np.random.default_rng(1)

    def prose(words):
        return " ".join("".join(map(chr, rng.integers(97, 123, 6))) for _ in range(words))

    shared, encoder, plain = prose(10_000), ChunkEncoder(byte_bpe(ranks_file())), byte_bpe(ranks_file())
    for _ in range(5):
        text = prose(50) + shared + prose(50)
        assert encoder.encode(text.encode()).tolist() == plain.encode_ordinary(text)
    assert encoder.encoded < 1.5 * len(shared)
    little = ChunkEncoder(byte_bpe(ranks_file()), room=5000)
    assert little.encode(shared.encode()).tolist() == plain.encode_ordinary(shared) and little.held <= 5000


def test_cuts_follow_the_content():
    data = np.random.default_rng(2).integers(97, 123, 100_000).astype(np.uint8)
    ends = chunk_ends(data)
    moved = chunk_ends(np.append(np.full(77, 65, np.uint8), data)) - 77
    assert 50 < len(ends) < 200 and len(set(ends) - set(moved)) <= 1
    assert chunk_ends(np.zeros(0, np.uint8)).tolist() == [0]
    assert len(chunk_ends(np.full(1 << 20, 97, np.uint8))) <= 2


def test_odd_texts(spark, documents):
    texts = [None, "", " ", "a" * 50_000, "\n" * 9_000, "é" * 9_000, "one", "one"]
    docs = documents(list(enumerate(texts))).withColumn("token_ids", F.lit("own"))
    got = decode_ids(encode_texts(docs))
    assert got.columns == [*docs.columns, "decoded"]
    assert {r.doc_id: r.decoded for r in got.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_texts(documents([])).collect() == []
    lists = spark.createDataFrame([(1, None), (2, []), (3, [120, 447]), (4, [64, None])], "doc_id long, token_ids array<int>")
    broken = tokenizer().decode([120, 447], skip_special_tokens=False)  # the second id stands for part of a character
    assert [r.decoded for r in decode_ids(lists).orderBy("doc_id").collect()] == ["", "", broken, None]


def test_texts_are_handed_over_in_small_batches(spark, documents, tmp_path):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    documents([(1, "one")]).write.parquet(str(tmp_path / "documents.parquet"))
    try:
        spark.conf.set(name, 10_000)
        assert chunked_bpe.token_digests(spark, str(tmp_path)).first()["n_tokens"] == 1
        assert int(spark.conf.get(name)) <= 1000
    finally:
        spark.conf.set(name, before)
