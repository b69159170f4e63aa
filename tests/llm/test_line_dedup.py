from __future__ import annotations

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from loanbook.llm.line_dedup import common_lines_dropped, drop_common_lines

BLANKS = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def by_hand(rows, min_docs):
    """The rule stated over Python strings."""
    counts = Counter(k for _, text in rows for k in {key(x) for x in (text or "").split("\n")} if k)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if counts[key(x)] < min_docs]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_matches_the_rule_on_odd_rows(documents):
    rows = [(i, f"own {i}\n  Shared LINE\t\n\nÉtage") for i in range(12)]
    rows += [(20, None), (21, ""), (22, "shared line"), (23, "\n\n"), (24, "étage\nÉtage\x0b"), (None, "shared line\nx")]
    rows += [(25, "shared line"), (25, "shared line"), (26, "a \nb\r\n" * 3000 + "SHARED line")]
    docs = documents(rows).withColumn("N_Lines", F.lit("clash")).withColumn("key_high", F.lit(0))
    got = drop_common_lines(docs, min_docs=10)
    assert got.columns == [*docs.columns, "n_dropped"]
    assert sorted(((r.doc_id, r.text, r.N_Lines, r.n_dropped) for r in got.collect()), key=str) == by_hand(rows, 10)


def test_empty_table(documents):
    assert drop_common_lines(documents([])).collect() == []


def test_digest_over_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = {d: (n, k, hashlib.sha256(t.encode()).hexdigest()) for d, t, n, k in by_hand([tuple(r) for r in docs], 10)}
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in common_lines_dropped(spark, sf001).collect()}
    assert got == want
