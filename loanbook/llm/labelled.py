"""Texts with quality labels for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.rows import whole_text


def in_held_out_fold(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from all fitting: the remainder of the CRC-32 of its id by 4 is 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> pa.Table:
    """``text`` and ``quality`` of up to ``rows`` labelled documents outside the held-out fold.

    Labels are drawn by a hash of their ids, so the sample is the same on each run. Only
    the drawn labels, at most ``rows``, are sent to the tasks that read the documents.
    Rows without an id or a label are left out; of several labels of a document the
    lowest counts.
    """
    known = labels.where("doc_id is not null and quality is not null").where(~in_held_out_fold())
    drawn = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(drawn), "doc_id")
    return texts.orderBy(F.xxhash64("doc_id", "text")).select("text", "quality").toArrow()
