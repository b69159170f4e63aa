"""From raw documents to packed training sequences: each stage's result is stored and read by the next.

All stages take null texts as empty ones, work on rows with a null ``doc_id`` too, and pass
on every other column untouched, whatever its name. Repeated rows are near-duplicates, so
one of them stays. An empty table gives an empty result. Stages that pass texts to Python have the session do
so in batches of 1,000 rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import line_dedup, mixing, near_dedup, packing, passage_quality
from loanbook.llm.rows import hand_over_fewer_texts
from loanbook.session import checkpoint_dir
from loanbook.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, ``rest``, so that a stage's own columns can't replace them."""
    return docs.select("doc_id", "text", F.struct(*[docs[f"`{c}`"] for c in docs.columns if c not in ("doc_id", "text")]).alias("rest"))


def _together(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``_apart`` took apart, in their order."""
    return changed.select(*[F.col(c if c in ("doc_id", "text") else f"rest.`{c}`").alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose passages score at least 0.7 for quality."""
    hand_over_fewer_texts(spark)
    scored = passage_quality.trained_scores(_apart(docs), read_table(spark, sf_dir, "labels"))
    return _together(scored.where("score >= 0.7"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that 10 of them hold."""
    return _together(line_dedup.drop_common_lines(_apart(docs)), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    hand_over_fewer_texts(spark)
    return near_dedup.one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.taken_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, and their places in training sequences."""
    hand_over_fewer_texts(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; their results lie in a new folder of the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
