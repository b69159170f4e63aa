"""Small helpers that the document operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def whole_text(column: str = "text") -> Column:
    """The text of a row, a null one as an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def packed(docs: DataFrame) -> Column:
    """All columns of a row as one struct, so that columns added beside it can't clash with them."""
    return F.struct(*[docs[f"`{name}`"] for name in docs.columns])


def unpacked(docs: DataFrame, row: str, **added: str | Column) -> list[Column]:
    """The columns of ``row`` in their order, with added ones in place of those of the same name, or else last."""
    lower = {name.lower(): F.col(value) if isinstance(value, str) else value for name, value in added.items()}
    kept = [lower[c.lower()].alias(c) if c.lower() in lower else F.col(f"{row}.`{c}`") for c in docs.columns]
    have = {c.lower() for c in docs.columns}
    return kept + [lower[name.lower()].alias(name) for name in added if name.lower() not in have]


def row_key(*others: str) -> list[Column]:
    """128 bits that tell apart rows of different ``doc_id``, ``text`` or other columns; repeats share them."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in ("doc_id", *others)]
    return [
        F.xxhash64(*parts, whole_text()).alias("key_high"),
        F.xxhash64(F.lit(1), *parts, whole_text()).alias("key_low"),
    ]


def row_count_blocks(table: DataFrame, block: int) -> int:
    """Into how many blocks of about ``block`` rows a table falls, at least 1."""
    return max(1, -(-table.count() // block))


def hand_over_fewer_texts(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark pass texts to Python in batches of ``rows``, unless the session asks for even fewer.

    At some KB a text, Spark's 10,000 rows take up to 100 MB of a task on either side. The setting stays with the
    session.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)
