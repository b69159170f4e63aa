"""Removal of lines that many documents share, by levelled sorted runs of line hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.rows import BLANKS, packed, row_key, unpacked, whole_text
from loanbook.session import checkpoint_dir
from loanbook.sources.tables import read_table

_HASH = ["line_high", "line_low"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Counts of documents per line hash, kept as sorted runs that grow batch by batch.

    A run is partitioned and sorted by hash, so that later batches meet it in a merge
    join without another shuffle or sort of the run. Each new batch drops the lines that
    a run already shows to be common (a merge anti-join) and adds the others as a run of
    its own. ``fan`` runs of a level are compacted into one run of the next level, so a
    hash is rewritten a logarithmic number of times. Runs lie in the shared checkpoint
    folder and survive the loss of executors.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 10, fan: int = 2) -> None:
        checkpoint_dir(spark)
        self.min_docs, self.fan = min_docs, fan
        self.partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]

    def _run(self, counts: DataFrame) -> DataFrame:
        return counts.repartition(self.partitions, *_HASH).sortWithinPartitions(*_HASH).checkpoint()

    @property
    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, counts: DataFrame) -> None:
        """Take in a batch: ``line_high``, ``line_low`` and ``n_docs``, one row per line hash."""
        for run in self.runs:
            counts = counts.join(run.where(F.col("n_docs") >= self.min_docs), _HASH, "left_anti")
        self.levels[0].append(self._run(counts))
        for level, runs in enumerate(self.levels):
            if len(runs) == self.fan:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._run(self._sums(runs)))
                runs.clear()

    @staticmethod
    def _sums(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*_HASH).agg(F.sum("n_docs").alias("n_docs"))

    def common(self) -> DataFrame:
        """The hashes of lines that at least ``min_docs`` documents hold."""
        return self._sums(self.runs).where(F.col("n_docs") >= self.min_docs).select(*_HASH)


def _line_hashes(text: Column) -> Column:
    """Two hashes of each line's key; the key is the line without outer blanks, A to Z in lower case."""
    keys = F.transform(F.split(text, "\n", -1), lambda x: F.translate(F.btrim(x, F.lit(BLANKS)), _UPPER, _LOWER))
    return F.transform(
        keys,
        lambda k: F.when(k != "", F.struct(F.xxhash64(k).alias(_HASH[0]), F.xxhash64(F.lit(1), k).alias(_HASH[1]))),
    )


def drop_common_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them hold.

    Lines are compared without outer blanks and with A to Z in lower case; lines that
    are blank are never dropped. A common line goes from every document, the first
    included. Each row counts as a document, so repeated rows count repeatedly, and a
    line counts once per row. A null or empty text is one empty line.

    Returns the columns of ``docs`` with ``text`` cut down, plus ``n_lines`` (before)
    and ``n_dropped``, which replace columns of those names. An empty table stays empty.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark, min_docs)
    hashed = docs.select(*row_key(), _line_hashes(whole_text()).alias("lines")).checkpoint()
    counts = (
        hashed.select(
            F.pmod("key_low", F.lit(batches)).alias("batch"),
            F.explode(F.array_distinct("lines")).alias("line"),
        )
        .where("line is not null")
        .groupBy("batch", "line.line_high", "line.line_low")
        .agg(F.count("*").alias("n_docs"))
        .checkpoint()
    )
    for batch in range(batches):
        runs.add(counts.where(F.col("batch") == batch).drop("batch"))
    # Dealt out anew, not by hash: the join then shuffles both sides, and Spark can split a line that most documents hold.
    common = runs.common().repartition(runs.partitions).checkpoint()
    dropped = (
        hashed.select("key_high", "key_low", F.posexplode("lines").alias("place", "line"))
        .where("line is not null")
        .select("key_high", "key_low", "place", "line.*")
        .join(common, _HASH)
        .groupBy("key_high", "key_low")
        .agg(F.sort_array(F.collect_set("place")).alias("dropped"))
    )
    rows = docs.select(packed(docs.drop("text")).alias("row"), whole_text().alias("whole"), *row_key())
    lines = F.split("whole", "\n", -1)
    gaps = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size(lines)))
    kept = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("gaps") - 1),
            lambda i: F.slice(
                F.col("lines"), F.get("gaps", i - 1) + 2, F.get("gaps", i) - F.get("gaps", i - 1) - 1
            ),
        )
    )
    joined = rows.join(dropped, ["key_high", "key_low"], "left").select(
        "row", "whole", "dropped", lines.alias("lines"), gaps.alias("gaps")
    )
    return joined.select(
        *unpacked(
            docs,
            "row",
            text=F.when(F.col("dropped").isNull(), F.col("whole")).otherwise(F.array_join(kept, "\n")),
            n_lines=F.size("lines").cast("long"),
            n_dropped=F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
        )
    )


def common_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many lines it had, how many went because 10 documents hold them, and a digest of the rest."""
    return drop_common_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
