"""Mixing of sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanbook.llm.rows import packed, row_key, unpacked, whole_text
from loanbook.session import checkpoint_dir
from loanbook.sources.tables import read_table

#: A table of one row per source is sent to all tasks up to this many rows, and joined by shuffle beyond.
SMALL = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float = 2.0) -> DataFrame:
    """How much of each source the mix should take.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources in order of
    code points, null last, take the weights in turn, and share ``share`` times the total
    in proportion to them. No target exceeds ``most`` times its source; what a source
    can't take goes to the others by weight. Adds ``target`` and keeps other columns.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sized = sizes.select(
        "*",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1).alias("weight"),
        (F.col("source_size") * most).alias("ceiling"),
    )
    # In order of how soon a source is full: the level at which all that are not yet full take equal shares per weight.
    fill = W.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(W.unboundedPreceding, -1), fill.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy().rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    levels = sized.withColumn("level", left / F.sum("weight").over(after))
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level"))).over(everything)
    return levels.select(
        *sizes.columns,
        F.least("ceiling", F.coalesce(level * F.col("weight"), F.col("ceiling"))).alias("target"),
    )


def flight(part: np.ndarray, rows: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 along directions that keep documents and tokens in balance.

    Three undecided units at a time move along the null space of the two balancing
    constraints until one is decided. At most two units, or units of which no direction
    is left, stay undecided.
    """
    part, count, total = part.tolist(), rows.tolist(), (rows * size).tolist()
    draws = iter(rng.random(len(part) + 1).tolist())
    open_units: list[int] = []
    for unit in range(len(part)):
        if not 0 < part[unit] < 1:
            continue
        open_units.append(unit)
        if len(open_units) < 3:
            continue
        i, j, k = open_units
        move = (
            count[j] * total[k] - count[k] * total[j],
            count[k] * total[i] - count[i] * total[k],
            count[i] * total[j] - count[j] * total[i],
        )
        if not any(move):
            move = (count[j], -count[i], 0)
        up = min((1 - part[u]) / m if m > 0 else part[u] / -m for u, m in zip(open_units, move, strict=True) if m)
        down = min(part[u] / m if m > 0 else (1 - part[u]) / -m for u, m in zip(open_units, move, strict=True) if m)
        step = up if next(draws) * (up + down) < down else -down
        for u, m in zip(open_units, move, strict=True):
            value = part[u] + step * m
            part[u] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value
        open_units = [u for u in open_units if 0 < part[u] < 1]
    return np.array(part)


def landing(part: np.ndarray, rows: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the few units that a flight left open, so that the token total comes closest to what is expected."""
    open_units = np.flatnonzero((part > 0) & (part < 1))
    if not len(open_units):
        return part
    tokens = (rows * size)[open_units]
    choices = np.array(list(product((0.0, 1.0), repeat=len(open_units))))
    part = part.copy()
    part[open_units] = choices[np.argmin(np.abs(choices @ tokens - tokens @ part[open_units]))]
    return part


def _decide(block: pd.DataFrame, seed: int) -> pd.DataFrame:
    """The flight of one block of a source, and its landing if the source has no other block."""
    block = block.sort_values(["key_high", "key_low"], ignore_index=True)
    rng = np.random.default_rng([seed, int(block["key_high"][0]) & 0xFFFFFFFF])
    columns = block["rows"].to_numpy(), block["size"].to_numpy()
    part = flight(block["part"].to_numpy(), *columns, rng)
    return block.assign(part=landing(part, *columns) if block["blocks"][0] == 1 else part)


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, block: int = 1000, seed: int = 7
) -> DataFrame:
    """Choose how often each document enters a mix in which sources have given weights.

    A document's size is its number of words (runs of other characters than ASCII
    blanks). A source whose target is r times its size takes each of its documents
    floor(r) times, and once more with probability r - floor(r). The extra ones are
    drawn by the cube method, balanced on documents and words: blocks of a source are
    decided side by side, each leaves at most two documents open, and these go through
    further flights until two at most are left to land per source.

    Returns the columns of ``docs`` and ``size``, ``source_size``, ``target``, ``copies``
    and ``taken`` (size times copies), which replace columns of those names. Sources may
    be null. Empty documents have size 0. Repeated rows are taken equally often. The
    choice depends on the rows and ``seed`` alone.
    """
    checkpoint_dir(docs.sparkSession)
    key = row_key("source")
    size = F.regexp_count(whole_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size")
    units = (
        docs.select(*key, F.col("source").cast("string").alias("source"), size)
        .groupBy("key_high", "key_low")
        .agg(F.first("source").alias("source"), F.first("size").alias("size"), F.count("*").alias("rows"))
        .checkpoint()
    )
    sizes = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.ceil(F.count("*") / block).alias("blocks")
    )
    sizes = sizes.checkpoint()
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    goals = source_targets(sizes, weights, share).select(
        F.col("source").alias("of"),
        "blocks",
        "source_size",
        "target",
        F.floor(ratio).alias("whole"),
        (ratio - F.floor(ratio)).alias("part"),
    )
    if sizes.count() <= SMALL:
        goals = F.broadcast(goals)
    units = units.join(goals, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    most = sizes.agg(F.max("blocks")).first()[0] or 1
    decided: DataFrame | None = None
    while True:
        nth = F.pmod(F.xxhash64("key_low", "blocks"), F.col("blocks")).alias("nth")
        flown = units.groupBy("source", nth).applyInPandas(lambda rows: _decide(rows, seed), units.schema).checkpoint()
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        decided = flown.where(~is_open) if decided is None else decided.unionByName(flown.where(~is_open))
        if most == 1:
            break
        units = flown.where(is_open).withColumn("blocks", F.ceil(2 * F.col("blocks") / block))
        most = -(-2 * most // block)
    copies = (F.col("whole") + F.col("part")).cast("long").alias("copies")
    chosen = decided.select("key_high", "key_low", "size", "source_size", "target", copies)
    added = {name: name for name in ("size", "source_size", "target", "copies")}
    return (
        docs.select(packed(docs).alias("row"), *key)
        .join(chosen, ["key_high", "key_low"])
        .select(*unpacked(docs, "row", **added, taken=F.col("size") * F.col("copies")))
    )


def taken_documents(docs: DataFrame) -> DataFrame:
    """The documents that a mix takes, each as often as it takes them, with their own columns alone."""
    mixed = mix_sources(docs.select(packed(docs).alias("row"), "doc_id", "text", "source"))
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that a mix with source weights 5, 2 and 1 takes, with its source's size and target."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
