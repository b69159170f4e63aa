"""Importance resampling: documents drawn by how much more their words occur in target texts than in the corpus."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanbook.llm.rows import packed, unpacked, whole_text
from loanbook.session import checkpoint_dir
from loanbook.sources.tables import read_table

#: What parts words, after lower-casing: every ASCII character but letters and digits.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SLICE = 1 << 20


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of rows of about 1 MB of text; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + _SLICE, "right")))
        yield texts.slice(row, end - row)
        row = end


def feature_buckets(texts: pa.Array, length: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one up to ``length`` words: the bucket of each run, and the offsets of the texts into them.

    Words get the numbers of a dictionary. A run is the pair of the shorter run before its
    last word and that word, so each distinct pair is hashed once, on from the checksum of
    its first part.
    """
    words = pc.split_pattern_regex(pc.ascii_lower(texts), _GAPS)
    owner = pc.list_parent_indices(words).to_numpy()
    coded = pc.list_flatten(words).dictionary_encode()
    code, names = coded.indices.to_numpy().astype(np.int64), [w.encode() for w in coded.dictionary.to_pylist()]
    real = np.array([bool(name) for name in names], bool)[code]
    owner, code = owner[real], code[real]
    run, sums = code, [zlib.crc32(name) for name in names]
    for size in range(1, length + 1):
        if size > 1:
            within = owner[size - 1 :] == owner[: len(owner) - size + 1]
            pairs = (run[: max(0, len(code) - size + 1)] * len(names) + code[size - 1 :])[within]
            distinct, found = np.unique(pairs, return_inverse=True)
            first, last = np.divmod(distinct, max(len(names), 1))
            sums = [zlib.crc32(b" " + names[b], sums[a]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            run = np.full(len(within), -1)
            run[within] = found
            place = owner[: len(within)][within]
        else:
            found, place = run, owner
        yield (np.array(sums, np.int64) % buckets)[found], np.searchsorted(place, np.arange(len(texts) + 1))


def bucket_counts(docs: DataFrame, length: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts lie in each hash bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in _slices(batch["text"]):
                for found, _ in feature_buckets(texts, length, buckets):
                    held += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(held)
        yield pa.record_batch([pa.array(some), pa.array(held[some])], ["bucket", "n"])

    parts = docs.select(whole_text().alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket speaks for the target: 1,000 times the log of the ratio of its smoothed
    shares in the target and the corpus, rounded down."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size)))) for s, t in pairs],
        np.int64,
    )


def scored(docs: DataFrame, target: DataFrame, length: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight`` and ``score`` to documents (``doc_id``, ``text``).

    Features are all runs of one to ``length`` neighbouring words. ``weight`` is the mean gain of a
    document's features against the texts of ``target``, rounded down, and 0 without
    features. ``score`` adds a Gumbel-distributed number drawn by a hash of ``seed`` and
    the id, so that taking the highest scores is a weighted draw without replacement, the
    same on each run. Null texts are empty, and a null id is drawn as the word null.
    Repeated rows stay and score alike. Columns of the added names are replaced. Only the
    counts per bucket reach the driver, and the gains per bucket the tasks.
    """
    counts = [bucket_counts(texts, length, buckets) for texts in (docs, target)]
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(*counts))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(column: pa.Array) -> pa.Array:
        rows = [np.zeros((3, 0), np.int64)]
        for texts in _slices(column):
            words, features, total = None, 0, 0
            for found, offsets in feature_buckets(texts, length, buckets):
                sums = np.append(0, np.cumsum(gains.value.take(found)))
                total = total + sums[offsets[1:]] - sums[offsets[:-1]]
                features = features + np.diff(offsets)
                words = np.diff(offsets) if words is None else words
            rows.append(np.stack([words, features, total // np.maximum(features, 1)]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(rows, axis=1)], ["n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    luck = F.floor(-1000 * F.log(-F.log(share))).cast("long")
    rows = docs.select(packed(docs).alias("row"), luck.alias("luck"), weigh(whole_text()).alias("found"))
    added = {name: f"found.{name}" for name in ("n_words", "n_features", "weight")}
    return rows.select(*unpacked(docs, "row", **added, score=F.col("found.weight") + F.col("luck")))


def drawn(scores: DataFrame, percent: int = 10, least_words: int = 20) -> DataFrame:
    """Add ``rank``, from 1, to the ``percent`` of documents with the highest ``score``; the others get null.

    Only documents of at least ``least_words`` words count and take part. Ties go to the smaller ``doc_id``, null
    ids last. Scores are whole numbers within some 60,000 of each other, so a count per
    score, small at any size of the corpus, tells where the draw ends and the rank at which
    each score begins; only drawn documents are shuffled and sorted, score by score.
    """
    checkpoint_dir(scores.sparkSession)
    takes_part = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    rows = scores.select(
        packed(scores).alias("row"), F.col("doc_id").alias("id"), F.when(takes_part, F.col("score")).alias("points")
    ).checkpoint()
    sizes = rows.where("points is not null").groupBy("points").count().collect()
    places = sum(r["count"] for r in sizes) * percent // 100
    starts, before = [], 0
    for r in sorted(sizes, key=lambda r: -r.points):
        if before < places:
            starts.append((r.points, before))
        before += r["count"]
    begin = F.broadcast(rows.sparkSession.createDataFrame(starts, "points long, before long"))
    within = F.row_number().over(W.partitionBy("points").orderBy(F.col("id").asc_nulls_last()))
    rank = F.col("before") + within
    taken = rows.join(begin, "points").select("row", F.when(rank <= places, rank).alias("place"))
    left = rows.join(begin, "points", "left_anti").select("row", F.lit(None).cast("long").alias("place"))
    return taken.union(left).select(*unpacked(scores, "row", rank="place"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, length: int = 2) -> DataFrame:
    """The ``percent`` of documents drawn for their likeness to ``target``, whole rows with their ``rank``."""
    return drawn(scored(docs, target, length), percent).where("rank is not null")


def resampling_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Importance and rank of every document in a draw of a tenth of the corpus towards the benchmark's texts."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scores = scored(docs, read_table(spark, root, "benchmark"))
    return drawn(scores.select("doc_id", "n_words", "n_features", "weight", "score")).drop("n_words")
