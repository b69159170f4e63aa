"""Classes of near-duplicate documents, by consistent weighted sampling over TF-IDF shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.components import connected_components
from loanbook.llm.rows import packed, unpacked, whole_text
from loanbook.llm.words import mix, shingles
from loanbook.session import checkpoint_dir
from loanbook.sources.tables import read_table

#: 40 samples in 10 bands of 4: two texts of similarity 0.8 share a band with probability 0.995.
SAMPLES, BAND = 40, 4
#: Shingles are counted in so many hash buckets, which bounds what the tasks get.
BUCKETS = 1 << 18
_DRAWS = 1 << 16
#: The share of documents from which on a shingle weighs less, and the least it can weigh.
_COMMON, _LEAST = 0.01, 0.9


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each hash bucket of shingles, over all documents.

    What a bucket of rare shingles holds anyway is taken off its count. A shingle in up to
    1% of the documents weighs 1 and a more frequent one less, but never under 0.9: a large
    group of near copies would else weigh down the very text that its members share.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for row in shingles(batch["text"]):
                held[np.unique(row & np.uint64(BUCKETS - 1)).astype(np.int64)] += 1
        some = np.flatnonzero(held)
        yield pa.record_batch([pa.array(some), pa.array(held[some])], ["bucket", "n"])

    parts = docs.select(whole_text().alias("text")).mapInArrow(count, "bucket long, n long")
    sums = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(BUCKETS)
    held[sums["bucket"]] = sums["n"]
    own = np.maximum(held - np.median(held), 1.0)
    rarity = np.log(max(docs.count(), 2) / own) / -np.log(_COMMON)
    return np.clip(rarity, _LEAST, 1.0).astype(np.float32)


@cache
def _draws() -> tuple[np.ndarray, ...]:
    """The random numbers of consistent weighted sampling, per sample and class of shingles."""
    rng = np.random.default_rng(2010)
    r, c = (rng.gamma(2, 1, (SAMPLES, _DRAWS)).astype(np.float32) for _ in range(2))
    shift = rng.random((SAMPLES, _DRAWS), np.float32)
    log_c = np.log(c)
    return r, log_c, shift, log_c - r * (1 - shift)


def signature(row: np.ndarray, weights: np.ndarray) -> bytes:
    """Samples of a text's weighted shingles, 16 bits each; two texts agree in each with the probability
    of their weighted Jaccard similarity. Empty for a text without words."""
    if not len(row):
        return b""
    r, log_c, shift, at_one = _draws()
    hashes, counts = np.unique(row, return_counts=True)
    weight = counts * weights[(hashes & np.uint64(BUCKETS - 1)).astype(np.int64)]
    draw = (hashes >> np.uint64(48)).astype(np.int64)
    score = at_one.take(draw, axis=1)
    step = np.zeros(score.shape, np.int8)
    other = np.flatnonzero(weight != 1)
    if len(other):
        mine = draw[other]
        slope, start = r.take(mine, axis=1), shift.take(mine, axis=1)
        steps = np.floor(np.log(weight[other]).astype(np.float32) / slope + start)
        score[:, other] = log_c.take(mine, axis=1) - slope * (steps - start + 1)
        step[:, other] = np.clip(steps, -128, 127)
    least = score.argmin(axis=1)
    chosen = hashes[least] + step[np.arange(SAMPLES), least].astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mix(chosen) >> np.uint64(48)).astype("<u2").tobytes()


def signed_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``node`` (a digest of the text), ``mark`` (a hash of the id), ``doc_id`` and ``signature`` of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = pa.array([signature(row, shared.value) for row in shingles(batch["text"])], pa.binary())
            yield pa.record_batch([*(batch[c] for c in ("node", "mark", "doc_id")), signed], ["node", "mark", "doc_id", "signature"])

    rows = docs.select(*_keys(), F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.mapInArrow(sign, "node binary, mark long, doc_id long, signature binary")


def _keys() -> list[F.Column]:
    mark = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    return [F.unhex(F.md5(whole_text())).alias("node"), mark.alias("mark")]


def candidate_pairs(texts: DataFrame, least: float = 0.55, near: int = 4) -> DataFrame:
    """Pairs of texts (``a`` < ``b``) that share a band and agree in at least ``least`` of their samples.

    For each band, texts are sorted by their samples from that band on, so that the most
    similar ones lie side by side however many share the band. Each text meets the
    ``near`` before it and the first of its band in the same slice of the order: work grows
    with the number of texts, not of pairs, and no group has to fit one task.
    """
    size = 2 * BAND
    turned = [F.concat(F.expr(f"substring(signature, {i + 1})"), F.expr(f"substring(signature, 1, {i})")) for i in range(0, 2 * SAMPLES, size)]
    rows = texts.where(F.length("signature") > 0).select("node", F.posexplode(F.array(*turned)).alias("band", "samples"))
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "band", "samples", "node").sortWithinPartitions("band", "samples", "node")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, samples, bands = np.zeros(0, "V16"), np.zeros((0, SAMPLES), np.uint16), np.zeros(0, np.int32)
        places = np.zeros(0, np.int64)
        head = seen = 0

        def band_of(row: int) -> tuple[bytes, None, int]:
            return samples[row, :BAND].tobytes(), None, int(bands[row])

        for batch in batches:
            if not len(batch):
                continue
            # The first of the last band and the rows just before stay in view.
            keep = np.unique(np.r_[head : min(head + 1, len(nodes)), max(0, len(nodes) - near) : len(nodes)]).astype(int)
            old = len(keep)
            nodes = np.concatenate([nodes[keep], np.frombuffer(b"".join(batch["node"].to_pylist()), "V16")])
            new = np.frombuffer(b"".join(batch["samples"].to_pylist()), "<u2").reshape(-1, SAMPLES)
            samples = np.concatenate([samples[keep], new])
            bands = np.concatenate([bands[keep], batch["band"].to_numpy()])
            places = np.concatenate([places[keep], np.arange(seen, seen + len(new))])
            start = np.ones(len(nodes), bool)
            start[1:] = (samples[1:, :BAND] != samples[:-1, :BAND]).any(axis=1) | (bands[1:] != bands[:-1])
            first = np.maximum.accumulate(np.where(start, np.arange(len(nodes)), 0))
            head = int(first[-1])
            here = np.arange(old, len(nodes))
            met = [(here, np.maximum(here - back, first[here])) for back in range(1, near + 1)] + [(here, first[here])]
            a, b = np.concatenate([m[0] for m in met]), np.concatenate([m[1] for m in met])
            a, b = np.divmod(np.unique((a * len(nodes) + b)[a != b]), len(nodes))
            alike = (samples[a] == samples[b]).mean(axis=1) >= least
            ids = nodes.tolist()
            found = [(*sorted((ids[i], ids[j])), None) for i, j in zip(a[alike].tolist(), b[alike].tolist(), strict=True)]
            crowded = first[here[places[here] - places[first[here]] > near + 1]]
            opening = [] if seen else [0]
            found += [band_of(i) for i in np.unique(np.r_[crowded, opening].astype(int)).tolist()]
            seen += len(new)
            yield _pairs_table(found)
        if seen:
            yield _pairs_table([band_of(-1)])

    return ordered.mapInArrow(pairs, "a binary, b binary, band int").distinct()


def _pairs_table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.binary(), pa.binary(), pa.int32()
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["a", "b", "band"])


def similarities(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """The weighted Jaccard similarity of the shingles of two texts (sum of the smaller over sum of the
    larger weights), and that of their plain sets."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    n, m = (count * weights[side & (BUCKETS - 1)] for side, count in ((x, n), (y, m)))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = float(np.minimum(n[i], m[j]).sum())
    return both / (float(n.sum()) + float(m.sum()) - both), len(i) / (len(x) + len(y) - len(i))


class TextBlock:
    """The shingles of some texts side by side, to hold another text against all of them in one pass."""

    def __init__(self, rows: Iterable[bytes], weights: np.ndarray) -> None:
        self.weights = weights
        terms, worth = zip(*map(self._weighed, rows), strict=True)
        self.sizes = np.array([len(t) for t in terms])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms, self.at = np.unique(np.concatenate(terms), return_inverse=True)
        self.worth = np.concatenate(worth)
        self.totals = np.add.reduceat(self.worth, self.starts)

    def _weighed(self, row: bytes) -> tuple[np.ndarray, np.ndarray]:
        terms, counts = np.unique(np.frombuffer(row, "<u4"), return_counts=True)
        return terms, counts * self.weights[terms & (BUCKETS - 1)].astype(float)

    def similarities(self, row: bytes) -> np.ndarray:
        """For each text of the block, the larger of its weighted and plain Jaccard similarity to this one."""
        terms, worth = self._weighed(row)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        mine = np.zeros(len(self.terms))
        mine[place[known]] = worth[known]
        mine = mine[self.at]
        both = np.add.reduceat(np.minimum(mine, self.worth), self.starts)
        same = np.add.reduceat((mine > 0).astype(np.int64), self.starts)
        return np.maximum(both / (self.totals + worth.sum() - both), same / (self.sizes + len(terms) - same))


def shingled(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of each text of ``wanted`` (``node``, ``mark``) as 32-bit numbers, stored."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype("<u4").tobytes() for row in shingles(batch["text"])]
            yield pa.record_batch([batch["node"], pa.array(rows, pa.binary())], ["node", "shingles"])

    texts = docs.select(*_keys(), whole_text().alias("text")).join(wanted.hint("shuffle_hash"), ["node", "mark"], "left_semi")
    return texts.select("node", "text").mapInArrow(cut, "node binary, shingles binary").checkpoint()


def verified_links(docs: DataFrame, pairs: DataFrame, chosen: DataFrame, weights: np.ndarray, similar: float) -> DataFrame:
    """The pairs whose texts have a weighted Jaccard similarity of at least ``similar``.

    The plain one counts too where it is higher: weights may bring texts together, but never
    part those that differ in few of their shingles.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    cuts = shingled(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(chosen, "node"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(*(batch[c] for c in ("left", "right")), strict=True)
            rows = [[np.frombuffer(s.as_buffer(), "<u4") for s in pair] for pair in sides]
            alike = pa.array([max(similarities(*pair, shared.value)) >= similar for pair in rows], pa.bool_())
            yield pa.record_batch([batch["a"], batch["b"]], ["a", "b"]).filter(alike)

    left, right = (cuts.select(F.col("node").alias(c), F.col("shingles").alias(s)) for c, s in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(check, "a binary, b binary")


def links_across(
    docs: DataFrame, texts: DataFrame, bands: DataFrame, weights: np.ndarray, similar: float, least: float = 0.55, block: int = 256
) -> DataFrame:
    """Links (``a``, ``b``) between components of which texts share one of ``bands`` without having met there.

    ``texts`` has ``node``, ``mark``, ``signature`` and ``component``. In most bands all texts are in one component by
    now, and nothing is left to do. In the others, every text outside the largest component
    is held against all texts of the band, in blocks, so that no band has to fit one task;
    only links between components leave a task, each once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    starts = F.array(*[F.expr(f"substring(signature, {i + 1}, {2 * BAND})") for i in range(0, 2 * SAMPLES, 2 * BAND)])
    spread = texts.where(F.length("signature") > 0).select("node", "component", F.posexplode(starts).alias("band", "a"))
    members = spread.join(bands, ["band", "a"], "left_semi").checkpoint()
    sizes = members.groupBy("band", "a", "component").count()
    mixed = sizes.groupBy("band", "a").agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "component")).alias("main")
    ).where(F.col("size") > F.col("main.count"))
    left = members.join(mixed, ["band", "a"]).checkpoint()
    cuts = shingled(docs, left.select("node").distinct().join(texts.select("node", "mark"), "node"))
    full = left.join(cuts.join(texts.select("node", "signature"), "node"), "node")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.select(
            *[F.col(c).alias(c) for c in ("band", "a", "component", "signature", "shingles")],
            F.pmod(F.xxhash64("node"), F.ceil(F.col(own) / block)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(other) / block) - 1)).alias(other),
        )

    full = full.withColumn("asking", F.col("size") - F.col("main.count"))
    sides = dealt(full, "size", "asking"), dealt(full.where("component != main.component"), "asking", "size")

    def meet(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[bytes, bytes]] = []
        if len(held) and len(asking):
            signed = [np.frombuffer(b"".join(side["signature"]), "<u2").reshape(-1, SAMPLES) for side in (held, asking)]
            codes, names = pd.factorize(pd.concat([held["component"], asking["component"]], ignore_index=True))
            home = np.arange(len(names))
            block = TextBlock(held["shingles"], shared.value)
            for i, mine in enumerate(signed[1]):
                a, others = codes[len(held) + i], codes[: len(held)]
                if ((signed[0] == mine).mean(axis=1)[home[others] != home[a]] >= least).any():
                    for b in np.unique(others[block.similarities(asking["shingles"][i]) >= similar]).tolist():
                        if home[a] != home[b]:
                            found.append((names[a], names[b]))
                            home[home == home[b]] = home[a]
        return pd.DataFrame(found, columns=["a", "b"])

    keys = "band", "a", "size", "asking"
    return sides[0].groupBy(*keys).cogroup(sides[1].groupBy(*keys)).applyInPandas(meet, "a binary, b binary")


def _classes(docs: DataFrame, similar: float) -> tuple[DataFrame, DataFrame]:
    """Signed documents, and for each distinct text its class: ``node``, ``head`` (id), ``head_node``, ``head_mark``."""
    checkpoint_dir(docs.sparkSession)
    weights = shingle_weights(docs)
    signed = signed_texts(docs, weights).checkpoint()
    one = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "mark")).alias("one")
    texts = signed.groupBy("node").agg(one, F.max("signature").alias("signature")).checkpoint()
    found = candidate_pairs(texts).checkpoint()
    pairs, bands = found.where("band is null").select("a", "b"), found.where("band is not null").select("band", "a")
    links = verified_links(docs, pairs, texts.select("node", "one.mark"), weights, similar).checkpoint()
    joined = texts.select("node", "one", "one.mark", "signature").join(connected_components(links), "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node")).checkpoint()
    more = connected_components(links_across(docs, joined, bands, weights, similar).checkpoint())
    more = more.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    joined = joined.select("node", "one", "component").join(more, "component", "left")
    joined = joined.select("node", "one", F.coalesce("whole", "component").alias("component")).checkpoint()
    heads = joined.groupBy("component").agg(F.min(F.struct("one.none", "one.doc_id", "one.mark", "node")).alias("head"))
    classes = joined.join(heads, "component").select(
        "node", F.col("head.doc_id").alias("head"), F.col("head.node").alias("head_node"), F.col("head.mark").alias("head_mark")
    )
    return signed, classes.checkpoint()


def near_duplicates(docs: DataFrame, similar: float = 0.8) -> DataFrame:
    """The class of near-duplicates of each document: ``doc_id`` and ``class_id``, its smallest ``doc_id``.

    Equal texts are in one class, and so are texts linked by a weighted Jaccard similarity
    of at least ``similar`` between their shingles of five words, also over several links.
    The search goes by weighted samples. A plain similarity of ``similar`` also confirms the
    pairs it finds, but isn't searched for: texts with the same shingles, one of which
    repeats a paragraph many times, mostly stay apart.
    Words are compared in lower case. Texts of fewer than five words count as one shingle;
    null texts are empty ones, and all empty ones are equal. A null ``doc_id`` gets the
    class of its text; a class without any id has a null one. Repeated rows stay.
    """
    signed, classes = _classes(docs, similar)
    return signed.select("node", "doc_id").join(classes, "node").select("doc_id", F.col("head").alias("class_id"))


def one_of_each(docs: DataFrame, similar: float = 0.8) -> DataFrame:
    """The documents without near-duplicates: of each class, the row of the smallest ``doc_id`` stays, once."""
    _, classes = _classes(docs, similar)
    heads = classes.select(F.col("head_node").alias("node"), F.col("head_mark").alias("mark")).distinct()
    rows = docs.select(packed(docs).alias("row"), *_keys()).join(heads.hint("shuffle_hash"), ["node", "mark"], "left_semi")
    return rows.dropDuplicates(["node", "mark"]).select(*unpacked(docs, "row"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
