"""Quality rules: counts over the whole text, and a calibrated classifier of word and character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.labelled import labelled_texts
from loanbook.llm.rows import packed, unpacked, whole_text
from loanbook.llm.words import joined, mix, text_blocks, words
from loanbook.sources.tables import read_table

#: Hash buckets: the lower half for character n-grams, the upper half for word n-grams.
GRAMS = 1 << 18
_HALF = GRAMS // 2
_CHARS = 4
_REPEAT = GRAMS - 1  # the bucket of a word that follows itself
#: Frequencies are scaled so that weights stay near 1.
_SCALE = 50.0

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of the values of each range; a range that ends before it starts has none."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[np.maximum(starts, ends)] - sums[starts]


def char_grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the four bytes from each place on."""
    if len(data) < _CHARS:
        return np.zeros(0, np.int64)
    wide = data.astype(np.uint32)
    four = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    return ((four * np.uint32(0x9E3779B1)) >> np.uint32(32 - 17)).astype(np.int64)


def word_grams(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words, and of each word with the next; those of a word that repeats share one."""
    ones = _HALF + (hashes >> np.uint64(48)).astype(np.int64)
    twos = _HALF + (1 << 16) + (joined(hashes, 2) >> np.uint64(48)).astype(np.int64)
    twos[hashes[1:] == hashes[:-1]] = _REPEAT
    return ones, twos


def repeated_words(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of three words which the text holds more than once."""
    runs = joined(hashes, 3)
    whole = np.ones(len(runs), bool)
    for back in (1, 2):  # windows that reach into the next text
        cut = rows[1:-1] - back
        whole[cut[(cut >= 0) & (cut < len(runs))]] = False
    at = np.flatnonzero(whole)
    row = np.searchsorted(rows, at, "right").astype(np.uint64)
    keys = mix(runs[at] + row * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.append(same, False) | np.insert(same, 0, False)]] if len(at) else at
    marked = np.zeros(len(hashes), bool)
    for i in range(3):
        marked[twice + i] = True
    return _between(marked, rows[:-1], rows[1:])


@dataclass
class GramModel:
    """Logistic regression over n-gram frequencies, with the line that calibrates its scores."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log odds of good quality before calibration."""
        hashes, _, rows = words(data, offsets)
        ones, twos = word_grams(hashes)
        parts = (
            (char_grams(data), offsets[:-1], offsets[1:] - _CHARS + 1),
            (ones, rows[:-1], rows[1:]),
            (twos, rows[:-1], rows[1:] - 1),
        )
        total = np.full(len(offsets) - 1, self.bias)
        for grams, starts, ends in parts:
            starts, ends = np.minimum(starts, len(grams)), np.clip(ends, 0, len(grams))
            total += _SCALE * _between(self.weights[grams], starts, ends) / np.maximum(ends - starts, 1)
        return total

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -30, 30)))


def _frequencies(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and scaled frequency of the n-grams of each text, as ``GramModel.scores`` weighs them."""
    found = []
    for first, data, offsets in text_blocks(texts):
        hashes, _, rows = words(data, offsets)
        ones, twos = word_grams(hashes)
        for grams, bounds, cut in ((char_grams(data), offsets, _CHARS - 1), (ones, rows, 0), (twos, rows, 1)):
            row = np.searchsorted(bounds, np.arange(len(grams)), "right") - 1
            inside = np.arange(len(grams)) + cut < bounds[row + 1]
            key, count = np.unique(row[inside] * GRAMS + grams[inside], return_counts=True)
            row, gram = np.divmod(key, GRAMS)
            size = np.bincount(row, count, len(offsets) - 1)
            found.append((row + first, gram, _SCALE * count / size[row]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def fit_gram_model(sample: pa.Table, rounds: int = 80, decay: float = 1e-4) -> GramModel:
    """Fit weights on three quarters of the sample and calibrate them on the rest (Platt scaling).

    A sample without both labels gives a model that finds everything good.
    """
    label = np.asarray(sample["quality"], float)
    if len(np.unique(label)) < 2:
        return GramModel(np.zeros(GRAMS, np.float32), 10.0)
    row, gram, value = _frequencies(sample["text"])
    fitted = np.arange(len(label)) % 4 != 0
    share = fitted / fitted.sum()
    weights, bias = np.zeros(GRAMS), float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    pace, speed = np.zeros(GRAMS), np.zeros(GRAMS)
    for step in range(1, rounds + 1):  # Adam over the whole sample
        score = bias + np.bincount(row, value * weights[gram], len(label))
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) * share
        slope = np.bincount(gram, value * error[row], GRAMS) + decay * weights
        pace, speed = 0.9 * pace + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        weights -= 0.03 * (pace / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-6)
        bias -= error.sum()
    model = GramModel(weights.astype(np.float32), bias)
    return calibrated(model, (bias + np.bincount(row, value * weights[gram], len(label)))[~fitted], label[~fitted])


def calibrated(model: GramModel, score: np.ndarray, label: np.ndarray) -> GramModel:
    """The model with the line through its scores that fits the labels best, by Newton steps."""
    good = label.sum()
    target = np.where(label > 0, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    inputs, line = np.stack([score, np.ones(len(score))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        bend = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        line = line - np.clip(np.linalg.solve(bend, inputs.T @ (p - target)), -1, 1)
    model.slope, model.shift = max(float(line[0]), 1e-3), float(line[1])
    return model


_RULES = "struct<n_words:long,word_chars:long,n_symbols:long,n_repeat_words:long,probability:double>"


def apply_quality_rules(docs: DataFrame, model: GramModel, least: float = 0.5) -> DataFrame:
    """Judge whole texts by counts and by the classifier.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``
    (words in three-word windows that the text repeats), ``probability`` of good quality,
    ``base_failed`` (fewer than 50 words, or over half of them repeated) and ``kept``:
    not failed, and a probability of at least ``least``. They replace columns of those
    names. A null text has no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_RULES)
    def judge(texts: pa.Array) -> pa.Array:
        parts = []
        for _, data, offsets in text_blocks(texts):
            hashes, _, rows = words(data, offsets, lower=False)
            inside = ~_BLANK[data] & ((data & 0xC0) != 0x80)
            score = shared.value.probability(shared.value.scores(data, offsets))
            bounds = offsets[:-1], offsets[1:]
            counts = np.diff(rows), _between(inside, *bounds), _between(_SYMBOL[data], *bounds), repeated_words(hashes, rows)
            parts.append((*counts, score))
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, int)] * 4 + [np.zeros(0)]
        return pa.StructArray.from_arrays(
            [pa.array(c) for c in columns], ["n_words", "word_chars", "n_symbols", "n_repeat_words", "probability"]
        )

    full = F.filter(F.split(whole_text(), "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    repeats = (F.size(full) - F.size(F.array_distinct(full))).cast("long")
    rows = docs.select(packed(docs).alias("row"), repeats.alias("n_dup_lines"), judge(whole_text()).alias("seen"))
    failed = (F.col("seen.n_words") < 50) | (100 * F.col("seen.n_repeat_words") > 50 * F.col("seen.n_words"))
    names = ("n_words", "word_chars", "n_symbols", "n_repeat_words", "probability")
    return rows.select(
        *unpacked(
            docs,
            "row",
            **{name: f"seen.{name}" for name in names},
            n_dup_lines="n_dup_lines",
            base_failed=failed,
            kept=~failed & (F.col("seen.probability") >= least),
        )
    )


def quality_verdicts(spark: SparkSession, root: str, rows: int = 3000) -> DataFrame:
    """Counts and verdict for every document; the classifier is fitted on up to ``rows`` labelled ones."""
    docs = read_table(spark, root, "documents")
    model = fit_gram_model(labelled_texts(docs, read_table(spark, root, "labels"), rows))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")
    return apply_quality_rules(docs, model).select("doc_id", *names)
