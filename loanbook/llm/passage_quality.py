"""Quality of documents from their passages, by multiple-instance learning with gated attention."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.labelled import in_held_out_fold, labelled_texts
from loanbook.llm.rows import packed, unpacked, whole_text
from loanbook.llm.words import text_blocks, words
from loanbook.sources.tables import read_table

_PASSAGE = 64  # words
_FEATURES, _CODE, _GATE = 512, 32, 16
_BLOCK = 1 << 18  # bytes of text at once; their features take up to 100 times as much


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage of 64 words, and the offsets of the texts into the passages.

    The features are roots of the frequencies of hashed three-byte strings; the first one
    is that of words which follow themselves. A text without words has one passage of zeros.
    """
    hashes, places, rows = words(data, offsets)
    counts = np.maximum(1, -(-np.diff(rows) // _PASSAGE))
    bounds = np.append(0, np.cumsum(counts))
    nth = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
    word = np.repeat(rows[:-1], counts) + nth * _PASSAGE
    filled = np.repeat(np.diff(rows) > 0, counts)
    start = np.where(nth == 0, np.repeat(offsets[:-1], counts), places[np.minimum(word, len(places) - 1)] if len(places) else 0)
    sizes = np.diff(np.append(start, len(data)))
    grams = np.zeros((len(start), _FEATURES), np.float32)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        three = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
        bucket = 1 + ((three * np.uint32(0x9E3779B1)) >> np.uint32(8)) % np.uint32(_FEATURES - 1)
        owner = np.repeat(np.arange(len(start)), sizes)
        inside = owner[:-2] == owner[2:]
        key = owner[:-2][inside] * _FEATURES + bucket[inside]
        grams = np.bincount(key, minlength=grams.size).reshape(grams.shape).astype(np.float32)
    grams /= np.maximum(grams.sum(axis=1, keepdims=True), 1)
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    holder = np.searchsorted(word, again, "right") - 1 if len(word) else again
    grams[:, 0] = np.bincount(holder, minlength=len(start))[: len(start)] / _PASSAGE
    return np.sqrt(grams) * filled[:, None], bounds


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document score.

    code = tanh(features E + e); attention = softmax over the passages of a document of
    (tanh(code V) * sigmoid(code U)) w; score = sigmoid(sum of attention * code, times c, + d).
    """

    E: np.ndarray
    e: np.ndarray
    V: np.ndarray
    U: np.ndarray
    w: np.ndarray
    c: np.ndarray
    d: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> AttentionModel:
        shapes = (_FEATURES, _CODE), (_CODE,), (_CODE, _GATE), (_CODE, _GATE), (_GATE,), (_CODE,), (1,)
        scales = 1.0, 0.0, 0.2, 0.2, 0.2, 0.2, 0.0
        return cls(*[(s * rng.standard_normal(shape)).astype(np.float32) for s, shape in zip(scales, shapes, strict=True)])

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Document scores as log odds, and what the gradients need."""
        code = np.tanh(x @ self.E + self.e)
        turn, gate = np.tanh(code @ self.V), 1 / (1 + np.exp(-(code @ self.U)))
        raw = (turn * gate) @ self.w
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        power = np.exp(raw - np.maximum.reduceat(raw, bounds[:-1])[owner])
        attention = power / np.add.reduceat(power, bounds[:-1])[owner]
        whole = np.add.reduceat(attention[:, None] * code, bounds[:-1], axis=0)
        return whole @ self.c + self.d, whole, attention, code, turn, gate, owner

    def gradients(self, x: np.ndarray, bounds: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        odds, whole, attention, code, turn, gate, owner = self.forward(x, bounds)
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label) / len(label)
        pull = error[owner, None] * self.c
        worth = (pull * code).sum(axis=1)
        raw = attention * (worth - np.add.reduceat(attention * worth, bounds[:-1])[owner])
        turned = raw[:, None] * self.w * gate * (1 - turn**2)
        gated = raw[:, None] * self.w * turn * gate * (1 - gate)
        inner = (attention[:, None] * pull + turned @ self.V.T + gated @ self.U.T) * (1 - code**2)
        return [
            x.T @ inner, inner.sum(axis=0), code.T @ turned, code.T @ gated,
            (turn * gate).T @ raw, whole.T @ error, error.sum(keepdims=True),
        ]

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality of each text."""
        odds = self.forward(*passages(data, offsets))[0]
        return 1 / (1 + np.exp(-np.clip(odds.astype(float), -30, 30)))


def fit_attention_model(sample: pa.Table, steps: int = 2000, batch: int = 32, seed: int = 3) -> AttentionModel:
    """Learn the model from labelled whole texts with Adam. An empty sample gives a model that finds everything good."""
    rng = np.random.default_rng(seed)
    model = AttentionModel.fresh(rng)
    label = np.asarray(sample["quality"], np.float32)
    if not len(label):
        model.c[:], model.d[:] = 0, 10
        return model
    parts = [passages(data, offsets) for _, data, offsets in text_blocks(sample["text"], _BLOCK)]
    texts = [x[a:b] for x, bounds in parts for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    model.d[:] = np.log((label.sum() + 1) / (len(label) - label.sum() + 1))
    rounds = -(-steps * batch // len(texts))
    names = list(AttentionModel.__dataclass_fields__)
    pace, speed, step = [0.0] * len(names), [0.0] * len(names), 0
    for turn in range(rounds):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            bounds = np.append(0, np.cumsum([len(texts[i]) for i in chosen]))
            step += 1
            for i, slope in enumerate(model.gradients(np.concatenate([texts[i] for i in chosen]), bounds, label[chosen])):
                pace[i] = 0.9 * pace[i] + 0.1 * slope
                speed[i] = 0.999 * speed[i] + 0.001 * slope**2
                change = pace[i] / (1 - 0.9**step) / (np.sqrt(speed[i] / (1 - 0.999**step)) + 1e-8)
                value = getattr(model, names[i])
                value -= (0.004 * (1 - turn / rounds) * change).astype(np.float32)
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, the probability that a document is of good quality, from its whole text.

    Null texts are empty, and empty ones are scored too. A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *[shared.value.scores(d, o) for _, d, o in text_blocks(texts, _BLOCK)]]))

    rows = docs.select(packed(docs).alias("row"), score(whole_text()).alias("score"))
    return rows.select(*unpacked(docs, "row", score="score"))


def trained_scores(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> DataFrame:
    """Documents with a ``score`` from a model fitted on up to ``rows`` labelled ones outside the held-out fold."""
    return score_quality(docs, fit_attention_model(labelled_texts(docs, labels, rows)))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, whether it was held out from fitting, and the label at threshold 0.7."""
    scored = trained_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", in_held_out_fold().alias("held_out"), "score", predicted)
