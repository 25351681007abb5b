"""Text quality by a small neural network over pooled random-indexing word vectors.

Every word counts twice: as itself and by its shape (``Aa``, ``A!``, ``a#``, or the repeat of
the word before). Each of these terms has a fixed random index vector; its word vector sums
the index vectors of the terms found around it in the training texts, so terms used alike get
vectors that are alike. A document is the mean of its terms' vectors. A network with one
hidden layer turns that into a probability, whose temperature is set on texts held back.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import in_fold
from tessera.llm.words import blocks
from tessera.sources.tables import read_table

# Most labelled documents that a model is fitted on.
TRAINING_DOCS = 4000
THRESHOLD = 0.3
WORD_TERMS, SHAPE_TERMS, WIDTH = 1 << 14, 1 << 12, 32
HIDDEN, STEPS, HELD_BACK = 16, 400, 5
# Words whose vectors are looked up at once, unless a text has more.
LOOKED_UP = 1 << 15


def _terms(block) -> tuple[np.ndarray, np.ndarray]:
    """Word term and shape term of each word; the first shape term means a repeated word."""
    words = (block.hashes % np.uint64(WORD_TERMS)).astype(np.int32)
    shapes = (block.shapes() % np.uint64(SHAPE_TERMS - 1)).astype(np.int32) + 1
    shapes[1:][block.hashes[1:] == block.hashes[:-1]] = 0
    return words, shapes


class QualityModel:
    def __init__(self, texts: Sequence[str | None], labels: Sequence[int], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.words, self.shapes = (rng.choice([-1.0, 0.0, 1.0], (n, WIDTH), p=[0.1, 0.8, 0.1]).astype(np.float32)
                                   for n in (WORD_TERMS, SHAPE_TERMS))
        self._learn_vectors(texts)
        y = np.asarray(labels, np.float64)
        held = np.arange(len(y)) % HELD_BACK == 0
        x = self.pool(texts)
        self.centre, self.scale = x[~held].mean(0), x[~held].std(0) + 1e-3
        self._fit(self._input(x[~held]), y[~held], rng)
        logits, own = self._logits(self._input(x[held])), y[held]
        heats = np.geomspace(0.25, 8, 41)
        loss = [np.logaddexp(0, np.where(own == 1, -logits, logits) / t).mean() for t in heats]
        self.temperature = heats[int(np.argmin(loss))]

    def _learn_vectors(self, texts: Sequence[str | None]) -> None:
        sums = [np.zeros((n, WIDTH)) for n in (WORD_TERMS, SHAPE_TERMS)]
        for _, block in blocks(texts, lower=False):
            words, shapes = _terms(block)
            if not len(words):
                continue
            index = self.words[words] + self.shapes[shapes]
            around = np.zeros_like(index)
            around[1:] += index[:-1]
            around[:-1] += index[1:]
            for total, terms in zip(sums, (words, shapes), strict=True):
                order = np.argsort(terms, kind="stable")
                first = np.flatnonzero(np.diff(terms[order], prepend=-1))
                total[terms[order][first]] += np.add.reduceat(around[order], first)
        for own, total in zip((self.words, self.shapes), sums, strict=True):
            own += total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1)
            own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-6)

    def pool(self, texts: Sequence[str | None]) -> np.ndarray:
        """Mean word and shape vector of each text, zero without words."""
        out = np.zeros((len(texts), 2 * WIDTH))
        for begun, block in blocks(texts, lower=False):
            words, shapes = _terms(block)
            sizes = np.diff(block.offsets)
            full = np.flatnonzero(sizes)
            cuts = np.flatnonzero(np.diff(block.offsets[full] // LOOKED_UP)) + 1
            for part in np.split(full, cuts) if len(full) else []:
                first, last = block.offsets[part[0]], block.offsets[part[-1] + 1]
                for k, (vectors, terms) in enumerate(((self.words, words), (self.shapes, shapes))):
                    out[begun + part, k * WIDTH:(k + 1) * WIDTH] = np.add.reduceat(
                        vectors[terms[first:last]], block.offsets[part] - first) / sizes[part, None]
        return out

    def _input(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) / self.scale

    def _logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh(x @ a + b) @ c + d[0]

    def _fit(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
        """Cross-entropy with a little weight decay, by Adam over all rows."""
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        first, second = ([np.zeros_like(p) for p in self.layers] for _ in range(2))
        for step in range(1, STEPS + 1):
            a, b, c, d = self.layers
            hidden = np.tanh(x @ a + b)
            error = (1 / (1 + np.exp(-np.clip(hidden @ c + d[0], -30, 30))) - y) / len(y)
            back = np.outer(error, c) * (1 - hidden ** 2)
            slopes = [x.T @ back + 1e-4 * a, back.sum(0), hidden.T @ error + 1e-4 * c, error.sum(keepdims=True)]
            for p, g, m, v in zip(self.layers, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        logits = self._logits(self._input(self.pool(texts))) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality") -> QualityModel | None:
    """A model fitted on at most ``TRAINING_DOCS`` labelled documents, drawn by their keys, or
    None if fewer than two are labelled.

    Labels other than 0 and 1 are passed over. Of rows with the same key one is used.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).alias("label"))
    drawn = docs.select(F.col(key).alias("key")).join(usable, "key").orderBy(F.xxhash64("key"), "label").limit(TRAINING_DOCS)
    marks = {r[0]: r[1] for r in drawn.collect()}
    rows = docs.where(F.col(key).isin(list(marks))).groupBy(key).agg(F.min(text)).collect()
    if len(rows) < 2:
        return None
    rows.sort(key=lambda r: (zlib.crc32(str(r[0]).encode()), str(r[0])))
    return QualityModel([r[1] for r in rows], [marks[r[0]] for r in rows])


def quality_of(text: Column, model: QualityModel | None) -> Column:
    """Score (0 to 1, higher for better) of each whole text. Null and empty texts are documents
    without words and get the score of such a document. Without a model every text scores 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = learn_quality(docs, labels.where(~in_fold("doc_id", 5, 0)))
    scored = docs.select("doc_id", quality_of(F.col("text"), model).alias("score"))
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
