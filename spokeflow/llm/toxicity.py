"""Toxicity of documents: a convolutional text classifier over hashed word embeddings.

Filters of one, two and three words slide over the whole text; the highest value of
each filter goes into a logistic layer, so one phrase is found in a text of any
length.  The model is trained with numpy on a bounded sample of labelled documents.
Words are embedded by hash; a slot also keeps a part of the hash of its word, so
words not learnt share one neutral embedding instead of another word's.

A part of the sample is used for calibration: it places the score 0.5 where the
classes are told apart best, and finds a threshold for each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.rows import add_columns, held_out, labelled
from spokeflow.llm.text import LETTER_WORDS, hash_words, text_blocks

#: Labelled documents of each class to learn from, at most.
SAMPLE_PER_CLASS = 3000
WIDTHS = (1, 2, 3)
SLOTS = 1 << 17
#: Documents of a class that a language needs for a threshold of its own.
LEAST_FOR_THRESHOLD = 30


@dataclass
class ConvolutionalClassifier:
    slots: np.ndarray  #: row of the embeddings for each slot; 0 if it has no word
    tags: np.ndarray  #: high bits of the hash of each slot's word
    embeddings: np.ndarray  #: row 0 stands for unknown words and for the end of a text
    filters: list[np.ndarray]  #: for each width, (width, dimensions, filters)
    biases: list[np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    thresholds: dict[str, float] | None = None

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The row of the embeddings for each word."""
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        return np.where(self.tags[slot] == (hashes >> np.uint64(32)).astype(np.uint32), self.slots[slot], 0)

    def projected(self) -> list[list[np.ndarray]]:
        """What each word adds to each filter at each place: a filter is then a sum of lookups."""
        return [[self.embeddings @ part for part in f] for f in self.filters]

    def scores(self, words: np.ndarray, offsets: np.ndarray, projected: list[list[np.ndarray]]) -> np.ndarray:
        """Probability of each text of a block; ``words`` are rows of the embeddings."""
        gap = max(WIDTHS)  # unknown words after each text keep filters from reaching into the next
        spaced = np.zeros(len(words) + gap * (len(offsets) - 1), np.int64)
        spaced[np.arange(len(words)) + gap * np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))] = words
        starts = offsets[:-1] + gap * np.arange(len(offsets) - 1)
        pooled = []
        for parts, bias in zip(projected, self.biases, strict=True):
            values = parts[0][spaced]
            for k, part in enumerate(parts[1:], 1):
                values[:-k] += part[spaced[k:]]
            pooled.append(np.maximum(np.maximum.reduceat(values, starts, axis=0) + bias, 0))
        z = np.concatenate(pooled, axis=1).astype(np.float64) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _vocabulary(texts: list[np.ndarray], labels: np.ndarray, least: int, dimensions: int, r: np.random.Generator):
    """Slots, tags and first embeddings; the first dimension is how much a word speaks for label 1."""
    words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, texts)]), return_counts=True)
    toxic = [np.unique(t) for t, y in zip(texts, labels, strict=True) if y]
    seen, hits = np.unique(np.concatenate([np.zeros(0, np.uint64), *toxic]), return_counts=True)
    positive = np.zeros(len(words))
    positive[np.searchsorted(words, seen)] = hits
    order = np.flatnonzero(counts >= least)
    order = order[np.argsort(counts[order], kind="stable")]  # of two words for a slot, the more frequent stays
    words, counts, positive = words[order], counts[order], positive[order]
    slots, tags = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.uint32)
    at = (words & np.uint64(SLOTS - 1)).astype(np.int64)
    slots[at], tags[at] = np.arange(1, len(words) + 1), (words >> np.uint64(32)).astype(np.uint32)
    share, weight = labels.mean() if len(labels) else 0.5, 4.0
    odds = np.log((positive + weight * share) / (counts - positive + weight * (1 - share))) - np.log(share / (1 - share))
    embeddings = r.normal(0, 0.1, (len(words) + 1, dimensions))
    embeddings[0], embeddings[1:, 0] = 0, np.maximum(odds, -1)
    return slots, tags, embeddings


def train(texts: list[np.ndarray], labels: np.ndarray, dimensions: int = 8, filters: int = 6, epochs: int = 4, seed: int = 1) -> ConvolutionalClassifier:
    """Learn from texts given as arrays of word hashes."""
    r = np.random.default_rng(seed)
    slots, tags, embeddings = _vocabulary(texts, labels, 2, dimensions, r)
    first = [r.normal(0, 0.1, (w, dimensions, filters)) for w in WIDTHS]
    for f in first:
        f[:, 0, :] += 0.5  # any filter starts as a detector of telling words
    model = ConvolutionalClassifier(slots, tags, embeddings, first, [np.full(filters, -0.5) for _ in WIDTHS], np.full(filters * len(WIDTHS), 0.1))
    if len({*labels.tolist()}) < 2:
        model.weights[:] = 0
        model.bias = 6.0 if labels.any() else -6.0
        return model
    gap = np.zeros(max(WIDTHS), np.int64)
    rows = [np.concatenate([model.rows(t), gap]) for t in texts]
    parameters = [model.embeddings, *model.filters, *model.biases, model.weights, np.full(1, -1.0)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = r.permutation(len(rows))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            gradients = _gradients(parameters, [rows[i] for i in batch], labels[batch])
            step += 1
            for p, g, (m, v) in zip(parameters, gradients, moments, strict=True):
                at = np.unique(g[0]) if isinstance(g, tuple) else slice(None)
                if isinstance(g, tuple):  # only embeddings that were chosen by a filter change
                    full = np.zeros((len(at), p.shape[1]))
                    np.add.at(full, np.searchsorted(at, g[0]), g[1])
                    full[at == 0] = 0
                    g = full
                m[at] = 0.9 * m[at] + 0.1 * g
                v[at] = 0.99 * v[at] + 0.01 * g**2
                p[at] -= 0.01 * (m[at] / (1 - 0.9**step)) / (np.sqrt(v[at] / (1 - 0.99**step)) + 1e-6)
    model.bias = float(parameters[-1][0])
    return model


def _gradients(parameters: list[np.ndarray], texts: list[np.ndarray], labels: np.ndarray) -> list:
    embeddings, filters, biases, weights, bias = parameters[0], parameters[1:4], parameters[4:7], parameters[7], parameters[8]
    words = np.concatenate(texts)
    starts = np.cumsum([0, *map(len, texts)])
    vectors = embeddings[words]
    pooled, places = [], []
    for f, b in zip(filters, biases, strict=True):
        values = vectors @ f[0]
        for k in range(1, len(f)):
            values[:-k] += vectors[k:] @ f[k]
        best = np.stack([values[a : z - len(f) + 1].argmax(0) + a for a, z in zip(starts[:-1], starts[1:], strict=True)])
        places.append(best)
        pooled.append(np.take_along_axis(values, best, 0) + b)
    high = np.concatenate(pooled, axis=1)
    active = np.maximum(high, 0)
    error = (1 / (1 + np.exp(-np.clip(active @ weights + bias, -30, 30))) - labels) / len(labels)
    back = np.split(error[:, None] * weights * (high > 0), len(filters), axis=1)
    touched, changes, by_filter = [], [], []
    for f, best, g in zip(filters, places, back, strict=True):
        by_filter.append(np.stack([np.einsum("tfd,tf->df", vectors[best + k], g) for k in range(len(f))]))
        for k in range(len(f)):
            touched.append(words[best + k].ravel())
            changes.append((g[:, :, None] * f[k].T).reshape(-1, vectors.shape[1]))
    embedded = (np.concatenate(touched), np.concatenate(changes))
    return [embedded, *by_filter, *(g.sum(0) for g in back), active.T @ error + 1e-4 * weights, np.full(1, error.sum())]


def best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the scores that tell the classes apart with the fewest errors, weighted by class."""
    order = np.argsort(scores, kind="stable")
    s, y = scores[order], labels[order].astype(bool)
    missed = np.concatenate([[0], np.cumsum(y) / max(1, y.sum())])
    wrong = np.concatenate([np.cumsum((~y)[::-1])[::-1], [0]]) / max(1, (~y).sum())
    edges = np.concatenate([[0], (s[1:] + s[:-1]) / 2, [1]])
    cost = missed + wrong
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    return float(edges[best[len(best) // 2]])


def _word_hashes(batches):
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column("text")):
            words = hash_words(data, offsets, LETTER_WORDS)
            found = [words.hashes[a:b].tobytes() for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
            part = batch.slice(first, len(found))
            yield pa.RecordBatch.from_arrays([part.column("label"), part.column("lang"), pa.array(found, pa.binary())], names=["label", "lang", "words"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ConvolutionalClassifier:
    """Train on at most ``per_class`` labelled documents of each class, none of them held out.

    A language column ``lang`` is used for thresholds only.
    """
    sample = labelled(docs, labels, "toxic", per_class)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    sample = sample.join(docs.select("doc_id", lang.alias("lang")).dropDuplicates(["doc_id"]), "doc_id") if "lang" in docs.columns else sample.withColumn("lang", lang)
    rows = sample.select("label", "lang", "text").mapInArrow(_word_hashes, "label int, lang string, words binary").collect()
    rows.sort(key=lambda r: (r.words, r.label))
    y = np.array([r.label for r in rows], np.int64)
    texts = [np.frombuffer(r.words, np.uint64) for r in rows]
    apart = np.random.default_rng(0).random(len(rows)) < 0.2  # for calibration
    model = train([t for t, a in zip(texts, apart, strict=True) if not a], y[~apart])
    model.thresholds = {}
    if apart.any() and len({*y[apart].tolist()}) == 2:
        offsets = np.cumsum([0, *(len(t) for t, a in zip(texts, apart, strict=True) if a)])
        words = model.rows(np.concatenate([t for t, a in zip(texts, apart, strict=True) if a]))
        scores = model.scores(words, offsets, model.projected())
        middle = min(max(best_threshold(scores, y[apart]), 0.02), 0.98)
        model.bias -= float(np.log(middle / (1 - middle)))
        scores = model.scores(words, offsets, model.projected())
        langs = np.array([r.lang or "" for r, a in zip(rows, apart, strict=True) if a])
        for name in np.unique(langs):
            of = langs == name
            if min(y[apart][of].sum(), (1 - y[apart][of]).sum()) >= LEAST_FOR_THRESHOLD:
                model.thresholds[str(name)] = best_threshold(scores[of], y[apart][of])
    return model


def score_toxicity(docs: DataFrame, model: ConvolutionalClassifier, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, for each whole text, and ``toxic``: whether it
    reaches the threshold of the row's ``lang`` (0.5 if that has none).

    Null and empty texts are scored as a text without known words.  The two columns
    replace others of the same names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batches):
        model = shared.value
        projected = [[p.astype(np.float32) for p in parts] for parts in model.projected()]
        for batch in batches:
            scores = [np.zeros(0)]
            for _, data, offsets in text_blocks(batch.column(text_col)):
                words = hash_words(data, offsets, LETTER_WORDS)
                scores.append(model.scores(model.rows(words.hashes), words.offsets, projected))
            yield [pa.array(np.concatenate(scores))]

    scored = add_columns(docs, "score double", compute, drop=() if keep_text else (text_col,))
    limit = F.lit(0.5)
    if "lang" in docs.columns:
        for name, value in sorted((model.thresholds or {}).items()):
            limit = F.when(F.col("lang") == name, value).otherwise(limit)
    return scored.withColumn("toxic", F.col("score") >= limit)


def documents_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents, with a model that has not seen the labels of the held-out ones."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    found = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels), keep_text=False)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
