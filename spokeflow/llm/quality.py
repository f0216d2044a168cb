"""Quality of documents: a sparse ensemble of rules over text statistics.

Small trees are grown on the statistics of labelled documents, each on what the
earlier ones leave unexplained.  Every path from a root to a node is a rule, a
conjunction of conditions such as ``upper > 0.4 and repeated <= 0.1``.  Logistic
regression with a lasso penalty gives most rules a weight of zero; the rest are
compiled into one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.rows import add_columns, held_out, labelled
from spokeflow.llm.text import SPACED_WORDS, hash_words, text_blocks

#: Labelled documents of each class to learn from, at most.
SAMPLE_PER_CLASS = 6000
#: A document is good from this score on.
THRESHOLD = 0.3

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SENTENCE = np.isin(_BYTES, [*b".,;:?'\"-"])
_OTHER = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_LOWER & ~_DIGIT & ~_SENTENCE
_KINDS = {"upper": _UPPER, "digits": _DIGIT, "marks": _SENTENCE, "symbols": _OTHER, "beyond_ascii": _BYTES >= 128, "lines": _BYTES == 10}

#: The statistics: shares of bytes by kind, then the number of words as a logarithm, bytes for
#: each word, and the shares of words and of runs of three words that occurred before.
STATISTICS = (*_KINDS, "log_words", "word_length", "repeated_words", "repeated_runs")


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` for each text of a block."""
    sizes = np.diff(offsets)
    words = hash_words(data, offsets, SPACED_WORDS)
    counts = np.diff(words.offsets)
    rows = np.zeros((len(sizes), len(STATISTICS)))
    for k, kind in enumerate(_KINDS.values()):
        rows[:, k] = np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / np.maximum(sizes, 1)
    rows[:, -4], rows[:, -3] = np.log1p(counts), sizes / np.maximum(counts, 1)
    h = words.hashes
    runs = h[:-2] * np.uint64(3) + h[1:-1] * np.uint64(5) + h[2:] * np.uint64(7) if len(h) > 2 else h[:0]
    for i, (a, b) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True)):
        if b > a:
            rows[i, -2] = 1 - len(np.unique(h[a:b])) / (b - a)
        if b - a > 2:
            rows[i, -1] = 1 - len(np.unique(runs[a : b - 2])) / (b - a - 2)
    return rows


def with_statistics(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with a column ``statistics`` of the whole text: a struct of ``STATISTICS``."""

    def compute(batches):
        for batch in batches:
            found = [text_statistics(data, offsets) for _, data, offsets in text_blocks(batch.column(text_col))]
            rows = np.concatenate([np.zeros((0, len(STATISTICS))), *found])
            yield [pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], list(STATISTICS))]

    return add_columns(docs, f"statistics struct<{', '.join(f'{s}: double' for s in STATISTICS)}>", compute, drop=() if keep_text else (text_col,))


Condition = tuple[int, bool, float]  #: statistic, whether above, limit


@dataclass
class RuleEnsemble:
    rules: list[tuple[Condition, ...]]
    weights: np.ndarray
    bias: float

    def score(self, statistics: str = "statistics") -> Column:
        """Probability of label 1 as an expression over a column of statistics."""

        def holds(rule):
            parts = [F.col(f"{statistics}.{STATISTICS[k]}") > v if above else F.col(f"{statistics}.{STATISTICS[k]}") <= v for k, above, v in rule]
            return reduce(Column.__and__, parts)

        terms = [F.when(holds(r), float(w)).otherwise(0.0) for r, w in zip(self.rules, self.weights, strict=True)]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(float(self.bias)))))


def _holds(x: np.ndarray, rule: tuple[Condition, ...]) -> np.ndarray:
    found = np.ones(len(x), bool)
    for k, above, v in rule:
        found &= (x[:, k] > v) == above
    return found


def _paths(x: np.ndarray, target: np.ndarray, rows: np.ndarray, features: np.ndarray, depth: int, least: int, path=()):
    """Rules of a regression tree, with the mean of the target where each ends in a leaf."""
    y, best = target[rows], None
    if depth and len(rows) >= 2 * least:
        for k in features:
            order = np.argsort(x[rows, k], kind="stable")
            v, total = x[rows[order], k], np.cumsum(y[order])
            n = np.arange(1, len(rows))
            gain = total[:-1] ** 2 / n + (total[-1] - total[:-1]) ** 2 / (len(rows) - n)
            gain[(v[1:] == v[:-1]) | (n < least) | (len(rows) - n < least)] = -1
            i = int(gain.argmax())
            if gain[i] > max(total[-1] ** 2 / len(rows) + 1e-9, best[0] if best else 0):
                best = (gain[i], k, (v[i] + v[i + 1]) / 2)
    if not best:
        return [(path, y.mean(), True)]
    _, k, v = best
    found = [(path, 0.0, False)]
    for above in (False, True):
        side = rows[(x[rows, k] > v) == above]
        found += _paths(x, target, side, features, depth - 1, least, (*path, (int(k), above, float(v))))
    return found


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 24, depth: int = 3, penalty: float = 1e-3, seed: int = 1) -> RuleEnsemble:
    """Grow trees, take their paths as rules, and keep those that a lasso gives a weight."""
    share = min(max(y.mean() if len(y) else 0.5, 0.01), 0.99)
    bias = float(np.log(share / (1 - share)))
    if len({*y.tolist()}) < 2:
        return RuleEnsemble([], np.zeros(0), bias)
    r, z, rules = np.random.default_rng(seed), np.full(len(y), bias), {}
    for _ in range(trees):
        rows = r.permutation(len(y))[: max(20, len(y) // 2)]
        features = r.permutation(x.shape[1])[: max(3, x.shape[1] * 2 // 3)]
        for path, mean, leaf in _paths(x, y - 1 / (1 + np.exp(-z)), rows, features, depth, max(3, len(rows) // 200)):
            if path:
                rules[path] = None
            if leaf:
                z[_holds(x, path)] += mean
    found = [_holds(x, rule) for rule in rules]
    matrix, kept = np.unique(np.stack(found, 1), axis=1, return_index=True)  # rules that agree everywhere count once
    rules = [[*rules][k] for k in kept]
    matrix = matrix.astype(np.float64)
    weights, ahead, momentum = np.zeros(len(rules)), np.zeros(len(rules)), 1.0
    rate = 4 * len(y) / np.linalg.norm(matrix, 2) ** 2
    for _ in range(1500):
        error = 1 / (1 + np.exp(-(matrix @ ahead + bias))) - y
        moved = ahead - rate * (matrix.T @ error) / len(y)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum, bias = moved, following, bias - float(error.mean())
    used = np.flatnonzero(weights)
    return RuleEnsemble([rules[k] for k in used], weights[used], bias)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> RuleEnsemble:
    """Learn from at most ``per_class`` labelled documents of each class, none of them held out."""
    rows = with_statistics(labelled(docs, labels, "quality", per_class), keep_text=False).select("label", "statistics.*").collect()
    found = np.array(sorted(tuple(map(float, r)) for r in rows)).reshape(-1, len(STATISTICS) + 1)
    return fit_rules(found[:, 1:], found[:, 0])


def score_quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, for each whole text, and ``good``: whether it reaches 0.3.

    Null and empty texts have statistics of zero.  The two columns replace others of the same names.
    """
    kept = [c for c in docs.columns if c.lower() not in ("score", "good", "statistics") and (keep_text or c != text_col)]
    scored = with_statistics(docs, text_col, keep_text).withColumn("score", model.score())
    return scored.select(*kept, "score", (F.col("score") >= THRESHOLD).alias("good"))


def documents_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents, with rules that have not seen the labels of the held-out ones."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    found = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels), keep_text=False)
    return found.select("doc_id", held_out().alias("held_out"), "score", F.col("good").cast("int").alias("predicted"))
