"""Hard negatives for training embeddings: rows of other labels that score almost like a positive.

Scores are exact integer inner products.  A matrix product in 32-bit floats is exact only
while its sums stay below 2^24, so the components are reduced modulo several small primes,
one product is made for each, and the signed score is put together from its remainders.

Anchors are compared with all rows in blocks: each task holds one block of anchors and
one of rows, and passes on the few best of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.session import materialize

#: Anchors and rows that one task compares.
ANCHOR_BLOCK, ROW_BLOCK = 4096, 16384
#: Scores that a task holds at once.
SCORES = 1 << 21

#: Components multiplied in one go, and the primes whose remainders they may have: 64 * 511 ** 2 < 2 ** 24.
WIDTH = 64
PRIMES = [p for p in range(1023, 2, -2) if all(p % q for q in range(3, 32, 2) if q < p)]


def primes_for(bound: int) -> list[int]:
    """Primes whose product tells all integers from -bound to bound apart."""
    chosen, product = [], 1
    for p in PRIMES:
        if product > 2 * bound:
            break
        chosen.append(p)
        product *= p
    return chosen


def residues(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The remainders of integers for each prime, those nearest to zero, as 32-bit floats."""
    return [((matrix + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of the rows of two matrices, given by their :func:`residues`."""
    total, product = 0, 1
    for x, y, p in zip(a, b, primes, strict=True):
        rest = sum((x[:, k : k + WIDTH] @ y[:, k : k + WIDTH].T).astype(np.int64) for k in range(0, x.shape[1], WIDTH))
        # The digit of this prime in the mixed-radix form of the product.
        digit = (rest - total) % p * pow(product, -1, p) % p if product > 1 else rest % p
        total, product = total + digit * product, product * p
    return np.where(total > product // 2, total - product, total)


def _integers(table: pa.Table, scale: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    x = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if x.size and np.abs(x).max() >= 1 << 23:
        raise ValueError(f"vector components must be below {(1 << 23) // scale}")
    return x.reshape(len(table), -1).astype(np.int64)


def _primes(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Enough for every product of a row of each, by the lengths of the longest."""
    longest = [int((x * x).sum(1).max()) for x in (a, b)]
    return primes_for(math.isqrt(longest[0] * longest[1]) + 1)


def _best_positives(count: int, scale: int):
    """For each anchor, the rows of its label in this block with the highest scores."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(anchors) and len(rows):
            rows = rows.sort_by("id")
            a, b = _integers(anchors, scale), _integers(rows, scale)
            primes = _primes(a, b)
            a_ids, b_ids, a_labels, b_labels = (t[c].to_numpy() for c in ("id", "label") for t in (anchors, rows))
            for label in np.intersect1d(a_labels, b_labels):
                others = np.flatnonzero(b_labels == label)
                right = residues(b[others], primes)
                own = np.flatnonzero(a_labels == label)
                for k in range(0, len(own), max(1, SCORES // len(others))):
                    some = own[k : k + max(1, SCORES // len(others))]
                    scores = exact_products(residues(a[some], primes), right, primes)
                    # Higher scores first, then smaller ids; one more than needed, as the anchor may be among them.
                    order = scores * len(others) - np.arange(len(others))
                    most = min(count + 1, len(others))
                    best = np.argpartition(-order, most - 1, axis=1)[:, :most]
                    at = np.repeat(some, most)
                    ids, scores = b_ids[others[best]].ravel(), np.take_along_axis(scores, best, 1).ravel()
                    other = a_ids[at] != ids
                    found.append((a_ids[at][other], ids[other], scores[other]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return compare


def _negatives_in_window(count: int, scale: int, low: int, high: int):
    """For each positive, the rows of other labels in this block with the highest scores in its window."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        if len(anchors) and len(rows):
            rows = rows.sort_by("id")
            a, b = _integers(anchors, scale), _integers(rows, scale)
            primes = _primes(a, b)
            a_ids, b_ids, a_labels, b_labels = (t[c].to_numpy() for c in ("id", "label") for t in (anchors, rows))
            right = residues(b, primes)
            positives = anchors["positives"].combine_chunks()
            at = np.repeat(np.arange(len(anchors)), positives.value_lengths().to_numpy())
            ids, scores = (positives.flatten().field(k).to_numpy() for k in range(2))
            least, most = -(-low * scores // 100), high * scores // 100
            for first in range(0, len(a), max(1, SCORES // len(b))):
                last = min(len(a), first + max(1, SCORES // len(b)))
                mine = slice(*np.searchsorted(at, [first, last]))
                own, lo, hi = at[mine] - first, least[mine], most[mine]
                lowest, highest = np.full(last - first, np.iinfo(np.int64).max), np.full(last - first, np.iinfo(np.int64).min)
                np.minimum.at(lowest, own, lo)
                np.maximum.at(highest, own, hi)
                products = exact_products(residues(a[first:last], primes), right, primes)
                row, column = np.nonzero((products >= lowest[:, None]) & (products <= highest[:, None]) & (a_labels[first:last, None] != b_labels))
                score = products[row, column]
                # Sorted by anchor, falling score and id, the rows wanted for a positive follow the top of its window.
                ranks = np.unique(np.concatenate([-score, -hi]), return_inverse=True)[1]
                keys = row * len(ranks) + ranks[: len(row)]
                order = np.lexsort((column, keys))
                row, column, score = row[order], column[order], score[order]
                start = np.searchsorted(keys[order], own * len(ranks) + ranks[len(row) :])
                for k in range(count):
                    good = np.flatnonzero(start + k < len(row))
                    good = good[(row[start[good] + k] == own[good]) & (score[start[good] + k] >= lo[good])]
                    taken = start[good] + k
                    found.append((a_ids[first:last][own[good]], ids[mine][good], scores[mine][good], b_ids[column[taken]], score[taken]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return compare


def _in_blocks(anchors: DataFrame, rows: DataFrame, compare, schema: str) -> DataFrame:
    """What ``compare`` gives for each block of anchors and each block of rows with vectors as long."""
    blocks = [max(1, -(-t.count() // size)) for t, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK))]

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        table = table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))).withColumn("size", F.size("vector"))

    left, right = dealt(anchors, "i", blocks[0], "j", blocks[1]), dealt(rows, "j", blocks[1], "i", blocks[0])
    return left.groupBy("i", "j", "size").cogroup(right.groupBy("i", "j", "size")).applyInArrow(compare, schema)


def _first(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """The ``count`` rows of each key with the highest scores, then the smallest ids."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in a window of scores.

    A component x counts as floor(``scale`` * x); a score is the inner product with the
    anchor.  ``positives`` are the other rows of the anchor's label with the highest scores.
    The negatives of one are the ``negatives`` highest scores between ``low`` and ``high``
    percent of the positive's.  Ties go to smaller ids; where fewer rows fit, fewer come back.

    ``is_anchor`` chooses anchors by the columns of ``vectors``.  Rows without id or label take
    no part, nor do those whose vector is null or empty or holds a null or a number that is not
    finite.  Of rows with equal ids the one with the smallest label and vector counts, as an anchor if
    any of them is one.  Vectors of different lengths are not compared.  Further columns are ignored.
    """
    x = F.col(vector_col)
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(x) > 0)
    rows = vectors.where(good & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), x.alias("vector")).alias("row"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = materialize(rows.groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("id", "row.*", "anchor"))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    best = _in_blocks(anchors, rows, _best_positives(positives, scale), "anchor_id long, positive_id long, positive_score long")
    best = _first(best, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = materialize(anchors.join(chosen, "id"))

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _in_blocks(anchors, rows, _negatives_in_window(negatives, scale, low, high), schema)
    found = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
