"""Short codes for embeddings: each part of a vector is replaced by its nearest codebook entry.

Codebooks are fitted by repeated assignment and averaging, all in integers, so results do
not depend on how rows are spread.  To find the nearest entry, a part is first placed
in a coarse grid cell.  For each cell, the entries that can be nearest to any point in it
are remembered: those whose least distance to the cell is not above the smallest of
all greatest distances.  Only these are compared with the part itself.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.rows import add_columns
from spokeflow.operators.joins import broadcast_if_small
from spokeflow.session import materialize

#: Cells that a task remembers for a part position before it starts anew.
MOST_CELLS = 200_000
#: Scaled components stay below this, so that sums of squares fit 64 bits.
LARGEST = 1 << 27


class NearestEntries:
    """The nearest codebook entry of points, by remembered candidates of grid cells."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        # A few cells across the codebook in each dimension: fine enough to rule most entries out.
        spread = np.ptp(entries, axis=0).mean() / 4 if len(entries) > 1 else 1
        self._shift = max(0, int(np.log2(max(1, spread))))
        self._known: dict[bytes, np.ndarray] = {}

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """Which entries are not dominated across each cell."""
        low = (cells << self._shift)[:, None, :]
        high = low + (1 << self._shift) - 1
        least = np.maximum(np.maximum(low - self._entries, self._entries - high), 0)
        most = np.maximum(np.abs(self._entries - low), np.abs(self._entries - high))
        return (least * least).sum(2) <= (most * most).sum(2).min(1)[:, None]

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, squared distance) of the nearest entry of each point; ties go to the lower index."""
        cells = points >> self._shift
        hashes = np.zeros(len(cells), np.int64)
        for column in cells.T:
            hashes = (hashes ^ column) * 0x2545F4914F6CDD1D
            hashes ^= hashes >> 29
        _, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        names = [c.tobytes() for c in cells[first]]
        if len(self._known) > MOST_CELLS:
            self._known.clear()
        new = [k for k, name in enumerate(names) if name not in self._known]
        for k in range(0, len(new), 1000):
            some = new[k : k + 1000]
            self._known.update(zip((names[i] for i in some), self._candidates(cells[first[some]]), strict=True))
        able = np.array([self._known[name] for name in names])[at]
        able |= (cells != cells[first][at]).any(1)[:, None]  # two cells with one hash
        row, entry = np.nonzero(able)
        apart = points[row] - self._entries[entry]
        distances = np.full(able.shape, np.iinfo(np.int64).max)
        distances[row, entry] = (apart * apart).sum(1)
        best = distances.argmin(1)
        return best, distances[np.arange(len(best)), best]


def _scaled(vector_col: str, scale: int):
    """Vectors as bytes of 32-bit integers; null for those that take no part."""

    def compute(batches):
        for batch in batches:
            column = batch.column(vector_col)
            lengths = np.array(pc.fill_null(pc.list_value_length(column), 0))
            x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(lengths)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(x))])
            good = (lengths > 0) & (bad[ends] == bad[ends - lengths])
            x = np.floor(np.where(np.isfinite(x), x, 0) * scale)
            if x.size and np.abs(x).max() >= LARGEST:
                raise ValueError(f"vector components must be below {LARGEST // scale}")
            x = x.astype("<i4")
            yield [[x[b - n : b].tobytes() if g else None for b, n, g in zip(ends.tolist(), lengths.tolist(), good.tolist(), strict=True)]]

    return compute


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), -1).astype(np.int64)


def _sums(codebooks: list[np.ndarray]):
    """Count and component sums of the parts nearest to each entry, over a whole task."""

    def run(batches):
        books = [NearestEntries(b) for b in codebooks]
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in codebooks]
        for batch in batches:
            parts = np.array_split(_matrix(batch.column("vector")), len(books), axis=1) if len(batch) else []
            for book, part, total in zip(books, parts, sums):
                np.add.at(total, book.find(part)[0], np.column_stack([np.ones(len(part), np.int64), part]))
        rows = [(p, e, k, int(total[e, k])) for p, total in enumerate(sums) for e, k in zip(*np.nonzero(total))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)], names=["part", "entry", "place", "total"])

    return run


def _codes(codebooks: list[np.ndarray]):
    def compute(batches):
        books = [NearestEntries(b) for b in codebooks]
        for batch in batches:
            if not len(batch):
                yield [[], []]
                continue
            found = [book.find(part) for book, part in zip(books, np.array_split(_matrix(batch.column("scaled")), len(books), axis=1), strict=True)]
            codes = np.column_stack([best for best, _ in found]).astype(">u2" if len(codebooks[0]) > 256 else "u1")
            yield [[c.tobytes() for c in codes], sum(distance for _, distance in found)]

    return compute


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` with ``code`` and ``error`` in place of the vector, and the codebook of each part.

    A component x counts as floor(``scale`` * x).  Vectors are cut into ``parts`` consecutive parts,
    equal if their number divides the length.  Codebooks start as the parts of the vectors
    with the ``entries`` smallest ids (fewer if there are fewer), and are fitted to all rows in
    ``rounds`` rounds; an entry that nothing is nearest to stays as it is.  ``code`` holds the index of the
    nearest entry of each part, one byte each (two, beyond 256 entries), ``error`` the
    squared distances to them, summed.

    Vectors that are null or empty, or hold a null or a number that is not finite, are
    left out, as are those of another length than the one with the smallest id.  Rows with equal ids are coded
    each.  Other columns stay, but for those called ``code`` or ``error``.
    """
    rows = add_columns(vectors.drop("code", "error"), "scaled binary", _scaled(vector_col, scale), drop=(vector_col,))
    rows = materialize(rows.where("scaled is not null"))
    start = [r.scaled for r in rows.select(id_col, "scaled").orderBy(F.col(id_col).asc_nulls_last(), "scaled").limit(entries).collect()]
    if not start:
        return rows.select("*", F.col("scaled").alias("code"), F.lit(0).cast("long").alias("error")).drop("scaled"), []
    rows = rows.where(F.length("scaled") == len(start[0]))
    start = [s for s in start if len(s) == len(start[0])]
    codebooks = np.array_split(np.frombuffer(b"".join(start), "<i4").reshape(len(start), -1).astype(np.int64), parts, axis=1)
    for _ in range(rounds):
        found = rows.select(F.col("scaled").alias("vector")).mapInArrow(_sums(codebooks), "part long, entry long, place long, total long")
        totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in codebooks]
        for r in found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():  # one number for each component
            totals[r.part][r.entry, r.place] = r.total
        codebooks = [np.where(t[:, :1] > 0, t[:, 1:] // np.maximum(t[:, :1], 1), b) for t, b in zip(totals, codebooks, strict=True)]
    return add_columns(rows, "code binary, error long", _codes(codebooks), drop=("scaled",)), codebooks


def embeddings_codes(spark: SparkSession, tables: str) -> DataFrame:
    """The code of each embedding, its error, and that of all embeddings with its label."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    coded = materialize(coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"))
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    errors, _ = broadcast_if_small(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    return coded.join(errors.withColumnRenamed("label", "of"), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
