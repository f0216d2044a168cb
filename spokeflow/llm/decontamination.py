"""Benchmark passages in documents, found by a multi-pattern search over words.

Wu-Manber search: all patterns have one length.  A table says for each block of
two words how far the search may move on without missing a pattern, so most
positions are never looked at.  Where it may not move, the block ends some
pattern; the patterns with this suffix are compared word by word.  The search runs
over many pieces of text in step, with array operations.

Patterns are the windows of 13 words of each benchmark item; shorter items are one
pattern, searched with others of their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.rows import add_columns
from spokeflow.llm.text import LETTER_WORDS, Words, hash_words, mix, text_blocks
from spokeflow.session import materialize

#: Words of benchmark items that are searched for at once.  Their index takes about 50 bytes for each.
BLOCK_WORDS = 4_000_000
#: Positions that one lane of the search covers.
LANE = 256


class PatternSearch:
    """Finds patterns of one length: the runs of ``words`` (hashes) that begin at ``starts``."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int):
        self._words, self._starts, self._length = words, starts, length
        self._block = min(2, length)
        self._bits = np.uint64(64 - max(12, (8 * min(len(words), len(starts) * length)).bit_length()))
        self._shift = np.full(1 << 64 - int(self._bits), length - self._block + 1, np.uint8)
        for last in range(self._block - 1, length):
            at = (self._hash(words, starts + last) >> self._bits).astype(np.int64)
            self._shift[at] = np.minimum(self._shift[at], length - 1 - last)
        suffixes = self._hash(words, starts + length - 1)
        self._order = np.argsort(suffixes, kind="stable")
        self._suffixes = suffixes[self._order]

    def _hash(self, words: np.ndarray, last: np.ndarray) -> np.ndarray:
        return words[last] if self._block == 1 else mix(words[last - 1] + mix(words[last]))

    def find(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, pattern) of every occurrence within one text; ``offsets`` bound the texts."""
        firsts = [np.arange(a + self._length - 1, b, LANE) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True) if b - a >= self._length]
        if not firsts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.concatenate(firsts)
        stop = np.minimum(at + LANE, offsets[np.searchsorted(offsets, at, "right")])
        ends = []
        while len(at):
            step = self._shift[(self._hash(words, at) >> self._bits).astype(np.int64)]
            ends.append(at[step == 0])
            at = at + np.maximum(step, 1)
            open_ = at < stop
            at, stop = at[open_], stop[open_]
        ends = np.concatenate(ends)
        suffix = self._hash(words, ends)
        first, last = np.searchsorted(self._suffixes, suffix, "left"), np.searchsorted(self._suffixes, suffix, "right")
        count = last - first
        starts = np.repeat(ends - self._length + 1, count)
        pattern = self._order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        same = np.ones(len(starts), bool)
        for k in range(self._length):
            same[same] = words[starts[same] + k] == self._words[self._starts[pattern[same]] + k]
        return starts[same], pattern[same]


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Owners:
    """Which items have each pattern.  Patterns of the same items share one list."""

    def __init__(self, patterns: np.ndarray, items: np.ndarray):
        order = np.lexsort((items, patterns))
        patterns, items = patterns[order], items[order]
        new = np.ones(len(items), bool)
        new[1:] = (patterns[1:] != patterns[:-1]) | (items[1:] != items[:-1])
        patterns, items = patterns[new], items[new]
        first = np.flatnonzero(np.diff(patterns, prepend=-1))
        names = np.add.reduceat(mix(items.astype(np.uint64) + np.uint64(1)), first)
        _, kept, self.list_of = np.unique(names, return_index=True, return_inverse=True)
        counts = np.diff(first, append=len(items))[kept]
        self._items, self._ends = items[_runs(first[kept], counts)], np.cumsum(counts)
        self._firsts = self._ends - counts

    def items(self, of_list: int) -> np.ndarray:
        return self._items[self._firsts[of_list] : self._ends[of_list]]


class ItemSearch:
    """Searches texts for the windows of benchmark items, given by name and word hashes."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self._names = np.array([name for name, _ in items], object)
        words = np.concatenate([np.zeros(0, np.uint64), *(w for _, w in items)])
        sizes = np.array([len(w) for _, w in items], np.int64)
        firsts, lengths = np.cumsum(sizes) - sizes, np.minimum(sizes, window)
        self._searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            of_length = np.flatnonzero(lengths == length)
            windows = sizes[of_length] - length + 1
            starts = _runs(firsts[of_length], windows)
            names = words[starts]
            for k in range(1, length):
                names = mix(names) + words[starts + k]
            _, kept, pattern = np.unique(names, return_index=True, return_inverse=True)
            self._searches.append((length, PatternSearch(words, starts[kept], length), Owners(pattern, np.repeat(of_length, windows))))

    def find(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Whether each word is in an occurrence, and the items that occur in each text."""
        change, items = np.zeros(len(words.hashes) + 1, np.int64), [set() for _ in words.offsets[1:]]
        for length, search, owners in self._searches:
            starts, patterns = search.find(words.hashes, words.offsets)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + length, -1)
            texts = np.searchsorted(words.offsets, starts, "right") - 1
            for text, of_list in np.unique(np.stack([texts, owners.list_of[patterns]]), axis=1).T.tolist():
                items[text].update(self._names[owners.items(of_list)].tolist())
        return np.cumsum(change[:-1]) > 0, items


def _item_words(batches):
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column("text")):
            words = hash_words(data, offsets, LETTER_WORDS)
            yield [[words.hashes[a:b].tobytes() for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 13, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with what each row's whole text shares with the texts of ``benchmark``.

    Words are runs of digits, letters a to z and characters beyond ASCII, after A-Z are
    lower-cased.  Adds ``n_words``, ``n_hit`` (words inside an occurrence of a window),
    ``items`` (the ids of items with such windows, as sorted strings), ``hits`` (a bit
    for each word, lowest first) and ``contaminated``: whether a twentieth of the words
    or more are hit.  These replace columns of the same names.  Null and empty texts have
    no words; items without words or id find nothing.

    The benchmark is read in blocks of bounded size, each searched for in turn.  The rows are
    stored between them, so that no worker holds the index of more than one block.
    """
    items = add_columns(
        benchmark.select(F.col("item_id").cast("string").alias("name"), F.coalesce("text", F.lit("")).alias("text")).where("name is not null and text > ''"),
        "words binary", _joined(_item_words), drop=("text",),
    )
    total = items.agg(F.sum(F.length("words") / 8)).first()[0] or 0
    blocks = int(-(-total // BLOCK_WORDS)) or 1
    rows = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>"), "hits": F.lit(b"")})
    for k in range(blocks):
        found = items.where(F.pmod(F.xxhash64("name", "words"), F.lit(blocks)) == k).collect()
        search = docs.sparkSession.sparkContext.broadcast(ItemSearch([(r.name, np.frombuffer(r.words, np.uint64)) for r in found], window))
        drop = (text_col,) if k == blocks - 1 and not keep_text else ()
        rows = add_columns(rows, "n_words long, n_hit long, items array<string>, hits binary", _searched(search, text_col), drop)
        if k < blocks - 1:
            rows = materialize(rows)
            search.unpersist()
    return rows.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def _joined(parts):
    """Columns of a batch from those of its blocks of text."""

    def compute(batches):
        for batch in batches:
            found = [*parts([batch])]
            yield [sum((f[k] for f in found), []) for k in range(len(found[0]))] if found else [[]]

    return compute


def _searched(items, text_col: str):
    def compute(batches):
        search = items.value
        for batch in batches:
            earlier = zip(batch.column("items").to_pylist(), batch.column("hits").to_pylist(), strict=True)
            rows = []
            for _, data, offsets in text_blocks(batch.column(text_col)):
                words = hash_words(data, offsets, LETTER_WORDS)
                hit, found = search.find(words)
                for a, b, names in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), found, strict=True):
                    old_names, old_bits = next(earlier)
                    bits = np.packbits(hit[a:b], bitorder="little")
                    if old_bits:
                        bits |= np.frombuffer(old_bits, np.uint8)
                    rows.append((b - a, int(np.unpackbits(bits).sum()), sorted(names.union(old_names)), bits.tobytes()))
            yield [*map(list, zip(*rows, strict=True))] if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.binary())]

    return compute


def documents_benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """What each document shares with the benchmark, with a digest of the items."""
    docs, benchmark = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    found = find_benchmark_items(docs.select("doc_id", "text"), benchmark, keep_text=False)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
