"""Packing of documents into training sequences of bounded length.

Best-fit decreasing: documents longer than a sequence are first cut into full
windows and a rest.  Then pieces are taken by falling length, and each goes into
the open window with the least room that still holds it.  A segment tree over the
room left, 0 to the window length, finds that window in a few steps.

Pieces are packed in groups of bounded size, many at once; a group leaves no more
than a few windows with room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from spokeflow.llm.tokens import shared_encoder, tokenizer_file
from spokeflow.session import materialize

#: Pieces that one task packs.
GROUP_PIECES = 20_000


class OpenWindows:
    """Windows with room, found by the least room that is enough."""

    def __init__(self, length: int):
        self._size = 1 << length.bit_length()
        self._count = [0] * (2 * self._size)
        self._windows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, room: int, by: int) -> None:
        i = room + self._size
        while i:
            self._count[i] += by
            i >>= 1

    def add(self, window: int, room: int) -> None:
        self._windows[room].append(window)
        self._change(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """(window, room) of the tightest window with the room needed, which is no longer open."""
        count, i = self._count, needed + self._size
        while not count[i]:  # up to the first subtree on the right that has a window
            while i & 1:
                i >>= 1
            if i == 0:
                return None
            i += 1
        while i < self._size:
            i = 2 * i if count[2 * i] else 2 * i + 1
        room = i - self._size
        self._change(room, -1)
        return self._windows[room].pop(), room


def best_fit(lengths: Iterable[int], length: int) -> Iterator[tuple[int, int]]:
    """(window, offset) for pieces given by falling length."""
    windows, used = OpenWindows(length), 0
    for n in lengths:
        window, room = windows.take(n) or (used, length)
        used += window == used
        yield window, length - room
        if room > n:
            windows.add(window, room - n)


def _pieces(tokenizer: str, end_id: int, length: int, keep_ids: bool, id_type: pa.DataType):
    def run(batches):
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            for name, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length].tobytes()
                    rows.append((name, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece if keep_ids else None))
            kinds = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return run


def _packed(length: int):
    def run(batches):
        batches = [b for b in batches if len(b)]
        if batches:
            table = pa.Table.from_batches(batches).sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
            window, offset = np.array([*best_fit(table["length"].to_pylist(), length)], np.int64).T
            first = TaskContext.get().partitionId() << 32
            yield from table.append_column("sequence_id", pa.array(window + first)).append_column("offset", pa.array(offset)).to_batches()

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Lay the tokens of all documents out in sequences of at most ``length`` tokens.

    ``end_id`` follows each document; a null text has only that.  Returns a row for
    each piece of a document: the id, ``start`` in the document, ``length``,
    ``ids_crc32`` of its little-endian 32-bit ids, ``doc_tokens``, ``ids`` (those bytes,
    if ``keep_ids``), ``sequence_id`` and ``offset`` there.  Rows with equal or null ids
    are documents of their own; further columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType
    columns = f"id {kind.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    pieces = materialize(rows.mapInArrow(_pieces(tokenizer, end_id, length, keep_ids, to_arrow_type(kind)), columns))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    packed = pieces.repartition(groups).mapInArrow(_packed(length), f"{columns}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col) if keep_ids else packed.drop("ids").withColumnRenamed("id", id_col)


def documents_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
