"""Token ids of a corpus in directly addressable codes, stored as Parquet segments.

An id is split into chunks of eight bits, lowest first.  Each level holds one
chunk of every id that reaches it, a bitmap that says which of them continue, and
a directory of how many did before each block of the bitmap.  The rank of an id
among those that continue is its place in the next level, so any token is read
without decoding others.  Common ids are small and take one chunk.

A segment is one row: ``part`` and ``first_in_part`` place it in the corpus,
``ids`` and ``lengths`` list its documents, ``codes`` holds their tokens.
"""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from spokeflow.llm.tokens import shared_encoder, tokenizer_file
from spokeflow.session import output_path

#: Bytes of bitmap for each entry of the rank directory.
RANK_BYTES = 64
#: Tokens after which a segment is closed.
SEGMENT_TOKENS = 1 << 20

_ONES = np.array([bin(x).count("1") for x in range(256)], np.uint8)


def encode_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of an array of unsigned 32-bit integers."""
    levels, rest = [], ids
    while len(rest):
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        ones = np.concatenate([[0], np.cumsum(_ones_by_block(bitmap))])[:-1].astype("<u4")
        levels.append(struct.pack("<I", len(rest)) + (rest & 255).astype(np.uint8).tobytes() + bitmap.tobytes() + ones.tobytes())
        rest = rest[more] >> 8
    return struct.pack("<I", len(levels)) + b"".join(levels)


def _ones_by_block(bitmap: np.ndarray) -> np.ndarray:
    return np.add.reduceat(_ONES[bitmap].astype(np.int64), np.arange(0, len(bitmap), RANK_BYTES))


class TokenCodes:
    """Reads tokens of one segment's codes at any place."""

    def __init__(self, codes: bytes):
        (levels,), at = struct.unpack_from("<I", codes), 4
        self._levels = []
        for _ in range(levels):
            (n,), at = struct.unpack_from("<I", codes, at), at + 4
            parts = []
            for kind, size in ((np.uint8, n), (np.uint8, -(-n // 8)), (np.dtype("<u4"), -(-n // (8 * RANK_BYTES)))):
                parts.append(np.frombuffer(codes, kind, size, at))
                at += parts[-1].nbytes
            self._levels.append(parts)

    def __len__(self) -> int:
        return len(self._levels[0][0]) if self._levels else 0

    def _rank(self, level: int, i: int) -> int:
        """How many of a level's first i entries continue."""
        _, bitmap, ones = self._levels[level]
        byte, bit = divmod(i, 8)
        block = min(byte // RANK_BYTES, len(ones) - 1)
        rank = int(ones[block]) + int(_ONES[bitmap[block * RANK_BYTES : byte]].sum())
        return rank + (bin(int(bitmap[byte]) & (1 << bit) - 1).count("1") if bit else 0)

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            value |= int(chunks[i]) << 8 * level
            if not bitmap[i // 8] >> i % 8 & 1:
                break
            i = self._rank(level, i)
        return value

    def read(self, start: int, stop: int) -> np.ndarray:
        """Tokens start to stop, as unsigned 32-bit integers."""
        parts = []
        for level, (chunks, bitmap, _) in enumerate(self._levels):
            if start >= stop:
                break
            bits = np.unpackbits(bitmap[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start].astype(bool)
            parts.append((chunks[start:stop].astype("<u4"), bits))
            start, stop = self._rank(level, start), self._rank(level, stop)
        higher = np.zeros(0, "<u4")
        for low, more in reversed(parts):
            low[more] |= higher << 8
            higher = low
        return higher


def _segments(tokenizer: str, end_id: int, id_type: pa.DataType):
    def run(batches):
        encoder, part, done = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        names: list = []
        tokens: list[np.ndarray] = []

        def segment():
            nonlocal done
            ids = np.concatenate(tokens)
            row = [[part], [done], [list(names)], [[len(x) for x in tokens]], [encode_ids(ids)]]
            kinds = [pa.int32(), pa.int64(), pa.list_(id_type), pa.list_(pa.int64()), pa.binary()]
            done += len(ids)
            names.clear(), tokens.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds, strict=True)], names=["part", "first_in_part", "ids", "lengths", "codes"])

        size = 0
        for batch in batches:
            for name, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                names.append(name)
                tokens.append(np.append(ids, np.uint32(end_id)))
                size += len(tokens[-1])
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    size = 0
        if names:
            yield segment()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, append ``end_id`` to each, and write them in ascending order of id.

    A null text counts as empty.  Null ids come first; rows with equal ids keep
    an order by text.  Further columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = rows.schema["id"].dataType
    (
        rows.repartitionByRange(parts, "id").sortWithinPartitions("id", F.xxhash64("text"))
        .mapInArrow(_segments(tokenizer, end_id, to_arrow_type(kind)), f"part int, first_in_part long, ids array<{kind.simpleString()}>, lengths array<long>, codes binary")
        .write.option("compression", "zstd").parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """A row for each stored document: ``id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``tokens``, or ``ids_crc32`` instead of them if ``digest``."""
    table = spark.read.parquet(path)
    kind = table.schema["ids"].dataType.elementType
    totals = table.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")).orderBy("part").collect()
    before = dict(zip([r.part for r in totals], accumulate([r.n for r in totals], initial=0)))
    last, value_type = ("ids_crc32", pa.int64()) if digest else ("tokens", pa.list_(pa.int64()))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                codes = TokenCodes(row["codes"])
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                found = (codes.read(a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True))
                values = [zlib.crc32(x.tobytes()) if digest else x.astype(np.int64) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], to_arrow_type(kind)), pa.array(starts + before[row["part"]] + row["first_in_part"]), pa.array(row["lengths"], pa.int64()), pa.array(values, value_type)],
                    names=["id", "start", "n_tokens", last],
                )

    return table.mapInArrow(run, f"id {kind.simpleString()}, start long, n_tokens long, {last} {'long' if digest else 'array<long>'}")


def documents_token_store(spark: SparkSession, tables: str) -> DataFrame:
    """Write the tokens of all documents and return where each lies, with a checksum, from the files."""
    path = output_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_tokens(spark, path, digest=True).withColumnRenamed("id", "doc_id")
