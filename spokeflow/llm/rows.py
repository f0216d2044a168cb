"""Adding columns to every row of a table by a function over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def add_columns(docs: DataFrame, schema: str, compute: Callable[[Iterator[pa.RecordBatch]], Iterable[list]], drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the columns of ``schema``, which replace those of the same names.

    ``compute`` gets the batches of a task and gives a list of columns for each.
    Columns named in ``drop`` are given to it but not returned.
    """
    new = StructType.fromDDL(schema)
    gone = {n.lower() for n in (*new.names, *drop)}
    kept = [f.name for f in docs.schema if f.name.lower() not in gone]
    out = StructType([*(docs.schema[n] for n in kept), *new])
    types = to_arrow_schema(out)

    def run(batches):
        held = []

        def noted():
            for batch in batches:
                held.append(batch)
                yield batch

        for columns in compute(noted()):
            batch = held.pop()
            old = [batch.column(n) for n in kept]
            found = [c if isinstance(c, pa.Array) else pa.array(c, types.field(len(kept) + k).type) for k, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([*old, *found], schema=pa.schema([pa.field(f.name, c.type) for f, c in zip(types, [*old, *found], strict=True)]))

    return docs.mapInArrow(run, out)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Documents to learn from, with their ``label``: at most ``per_class`` of each, by a hash of the id.

    Takes none that is held out, and none whose labels are missing or disagree.
    """
    known = (
        labels.where(~held_out()).groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other and doc_id is not null").drop("other")
    )
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sample = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for v in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(sample[0].union(sample[1])), "doc_id")
