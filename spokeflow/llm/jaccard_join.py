"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Size-aware heavy-light join.  The elements of all sets are put in one global
order, rare ones first.  Two sets that are similar enough share an element
among the first few of each, their prefixes, and two elements if the prefixes
are one longer.  So small sets are looked up by the pairs of elements of their
prefixes (fixed-size subsets), which few other sets share, and large sets scan
the inverted lists of single prefix elements, where pairs would be too many.
The size at which the one becomes dearer than the other follows from the sizes
of the sets and the lengths of the lists.

Groups of near copies make long lists.  Each list first links its members to one
of them only; after the verified links have been joined to components, only
members of different components that could still be similar are compared.  The
components are exact, without all the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from spokeflow.llm.text import SPACED_WORDS, hash_words, mix, shingle_sets, text_blocks
from spokeflow.operators.graph import connected_components
from spokeflow.session import materialize, output_path

#: Counters of element frequency.  More sets share a counter as data grow; the order stays valid.
COUNTER_BITS = 20
SLOT_BITS = 14
#: Bits for each set in the filter that says whose sets are needed, and the log of its bits at most
#: (128 MB).  A full filter lets other sets through, which the joins then drop.
BITS_PER_SET = 32
MOST_FILTER_BITS = 30
#: The log of the bits that one row of the filter has on its way to the driver.
PART_BITS = 20
#: Lists expected to be longer are split over several tasks.
LIST_ROWS = 100_000
#: Sets above this size are never looked up by pairs.
MOST_PAIRED = 64


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for first, data, offsets in text_blocks(batch.column("text")):
        yield first, list(shingle_sets(hash_words(data, offsets, SPACED_WORDS), width))


def _node(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _profile(width: int, id_type: pa.DataType):
    """Size and name of each document's set, and the task's counts of elements, in slots."""
    schema = pa.schema([("id", id_type), ("n", pa.int64()), ("node", pa.int64()), ("slot", pa.int32()), ("counts", pa.binary())])

    def run(batches):
        counts = np.zeros(1 << COUNTER_BITS, np.int32)
        for batch in batches:
            found = [s for _, sets in _sets(batch, width) for s in sets]
            for k in range(0, len(found), 512):
                counts += np.bincount(_counter(np.concatenate(found[k : k + 512])), minlength=len(counts)).astype(np.int32)
            nothing = [None] * len(found)
            columns = [batch.column("id"), [len(s) for s in found], [_node(s) if len(s) else None for s in found], nothing, nothing]
            yield pa.record_batch([pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, schema, strict=True)], schema=schema)
        slots = counts.reshape(-1, 1 << SLOT_BITS)
        full = [k for k in range(len(slots)) if slots[k].any()]
        nothing = [None] * len(full)
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip([nothing, nothing, nothing, full, [slots[k].tobytes() for k in full]], schema, strict=True)], schema=schema)

    return run


def _add_counts(batches):
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slot, counts in zip(batch.column("slot").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            totals[slot] = totals.get(slot, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
    yield pa.RecordBatch.from_pydict({"slot": pa.array(totals, pa.int32()), "counts": pa.array([x.tobytes() for x in totals.values()], pa.binary())})


def _prefix(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def paired_below(sizes: dict[int, int], list_length: float, percent: int) -> int:
    """The largest size of set to look up by pairs of elements, by the cost of all lookups.

    ``sizes`` has the number of sets of each size up to ``MOST_PAIRED * 2``.  A pair costs
    one row; a single element costs one row and the comparisons that its list brings.
    A set that is only a little smaller than the boundary is needed in the lists too.
    """

    def cost(bound: int) -> float:
        total = 0.0
        for n, count in sizes.items():
            p = _prefix(n, percent)
            total += count * ((n <= bound) * (p + 1) * p / 2 + (100 * n > percent * bound) * p * (1 + list_length))
        return total

    return min(range(MOST_PAIRED + 1), key=cost)


def _keys(width: int, percent: int, bound: int, counts):
    """The keys under which each set is looked up, with what remains of the set from there on.

    ``salt`` deals a list that is expected to be long over several tasks; others have -1.
    ``common`` is how frequent the elements of the set's prefix are.
    """
    names = ["key", "salt", "node", "n", "rest", "common"]

    def run(batches):
        frequency = counts.value
        usual = int(np.median(frequency))
        for batch in batches:
            for _, sets in _sets(batch, width):
                rows: list[tuple[np.ndarray, ...]] = []
                for s in sets:
                    n = len(s)
                    if not n:
                        continue
                    p, often = _prefix(n, percent), frequency[_counter(s)]
                    order = np.argsort(often, kind="stable")[: p + 1]
                    first, often = s[order], np.maximum(often[order] - usual, 0)
                    node, common = _node(s), int(1000 * np.log1p(often).mean())
                    if 100 * n > percent * bound:
                        rows.append((first[:p], often[:p], np.full(p, node), np.full(p, n), n - np.arange(p), np.full(p, common)))
                    if n <= bound and len(first) > 1:
                        i, j = np.triu_indices(len(first), 1)
                        rows.append((mix(first[i] + mix(first[j])), np.minimum(often[i], often[j]), np.full(len(i), node), np.full(len(i), n), n - i, np.full(len(i), common)))
                if rows:
                    key, often, node, n, rest, common = map(np.concatenate, zip(*rows, strict=True))
                    split = 1 + often // LIST_ROWS
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key.view(np.int64), np.where(split > 1, node % split, -1).astype(np.int32), node, *(x.astype(np.int32) for x in (n, rest, common)))], names=names)

    return run


def _filter_parts(part_bits: int):
    """The filter's bytes in parts, from the places of its bits; all places of a part are in one task."""

    def run(batches):
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            at = batch.column("at").to_numpy()
            for part in np.unique(at >> part_bits).tolist():
                bits = parts.setdefault(part, np.zeros(1 << part_bits - 3, np.uint8))
                inside = at[at >> part_bits == part] & (1 << part_bits) - 1
                np.bitwise_or.at(bits, inside >> 3, (1 << (inside & 7)).astype(np.uint8))
        yield pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int64()), "bits": pa.array([x.tobytes() for x in parts.values()], pa.binary())})

    return run


def _filter(needed: DataFrame) -> np.ndarray:
    """Bits, eight in each byte, that are set at the hashes ``h`` of ``needed``."""
    size = min(MOST_FILTER_BITS, max(PART_BITS, (BITS_PER_SET * needed.count()).bit_length()))
    bits = np.zeros((1 << size - PART_BITS, 1 << PART_BITS - 3), np.uint8)
    at = needed.select(F.col("h").bitwiseAND((1 << size) - 1).alias("at"))
    for row in at.repartition(F.shiftright("at", PART_BITS)).mapInArrow(_filter_parts(PART_BITS), "part long, bits binary").toLocalIterator():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _wanted_sets(width: int, bits):
    def run(batches):
        wanted = bits.value
        for batch in batches:
            at = batch.column("h").to_numpy() & 8 * len(wanted) - 1
            batch = batch.filter(pa.array((wanted[at >> 3] >> (at & 7) & 1).astype(bool)))
            for _, sets in _sets(batch, width):
                sets = [s for s in sets if len(s)]
                offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                shingles = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in sets], pa.int64()), shingles], names=["node", "shingles"])

    return run


def _similar(overlap, a, b, percent: int):
    """Whether sets of sizes a and b with this overlap, or at most this one, are or may be similar."""
    return overlap * F.lit(100 + percent) >= (a + b).cast("long") * F.lit(percent)


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, width: int = 5) -> DataFrame:
    """Groups of documents that are linked by similar sets of word n-grams.

    A document's set has the distinct runs of ``width`` words of the whole
    text, lower-cased (A-Z); a text with fewer words has one element, all of
    them.  Two documents are linked if 100 times the size of the intersection is
    at least ``percent`` times that of the union.  Returns a row for each row of
    ``docs``: the id, ``n_shingles`` and ``component_id``, the smallest id that
    links reach.  Documents with a null or empty text, or without words, have no
    element and only themselves; rows with equal ids and texts count as copies;
    a null id is not chosen for a group with other ids.  Further columns of
    ``docs`` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.xxhash64(id_col).alias("h"), F.col(text_col).alias("text"))
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = named.schema["id"].dataType
    path = output_path(spark, "jaccard-profile")
    named.mapInArrow(_profile(width, to_arrow_type(id_type)), f"id {id_type.simpleString()}, n long, node long, slot int, counts binary").write.parquet(path)
    profile = spark.read.parquet(path)

    counts = np.zeros((1 << COUNTER_BITS - SLOT_BITS, 1 << SLOT_BITS), np.int64)
    slots = profile.where("slot is not null").select("slot", "counts").repartition(len(counts), "slot")
    for row in slots.mapInArrow(_add_counts, "slot int, counts binary").toLocalIterator():
        counts[row.slot] = np.frombuffer(row.counts, np.int64)
    counts = counts.ravel()
    sizes = {r.n: r["count"] for r in profile.where(f"n between 1 and {2 * MOST_PAIRED}").groupBy("n").count().collect()}
    excess = np.maximum(counts - np.median(counts), 0).astype(float)
    bound = paired_below(sizes, float((excess**2).sum() / max(1, counts.sum())), percent)

    shared_counts = spark.sparkContext.broadcast(counts)
    rows = texts.select("text").mapInArrow(_keys(width, percent, bound, shared_counts), "key long, salt int, node long, n int, rest int, common int")
    # The text that a group was copied from has only elements that others have too, an edited
    # copy has some of its own: so the set with the most common prefix heads each list.
    of_list, of_key, member = Window.partitionBy("key", "salt"), Window.partitionBy("key"), F.struct("common", "node", "n", "rest")
    lists = _stored(
        rows.withColumns({"least": F.min("node").over(of_list), "most": F.max("node").over(of_list), "head": F.max(member).over(of_list)})
        .where("salt >= 0 or least < most")
        .select("key", "salt", "node", "n", "rest", "common", "head")
        .distinct(),
        "inverted-lists",
    )
    heads = lists.where("salt >= 0 and node = head.node").withColumn("head", F.max(member).over(of_key))
    first = (  # near copies share many keys; who shares fewer is compared now only if this may be the first of them
        lists.unionByName(heads).where("node != head.node")
        .withColumn("may", _similar(F.least("rest", "head.rest"), F.col("n"), F.col("head.n"), percent))
        .groupBy(F.col("head.node").alias("src"), F.col("node").alias("dst"))
        .agg(F.count(F.lit(1)).alias("keys"), F.max("n").alias("n"), F.max("may").alias("may"))
        .where(F.col("may") | (F.col("keys") * 3 * 100 > F.col("n") * (100 - percent))).select("src", "dst")
    )
    owners = profile.where("node is not null").groupBy("node").agg(F.min(F.xxhash64("id")).alias("h"))
    links = _verified(texts, _sharing_enough(first, lists, percent, bound), owners, width, percent)

    found = _stored(_components(links), "components")
    mixed = (
        lists.join(found, "node", "left").select("key", "node", "n", "rest", F.coalesce("component", "node").alias("component"))
        .withColumns({"least": F.min("component").over(of_key), "most": F.max("component").over(of_key)})
        .where("least < most").drop("least", "most")
    )
    a, b = mixed.alias("a"), mixed.alias("b")
    second = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component")) & _similar(F.least("a.rest", "b.rest"), F.col("a.n"), F.col("b.n"), percent))
        .select(F.least("a.node", "b.node").alias("src"), F.greatest("a.node", "b.node").alias("dst")).distinct()
    )
    links = links.unionByName(_verified(texts, _sharing_enough(second, lists, percent, bound), owners, width, percent))

    rows = (
        profile.where("slot is null").join(_components(links), "node", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("group"))
    )
    groups = rows.where("group is not null").groupBy("group").agg(F.min(id_col).alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return rows.join(groups.drop("rows"), "group", "left").select(id_col, "n_shingles", F.coalesce("first", id_col).alias("component_id"))


def _sharing_enough(pairs: DataFrame, lists: DataFrame, percent: int, bound: int) -> DataFrame:
    """Pairs that may be similar by the number of keys that they share.

    In the common order, the prefix of one of the two ends first.  What both have up to there is
    in both prefixes, so they share it as keys; beyond it lies only the rest of that set.  Small
    sets, which are looked up by pairs of elements, all stay.
    """
    keys = lists.groupBy("node").agg(F.collect_set("key").alias("keys"), F.max("n").cast("long").alias("n"))
    a, b = (keys.select(F.col("node").alias(c), F.col("keys").alias(f"{c}_keys"), F.col("n").alias(f"{c}_n")) for c in ("src", "dst"))
    shared = F.size(F.array_intersect("src_keys", "dst_keys"))
    rest = F.ceil(F.greatest("src_n", "dst_n") * percent / 100) - 1
    small = F.least("src_n", "dst_n") * 100 <= percent * bound
    return pairs.join(a, "src").join(b, "dst").where(small | _similar(shared + rest, F.col("src_n"), F.col("dst_n"), percent)).select("src", "dst")


def _components(links: DataFrame) -> DataFrame:
    """``node, component`` of all nodes with links."""
    nodes = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    return connected_components(nodes, links).withColumnRenamed("id", "node")


def _verified(texts: DataFrame, pairs: DataFrame, owners: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs whose sets are similar, by the sets themselves."""
    pairs = materialize(pairs)
    needed = materialize(pairs.select(F.col("src").alias("node")).union(pairs.select("dst")).distinct().join(owners, "node").select("h"))
    sets = texts.mapInArrow(_wanted_sets(width, texts.sparkSession.sparkContext.broadcast(_filter(needed))), "node long, shingles array<long>")
    left, right = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set")) for c in ("src", "dst"))
    both = F.size(F.array_intersect("src_set", "dst_set"))
    return materialize(
        pairs.join(left, "src").join(right, "dst").where(_similar(both, F.size("src_set"), F.size("dst_set"), percent)).select("src", "dst").distinct()
    )


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, width: int = 5) -> DataFrame:
    """``docs`` with one row of each group of similar documents: that of the smallest id.

    Of several rows with this id one stays.  Rows with a null id, or without words, are
    only removed if a similar document, or one of the same id and text, stays.
    """
    groups = materialize(jaccard_components(docs, id_col, text_col, percent, width))
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_gone")).distinct()
    again = groups.groupBy(F.col(id_col).alias("_again")).count().where("count > 1 and _again is not null").select("_again")
    names = docs.columns
    kept = docs.join(_stored(gone, "removed"), F.col(id_col) == F.col("_gone"), "left_anti")
    repeated = _stored(again, "repeated")
    once = kept.join(repeated, F.col(id_col) == F.col("_again"), "left_anti")
    order = Window.partitionBy(id_col, text_col).orderBy(F.lit(1))
    twice = kept.join(repeated, F.col(id_col) == F.col("_again"), "left_semi").withColumn("_row", F.row_number().over(order))
    return once.unionByName(twice.where("_row = 1").select(names))


def _stored(table: DataFrame, name: str) -> DataFrame:
    """The table from a file: its size is known, so Spark broadcasts it only while it is small."""
    path = output_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def documents_ngram_jaccard(spark: SparkSession, tables: str) -> DataFrame:
    """Components of all documents of a folder of tables, on five-word shingles and 0.75."""
    return jaccard_components(spark.read.parquet(f"{tables}/documents.parquet"))
