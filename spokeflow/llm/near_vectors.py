"""Near copies among embedding vectors, found by NN-descent.

A first neighbour graph comes from several random orders in which similar vectors
tend to stand close together; each vector is compared with those around it.  Then
neighbours of a common neighbour are compared, round after round, until the graph hardly
changes.  A group of near copies fills the lists of its members, which then lack the links
that lead to other groups.  So large groups that stand close together are compared whole,
and joined if any of their members link.  At the end the links of each member are counted
in its whole group.
The counts of some vectors are compared with a search of all rows.  Where near copies are
rare, that says little, so some vectors get a made-up partner just above the threshold, which
must be found too and is then taken out.  While too few links were found, more orders are added.

Equal vectors are one node, so copies add no work.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.llm.rows import add_columns
from spokeflow.operators.graph import connected_components
from spokeflow.session import materialize

NEIGHBOURS = 10
#: Pairs less similar than this lead to near copies no better than chance.
FLOOR = 0.8
#: Vectors that stand together in an order and are compared.
BLOCK = 128
#: Vectors whose links are also counted by a search of all rows, and the share to be found.
AUDITED, RECALL = 400, 0.97
#: Made-up partners of vectors that have no near copies, and the share of them to be found.
PLANTED, PLANTED_RECALL = 200, 0.95
#: Members of a group that one task compares with as many others.
GROUP_BLOCK = 1000

_EDGE = "src long, dst long, similarity double"


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, length // 8)


def _units(vector_col: str):
    """Vectors of length one as bytes; null for those that have no direction."""

    def unit(values: np.ndarray | None) -> bytes | None:
        if values is None or not len(values) or not np.isfinite(values).all() or not values.any():
            return None
        values = values / np.abs(values).max()
        return (values / np.sqrt(values @ values) + 0.0).tobytes()

    def compute(batches):
        for batch in batches:
            column = batch.column(vector_col)
            yield [[unit(None if v is None else np.array(v, np.float64)) for v in column.to_pylist()]]

    return compute


def _edges(nodes: np.ndarray, others: np.ndarray, similar: np.ndarray, threshold: float) -> pa.RecordBatch:
    """The best neighbours of each node, and those of smallest id that it links with."""
    similar = np.where(nodes[:, None] == others[None, :], -2, similar)
    k = min(NEIGHBOURS, similar.shape[1])
    best = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    low = np.where(similar >= threshold, others[None, :], np.iinfo(np.int64).max).argmin(1)[:, None]
    columns = np.concatenate([best, low], axis=1)
    rows = np.repeat(np.arange(len(nodes)), columns.shape[1])
    columns = columns.ravel()
    good = similar[rows, columns] >= FLOOR
    return pa.RecordBatch.from_arrays([pa.array(nodes[rows[good]]), pa.array(others[columns[good]]), pa.array(similar[rows[good], columns[good]])], names=["src", "dst", "similarity"])


def _ordered(nodes: DataFrame, count: int, orders: int, seed: int) -> DataFrame:
    """Each node in several orders, by the side of random planes it lies on."""
    bits = max(1, math.ceil(math.log2(max(2, count / BLOCK))))

    def run(batches):
        for batch in batches:
            lengths = np.array([len(u) for u in batch.column("unit").to_pylist()])
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                x = _matrix(part.column("unit"), int(length))
                for k in range(orders):
                    sides = x @ np.random.default_rng([seed, k, int(length)]).normal(size=(x.shape[1], bits + 1))
                    place = ((sides[:, :bits] > 0) @ (1 << np.arange(bits))).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), k)), pa.array(np.full(len(x), length)), pa.array(place), pa.array(sides[:, bits]), part.column("node"), part.column("unit")], names=["order", "size", "place", "along", "node", "unit"])

    return nodes.select("node", "unit").mapInArrow(run, "order long, size long, place long, along double, node long, unit binary")


def _edges_both_ways(threshold: float):
    def find(nodes: np.ndarray, others: np.ndarray, similar: np.ndarray):
        found = _edges(nodes, others, similar, threshold)
        yield found
        yield pa.RecordBatch.from_arrays([found.column("dst"), found.column("src"), found.column("similarity")], names=["src", "dst", "similarity"])

    return find


def _close_groups(threshold: float):
    """Pairs of groups with similar members, and whether those link."""

    def find(groups: np.ndarray, others: np.ndarray, similar: np.ndarray):
        rows, columns = np.nonzero((similar >= FLOOR) & (groups[:, None] != others[None, :]))
        a, b = groups[rows], others[columns]
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b), similar[rows, columns] >= threshold], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs.T], names=["a", "b", "linked"])

    return find


def _compare_close(nodes: DataFrame, count: int, seed: int, threshold: float, find, schema: str) -> DataFrame:
    """What ``find`` gives for nodes that stand close together in one of several orders.

    There are enough orders for 98 % of the pairs at the threshold to meet in one.
    """
    together = (1 - math.acos(threshold) / math.pi) ** math.ceil(math.log2(max(2, count / BLOCK)))  # on one side of all planes
    orders = max(2, math.ceil(math.log(0.02) / math.log(1 - together)))

    def run(batches):
        held = None
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                lengths = np.array([len(u) for u in part.column("unit").to_pylist()])
                for length in np.unique(lengths):
                    own = part.filter(pa.array(lengths == length))
                    nodes, x = own.column("node").to_numpy(), _matrix(own.column("unit"), int(length))
                    others, y = nodes, x
                    if held and held[1].shape[1] == x.shape[1]:
                        others, y = np.concatenate([held[0], nodes]), np.concatenate([held[1], x])
                    yield from find(nodes, others, x @ y.T)
                    held = nodes, x

    close = _ordered(nodes, count, orders, seed).repartitionByRange("order", "size", "place", "along").sortWithinPartitions("order", "size", "place", "along")
    return close.select("node", "unit").mapInArrow(run, schema)


def _best(edges: DataFrame, threshold: float) -> DataFrame:
    """The neighbour list of each node, from all edges found for it."""
    of_node = Window.partitionBy("src")
    ranked = edges.groupBy("src", "dst").agg(F.max("similarity").alias("similarity")).withColumns({
        "by_similarity": F.row_number().over(of_node.orderBy(F.desc("similarity"), "dst")),
        "by_id": F.row_number().over(of_node.orderBy(F.col("similarity") < threshold, "dst")),
    })
    return ranked.where(f"by_similarity <= {NEIGHBOURS} or by_id <= 2 and similarity >= {threshold}").select("src", "dst", "similarity")


def _refined(edges: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Compare neighbours of common neighbours until fewer than a hundredth of the edges are new."""

    def compare(table: pa.Table) -> pa.Table:
        members, x = table["dst"].to_numpy(), _matrix(table["unit"], len(table["unit"][0].as_py()))
        return pa.Table.from_batches([_edges(members, members, x @ x.T, threshold)])

    while True:
        around = edges.join(nodes.select(F.col("node").alias("dst"), "unit"), "dst")
        itself = edges.select("src").distinct().join(nodes, F.col("src") == F.col("node")).select(F.col("node").alias("dst"), "src", "unit")
        found = around.select("dst", "src", "unit").union(itself).groupBy("src").applyInArrow(compare, _EDGE)
        refined = materialize(_best(edges.unionByName(found), threshold))
        new = refined.join(edges, ["src", "dst"], "left_anti").count()
        edges = refined
        if 100 * new <= refined.count():
            return edges


def _joined(nodes: DataFrame, groups: DataFrame, threshold: float, seed: int) -> DataFrame:
    """``groups``, with those made one that a link leads across.

    Only between groups with more members than a list holds can a found link be in no list.
    """
    large = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where(f"size > {NEIGHBOURS}")
    large = materialize(large.select("component", F.ceil(F.col("size") / GROUP_BLOCK).alias("blocks")))
    members = materialize(groups.join(large, "component").join(nodes, "node").select("component", "blocks", "node", "unit"))
    grouped = members.select(F.col("component").alias("node"), "unit")
    close = _compare_close(grouped, members.count(), seed, threshold, _close_groups(threshold), "a long, b long, linked long")
    close = materialize(close.groupBy("a", "b").agg(F.max("linked").alias("linked")))

    blocks = [large.select(F.col("component").alias(k), F.col("blocks").alias(f"blocks_{k}")) for k in "ab"]
    pairs = close.where("linked = 0").join(blocks[0], "a").join(blocks[1], "b")
    sides = pairs.select("a", "b", F.col("a").alias("component"), F.col("blocks_b").alias("others")).union(pairs.select("a", "b", "b", "blocks_a"))
    dealt = members.join(sides, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1))).withColumn("first", F.col("component") == F.col("a"))
    dealt = dealt.select("a", "b", F.when(F.col("first"), F.col("own")).otherwise(F.col("other")).alias("i"), F.when(F.col("first"), F.col("other")).otherwise(F.col("own")).alias("j"), "first", "unit")

    def compare(table: pa.Table) -> pa.Table:
        x, first = _matrix(table["unit"], len(table["unit"][0].as_py())), table["first"].to_numpy()
        return table.select(["a", "b"]).slice(0, int((x[first] @ x[~first].T >= threshold).any()))

    links = close.where("linked = 1").select("a", "b").union(dealt.groupBy("a", "b", "i", "j").applyInArrow(compare, "a long, b long"))
    whole = connected_components(large.select(F.col("component").alias("id")), links.toDF("src", "dst")).toDF("component", "whole")
    return groups.join(whole, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))


def _count_links(nodes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``node, links``: the vectors of its group that each node links with, itself and copies included.

    A vector close enough to the middle of its group links with all others, by the angles
    between them.  Only the rest are compared with each other, in blocks.
    """
    members = nodes.join(groups, "node")
    parts = members.select("component", "copies", F.posexplode("vector").alias("at", "x")).groupBy("component", "at").agg(F.sum("x").alias("x"))
    middle = parts.groupBy("component").agg(F.array_sort(F.collect_list(F.struct("at", "x"))).alias("middle"), F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("norm"))
    dot = F.aggregate(F.zip_with("vector", "middle", lambda a, b: a * b["x"]), F.lit(0.0), lambda a, b: a + b)
    angled = members.join(middle, "component").withColumn("angle", F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(dot / F.nullif("norm", F.lit(0.0)), F.lit(-1.0))))))
    angled = materialize(angled.select("component", "node", "unit", "copies", "angle"))
    widest = angled.groupBy("component").agg(F.max("angle").alias("widest"), F.sum("copies").alias("all"))
    angled = angled.join(widest, "component").withColumn("sure", F.col("angle") + F.col("widest") < math.acos(threshold) - 1e-6)
    loose = angled.where("not sure")
    blocks = loose.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / GROUP_BLOCK).alias("blocks"), F.sum("copies").alias("compared"))
    dealt = loose.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "node", "unit", "copies", (F.col("all") - F.col("compared")).alias("sure"), "other")

    def compare(table: pa.Table) -> pa.Table:
        x, own, copies = _matrix(table["unit"], len(table["unit"][0].as_py())), table["own"].to_numpy(), table["copies"].to_numpy()
        apart = table["a"][0].as_py() != table["b"][0].as_py()
        linked = (x @ x.T >= threshold) | np.eye(len(x), dtype=bool)
        if apart:
            linked &= own[:, None] != own[None, :]
        first = np.where(table["other"].to_numpy() == 0, table["sure"].to_numpy(), 0)  # what is sure counts once
        return pa.table({"node": table["node"], "links": pa.array(linked @ copies + first)})

    compared = dealt.groupBy("component", "a", "b").applyInArrow(compare, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    return angled.where("sure").select("node", F.col("all").alias("links")).unionByName(compared)


def _recall(nodes: DataFrame, links: DataFrame, threshold: float) -> float:
    """Share of the links of some vectors, chosen by hash, that were found."""
    chosen = nodes.orderBy(F.xxhash64("node", F.lit(1))).limit(AUDITED).join(links, "node", "left").select("node", "unit", F.coalesce("links", "copies").alias("links")).collect()
    queries = {}
    for r in chosen:
        queries.setdefault(len(r.unit), []).append(r)

    def run(batches):
        for batch in batches:
            lengths = np.array([len(u) for u in batch.column("unit").to_pylist()])
            for length, rows in queries.items():
                part = batch.filter(pa.array(lengths == length))
                linked = np.frombuffer(b"".join(r.unit for r in rows), np.float64).reshape(len(rows), -1) @ _matrix(part.column("unit"), length).T >= threshold
                yield pa.RecordBatch.from_arrays([pa.array([r.node for r in rows], pa.int64()), pa.array(linked @ part.column("copies").to_numpy())], names=["node", "links"])

    true = {r.node: r.links for r in nodes.select("unit", "copies").mapInArrow(run, "node long, links long").groupBy("node").agg(F.sum("links").alias("links")).collect()}
    shares = [min(1.0, r.links / true[r.node]) for r in chosen if true[r.node] > 1]
    return sum(shares) / len(shares) if shares else 1.0


def _partners(nodes: DataFrame, threshold: float) -> DataFrame:
    """``origin, unit, node``: vectors just above the threshold from some, chosen by hash."""
    chosen = nodes.orderBy(F.xxhash64("node", F.lit(2))).limit(PLANTED).select("node", "unit").collect()
    cosine, rows = threshold + (1 - threshold) / 50, []
    for r in chosen:
        unit = np.frombuffer(r.unit, np.float64)
        across = np.random.default_rng([r.node % 2**32, 1]).normal(size=len(unit))
        across -= across @ unit * unit
        if np.linalg.norm(across) > 1e-6:  # a vector of one number has none beside it
            partner = cosine * unit + math.sqrt(1 - cosine * cosine) * across / np.linalg.norm(across)
            rows.append((r.node, (partner / np.linalg.norm(partner)).tobytes()))
    return nodes.sparkSession.createDataFrame(rows, "origin long, unit binary").withColumn("node", F.xxhash64("unit"))


def _found_partners(edges: DataFrame, origins: dict[int, int], threshold: float) -> tuple[set[int], set[int]]:
    """Partners linked with their origin, and those whose origin has links of its own."""
    own = edges.where(F.col("src").isin(*origins.values()) & (F.col("similarity") >= threshold)).select("src", "dst").collect()  # a list for each
    partner = {origin: p for p, origin in origins.items()}
    return {partner[r.src] for r in own if r.dst == partner[r.src]}, {partner[r.src] for r in own if r.dst not in origins}


def near_copies(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Links between vectors whose cosine is at least ``threshold``, in double precision.

    Returns a row for each row of ``vectors``: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id that links reach) and ``kept``, whether that is
    the row's own.  Vectors that are null, empty or zero, or that hold a null, infinite or undefined
    number, link with nothing, and vectors of different lengths not with each other.  Rows
    with equal ids count as rows of their own.  Further columns are ignored.
    """
    rows = add_columns(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")), "unit binary", _units("vector"))
    rows = materialize(rows.withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("unit"))))
    nodes = materialize(rows.where("node is not null").groupBy("node").agg(F.first("unit").alias("unit"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    nodes = nodes.withColumn("vector", F.transform("vector", lambda x: x / length))
    count = nodes.count()

    partners = materialize(_partners(nodes, threshold))
    origins = {r.node: r.origin for r in partners.select("node", "origin").collect()}
    searched = nodes.select("node", "unit").union(partners.select("node", "unit"))
    edges, groups, seed, done, met, accompanied = None, None, 0, False, set(), set()
    while not done:
        found = _compare_close(searched, count, seed, threshold, _edges_both_ways(threshold), _EDGE)
        edges = materialize(_best(found if edges is None else edges.unionByName(found), threshold))
        if origins:
            linked, others = _found_partners(edges, origins, threshold)
            met, accompanied = met | linked, accompanied | others
            edges = edges.where(~F.col("src").isin(*origins) & ~F.col("dst").isin(*origins))
        edges = _refined(edges, nodes, threshold)
        linked = edges.where(F.col("similarity") >= threshold).select("src", "dst")
        if groups is not None:
            linked = linked.union(groups.select("node", "component"))
        members = linked.select(F.col("src").alias("id")).union(linked.select("dst")).distinct()
        groups = materialize(connected_components(members, linked).withColumnRenamed("id", "node"))
        groups = materialize(_joined(nodes, groups, threshold, seed))
        links = materialize(_count_links(nodes, groups, threshold))
        alone = origins.keys() - accompanied
        done = len(met & alone) >= PLANTED_RECALL * len(alone) and _recall(nodes, links, threshold) >= RECALL
        seed += 1

    found = rows.select("id", "node").join(groups, "node", "left").join(links, "node", "left").join(nodes.select("node", "copies"), "node", "left")
    found = found.withColumn("group", F.coalesce("component", "node"))
    first = found.where("group is not null").groupBy("group").agg(F.min("id").alias("first"))
    component = F.coalesce("first", "id")
    return found.join(first, "group", "left").select(
        F.col("id").alias(id_col), (F.coalesce("links", "copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def embeddings_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Links among all embeddings with a cosine of 0.95 or more."""
    return near_copies(spark.read.parquet(f"{tables}/embeddings.parquet"))
