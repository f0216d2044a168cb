"""Iterative graph operators on DataFrames of nodes and weighted edges.

Each round is a join of the current node values with the edge table and an
aggregate per node -- distributed work whose size is the edge table, never
the trip volume.  Rounds are chained lazily and the node table is
checkpointed to the shared checkpoint folder every few rounds, which cuts
the growing lineage and lets a run survive lost executors; convergence is
checked on that checkpointed table, so only one number per check reaches
the driver.

Node tables have a column ``id``; edge tables ``src``, ``dst``, ``weight``.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.session import materialize


def _max_abs_change(new: DataFrame, old: DataFrame, col: str) -> float:
    diff = new.select("id", F.col(col).alias("_n")).join(old.select("id", F.col(col).alias("_o")), "id")
    value = diff.agg(F.max(F.abs(F.col("_n") - F.col("_o")))).first()[0]
    return float(value or 0.0)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-11,
    check_every: int = 10,
) -> DataFrame:
    """Weighted PageRank; rank mass of nodes without out-edges is spread evenly.

    Solves ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + dangling/N)``
    by power iteration until the largest change per check is below ``tol``.
    Each round reads the previous ranks once: the transition table carries
    a zero-weight self edge for every node (so every node receives a row)
    and one edge to a NULL target from every node without out-edges (whose
    sum is the dangling mass).  Returns ``id, rank``.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    moves = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p"))
    keep = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("_p"))
    dangling = nodes.join(out, nodes.id == out.src, "left_anti").select(
        F.col("id").alias("src"), F.lit(None).cast(nodes.schema["id"].dataType).alias("dst"), F.lit(1.0).alias("_p")
    )
    transitions = materialize(moves.unionByName(keep).unionByName(dangling))
    ranks = materialize(nodes.select("id", F.lit(1.0 / n).alias("rank")))
    everything = Window.partitionBy()
    for i in count(1):
        inflow = ranks.join(transitions, ranks.id == transitions.src).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("_p")).alias("_in")
        )
        mass = F.max(F.when(F.col("dst").isNull(), F.col("_in"))).over(everything)
        nxt = inflow.select(
            F.col("dst").alias("id"),
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.col("_in") + F.coalesce(mass, F.lit(0.0)) / F.lit(float(n)))
            ).alias("rank"),
        ).where(F.col("id").isNotNull())
        if i % check_every == 0:
            nxt = materialize(nxt)
            done = _max_abs_change(nxt, ranks, "rank") < tol
            ranks = nxt
            if done:
                break
        else:
            ranks = nxt
    return ranks


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected components: each node gets the smallest id it can reach.

    Alternates two steps until the edges stay as they are: every node links its
    larger neighbours to the smallest node it knows, then its smaller ones.  The
    edges end as one star per component, after about as many rounds as the
    logarithm of the longest chain.  Returns ``id, component``.
    """
    known = materialize(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )
    state = _fingerprint(known)
    while state[0]:
        both = known.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            known.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(lowest, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        known = materialize(smaller.unionByName(lowest.select("hi", F.col("m").alias("lo"))).distinct())
        before, state = state, _fingerprint(known)
        if state == before:
            break
    return nodes.join(known, nodes.id == known.hi, "left").select("id", F.coalesce("lo", "id").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and two combined hashes of them, which tell whether a round changed any."""
    h = F.xxhash64("hi", "lo")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.shiftright(h, 24))).first())


def bfs_hops(nodes: DataFrame, edges: DataFrame, source: int) -> DataFrame:
    """Fewest directed edges from ``source`` to every reachable node: ``id, hops``."""
    reached = materialize(nodes.where(F.col("id") == source).select("id", F.lit(0).alias("hops")))
    frontier = reached
    for k in count(1):
        step = frontier.join(edges, frontier.id == edges.src).select(F.col("dst").alias("id")).distinct()
        new = materialize(step.join(reached, "id", "left_anti").withColumn("hops", F.lit(k)))
        if new.isEmpty():
            break
        reached = materialize(reached.unionByName(new))
        frontier = new
    return reached


def modularity_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Groups of nodes with more weight between them than their sizes predict: ``id, label``.

    Every node starts alone.  In each round, groups that gain most from each other merge:
    the gain is the share of all weight between two groups, less the product of their shares of all
    weight.  It ends when no merger gains anything.  The best merger of all is always
    mutual, so each round makes one at least.  A group is labelled by its smallest node.
    """
    both = edges.select("src", "dst", "weight").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    pairs = materialize(both.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight")))
    total = pairs.agg(F.sum("weight")).first()[0]
    labels = materialize(nodes.select("id", F.col("id").alias("label")))
    while total:
        shares = pairs.groupBy("src").agg((F.sum("weight") / total).alias("share"))
        gain = F.col("weight") / total - F.col("share") * F.col("other_share")
        gains = pairs.where("src <> dst").join(shares, "src").join(shares.select(F.col("src").alias("dst"), F.col("share").alias("other_share")), "dst")
        gains = gains.select("src", "dst", gain.alias("gain")).where("gain > 0")
        # Both sides of a pair rank it alike, so mutual choices are those found from either side.
        order = Window.partitionBy("src").orderBy(F.desc("gain"), F.least("src", "dst"), F.greatest("src", "dst"))
        chosen = gains.withColumn("rank", F.row_number().over(order)).where("rank = 1")
        merged = chosen.groupBy(F.greatest("src", "dst").alias("old"), F.least("src", "dst").alias("new")).count().where("count = 2").select("old", "new")
        merged = materialize(merged)
        if merged.isEmpty():
            break
        for end in ("src", "dst"):
            pairs = pairs.join(merged, F.col(end) == F.col("old"), "left").withColumn(end, F.coalesce("new", end)).drop("old", "new")
        pairs = materialize(pairs.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
        labels = materialize(labels.join(merged, F.col("label") == F.col("old"), "left").select("id", F.coalesce("new", "label").alias("label")))
    return labels
