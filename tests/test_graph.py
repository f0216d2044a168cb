"""Graph operators against brute-force answers on a small made-up graph."""

from __future__ import annotations

import numpy as np

from spokeflow.operators.graph import bfs_hops, connected_components, modularity_groups, pagerank

# A made-up route graph: two linked groups, a dangling node (5) and an
# isolated node (9).
EDGES = [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 1, 5), (3, 4, 1), (4, 5, 2), (6, 7, 4), (7, 6, 4), (7, 8, 1)]
NODES = [1, 2, 3, 4, 5, 6, 7, 8, 9]


def _frames(spark):
    nodes = spark.createDataFrame([(n,) for n in NODES], "id int")
    edges = spark.createDataFrame(EDGES, "src int, dst int, weight long")
    return nodes, edges


def _pagerank_exact():
    n = len(NODES)
    idx = {v: i for i, v in enumerate(NODES)}
    w = np.zeros((n, n))
    for s, d, x in EDGES:
        w[idx[s], idx[d]] += x
    out = w.sum(1)
    m = np.zeros((n, n))
    for i in range(n):
        m[i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    a = np.eye(n) - 0.85 * m.T
    return dict(zip(NODES, np.linalg.solve(a, np.full(n, 0.15 / n))))


def test_pagerank_matches_linear_solution(spark):
    exact = _pagerank_exact()
    got = {r.id: r.rank for r in pagerank(*_frames(spark)).collect()}
    assert set(got) == set(NODES)
    assert all(abs(got[v] - exact[v]) <= 1e-6 * exact[v] for v in NODES)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_and_hops(spark):
    nodes, edges = _frames(spark)
    comp = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 6, 8: 6, 9: 9}
    hops = {r.id: r.hops for r in bfs_hops(nodes, edges, 1).collect()}
    assert hops == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4}


def test_groups_keep_apart_what_is_not_linked(spark):
    labels = {r.id: r.label for r in modularity_groups(*_frames(spark)).collect()}
    assert labels[6] == labels[7] and labels[1] != labels[6] and labels[9] == 9
    nodes, edges = _frames(spark)
    assert {r.id: r.label for r in modularity_groups(nodes, edges.limit(0)).collect()} == {n: n for n in NODES}


def test_groups_of_many_stations_are_found_despite_a_hub(spark):
    """Three made-up groups of five to seven stations; one station also trades with all others."""
    r = np.random.default_rng(4)
    groups = [[*range(1, 6)], [*range(11, 17)], [*range(21, 28)]]
    everyone = [n for g in groups for n in g]
    edges = [(a, b, int(r.integers(20, 40)) if any(a in g and b in g for g in groups) else int(r.integers(1, 4))) for a in everyone for b in everyone if a != b]
    edges = [(a, b, w + 8 * (a == 1)) for a, b, w in edges]
    found = modularity_groups(spark.createDataFrame([(n,) for n in everyone], "id int"), spark.createDataFrame(edges, "src int, dst int, weight long"))
    assert {r.id: r.label for r in found.collect()} == {n: g[0] for g in groups for n in g}
