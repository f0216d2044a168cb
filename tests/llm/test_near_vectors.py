"""Near copies of made-up vectors against a comparison of all pairs."""

import numpy as np

from spokeflow.llm import near_vectors
from spokeflow.llm.near_vectors import near_copies


def brute_force(rows, threshold=0.95):
    good = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    scaled = {i: np.array(rows[i][1]) / max(map(abs, rows[i][1])) for i in good}
    units = {i: v / np.linalg.norm(v) for i, v in scaled.items()}
    links = {i: {j for j in good if j != i and len(units[i]) == len(units[j]) and units[i] @ units[j] >= threshold} for i in good}
    out = []
    for i, (name, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        first = min(rows[j][0] for j in seen)
        out.append((name, len(links.get(i, ())), first, name == first))
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "GROUP_BLOCK", 16)
    r = np.random.default_rng(3)
    rows = []
    for size, spread in [(1, 0)] * 150 + [(2, 0.02), (3, 0.03)] * 20 + [(90, 0.01), (70, 0.028), (40, 0.035)]:
        base = r.normal(size=24)
        rows += [(base / np.linalg.norm(base) + r.normal(size=24) * spread).tolist() for _ in range(size)]
    chain = [[float(np.cos(k * 0.3)), float(np.sin(k * 0.3))] for k in range(9)]
    rows += [*rows[:5], *[rows[-1]] * 30, *chain, None, [], [0.0] * 24, [float("nan")] * 24, [None, 1.0], [float("inf"), 1.0], [1e200, 1e200]]
    names = r.permutation(len(rows)).tolist()
    names[3] = names[4]
    rows = [*zip(names, rows, strict=True)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, node int")
    assert sorted(map(tuple, near_copies(vectors).collect())) == brute_force(rows)
    assert near_copies(vectors.limit(0)).collect() == []


def test_few_links_join_dense_groups(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "GROUP_BLOCK", 100)
    r = np.random.default_rng(5)
    rows = []
    for _ in range(4):
        a, b = np.linalg.qr(r.normal(size=(24, 2)))[0].T
        for angle in (0, 0.42):
            rows += [(np.cos(angle) * a + np.sin(angle) * b + r.normal(size=24) * 0.03).tolist() for _ in range(300)]
    rows = [*enumerate(rows)]
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    across = [int((units[k : k + 300] @ units[k + 300 : k + 600].T >= 0.95).sum()) for k in range(0, 2400, 600)]
    assert all(0 < n < 100 for n in across), across
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, near_copies(vectors).collect())) == brute_force(rows)


def test_few_isolated_pairs_are_found_too(spark, monkeypatch):
    """One pair in a hundred vectors: those audited seldom have a link, so made-up partners decide when to stop."""
    monkeypatch.setattr(near_vectors, "BLOCK", 8)
    monkeypatch.setattr(near_vectors, "AUDITED", 1)
    r = np.random.default_rng(6)
    rows = []
    for k in range(3000):
        base = r.normal(size=32)
        base /= np.linalg.norm(base)
        rows.append(base.tolist())
        if k % 100 == 0:
            across = r.normal(size=32)
            across -= across @ base * base
            rows.append((0.952 * base + (1 - 0.952**2) ** 0.5 * across / np.linalg.norm(across)).tolist())
    vectors = spark.createDataFrame([*enumerate(rows)], "vec_id long, embedding array<double>")
    found = {x[0] for x in near_copies(vectors).collect() if x.n_links}
    expected = {x[0] for x in brute_force([*enumerate(rows)]) if x[1]}
    assert found <= expected and len(found) >= 0.9 * len(expected) == 54
