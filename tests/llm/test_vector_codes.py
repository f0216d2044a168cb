"""Vector codes of made-up vectors against plain loops."""

import hashlib
import math

import numpy as np
import pytest

from spokeflow.llm.vector_codes import NearestEntries, compress_vectors, embeddings_codes


def plain(rows, parts, entries, rounds, scale):
    good = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    good.sort()
    good = [(i, v) for i, v in good if len(v) == len(good[0][1])]
    cuts = [len(x) for x in np.array_split(range(len(good[0][1])), parts)]
    cuts = [(sum(cuts[:k]), sum(cuts[: k + 1])) for k in range(parts)]
    books = [[v[a:b] for _, v in good[:entries]] for a, b in cuts]

    def nearest(book, part):
        return min((sum((x - y) ** 2 for x, y in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for book, (a, b) in zip(books, cuts):
            own = [[] for _ in book]
            for _, v in good:
                own[nearest(book, v[a:b])[1]].append(v[a:b])
            for k, members in enumerate(own):
                if members:
                    book[k] = [sum(c) // len(members) for c in zip(*members)]
    out = []
    for i, v in good:
        found = [nearest(book, v[a:b]) for book, (a, b) in zip(books, cuts)]
        out.append((i, bytes(k for _, k in found), sum(d for d, _ in found)))
    return sorted(out), books


def made_up(n, size):
    r = np.random.default_rng(4)
    middles = r.normal(size=(5, size)) * 0.3
    rows = [(i, np.round(middles[i % 5] + r.normal(size=size) * 0.1, 2).tolist()) for i in range(n)]
    rows += [(n + i, rows[3][1]) for i in range(50)] + rows[:4]
    return rows + [(-1, None), (-2, []), (-3, [None] + [1.0] * (size - 1)), (-4, [math.nan] * size), (-5, [-math.inf] * size), (n + 99, [1.0])]


@pytest.mark.parametrize(("n", "size", "parts", "entries"), [(300, 16, 8, 16), (9, 16, 8, 16), (200, 10, 4, 3)])
def test_equals_plain_loops(spark, n, size, parts, entries):
    rows = made_up(n, size)
    vectors = spark.createDataFrame([(*r, "old", "kept") for r in rows], "vec_id long, embedding array<double>, code string, scale string")
    found, books = compress_vectors(vectors, parts, entries, 6, 4096)
    assert found.columns == ["vec_id", "scale", "code", "error"]
    codes, plain_books = plain(rows, parts, entries, 6, 4096)
    assert [b.tolist() for b in books] == plain_books
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in found.collect()) == codes


def test_cells_leave_out_entries_but_never_the_nearest():
    r = np.random.default_rng(5)
    entries, points = r.integers(-900, 900, (16, 8)), r.integers(-1000, 1000, (3000, 8))
    entries[9] = entries[2]
    book = NearestEntries(entries)
    apart = ((points[:, None] - entries) ** 2).sum(2)
    for _ in range(2):
        best, distance = book.find(points)
        assert (best == apart.argmin(1)).all() and (distance == apart.min(1)).all()
    assert np.mean([*book._known.values()]) < 0.9


def test_registered_columns(spark, tmp_path):
    rows = [(i, v, None if i % 3 == 0 else i % 3) for i, v in made_up(60, 16)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embeddings_codes(spark, str(tmp_path)).collect()
    floats = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v, _ in rows]
    codes, books = plain(floats, 8, 16, 6, 4096)
    assert sorted((r.vec_id, r.code, r.error) for r in found) == [(i, c.hex(), e) for i, c, e in codes]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in found} == {digest}
    labels = {i: label for i, _, label in rows}
    assert all(r.label_error == sum(e for i, _, e in codes if labels[i] == labels[r.vec_id]) for r in found)


def test_empty_table(spark):
    found, books = compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.collect() == [] and books == []
