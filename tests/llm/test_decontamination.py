"""The search for benchmark passages against a comparison of all windows."""

import random
import re

from spokeflow.llm import decontamination
from spokeflow.llm.decontamination import find_benchmark_items


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    found, hit, w = set(), set(), words(text)
    for name, other in items:
        v = words(other)
        n = min(13, len(v))
        for k in range(len(v) - n + 1 if n and name is not None else 0):
            for i in range(len(w) - n + 1):
                if w[i : i + n] == v[k : k + n]:
                    found.add(str(name))
                    hit.update(range(i, i + n))
    return len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)


def test_equals_brute_force_in_one_and_several_blocks(spark, monkeypatch):
    r = random.Random(4)
    word = lambda: r.choice(["a", "b", "Ö", "x1", "the", *(f"w{i}" for i in range(60))])
    text = lambda n: "".join(word() + r.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [*((i, text(r.choice([14, 20, 30]))) for i in range(20)), (20, "w1 w2"), (21, "Ö"), (22, ""), (23, None), (None, "w3"), (2, text(15)), (24, "w5 w5 w5 w5"), (25, "w5 w5 w5 w5")]
    rows = [(i, text(r.choice([0, 3, 40, 700])) + (r.choice(items)[1] or "").upper() + " " + text(r.choice([0, 20]))) for i in range(60)]
    rows += [(60, None), (60, ""), (61, "w5 " * 3000), (None, items[0][1])]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(((i, *brute_force(t, items)) for i, t in rows), key=str)
    for size in (1_000_000, 150):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", size)
        found = find_benchmark_items(docs, benchmark).select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()
        assert sorted(map(tuple, found), key=str) == expected
    assert find_benchmark_items(docs.limit(0), benchmark).collect() == []
    assert not any(r.n_hit for r in find_benchmark_items(docs, benchmark.limit(0)).collect())
