"""The similarity join against a comparison of all pairs of small made-up tables."""

import random
import re

from spokeflow.llm import jaccard_join
from spokeflow.llm.jaccard_join import jaccard_components


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {}
    for g, (i, _) in zip(group, rows):
        ids[g] = min(x for x in (ids.get(g), i) if x is not None) if i is not None or g in ids else None
    return sorted(((i, len(s), ids[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


def made_up_documents(seed=5):
    """Random texts with copies, edited copies, chains of edits, a shared passage and odd rows."""
    r = random.Random(seed)
    word = lambda: "w" + str(r.randrange(3000))
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(60):
        words = [word() for _ in range(r.choice([1, 3, 5, 7, 9, 12, 20, 60, 200]))] + passage * (r.random() < 0.4)
        texts.append(" ".join(words))
        for _ in range(r.choice([0, 0, 1, 6])):
            words = list(words)
            for _ in range(r.choice([0, 1, 1, 2])):
                words[r.randrange(len(words))] = word()
            texts.append("  ".join(words).upper() if r.random() < 0.3 else " ".join(words))
    texts += [None, "", " \n", "é è", "É è", "a b c d", "a b c d", "A b c d", "x" * 100_000]
    r.shuffle(texts)
    ids = r.sample(range(10_000), len(texts))
    return [*zip(ids, texts), (ids[0], texts[0]), (None, texts[1])]


def test_components_equal_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, node string, n int")
    found = jaccard_components(docs).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows)


def test_a_filter_in_parts_or_too_small_loses_no_set(spark, monkeypatch):
    rows = made_up_documents(6)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "PART_BITS", 4)
    for most in (12, 5):
        monkeypatch.setattr(jaccard_join, "MOST_FILTER_BITS", most)
        assert sorted(map(tuple, jaccard_components(docs).collect()), key=str) == brute_force(rows)


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
