"""The classifiers on made-up documents: accuracy on held-out ones, and odd rows."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from spokeflow.llm.quality import fit_quality, score_quality
from spokeflow.llm.toxicity import best_threshold, fit_toxicity, score_toxicity


def made_up_corpus(spark):
    """Documents in two languages; some have an insult (invented words), some are shouted or full of symbols."""
    r = random.Random(8)
    rows, labels = [], []
    for i in range(1500):
        toxic, good, lang = r.random() < 0.2, r.random() < 0.7, r.choice(["aa", "bb"])
        words = [r.choice("kltmn") + str(r.randrange(400)) for _ in range(r.choice([4, 30, 300]))]
        if toxic:
            words[r.randrange(len(words))] = r.choice(["grumf", "zwock", "blarg"]) + lang
        text = " ".join(words)
        rows.append((i, text if good else r.choice([text.upper() + "!!", text.replace(" ", " $$ ")]), lang, "old"))
        labels.append((i, int(good), int(toxic)))
    labels += [(3, None, None), (None, 1, 1), (9999, 0, 1)]
    docs = spark.createDataFrame([*rows, (2000, None, "aa", ""), (2001, "", None, ""), (None, "x " * 50_000, "cc", "")], "doc_id long, text string, lang string, score string")
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def check(scored, decided, labels, label):
    rows = scored.select("doc_id", "score", F.col(decided).alias("found")).collect()
    true = {r.doc_id: r[label] for r in labels.where("doc_id < 1500").dropna().collect()}
    out = [r for r in rows if r.doc_id in true and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert len(rows) == 1503 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.found == bool(true[r.doc_id]) for r in out]) > 0.95


def test_toxicity(spark):
    docs, labels = made_up_corpus(spark)
    model = fit_toxicity(docs, labels)
    check(score_toxicity(docs, model), "toxic", labels, "toxic")
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).count() == 1503
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).collect() == []


def test_quality(spark):
    docs, labels = made_up_corpus(spark)
    check(score_quality(docs, fit_quality(docs, labels)), "good", labels, "quality")
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).count() == 1503
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).collect() == []


def test_best_threshold():
    assert best_threshold(np.array([0.1, 0.2, 0.8, 0.9]), np.array([0, 0, 1, 1])) == 0.5
