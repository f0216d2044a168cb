"""The corpus pipeline on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    r = random.Random(6)
    text = lambda n: " ".join(f"w{r.randrange(5000)}" for _ in range(n))
    item = text(40)
    rows = [(i, text(80)) for i in range(400)]
    rows += [(1000 + i, text(60) + " grumf " + text(9)) for i in range(100)]  # an invented insult
    rows += [(2000 + i, text(60).replace(" ", " $$ ")) for i in range(100)]
    rows += [(3000, rows[0][1] + " more"), (3001, item + " " + text(30)), (3002, None), (5, rows[5][1]), (None, "no id at all")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i // 1000 != 2), int(i // 1000 == 1)) for i, _ in rows if i is not None and i < 3000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = [p.doc_id for p in pieces if p.start == 0]
    assert len(kept) == len(set(kept))
    kept = set(kept)
    assert len(kept & set(range(400))) >= 392 and 5 in kept and 0 in kept
    assert len(kept & set(range(1000, 3000))) <= 8
    assert not kept & {3000, 3001}


CLASHING = ("statistics", "score", "good", "toxic", "items", "hits", "n_words", "n_hit", "contaminated", "component_id", "n_shingles", "a b.c")


@pytest.mark.parametrize("number", range(4))
def test_stages_keep_columns_of_any_name_and_take_empty_tables(spark, tmp_path, number):
    rows = [(i, f"some plain words number {i} and {i * 7} more", "en") for i in range(40)] + [(90, None, None), (91, "", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").select("doc_id", *(F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING), "text", "lang")
    spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "a text of the benchmark")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stage = corpus_pipeline.STAGES[number][1]
    found = stage(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert all(r[f"{c}"] == f"{c}{r.doc_id}" for r in found.collect() for c in CLASHING)
    assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
