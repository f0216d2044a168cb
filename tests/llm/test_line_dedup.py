"""Dropping repeated lines of made-up documents against a plain loop."""

from collections import Counter

import pytest

from spokeflow.llm import line_dedup
from spokeflow.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, documents, least_length):
    keys = [[line.strip(SPACE).translate(LOWER) for line in (text or "").split("\n")] for _, text in rows]
    found = Counter(k for ks in keys for k in set(ks) if len(k) >= least_length)
    out = []
    for (name, text), ks in zip(rows, keys, strict=True):
        kept = [line for line, k in zip((text or "").split("\n"), ks, strict=True) if found[k] < documents]
        out.append((name, "\n".join(kept), len(ks), len(ks) - len(kept)))
    return sorted(out, key=repr)


ROWS = [
    (1, "Menu\nfirst story\n  MENU\t\n\nend"), (2, "menu \nsecond story"), (3, "\x0bmenu\r\nÄrger\nx"), (4, "ärger\nMenu\nX"), (5, "Ärger\n X \n"),
    (6, None), (7, ""), (8, "\n\n\n"), (None, "menu\nno id"), (9, "same\nsame\nsame"), (9, "same id\nmenu"), (9, "same id\nmenu"),
    (10, "\n".join(["menu", "only here"] * 20_000)), (11, "x" * 300_000 + "\nx"), (12, "menu"), (13, "\xa0menu\n x"),
]


@pytest.mark.parametrize("sent", [1_000_000, 1])
@pytest.mark.parametrize(("documents", "least_length"), [(3, 1), (2, 2), (1, 5)])
def test_equals_a_plain_loop(spark, monkeypatch, documents, least_length, sent):
    monkeypatch.setattr(line_dedup, "SENT_LINES", sent)
    docs = spark.createDataFrame([(i, t, "kept", "old") for i, t in ROWS], "doc_id long, text string, dropped string, n_lines string")
    found = drop_repeated_lines(docs, documents, least_length)
    assert found.columns == ["doc_id", "text", "dropped", "n_lines", "n_dropped"]
    assert {r.dropped for r in found.collect()} == {"kept"}
    assert sorted(map(tuple, found.drop("dropped").collect()), key=repr) == plain(ROWS, documents, least_length)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_registered_columns(spark, tmp_path):
    rows = [(i, f"story {i}\nshared") for i in range(10)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = line_dedup.documents_without_repeated_lines(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    assert {(r.n_lines, r.n_dropped) for r in found.collect()} == {(2, 1)}
