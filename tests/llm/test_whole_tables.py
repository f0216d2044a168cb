"""The functions that run over a folder of tables, on rows with nulls, empty texts and repeated values."""

import hashlib
import re
import zlib

import pytest
from tokenizers import Tokenizer

from spokeflow.llm import decontamination, html_text, jaccard_join, near_vectors, packing, quality, token_store, toxicity, url_filter, warc
from spokeflow.llm.tokens import tokenizer_file

SCORES = "doc_id bigint, held_out boolean, score double, predicted int"
COLUMNS = {
    jaccard_join.documents_ngram_jaccard: ("documents", "doc_id bigint, n_shingles bigint, component_id bigint"),
    decontamination.documents_benchmark_overlap: ("documents", "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"),
    token_store.documents_token_store: ("documents", "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"),
    toxicity.documents_toxicity: ("documents", SCORES),
    html_text.pages_main_text: ("pages", "page_id bigint, url string, text string, n_chars bigint"),
    warc.pages_archive: ("pages", "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"),
    near_vectors.embeddings_near_copies: ("embeddings", "vec_id bigint, n_links bigint, component_id bigint, kept boolean"),
    quality.documents_quality: ("documents", SCORES),
    url_filter.pages_url_verdicts: ("pages", "page_id bigint, host string, path string, rule string, verdict string"),
    packing.documents_packing: (None, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"),
}


def words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))


def overlap(text, items):
    """``n_words, n_hit`` and the items found, by looking at every place."""
    own, hit, found = words(text), set(), set()
    for name, item in items:
        width = min(13, len(item))
        for k in range(len(item) - width + 1 if item else 0):
            for at in range(len(own) - width + 1):
                if own[at] == item[k] and own[at : at + width] == item[k : k + width]:
                    hit.update(range(at, at + width))
                    found.add(str(name))
    return len(own), len(hit), ",".join(sorted(found))


@pytest.mark.parametrize("run", COLUMNS, ids=lambda f: f.__name__)
def test_rows_and_columns(spark, odd_dir, run):
    table, columns = COLUMNS[run]
    found = run(spark, odd_dir)
    assert ", ".join(f"{n} {t}" for n, t in found.dtypes[: columns.count(",") + 1]) == columns
    rows = found.collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    if table:
        assert len(rows) == spark.read.parquet(f"{odd_dir}/{table}.parquet").count()
    if columns == SCORES:
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    if run is decontamination.documents_benchmark_overlap:
        items = [(r.item_id, words(r.text)) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()]
        touched = [r for r in rows if r.n_hit][:15]
        assert touched
        for r in touched + rows[:15]:
            n, hit, names = overlap(docs[r.doc_id], items)
            assert (r.n_words, r.n_hit, r.items_sha256) == (n, hit, hashlib.sha256(names.encode()).hexdigest())
            assert r.contaminated == (hit > 0 and 20 * hit >= n)
    if run is token_store.documents_token_store:
        whole, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
        for r in sorted(rows):
            ids = [*whole.encode(docs[r.doc_id] or "", add_special_tokens=False).ids, 0]
            assert tuple(r)[1:4] == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
            start += len(ids)
    if run is url_filter.pages_url_verdicts:
        rules = {"net/": ("block", "net", "/"), "example.net/en/": ("allow", "example.net", "/en/"), "example.com/de/": ("block", "example.com", "/de/"), "org/fr/": ("allow", "org", "/fr/")}
        for r in rows:
            fits = [n for n, (_, host, path) in rules.items() if ("." + r.host).endswith("." + host) and r.path.startswith(path)]
            assert r.rule == max(fits, key=len, default=None) and (r.rule is None or r.verdict == rules[r.rule][0])
