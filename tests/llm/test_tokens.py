"""Token storage and packing against plain encoding of the same texts."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spokeflow.llm.packing import best_fit, pack_documents
from spokeflow.llm.token_store import TokenCodes, encode_ids, read_tokens, write_tokens
from spokeflow.llm.tokens import TextEncoder, tokenizer_file
from spokeflow.session import output_path

ODD_TEXTS = ["a  b\n\n c", " x ", "<|endoftext|> a<|endoftext|>  ", "\x1c!\x1d a　 b\xa0\xa0 c", "don't 've  'll\t\n", "É́ é ́ x. y,z. A.", "", None, "ΑΣ ΑΣ. Σ", " \n\n "]


def made_up_texts(n=150):
    r = random.Random(3)
    words = ["".join(r.choice("abcdeéßxyz'.,19") for _ in range(r.randrange(1, 9))) for _ in range(900)]
    return [*ODD_TEXTS, *("".join(r.choice(words) + r.choice([" ", " ", ". ", "\n", "  "]) for _ in range(r.choice([1, 9, 200, 900]))) for _ in range(n)), "long " * 9000]


def test_ids_equal_whole_text_encoding():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        whole, encoder = Tokenizer.from_file(tokenizer_file(name)), TextEncoder(tokenizer_file(name), most=50)
        for text, ids in zip(made_up_texts(), encoder.encode(made_up_texts()), strict=True):
            assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_codes_give_any_token():
    r = np.random.default_rng(1)
    ids = np.concatenate([r.integers(0, 60_000, 5000), r.integers(0, 200, 3000), [0, 255, 256, 65535, 65536, 2**32 - 1]]).astype(np.uint32)
    codes = TokenCodes(encode_ids(ids))
    assert [codes[i] for i in range(len(codes))] == ids.tolist()
    for a, b in ((0, len(ids)), (17, 18), (500, 4999), (7, 7), (8005, 8006)):
        assert codes.read(a, b).tolist() == ids[a:b].tolist()
    assert len(TokenCodes(encode_ids(ids[:0]))) == 0


def test_store_round_trip_in_order_of_id(spark):
    texts = made_up_texts()
    rows = [*zip(random.Random(1).sample(range(999), len(texts)), texts), (5000, "twice"), (5000, "twice")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int")
    path, whole = output_path(spark, "tokens"), Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    write_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"))
    found = read_tokens(spark, path).orderBy("start").collect()
    expected, start = [], 0
    for i, t in sorted(rows, key=lambda x: x[0]):
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), ids))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
    empty = output_path(spark, "tokens")
    write_tokens(docs.limit(0), empty, tokenizer_file("byte_bpe_50k.json"))
    assert read_tokens(spark, empty, digest=True).collect() == []


def test_best_fit_equals_search_of_all_windows():
    r = random.Random(2)
    lengths = sorted((r.randrange(1, 101) for _ in range(600)), reverse=True)
    windows = []
    for n, (window, offset) in zip(lengths, best_fit(lengths, 100), strict=True):
        least = min((100 - w for w in windows if 100 - w >= n), default=100)
        assert offset == 100 - least
        windows += [0] * (window == len(windows))
        assert windows[window] == offset
        windows[window] += n


def test_packing_places_every_token_once(spark):
    rows = [*enumerate(made_up_texts()), (3, "twice"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int")
    found = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), length=256, keep_ids=True).collect()
    whole = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in found:
        assert p.ids_crc32 == zlib.crc32(p.ids) and len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    for i, t in rows:
        if i != 3:
            assert sum((x for _, x in sorted(documents[i])), []) == [*whole.encode(t or "", add_special_tokens=False).ids, 1]
    assert sum(p.length for p in found) >= 0.98 * 256 * (len(sequences) - 1)
    assert pack_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json")).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_of_any_characters_have_the_ids_of_the_tokenizer(name):
    r = random.Random(3)
    letters = [chr(c) for c in range(256)] + list(" ' \n\t1streAmdÀ") * 10 + ["'s", "  ", "\n\n", "<|endoftext|>"]
    wide = [*letters, "œ", " ", "語", "é", "Σ"]
    texts = ["".join(r.choices(some, k=r.randint(0, 40))) for some in (letters, wide) for _ in range(3000)]
    encoder = TextEncoder(tokenizer_file(name), most=500)
    plain = Tokenizer.from_file(tokenizer_file(name))
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_in_use_are_remembered_longest(monkeypatch):
    """Made-up words: one that every group of texts holds stays known, however many others pass by."""
    monkeypatch.setattr("spokeflow.llm.tokens.GROUP_CHARACTERS", 1)
    encoder, learned = TextEncoder(tokenizer_file("byte_bpe_50k.json"), most=8), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda new: (learned.extend(new), learn(new)))
    for a in "abcdefghijklmnopqrstuvwxyz":
        [*encoder.encode([f"often x{a}y"])]
    assert learned.count("often") == 1
    assert len(encoder._known) <= 8
