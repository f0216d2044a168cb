"""Token ids of whole texts from a tokenizers file, fast on text with repeated words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, islice

import numpy as np

# White space in the sense of Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

# Letters, numbers and white space among the first 256 characters.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
_SHORT = "'(?:[stmd]|re|ve|ll)"
#: How the tokenizers cut texts of these characters, without white space and with it.
_BARE_WORDS = re.compile(rf"{_SHORT}|[{_L}]+|[{_N}]|[^{_S}{_L}{_N}]+")
_SPACED_WORDS = re.compile(rf"{_SHORT}| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
_is_wide = re.compile("[^\0-\xff]").search
_is_word = re.compile(rf" ?[{_L}]+").fullmatch

#: Characters of text that are cut before any of it is encoded, and new words encoded as one text.
GROUP_CHARACTERS, GROUP_WORDS = 1 << 19, 500


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts word by word, and looks up words seen before.

    The tokenizers served here cut a text into words before they merge, so the ids of a text are
    those of its words in a row.  Texts of the first 256 characters are cut just as the tokenizer
    does; others into runs of white space with what follows, which no word crosses.  New
    words are encoded many at a time, as one text with a digit between them.  ``most`` bounds the
    words remembered; then the quarter not seen for longest is forgotten, and encoded again when it returns.
    """

    def __init__(self, path: str, most: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self._most, self._known = most, {}
        self._tokenizer = Tokenizer.from_file(path)
        (self._digit,), space, small, capital = self._ids([" 1", " ", "a", "A"])
        self._words = _SPACED_WORDS if space else _BARE_WORDS
        self._lower = small == capital

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, text: str) -> list[str]:
        if "<|" in text or _is_wide(text):
            return _CHUNK.findall(text)
        return self._words.findall(text.lower() if self._lower else text)

    def _learn(self, new: Iterable[str]) -> None:
        """Remember the ids of new words, as bytes."""
        words, others = [], []
        for word in new:
            (words if _is_word(word) else others).append(word)
        self._known.update(zip(others, (array("I", ids).tobytes() for ids in self._ids(others)), strict=True))
        for k in range(0, len(words), GROUP_WORDS):
            some = words[k : k + GROUP_WORDS]
            ids = np.array(self._ids([" 1".join(some)])[0], np.uint32)
            digits, data = (4 * np.flatnonzero(ids == self._digit)).tolist(), ids.tobytes()
            places = zip([0, *(d + 4 for d in digits)], [*digits, len(data)], strict=True)
            self._known.update(zip(some, (data[a:b] for a, b in places), strict=True))

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null text has none."""
        known, held, size = self._known, [], 0
        for text in chain(texts, [...]):
            if text is not ...:
                held.append(self._cut(text or ""))
                size += len(text or "")
            if size >= GROUP_CHARACTERS or text is ...:
                words = set().union(*held)
                new = words.difference(known)
                for word in words - new:
                    known[word] = known.pop(word)  # now the latest
                self._learn(new)
                for chunks in held:
                    yield np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.uint32)
                held, size = [], 0
                if len(known) > self._most:
                    for chunk in [*islice(known, len(known) - self._most * 3 // 4)]:
                        del known[chunk]


@cache
def shared_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks that a worker process runs, so chunks stay known between them."""
    return TextEncoder(path)
