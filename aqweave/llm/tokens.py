"""Token ids of whole texts, with the ids of each word kept for the next time.

``bytes.split`` cuts at ASCII white space, which no token of a word-based
tokenizer crosses, so a text's ids are its words' ids one after the other.
Most words of a corpus are repeats: looking them up takes a tenth of the time of
encoding them.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

WORDS_KEPT = 250_000
PARTS_KEPT = 350_000

#: Latin letters followed by ASCII punctuation other than the apostrophe; the tokenizer always cuts between the two.
_LETTERS_THEN_MARKS = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([!-&(-/:-@\[-`{-~]+)")


class _Kept(dict):
    """A dictionary that works out missing values and keeps up to ``limit`` of them."""

    def __init__(self, find, limit):
        super().__init__()
        self.find, self.limit = find, limit

    def __missing__(self, key):
        value = self.find(key)
        if len(self) < self.limit:
            self[key] = value
        return value


class WordEncoder:
    """Encodes UTF-8 texts to token ids, given as little-endian unsigned 32-bit numbers.

    For tokenizers that drop white space, split letters from punctuation and
    ignore letter case, such as ``word_bpe_49k.json``.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.parts = _Kept(self._encode, PARTS_KEPT)
        self.words = _Kept(self._word, WORDS_KEPT)

    def _encode(self, part: bytes) -> bytes:
        ids = self.tokenizer.encode(part.decode("utf-8", "replace"), add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _word(self, word: bytes) -> bytes:
        cut = _LETTERS_THEN_MARKS.fullmatch(word)
        if cut:
            return self.parts[cut[1].lower()] + self.parts[cut[2]]
        return self.parts[word.lower()] if word.isalpha() else self.parts[word]

    def __call__(self, text: bytes | None) -> bytes:
        return b"".join(map(self.words.__getitem__, (text or b"").split()))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, one for each worker process."""
    return WordEncoder(path)
