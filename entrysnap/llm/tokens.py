"""Token ids of whole documents with a tokenizer file of the tokenizers library."""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: The tokenizer's file name below the tokenizer folder.
TOKENIZER_FILE = "word_bpe_49k.json"

#: Ends every document in a sequence of token ids.
END_ID = 1

#: Entries a process keeps in each table of known words; beyond, it forgets those that were
#: not used for the longest time.
KNOWN_WORDS = 500_000
#: Longer words are encoded each time, so the tables stay small.
LONGEST_KNOWN = 64

#: Latin letters with ASCII punctuation behind them: text that the tokenizer's
#: normalizer only lower-cases and its splitter only cuts before the punctuation.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default that in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class _Table(dict):
    """Remembers what ``make`` returns for short keys."""

    def __init__(self, make):
        super().__init__()
        self.make = make
        self.older = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class TextEncoder:
    """Encodes texts to ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer never joins text across white space, so each distinct word is
    encoded once per process and texts are put together from known words.
    """

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.whole.get_vocab_size() <= 1 << 16 else "<u4")
        parts = json.loads(definition)
        bytes_only = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        self.letters = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "pre_tokenizer": bytes_only}))
        self.model = self.letters.model
        # A word's letters, or its punctuation, never have an added token inside if these mix both.
        self.mixed = all(len({c.isalpha() for c in t["content"]}) == 2 for t in parts["added_tokens"])
        self.by_word = _Table(self._word)
        self.by_chunk = _Table(self._chunk)

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)

    def _word(self, word: str) -> bytes:
        if self.mixed and word.isascii():  # whose bytes stand for themselves in the vocabulary
            return self._pack([token.id for token in self.model.tokenize(word)])
        return self._pack(self.letters.encode(word, add_special_tokens=False).ids)

    def _chunk(self, chunk: str) -> bytes:
        if plain := _PLAIN.fullmatch(chunk):
            word, marks = plain.groups()
            return self.by_word[word.lower()] + (self.by_word[marks] if marks else b"")
        return self._pack(self.whole.encode(chunk, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``; none for null."""
        chunks = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.by_chunk.__getitem__, chunks)), self.dtype)


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per process, kept between tasks."""
    return TextEncoder(definition)


def ids_crc32(ids: np.ndarray, before: int = 0) -> int:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers,
    continuing from ``before``."""
    return zlib.crc32(ids.astype("<u4"), before)
