"""Byte-pair encoding as a streaming transducer, and its inverse.

A merge can only change the end of a token as far as the merges before it reach
to the right. The longest such reach over the whole merge list is the list's
sufficient lookahead: a token with that many bytes behind it is final, whatever
follows. Words are therefore encoded in windows of constant size, emitting tokens
as they become final. Decoding is a state machine that takes one token at a time
and gives out characters once all their bytes have arrived.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from entrysnap.llm.storage import documents
from entrysnap.llm.tokens import tokenizer_json

#: Entries a process keeps in each table of known words; beyond, it starts anew.
KNOWN_WORDS = 250_000
LONGEST_KNOWN = 64
#: Characters of a text that are encoded at a time, up to the end of a word.
ENCODED_AT_ONCE = 65_536
#: Where a text may be cut: white space never lies inside a token.
SPACE = re.compile("[ \n]")

#: What the tokenizer file's splitter keeps of ASCII text: contractions, runs of
#: letters, single digits and runs of other signs; white space only separates.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)


def byte_letters() -> list[str]:
    """The printable character by which a byte-level vocabulary writes each byte:
    the byte's own where that is visible, else the next free one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b if b in visible else next(free)) for b in range(256)]


class MergeTransducer:
    """Turns words, given as UTF-8 bytes, into token ids."""

    NO_MERGE = 1 << 63

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str = ""):
        letters = byte_letters()
        self.inner = [vocabulary[c] for c in letters]
        self.last = [vocabulary[c + word_end] for c in letters]
        self.length = dict.fromkeys(self.inner + self.last, 1)
        # By pair: the merge's place in the list in the upper bits, the new token in the lower.
        self.merge: dict[tuple[int, int], int] = {}
        right_part: dict[int, int] = {}
        reach: dict[int, int] = {}  # by left token: how far its merges so far look ahead
        self.lookahead = 1
        for rank, (a, b) in enumerate(merges):
            left, right = vocabulary[a], vocabulary[b]
            whole = vocabulary[a + b]
            self.merge.setdefault((left, right), rank << 32 | whole)
            self.length[whole] = self.length[left] + self.length[right]
            # The right token stands only if no earlier merge took its end away.
            ending, beyond = right, 0
            while ending is not None:
                beyond = max(beyond, reach.get(ending, 0))
                ending = right_part.get(ending)
            reach[left] = max(reach.get(left, 0), self.length[right] + beyond)
            self.lookahead = max(self.lookahead, reach[left])
            right_part.setdefault(whole, right)
        self.window = 2 * self.lookahead + 2 * max(self.length.values())

    def _merged(self, ids: list[int]) -> list[int]:
        """Applies merges, the earliest in the list first, from left to right."""
        merge, none = self.merge.get, self.NO_MERGE
        found = [merge(p, none) for p in zip(ids, ids[1:])]
        while found and (best := min(found)) != none:
            i = found.index(best)
            ids[i:i + 2] = [best & 0xFFFFFFFF]
            # Only the pairs beside the new token have changed.
            del found[i]
            if i:
                found[i - 1] = merge((ids[i - 1], ids[i]), none)
            if i < len(found):
                found[i] = merge((ids[i], ids[i + 1]), none)
        return ids

    def tokens(self, word: bytes) -> Iterable[int]:
        """The word's tokens. Those of a word longer than the window come as soon as each
        is final."""
        if len(word) > self.window:
            return self._streamed(word)
        return self._merged([*(self.inner[b] for b in word[:-1]), self.last[word[-1]]]) if word else []

    def _streamed(self, word: bytes) -> Iterator[int]:
        start = 0
        while len(word) - start > self.window:
            final = start + self.window - self.lookahead
            for token in self._merged([self.inner[b] for b in word[start:start + self.window]]):
                if start + self.length[token] > final:
                    break
                yield token
                start += self.length[token]
        yield from self.tokens(word[start:])


class TextDecoder:
    """Token ids back to text, one token at a time.

    Tokens are joined by ``separator``, as the tokenizer file defines no decoder of
    its own. A character whose bytes are split over tokens appears with its last
    byte; ``finish`` gives out what is left of a broken one.
    """

    def __init__(self, token_bytes: dict[int, bytes], separator: bytes = b" "):
        self.token_bytes, self.separator = token_bytes, separator
        self.started = False
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        found = self.separator.join(map(self.token_bytes.__getitem__, ids))
        if found and self.started:
            found = self.separator + found
        self.started = self.started or bool(found)
        return self.state.decode(found)

    def finish(self) -> str:
        return self.state.decode(b"", final=True)


class BytePairCodec:
    """Encodes and decodes whole texts by a tokenizer file's definition."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        #: Only its normalizer and splitter are used, as they know its version of Unicode.
        self.rules = Tokenizer.from_str(definition)
        merges = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        self.transducer = MergeTransducer(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_parts = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.token_bytes = {i: t.encode() for t, i in (model["vocab"] | self.special).items()}
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if (ids := self.words.get(word)) is None:
            tokens = [*self.transducer.tokens(word.encode())]
            ids = struct.pack(f"<{len(tokens)}I", *tokens)
            self._remember(self.words, word, ids)
        return ids

    @staticmethod
    def _remember(table: dict[str, bytes], key: str, ids: bytes) -> None:
        if len(key) <= LONGEST_KNOWN:
            if len(table) >= KNOWN_WORDS:
                table.clear()
            table[key] = ids

    def _plain(self, text: str) -> bytes:
        if text.isascii():
            return b"".join(map(self._word, ASCII_WORDS.findall(text.lower())))
        text = self.rules.normalizer.normalize_str(text)
        return b"".join(self._word(text[a:b]) for _, (a, b) in self.rules.pre_tokenizer.pre_tokenize_str(text))

    def _chunk(self, chunk: str) -> bytes:
        if (ids := self.chunks.get(chunk)) is None:
            parts, at = b"", 0
            for special in self.special_parts.finditer(chunk):
                parts += self._plain(chunk[at:special.start()]) + struct.pack("<I", self.special[special[0]])
                at = special.end()
            ids = parts + self._plain(chunk[at:] if at else chunk)
            self._remember(self.chunks, chunk, ids)
        return ids

    def encode(self, text: str | None) -> Iterator[np.ndarray]:
        """The text's token ids in parts, so that memory doesn't grow with the number of
        its words; none for null."""
        known, make = self.chunks.get, self._chunk
        start, end = 0, len(text or "")
        while start < end:
            space = SPACE.search(text, start + ENCODED_AT_ONCE)
            stop = space.start() if space else end
            chunks = text[start:stop].replace("\n", " ").split(" ")
            yield np.frombuffer(b"".join([x if (x := known(c)) is not None else make(c) for c in chunks]), "<u4")
            start = stop + 1

    def decoder(self) -> TextDecoder:
        return TextDecoder(self.token_bytes)


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """One codec per process, kept between tasks."""
    return BytePairCodec(definition)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encodes and decodes every text of ``docs`` (``doc_id``, ``text``).

    Returns the number of ids, the SHA-256 of the ids as little-endian unsigned
    32-bit integers and that of the decoded text in UTF-8. Null and empty texts
    have no ids and decode to nothing; repeated rows each return a row.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(definition.value)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column(1):
                n, there, back, decoder = 0, hashlib.sha256(), hashlib.sha256(), coder.decoder()
                for ids in coder.encode(text.as_py()):
                    n += len(ids)
                    there.update(ids)
                    back.update(decoder.feed(ids.tolist()).encode())
                back.update(decoder.finish().encode())
                counts.append(n)
                encoded.append(there.hexdigest())
                decoded.append(back.hexdigest())
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                                   pa.array(decoded, pa.string())],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def corpus_round_trip(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encodes and decodes every document, to verify the codec on the whole corpus."""
    return round_trip(documents(spark, folder), tokenizer_json(tokenizer_path))
