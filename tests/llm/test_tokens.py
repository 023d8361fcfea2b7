"""Token files, packing and the byte-pair codec against the tokenizers library."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from entrysnap.llm import tokens
from entrysnap.llm.bpe import codec, round_trip
from entrysnap.llm.packing import pack_documents, pack_histogram
from entrysnap.llm.token_files import TokenFile, read_token_files, write_token_files
from entrysnap.llm.tokens import TOKENIZER_FILE, text_encoder, tokenizer_json
from entrysnap.sources.checkpoints import job_folder

#: Made-up texts: null, empty, blank, special tokens, long words, many scripts.
TEXTS = [None, "", " \n\t ", "Plain words, and MORE words.", "<|endoftext|>x<|startoftext|>", "a" * 5000, "é é ΣΑΣ ß İ ﬁ",
         "日本語 текст 🎉🎉   x", "it's 1234 'll we'd", "word " * 9000, "repeated row", "repeated row"]
SCHEMA = "doc_id long, text string, length string, ids_crc32 string"


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    t.no_truncation()
    t.no_padding()
    return t


def encoded(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA).repartition(3)


def digest(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@settings(max_examples=150, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("abehint'<|>. É\n", max_size=400)))
def test_both_encoders_equal_the_library(library, text):
    want = encoded(library, text)
    assert text_encoder(tokenizer_json()).encode(text).tolist() == want
    coder = codec(tokenizer_json())
    assert [i for part in coder.encode(text) for i in part] == want
    decoder = coder.decoder()
    assert "".join([decoder.feed([i]) for i in want] + [decoder.finish()]) == library.decode(want, skip_special_tokens=False)


def test_words_in_use_stay_known(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 8)
    made = []
    table = tokens._Table(lambda word: made.append(word) or b"x")
    for i in range(100):
        assert table[f"rare{i}"] == table["often"] == b"x"
    assert made.count("often") == 1 and len(table) + len(table.older) <= 8


@settings(max_examples=30, deadline=None)
@given(st.text("aeinrst", min_size=600, max_size=1500))
def test_words_longer_than_the_window(library, word):
    assert [i for part in codec(tokenizer_json()).encode(word) for i in part] == encoded(library, word)


def test_long_texts_are_encoded_in_parts(library):
    text = ("some words\nand  more. " * 9000) + "x" * 70_000 + " end\n"
    parts = [*codec(tokenizer_json()).encode(text)]
    assert [i for part in parts for i in part] == encoded(library, text) and len(parts) > 3


def test_round_trip_digests(docs, library):
    got = sorted(map(tuple, round_trip(docs, tokenizer_json()).collect()))
    want = []
    for i, text in [*enumerate(TEXTS), (len(TEXTS) - 1, TEXTS[-1])]:
        ids = encoded(library, text)
        back = library.decode(ids, skip_special_tokens=False)
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(back.encode()).hexdigest()))
    assert got == sorted(want)


def test_token_files_hold_every_document_in_order(spark, docs, library):
    manifest = write_token_files(docs, job_folder(spark, "token-files-test"), tokenizer_json(), length=64)
    start, want = 0, []
    for i, text in [*enumerate(TEXTS), (len(TEXTS) - 1, TEXTS[-1])]:
        ids = [*encoded(library, text), 1]
        want.append((i, start, len(ids), digest(ids)))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(manifest).collect())) == want
    part = manifest.orderBy("part").first()
    file = TokenFile(part.path)
    assert len(file.sequence(0)) == 64
    n = -(-part.n_ids // 64)
    assert sum(int(file.mask(k).sum()) for k in range(n)) == part.n_ids


def test_packing_keeps_every_id_once(docs, library):
    pieces = pack_documents(docs.limit(100), tokenizer_json(), capacity=256).collect()
    total = sum(len(encoded(library, t)) + 1 for t in [*TEXTS, TEXTS[-1]])
    assert sum(p.length for p in pieces) == total
    for p in pieces:
        ids = [*encoded(library, TEXTS[p.doc_id]), 1]
        assert (digest(ids[p.start:p.start + p.length]), len(ids)) == (p.ids_crc32, p.doc_tokens)
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 500), max_size=20))
def test_histogram_packing(counts):
    found = dict.fromkeys(counts, 0)
    for count, pattern in pack_histogram(counts, 50):
        assert count > 0 and 0 < sum(pattern) <= 50
        for length in pattern:
            found[length] += count
    assert found == counts


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert pack_documents(none, tokenizer_json()).count() == 0
    assert round_trip(none, tokenizer_json()).count() == 0
    assert read_token_files(write_token_files(none, job_folder(spark, "no-tokens"), tokenizer_json())).count() == 0
