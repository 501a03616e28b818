"""Byte-level BPE, against the tiktoken library over the same vocabulary."""

import hashlib
import os
import random

import pytest
import tiktoken

from cairn.llm.tokenizer import SPLIT_PATTERN, BytePairCodec, encode_texts, read_ranks, round_trips

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


def _texts():
    rng = random.Random(5)
    every = "".join(chr(i) for i in range(0x30000) if not 0xD800 <= i < 0xE000)
    odd = ["", None, " ", "  a  b ", "\r\n\n x", "I'll we've 'S", "a" * 5000, "<|endoftext|>", "日本語 ½ ² ٣", "\x00\x1c\x85᠎​"]
    return odd + ["".join(rng.choices(every, k=40)) for _ in range(1500)] + [
        "".join(rng.choices(" \t\nabcdeéß12.,'’-", k=300)) for _ in range(300)]


def test_ids_and_bytes_equal_the_library(library):
    codec = BytePairCodec(read_ranks(RANKS))
    for text in _texts():
        ids = codec.encode(text or "")
        assert ids == library.encode_ordinary(text or ""), repr(text)
        assert codec.decode(ids) == (text or "").encode()


def test_every_letter_number_and_space_splits_like_the_library(library):
    codec = BytePairCodec(read_ranks(RANKS))
    for first in range(0, 0x110000, 64):
        text = "".join(f"a{chr(i)}믅1{chr(i)}a {chr(i)}2." for i in range(first, first + 64) if not 0xD800 <= i < 0xE000)
        assert codec.encode(text) == library.encode_ordinary(text), hex(first)


def test_tables(spark, library):
    texts = _texts()[:60]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(None, "a b", "x")],
                                 "doc_id long, text string, ids string")
    got = {r.doc_id: r.ids for r in encode_texts(docs, RANKS).collect()}
    assert got == {**{i: library.encode_ordinary(t or "") for i, t in enumerate(texts)},
                   None: library.encode_ordinary("a b")}
    for r in round_trips(docs, RANKS).collect():
        text = "a b" if r.doc_id is None else texts[r.doc_id] or ""
        assert r.n_tokens == len(got[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, got[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert round_trips(docs.limit(0), RANKS).count() == 0
