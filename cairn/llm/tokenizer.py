"""Byte-level BPE encoding and decoding of texts by a rank file.

The vocabulary is serialised as a sentencepiece BPE model: each byte maps to
one character, each token to the piece of its bytes' characters, scored by
its negative rank, and normalisation is the identity.  sentencepiece then
merges the same pairs in the same order as the ranks ask for.  Texts are
split by the vocabulary's pattern first and every pre-token is encoded on its
own; decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the rank files' vocabularies split a text before merging bytes.
SPLIT_PATTERN = (r"""'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# One printable character per byte, clear of sentencepiece's own space mark.
BYTE_CHARS = str.maketrans({i: chr(0x4E00 + i) for i in range(256)})
#: Pre-tokens remembered per task, and the longest worth remembering.
MEMORY, MEMORY_CHARS = 500_000, 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int) -> bytes:
    """One protocol-buffer field: a length-delimited value or a varint."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose n-th piece is the n-th token by rank; the last one is the unknown piece."""
    pieces = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        score = _varint(2 << 3 | 5) + np.float32(-rank).tobytes()
        pieces.append(_field(1, _field(1, token.decode("latin-1").translate(BYTE_CHARS).encode()) + score))
    unknown = _field(1, _field(1, b"<unk>") + _field(3, 2))
    trainer = _field(2, _field(3, 2))  # model type: BPE
    normalizer = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + unknown + trainer + normalizer


@cache
def newer_characters(kind: str) -> str:
    """Characters that this regex engine counts as ``kind`` (L or N) and the tokenizer library's does not.

    The engines follow different Unicode versions; ids must not depend on that.
    """
    single = tiktoken.Encoding(kind, pat_str=rf"\p{{{kind}}}", special_tokens={},
                               mergeable_ranks={bytes([i]): i for i in range(256)})
    here = regex.findall(rf"\p{{{kind}}}", "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000)))))
    return "".join(c for c in here if not single.encode_ordinary(c))


def _ranges(characters: str) -> str:
    """The sorted characters as ranges of a character class."""
    runs: list[list[str]] = []
    for c in characters:
        if runs and ord(runs[-1][1]) == ord(c) - 1:
            runs[-1][1] = c
        else:
            runs.append([c, c])
    return "".join(f"{a}-{b}" for a, b in runs)


class BytePairCodec:
    """Encodes texts to ranks and decodes ranks to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = dict(map(reversed, ranks.items()))
        self._by_piece = sorted(ranks.values())
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(ranks))
        self._split = regex.compile(pattern).findall
        self._newer = frozenset(newer_characters("L") + newer_characters("N"))
        self._exact = self._split
        if self._newer:
            letters, numbers = _ranges(newer_characters("L")), _ranges(newer_characters("N"))
            self._exact = regex.compile(
                pattern.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]||[{letters}{numbers}]]")
                .replace(r" ?\p{L}+", rf" ?[\p{{L}}--[{letters}]]+")
                .replace(r" ?\p{N}+", rf" ?[\p{{N}}--[{numbers or 'a'}]]+"), regex.V1).findall
        self._known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        plain = text.isascii() or self._newer.isdisjoint(text)
        words, known = (self._split if plain else self._exact)(text), self._known
        missing = set(words).difference(known)
        if len(known) + len(missing) > MEMORY:
            known.clear()
            missing = set(words)
        if missing:
            known.update(self._merge(list(missing)))
        ids = list(chain.from_iterable(map(known.__getitem__, words)))
        for w in missing:
            if len(w) > MEMORY_CHARS:
                del known[w]
        return ids

    def _merge(self, words: list[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """(pre-token, ids).  A token of the vocabulary stands for itself, reachable by merges or not."""
        data = [w.encode() for w in words]
        pieces = self._model.encode([d.decode("latin-1").translate(BYTE_CHARS) for d in data], num_threads=1)
        for word, d, found in zip(words, data, pieces):
            yield word, (self.ranks[d],) if d in self.ranks else tuple(map(self._by_piece.__getitem__, found))

    def decode(self, ids: Iterable[int]) -> bytes:
        """Bytes of the ids' tokens."""
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) per row: the token ids of its whole text, none for a null or empty one.

    Every executor reads ``ranks_path``, a file of the cluster's image.
    Repeated rows and null ids are encoded like any other; other columns are
    ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(read_ranks(ranks_path))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [codec.encode(t) if t else [] for t in part["text"].to_pylist()]
                yield pa.record_batch([part["id"], pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed(
        "id", id_col)


def round_trips(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) per row: digests of the decimal ids and of the decoded bytes.

    Encodes like :func:`encode_texts` and decodes the ids again, in one pass
    that returns digests only, to verify a vocabulary over a whole corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(read_ranks(ranks_path))
        decimal = {i: str(i) for i in codec.tokens}.__getitem__
        for batch in batches:
            out = []
            for text in batch["text"]:
                ids = codec.encode(text.as_py() or "")
                out.append((len(ids), hashlib.sha256(",".join(map(decimal, ids)).encode()).hexdigest(),
                            hashlib.sha256(codec.decode(ids)).hexdigest()))
            n, encoded, decoded = zip(*out) if out else ((), (), ())
            yield pa.record_batch([batch["id"], pa.array(n, pa.int64()), pa.array(encoded, pa.string()),
                                   pa.array(decoded, pa.string())], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        run, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    ).withColumnRenamed("id", id_col)
