"""Packing: pieces restore every document's ids, sequences keep every capacity, few sequences are used."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from cairn.llm.packing import best_fit, pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ids(texts):
    library = Tokenizer.from_file(VOCABULARY)
    library.encode_special_tokens = True
    return [[*e.ids, 0] for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_and_sequences(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("the einen años l'été x1 🙂 <|endoftext|>".split(), k=rng.choice([3, 40, 200])))
             for _ in range(150)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack(docs, VOCABULARY, max_tokens=128, max_docs=5).collect()
    ids, pieces, sequences = _ids(texts), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    for i, own in enumerate(ids):
        mine = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(len(mine))) and sum(r.length for r in mine) == len(own)
        assert all(r.length == 128 for r in mine[1:]) and len(mine) == -(-len(own) // 128)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 128 and len(members) <= 5
    assert pack(docs.limit(0), VOCABULARY).count() == 0


def test_few_bins_under_every_capacity():
    lengths = np.random.default_rng(2).integers(1, 2049, 4000)
    bins, _ = best_fit(lengths, np.array([2048, 2048, 2048.0 ** 2]), np.array([1, .01, .01]))
    assert len(set(bins)) <= 1.02 * max(-(-lengths.sum() // 2048), (lengths > 1024).sum())
    bins, _ = best_fit(lengths, np.array([2048, 3, 2048.0 ** 2]), np.array([1, 1, 1.0]))
    assert np.bincount(bins).max() <= 3
    squares = np.bincount(bins, lengths.astype(float) ** 2)
    assert squares.max() <= 2048 ** 2
