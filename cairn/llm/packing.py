"""Pack tokenised documents into training sequences of bounded length.

Documents become token ids with an end mark; only those longer than a
sequence are cut, so that all their pieces but the first fill one.  Pieces
are dealt by hash into groups of bounded size, and each group is packed by
vector best fit in decreasing length: a piece goes to the sequence whose
residual capacities (tokens, documents, attention cost) would be smallest by
weighted norm, among those where every capacity still holds it.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.tokenizer import SPLIT_PATTERN
from cairn.session import checkpoint_dir

#: Pieces packed together; larger groups leave fewer sequences part-filled and cost more time a piece.
GROUP_PIECES = 16_384


def read_byte_vocabulary(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE tokenizer file (JSON) whose ids follow its merge order.

    Such files write each byte as one printable character: itself where
    Latin-1 prints it, else the next character from U+0100.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut_pieces(docs: DataFrame, vocabulary_path: str, max_tokens: int, end_id: int = 0,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32) for every piece of every document's ids and ``end_id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = read_byte_vocabulary(vocabulary_path)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch["text"]):
                ids = np.array([*encoding.encode_ordinary(text.as_py() or ""), end_id], "<u4")
                first = len(ids) % max_tokens or max_tokens
                edges = [0, *range(first, len(ids) + 1, max_tokens)]
                for n, (a, b) in enumerate(zip(edges, edges[1:])):
                    row.append(i), piece.append(n), start.append(a), length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b].tobytes()))
            yield pa.record_batch([
                batch["id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(crc, pa.int64())], ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, "
                                "ids_crc32 long").withColumnRenamed("id", id_col)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length; ``capacity`` holds tokens, documents and attention cost (squared lengths)."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free = np.zeros((len(lengths), 3))  # residual capacities of open bins, as shares
    number, opened, n_open = np.zeros(len(lengths), np.int64), 0, 0
    smallest = lengths.min(initial=0) / capacity[0]
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2]) / capacity
        left = free[:n_open] - need
        fits = np.flatnonzero((left > -1e-12).all(axis=1))
        if len(fits):
            at = fits[np.argmin((left[fits] ** 2) @ weights)]
        else:
            at, n_open = n_open, n_open + 1
            free[at], number[at], opened = 1, opened, opened + 1
        bins[i], offsets[i] = number[at], round((1 - free[at, 0]) * capacity[0])
        free[at] -= need
        if free[at].min() < 1e-12 or free[at, 0] < smallest - 1e-12:  # full: the last open bin takes its place
            n_open -= 1
            free[at], number[at] = free[n_open], number[n_open]
    return bins, offsets


def pack(docs: DataFrame, vocabulary_path: str, max_tokens: int = 2048, max_docs: int | None = None,
         max_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
         end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of :func:`cut_pieces` with ``sequence_id`` and ``offset``, their place in a sequence.

    Every sequence holds at most ``max_tokens`` tokens, ``max_docs`` pieces
    and an attention cost (sum of squared lengths) of ``max_attention``;
    unset ones never bind, and ``max_attention`` must hold a full piece.
    Offsets have no gaps.  A null or empty text is one piece of the end mark
    alone; repeated rows are packed like others; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    capacity = np.array([max_tokens, max_docs or max_tokens, max_attention or max_tokens ** 2], float)
    if capacity[2] < max_tokens ** 2:
        raise ValueError("max_attention must hold one piece of max_tokens")
    pieces = cut_pieces(docs, vocabulary_path, max_tokens, end_id, id_col, text_col).checkpoint()
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "ids_crc32"], ascending=False, ignore_index=True)
        bins, offsets = best_fit(group["length"].to_numpy(), capacity, np.array(weights))
        return group.assign(sequence_id=group["group"].astype("int64") * 2 ** 32 + bins, offset=offsets).drop(
            columns="group")

    kind = pieces.schema[id_col].dataType.simpleString()
    return (pieces.withColumn("group", F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("group").applyInPandas(place, f"`{id_col}` {kind}, piece int, start long, length long, "
                                                   "ids_crc32 long, sequence_id long, offset long"))
