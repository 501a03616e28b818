"""Shards of nearly equal bytes, against a brute-force minimax partition."""

import itertools
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from cairn.llm.sharding import shard_by_bytes


def _brute_force_capacity(sizes: list[int], shards: int) -> int:
    best = sum(sizes)
    for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1):
        edges = [0, *cuts, len(sizes)]
        best = min(best, max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:])))
    return best


def test_smallest_largest_shard_of_any_contiguous_partition(spark):
    texts = ["a" * n for n in (5, 90, 14, 33, 2, 71, 28, 47)] + ["copy" * 9] * 6 + [None, "", "é€"]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard string, size int")
    rows = shard_by_bytes(docs, shards=4).collect()
    assert len(rows) == len(texts)
    by_shard, by_text = defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        by_shard[r.shard].append(r)
        by_text[texts[r.doc_id] or ""].add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())
    for members in by_shard.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    order = docs.groupBy(F.xxhash64(F.coalesce("text", F.lit(""))).alias("h")).agg(
        F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("s")).orderBy("h").collect()
    assert max(sum(r["size"] for r in m) for m in by_shard.values()) == _brute_force_capacity(
        [r.s for r in order], 4)


def test_empty_table_null_ids_and_fewer_texts_than_shards(spark):
    schema = "doc_id long, text string"
    assert shard_by_bytes(spark.createDataFrame([], schema)).count() == 0
    rows = shard_by_bytes(spark.createDataFrame([(None, "a"), (None, "a"), (3, "b")], schema)).collect()
    assert len(rows) == 3 and len({r.shard for r in rows}) == 2
