"""Deal documents into shards of nearly equal bytes without parting equal texts.

Equal texts form one atomic group.  Groups are ordered by the hash of their
text and cut into contiguous runs, one per shard, so that the largest shard
is as small as any contiguous partition allows: the smallest capacity that a
greedy fill can meet is found by search, then the greedy cuts are used.

Because groups are ordered by hash, a cut is one hash value and a row finds
its shard by comparing numbers; texts are hashed once and never shuffled.
Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import checkpoint_dir

#: Groups are summed within this many hash ranges (a power of two); the ranges' totals fit anywhere.
RANGE_BITS = 12


def _running_ends(rows: DataFrame) -> DataFrame:
    """(group, size, end) per atomic group: its bytes, and all bytes up to its end in hash order."""
    groups = (rows.groupBy("group").agg(F.sum("size").alias("size"))
              .withColumn("range", F.shiftright("group", 64 - RANGE_BITS)))
    before = (groups.groupBy("range").agg(F.sum("size").alias("total"))
              .withColumn("before", F.sum("total").over(Window.orderBy("range")) - F.col("total"))
              .select("range", "before"))
    within = Window.partitionBy("range").orderBy("group")
    return (groups.join(F.broadcast(before), "range")  # at most 2 ** RANGE_BITS rows
            .select("group", "size", (F.col("before") + F.sum("size").over(within)).alias("end")))


def _greedy_cuts(ends: DataFrame, capacities: list[int], shards: int) -> list[list[int]]:
    """For each capacity, where a greedy fill of ``shards`` shards ends each of them.

    All capacities advance together: one aggregation per shard finds, for
    each, the last group that still fits.
    """
    cuts: list[list[int]] = [[] for _ in capacities]
    for _ in range(shards):
        limits = [(c[-1] if c else 0) + capacity for c, capacity in zip(cuts, capacities)]
        row = ends.agg(*[F.max(F.when(F.col("end") <= limit, F.col("end"))).alias(f"c{i}")
                         for i, limit in enumerate(limits)]).first()
        for cut, end in zip(cuts, row):
            cut.append(end or 0)
    return cuts


def minimax_cuts(ends: DataFrame, shards: int, fan: int = 64) -> list[int]:
    """Ends of the shards under the smallest feasible capacity, searched ``fan`` capacities at a time."""
    total, largest = ends.agg(F.max("end"), F.max("size")).first()
    if total is None:
        return [0] * shards
    low = max(-(-total // shards), largest)
    high = min(total, -(-total // shards) + largest)  # a greedy fill never leaves more than this unused
    best: list[int] | None = None
    while low < high or best is None:
        step = max(1, -(-(high - low + 1) // fan))
        tried = list(range(low, high, step)) + [high]
        for capacity, cuts in zip(tried, _greedy_cuts(ends, tried, shards)):
            if cuts[-1] == total:
                high, best = capacity, cuts
                break
            low = capacity + 1
    return best


def shard_by_bytes(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                   slot_cells: int = 256) -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as an
    empty one.  ``slot`` numbers the rows of a shard from 0 without gaps;
    which row gets which slot has no meaning.  Repeated rows keep a slot
    each, rows with equal texts share a shard, and a shard may stay empty
    when there are fewer different texts than shards.  Other columns are
    ignored, whatever their names.  An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")).checkpoint()
    ends = _running_ends(rows).checkpoint()
    cuts = minimax_cuts(ends, shards)
    last_groups = ends.agg(*[F.max(F.when(F.col("end") <= cut, F.col("group"))).alias(f"g{i}")
                             for i, cut in enumerate(cuts[:-1])]).first() if shards > 1 else ()
    later = [(F.col("group") > F.lit(g)).cast("int") for g in last_groups if g is not None]
    placed = rows.withColumn("shard", reduce(lambda a, b: a + b, later, F.lit(0)))
    placed = placed.withColumn("cell", F.pmod(F.xxhash64(id_col, "group"), F.lit(slot_cells)))
    in_shard = Window.partitionBy("shard").orderBy("cell")
    cells = (placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
             .select("shard", "cell", (F.sum("n").over(in_shard) - F.col("n")).alias("before")))
    in_cell = Window.partitionBy("shard", "cell").orderBy(id_col)
    return (placed.join(F.broadcast(cells), ["shard", "cell"])  # at most shards * slot_cells rows
            .select(id_col, "size", "text_crc32", "shard",
                    (F.col("before") + F.row_number().over(in_cell) - 1).alias("slot")))
